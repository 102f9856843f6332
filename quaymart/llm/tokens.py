"""Tokenization from a `tokenizers` file. Produces the same ids as encoding full texts, several times faster."""

import json
import os
import string
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quaymart.llm.arrays import get_bytes_and_offsets
from quaymart.llm.words import word_hashes

# Per-worker memory budget for the word cache. Appending entries temporarily holds two copies of the cache.
_MEMORY_BYTES = 64 << 20
_CACHE_SLOTS = 1 << 21

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SPACES, _STOPS = " \n", ".,;:!?"

# Tokenizer steps that never depend on context across the boundaries from `_find_word_boundaries`.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_SPLIT = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_NO_SPLIT = {**_BYTE_SPLIT, "use_regex": False}

# The steps above never split or compose a matching word, so it can be passed directly to the tokenizer's model.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Batch words because per-call overhead exceeds the cost of one word's BPE merges, but long inputs merge more slowly.
_WORDS_PER_CALL = 48


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a public vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer and its end-of-document token id. The definition is embedded, so executors don't need the file."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: Path | str, end_id: int) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_limit(self) -> int:
        """Return the exclusive upper bound on the token ids that `encode` can produce."""
        return (
            max(self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the token count of each text."""
        ids, offsets = _get_worker_tokenizer(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _CachingTokenizer:
    """Caches token ids per distinct word. Falls back to full texts unless word-level encoding is known to be safe."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._wordwise = _supports_wordwise_encoding(config)
        delimiters = set(string.punctuation).difference(
            "_", *(token["content"] for token in config["added_tokens"])
        )
        self._is_stop = np.array([chr(byte) in delimiters for byte in range(256)])
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = (
            {code: self._spelling(chr(code)) for code in range(256)}
            if self._wordwise
            else {}
        )
        self._separator = (
            _separator(config["model"], self._spellings) if self._wordwise else None
        )
        self._model_alone = Tokenizer(self._model)
        # Unused slots point to a sentinel entry: the empty word, which has no token ids.
        self._known = pa.record_batch(
            dict.fromkeys(("word", "ids"), pa.array([b""], pa.large_binary()))
        )
        self._places = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            is_boundary[_find_word_boundaries(data, self._is_stop)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        id_bytes, word_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses. Words are compared to rule out hash collisions."""
        hashes = word_hashes(words)
        primary_slots = hashes % _CACHE_SLOTS
        secondary_slots = (hashes >> 32) % _CACHE_SLOTS
        cache_indices = np.zeros(len(words), np.int32)
        misses = np.arange(len(words))
        for slots in (primary_slots, secondary_slots):
            cache_indices[misses] = self._places[slots[misses]]
            misses = misses[
                np.asarray(
                    pc.not_equal(
                        self._known["word"].take(cache_indices[misses]),
                        words.take(misses),
                    )
                )
            ]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._places[
            np.where(
                self._places[primary_slots[misses]] == 0,
                primary_slots[misses],
                secondary_slots[misses],
            )
        ] = cache_indices[misses]

        new_words = words.take(misses)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._ids(new_words.cast(pa.large_string()))}
        )
        self._known = pa.concat_batches([self._known, new_entries])
        ids = self._known["ids"].take(cache_indices)
        while self._known.nbytes > _MEMORY_BYTES / 2:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._known = self._known[: (len(self._known) + 1) // 2]
            self._places[self._places >= len(self._known)] = 0
        return ids

    def _ids(self, words: pa.Array) -> pa.Array:
        """Encode each word and return its token ids as packed uint32 bytes."""
        is_plain = pc.and_(pc.match_substring_regex(words, _PLAIN_WORD), self._wordwise)
        needs_fallback = pc.invert(is_plain)
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False)
            for word in _as_list(words.filter(needs_fallback))
        )
        ids = pa.nulls(len(words), pa.large_binary())
        ids = pc.replace_with_mask(
            ids, needs_fallback, _serialize_ids(encoding.ids for encoding in encodings)
        )
        return pc.replace_with_mask(
            ids, is_plain, self._plain_ids(_as_list(words.filter(is_plain)))
        )

    def _plain_ids(self, words: list[str]) -> pa.Array:
        if self._separator is None:
            tokenized = (
                self._model.tokenize(word.translate(self._spellings)) for word in words
            )
            return _serialize_ids(
                [token.id for token in tokens] for tokens in tokenized
            )
        inputs = [
            self._separator.join([*batch, ""]).translate(self._spellings)
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        encodings = self._model_alone.encode_batch_fast(
            inputs, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        is_separator = ids == self._model.token_to_id(
            self._separator.translate(self._spellings)
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero(is_separator) - np.arange(len(words))]
        )
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _spelling(self, character: str) -> str:
        """Return a character's representation after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _serialize_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())


def _separator(model: dict, translation_table: dict[int, str]) -> str | None:
    """Find a character that is in no BPE merge, so the words it separates encode independently, or return None."""
    uses_word_boundaries = any(
        map(
            model.get,
            ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
        )
    )
    if "merges" not in model or uses_word_boundaries:
        return None
    for code in range(0x20):
        if [token for token in model["vocab"] if translation_table[code] in token] == [
            translation_table[code]
        ]:
            return chr(code)
    return None


def _find_word_boundaries(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Return byte offsets of the last space before each word, each line's first word, and punctuation after a letter."""
    spaces = np.flatnonzero(np.isin(data[:-1], list(_SPACES.encode()), kind="sort"))
    spaces = spaces[_IS_WORD_START[data[spaces + 1]]]
    delimiters = np.flatnonzero(is_delimiter[data[1:]]) + 1
    return np.concatenate(
        [
            spaces,
            spaces[data[spaces] == ord("\n")] + 1,
            delimiters[_IS_LETTER[data[delimiters - 1]]],
        ]
    )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(definition: str) -> _CachingTokenizer:
    return _CachingTokenizer(definition)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same token ids as encoding the full text."""
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(_SPACES + _STOPS)
        for token in config["added_tokens"]
    )
    if spans_words or config["model"].get("dropout") or not config["pre_tokenizer"]:
        return False
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if pre_tokenizers == [_SPACE_DROPPING_SPLIT, _BYTE_LEVEL_NO_SPLIT]:
        return all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    return pre_tokenizers == [_BYTE_SPLIT] and not normalizers
