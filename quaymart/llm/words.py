"""Tokenize batches of text into dictionary-encoded words, so each distinct word is processed once."""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaymart.llm.arrays import (
    counts_to_offsets,
    element_row_indices,
    concat_ranges,
    get_bytes_and_offsets,
    mix64,
)

MAX_RUN_LENGTH = 1000

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens in text order: `codes` indexes `distinct`, and text i has `counts[i]` tokens."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, counts = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of each token's source text."""
        return element_row_indices(self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the tokens of each text."""
        totals = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            values[self.codes],
            counts_to_offsets(self.counts)[:-1][non_empty],
            dtype=float,
        )
        return totals


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty tokens and the token count per text."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(non_empty), np.diff(
        counts_to_offsets(non_empty)[parts.offsets.to_numpy()]
    )


def extract_letter_runs(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters and combining marks, splitting any longer than `MAX_RUN_LENGTH`."""
    spaced = pc.replace_substring_regex(_normalize_texts(texts), r"[^\pL\pM ]+", " ")
    words = Words.of(spaced)
    if (pc.max(pc.utf8_length(words.distinct)).as_py() or 0) <= MAX_RUN_LENGTH:
        return words
    return Words.of(
        pa.array(
            [
                re.sub(f"[^ ]{{{MAX_RUN_LENGTH}}}", r"\g<0> ", text)
                for text in spaced.to_pylist()
            ]
        )
    )


def extract_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters, marks and digits. In unspaced scripts, each character is a token."""
    spaced = pc.replace_substring_regex(
        _normalize_texts(texts), _UNSPACED_SCRIPTS, r" \0 "
    )
    return Words.of(pc.replace_substring_regex(spaced, r"[^\pL\pM\pN ]+", " "))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word to a uint64 by summing a pseudo-random value for each (position, byte) pair."""
    data, offsets = get_bytes_and_offsets(words)
    positions = concat_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    prefix_sums = np.cumulative_sum(
        mix64((positions << 8 | data).view(np.uint64)), include_initial=True
    )
    return mix64(np.diff(prefix_sums[offsets]))


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of `width` word hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + padded[offset : offset + len(hashes)]
        )
    return mix64(combined)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(
        pa.array(
            [unicodedata.normalize("NFKC", text) for text in texts.to_pylist()],
            pa.string(),
        )
    )
