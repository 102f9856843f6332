"""Language identification with unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability distribution over pieces. A word's probability is the sum over
all of its segmentations, computed in one pass with the forward algorithm. Text is split into
lowercase runs of letters, each prefixed with a space. Pieces never cross word boundaries, so a
text's probability is the product of its word probabilities. Training uses expectation maximisation (EM).
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.rows import unique_column_name
from quaymart.llm.arrays import element_row_indices, get_bytes_and_offsets
from quaymart.llm.columns import sanitize_text
from quaymart.llm.tasks import (
    map_batches,
    apply_text_udf,
    slice_by_bytes,
    slice_text_batches,
)
from quaymart.llm.words import extract_letter_runs
from quaymart.sources.scratch import discard, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Additive smoothing: a pseudocount for every piece and language, so no text has zero probability.
_SMOOTHING = 0.01
# Size budget per lattice: total word bytes multiplied by the number of languages scored.
_LATTICE_CELLS = 1 << 18


def read_pieces(path: Path | str) -> list[bytes]:
    """Read a byte-level vocabulary in tiktoken format: one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class PieceTrie:
    """Trie for vectorized piece matching. Includes all single bytes, so every word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [node_by_prefix[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.size = len(pieces)
        self._moves = np.sort(transitions)
        self._targets = np.argsort(transitions) + 1
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def matches(
        self, data: np.ndarray, end_limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every match in `data` with `end <= end_limits[start]`."""
        starts = np.arange(len(data))
        ends = starts
        nodes = np.zeros_like(starts)
        matches = []
        while len(starts):
            transitions = nodes << 8 | data[ends]
            indices = np.searchsorted(self._moves, transitions).clip(
                max=len(self._moves) - 1
            )
            is_valid = self._moves[indices] == transitions
            starts = starts[is_valid]
            ends = ends[is_valid] + 1
            nodes = self._targets[indices[is_valid]]
            piece_ids = self._piece_at[nodes]
            matches.append(np.stack([starts, ends, piece_ids])[:, piece_ids >= 0])
            can_extend = ends < end_limits[starts]
            starts = starts[can_extend]
            ends = ends[can_extend]
            nodes = nodes[can_extend]
        return tuple(np.concatenate(matches, axis=1))


class Lattice:
    """Segmentation lattice for a batch of words, with one state per byte offset and one arc per matched piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = get_bytes_and_offsets(pc.utf8_replace_slice(words, 0, 0, " "))
        byte_to_word = element_row_indices(np.diff(offsets))
        starts, ends, self.pieces = trie.matches(data, offsets[1:][byte_to_word])
        self.words = byte_to_word[starts]
        self._tails, self._heads = starts + self.words, ends + self.words
        word_indices = np.arange(len(words))
        self._first = offsets[:-1] + word_indices
        self._last = offsets[1:] + word_indices

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood marginalized over segmentations, preserving any language axis."""
        return self._forward(log_probabilities)[self._last]

    def arc_posteriors(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each arc's posterior probability for one language with the forward-backward algorithm."""
        forward = self._forward(log_probabilities)
        backward = self._sweep(
            self._heads,
            self._tails,
            self._last[self.words] - self._tails,
            log_probabilities,
        )
        log_joint = (
            forward[self._tails]
            + log_probabilities[self.pieces]
            + backward[self._heads]
        )
        return np.exp(log_joint - forward[self._last][self.words])

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._tails,
            self._heads,
            self._heads - self._first[self.words],
            log_probabilities,
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of path scores into each state in depth order, vectorized across words."""
        target_order = np.argsort(targets, kind="stable")
        # Downcast the depths so that NumPy uses radix sort.
        order = target_order[
            np.argsort(
                depths.astype(np.min_scalar_type(depths.max()))[target_order],
                kind="stable",
            )
        ]
        sources = sources[order]
        targets = targets[order]
        arc_weights = weights.take(self.pieces[order], axis=0)
        arc_offsets = np.append(
            np.flatnonzero(np.diff(targets, prepend=-1)), len(targets)
        )
        states = targets[arc_offsets[:-1]]
        state_depths = depths[order][arc_offsets[:-1]]
        state_scores = np.zeros((self._last[-1] + 1, *weights.shape[1:]))
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(state_depths, prepend=0)).tolist(), len(states)]
        ):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = state_scores.take(sources[arcs], axis=0) + arc_weights[arcs]
            state_scores[states[start:end]] = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start
            )
        return state_scores


@dataclass(frozen=True)
class LanguageModel:
    """Unigram language classifier. `log_probabilities` has one row per trie piece and one column per language."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = extract_letter_runs(texts)
        word_scores = np.zeros((len(self.languages), len(words.distinct)), np.float32)
        for chunk in slice_by_bytes(
            words.distinct, _LATTICE_CELLS // len(self.languages)
        ):
            word_scores[:, chunk] = (
                Lattice(self.trie, words.distinct[chunk])
                .log_likelihoods(self.log_probabilities)
                .T
            )
        return np.stack([words.total(scores) for scores in word_scores], axis=1)

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = self.log_likelihoods(texts)[has_letters] + self.log_priors
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each full `text` as `lang_pred` and its posterior probability as `score`.

    Requires no shuffle. Preserves all rows, including duplicates, and all other columns.
    Returns `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name in ascending order.
    """
    pred_col = unique_column_name(documents, "prediction")
    scored = documents.withColumn(
        pred_col,
        apply_text_udf(documents, model.predict, "lang_pred string, score double"),
    )
    return scored.withColumns(
        {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def fit_languages(
    documents: DataFrame, pieces: Sequence[bytes], iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities on the `text` of all rows with a non-null `lang`, including duplicates.

    Texts are scanned once to count words per language. Each EM iteration then runs over those
    counts and collects at most one value per language and piece. Raises `ValueError` for more than
    `MAX_LANGUAGES` languages, which bounds the size of the model sent to the executors.
    """
    labelled = documents.filter(F.isnotnull("lang")).select(
        [sanitize_text(name).alias(name) for name in ("lang", "text")]
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    trie = PieceTrie(pieces)
    languages = tuple(doc_counts)
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )

    def estimate_model(piece_counts: np.ndarray) -> LanguageModel:
        smoothed = piece_counts + _SMOOTHING
        return LanguageModel(
            trie,
            languages,
            np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32),
            log_priors,
        )

    batch_counts = map_batches(
        labelled,
        partial(_count_words, languages),
        "language bigint, word string, uses bigint",
    )
    word_counts = materialize(
        batch_counts.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
    )
    model = estimate_model(np.zeros((trie.size, len(languages))))
    for _ in range(iterations):
        expected = map_batches(
            word_counts,
            partial(_compute_expected_piece_counts, model),
            "cell bigint, uses double",
        )
        totals = expected.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = np.zeros((trie.size, len(languages)))
        piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        model = estimate_model(piece_counts)
    discard(word_counts)
    return model


def _count_words(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for chunk in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = extract_letter_runs(chunk["text"])
                lang_ids = np.full(len(words.distinct), languages.index(language))
                yield pa.record_batch(
                    {
                        "language": lang_ids,
                        "word": words.distinct,
                        "uses": np.bincount(words.codes),
                    }
                )


def _compute_expected_piece_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's expected piece counts per language (E-step), keyed by flat index into the model matrix."""
    expected_counts = np.zeros(model.log_probabilities.shape)
    for batch in batches:
        for lang_id in batch["language"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["language"], lang_id))
            for chunk in slice_by_bytes(rows["word"], _LATTICE_CELLS):
                lattice = Lattice(model.trie, rows["word"][chunk])
                word_counts = rows["uses"][chunk].to_numpy()[lattice.words]
                posteriors = lattice.arc_posteriors(model.log_probabilities[:, lang_id])
                expected_counts[:, lang_id] += np.bincount(
                    lattice.pieces, word_counts * posteriors, model.trie.size
                )
    flat_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "uses": expected_counts.flat[flat_indices]}
    )
