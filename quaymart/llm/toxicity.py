"""Toxicity scoring trained on confirmed toxic texts and unlabelled texts, with no labelled negatives.

Uses non-negative positive-unlabelled (nnPU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017). The
loss on clean texts is estimated as the loss on unlabelled texts minus the toxic texts' contribution.
A negative estimate indicates overfitting, so it is clamped to zero and contributes no gradient.

The model is linear over terms (whole words and word prefixes), so it generalises to unseen
inflections. Weights are non-negative and long texts are also scored per passage, so padding with
benign text cannot mask toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.llm.arrays import (
    counts_to_offsets,
    element_row_indices,
    concat_ranges,
    sigmoid,
)
from quaymart.llm.sampling import sample_texts
from quaymart.llm.tasks import map_batches, apply_text_udf, slice_text_batches
from quaymart.llm.words import Words, extract_words, word_hashes
from quaymart.sources.scratch import discard, materialize_with_metrics

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
THRESHOLD = 0.7
STEM_LENGTHS = (3, 4, 5, 6, 7)
PASSAGE_WORDS = 512

# BM25-style term frequency saturation: strength reaches 0.5 at this base count plus a per-word length adjustment.
_HALF_STRENGTH = 0.5
_HALF_STRENGTH_PER_WORD = 0.002
# Feature selection thresholds: a term's minimum estimated precision and log-likelihood ratio.
_MIN_PRECISION, _MIN_EVIDENCE = 0.5, 2.5
# Fixed intercept: the logit of a text with no terms in the vocabulary.
_BASE_LOGIT = -4.0
_STEPS = 400
_STEP_SIZE = 10.0
_MOMENTUM = 0.9
_DECAY = 1e-3
# Dropping half of the terms at each step trains the model to classify a text from a subset of its terms.
_DROPOUT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier holding term hashes in ascending order and their weights."""

    terms: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the maximum of the full-text score and the passage scores for each text."""
        words = extract_words(texts)
        passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        text_indices = element_row_indices(passage_counts)
        positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        passages = replace(
            words,
            counts=(words.counts[text_indices] + positions)
            // passage_counts[text_indices],
        )
        max_passage_logits = np.maximum.reduceat(
            self._logits(passages), counts_to_offsets(passage_counts)[:-1]
        )
        return pa.array(sigmoid(np.maximum(self._logits(words), max_passage_logits)))

    def _logits(self, words: Words) -> np.ndarray:
        text_indices, terms, strengths = _compute_term_strengths(words, self.terms)
        contributions = strengths * self.weights[np.searchsorted(self.terms, terms)]
        return _BASE_LOGIT + np.bincount(text_indices, contributions, len(words.counts))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, and `predicted` (1 at or above the threshold, else 0).

    Requires no shuffle. Preserves all rows, including duplicates, and all other columns.
    Null and empty texts get the minimum score.
    """
    scored = documents.withColumn(
        "score", apply_text_udf(documents, model.scores, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would classify as toxic, leaving the rest unchanged."""
    return documents.filter(
        apply_text_udf(documents, model.scores, "double") < threshold
    )


def estimate_prior(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> float:
    """Estimate the toxic fraction of distinct texts from a random sample of `(doc_id, toxic)` labels, or 0 if empty."""
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        sample_texts(documents, doc_labels, max_examples).agg(F.avg("toxic")).first()[0]
        or 0.0
    )


def fit_toxicity(
    documents: DataFrame,
    positives: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model from the confirmed toxic `doc_id`s in `positives` and the corpus's toxic fraction, `prior`.

    Samples up to `max_examples` positive texts and as many unlabelled ones. Spark selects the `max_terms`
    most discriminative terms, and only their strengths are collected to the driver for training. Null and
    unknown ids are ignored. Without training data, the model gives every text the minimum score.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be between 0 and 1, not {prior}")
    toxic = sample_texts(
        documents, positives.select("doc_id"), max_examples
    ).withColumn("toxic", F.lit(True))
    unlabelled = sample_texts(
        documents, documents.select("doc_id"), max_examples
    ).withColumn("toxic", F.lit(False))
    examples, sample_sizes = materialize_with_metrics(
        toxic.unionByName(unlabelled).select("toxic", "text"),
        toxic=F.count_if("toxic"),
        unlabelled=F.count_if(~F.col("toxic")),
    )
    if not (prior and sample_sizes["toxic"] and sample_sizes["unlabelled"]):
        discard(examples)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    terms, llr_scores = _select_discriminative_terms(
        examples, prior, sample_sizes["toxic"] / sample_sizes["unlabelled"], max_terms
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        text_indices, matched_terms, strengths = _compute_term_strengths(
            extract_words(texts), terms
        )
        entries = pa.StructArray.from_arrays(
            [np.searchsorted(terms, matched_terms), strengths], ["column", "strength"]
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_indices, minlength=len(texts))), entries
        )

    features_col = apply_text_udf(
        examples, extract_features, "array<struct<column: bigint, strength: double>>"
    ).alias("entries")
    matrix = examples.select(
        "toxic", F.xxhash64("text").alias("draw"), features_col
    ).toArrow()
    discard(examples)
    matrix = matrix.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    weights = _minimise_risk(
        matrix["entries"].combine_chunks(),
        matrix["toxic"].to_numpy(),
        prior,
        _DECAY / llr_scores,
    )
    return ToxicityModel(terms, weights)


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the prior-corrected nnPU sigmoid loss and its gradient with respect to the logits."""
    scores = sigmoid(logits)
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    negative_risk = (negative_weights * scores).sum()
    risk = (positive_weights * (1 - scores)).sum() + max(negative_risk, 0.0)
    return risk, (
        negative_weights * (negative_risk >= 0) - positive_weights
    ) * scores * (1 - scores)


def _minimise_risk(
    entries: pa.ListArray,
    is_positive: np.ndarray,
    prior: float,
    weight_decay: np.ndarray,
) -> np.ndarray:
    rows = element_row_indices(entries.value_lengths().to_numpy())
    columns, strengths = (field.to_numpy() for field in entries.flatten().flatten())
    weights = np.zeros(len(weight_decay))
    velocity = np.zeros(len(weight_decay))
    rng = np.random.default_rng(0)
    for _ in range(_STEPS):
        masked_strengths = strengths * (rng.random(len(strengths)) >= _DROPOUT)
        logits = _BASE_LOGIT + np.bincount(
            rows, masked_strengths * weights[columns], len(is_positive)
        )
        _, logit_grads = non_negative_risk(logits, is_positive, prior)
        gradient = (
            np.bincount(columns, masked_strengths * logit_grads[rows], len(weights))
            / prior
            + weight_decay * weights
        )
        velocity = _MOMENTUM * velocity + gradient
        weights = np.maximum(weights - _STEP_SIZE * velocity, 0)
    return weights


def _select_discriminative_terms(
    examples: DataFrame, prior: float, size_ratio: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most overrepresented in toxic texts, sorted by hash, and their log-likelihood ratios."""
    partial_sums = map_batches(
        examples,
        _sum_strengths,
        "term bigint, toxic double, unlabelled double, toxic_texts double",
    )
    totals = partial_sums.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    observed = F.col("toxic")
    expected = (F.col("unlabelled") + 0.5) * size_ratio
    top_terms = (
        totals.filter(
            (F.col("toxic_texts") >= 2)
            & (observed > expected)
            & (prior * observed > _MIN_PRECISION * expected)
        )
        .select(
            "term",
            F.round(
                observed * F.log(observed / expected) - observed + expected, 6
            ).alias("evidence"),
        )
        .filter(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _sum_strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        text_indices, terms, strengths = _compute_term_strengths(
            extract_words(batch["text"])
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        encoded = pa.array(terms).dictionary_encode()
        measures = {
            "toxic": strengths * is_toxic,
            "unlabelled": strengths * ~is_toxic,
            "toxic_texts": is_toxic,
        }
        sums = {
            name: np.bincount(encoded.indices, values).astype(float)
            for name, values in measures.items()
        }
        yield pa.record_batch({"term": encoded.dictionary, **sums})


def _compute_term_strengths(
    words: Words, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return text index, term hash and strength (0 to 1) per text-term pair, optionally limited to `vocabulary`."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    stem_word_indices = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    stems = (
        pc.utf8_slice_codeunits(words.distinct.take(rows), 0, n)
        for rows, n in zip(stem_word_indices, STEM_LENGTHS)
    )
    word_indices = np.concatenate([np.arange(len(lengths)), *stem_word_indices])
    terms = np.concatenate(
        [~word_hashes(words.distinct), *map(word_hashes, stems)]
    ).view(np.int64)
    if vocabulary is not None:
        in_vocabulary = pc.is_in(terms, pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        word_indices = word_indices[in_vocabulary]
        terms = terms[in_vocabulary]
    distinct_terms, term_codes = np.unique(
        terms[np.argsort(word_indices, kind="stable")], return_inverse=True
    )

    terms_per_word = np.bincount(word_indices, minlength=len(lengths))
    terms_per_token = terms_per_word[words.codes]
    token_term_codes = term_codes[
        concat_ranges(counts_to_offsets(terms_per_word)[words.codes], terms_per_token)
    ]
    pairs, term_freqs = np.unique(
        np.repeat(words.text_numbers, terms_per_token) << 32 | token_term_codes,
        return_counts=True,
    )
    text_indices = pairs >> 32
    half_saturation = (
        _HALF_STRENGTH + _HALF_STRENGTH_PER_WORD * words.counts[text_indices]
    )
    return (
        text_indices,
        distinct_terms[pairs & 0xFFFFFFFF],
        term_freqs / (term_freqs + half_saturation),
    )
