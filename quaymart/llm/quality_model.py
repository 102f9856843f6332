"""A document quality classifier trained with co-training (Blum and Mitchell, 1998).

One logistic regression model uses only a document's text, the other only its page metadata. In each round,
each model pseudo-labels its high-confidence documents as training data for the other. The metadata model
thus learns about unlabelled hosts, and the text model learns low-quality patterns seen only on bad hosts.
Both are calibrated on held-out labelled documents, and their predictions are combined in log-odds space.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.llm.arrays import element_row_indices, get_bytes_and_offsets, sigmoid
from quaymart.llm.columns import deterministic_uniform
from quaymart.llm.sampling import draw
from quaymart.llm.tasks import map_batches, apply_text_udf
from quaymart.llm.words import Words, extract_words, word_hashes
from quaymart.sources.scratch import discard, materialize

VIEWS = ("content", "metadata")

_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_LONGEST_WORD = 16
_GAP_CLASSES = 12
_WORD_BUCKETS = 128
_METADATA_BUCKETS = 512
_CONTENT_SIZE = len(_BYTE_CLASSES) + 1 + _LONGEST_WORD + _GAP_CLASSES + _WORD_BUCKETS
_PENALTIES = {"content": 0.01, "metadata": 4.0}


@dataclass(frozen=True)
class CoTraining:
    """Co-training settings. Training and calibration use at most `max_labelled` labelled documents in total.

    Round n gives each view at most `n * per_round` pseudo-labels, stratified to match the true labels
    and sampled from all documents that the other view predicts with at least the given `confidence`.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 2_000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for each view (intercept last) and the prior log-odds that a document is good."""

    weights: dict[str, np.ndarray]
    prior_logit: float

    def with_logits(self, features: DataFrame) -> DataFrame:
        """Add the `content_logit` and `metadata_logit` columns."""

        def add_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for view in VIEWS:
                    batch = batch.append_column(
                        f"{view}_logit",
                        pa.array(_feature_matrix(batch, view) @ self.weights[view]),
                    )
                yield batch

        schema = (
            f"{features.schema.toDDL()}, content_logit double, metadata_logit double"
        )
        return map_batches(features, add_logits, schema)


def page_metadata_columns() -> list[Column]:
    """Return the default metadata features: host, language, and a log-scale size bucket (two per doubling)."""
    return [F.col("source"), F.col("lang"), F.floor(2 * F.log2("n_chars"))]


def extract_quality_features(
    documents: DataFrame, metadata: Sequence[Column] | None = None
) -> DataFrame:
    """Materialize each row's `doc_id` and both feature views, about 200 bytes per row. Only this step reads text.

    `content` is computed from the full `text`, with null treated as empty. `metadata` hashes the given categorical
    columns, by default `page_metadata_columns`, with null as a separate category. Other columns are ignored.
    """
    buckets = [
        F.pmod(
            F.xxhash64(F.lit(f"{column_index}/{hash_index}"), category),
            F.lit(_METADATA_BUCKETS),
        )
        for column_index, category in enumerate(
            page_metadata_columns() if metadata is None else metadata
        )
        # Hash each category twice, so categories that collide in one bucket remain distinguishable.
        for hash_index in range(2)
    ]
    content = apply_text_udf(documents, _extract_content_features, "binary").alias(
        "content"
    )
    return materialize(
        documents.select(
            "doc_id", content, F.array(*buckets).cast("array<int>").alias("metadata")
        )
    )


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTraining = CoTraining()
) -> QualityModel:
    """Train on the output of `extract_quality_features` and labels `(doc_id, quality)`, where 1 is good and 0 is bad.

    Documents are deduplicated by their features, and conflicting labels resolve to bad. Null labels and
    labels with no matching document are ignored. With no labels, every document scores 0.5.
    """
    doc_labels = (
        labels.filter(F.isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    joined = features.join(
        F.broadcast(draw(doc_labels, config.max_labelled)), "doc_id", "left"
    )
    deduplicated = materialize(joined.groupBy(*VIEWS).agg(F.min("good").alias("good")))
    labelled = (
        deduplicated.filter(F.isnotnull("good"))
        .orderBy("good", deterministic_uniform(*VIEWS))
        .limit(config.max_labelled)
        .toArrow()
    )
    unlabelled = deduplicated.filter(F.isnull("good")).select(*VIEWS)

    is_calibration = np.arange(len(labelled)) % 4 == 1
    training = labelled.filter(~is_calibration)
    calibration = labelled.filter(is_calibration)
    positive_rate = (_label_vector(calibration).sum() + 1) / (len(calibration) + 2)

    def fit(pseudo_labels: dict[str, pa.Table]) -> QualityModel:
        examples = {
            view: pa.concat_tables(
                [training, pseudo_labels[view].cast(training.schema)]
            )
            for view in VIEWS
        }
        weights = {view: _fit_view(view, examples[view], calibration) for view in VIEWS}
        return QualityModel(weights, math.log(positive_rate / (1 - positive_rate)))

    model = fit(dict.fromkeys(VIEWS, training[:0]))
    for round_num in range(1, config.rounds + 1):
        quotas = {
            True: positive_rate * round_num * config.per_round,
            False: (1 - positive_rate) * round_num * config.per_round,
        }
        model = fit(
            _exchange_pseudo_labels(
                model.with_logits(unlabelled), quotas, config.confidence
            )
        )
    discard(deduplicated)
    return model


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, per-view scores, `score` and `kept` for every feature row, including duplicates.

    Each score is the probability that the document is good. Combining them relies on the co-training assumption
    that the views are conditionally independent given the class. A document exactly at the threshold is kept.
    """

    def to_probability(logit: Column) -> Column:
        return 1 / (1 + F.exp(-logit))

    score = to_probability(
        F.col("content_logit") + F.col("metadata_logit") - model.prior_logit
    )
    view_scores = (
        to_probability(F.col(f"{view}_logit")).alias(f"{view}_score") for view in VIEWS
    )
    meets_threshold = (score >= threshold).alias("kept")
    return model.with_logits(features).select(
        "doc_id", score.alias("score"), meets_threshold, *view_scores
    )


def _exchange_pseudo_labels(
    scored: DataFrame, quotas: dict[bool, float], confidence: float
) -> dict[str, pa.Table]:
    """For each view, uniformly sample the other view's high-confidence predictions using the per-class quotas."""
    unpivot_expr = "stack(2, 'content', metadata_logit, 'metadata', content_logit) AS (pupil, logit)"
    candidates = scored.selectExpr(*VIEWS, unpivot_expr).withColumn(
        "good", F.col("logit") > 0
    )
    confident = candidates.filter(
        F.abs("logit") >= math.log(confidence / (1 - confidence))
    )
    sample_rate = F.lit(0.0)
    for target_view, label, count in (
        confident.groupBy("pupil", "good").count().collect()
    ):
        sample_rate = F.when(
            (F.col("pupil") == target_view) & (F.col("good") == label),
            quotas[label] / count,
        ).otherwise(sample_rate)
    sampled = (
        confident.withColumn("draw", deterministic_uniform(*VIEWS))
        .filter(F.col("draw") < sample_rate)
        .toArrow()
        .sort_by("draw")
    )
    limit = round(sum(quotas.values()))
    return {
        view: sampled.filter(pc.field("pupil") == view).select([*VIEWS, "good"])[:limit]
        for view in VIEWS
    }


def _fit_view(view: str, examples: pa.Table, calibration: pa.Table) -> np.ndarray:
    """Fit one view's weights and calibrate them with Platt scaling."""
    weights = _fit_logistic_regression(
        _feature_matrix(examples, view), _label_vector(examples), _PENALTIES[view]
    )
    logits = _feature_matrix(calibration, view) @ weights
    labels = _label_vector(calibration)
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    slope, intercept = _fit_logistic_regression(
        np.column_stack([logits, np.ones(len(logits))]), targets, 0.1
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _fit_logistic_regression(
    matrix: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit using Newton's method with a ridge penalty. The intercept (last column) is only minimally regularized."""
    ridge = np.append(np.full(matrix.shape[1] - 1, penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        logits = matrix @ weights
        return np.logaddexp(0, logits).sum() - logits @ targets + ridge @ weights**2 / 2

    weights = np.zeros(matrix.shape[1])
    for _ in range(50):
        scores = sigmoid(matrix @ weights)
        gradient = matrix.T @ (scores - targets) + ridge * weights
        stddev = np.sqrt(scores * (1 - scores))[:, None]
        weighted_chunks = map(
            np.multiply, np.array_split(matrix, 16), np.array_split(stddev, 16)
        )
        step = np.linalg.solve(
            sum(chunk.T @ chunk for chunk in weighted_chunks) + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _label_vector(rows: pa.Table) -> np.ndarray:
    return rows["good"].to_numpy().astype(bool)


def _feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Build one view's feature matrix, with one row per document and a trailing intercept column of ones."""
    column = pa.table(rows)[view].combine_chunks()
    if view == "content":
        features = get_bytes_and_offsets(column)[0].reshape(-1, _CONTENT_SIZE) / 255
    else:
        features = np.zeros((len(rows), _METADATA_BUCKETS), bool)
        features[
            element_row_indices(column.value_lengths().to_numpy()),
            column.flatten().to_numpy(),
        ] = True
    return np.column_stack([features, np.ones(len(rows))])


def _extract_content_features(texts: pa.Array) -> pa.Array:
    """Compute four histograms per text: byte classes, word lengths, gaps between repeated words, and word hashes."""
    data, offsets = get_bytes_and_offsets(texts)
    words = extract_words(texts)
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _LONGEST_WORD) - 1
    buckets = (word_hashes(words.distinct) % _WORD_BUCKETS).astype(np.int64)
    histograms = [
        _normalized_histograms(
            np.diff(offsets), _CLASS_OF_BYTE[data], len(_BYTE_CLASSES) + 1
        ),
        _normalized_histograms(words.counts, lengths[words.codes], _LONGEST_WORD),
        _normalized_histograms(words.counts, _repeat_gaps(words), _GAP_CLASSES),
        _normalized_histograms(words.counts, buckets[words.codes], _WORD_BUCKETS),
    ]
    return pa.array(
        map(bytes, np.rint(255 * np.sqrt(np.hstack(histograms))).astype(np.uint8)),
        pa.binary(),
    )


def _normalized_histograms(
    counts: np.ndarray, bin_indices: np.ndarray, n_bins: int
) -> np.ndarray:
    bin_counts = np.bincount(
        element_row_indices(counts) * n_bins + bin_indices,
        minlength=len(counts) * n_bins,
    )
    return bin_counts.reshape(-1, n_bins) / np.maximum(counts, 1)[:, None]


def _repeat_gaps(words: Words) -> np.ndarray:
    """Return the capped bit length of each word's distance to its previous occurrence in the text, or 0 if none."""
    occurrences = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    positions = occurrences & 0xFFFFFFFF
    is_repeat = (np.diff(occurrences >> 32) == 0) & (
        np.diff(words.text_numbers[positions]) == 0
    )
    gaps = np.zeros(len(positions), np.int64)
    gaps[positions[1:][is_repeat]] = np.minimum(
        np.frexp(np.diff(positions)[is_repeat])[1], _GAP_CLASSES - 1
    )
    return gaps
