"""Bounded, deterministic training samples with deduplicated texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.llm.arrays import counts_to_offsets, concat_ranges
from quaymart.llm.columns import sanitize_text, deterministic_uniform
from quaymart.llm.tasks import apply_text_udf
from quaymart.llm.words import extract_words, hash_shingles, word_hashes
from quaymart.operators.ranking import top_n_per_group

_SHINGLE_WORDS = 5


def draw(ids: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` distinct rows by a hash of `doc_id`, excluding null ids."""
    n_distinct = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    # Pre-filter by hash to avoid sorting ids that would fall well outside the limit.
    candidates = ids.filter(
        F.isnotnull("doc_id")
        & (deterministic_uniform("doc_id") * n_distinct < 2 * limit + 100)
    )
    return (
        candidates.distinct()
        .orderBy(deterministic_uniform("doc_id"), *ids.columns)
        .limit(limit)
    )


def sample_texts(documents: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows of `ids` and join each to its document's full `text`.

    Only the sampled ids are broadcast, and only their texts are shuffled. Texts are deduplicated by MinHash,
    since a matching value indicates an exact duplicate or a likely near-duplicate.
    """
    texts = documents.select("doc_id", "text").join(
        F.broadcast(draw(ids, limit)), "doc_id"
    )
    hashed = texts.withColumns(
        {
            "text": sanitize_text("text"),
            "min_hash": apply_text_udf(texts, _min_hashes, "bigint"),
        }
    )
    deduplicated = top_n_per_group(
        hashed, ["min_hash"], [F.xxhash64("doc_id"), "text"], 1, "place"
    )
    return top_n_per_group(deduplicated, ["doc_id"], ["text"], 1, "place").select(
        *ids.columns, "text"
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, or the hash of the full text if it is shorter than one shingle."""
    words = extract_words(texts)
    shingle_hashes = hash_shingles(
        word_hashes(words.distinct)[words.codes], _SHINGLE_WORDS
    )
    counts = np.maximum(words.counts - _SHINGLE_WORDS + 1, 0)
    within_text_hashes = shingle_hashes[
        concat_ranges(counts_to_offsets(words.counts)[:-1], counts)
    ]
    min_hashes = word_hashes(texts)
    min_hashes[counts > 0] = np.minimum.reduceat(
        within_text_hashes, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return pa.array(min_hashes.view(np.int64))
