"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quaymart.functions.rows import unique_column_name
from quaymart.llm.arrays import (
    counts_to_offsets,
    element_row_indices,
    pack_bits,
    concat_ranges,
    get_bytes_and_offsets,
    unpack_bits,
)
from quaymart.llm.pivot_tables import CELL_SIZE, find_edges_within_radius
from quaymart.llm.tasks import apply_text_udf
from quaymart.llm.words import split_on_whitespace
from quaymart.operators.graphs import connected_components
from quaymart.operators.lookups import salted_lookup
from quaymart.operators.ranking import top_n_per_group
from quaymart.sources.scratch import discard, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BITS_OF_BYTE = unpack_bits(np.arange(256))[:, :8].astype(np.int64)


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words is a single shingle; one with no words has fingerprint zero.
    """
    words, word_counts = split_on_whitespace(pc.ascii_lower(texts))
    data, offsets = get_bytes_and_offsets(pc.binary_replace_slice(words, 0, 0, " "))
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_words = concat_ranges(counts_to_offsets(word_counts)[:-1], shingle_counts)
    text_indices = element_row_indices(shingle_counts)
    spans = zip(
        memoryview(offsets[first_words] + 1),
        memoryview(offsets[first_words + widths[text_indices]]),
    )
    buffer = data.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    bit_counts = [
        np.bincount(text_indices << 8 | byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        pack_bits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(np.int64)
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Texts are scanned once and never shuffled, and fingerprints are deduplicated before the search. Null, empty
    and blank texts have fingerprint zero and are grouped normally. Duplicate rows are preserved.
    Rows with null ids still connect other rows; `component_id` is null only if all ids in the component are null.
    Other columns are ignored.
    """
    labelled = _assign_components(documents, shingle_words, max_distance, cell_size)
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_lookup(labelled, component_ids, ["component"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `near_duplicate_groups`.

    Keeps the row with the smallest id, nulls last. Ties are broken by a hash of the text,
    then by a hash of the other columns.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    key_col = unique_column_name(documents, "row_key")
    rank_col = unique_column_name(documents, "place")
    representatives = (
        _assign_components(documents, shingle_words, max_distance, cell_size)
        .groupBy("component")
        .agg(F.min_by(F.concat_ws(":", "doc_id", "text_hash"), sort_key).alias(key_col))
    )
    keyed = documents.withColumn(
        key_col, F.concat_ws(":", "doc_id", F.xxhash64("text"))
    )
    non_text_cols = F.struct(
        *(
            F.col(f"`{name.replace('`', '``')}`")
            for name in documents.drop("text").columns
        )
    )
    deduplicated = top_n_per_group(
        keyed, [key_col], [F.xxhash64(non_text_cols.cast("string"))], 1, rank_col
    )
    # A semi-join would be pushed below the window, which would then shuffle the texts a second time.
    return deduplicated.join(representatives.select(key_col), key_col).drop(
        key_col, rank_col
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return a materialized DataFrame with each row's id, text hash, fingerprint and `component` label."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        documents, partial(simhashes, shingle_words=shingle_words), "bigint"
    ).alias("fingerprint")
    hashed = materialize(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    edges = find_edges_within_radius(
        hashed.select("fingerprint").distinct(), max_distance, cell_size
    )
    components = connected_components(edges)
    joined = salted_lookup(
        hashed,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "doc_id",
    )
    labelled = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    discard(hashed, edges, components)
    return labelled
