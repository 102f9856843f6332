"""Surrogate key generation without a global sort or a counting pass.

Every id hashes to one of N = NUM_KEY_BUCKETS buckets, and bucket b assigns the offsets b, b + N,
b + 2 * N and so on above the highest existing key. Keys are therefore unique and positive but not
contiguous, and are deterministic regardless of input partitioning or task retries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKET_COLUMN = "key_slot"

# Large enough that one bucket of a trillion-row table fits in a single task.
NUM_KEY_BUCKETS = 1 << 20


class KeySequence(NamedTuple):
    column: str
    highest_given: int = 0


def partition_by_key_bucket(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Repartition by key bucket. Windows over `(KEY_BUCKET_COLUMN, *id_columns)` need no further shuffle."""
    bucket = F.expr(f"pmod(xxhash64({', '.join(id_columns)}), {NUM_KEY_BUCKETS})")
    return df.withColumn(KEY_BUCKET_COLUMN, bucket).repartition(KEY_BUCKET_COLUMN)


def assign_surrogate_keys(
    bucketed: DataFrame, keys: KeySequence, unique_by: Sequence[str]
) -> DataFrame:
    """Assign a new key to each row whose key is null. The input must come from `partition_by_key_bucket`."""
    running_window = (
        Window.partitionBy(KEY_BUCKET_COLUMN)
        .orderBy(*unique_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    index_in_bucket = F.count_if(F.isnull(keys.column)).over(running_window) - 1
    new_key = (
        F.col(KEY_BUCKET_COLUMN)
        + index_in_bucket * NUM_KEY_BUCKETS
        + (keys.highest_given + 1)
    )
    return bucketed.withColumn(keys.column, F.coalesce(keys.column, new_key))
