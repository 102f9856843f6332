"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / (1 << 53)


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold_index`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)
