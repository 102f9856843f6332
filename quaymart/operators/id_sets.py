"""Filter wide rows by id without shuffling them."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymart.sources.scratch import discard, materialize

# Sentinel for null, greater than the word index of any 64-bit id.
_NULL_WORD_INDEX = 1 << 62


class IdSet:
    """An exact set of a bigint column's values, including null, stored as a bitmap of 64 consecutive ids per word.

    Spark knows the materialized size, so it can broadcast a small set before any rows are shuffled.
    A set never has more words than ids; one that is too large to broadcast falls back to a shuffle join.
    Exiting a `with` block releases its storage.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._word = F.coalesce(F.shiftright(column, 6), F.lit(_NULL_WORD_INDEX))
        self._bit = F.expr(f"shiftleft(1L, int(coalesce({column} & 63, 0)))")
        self._words = materialize(
            rows.groupBy(self._word.alias("id_word")).agg(
                F.bit_or(self._bit).alias("id_bits")
            )
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        discard(self._words)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return rows.join(self._words, self._holds_id(), "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return rows.join(self._words, self._holds_id(), "left_anti")

    def _holds_id(self) -> Column:
        return (F.col("id_word") == self._word) & (
            F.col("id_bits").bitwiseAND(self._bit) != 0
        )
