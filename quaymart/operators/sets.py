"""Helpers for unioning and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_totals(totals: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine tables of partial totals, summing every non-key column."""
    combined = union_all(totals)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name not in keys)
    )


def repartition_without_coalescing(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition without letting Spark coalesce small partitions, for work that costs more than its input size suggests."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )
