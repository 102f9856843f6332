"""Ranks, running totals and medians for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.sources.scratch import materialize


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add each named value's running total, and its group's grand total as `<name>_overall`.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    about evenly, and each partition's running total is offset by the totals of the preceding
    partitions. `order_by` must be unique within a group, and `group_by` must not be null.
    """
    # Range boundaries are sampled, so materialize the rows to keep them stable.
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, "range"]

    group_window = Window.partitionBy(*group_by).orderBy("range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_before"
                )
                for name in values
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in values
            ),
        )
    )
    if not group_by:
        # Safe to broadcast: there is only one row per shuffle partition.
        offsets = F.broadcast(offsets)

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, partition_keys).select(
        *rows.columns,
        *(
            (F.col(f"{name}_before") + F.sum(value).over(running_window)).alias(name)
            for name, value in values.items()
        ),
        *(f"{name}_overall" for name in values),
    )


def with_random_position(rows: DataFrame, seed: int, position_column: str) -> DataFrame:
    """Number distinct rows from 1 in a pseudo-random order determined only by their values and the seed."""
    hashed = rows.withColumn(
        "draw", F.xxhash64(F.lit(seed).cast("bigint"), *rows.columns)
    )
    return with_running_totals(
        hashed, ["draw", *rows.columns], **{position_column: F.lit(1)}
    ).select(*rows.columns, position_column)


def exact_median(rows: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute the `median` of each group's non-null values, averaging the middle two if the count is even."""
    value_counts = (
        rows.filter(F.isnotnull(column))
        .groupBy(*group_by, column)
        .agg(F.count("*").alias("times"))
    )
    cumulative_counts = with_running_totals(
        value_counts, [column], group_by, upto=F.col("times")
    )
    middle_values = cumulative_counts.filter(
        "2 * upto >= upto_overall AND 2 * (upto - times) <= upto_overall"
    )
    return middle_values.groupBy(*group_by).agg(F.avg(column).alias("median"))


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
