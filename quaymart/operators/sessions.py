"""Sessionize each visitor's hits by inactivity gap.

Hits in a time bucket no longer than the gap always belong to the same session. Pre-aggregating them leaves
at most 48 rows per visitor per day, so even a bot that dominates the log fits in one window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import time_bucket

GAP_SECONDS = 1800


def session_time_bucket(gap_seconds: int = GAP_SECONDS) -> Column:
    return time_bucket("time", gap_seconds).alias("slot")


def build_partial_sessions(
    hits: DataFrame, visitor_column: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate hits by visitor and time bucket into `session_start`, `session_end` and `hit_count`."""
    return hits.groupBy(visitor_column, session_time_bucket(gap_seconds)).agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.count("*").alias("hit_count"),
    )


def number_sessions(
    intervals: DataFrame, visitor_column: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Add `session_no` to time intervals. Intervals that overlap or are at most `gap_seconds` apart share a session."""
    visitor_window = Window.partitionBy(visitor_column).orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = F.unix_seconds("session_start") - F.unix_seconds(previous_end)
    return (
        intervals.withColumn(
            "opens", F.coalesce(idle_seconds > gap_seconds, F.lit(True))
        )
        .withColumn("session_no", F.count_if("opens").over(visitor_window))
        .drop("opens")
    )


def merge_sessions(
    intervals: DataFrame, visitor_column: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Merge partial or previously computed sessions into complete sessions."""
    return (
        number_sessions(intervals, visitor_column, gap_seconds)
        .groupBy(visitor_column, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hit_count").alias("hit_count"),
        )
        .drop("session_no")
    )


def with_session_no(
    aggregated: DataFrame, visitor_column: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Add `session_no` to aggregates at visitor and `slot` grain or finer that have `first_time` and `last_time`."""
    intervals = aggregated.groupBy(visitor_column, "slot").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
    )
    numbered = number_sessions(intervals, visitor_column, gap_seconds).select(
        visitor_column, "slot", "session_no"
    )
    return aggregated.join(numbered, [visitor_column, "slot"])
