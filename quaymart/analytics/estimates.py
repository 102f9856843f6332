"""Approximate aggregations using fixed-size sketches, for when exact results do not justify the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import month_key, utc_date
from quaymart.functions.money import fits_money_type, to_money, order_total
from quaymart.functions.web import login
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import create_scratch_folder

# 2**14 registers take at most 16 KB and give a standard error of 0.8%.
HLL_PRECISION = 14

# The rank error of an approximate quantile is at most 1/2000 of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The count error is at most 3.5/8192 of all hits, or 0.04%.
MAX_ITEMS_TRACKED = 6000

# Midpoint between the share that must be reported (1%) and the share that must be excluded (0.5%).
HEAVY_HITTER_MIN_SHARE = 0.0075


def build_daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Return one row per UTC day with the hit count and HyperLogLog sketches of IP addresses and logins."""
    return hits.groupBy(utc_date("time").alias("log_date")).agg(
        F.count("*").alias("hit_count"),
        F.hll_sketch_agg("ip", HLL_PRECISION).alias("ips"),
        F.hll_sketch_agg(login(), HLL_PRECISION).alias("users"),
    )


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly, yearly and all-time estimates.

    The input may have multiple rows per day because of late-arriving log lines.
    """
    period_sketches = sketches.selectExpr(
        "*",
        """stack(3, 'month', date_format(log_date, 'yyyyMM'), 'year', date_format(log_date, 'yyyy'), 'all', 'ALL')
           AS (period_type, period_ky)""",
    )
    return period_sketches.groupBy("period_type", "period_ky").agg(
        F.sum("hit_count").alias("hit_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("ips", "users")
        ),
    )


def approx_visitors(
    spark: SparkSession, source_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to Parquet and estimate distinct visitors per period from the stored sketches."""
    sketches = build_daily_visitor_sketches(Archive(spark, source_dir).hits())
    return estimate_visitors_by_period(
        overwrite_parquet(
            sketches,
            f"{summary_dir or create_scratch_folder(spark, 'summaries')}/daily_visitors",
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    # Rounding preserves order, so sketch the doubles and convert only the resulting quantiles to the money type.
    monthly_quantiles = (
        orders.filter(fits_money_type(order_total()) & F.isnotnull("order_date"))
        .groupBy("order_type", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(
                order_total(), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("cuts"),
        )
    )
    quantile_cols = (
        to_money(F.get("cuts", index)).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return monthly_quantiles.select(
        "order_type",
        month_key("month").alias("month_ky"),
        "order_count",
        *quantile_cols,
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per order type and month."""
    return estimate_order_value_quantiles(Archive(spark, source_dir).current_orders())


def find_heavy_hitters(
    hits: DataFrame, fields: tuple[str, ...], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find each field's values with an estimated share of at least `min_share`. Only sketches are shuffled."""
    top_k = int(1 / min_share) + 1
    sketch_entries_sql = ", ".join(
        f"'{name}', approx_top_k({name}, {top_k}, {MAX_ITEMS_TRACKED})"
        for name in fields
    )
    return (
        hits.selectExpr(
            "count(*) AS total_hits", f"map({sketch_entries_sql}) AS by_field"
        )
        .selectExpr("total_hits", "explode(by_field) AS (field_name, top)")
        .selectExpr(
            "field_name", "inline(top) AS (field_value, approx_count)", "total_hits"
        )
        .filter(
            F.isnotnull("field_value")
            & (F.col("approx_count") >= F.col("total_hits") * min_share)
        )
    )


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequent IP addresses, logins and requests in the web log, with approximate counts."""
    return find_heavy_hitters(
        Archive(spark, source_dir).hits(), ("ip", "username", "request")
    )
