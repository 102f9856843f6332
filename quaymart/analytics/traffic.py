"""Web shop traffic analytics: activity by country and day, sessions and the checkout funnel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import month_key, utc_date
from quaymart.functions.web import bytes_sent, has_status_class, login
from quaymart.operators.lookups import lookup, with_buyer
from quaymart.operators.sessions import (
    GAP_SECONDS,
    number_sessions,
    session_time_bucket,
    with_session_no,
)
from quaymart.plans.reports import hits_by_country, country_sort_order
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize

# A daily spike needs at least this many server errors and an error rate above this multiple of the baseline rate.
SPIKE_MIN_ERRORS = 5
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 7

DAYS_BEFORE_ORDER = 7

# Request prefixes for the three steps of the checkout funnel.
VIEW = "GET /product/"
CART = "GET /cart"
CHECKOUT = "POST /checkout"


def country_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries by web hits, attributing each hit to the countries of the parties that use its login.

    Only the ranking runs in a single task, on one row per country.
    """
    archive = Archive(spark, source_dir)
    country_hits = hits_by_country(archive.hits(), archive.current_parties())
    return country_hits.withColumn(
        "activity_rank", F.row_number().over(Window.orderBy(*country_sort_order()))
    )


def aggregate_daily_traffic(hits: DataFrame) -> DataFrame:
    """Aggregate daily traffic and flag error spikes against the prior week. The window has one row per day."""
    daily_totals = hits.groupBy(utc_date("time").alias("log_date")).agg(
        F.count("*").alias("hit_count"),
        F.count_distinct(login()).alias("user_count"),
        F.count_if(has_status_class(4)).alias("client_errors"),
        F.count_if(has_status_class(5)).alias("server_errors"),
        F.sum(bytes_sent()).alias("bytes_sent"),
    )
    baseline_window = Window.orderBy(F.unix_date("log_date")).rangeBetween(
        -SPIKE_BASELINE_DAYS, -1
    )
    baseline_hits, baseline_errors = (
        F.sum(name).over(baseline_window).cast("decimal(19,0)")
        for name in ("hit_count", "server_errors")
    )
    # Cross-multiply the rates so that rounding never flags a rate of exactly SPIKE_FACTOR times the baseline.
    errors = F.col("server_errors")
    is_spike = (errors >= SPIKE_MIN_ERRORS) & (
        errors * baseline_hits > baseline_errors * F.col("hit_count") * SPIKE_FACTOR
    )
    return daily_totals.withColumn("error_spike", F.coalesce(is_spike, F.lit(False)))


def weblog_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hits, users, errors and bytes per UTC day, flagging spikes in server errors."""
    return aggregate_daily_traffic(Archive(spark, source_dir).hits())


def sessionize_by_login(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    sort_key = F.struct("time", "file_name", "line_no", "request")
    hit_buckets = materialize(
        hits.filter(login().isNotNull())
        .groupBy("username", session_time_bucket(gap_seconds), "ip")
        .agg(
            F.count("*").alias("hits"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .selectExpr("*", "first.time AS first_time", "last.time AS last_time")
    )
    return (
        with_session_no(hit_buckets, "username", gap_seconds)
        .groupBy("username", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("hits").alias("hit_count"),
            F.count_distinct("ip").alias("ip_count"),
            F.expr("min(first).request AS first_request"),
            F.expr("max(last).request AS last_request"),
        )
    )


def weblog_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize hits by login, starting a new session after more than 30 minutes of inactivity."""
    return sessionize_by_login(Archive(spark, source_dir).hits())


def compute_funnel(hits: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Count sessions per month and how many reached the product view, cart and checkout steps in order.

    Only the earliest view and the earliest cart request after it are needed, since they leave the most time
    for the next step. Timestamps have one-second resolution, which bounds the set of cart times per bucket.
    """

    def get_step_time(request_prefix: str) -> Column:
        return F.when(F.col("request").startswith(request_prefix), F.col("time"))

    hit_buckets = (
        hits.filter(login().isNotNull())
        .groupBy("username", session_time_bucket(gap_seconds))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.min(get_step_time(VIEW)).alias("view"),
            F.collect_set(get_step_time(CART)).alias("carts"),
            F.max(get_step_time(CHECKOUT)).alias("checkout"),
        )
    )
    sessions = (
        number_sessions(hit_buckets, "username", gap_seconds)
        .withColumn(
            "view", F.min("view").over(Window.partitionBy("username", "session_no"))
        )
        .groupBy("username", "session_no")
        .agg(
            F.min("session_start").alias("start"),
            F.min("view").alias("view"),
            F.expr("min(array_min(filter(carts, cart -> cart > view))) AS cart"),
            F.max("checkout").alias("checkout"),
        )
    )
    return sessions.groupBy(month_key(utc_date("start")).alias("month_ky")).agg(
        F.count("*").alias("visit_count"),
        F.count("view").alias("viewed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("checkout") > F.col("cart")).alias("checked_out"),
    )


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly session counts for the funnel from product view to cart to checkout."""
    return compute_funnel(Archive(spark, source_dir).hits())


def compute_activity_before_orders(
    orders: DataFrame, parties: DataFrame, hits: DataFrame, lookback_days: int
) -> DataFrame:
    """Aggregate hits by each order's buyer login, from `lookback_days` days before the order through the order date.

    Activity is pre-aggregated per login and candidate order date. Orders are then joined on that
    key, which avoids a many-to-many join between orders and hits for high-volume logins.
    """
    rolling_activity = (
        hits.groupBy(
            F.col("username").alias("login_name"), utc_date("time").alias("day")
        )
        .agg(F.count("*").alias("hits"), F.max("time").alias("last_hit"))
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS days_later")
        .groupBy("login_name", F.date_add("day", "days_later").alias("order_date"))
        .agg(
            F.sum("hits").alias("hit_count"),
            F.count("*").alias("active_days"),
            F.max("last_hit").alias("last_hit"),
        )
    )
    orders_with_login = (
        with_buyer(
            orders.filter("(is_purchase OR is_sale) AND order_date IS NOT NULL"),
            parties,
        )
        .selectExpr("order_num", "order_date", "buyer_login AS login_name")
        .filter("login_name IS NOT NULL")
    )
    return (
        lookup(orders_with_login, rolling_activity, ["login_name", "order_date"])
        .fillna({"hit_count": 0, "active_days": 0})
        .select("order_num", "login_name", "hit_count", "active_days", "last_hit")
    )


def visits_before_order(
    spark: SparkSession, source_dir: str, lookback_days: int = DAYS_BEFORE_ORDER
) -> DataFrame:
    """Return the buyer's web shop activity in the lookback period before each order (one week by default)."""
    archive = Archive(spark, source_dir)
    return compute_activity_before_orders(
        archive.current_orders(),
        archive.current_parties(),
        archive.hits(),
        lookback_days,
    )
