"""Detect visits that deviate from a user's baseline and may indicate account takeover.

Each visit has three features: its starting hour, device and IP address. A feature's *typicality* is the
fraction of the user's visits whose value is at least as rare. Values are never atypical for a user who
changes them on every visit or has very few visits, so no minimum history is required.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.functions.dates import SECONDS_PER_HOUR, time_bucket
from quaymart.functions.web import device, login
from quaymart.operators.sessions import number_sessions, session_time_bucket
from quaymart.operators.sets import union_all
from quaymart.schemas import FILE_LINES, VISIT_REVIEWS
from quaymart.sources.access_log import LOG_FILE_GLOB, parse_hits
from quaymart.sources.archive import Archive
from quaymart.sources.text_files import name_matches

# Visits starting within this many hours of each other count as the same time of day.
HOUR_WINDOW_RADIUS = 2

# A feature deviates from the user's baseline at or below this typicality.
TRAIT_DEVIATION_THRESHOLD = 0.2

# A visit is anomalous if the product of its three typicalities is at most this and at least two features deviate.
ANOMALY_THRESHOLD = 0.01


def build_visits(hits: DataFrame) -> DataFrame:
    """Sessionize hits per user, taking the UTC hour, device and IP address from each session's first hit."""
    partial_sessions = (
        hits.filter(login().isNotNull())
        .groupBy("username", session_time_bucket())
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("hit_count"),
            F.min(F.struct("time", device().alias("device"), "ip")).alias("first"),
        )
    )
    return (
        number_sessions(partial_sessions, "username")
        .groupBy("username", "session_no")
        .agg(
            F.min("session_start").alias("visit_start"),
            F.max("session_end").alias("visit_end"),
            F.sum("hit_count").alias("hit_count"),
            F.expr("min(first).device AS device"),
            F.expr("min(first).ip AS ip"),
        )
        .withColumn(
            "hour",
            F.pmod(time_bucket("visit_start", SECONDS_PER_HOUR), F.lit(24)).cast("int"),
        )
    )


def _count_visits_in_hour_window() -> Column:
    hour_window = Window.partitionBy("username").orderBy("hour")
    # Wrap around midnight so 23:00 counts as close to 01:00.
    return sum(
        F.count("*").over(
            hour_window.rangeBetween(
                offset - HOUR_WINDOW_RADIUS, offset + HOUR_WINDOW_RADIUS
            )
        )
        for offset in (-24, 0, 24)
    )


def score_visits(visits: DataFrame) -> DataFrame:
    """Add `login_visits`, `typicality`, `departs_in` (the deviating features) and the `unusual` flag.

    The 30-minute session gap keeps window partitions small, even for the most active user.
    """
    similar_counts = {
        "hour": _count_visits_in_hour_window(),
        "device": F.count("*").over(Window.partitionBy("username", "device")),
        "address": F.count("*").over(Window.partitionBy("username", "ip")),
    }
    user_window = Window.partitionBy("username")
    scored = visits.withColumns(
        {f"{feature}_alike": count for feature, count in similar_counts.items()}
    ).withColumns(
        {
            f"{feature}_share": F.cume_dist().over(
                user_window.orderBy(f"{feature}_alike")
            )
            for feature in similar_counts
        }
    )
    deviations = F.array_compact(
        F.array(
            *(
                F.when(F.col(f"{feature}_share") <= TRAIT_DEVIATION_THRESHOLD, feature)
                for feature in similar_counts
            )
        )
    )
    typicality = F.expr(" * ".join(f"{feature}_share" for feature in similar_counts))
    return scored.select(
        *visits.columns,
        F.count("*").over(user_window).alias("login_visits"),
        typicality.alias("typicality"),
        F.array_join(deviations, ",").alias("departs_in"),
        ((typicality <= ANOMALY_THRESHOLD) & (F.size(deviations) >= 2)).alias(
            "unusual"
        ),
    )


def unusual_login_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every visit against its user's baseline and flag anomalies."""
    return score_visits(build_visits(Archive(spark, source_dir).hits()))


def with_verdicts(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the majority `verdict` (owner or takeover) from reviews of each visit's hits, or null if tied or unreviewed.

    Uses a union and a per-user window to avoid a range join comparing each review with all of the user's visits.
    """
    epoch_seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', seen_at)"
    votes = reviews.groupBy(
        "username", F.expr(f"timestamp_seconds({epoch_seconds}) AS moment")
    ).agg(
        F.expr("count_if(verdict = 'takeover') - count_if(verdict = 'owner') AS lead")
    )
    time_window = Window.partitionBy("username").orderBy("moment")
    net_votes = F.sum(F.when(F.col("moment") <= F.col("busy_until"), F.col("lead")))
    vote_margin = net_votes.over(Window.partitionBy("username", "busy_until"))
    return (
        union_all([scored.withColumn("moment", F.col("visit_start")), votes])
        .withColumn("busy_until", F.max("visit_end").over(time_window))
        .select(
            *scored.columns,
            F.when(vote_margin > 0, "takeover")
            .when(vote_margin < 0, "owner")
            .alias("verdict"),
        )
        .filter(F.isnotnull("visit_start"))
    )


def reviewed_portal_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score ordering portal visits independently of reviews, then add the help desk's verdicts."""
    archive = Archive(spark, source_dir)
    hits = parse_hits(
        archive.read("portal_log_lines", FILE_LINES).filter(name_matches(LOG_FILE_GLOB))
    )
    return with_verdicts(
        score_visits(build_visits(hits)), archive.read("visit_reviews", VISIT_REVIEWS)
    )
