"""Streaming jobs for access logs. Files may arrive in any order, but each must be placed in the inbox atomically."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import SECONDS_PER_DAY, utc_date, utc_hour_start
from quaymart.functions.text import text_digest
from quaymart.functions.web import device
from quaymart.operators.sessions import (
    GAP_SECONDS,
    build_partial_sessions,
    merge_sessions,
)
from quaymart.operators.sets import merge_totals
from quaymart.plans.weblog import WebLog
from quaymart.schemas import HIT
from quaymart.sources.access_log import LOG_FILE_GLOB, parse_hits
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize, materialized
from quaymart.sources.tables import PartitionSpec
from quaymart.sources.text_files import stream_lines
from quaymart.streaming.job import NO_FILE_AGE_LIMIT, StreamJob
from quaymart.streaming.replay import replay_log_files

# A backlog of logs is processed in micro-batches of this size, each of which stays committed if the next fails.
MAX_BATCH_BYTES = 1 << 40


def _quarter_partition_spec(timestamp_column: str) -> PartitionSpec:
    """Return a spec for 90-day partitions, so that even late data affects only the last one or two."""
    return PartitionSpec(
        "period", f"floor(unix_seconds({timestamp_column}) / {90 * SECONDS_PER_DAY})"
    )


class LogJob(StreamJob):
    def arrivals(self) -> DataFrame:
        return stream_lines(
            self.spark,
            self.inbox,
            LOG_FILE_GLOB,
            maxBytesPerTrigger=MAX_BATCH_BYTES,
            **NO_FILE_AGE_LIMIT,
        )


class WebLogIngest(LogJob):
    """Appends each file's hits to the web log, and its other lines to the quarantine, exactly once."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.weblog = WebLog(spark, f"{self.folder}/weblog")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weblog.append(batch_df, batch_id, datetime.now(UTC).replace(tzinfo=None))

    def result(self) -> DataFrame:
        return self.weblog.hits().selectExpr("file_name", *HIT)


class HourlyDevices(LogJob):
    """Counts hits per device and UTC hour. Late-arriving lines are counted by event time."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        schema = {
            "hour_start": "timestamp",
            "used_device": "string",
            "hit_count": "bigint",
        }
        self.counts = self.table(
            "counts", schema, _quarter_partition_spec("hour_start")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = {"hour_start": utc_hour_start("time"), "used_device": device()}
        counts_df = (
            parse_hits(batch_df)
            .withColumns(group_keys)
            .groupBy(*group_keys)
            .agg(F.count("*").alias("hit_count"))
        )
        with materialized(counts_df) as incoming_df:
            affected_partitions = self.counts.parts_of(incoming_df)
            totals_df = merge_totals(
                [self.counts.read(batch_id - 1, affected_partitions), incoming_df],
                list(group_keys),
            )
            self.counts.replace_parts(affected_partitions, totals_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class CountryTraffic(LogJob):
    """Counts hits per UTC day and country, deduplicating log lines within and across micro-batches."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, parties: DataFrame
    ):
        super().__init__(spark, inbox, folder)
        self.holders = parties.groupBy("login_name", "country").agg(
            F.count("*").alias("holders")
        )
        daily_partition_spec = PartitionSpec("day", "unix_date(log_date)")
        self.seen = self.appended_table(
            "seen_lines", {"log_date": "date", "digest": "binary"}, daily_partition_spec
        )
        self.counts = self.table(
            "counts", {"log_date": "date", "country": "string", "hit_count": "bigint"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = parse_hits(batch_df).select(
            utc_date("time").alias("log_date"),
            text_digest("line").alias("digest"),
            "username",
        )
        with materialized(lines_df.distinct()) as incoming_df:
            # Duplicate lines share a date, so read digests only from the partitions for the incoming dates.
            seen_df = self.seen.read(batch_id - 1, self.seen.parts_of(incoming_df))
            with materialized(
                incoming_df.join(seen_df, "digest", "left_anti")
            ) as new_lines_df:
                self.seen.append(self.seen.gathered_by_part(new_lines_df), batch_id)
                totals_df = merge_totals(
                    [self.counts.read(batch_id - 1), self.matches(new_lines_df)],
                    ["log_date", "country"],
                )
                self.counts.replace(totals_df, batch_id)

    def matches(self, lines_df: DataFrame) -> DataFrame:
        """Attribute hits to countries by login. Lines are pre-aggregated per login and day to avoid join skew."""
        login_counts_df = lines_df.groupBy("log_date", "username").agg(
            F.count("*").alias("lines")
        )
        return login_counts_df.join(
            self.holders, F.expr("username = login_name")
        ).selectExpr("log_date", "country", "lines * holders AS hit_count")

    def result(self) -> DataFrame:
        return self.counts.read()


class AddressSessions(LogJob):
    """Sessionizes hits by client IP address. A late-arriving line may extend a session or merge two."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.sessions = self.table(
            "sessions",
            {
                "ip": "string",
                "session_start": "timestamp",
                "session_end": "timestamp",
                "hit_count": "bigint",
            },
            _quarter_partition_spec("session_end"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            build_partial_sessions(
                parse_hits(batch_df).filter("ip IS NOT NULL"), "ip"
            ).drop("slot")
        ) as incoming_df:
            # A session that ended more than the inactivity gap before the earliest incoming hit cannot change.
            cutoff_df = incoming_df.selectExpr(
                f"timestamp_seconds(unix_seconds(min(session_start)) - {GAP_SECONDS})"
            )
            candidates_df = self.sessions.read(batch_id - 1).filter(
                F.col("session_end") >= cutoff_df.scalar()
            )
            affected_partitions = self.sessions.parts_of(
                candidates_df.unionByName(incoming_df)
            )
            merged_df = merge_sessions(
                self.sessions.read(batch_id - 1, affected_partitions).unionByName(
                    incoming_df
                ),
                "ip",
            )
            self.sessions.replace_parts(affected_partitions, merged_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_weblog_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the web log after streaming all log files, restarting the job partway through."""
    return replay_log_files(Archive(spark, source_dir), WebLogIngest)


def stream_hourly_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hits per device and hour after streaming all log files."""
    return replay_log_files(Archive(spark, source_dir), HourlyDevices)


def stream_country_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated daily hits per country after streaming all log files."""
    archive = Archive(spark, source_dir)
    parties = materialize(archive.current_parties().select("login_name", "country"))
    return replay_log_files(archive, partial(CountryTraffic, parties=parties))


def stream_weblog_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions per client IP address after streaming all log files."""
    return replay_log_files(Archive(spark, source_dir), AddressSessions)
