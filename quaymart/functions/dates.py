"""Calendar keys and UTC time buckets. All are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel `to_date` that marks the current version of a record.
OPEN_END_DATE = date(9999, 12, 30)

# Default as-of business date for reports.
REPORTING_DAY = date(2022, 7, 4)

LOOKBACK_DAYS = 2

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, interpreting the naive `timestamp` as UTC."""
    return F.expr(f"TIMESTAMP '{timestamp.isoformat()}Z'")


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def between_dates(column: str, start_date: date, end_date: date) -> Column:
    return F.col(column).between(date_literal(start_date), date_literal(end_date))


def is_recently_updated(as_of: date, days: int = LOOKBACK_DAYS) -> Column:
    """Return true if a row was updated after `as_of` minus `days`, or null if it has no update date."""
    return F.col("last_update_dt") > date_literal(as_of - timedelta(days))


def month_key(day: Column | str) -> Column:
    return F.date_format(day, "yyyyMM")


def quarter_key(day: Column | str) -> Column:
    return (F.year(day) * 100 + F.quarter(day)).cast("string")


def half_year_key(day: Column | str) -> Column:
    return (F.year(day) * 100 + F.when(F.quarter(day) <= 2, 1).otherwise(2)).cast(
        "string"
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
