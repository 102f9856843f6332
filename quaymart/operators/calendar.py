"""Date dimension used by reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import (
    between_dates,
    timestamp_ntz_literal,
    date_literal,
    half_year_key,
    month_key,
    quarter_key,
)

# The data mart's calendar range and business hours.
FIRST_DAY = date(2019, 1, 1)
DAYS = 3650
OPENING_TIME = "07:00:00"
CLOSING_TIME = "21:00:00"

LAST_DAY = FIRST_DAY + timedelta(DAYS - 1)


def in_calendar(column: str) -> Column:
    return between_dates(column, FIRST_DAY, LAST_DAY)


def day_range(
    spark: SparkSession, start_date: date, end_date: date, date_column: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.col("id").cast("int")).alias(date_column)
    )


def period_columns(day: Column) -> dict[str, Column]:
    return {
        "day_ky": F.date_format(day, "yyyyMMdd"),
        "month_ky": month_key(day),
        "month_desc": F.date_format(day, "MMMM"),
        "month_start_date": F.trunc(day, "month"),
        "month_end_date": F.last_day(day),
        "quarter_ky": quarter_key(day),
        "year_ky": F.year(day),
        "half_year_ky": half_year_key(day),
    }


def build_calendar(
    spark: SparkSession,
    run_time: datetime,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Build the date dimension: one row per day, with its month, quarter, half-year and year keys."""
    day = F.col("id")
    return day_range(spark, start_date, end_date, "id").withColumns(
        {
            **period_columns(day),
            "day_start_time": F.concat(day.cast("string"), F.lit(f" {OPENING_TIME}")),
            "day_end_time": F.concat(day.cast("string"), F.lit(f" {CLOSING_TIME}")),
            "open_close_cd": F.lit(1),
            "row_insrt_tms": timestamp_ntz_literal(run_time),
            "row_updt_tms": timestamp_ntz_literal(run_time),
        }
    )


def with_calendar(df: DataFrame, calendar: DataFrame, date_column: str) -> DataFrame:
    """Join the calendar, dropping rows dated outside its range. The calendar is small enough to broadcast."""
    return df.join(
        F.broadcast(calendar.withColumnRenamed("id", date_column)), date_column
    )
