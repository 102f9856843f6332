"""Parse web server access logs in the combined log format.

    10.0.3.9 - ada.7 [05/Jan/2021:03:04:05 +0545] "GET /cart HTTP/1.1" 200 512 - "Skiff/5.0 (W9)"

Each line has ten fields separated by single spaces; the bracketed timestamp spans two of them.
Fields are either unquoted or double-quoted with embedded quotes doubled. Spark's CSV reader accepts
unclosed and stray quotes, so lines are first validated against a regex to catch truncated records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.rows import evaluate_once
from quaymart.functions.text import csv_quote_options, parse_csv_fields

LOG_FILE_GLOB = "weblog_*.log"

# Field names, in the order they appear in a log line.
FIELDS = (
    "ip",
    "identity",
    "username",
    "time",
    "time_zone",
    "request",
    "status",
    "size",
    "referer",
    "agent",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_REGEX = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^ "]*+)'
_LINE_REGEX = rf"\A{' '.join([_FIELD_REGEX] * len(FIELDS))}\z"
_CSV_OPTIONS = {"sep": " ", **csv_quote_options('"')}

# Reject signed years, years longer than four digits and year 0, which Spark's parser would accept.
_TIME_REGEX = r"\A\d\d/.../(?!0000)\d\d\d\d:\d\d:\d\d:\d\d [-+]\d\d\d\d\z"
_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Split each `line` into ten string columns, flagging lines that don't match as `malformed`.

    Empty fields become null; '-' is kept as a literal string.
    """
    fields = F.when(
        F.col("line").rlike(_LINE_REGEX), parse_csv_fields("line", FIELDS, _CSV_OPTIONS)
    )
    return lines_df.withColumn("fields", evaluate_once(fields)).selectExpr(
        *lines_df.columns,
        *(f"fields.{name}" for name in FIELDS),
        "fields IS NULL AS malformed",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed hit columns and a `reject_reason` (malformed, bad_time or null)."""
    raw_ts = F.expr("TRIM(LEADING '[' FROM time) || ' ' || tz_offset")
    parsed_ts = F.when(
        raw_ts.rlike(_TIME_REGEX), F.try_to_timestamp(raw_ts, F.lit(_TIME_FORMAT))
    )
    return (
        split_fields(lines_df)
        .withColumn("tz_offset", F.expr("TRIM(TRAILING ']' FROM time_zone)"))
        .withColumn("time", evaluate_once(parsed_ts))
        .selectExpr(
            "* EXCEPT (time_zone, malformed)",
            "CASE WHEN malformed THEN 'malformed' WHEN time IS NULL THEN 'bad_time' END AS reject_reason",
        )
    )


def parse_hits(lines_df: DataFrame) -> DataFrame:
    """Parse log lines and return only the valid hits."""
    return parse_lines(lines_df).filter("reject_reason IS NULL").drop("reject_reason")
