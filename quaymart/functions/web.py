"""Column expressions for parsing web access log fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ANONYMOUS = "-"
UNKNOWN_DEVICE = "Unknown"
DEVICE_PATTERN = r"\(([^()]*)"


def device(user_agent: Column | str = "agent") -> Column:
    """Extract the user agent text between the first '(' and the next parenthesis; empty if there is no '('."""
    return F.coalesce(
        F.regexp_extract(user_agent, DEVICE_PATTERN, 1), F.lit(UNKNOWN_DEVICE)
    )


def login() -> Column:
    """Return the username, or null for anonymous visitors."""
    return F.expr(f"nullif(username, '{ANONYMOUS}')")


def has_status_class(first_digit: int) -> Column:
    return F.col("status").rlike(rf"\A{first_digit}[0-9]{{2}}\z")


def bytes_sent() -> Column:
    """Return the response size in bytes, or 0 if `size` is not one to twelve digits."""
    size = F.col("size")
    return F.when(size.rlike(r"\A[0-9]{1,12}\z"), size.try_cast("bigint")).otherwise(0)
