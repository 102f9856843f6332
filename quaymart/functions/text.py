"""Helpers for CSV line parsing, text hashing, SQL quoting and glob escaping."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_quote_options(quote: str) -> dict[str, str]:
    """Return CSV options for fields enclosed in `quote`, with embedded quotes escaped by doubling."""
    # If unset, charToEscapeQuoteEscaping is NUL, and the parser drops NULs from values containing a quote.
    return {"quote": quote, "escape": quote, "charToEscapeQuoteEscaping": quote}


def parse_csv_fields(
    line_column: str, field_names: Iterable[str], csv_options: dict[str, str]
) -> Column:
    """Parse a CSV line into a struct of unquoted fields. The line must have exactly the given fields."""
    # The CSV parser drops a leading byte order mark and a trailing NUL, so pad both ends with dummy fields.
    separator = csv_options["sep"]
    padded = F.concat(F.lit(f"-{separator}"), line_column, F.lit(f"{separator}-"))
    return F.from_csv(
        padded,
        ", ".join(f"{name} string" for name in ("spare_1", *field_names, "spare_2")),
        csv_options,
    )


def text_digest(column: str) -> Column:
    """Return the 32-byte SHA-256 digest used in place of the full text in shuffles and stored state."""
    return F.unhex(F.sha2(column, 256))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
