"""Helpers for row comparison, change detection and hashing."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F


def as_struct(columns: Iterable[str]) -> Column:
    """Combine the columns into a struct. Struct comparison is exact and treats null fields as equal."""
    return F.expr(f"struct({', '.join(columns)})")


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def differs_from_previous(columns: Iterable[str], window: WindowSpec) -> Column:
    """Return true for the first row of a window partition and when `columns` differ from the previous row."""
    values = as_struct(columns)
    return ~values.eqNullSafe(F.lag(values).over(window))


def changed_columns(columns: Iterable[str], before: str) -> Column:
    """Return the comma-separated names of the columns that differ from their field in the struct `before`."""
    name_exprs = (f"IF({name} <=> {before}.{name}, NULL, '{name}')" for name in columns)
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hashes skip nulls, so null flags are hashed as well."""
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Catalyst inlines an ordinary expression into every filter that references it, and pushes those
    filters below repartitions. It does neither with the output of a generator.
    """
    return F.explode(F.array(expression))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
