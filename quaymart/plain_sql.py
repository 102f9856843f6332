"""Reference implementations of the jobs in plain DuckDB SQL.

A job's reference query is `sql/<job>.sql` in the job's own package. The queries favour obvious
correctness over scalability, and the tests compare job output against them. They expect each archived
table as a view of the same name, and may use the definitions in `sources/sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).parent / "sources" / "sql" / "trusted_rows.sql"
_EXTRACTED_ROWS_PATH = _DEFINITIONS_PATH.with_name("extracted_rows.sql")


def _sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _read_annotation(job: Callable, label: str) -> list[str]:
    match = re.search(
        rf"^-- {label}: (.+)$", _sql_path(job).read_text(encoding="utf-8"), re.MULTILINE
    )
    return match.group(1).split(", ") if match else []


def exists(job: Callable) -> bool:
    return _sql_path(job).exists()


def with_definitions(query: str) -> str:
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def statement(job: Callable) -> str:
    query = with_definitions(_sql_path(job).read_text(encoding="utf-8"))
    if _read_annotation(job, "Reads extract files"):
        return f"{_EXTRACTED_ROWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
    return query


def unchecked_columns(job: Callable) -> list[str]:
    """Return the columns the reference query omits because their values are arbitrary, such as surrogate keys."""
    return _read_annotation(job, "Open columns")


def is_exact(job: Callable) -> bool:
    """Return whether the job has a reference query that reproduces all of its columns exactly."""
    return (
        exists(job)
        and not unchecked_columns(job)
        and not _read_annotation(job, "Floating point")
    )
