"""Helpers for building small test inputs. All names, addresses and log lines in the tests are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quaymart.schemas import (
    BATCH_LOG,
    FILE_LINES,
    LEGACY_SCHEMAS,
    JOB_CONFIG,
    TABLES,
    VISIT_REVIEWS,
    Schema,
    to_ddl,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

ARCHIVE_SCHEMAS = {
    **{f"src_{table.name}": table.dated_schema for table in TABLES},
    **{f"legacy_{table.name}": schema for table, schema in LEGACY_SCHEMAS.items()},
    "weblog_lines": FILE_LINES,
    "portal_log_lines": FILE_LINES,
    "visit_reviews": VISIT_REVIEWS,
    "order_file_lines": FILE_LINES,
    "batch_log": {**BATCH_LOG, "logfile": "string"},
    "job_config": JOB_CONFIG,
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2021-03-01."""
    return date(2021, 2, 28) + timedelta(day_number)


def create_arrow_table(rows: list, schema: Schema) -> pa.Table:
    """Create an Arrow table from tuples in column order or from dicts, whose missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_dataframe(
    spark: SparkSession, rows: list, schema: Schema | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(create_arrow_table(rows, schema), to_ddl(schema))


def write_archive(folder: Path, **tables: list) -> str:
    """Write a Parquet archive and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARCHIVE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def order(order_num: int | None, extract_date: date, **overrides) -> dict:
    """Build an order row, defaulting to a delivered sale of product 1 by company 1 to customer 1."""
    defaults = {
        "order_type": "COMPANY_SALES",
        "buyer": 1,
        "seller": 1,
        "prod_id": 1,
        "qty": 2.0,
        "unit_price": 5.0,
    }
    lifecycle_fields = {
        "order_date": day(1),
        "delivery_status": "Delivered",
        "last_update_dt": extract_date,
    }
    return {
        "order_num": order_num,
        "extract_date": extract_date,
        **defaults,
        **lifecycle_fields,
        **overrides,
    }


def log_line(
    event_time: datetime | int = 0,
    user: str = "ada",
    ip: str = "192.0.2.1",
    agent: str = "Skiff (Desk)",
    status: int = 200,
) -> str:
    """Build a valid access log line. An integer `event_time` is seconds since the start of day 1, UTC."""
    timestamp = (
        event_time if isinstance(event_time, datetime) else timestamp_at(event_time)
    )
    return f'{ip} - {user} [{timestamp:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" {status} 512 - "{agent}"'


def timestamp_at(seconds: int) -> datetime:
    return datetime(2021, 3, 1) + timedelta(seconds=seconds)


def numbered(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)
