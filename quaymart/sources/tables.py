"""Versioned Parquet tables that are updated in batches without modifying the files that readers are using.

A table is an ordinary partitioned dataset, `batch_id=<n>/[<partition>=<value>/]*.parquet`, written by Spark's
own writer. A batch is committed by pointing the one-line file `_current` at its completed folder. The prior
pointer is retained as `_previous`, to support reads during an uncommitted batch and batch retries.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.text import escape_glob, quote_identifier, sql_string_literal
from quaymart.operators.id_sets import IdSet
from quaymart.schemas import Schema, conform, to_ddl, empty_dataframe, empty_table_sql
from quaymart.sources.files import Folder
from quaymart.sources.outputs import observe_metrics, prepare_output_path

_CURRENT, _PREVIOUS = "_current", "_previous"

# Files from earlier batches are retained until cleanup, so their storage cost accumulates.
_COMPRESSION = "zstd"


class PartitionSpec(NamedTuple):
    """A partition column and the SQL expression that derives it. Values must be a bounded set of integers."""

    column: str
    expression: str


class _Pointer(NamedTuple):
    batch_id: int
    # Maps each partition value to the id of the batch whose folder holds its data.
    parts: dict[str, int]
    notes: dict


class _VersionedTable:
    """Base class for single-writer tables versioned by batch ids increasing from 1. Writes return the requested `metrics`.

    Writes are idempotent: a batch always builds on the table version that preceded it, so a retry after
    a failure or a stream replay overwrites the first attempt instead of duplicating it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_spec: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._parting = partition_spec
        self._part_column = {partition_spec.column: "int"} if partition_spec else {}

    def latest_batch(self) -> int:
        """Return the id of the last committed batch, or 0 for a new table."""
        return self._pointer(None).batch_id

    def parts_of(self, rows: DataFrame) -> set[int]:
        return {
            partition
            for (partition,) in rows.selectExpr(self._parting.expression)
            .distinct()
            .collect()
        }

    def gathered_by_part(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column to avoid writing many small files. Spark splits skewed partitions."""
        column = self._parting.column
        return (
            rows.withColumn(column, F.expr(self._parting.expression))
            .hint("rebalance", column)
            .drop(column)
        )

    def _pointer(self, batch_id: int | None) -> _Pointer:
        for name in (_CURRENT, _PREVIOUS):
            pointer_data = self._folder.read_json_if_present(name)
            if pointer_data and (
                batch_id is None or pointer_data["batch_id"] <= batch_id
            ):
                return _Pointer(**pointer_data)
        if pointer_data:
            raise LookupError(
                f"{self._folder.path} no longer has its state as of batch {batch_id}"
            )
        return _Pointer(0, {}, {})

    def _select(self, pattern: str) -> str:
        path_glob = quote_identifier(escape_glob(self._folder.full_path) + pattern)
        base_path = sql_string_literal(self._folder.full_path)
        return f"SELECT {', '.join(self.schema | self._part_column)} FROM parquet.{path_glob} WITH ('basePath' = {base_path})"

    def _write_files(self, rows: DataFrame, batch_id: int, metrics: dict) -> dict:
        """Write a batch's folder, first moving aside any output from earlier attempts and abandoned batches."""
        first_uncommitted_id = self._pointer(batch_id - 1).batch_id + 1
        if self.latest_batch() >= batch_id:
            if self.latest_batch() > batch_id:
                raise ValueError(
                    f"{self._folder.path} already holds a later batch than {batch_id}"
                )
            prepare_output_path(self.spark, f"{self._folder.path}/{_CURRENT}")
        for uncommitted_id in range(first_uncommitted_id, batch_id + 1):
            path = prepare_output_path(
                self.spark, f"{self._folder.path}/batch_id={uncommitted_id}"
            )

        rows, get_metrics = observe_metrics(rows, **metrics)
        self._writer(rows).parquet(path)
        return get_metrics()

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self._parting:
            rows = rows.withColumn(
                self._parting.column, F.expr(self._parting.expression)
            )
        writer = conform(rows, self.schema | self._part_column).write
        return writer.option("compression", _COMPRESSION).partitionBy(
            *self._part_column
        )

    def _switch_to(self, pointer: _Pointer) -> None:
        """Commit `pointer` as the current version. A failure between any two steps leaves the prior version readable."""
        if self._folder.exists(_CURRENT):
            prepare_output_path(self.spark, f"{self._folder.path}/{_PREVIOUS}")
            self._folder.rename(_CURRENT, _PREVIOUS)
        self._folder.write_json(_CURRENT, pointer._asdict())


class StoredTable(_VersionedTable):
    """A table in which each batch overwrites either all rows or selected partitions.

    A write can attach metadata as `notes`. The maximum value of the `key` column is recorded there as `highest_key`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_spec: PartitionSpec | None = None,
        key: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_spec)
        self._key = key

    def notes(self, batch_id: int | None = None) -> dict:
        return self._pointer(batch_id).notes

    def read(
        self, batch_id: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as of a batch, by default the latest. If `parts` is given, scan only those partitions."""
        paths = [
            f"{self._folder.path}/{name}"
            for name in self._folders(self._pointer(batch_id), parts)
        ]
        return (
            self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def as_sql(self, batch_id: int | None = None) -> str:
        """Return a session-independent query for the table as of a batch, including the partition column for pruning."""
        folders = self._folders(self._pointer(batch_id))
        return (
            self._select(f"/{{{','.join(folders)}}}")
            if folders
            else empty_table_sql(self.schema | self._part_column)
        )

    def replace(
        self,
        rows: DataFrame,
        batch_id: int,
        notes: dict | None = None,
        **metrics: Column,
    ) -> dict:
        """Overwrite the whole table with `rows`."""
        return self._write(rows, batch_id, lambda partition: False, notes, metrics)

    def replace_parts(
        self,
        parts: Collection[int],
        rows: DataFrame,
        batch_id: int,
        notes: dict | None = None,
        **metrics: Column,
    ) -> dict:
        """Overwrite only the partitions in `parts`, which must include every partition present in `rows`."""
        return self._write(
            rows, batch_id, lambda partition: partition not in parts, notes, metrics
        )

    def rows_with(self, ids: IdSet, batch_id: int) -> DataFrame:
        """Return the rows matching `ids`. A column-pruned scan finds their partitions, so only those are read in full."""
        return ids.keep(
            self.read(batch_id, self.parts_of(ids.keep(self.read(batch_id))))
        )

    def upsert(
        self,
        updates_df: DataFrame,
        id_column: str,
        batch_id: int,
        notes: dict | None = None,
        **metrics: Column,
    ) -> dict:
        """Upsert rows by `id_column`, rewriting only the partitions that hold their old or new versions.

        `updates_df` is evaluated once and written directly to the batch's folder. Unchanged rows in the affected
        partitions are then copied over, without a shuffle as long as Spark can broadcast the set of changed ids.
        """
        metric_values, notes = self._write_rows(updates_df, batch_id, notes, metrics)
        parts, path = (
            self._parts_written(batch_id),
            f"{self._folder.path}/batch_id={batch_id}",
        )
        if parts and self._pointer(batch_id - 1).parts:
            with IdSet(
                self.spark.read.schema(to_ddl(self.schema)).parquet(path), id_column
            ) as changed_ids:
                parts |= self.parts_of(changed_ids.keep(self.read(batch_id - 1)))
                self._writer(changed_ids.drop(self.read(batch_id - 1, parts))).parquet(
                    path, mode="append"
                )
        self._complete(batch_id, lambda partition: partition not in parts, notes)
        return metric_values

    def unused_folders(self) -> list[str]:
        """Return the paths that neither pointer references any more, which are safe to delete."""
        previous = self._pointer(self.latest_batch() - 1)
        older_folders = [
            name
            for name in self._folder.names()
            if int(name.partition("=")[2]) < previous.batch_id
        ]
        if self._parting:
            older_folders = [
                f"{name}/{partition}"
                for name in older_folders
                for partition in self._folder.names(name)
            ]
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(set(older_folders) - set(self._folders(previous)))
        ]

    def _folders(
        self, pointer: _Pointer, parts: Collection[int] | None = None
    ) -> list[str]:
        if not self._parting:
            return [f"batch_id={pointer.batch_id}"] if pointer.batch_id else []
        selected = (
            partition
            for partition in pointer.parts
            if parts is None or int(partition) in parts
        )
        return [
            f"batch_id={pointer.parts[partition]}/{self._parting.column}={partition}"
            for partition in selected
        ]

    def _write(
        self,
        rows: DataFrame,
        batch_id: int,
        should_retain: Callable[[int], bool],
        notes: dict | None,
        metrics: dict,
    ) -> dict:
        metric_values, notes = self._write_rows(rows, batch_id, notes, metrics)
        self._complete(batch_id, should_retain, notes)
        return metric_values

    def _write_rows(
        self, rows: DataFrame, batch_id: int, notes: dict | None, metrics: dict
    ) -> tuple[dict, dict]:
        """Write the batch's files without committing, and return the metric values and the updated `notes`."""
        notes = self.notes(batch_id - 1) | (notes or {})
        metric_values = self._write_files(
            rows, batch_id, metrics | ({"key": F.max(self._key)} if self._key else {})
        )
        if self._key:
            notes["highest_key"] = max(
                metric_values.pop("key") or 0, notes.get("highest_key", 0)
            )
        return metric_values, notes

    def _parts_written(self, batch_id: int) -> set[int]:
        names = self._folder.names(f"batch_id={batch_id}") if self._parting else []
        return {int(name.partition("=")[2]) for name in names}

    def _complete(
        self, batch_id: int, should_retain: Callable[[int], bool], notes: dict
    ) -> None:
        retained = {
            partition: source_batch
            for partition, source_batch in self._pointer(batch_id - 1).parts.items()
            if should_retain(int(partition))
        }
        written = {
            str(partition): batch_id
            for partition in sorted(self._parts_written(batch_id))
        }
        self._switch_to(_Pointer(batch_id, retained | written, notes))


class AppendOnlyTable(_VersionedTable):
    """A table to which each batch appends a folder. Its pointer holds only the last committed batch id."""

    def read(
        self,
        batch_id: int | None = None,
        parts: Collection[int] | None = None,
        after: int = 0,
    ) -> DataFrame:
        """Read rows up to a batch, by default the latest, optionally limited to some partitions or to batches `after` an id."""
        last_batch_id = self._pointer(batch_id).batch_id
        if not last_batch_id:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "batch_id": "bigint", **self._part_column})
        )
        rows = reader.parquet(self._folder.path).filter(
            f"batch_id > {after} AND batch_id <= {last_batch_id}"
        )
        if parts is not None:
            rows = rows.filter(
                f"{self._parting.column} IN ({', '.join(map(str, parts)) or 'NULL'})"
            )
        return rows.selectExpr(*self.schema)

    def as_sql(self, batch_id: int) -> str:
        """Return a session-independent query for the rows up to a batch, including the partition column."""
        if not self.read(batch_id).inputFiles():
            return empty_table_sql(self.schema | self._part_column)
        return (
            f"{self._select('')} WHERE batch_id <= {self._pointer(batch_id).batch_id}"
        )

    def append(self, rows: DataFrame, batch_id: int, **metrics: Column) -> dict:
        metric_values = self._write_files(rows, batch_id, metrics)
        self._switch_to(_Pointer(batch_id, {}, {}))
        return metric_values
