"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from quaymart.sources.files import ScratchFolder
from quaymart.sources.outputs import observe_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FOLDERS: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory in shared storage. It is deleted on application exit."""
    return ScratchFolder(spark, shared_folder(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back to truncate their lineage.

    The written table survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark), "step")
    rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return them with aggregate metrics computed in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, **metrics)
    return materialize(observed_df), get_metrics()


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read again."""
    for df in materialized_dfs:
        _FOLDERS.pop(df).remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, then delete the files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        discard(materialized_df)
