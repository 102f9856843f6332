"""Write results to caller-specified directories.

Existing output is never deleted. It is moved to a sibling `_superseded` directory, so a wrong path
or a bad run causes no data loss. Retention of superseded output must be managed separately.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quaymart.sources.files import Folder

SUPERSEDED_DIR = "_superseded"


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Move any existing output at `path` to `_superseded` and return `path`."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    if folder.exists(name):
        folder.create(SUPERSEDED_DIR)
        folder.rename(
            name, f"{SUPERSEDED_DIR}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
    return str(path)


def overwrite_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    spark = rows.sparkSession
    rows.write.partitionBy(*partition_by).parquet(prepare_output_path(spark, path))
    written_df = spark.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def save_as_table(rows: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Create or replace an external catalog table stored at `<base_dir>/<name>`."""
    spark = rows.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} exists and is not an external table; replacing it would destroy it"
        )
    rows.write.saveAsTable(
        name,
        "parquet",
        mode="overwrite",
        path=prepare_output_path(spark, f"{base_dir}/{name}"),
    )
    return spark.table(name)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return `rows` with aggregate metrics attached, and a function to fetch them after the write."""
    if not metrics:
        return rows, dict
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return observed_df, lambda: observation.get
