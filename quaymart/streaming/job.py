"""Base class for streaming jobs, providing a checkpoint and tables versioned by micro-batch id.

Log lines and extracts can arrive months late and must not be dropped, so no watermark could ever evict
data from Spark's state store. State is kept in stored tables instead, and a micro-batch reads and rewrites
only the partitions it can affect. A micro-batch that is replayed after a restart builds on the same
state as its first attempt, which gives exactly-once semantics.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaymart.schemas import Schema
from quaymart.sources.files import Folder
from quaymart.sources.tables import AppendOnlyTable, PartitionSpec, StoredTable

# By default a file stream ignores files that are a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class StreamJob(ABC):
    """A streaming job that reads files from `inbox` and stores its checkpoint and tables in `folder`."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = str(inbox)
        self.folder = str(folder).rstrip("/")
        self._replaced_tables: list[StoredTable] = []

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame that reads from the inbox."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables by applying one micro-batch to their previous state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far. The job need not be running."""

    def table(
        self, name: str, schema: Schema, partition_spec: PartitionSpec | None = None
    ) -> StoredTable:
        self._replaced_tables.append(
            StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_spec)
        )
        return self._replaced_tables[-1]

    def appended_table(
        self, name: str, schema: Schema, partition_spec: PartitionSpec | None = None
    ) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", schema, partition_spec
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded data, excluding those needed to replay the latest micro-batch."""
        return [
            path for table in self._replaced_tables for path in table.unused_folders()
        ]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'; without one, process the available data and stop."""
        existing_names = Folder(self.spark, self.folder).names()
        if existing_names and "checkpoint" not in existing_names:
            # Without the checkpoint, micro-batch ids would restart below those already committed to the tables.
            raise RuntimeError(
                f"{self.folder} is not empty but has no checkpoint; start in a new folder"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.arrivals()
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start().awaitTermination()
