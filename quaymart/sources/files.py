"""Manage small control files and directories on any file system that Spark can access."""

import json
from collections.abc import Iterator
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including its scheme, which resolves identically in any session."""
        return self._fs.makeQualified(self._locate("")).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path, percent-encoded for libraries other than Spark."""
        return self._fs.makeQualified(self._locate("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def create(self, subdir: str = "") -> None:
        self._fs.mkdirs(self._locate(subdir))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in `subdir`, or an empty list if it is missing."""
        return sorted(name for name, _ in self._entries(subdir))

    def partition_levels(self, subdir: str = "") -> list[str]:
        """Infer partition columns from a `column=value` directory layout, checking one entry per level."""
        name, status = next(self._entries(subdir), ("", None))
        if "=" not in name or not status.isDirectory():
            return []
        return [name.partition("=")[0], *self.partition_levels(f"{subdir}/{name}")]

    def _entries(self, subdir: str) -> Iterator[tuple]:
        if self.exists(subdir):
            for status in self._fs.listStatus(self._locate(subdir)):
                name = status.getPath().getName()
                if not name.startswith((".", "_")):
                    yield name, status

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str):
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read_json_if_present(self, name: str):
        """Read a JSON file, or return None if it is missing or was renamed concurrently."""
        try:
            return self.read_json(name) if self.exists(name) else None
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return None

    def write_json(self, name: str, value) -> None:
        self.write_bytes(name, json.dumps(value).encode() + b"\n")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Fails if the file already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class ScratchFolder(Folder):
    """A uniquely named temporary directory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/quaymart-{purpose}-{uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        self._fs.delete(self._locate(""), True)
        self._fs.cancelDeleteOnExit(self._locate(""))
