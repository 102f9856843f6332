"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of text that fit in memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.columns import sanitize_text
from quaymart.sources.files import Folder
from quaymart.sources.scratch import create_scratch_folder

SLICE_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `target_bytes` bytes. A single text is never split, regardless of size."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def apply_text_udf(
    documents: DataFrame, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. It receives null-free slices and must return one value per text."""
    _distribute_package(documents.sparkSession.sparkContext)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(apply_to_slices, result_type)(sanitize_text("text"))


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call `mapInArrow` after making this package importable on the executors."""
    _distribute_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(transform, schema)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `SLICE_BYTES` bytes of `text`."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors, unless it runs from an archive that spark-submit has already shipped."""
    package = Path(__file__).parent.parent
    if not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"{package.name}-tasks.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")
