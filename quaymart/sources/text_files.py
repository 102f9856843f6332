"""Read and write named text files in parallel, without forcing any file through a single task.

A file is either a plain file or, once Spark has written it, a `file_name=<name>` partition folder whose
chunks hold its lines in path order. The readers here accept a folder of either kind.
Line terminators and a plain file's leading byte order mark (BOM) are not part of any line.

Spark's reader also strips one BOM from the first line of each chunk. To make the round trip lossless,
each line's leading BOMs are doubled on write and halved, rounding up, on read.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymart.operators.sets import repartition_without_coalescing
from quaymart.schemas import to_ddl
from quaymart.sources.files import Folder
from quaymart.sources.outputs import prepare_output_path
from quaymart.sources.scratch import materialize, create_scratch_folder

LINES_PER_CHUNK = 250_000

_BOM = "\ufeff"

# Schema of Spark's binaryFile source, which opens a file only if `content` is selected.
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# A plain file's name is URI-encoded, so a plus sign is literal and must not be decoded as a space.
_DECODED_FILE_NAME_SQL = """IF(
    contains(_metadata.file_name, '%'), url_decode(replace(_metadata.file_name, '+', '%2B')), _metadata.file_name
)"""


def name_matches(pattern: str) -> Column:
    """Return a case-sensitive predicate that matches the whole `file_name` against `pattern`, with `*` as a wildcard."""
    regex = ".*".join(re.escape(literal) for literal in pattern.split("*"))
    return F.col("file_name").rlike(rf"(?s)\A{regex}\z")


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Read the matching files as `file_name` and `line`, with `piece` and `position` as sort keys for line order.

    Files that don't match, or are not among the given `file_names`, are never opened.
    """
    lines_df = _read_with_file_names(spark, spark.read, folder, pattern)
    if file_names is not None:
        lines_df = lines_df.filter(F.col("file_name").isin(*file_names))
    return lines_df.selectExpr(
        "file_name",
        "concat_ws('-', piece, lpad(string(_metadata.file_block_start), 16, '0')) AS piece",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the `file_name` of each non-empty matching file, without opening any of them."""
    reader = spark.read.format("binaryFile")
    partition_columns = Folder(spark, folder).partition_levels()
    if "file_name" in partition_columns:
        chunks_df = reader.schema(
            to_ddl(_BINARY_FILE_SCHEMA | dict.fromkeys(partition_columns, "string"))
        ).load(folder)
        return chunks_df.filter(name_matches(pattern)).select("file_name").distinct()
    return (
        reader.option("pathGlobFilter", pattern)
        .load(folder)
        .selectExpr(f"{_DECODED_FILE_NAME_SQL} AS file_name")
    )


def stream_lines(
    spark: SparkSession, folder: str, pattern: str = "*", **options
) -> DataFrame:
    """Stream the matching files as `file_name` and `line`. Files must be placed in the folder atomically."""
    lines_df = _read_with_file_names(
        spark, spark.readStream.options(**options), folder, pattern
    )
    return lines_df.selectExpr("file_name", "value AS line")


def number_lines(lines_df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the lines from `read_lines` that satisfy `condition`, with their `line_no`. Other lines are only counted."""
    selected_line = F.when(
        F.lit(True) if condition is None else condition, F.struct("position", "line")
    ).alias("kept")
    # Another scan might split the files differently, so positions and counts must come from the same scan.
    scanned_df = materialize(
        lines_df.groupBy("file_name", "piece", selected_line).agg(
            F.count("*").alias("size"), F.max("position").alias("last")
        )
    )
    running_count = F.sum(F.sum("size")).over(
        Window.partitionBy("file_name").orderBy("piece")
    )
    offsets_df = scanned_df.groupBy("file_name", "piece").agg(
        (running_count - F.max("last")).alias("shift")
    )
    return (
        scanned_df.filter("kept IS NOT NULL")
        .join(offsets_df, ["file_name", "piece"])
        .selectExpr("file_name", "kept.position + shift AS line_no", "kept.line")
    )


def split_into_chunks(
    numbered_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
) -> DataFrame:
    """Assign lines to chunks by `line_no` and repartition them by file and chunk for `write_lines`."""
    chunks_df = numbered_df.selectExpr(
        "* EXCEPT (line_no)",
        f"lpad(string(line_no div {lines_per_piece}), 16, '0') AS piece",
        "line_no AS position",
    )
    return repartition_without_coalescing(chunks_df, "file_name", "piece")


def write_lines(
    lines_df: DataFrame,
    folder: str,
    within: tuple[str, ...] = (),
    compression: str = "none",
) -> None:
    """Overwrite `folder` with these lines as text files that the readers return unchanged and in order.

    `within` lists additional partition columns above `file_name`. Each chunk is compressed
    separately, so a large file can still be read in parallel.
    """
    partition_columns = [*within, "file_name", "piece"]
    sorted_df = lines_df.sortWithinPartitions(*partition_columns, "position").select(
        *partition_columns, _replace_leading_boms("line", _BOM, 2 * _BOM)
    )
    sorted_df.write.partitionBy(*partition_columns).text(
        prepare_output_path(lines_df.sparkSession, folder), compression=compression
    )


def restore_text_files(numbered_df: DataFrame) -> str:
    """Restore archived lines to text files in a new scratch folder, and return that folder."""
    folder = f"{create_scratch_folder(numbered_df.sparkSession, 'files')}/restored"
    write_lines(split_into_chunks(numbered_df), folder)
    return folder


def _replace_leading_boms(column: str, pattern: str, replacement: str) -> Column:
    """Replace each match of `pattern` within a line's leading run of BOMs."""
    line = F.col(column)
    return F.when(
        line.startswith(_BOM), F.regexp_replace(line, rf"\G{pattern}", replacement)
    ).otherwise(line)


def _read_with_file_names(
    spark: SparkSession, reader, folder: str, pattern: str
) -> DataFrame:
    partition_columns = Folder(spark, folder).partition_levels()
    if "file_name" in partition_columns:
        # Declare partition columns as strings, or type inference would turn the file name 007 into the number 7.
        schema = to_ddl(dict.fromkeys(["value", *partition_columns], "string"))
        chunks_df = reader.schema(schema).text(folder).filter(name_matches(pattern))
        return chunks_df.withColumn(
            "value", _replace_leading_boms("value", f"{_BOM}{{1,2}}", _BOM)
        )
    plain_files_df = reader.option("pathGlobFilter", pattern).text(folder)
    return plain_files_df.selectExpr(
        f"{_DECODED_FILE_NAME_SQL} AS file_name",
        "string(NULL) AS piece",
        "value",
        "_metadata",
    )
