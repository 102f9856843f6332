"""Read, write and validate extract files: headerless, pipe-delimited UTF-8, uncompressed by default."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.rows import evaluate_once
from quaymart.functions.text import csv_quote_options, parse_csv_fields
from quaymart.schemas import Schema, conform, to_ddl
from quaymart.sources.outputs import prepare_output_path

# Fields are single-quoted where needed, embedded quotes are doubled, and nulls are written as NULL.
_CSV_OPTIONS = {
    "sep": "|",
    **csv_quote_options("'"),
    "nullValue": "NULL",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# Values may contain line breaks, so files are not splittable and must stay small:
# read parallelism is limited by the number of files in the extract.
ROWS_PER_FILE = 100_000

COMPRESSIONS = ("none", "gzip", "bzip2", "deflate", "lz4", "snappy")

_FIELD_REGEX = r"(?:'[^']*+(?:''[^']*+)*+'|[^|']*+)"

# The required format for each type. Spark's casts alone would also accept padding, "1d" or "2019-1".
_TYPE_REGEXES = {
    "bigint": r"-?\d+",
    "double": r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

# Patterns that need no range check: integers of up to 18 digits, and dates that are valid in every year.
_STRICT_TYPE_REGEXES = {
    **_TYPE_REGEXES,
    "bigint": r"-?\d{1,18}",
    "date": r"[1-9]\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])",
    "string": _FIELD_REGEX,
}


def write_extract(
    df: DataFrame, path: str, schema: Schema, compression: str = "none"
) -> None:
    """Overwrite the extract at `path`. All values round-trip except the string NULL, which becomes null."""
    conform(df, schema).write.options(
        **_CSV_OPTIONS,
        emptyValue="''",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        compression=compression,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(prepare_output_path(df.sparkSession, path))


def read_extract(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read an extract, applying `schema` by position. Compression is inferred from file extensions.

    A malformed row fails the read regardless of which columns are selected downstream.
    """
    df = (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    # Spark skips parsing pruned columns. This always-true filter forces it to parse all non-string columns.
    non_string_cols = [name for name, dtype in schema.items() if dtype != "string"]
    return df.filter(f"hash({', '.join(['0', *non_string_cols])}) | 1 != 0")


def parse_records(df: DataFrame, schema: Schema) -> DataFrame:
    """Parse each `line` into typed columns. The input must exclude lines flagged by `find_bad_records`."""
    raw_fields_df = _with_raw_fields(df, schema)
    return raw_fields_df.selectExpr(
        *(f"CAST(texts.{name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


def is_possibly_malformed(schema: Schema) -> Column:
    """Return a single-regex prefilter that flags every invalid `line`, with very few false positives."""
    return ~F.col("line").rlike(
        _record_regex(
            [f"(?:{_STRICT_TYPE_REGEXES[dtype]}|NULL|)" for dtype in schema.values()]
        )
    )


def find_bad_records(df: DataFrame, schema: Schema) -> DataFrame:
    """Return the rows whose `line` is not a valid single-line record.

    Adds `reason` (quoting, field_count or bad_value) and, for bad values, the `column_name` of the
    first field that fails to parse.
    """
    line = F.col("line")
    format_error = F.when(
        ~line.rlike(rf"\A{_FIELD_REGEX}(?:\|{_FIELD_REGEX})*+\z"), "quoting"
    ).when(~line.rlike(_record_regex([_FIELD_REGEX] * len(schema))), "field_count")
    type_checks = (
        rf"""IF(texts.{name} NOT RLIKE r'\A{_TYPE_REGEXES[dtype]}\z'
                OR (texts.{name} IS NOT NULL AND try_cast(texts.{name} AS {dtype}) IS NULL), '{name}', NULL)"""
        for name, dtype in schema.items()
        if dtype != "string"
    )
    return (
        _with_raw_fields(
            df.filter(is_possibly_malformed(schema)).withColumn(
                "shape_error", evaluate_once(format_error)
            ),
            schema,
        )
        .withColumn(
            "column_name",
            F.expr(
                f"IF(shape_error IS NULL, coalesce({', '.join(type_checks)}), NULL)"
            ),
        )
        .withColumn(
            "reason",
            evaluate_once(
                F.expr("coalesce(shape_error, nvl2(column_name, 'bad_value', NULL))")
            ),
        )
        .filter("reason IS NOT NULL")
        .select(*df.columns, "reason", "column_name")
    )


def _record_regex(field_regexes: list[str]) -> str:
    return r"\A" + r"\|".join(field_regexes) + r"\z"


def _with_raw_fields(df: DataFrame, schema: Schema) -> DataFrame:
    return df.withColumn(
        "texts", evaluate_once(parse_csv_fields("line", schema, _CSV_OPTIONS))
    )
