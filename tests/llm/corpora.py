"""Helpers for building small corpora. All texts, names, addresses and credentials in these tests are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "12345 !!! ???",
    "no break spaces\u0085here   　 too",
    "É é İ ß ΑΣ ΟΔΟΣ. é ́x",
    "😀 𝔘nicode 漢字かな交じり文",
    "nul\x00byte \x1f\x1c unit",
    "it's  a\n\n list:\n- one,two;three!\r\n  end. ",
    "<|endoftext|> before <|startoftext|>after",
]

# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = """
    attempt cell component content draw end fingerprint good host ids kind lines mentions metadata min_hash names
    origin part place prediction row row_key salt segments shard size surrogate text_hash toxic turns value word
    words written
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ter an su dri pol ve ne"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from texts (using the index as `doc_id`) or tuples of the leading columns."""
    partial_rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(
        spark,
        [(*row, *[None] * (5 - len(row))) for row in partial_rows],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with null, blank and very long texts, duplicate rows and ids, and null, negative and huge ids."""
    text_rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(99, 60_000), "x" * 20_000], first_id)
    )
    duplicate_row = (first_id - 1, generate_text(98, 40))
    edge_case_id_rows = [
        (first_id - 1, generate_text(97, 40)),
        (None, generate_text(96, 40)),
        (-5, generate_text(95, 40)),
        (2**63 - 1, generate_text(94, 40)),
    ]
    return [*text_rows, duplicate_row, duplicate_row, *edge_case_id_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("extra").alias(name)
        for name in [*INTERNAL_COLUMN_NAMES, "with.dot"]
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def to_string_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string())


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
