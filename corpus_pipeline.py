"""From raw documents to packed training sequences.

The pipeline filters toxic documents, removes near duplicates, and drops documents contaminated with
benchmark items. It then pseudonymises PII, tokenizes the text and packs it into sequences. Each stage
takes the Spark session, the previous stage's output and the corpus directory.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.rows import unique_column_name
from quaymart.llm.decontamination import drop_contaminated
from quaymart.llm.jobs import (
    load_packing_encoder,
    read_table,
    surrogate_key,
    train_toxicity_model,
)
from quaymart.llm.near_duplicates import drop_near_duplicates
from quaymart.llm.packing import pack_documents, explode_pieces
from quaymart.llm.pii import replace_personal_data
from quaymart.llm.toxicity import drop_toxic
from quaymart.session import build_session
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels.

    Null and empty texts are kept. If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` for modified texts. No rows are dropped."""
    replacement_count_col = unique_column_name(docs, "n_replaced")
    text_length = F.when(F.col(replacement_count_col) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        replace_personal_data(docs, surrogate_key(spark), replacement_count_col)
        .withColumn("n_chars", text_length)
        .drop(replacement_count_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text is treated as empty."""
    return explode_pieces(pack_documents(docs, load_packing_encoder())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a corpus. Each stage's output is written to Parquet and read back by the next stage."""
    base_dir = output_dir or create_scratch_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="gets a Parquet table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
