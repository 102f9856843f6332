"""Jobs that run each operator over a full corpus with production settings.

A corpus is a directory containing the Parquet tables `documents (doc_id, text, lang, source, n_chars)`,
`labels (doc_id, quality, toxic)`, `benchmark (item_id, text)` and `conversations (conv_id, turn, role, text)`.
Jobs that train a model hold out some documents' labels so that their output can be used for evaluation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm.chat import format_conversations
from quaymart.llm.columns import in_fold
from quaymart.llm.decontamination import find_benchmark_passages
from quaymart.llm.language import fit_languages, identify_languages, read_pieces
from quaymart.llm.near_duplicates import near_duplicate_groups
from quaymart.llm.packing import pack_documents, explode_pieces
from quaymart.llm.pii import replace_personal_data
from quaymart.llm.quality_model import co_train, extract_quality_features, score_quality
from quaymart.llm.quality_rules import apply_host_rules
from quaymart.llm.token_files import read_token_files, write_token_files
from quaymart.llm.tokens import TextEncoder, resolve_vocabulary_path
from quaymart.llm.toxicity import (
    ToxicityModel,
    estimate_prior,
    fit_toxicity,
    score_toxicity,
)
from quaymart.sources.scratch import create_scratch_folder

# Spark redacts config values from its logs when the key contains `secret`.
SURROGATE_KEY_CONFIG = "spark.quaymart.surrogates.secret"
DEMO_SURROGATE_KEY = "public key, for trial runs only"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. The public default lets anyone verify a guessed original."""
    key = spark.conf.get(SURROGATE_KEY_CONFIG, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        logging.getLogger(__name__).warning(
            "surrogates use the public key; set %s for real data", SURROGATE_KEY_CONFIG
        )
    return key


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    return TextEncoder.from_file(
        resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the positive labels. Negative labels are used only to estimate the class prior."""
    return fit_toxicity(
        documents, labels.filter(F.col("toxic") == 1), estimate_prior(documents, labels)
    )


def document_languages(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, corpus_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    pieces = read_pieces(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    model = fit_languages(documents.filter("NOT held_out"), pieces)
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def formatted_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as training text, with loss spans over the assistant's messages."""
    return format_conversations(read_table(spark, corpus_dir, "conversations"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~in_fold(3, 1))
    )
    return score_toxicity(documents, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity and matched benchmark passages."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        (F.size("passages") > 0).alias("contaminated"),
        F.coalesce(F.array_max("passages.similarity"), F.lit(0.0)).alias("similarity"),
        "passages",
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    sequences = pack_documents(
        read_table(spark, corpus_dir, "documents"), load_packing_encoder(tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document-level and host-level rules."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results_df = apply_host_rules(read_table(spark, corpus_dir, "documents"))
    return results_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def stored_tokens(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    token_dir = output_dir or f"{create_scratch_folder(spark, 'tokens')}/corpus"
    encoder = TextEncoder.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    write_token_files(read_table(spark, corpus_dir, "documents"), encoder, token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality by co-training, holding out a fifth of the labels."""
    features = extract_quality_features(read_table(spark, corpus_dir, "documents"))
    model = co_train(
        features, read_table(spark, corpus_dir, "labels").filter(~in_fold(5, 0))
    )
    return score_quality(features, model).withColumn("held_out", in_fold(5, 0))


def pseudonymised_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    documents = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, surrogate_key(spark))
