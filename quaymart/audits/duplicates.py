"""Audits for sources of double counting: shared logins, duplicate customers and resent log files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import date_literal
from quaymart.functions.text import text_digest
from quaymart.operators.pairs import find_near_duplicates
from quaymart.plans.reports import hits_by_login
from quaymart.schemas import CUSTOMER
from quaymart.sources.archive import Archive
from quaymart.sources.scratch import materialize

# Default value stored by the sign-up form when no birth date is given.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Shorter names produce too many false matches within an edit distance of 2.
MIN_NAME_LENGTH = 5


def shared_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return logins shared by multiple parties and the surplus hits they add to the per-country counts."""
    archive = Archive(spark, source_dir)
    shared_login_counts = (
        archive.current_parties()
        .filter("login_name IS NOT NULL")
        .groupBy("login_name")
        .agg(
            F.expr("count_if(is_company) AS company_count"),
            F.expr("count_if(NOT is_company) AS customer_count"),
            F.expr("count(DISTINCT country) AS country_count"),
        )
        .filter("company_count + customer_count > 1")
    )
    return (
        shared_login_counts.join(hits_by_login(archive.hits()), "login_name", "left")
        .fillna({"hit_count": 0})
        .withColumn(
            "surplus_hits", F.expr("hit_count * (company_count + customer_count - 1)")
        )
    )


def find_duplicate_customer_pairs(customers: DataFrame) -> DataFrame:
    """Find all customer pairs with the same birth date and names within a case-insensitive edit distance of 2."""
    candidates = materialize(
        customers.selectExpr("do_id", "dob", "lower(trim(full_name)) AS name").filter(
            (F.length("name") >= MIN_NAME_LENGTH)
            & (F.col("dob") != date_literal(PLACEHOLDER_BIRTH_DATE))
        )
    )
    # Deduplicate before fuzzy matching so each name is matched once per birth date, however many customers share it.
    distinct_names = candidates.groupBy("dob", "name").agg(
        F.count("*").alias("holders")
    )
    exact_matches = distinct_names.filter("holders > 1").selectExpr(
        "dob", "name AS text_a", "name AS text_b", "0 AS edit_distance"
    )
    return (
        find_near_duplicates(distinct_names, "dob", "name")
        .unionByName(exact_matches)
        .join(
            candidates.selectExpr("do_id AS one", "dob", "name AS text_a"),
            ["dob", "text_a"],
        )
        .join(
            candidates.selectExpr("do_id AS other", "dob", "name AS text_b"),
            ["dob", "text_b"],
        )
        .filter("edit_distance > 0 OR one < other")
        .selectExpr(
            "least(one, other) AS do_id_a",
            "greatest(one, other) AS do_id_b",
            "dob",
            "edit_distance",
        )
    )


def duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of current customer records that likely refer to the same person."""
    return find_duplicate_customer_pairs(Archive(spark, source_dir).current(CUSTOMER))


def detect_resent_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines that appear in an earlier file, and flag it as `resent` if at least 90% do."""
    digest_counts = lines.groupBy(text_digest("line").alias("digest"), "file_name").agg(
        F.count("*").alias("copies")
    )
    file_line_counts = digest_counts.groupBy("file_name").agg(
        F.sum("copies").alias("line_count"), F.count("*").alias("distinct_lines")
    )
    # Count a line as new only in the first file that contains it, which avoids pairwise file comparisons.
    new_line_counts = (
        digest_counts.groupBy("digest")
        .agg(F.min(F.struct("file_name", "copies")).alias("first"))
        .groupBy("first.file_name")
        .agg(F.sum("first.copies").alias("new_lines"))
    )
    return (
        file_line_counts.join(new_line_counts, "file_name", "left")
        .withColumn("seen_before", F.expr("line_count - coalesce(new_lines, 0)"))
        .withColumn("resent", F.expr("10 * seen_before >= 9 * line_count"))
        .drop("new_lines")
    )


def weblog_resent_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag log files that duplicate earlier files under a new name and would cause hits to be double counted."""
    return detect_resent_files(Archive(spark, source_dir).log_lines())
