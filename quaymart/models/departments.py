"""Classify products into departments from their descriptions.

Each word votes for the departments it appears in, weighted by the cube of the smoothed
P(department | word). Cubing lets one highly predictive word, such as "kettle", outweigh many weakly
predictive brand names and model codes. The model is stored as a table, so vocabulary size is unbounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.operators.lookups import prepare_for_skew_join
from quaymart.operators.ranking import top_n_per_group
from quaymart.schemas import PRODUCT, conform, to_ddl
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import materialize, create_scratch_folder

# Smoothing pseudo-count added to each word's total to down-weight rare words.
DOUBT = 3

# Products whose id is divisible by this are held out for evaluation.
HOLDOUT_MODULUS = 5

# Scale votes to integers so identical descriptions get identical sums regardless of aggregation order.
_VOTE_SCALE = 10**9
_VOTE_SCHEMA = {"word": "string", "voted_for": "string", "vote": "bigint"}

# Added to every description so the class prior breaks ties and is the fallback when all words are unknown.
_PRIOR_TOKEN = ""


def _words(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.expr("lower(coalesce(description, ''))"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return products.withColumn(
        "word", F.explode(F.array_union(words, F.lit([_PRIOR_TOKEN])))
    )


class DepartmentModel:
    """Weighted-vote department classifier loaded from a model directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.votes = spark.read.schema(to_ddl(_VOTE_SCHEMA)).parquet(
            f"{path}/word_votes"
        )

    @classmethod
    def train(cls, products: DataFrame, path: str) -> "DepartmentModel":
        """Train on products labelled with a department, and save the model to `path`."""
        word_counts = (
            _words(products)
            .groupBy("word", F.col("department").alias("voted_for"))
            .count()
        )
        totals = word_counts.groupBy("word").agg(F.sum("count").alias("total"))
        probability = F.col("count") / (F.col("total") + DOUBT)
        weight = F.when(F.col("word") == _PRIOR_TOKEN, probability / 1000).otherwise(
            F.pow(probability, 3)
        )
        votes = word_counts.join(prepare_for_skew_join(totals), "word").withColumn(
            "vote", F.ceil(weight * _VOTE_SCALE)
        )
        overwrite_parquet(conform(votes, _VOTE_SCHEMA), f"{path}/word_votes")
        return cls(products.sparkSession, path)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_department`, which is null only if the training set was empty."""
        votes = _words(products).join(self.votes, "word")
        vote_totals = votes.groupBy("prod_id", "voted_for").agg(
            F.sum("vote").alias("votes")
        )
        predictions = top_n_per_group(
            vote_totals, ["prod_id"], [F.desc("votes"), "voted_for"], 1, "place"
        )
        return products.join(
            predictions.selectExpr("prod_id", "voted_for AS predicted_department"),
            "prod_id",
            "left",
        )


def product_department_model(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the classifier and predict departments for unlabelled and holdout products."""
    products = materialize(
        Archive(spark, source_dir)
        .current(PRODUCT)
        .select("prod_id", "description", "department")
    )
    is_training = F.isnotnull("department") & (F.col("prod_id") % HOLDOUT_MODULUS != 0)
    model = DepartmentModel.train(
        products.filter(is_training), model_dir or create_scratch_folder(spark, "model")
    )
    return model.predict(products.filter(~is_training)).drop("description")
