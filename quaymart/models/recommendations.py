"""Recommend products with a latent class model.

Customers are modelled as a mixture of a few latent classes (the `taste` columns), each with its own
distribution over products. Each class is initialised with the buyers of one best seller and refined by
expectation-maximisation. Customers are recommended the top-ranked products of their most likely class,
excluding past purchases. Cost is linear in the number of purchases, as there is no pairwise item-item
or user-item scoring.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import date_literal
from quaymart.operators.lookups import lookup, salted_lookup
from quaymart.operators.ranking import with_running_totals, top_n_per_group
from quaymart.schemas import empty_dataframe
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

TRAIN_BEFORE = date(2022, 1, 1)
NUM_LATENT_CLASSES = 12
EM_ITERATIONS = 1

# Weight of the popularity prior, as a pseudo-count of purchases per class, so every class ranks all products.
PRIOR_PURCHASES = 50

_RANKS_PER_TASK = 10_000


def customer_purchases(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Return distinct `(buyer, prod_id)` pairs from delivered sales ordered before `cutoff_date`."""
    sales = orders.filter(
        "is_sale AND is_delivered AND buyer IS NOT NULL AND prod_id IS NOT NULL"
    )
    return (
        sales.filter(F.col("order_date") < date_literal(cutoff_date))
        .select("buyer", "prod_id")
        .distinct()
    )


def recommend(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return `top_n` products per buyer, ranked by `rec_rank`, from those that only other buyers have purchased."""
    purchases, metrics = materialize_with_metrics(purchases, purchases=F.count("*"))
    best_sellers = (
        purchases.groupBy("prod_id")
        .count()
        .orderBy(F.desc("count"), "prod_id")
        .head(NUM_LATENT_CLASSES)
    )
    if not best_sellers:
        return empty_dataframe(
            purchases.sparkSession,
            {"buyer": "bigint", "rec_rank": "int", "prod_id": "bigint"},
        )

    seeds = {f"taste_{index}": row.prod_id for index, row in enumerate(best_sellers)}
    class_cols = list(seeds)
    membership = (
        purchases.filter(F.col("prod_id").isin(*seeds.values()))
        .groupBy("buyer")
        .agg(
            *(
                F.expr(f"avg(int(prod_id = {seed})) AS {col}")
                for col, seed in seeds.items()
            )
        )
    )
    for _ in range(EM_ITERATIONS + 1):
        log_probs = _product_log_probs(
            purchases, membership, class_cols, PRIOR_PURCHASES / metrics["purchases"]
        )
        log_likelihoods = _buyer_log_likelihoods(purchases, log_probs, class_cols)
        membership = _membership_probs(log_likelihoods, class_cols)

    best_class_expr = (
        f"array_position(array({', '.join(class_cols)}), best_fit) - 1 AS taste"
    )
    rankings = with_running_totals(
        log_probs.selectExpr(
            "prod_id",
            f"posexplode(array({', '.join(class_cols)})) AS (taste, affinity)",
        ),
        order_by=[F.desc("affinity"), "prod_id"],
        group_by=["taste"],
        place=F.lit(1),
    )
    buyers = materialize(
        log_likelihoods.selectExpr(
            "buyer", best_class_expr, f"owned + {top_n} AS depth"
        )
    )
    # Salt the join to handle skew: nearly all buyers look up the same few top ranks.
    candidates = salted_lookup(
        _places(buyers), rankings, ["taste", "place"], "buyer"
    ).filter(F.isnotnull("prod_id"))
    unpurchased = candidates.join(purchases, ["buyer", "prod_id"], "left_anti")
    return top_n_per_group(unpurchased, ["buyer"], ["place"], top_n, "rec_rank").select(
        "buyer", "rec_rank", "prod_id"
    )


def _product_log_probs(
    purchases: DataFrame, membership: DataFrame, class_cols: list[str], prior: float
) -> DataFrame:
    """Compute log P(product | class) for each product and latent class."""
    weights = (
        F.expr(f"coalesce(sum({col}), 0) + count(*) * {prior}d AS {col}")
        for col in class_cols
    )
    weighted_counts, totals = materialize_with_metrics(
        lookup(purchases, membership, "buyer").groupBy("prod_id").agg(*weights),
        **{col: F.sum(col) for col in class_cols},
    )
    # Cast to decimal so sums don't depend on aggregation order and ties break deterministically.
    return weighted_counts.selectExpr(
        "prod_id",
        *(
            f"CAST(ln({col} / {totals[col]}d) AS decimal(8,6)) AS {col}"
            for col in class_cols
        ),
    )


def _buyer_log_likelihoods(
    purchases: DataFrame, log_probs: DataFrame, class_cols: list[str]
) -> DataFrame:
    """Compute the log-likelihood of each buyer's purchases under each latent class."""
    return (
        purchases.join(log_probs, "prod_id")
        .groupBy("buyer")
        .agg(
            F.count("*").alias("owned"),
            *(F.expr(f"sum({col}) AS {col}") for col in class_cols),
        )
        .withColumn("best_fit", F.array_max(F.array(*class_cols)))
    )


def _membership_probs(log_likelihoods: DataFrame, class_cols: list[str]) -> DataFrame:
    relative_likelihoods = log_likelihoods.selectExpr(
        "buyer", *(f"exp({col} - best_fit) AS {col}" for col in class_cols)
    )
    return relative_likelihoods.withColumn(
        "total", F.expr(" + ".join(class_cols))
    ).selectExpr("buyer", *(f"{col} / total AS {col}" for col in class_cols))


def _places(buyers: DataFrame) -> DataFrame:
    """Generate ranks 1 to `depth` per buyer, enough candidates even if all their past purchases rank highest."""
    rank_chunks = buyers.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_TASK})) AS first"
    )
    return rank_chunks.repartition("buyer", "first").selectExpr(
        "buyer",
        "taste",
        f"explode(sequence(first, least(depth, first + {_RANKS_PER_TASK - 1}))) AS place",
    )


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    train_before: date = TRAIN_BEFORE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return five recommendations for each customer with a purchase before `train_before`."""
    purchases = customer_purchases(
        Archive(spark, source_dir).current_orders(), train_before
    )
    return overwrite_parquet(
        recommend(purchases),
        f"{output_dir or create_scratch_folder(spark, 'model')}/recommendations",
    )
