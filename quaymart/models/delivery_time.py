"""Predict delivery lead time in days.

The model is the median historical lead time by order type, department and route. The median minimises
absolute error and is robust to outliers such as dates that are years off. Groups with too few samples
fall back to the next coarser rollup level. Adding the seller as a feature was tested and reduced accuracy.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import date_literal
from quaymart.functions.orders import lead_time_days
from quaymart.operators.lookups import lookup, with_parties
from quaymart.schemas import PRODUCT, conform, to_ddl
from quaymart.sources.archive import Archive
from quaymart.sources.outputs import overwrite_parquet
from quaymart.sources.scratch import materialize, create_scratch_folder

TRAIN_BEFORE = date(2022, 1, 1)
MIN_TRAINING_SAMPLES = 5

# Ordered from coarse to fine. All features are available at order time.
_FEATURES = {"is_purchase": "boolean", "department": "string", "is_domestic": "boolean"}
_MEDIANS_SCHEMA = {**_FEATURES, "features_used": "int", "days": "double"}


def with_features(
    orders: DataFrame, products: DataFrame, parties: DataFrame
) -> DataFrame:
    enriched = lookup(
        with_parties(orders, parties),
        products.select("prod_id", "department"),
        "prod_id",
    )
    return enriched.withColumn("is_domestic", F.expr("buyer_country = seller_country"))


class DeliveryTimeModel:
    """Median lead time model loaded from a model directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.medians = spark.read.schema(to_ddl(_MEDIANS_SCHEMA)).parquet(
            f"{path}/median_lead_days"
        )

    @classmethod
    def train(cls, deliveries: DataFrame, path: str) -> "DeliveryTimeModel":
        """Train on orders with feature columns and `actual_days`, and save the model to `path`."""
        histogram = deliveries.groupBy(*_FEATURES, "actual_days").agg(
            F.count("*").alias("orders")
        )
        medians = histogram.rollup(*_FEATURES).agg(
            F.expr(f"{len(_FEATURES)} - bit_count(grouping_id()) AS features_used"),
            F.expr("percentile(actual_days, 0.5, orders) AS days"),
            F.expr("sum(orders) AS history"),
        )
        reliable_medians = medians.filter(
            f"history >= {MIN_TRAINING_SAMPLES} OR features_used = 0"
        )
        overwrite_parquet(
            conform(reliable_medians, _MEDIANS_SCHEMA), f"{path}/median_lead_days"
        )
        return cls(deliveries.sparkSession, path)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_days`, defaulting to 0 if the training set was empty."""
        global_median = (
            self.medians.filter("features_used = 0")
            .selectExpr("coalesce(max(days), 0d)")
            .scalar()
        )
        scored = orders.withColumn("predicted_days", global_median)
        for num_features in range(1, len(_FEATURES) + 1):
            join_key = F.struct(*list(_FEATURES)[:num_features])
            level_medians = self.medians.filter(
                F.col("features_used") == num_features
            ).select(join_key.alias("cell"), "days")
            scored = (
                scored.withColumn("cell", join_key)
                .join(level_medians, "cell", "left")
                .withColumn("predicted_days", F.coalesce("days", "predicted_days"))
                .drop("cell", "days")
            )
        return scored


def delivery_time_model(
    spark: SparkSession,
    source_dir: str,
    train_before: date = TRAIN_BEFORE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on deliveries ordered before `train_before` and return actual and predicted days for the rest."""
    archive = Archive(spark, source_dir)
    delivered = (
        archive.current_orders()
        .withColumn("actual_days", lead_time_days())
        .filter("actual_days IS NOT NULL")
    )
    deliveries = materialize(
        with_features(
            delivered, archive.current(PRODUCT), archive.current_parties()
        ).select("order_num", "order_date", "actual_days", *_FEATURES)
    )
    is_training = F.col("order_date") < date_literal(train_before)
    model = DeliveryTimeModel.train(
        deliveries.filter(is_training),
        model_dir or create_scratch_folder(spark, "model"),
    )
    return model.predict(deliveries.filter(~is_training)).select(
        "order_num", "actual_days", "predicted_days"
    )
