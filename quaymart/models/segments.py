"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.dates import REPORTING_DAY, date_literal
from quaymart.functions.money import zero_if_null, order_amount
from quaymart.sources.archive import Archive
from quaymart.sources.files import Folder
from quaymart.sources.scratch import materialize, create_scratch_folder

NUM_SEGMENTS = 5
SEED = 42

# Log-transform the features because all three are long-tailed.
_FEATURE_EXPRS = [
    f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "order_count", "spend")
]


def compute_rfm_features(orders: DataFrame, as_of: date) -> DataFrame:
    as_of_date = date_literal(as_of)
    return (
        orders.filter("is_sale AND is_delivered AND buyer IS NOT NULL")
        .filter(F.col("order_date") <= as_of_date)
        .groupBy("buyer")
        .agg(
            F.datediff(as_of_date, F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            zero_if_null(F.sum(order_amount())).alias("spend"),
        )
    )


class SegmentModel:
    """Scaling parameters and centroids from the latest saved model version. Segment 0 has the lowest spend."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        params = folder.read_json(f"segments/{folder.names('segments')[-1]}")
        self.scaling = params["scaling"]
        self.centres = params["centres"]

    @classmethod
    def train(
        cls, rfm: DataFrame, path: str, num_segments: int = NUM_SEGMENTS
    ) -> "SegmentModel":
        buyer_count, *scaling = rfm.agg(
            F.count("*"), *map(_mean_and_stddev, _FEATURE_EXPRS)
        ).first()
        if buyer_count:
            vectors = rfm.select(
                array_to_vector(F.array(*_standardise_features(scaling))).alias(
                    "features"
                )
            )
            model = KMeans(k=num_segments, seed=SEED, maxIter=100, tol=0.01).fit(
                vectors
            )
            centres = sorted(
                (centre.tolist() for centre in model.clusterCenters()),
                key=lambda centre: centre[::-1],
            )
        else:
            scaling = [[0, 0]] * len(_FEATURE_EXPRS)
            centres = [[0] * len(_FEATURE_EXPRS)]
        folder = Folder(rfm.sparkSession, path)
        version = len(folder.names("segments")) + 1
        folder.write_json(
            f"segments/{version:06d}.json", {"scaling": scaling, "centres": centres}
        )
        return cls(rfm.sparkSession, path)

    def predict(self, rfm: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        distances = F.array(
            *(
                F.expr(
                    " + ".join(
                        f"pow(point[{axis}] - ({value}d), 2)"
                        for axis, value in enumerate(centre)
                    )
                )
                for centre in self.centres
            )
        )
        return (
            rfm.withColumn("point", F.array(*_standardise_features(self.scaling)))
            .withColumn("distances", distances)
            .selectExpr(
                *rfm.columns,
                "int(array_position(distances, array_min(distances)) - 1) AS segment",
            )
        )


def _mean_and_stddev(value: str) -> Column:
    """Return `[mean, stddev]`, forcing stddev to 0 for a constant feature so scaling can't amplify rounding error."""
    return F.expr(
        f"array(avg({value}), IF(min({value}) < max({value}), stddev_pop({value}), 0))"
    )


def _standardise_features(scaling: list[list[float]]) -> list[Column]:
    return [
        (F.expr(feature_expr) - mean) / stddev if stddev else F.lit(0.0)
        for feature_expr, (mean, stddev) in zip(_FEATURE_EXPRS, scaling, strict=True)
    ]


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Return RFM features and one of five segments for each customer with a delivered order."""
    rfm = materialize(
        compute_rfm_features(Archive(spark, source_dir).current_orders(), as_of)
    )
    return SegmentModel.train(
        rfm, model_dir or create_scratch_folder(spark, "model")
    ).predict(rfm)
