"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import or_zero, safe_divide
from tillworks.functions.money import total
from tillworks.models.shop import open_shop
from tillworks.periods import AS_OF_DATE
from tillworks.scratch import checkpointed
from tillworks.session import map_concurrently

RFM_COLUMNS = ("recency_days", "order_count", "spend")

# k-means can converge to a poor local optimum, so fit once per seed and keep the model with the lowest cost.
SEEDS = (1, 2, 3)


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's days since their latest order, order count and total spend, all floored at 0."""
    return (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.greatest(F.datediff(F.lit(as_of), F.max("created_at")), F.lit(0)).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            F.greatest(total("price_usd"), F.lit(0)).alias("spend"),
        )
    )


def assign_segments(rfm_metrics: DataFrame, k: int) -> DataFrame:
    """Cluster the output of `compute_rfm_metrics` with k-means, numbering segments from 1 by ascending mean spend."""
    points = _add_scaled_features(checkpointed(rfm_metrics))
    k = points.select("point").distinct().limit(k).count()
    if k < 2:
        return points.drop("point").withColumn("segment", F.lit(1))

    points = points.withColumn("features", array_to_vector("point"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(points)

    best_model = min(
        map_concurrently(rfm_metrics.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    clustered = best_model.transform(points)
    mean_spend = dict(clustered.groupBy("prediction").avg("spend").collect())
    segment = F.array_position(
        F.lit(sorted(mean_spend, key=mean_spend.get)), F.col("prediction")
    )
    return clustered.select(*rfm_metrics.columns, segment.cast("int").alias("segment"))


def _add_scaled_features(rfm_metrics: DataFrame) -> DataFrame:
    """Log-transform and standardize the metrics, so that neither outliers (resellers) nor one metric's scale dominate."""
    logs = [F.log1p(name) for name in RFM_COLUMNS]
    means, stddevs = rfm_metrics.agg(
        F.array(*map(F.avg, logs)), F.array(*map(F.stddev_pop, logs))
    ).first()
    z_scores = (
        or_zero(safe_divide(log - mean, F.lit(stddev)))
        for log, mean, stddev in zip(logs, means, stddevs, strict=True)
    )
    return rfm_metrics.withColumn("point", F.array(*z_scores))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE, k: int = 5
) -> DataFrame:
    """Return each customer's RFM metrics and segment, for targeting promotions."""
    return assign_segments(
        compute_rfm_metrics(open_shop(spark, data_dir).orders, as_of), k
    )
