"""Predict which order lines are likely to be refunded."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_date
from tillworks.learning.classifier import score, train
from tillworks.models.shop import open_shop
from tillworks.scratch import make_scratch_path

FEATURES = ["product_id", "is_primary_item", "price_tier"]
TRAIN_CUTOFF_DATE = date(2025, 7, 1)


def _add_features(lines: DataFrame) -> DataFrame:
    return lines.withColumn("price_tier", F.floor(F.log2(F.abs("price_usd") + 1)))


def train_refund_risk_model(refunded_lines: DataFrame) -> PipelineModel:
    """Train the refund classifier. The order lines should be old enough for their refunds to have been recorded."""
    was_refunded = F.coalesce(F.col("refund_amount_usd") > 0, F.lit(False))
    return train(
        _add_features(refunded_lines).withColumn("was_refunded", was_refunded),
        FEATURES,
        "was_refunded",
    )


def score_refund_risk(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``refund_probability`` to each staged order line, using only features known at the time of sale."""
    return score(_add_features(lines), model, "refund_probability").drop("price_tier")


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on lines before ``train_before``, save the model, and return predictions and actuals for later lines."""
    lines = open_shop(spark, data_dir).refunded_lines
    is_training_row = truncate_to_date("created_at") < train_before
    model = train_refund_risk_model(lines.filter(is_training_row))
    model.save(model_path or make_scratch_path(spark, "refund-risk-model"))
    return score_refund_risk(lines.filter(~is_training_row), model).select(
        "order_item_id",
        "refund_probability",
        (F.col("refund_amount_usd") > 0).alias("was_refunded"),
    )
