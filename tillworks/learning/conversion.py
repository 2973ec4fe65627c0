"""Predict the probability that a session converts to an order, using features known at session start."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import truncate_to_date
from tillworks.functions.text import label
from tillworks.learning.classifier import score, train
from tillworks.models.shop import open_shop
from tillworks.scratch import make_scratch_path

FEATURES = [
    "source",
    "device",
    "source_and_device",
    "is_repeat_session",
    "is_signed_in",
]
TRAIN_CUTOFF_DATE = date(2025, 7, 1)


def label_conversions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate sessions and flag those with a matching order as ``converted``."""
    converted_sessions = orders.select(
        "website_session_id", F.lit(True).alias("converted")
    ).distinct()
    return (
        sessions.distinct()
        .join(converted_sessions, "website_session_id", "left")
        .fillna(False, "converted")
    )


def _add_features(sessions: DataFrame) -> DataFrame:
    source = label("utm_source")
    device = label("device_type")
    return sessions.withColumns(
        {
            "source": source,
            "device": device,
            "source_and_device": F.concat_ws("\t", source, device),
            "is_signed_in": F.col("user_id").isNotNull(),
        }
    )


def train_conversion_model(sessions: DataFrame) -> PipelineModel:
    """Train the conversion model on the output of `label_conversions`."""
    return train(_add_features(sessions), FEATURES, "converted")


def score_conversion(sessions: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted ``order_probability`` to each staged session."""
    return score(_add_features(sessions), model, "order_probability").select(
        *sessions.columns, "order_probability"
    )


def session_conversion_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Train on sessions before the cutoff, save the model, and return scores and actual labels for later sessions."""
    shop = open_shop(spark, data_dir)
    sessions = label_conversions(
        shop.sessions.drop("utm_campaign", "utm_content", "http_referer"), shop.orders
    )
    is_training = truncate_to_date("created_at") < train_before
    model = train_conversion_model(sessions.filter(is_training))
    model.save(model_path or make_scratch_path(spark, "conversion-model"))
    return score_conversion(sessions.filter(~is_training), model).select(
        "website_session_id", "order_probability", "converted"
    )
