"""Tests that the classifier works in a SparkSession already used by other jobs."""

from tillworks.learning.classifier import score, train
from tillworks.sources.store import Store


def test_model_scores_after_write_with_row_count(spark):
    training_df = spark.range(40).selectExpr("id % 2 AS kind", "id % 2 = 1 AS outcome")
    assert Store.scratch(spark, "raw").draft_counted("examples", training_df)[1] == 40
    predictions = score(
        training_df, train(training_df, ["kind"], "outcome"), "chance"
    ).collect()
    assert len(predictions) == 40 and all(
        (row.chance > 0.5) == row.outcome for row in predictions
    )
