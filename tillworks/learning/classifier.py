"""Logistic regression on categorical features, as a Spark ML pipeline that can be saved and loaded.

Examples with identical features and label are first aggregated into one weighted row. This yields the same model, but
training iterates over distinct feature combinations instead of individual sales or sessions.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_by_name
from tillworks.scratch import checkpointed, make_scratch_path
from tillworks.session import create_local_dataframe

# Spark ML's maximum vector size. CountVectorizer's default vocabSize would keep only the most frequent values.
MAX_CATEGORIES = 2**31 - 1

# Prior standard deviation of each coefficient, in log odds. Regularization shrinks those of rare values towards zero.
PRIOR_STDDEV = 0.7

COMBINATIONS_PER_TASK = 200_000


def train(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a classifier for boolean ``label_col``, with one coefficient per feature value; unseen values are ignored."""
    # A pseudocount of 0.5 per class keeps the fit well defined when the training data has only one class or is empty.
    pseudocounts = create_local_dataframe(
        training_df.sparkSession,
        [(0.0, 0.5), (1.0, 0.5)],
        "label double, weight double",
    )
    counts = training_df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    weighted_df = checkpointed(union_by_name([counts, pseudocounts]))
    num_combinations, total_weight = weighted_df.agg(
        F.count("*"), F.sum("weight")
    ).first()
    feature_exprs = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in feature_cols
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({feature_exprs}) AS feature_values FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="feature_values", outputCol="features", vocabSize=MAX_CATEGORIES
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=1 / (PRIOR_STDDEV**2 * total_weight),
            standardization=False,
            tol=1e-4,
        ),
    ]
    # Sort the rows to make training deterministic.
    sorted_df = weighted_df.coalesce(
        num_combinations // COMBINATIONS_PER_TASK + 1
    ).sortWithinPartitions(weighted_df.columns)
    # A newly fitted model references the SparkSession through its training summary, and a session that has observed
    # any metric cannot be serialized to executors. Saving and reloading the model drops the summary.
    path = make_scratch_path(training_df.sparkSession, "model")
    Pipeline(stages=stages).fit(sorted_df).save(path)
    return PipelineModel.load(path)


def score(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class to ``df`` as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
