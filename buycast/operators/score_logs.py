"""Model score logs: one probability per customer and model, with duplicates and failed scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, isnotnull

from buycast.functions.labels import is_labelled, predicted_class
from buycast.operators.metrics import REPORT_SPLITS
from buycast.operators.roc import MODEL_SCORE
from buycast.schema import ID, LABEL


def filter_successful_scores(score_log: DataFrame) -> DataFrame:
    """Return the log rows whose probability is neither null nor NaN."""
    return score_log.filter(isnotnull("probability") & ~isnan("probability"))


def with_labels(score_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer labels onto the log, dropping rows of unlabelled customers."""
    return score_log.join(customers.filter(is_labelled()).select(ID, LABEL), ID)


def get_labelled_scores(
    score_log: DataFrame, customers: DataFrame, splits: Sequence[str] = REPORT_SPLITS
) -> DataFrame:
    """Return deduplicated successful scores with labels and predictions, for computing metrics."""
    scores = (
        filter_successful_scores(score_log)
        .filter(col("split").isin(*splits))
        .select(ID, "model", "split", col("probability").alias(MODEL_SCORE))
        .distinct()
    )
    return with_labels(scores, customers).withColumn(
        "prediction", predicted_class(MODEL_SCORE)
    )


def attach_predictions(
    customers: DataFrame, score_log: DataFrame, model: str
) -> DataFrame:
    """Add one model's ``probability`` and ``prediction``, null for customers it did not score."""
    scores = (
        filter_successful_scores(score_log)
        .filter(col("model") == model)
        .select(ID, "probability")
        .distinct()
    )
    return customers.join(scores, ID, "left").select(
        *customers.columns,
        "probability",
        predicted_class("probability").alias("prediction")
    )
