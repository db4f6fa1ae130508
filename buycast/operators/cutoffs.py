"""Decision threshold tuning for classifying customers as buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from buycast.functions.ratios import safe_divide
from buycast.operators.lookups import join_lookup
from buycast.operators.roc import MODEL_SCORE, cumulative_counts_by_score
from buycast.operators.score_logs import filter_successful_scores
from buycast.schema import ID, LABEL


def find_best_thresholds(scores_df: DataFrame) -> DataFrame:
    """Find the inclusive threshold that maximises each model's F1, preferring the highest on ties.

    Every distinct score is evaluated as a point on the model's ROC curve.
    """
    roc_df = cumulative_counts_by_score(scores_df, ["model"]).withColumnRenamed(
        MODEL_SCORE, "threshold"
    )
    f1 = safe_divide(2 * col("tp"), col("tp") + col("fp") + col("tp_total"))
    best = F.max(struct(f1.alias("train_f1"), "threshold")).alias("best")
    return (
        roc_df.groupBy("model")
        .agg(best)
        .select("model", "best.threshold", "best.train_f1")
    )


def _join_thresholds(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    return join_lookup(
        df, thresholds_df.select("model", "threshold"), ["model"], [ID], "inner"
    )


def predict_new_customers(log_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Deduplicate new customers' logged scores and add ``prediction`` using each model's threshold."""
    scores_df = (
        filter_successful_scores(log_df)
        .filter(col("split") == "scoring")
        .select("model", ID, "probability")
    )
    prediction = (
        (col("probability") >= col("threshold")).cast("int").alias("prediction")
    )
    return _join_thresholds(scores_df.distinct(), thresholds_df).select(
        *scores_df.columns, prediction
    )


def build_threshold_report(
    thresholds_df: DataFrame, holdout_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Report holdout F1 at the tuned and default (0.5) thresholds, with predicted buyer counts."""

    def f1_score(predicted_positive: Column) -> Column:
        actual_positive = col(LABEL) == 1
        return safe_divide(
            2 * count_if(predicted_positive & actual_positive),
            count_if(predicted_positive) + count_if(actual_positive),
        )

    holdout_metrics_df = (
        _join_thresholds(holdout_df, thresholds_df)
        .groupBy("model")
        .agg(
            f1_score(col(MODEL_SCORE) >= col("threshold")).alias("test_f1"),
            f1_score(col("prediction") == 1).alias("default_test_f1"),
        )
    )
    counts_df = predictions_df.groupBy("model").agg(
        count("*").alias("n_scoring"), F.sum("prediction").alias("n_buyers")
    )
    return (
        thresholds_df.join(holdout_metrics_df, "model", "left")
        .join(counts_df, "model", "left")
        .fillna(0)
    )
