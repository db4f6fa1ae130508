"""Queries that evaluate, compare, ensemble and export previously logged model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buycast.functions.labels import predicted_class
from buycast.operators import cutoffs, metrics, roc, voting
from buycast.operators.score_logs import get_labelled_scores
from buycast.plans import sql_parts as sql
from buycast.schema import ID, MODEL_FAMILIES
from buycast.sources import csv_export
from buycast.sources.storage import resolve_output_dir, write_table
from buycast.sources.tables import read_table, read_tables

_GROUPS = ("model", "split")


def _read_log_and_customers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "model_scores", "training_rows")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(*_read_log_and_customers(spark, data_dir))


# Defines the ``scores`` CTE: deduplicated successful scores of labelled customers.
LABELLED_SCORES_SQL = """
scores AS (
    SELECT DISTINCT s.*, purchase, (probability > 0.5)::INT AS prediction
    FROM model_scores s JOIN training_rows USING (id)
    WHERE split IN ('train', 'test') AND NOT isnan(probability) AND purchase IN (0, 1))"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall, precision and F1 per model on the training and holdout splits."""
    return metrics.compute_confusion_metrics(
        _read_labelled_scores(spark, data_dir), _GROUPS
    )


CONFUSION_METRICS_SQL = f"""
WITH {LABELLED_SCORES_SQL} SELECT model, split, {sql.CONFUSION} FROM scores GROUP BY model, split"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model on the training and holdout splits."""
    return roc.roc_points(_read_labelled_scores(spark, data_dir), _GROUPS)


ROC_CURVE_SQL = f"""
WITH {LABELLED_SCORES_SQL},
points AS (
    SELECT DISTINCT model, split, dense_rank() OVER falling AS point_no, probability AS threshold,
        (sum(purchase) OVER falling)::BIGINT AS tp, (sum(1 - purchase) OVER falling)::BIGINT AS fp
    FROM scores WINDOW falling AS (PARTITION BY model, split ORDER BY probability DESC)
    UNION SELECT model, split, 0, NULL, 0, 0 FROM scores)
SELECT *, tp / nullif(max(tp) OVER curve, 0) AS tpr, fp / nullif(max(fp) OVER curve, 0) AS fpr
FROM points WINDOW curve AS (PARTITION BY model, split)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model on the training and holdout splits."""
    return roc.exact_auc(_read_labelled_scores(spark, data_dir), _GROUPS)


ROC_AUC_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {sql.areas("scores", "model, split", "probability")}
SELECT model, split, n_positive, n_negative, auc FROM areas"""


def roc_auc_approx(
    spark: SparkSession, data_dir: str, max_error: float = 0.002
) -> DataFrame:
    """Approximate the ROC AUC to within ``max_error``, without ranking the scores."""
    return roc.approximate_auc(
        _read_labelled_scores(spark, data_dir), _GROUPS, max_error
    )


def metrics_report(
    spark: SparkSession, data_dir: str, train_auc_from_test: bool = False
) -> DataFrame:
    """Build each model's ten-metric quality report, comparing training and holdout."""
    return metrics.build_quality_report(
        _read_labelled_scores(spark, data_dir), train_auc_from_test
    )


METRICS_REPORT_SQL = f"""
WITH {LABELLED_SCORES_SQL}, {sql.areas("scores", "model, split", "probability")},
counts AS (SELECT model, split, {sql.CONFUSION} FROM scores GROUP BY model, split),
fractions AS (
    SELECT model, split,
        unnest(['accuracy_score', 'recall_score', 'precision_score', 'f1_score', 'auc']) AS measure,
        10000 * unnest([tp + tn, tp, tp, 2 * tp, twice_won]) AS top,
        greatest(1, unnest(
            [tp + fp + fn + tn, tp + fn, tp + fp, 2 * tp + fp + fn, 2 * n_positive * n_negative]
        )) AS bottom
    FROM (SELECT DISTINCT model, unnest(['train', 'test']) AS split FROM scores)
    LEFT JOIN counts USING (model, split) LEFT JOIN areas USING (model, split))
SELECT model, split || '_' || measure AS metric,
    (top // bottom + (2 * (top % bottom) + (top // bottom) % 2 > bottom)::INT) / 10000
        AS metric_value
FROM fractions"""


def compare_models(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Pivot the quality report to one row per metric and one column per model family."""
    scores = _read_labelled_scores(spark, data_dir).filter(col("model").isin(*models))
    return metrics.pivot_by_model(metrics.build_quality_report(scores), models)


COMPARE_MODELS_SQL = f"""
SELECT metric, {sql.format_each("max(metric_value) FILTER (model = '{0}') AS {0}", MODEL_FAMILIES)}
FROM (SELECT unnest({list(metrics.REPORT_METRICS)}) AS metric)
LEFT JOIN ({METRICS_REPORT_SQL}) USING (metric)
GROUP BY metric"""


def tune_decision_threshold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select each model's threshold by best training F1, evaluate it on the holdout and apply it.

    Writes a ``thresholds`` table and a ``predictions`` table covering every logged new customer.
    """
    output = resolve_output_dir(spark, output)
    score_log, customers = _read_log_and_customers(spark, data_dir)
    train, test = (
        get_labelled_scores(score_log, customers, [split])
        for split in metrics.REPORT_SPLITS
    )
    thresholds = write_table(cutoffs.find_best_thresholds(train), output, "thresholds")
    predictions = write_table(
        cutoffs.predict_new_customers(score_log, thresholds), output, "predictions"
    )
    return cutoffs.build_threshold_report(thresholds, test, predictions)


_F1 = """coalesce(2 * count(*) FILTER (purchase = 1 AND {0})
    / nullif(count(*) FILTER (purchase = 1) + count(*) FILTER ({0}), 0), 0)"""
TUNE_DECISION_THRESHOLD_SQL = f"""
WITH {LABELLED_SCORES_SQL},
tried AS (
    SELECT model, probability AS threshold,
        2 * sum(purchase) OVER falling
            / (count(*) OVER falling + sum(purchase) OVER (PARTITION BY model)) AS train_f1
    FROM scores WHERE split = 'train'
    WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)),
chosen AS (SELECT DISTINCT ON (model) * FROM tried ORDER BY train_f1 DESC, threshold DESC),
tested AS (
    SELECT model, threshold, train_f1, {_F1.format("probability >= threshold")} AS test_f1,
        {_F1.format("probability > 0.5")} AS default_test_f1
    FROM chosen LEFT JOIN (SELECT * FROM scores WHERE split = 'test') USING (model)
    GROUP BY ALL)
SELECT tested.*, count(id) AS n_scoring, count(*) FILTER (probability >= threshold) AS n_buyers
FROM tested LEFT JOIN (
    SELECT DISTINCT model, id, probability FROM model_scores
    WHERE split = 'scoring' AND NOT isnan(probability)) USING (model)
GROUP BY ALL"""


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's majority vote and any-model vote from the logged predictions."""
    return voting.aggregate_logged_votes(read_table(spark, data_dir, "model_scores"))


_MODEL_PREDICTIONS = """(
    SELECT DISTINCT id, split, model,
        CASE WHEN NOT isnan(probability) THEN (probability > 0.5)::INT END AS prediction
    FROM model_scores)"""
ENSEMBLE_VOTES_SQL = (
    f"SELECT id, split, {sql.VOTES} FROM {_MODEL_PREDICTIONS} GROUP BY id, split"
)


def vote_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both voting rules against the labels to show the gain from ensembling."""
    return voting.evaluate_vote_rules(*_read_log_and_customers(spark, data_dir))


VOTE_METRICS_SQL = f"""
WITH {LABELLED_SCORES_SQL},
voted AS (SELECT id, split, purchase, {sql.VOTES} FROM scores GROUP BY id, split, purchase)
SELECT vote_rule, split, {sql.CONFUSION}
FROM (
    SELECT *, unnest(['majority', 'any']) AS vote_rule,
        unnest([vote_majority, vote_any]) AS prediction
    FROM voted)
GROUP BY vote_rule, split"""


def vote_subset_metrics(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODEL_FAMILIES
) -> DataFrame:
    """Evaluate each model subset's majority vote on the holdout, for ensemble selection."""
    return voting.evaluate_vote_subsets(
        *_read_log_and_customers(spark, data_dir), models
    )


VOTE_SUBSET_METRICS_SQL = f"""
WITH {LABELLED_SCORES_SQL},
subsets AS (
    SELECT [name FOR name, i IN {sorted(MODEL_FAMILIES)} IF (bits >> (i - 1)) & 1 = 1] AS names
    FROM range(1, 32) AS numbers(bits)),
complete AS (
    SELECT * FROM scores WHERE split = 'test' AND model IN {MODEL_FAMILIES}
    QUALIFY count(*) OVER (PARTITION BY id) = 5),
voted AS (
    SELECT names, purchase, (2 * sum(complete.prediction) >= count(*))::INT AS prediction
    FROM (SELECT names, unnest(names) AS model FROM subsets) JOIN complete USING (model)
    GROUP BY names, id, purchase)
SELECT *, (row_number() OVER (ORDER BY f1 DESC, n_models, members))::INT AS f1_rank
FROM (
    SELECT array_to_string(names, '+') AS members, len(names)::INT AS n_models, {sql.CONFUSION}
    FROM subsets LEFT JOIN voted USING (names) GROUP BY names)"""


def submission_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    header: tuple[str, str] = csv_export.SUBMISSION_HEADER,
) -> DataFrame:
    """Write a two-column CSV submission per model and return the rows read back from the files."""
    output = resolve_output_dir(spark, output)
    predictions = (
        read_table(spark, data_dir, "model_scores")
        .filter(col("split") == "scoring")
        .select("model", ID, predicted_class("probability").alias("prediction"))
        .distinct()
    )
    csv_export.write_submissions(predictions, output, header)
    return csv_export.read_submissions(spark, output)


SUBMISSION_EXPORT_SQL = (
    f"SELECT model, id, prediction FROM {_MODEL_PREDICTIONS} WHERE split = 'scoring'"
)
