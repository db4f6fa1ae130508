"""Queries that run a streaming job over the available input and return its output table.

Rerunning a query with the same ``output`` processes only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from buycast.operators.preparation import fit_feature_state
from buycast.plans import sql_parts as sql
from buycast.plans.evaluation import ENSEMBLE_VOTES_SQL, LABELLED_SCORES_SQL
from buycast.plans.loading import validated_lines_sql
from buycast.plans.stored_models import read_stored_models, stored_scores_sql
from buycast.schema import (
    CATEGORICAL_COLUMNS,
    FEED_SCHEMA,
    ID,
    LINE_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from buycast.sources.storage import resolve_output_dir
from buycast.sources.stored_models import LINEAR_KINDS
from buycast.sources.tables import read_training, stream_table
from buycast.streaming import feed, ingest, scores


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "scoring_feed", FEED_SCHEMA)


def _read_score_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "model_scores", SCORE_LOG_SCHEMA)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest training CSV lines into typed and quarantine tables and return counts per file."""
    lines_df = stream_table(spark, data_dir, "training_csv", LINE_SCHEMA)
    job = ingest.ingest_lines(lines_df, resolve_output_dir(spark, output))
    return ingest.sum_counts_by_file(job.result(spark))


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(judged.line) AS n_skipped,
    count(judged.line) - count(reason) AS n_accepted, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND purchase = 0) AS n_class_0,
    count(*) FILTER (reason IS NULL AND purchase = 1) AS n_class_1
FROM training_csv LEFT JOIN ({validated_lines_sql("training_csv")}) judged USING (file_name, line_no)
GROUP BY file_name"""


def stream_prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute features for each incoming customer record using fixed training statistics."""
    state = fit_feature_state(read_training(spark, data_dir))
    job = feed.prepare_events(
        _read_feed_stream(spark, data_dir), state, resolve_output_dir(spark, output)
    )
    return job.result(spark)


STREAM_PREPARE_FEATURES_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.EVENTS}, {sql.prepared_cte("feed_events")}
SELECT event_id, id, {sql.FEATURES} FROM prepared"""


def stream_score_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the majority and any-positive votes of all stored models per incoming record."""
    models = read_stored_models(spark, data_dir)
    job = feed.vote_on_events(
        _read_feed_stream(spark, data_dir), models, resolve_output_dir(spark, output)
    )
    return job.result(spark)


STREAM_SCORE_VOTES_SQL = f"""
WITH RECURSIVE {sql.CUSTOMERS}, {sql.EVENTS}, {stored_scores_sql("feed_events", "event_id")}
SELECT event_id, id, {sql.VOTES}
FROM feed_events LEFT JOIN scores USING (event_id) GROUP BY event_id, id"""


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = "logistic",
) -> DataFrame:
    """Track each customer's latest purchase probability, handling out-of-order change events."""
    models = read_stored_models(spark, data_dir, LINEAR_KINDS)
    job = feed.track_latest_predictions(
        _read_feed_stream(spark, data_dir),
        models,
        model,
        resolve_output_dir(spark, output),
    )
    return job.result(spark).select(ID, feed.EVENT_ID, "probability", "prediction")


STREAM_LATEST_PREDICTIONS_SQL = f"""
WITH RECURSIVE {sql.CUSTOMERS}, {sql.EVENTS},
latest AS (
    SELECT * FROM feed_events WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY changed_at DESC NULLS LAST, event_id DESC)),
{stored_scores_sql("latest", ID)}
SELECT id, event_id, probability, prediction
FROM latest LEFT JOIN (SELECT * FROM linear_scores WHERE model = 'logistic') USING (id)"""


def stream_input_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming records per day with nulls, salaries below the floor or unseen categories."""
    job = feed.check_inputs(
        _read_feed_stream(spark, data_dir),
        read_training(spark, data_dir),
        resolve_output_dir(spark, output),
    )
    return job.result(spark)


_UNSEEN = """count({0}) FILTER ({0} NOT IN (SELECT {0} FROM training_rows WHERE {0} IS NOT NULL))
    AS n_unseen_{0}"""
STREAM_INPUT_CHECKS_SQL = f"""
WITH {sql.EVENTS}
SELECT changed_at::DATE AS change_date, count(*) AS n_events,
    sum({sql.NULL_COUNT})::BIGINT AS n_missing_values,
    count(*) FILTER ({sql.NULL_COUNT} > 0) AS n_incomplete,
    count(*) FILTER (salary < 1796) AS n_below_floor, {sql.format_each(_UNSEEN, CATEGORICAL_COLUMNS)}
FROM feed_events WHERE changed_at IS NOT NULL GROUP BY change_date"""


def stream_votes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each new customer's ensemble votes as model scores arrive at different times."""
    job = scores.track_votes(
        _read_score_log_stream(spark, data_dir), resolve_output_dir(spark, output)
    )
    return job.result(spark)


STREAM_VOTES_SQL = (
    f"SELECT * EXCLUDE (split) FROM ({ENSEMBLE_VOTES_SQL}) WHERE split = 'scoring'"
)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each model's daily holdout accuracy, recall, precision and F1 as scores arrive."""
    job = scores.track_daily_metrics(
        _read_score_log_stream(spark, data_dir),
        read_training(spark, data_dir),
        resolve_output_dir(spark, output),
    )
    return job.result(spark)


STREAM_DAILY_METRICS_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT model, scored_at::DATE AS score_date, {sql.CONFUSION}
FROM scores WHERE split = 'test' AND scored_at IS NOT NULL GROUP BY model, score_date"""
