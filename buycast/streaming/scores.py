"""Streaming jobs on the score log, where each model's score for a customer arrives separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from buycast.functions.labels import is_labelled, predicted_class
from buycast.operators.metrics import compute_confusion_metrics
from buycast.operators.score_logs import filter_successful_scores
from buycast.operators.voting import aggregate_votes
from buycast.schema import ID, LABEL
from buycast.sources.storage import write_bucketed
from buycast.streaming.deduplication import deduplicate_stream
from buycast.streaming.running import StreamJob, start
from buycast.streaming.tables import UpsertTable


def _deduplicate_predictions(score_log: DataFrame, split: str) -> DataFrame:
    predictions = score_log.filter(col("split") == split).select(
        ID,
        "model",
        col("scored_at").cast("date").alias("score_date"),
        predicted_class("probability").alias("prediction"),
    )
    # Add a failure flag to the key so a successful retry is not dropped as a duplicate.
    flagged = predictions.withColumn("failed", isnull("prediction"))
    return deduplicate_stream(flagged, [ID, "model", "failed"]).drop("failed")


def track_votes(
    score_log: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamJob:
    """Upsert the running vote counts of each customer in the scoring split into ``votes``."""
    vote_counts = aggregate_votes(_deduplicate_predictions(score_log, "scoring"), [ID])
    table = UpsertTable(f"{output}/votes", vote_counts.schema, [ID])
    return StreamJob(start(vote_counts, table.upsert, output, trigger_interval), table)


def track_daily_metrics(
    score_log: DataFrame,
    customers: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Upsert holdout metrics per model and score date into ``daily_metrics``.

    The labels are written once, bucketed by id, to avoid shuffling them in every batch.
    """
    predictions = _deduplicate_predictions(
        filter_successful_scores(score_log).dropna(subset="scored_at"), "test"
    )
    keys = ["model", "score_date"]
    labels = write_bucketed(
        customers.filter(is_labelled()).select(ID, LABEL), output, "labels", ID
    )
    metrics = compute_confusion_metrics(predictions.join(labels, ID), keys)
    table = UpsertTable(f"{output}/daily_metrics", metrics.schema, keys)
    return StreamJob(start(metrics, table.upsert, output, trigger_interval), table)
