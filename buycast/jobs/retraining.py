"""Champion/challenger retraining on newly ingested labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from buycast import presets
from buycast.functions.labels import is_labelled
from buycast.jobs.holdout import train_part
from buycast.learning.fitting import train
from buycast.learning.learners import Learner
from buycast.learning.scoring import ModelSet
from buycast.operators.frames import union_with_tag
from buycast.operators.metrics import (
    compute_confusion_metrics,
    build_quality_report,
    pivot_by_model,
)
from buycast.operators.sampling import mark_holdout
from buycast.schema import ATTRIBUTES, ID, LABEL, LINE_KEYS
from buycast.sources.csv_lines import load_lines
from buycast.sources.storage import write_table

_MODEL_ROLES = ("old", "new")


def get_latest_labelled_records(df: DataFrame) -> DataFrame:
    """Return each customer's latest labelled record, ordered by file name, then line number."""
    latest_record = F.max(struct(*LINE_KEYS, *ATTRIBUTES, LABEL)).alias("last")
    latest_df = df.filter(is_labelled()).groupBy(ID).agg(latest_record)
    return latest_df.select(ID, "last.*").drop(*LINE_KEYS)


def run_champion_challenger(
    current_models: ModelSet,
    model_name: str,
    history_df: DataFrame,
    lines_df: DataFrame,
    output: str,
    learner: Learner = presets.LOGISTIC,
) -> DataFrame:
    """Train a challenger to ``model_name`` and save the model with the higher holdout F1.

    A quarter of the customers in the new batch, ``lines_df``, is held out. The challenger trains
    on the rest, plus the customers in ``history_df`` that are absent from the batch. It is promoted
    if its F1 is strictly higher or there is no champion. Metrics are written to ``report``.
    Returns both models' probabilities for each customer in the batch, and a ``promoted`` flag.
    """
    batch_df = write_table(
        get_latest_labelled_records(load_lines(lines_df, output)), output, "customers"
    )
    customers_df = mark_holdout(batch_df)
    history_only_df = history_df.filter(is_labelled()).join(batch_df, ID, "anti")
    train_df = history_only_df.unionByName(train_part(customers_df).drop("split"))
    models = {"new": train(train_df, {model_name: learner})}
    if model_name in current_models.models:
        models["old"] = current_models.only([model_name])

    keys = [ID, "split", LABEL]
    scored = {
        role: model.score(customers_df, keys).drop("model")
        for role, model in models.items()
    }
    scores_df = write_table(union_with_tag(scored, "model"), output, "scores")
    holdout_df = scores_df.filter(col("split") == "test")
    report_df = pivot_by_model(build_quality_report(holdout_df), _MODEL_ROLES)
    write_table(report_df.filter(col("metric").startswith("test")), output, "report")

    f1 = dict(
        compute_confusion_metrics(holdout_df, ["model"]).select("model", "f1").collect()
    )
    promoted = "old" not in models or f1.get("new", 0.0) > f1.get("old", 0.0)
    models["new" if promoted else "old"].save(history_df.sparkSession, output)
    probabilities = [
        F.max(when(col("model") == role, col("probability"))).alias(
            f"{role}_probability"
        )
        for role in _MODEL_ROLES
    ]
    return scores_df.groupBy(*keys).agg(*probabilities, lit(promoted).alias("promoted"))
