"""Ensemble voting over the binary predictions of several models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from buycast.functions.labels import predicted_class, ensemble_votes
from buycast.operators.metrics import (
    REPORT_SPLITS,
    compute_confusion_metrics,
    confusion_counts,
    with_rates,
)
from buycast.operators.score_logs import filter_successful_scores, with_labels
from buycast.schema import ID, LABEL

# The number of subsets doubles with each model; this limit allows 4,095.
MAX_SUBSET_MODELS = 12


def with_votes(vote_counts: DataFrame) -> DataFrame:
    """Add the majority and any-model votes to a DataFrame with ``n_models`` and ``n_yes``."""
    return vote_counts.withColumns(ensemble_votes(col("n_yes"), col("n_models")))


def vote_across_columns(df: DataFrame, predictions: Sequence[Column]) -> DataFrame:
    """Add ``n_models``, ``n_yes`` and both ensemble votes from one prediction column per model."""
    count_columns = {
        "n_models": lit(len(predictions)),
        "n_yes": sum(predictions, lit(0)),
    }
    return with_votes(df.withColumns(count_columns))


def aggregate_votes(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate one ``prediction`` row per model into votes per key, ignoring null predictions."""
    return with_votes(
        predictions.groupBy(*keys).agg(
            count("prediction").cast("int").alias("n_models"),
            count_if(col("prediction") == 1).cast("int").alias("n_yes"),
        )
    )


def aggregate_logged_votes(score_log: DataFrame) -> DataFrame:
    """Aggregate votes per customer and split after deduplicating each model's predictions."""
    predictions = score_log.select(
        ID, "split", "model", predicted_class("probability").alias("prediction")
    )
    return aggregate_votes(predictions.distinct(), [ID, "split"])


def evaluate_vote_rules(score_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute confusion counts and rates for the 'majority' and 'any' rules per labelled split."""
    votes = aggregate_logged_votes(
        filter_successful_scores(score_log).filter(col("split").isin(*REPORT_SPLITS))
    )
    rules = [col("vote_majority").alias("majority"), col("vote_any").alias("any")]
    predictions = with_labels(votes, customers).unpivot(
        ["split", LABEL], rules, "vote_rule", "prediction"
    )
    return compute_confusion_metrics(predictions, ["vote_rule", "split"])


def evaluate_vote_subsets(
    score_log: DataFrame, customers: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute holdout metrics for the majority vote of every subset of ``models``, ranked by F1.

    Only customers scored by all models are included. They are pre-aggregated by prediction
    pattern, so exploding by subset expands a few dozen rows rather than every customer row.
    """
    models = sorted(set(models))
    if not 1 <= len(models) <= MAX_SUBSET_MODELS:
        raise ValueError(f"name between 1 and {MAX_SUBSET_MODELS} models")
    all_models_mask = 2 ** len(models) - 1

    model_index = array_position(lit(models), col("model")) - 1
    model_bit = F.pow(2, model_index).cast("int")
    # Bitwise OR is idempotent, so the log needs no separate deduplication.
    customer_masks = (
        filter_successful_scores(score_log)
        .filter((col("split") == "test") & col("model").isin(models))
        .groupBy(ID)
        .agg(
            bit_or(model_bit).alias("voters"),
            bit_or(model_bit * predicted_class("probability")).alias("pattern"),
        )
        .filter(col("voters") == all_models_mask)
    )
    pattern_counts = (
        with_labels(customer_masks, customers).groupBy("pattern", LABEL).count()
    )
    # A zero-count placeholder row keeps every subset in the result even if no customer qualifies.
    pattern_counts = pattern_counts.union(score_log.sparkSession.sql("SELECT 0, 0, 0L"))

    subset = col("subset")
    n_models = bit_count(subset)
    majority = ensemble_votes(bit_count(subset.bitwiseAND(col("pattern"))), n_models)[
        "vote_majority"
    ]
    member_names = [
        when(subset.bitwiseAND(2**i) != 0, name) for i, name in enumerate(models)
    ]
    counts = (
        pattern_counts.withColumn(
            "subset", explode(sequence(lit(1), lit(all_models_mask)))
        )
        .withColumn("prediction", majority)
        .groupBy(
            concat_ws("+", *member_names).alias("members"), n_models.alias("n_models")
        )
        .agg(*confusion_counts(col("count")))
    )
    rank_window = Window.orderBy(desc("f1"), "n_models", "members")
    return with_rates(counts).withColumn("f1_rank", row_number().over(rank_window))
