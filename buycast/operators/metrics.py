"""Confusion matrix counts, derived classification metrics and the ten-metric quality report.

Inputs have a 0/1 ``purchase`` and a 0/1 ``prediction``; reports also need a ``model_score`` to
rank rows by. Class 1 is the positive class.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    transform,
    when,
    zip_with,
)

from buycast.functions.ratios import safe_divide, rounded_ratio
from buycast.operators.frames import create_small_df
from buycast.operators.roc import MODEL_SCORE, auc, auc_fraction, count_ranked_pairs
from buycast.operators.score_lists import POSITION
from buycast.schema import LABEL

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
COUNT_COLUMNS = tuple(_CONFUSION_CELLS)
RATE_COLUMNS = ("accuracy", "recall", "precision", "f1")

# The report includes every metric for every split.
REPORT_SPLITS = ("train", "test")
_METRIC_NAMES = ("accuracy_score", "recall_score", "precision_score", "f1_score", "auc")
REPORT_METRICS = tuple(
    f"{split}_{metric}" for split in REPORT_SPLITS for metric in _METRIC_NAMES
)


def _is_in_cell(name: str, prediction: Column) -> Column:
    label, predicted_label = _CONFUSION_CELLS[name]
    return (col(LABEL) == label) & (prediction == predicted_label)


def _cell_conditions() -> dict[str, Column]:
    return {name: _is_in_cell(name, col("prediction")) for name in _CONFUSION_CELLS}


def confusion_counts(weight: Column | None = None) -> list[Column]:
    """Build aggregates for tp, fp, fn and tn, counting each input row ``weight`` times."""
    weight = lit(1) if weight is None else weight
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in _cell_conditions().items()
    ]


def _rate_fractions() -> list[tuple[Column, Column]]:
    """Return the numerator and denominator of each metric in ``RATE_COLUMNS``."""
    tp, fp, fn, tn = map(col, COUNT_COLUMNS)
    return [
        (tp + tn, tp + fp + fn + tn),
        (tp, tp + fn),
        (tp, tp + fp),
        (2 * tp, 2 * tp + fp + fn),
    ]


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, recall, precision and f1 to confusion counts; a zero denominator gives 0."""
    rates = (safe_divide(*fraction) for fraction in _rate_fractions())
    return counts_df.withColumns(dict(zip(RATE_COLUMNS, rates, strict=True)))


def compute_confusion_metrics(
    predictions_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Compute confusion counts, accuracy, recall, precision and F1 for each group."""
    return with_rates(predictions_df.groupBy(*groups).agg(*confusion_counts()))


def quality(
    scored_df: DataFrame, groups: Sequence[str], guides_df: DataFrame | None = None
) -> DataFrame:
    """Compute the ``compute_confusion_metrics`` columns and exact ``auc`` in one scan of ``scored_df``.

    With ``guides_df`` (see ``roc``), scores and predictions are arrays, evaluated per ``position``.
    """
    keys, conditions = groups, _cell_conditions()
    if guides_df is not None:
        keys = [*groups, POSITION]
        conditions = {
            name: transform("prediction", partial(_is_in_cell, name))
            for name in _CONFUSION_CELLS
        }
    metrics_df = with_rates(
        count_ranked_pairs(scored_df, groups, conditions, guides_df)
    )
    return metrics_df.select(*keys, *COUNT_COLUMNS, *RATE_COLUMNS, auc().alias("auc"))


def build_quality_report(
    scored_df: DataFrame,
    train_auc_from_test: bool = False,
    is_guide: Column | None = None,
) -> DataFrame:
    """Return ``(model, metric, metric_value)`` rows: five metrics per model on 'train' and 'test'.

    Values are rounded to 4 decimals and are null for an empty split. Legacy reports printed
    the holdout AUC as ``train_auc``; ``train_auc_from_test`` reproduces that. If ``is_guide``
    marks guide rows (see ``roc``), scores are shuffled in batches instead of individually.
    """
    expressions, guides_df = _cell_conditions(), None
    if is_guide is not None:
        scored_df = scored_df.withColumn(MODEL_SCORE, array(MODEL_SCORE))
        expressions = {
            name: array(condition.eqNullSafe(True))
            for name, condition in expressions.items()
        }
        guides_df = scored_df.filter(is_guide)
    counts_df = count_ranked_pairs(
        scored_df, ["model", "split"], expressions, guides_df
    )
    fractions = [
        (numerator, greatest(denominator, lit(1)))
        for numerator, denominator in _rate_fractions()
    ]
    numerators, denominators = zip(*fractions, auc_fraction(), strict=True)
    values = zip_with(
        array(*numerators), array(*denominators), lambda a, b: rounded_ratio(a, b)
    )
    by_model_df = (
        counts_df.select("model", "split", values.alias("values"))
        .groupBy("model")
        .agg(
            *(
                F.max(when(col("split") == s, col("values"))).alias(s)
                for s in REPORT_SPLITS
            )
        )
    )
    expressions = {
        f"{split}_{metric}": get(split, position)
        for split in REPORT_SPLITS
        for position, metric in enumerate(_METRIC_NAMES)
    }
    if train_auc_from_test:
        expressions["train_auc"] = expressions["test_auc"]
    return by_model_df.withColumns(expressions).unpivot(
        "model", list(expressions), "metric", "metric_value"
    )


def pivot_by_model(report_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot a quality report to one row for each of the ten metrics and one column per given model."""
    all_metrics_df = create_small_df(
        report_df.sparkSession, zip(REPORT_METRICS), "metric string"
    )
    value_by_model = {
        name: when(col("model") == name, col("metric_value")) for name in models
    }
    return (
        report_df.unionByName(all_metrics_df, allowMissingColumns=True)
        .groupBy("metric")
        .agg(*(F.max(value).alias(name) for name, value in value_by_model.items()))
    )
