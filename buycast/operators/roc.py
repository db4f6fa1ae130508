"""ROC curves and area under the curve (AUC).

Inputs have a 0/1 ``purchase`` and a non-missing ``model_score``. Rows are pre-aggregated by score
to collapse ties before the shuffle, and the counts are then range-partitioned so that no task
holds all of a model's scores. For AUC, each range is aggregated within its partition, and only
those partial aggregates are shuffled again.

When ``guides`` is given, ``model_score`` is an array of scores, and each ``position`` is evaluated
as a separate group. ``guides`` is a sample of about one row in ``ROWS_PER_GUIDE``, scored the same
way. It only determines the partitioning; see ``score_lists``.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    rank,
    struct,
    try_divide,
    when,
)

from buycast.operators.running_totals import with_running_totals
from buycast.operators.score_lists import POSITION, RANGE, aggregate_score_ranges
from buycast.schema import LABEL
from buycast.session import ship_package

MODEL_SCORE = "model_score"


def _count_by_score(
    scored_df: DataFrame,
    groups: Sequence[str],
    extra_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    conditions = {"n_positive": col(LABEL) == 1, "n_negative": col(LABEL) == 0}
    conditions.update(extra_conditions or {})
    return scored_df.groupBy(*groups, MODEL_SCORE).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _merge_runs(runs_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge consecutive score runs; a run's positives outrank the negatives of all earlier runs.

    ``points`` adds 2 per concordant (positive, negative) pair and 1 per tie. It is a double because
    it can overflow a 64-bit integer, and is exact for up to 100 million rows per group.
    """
    score_window = Window.partitionBy(*groups).orderBy(MODEL_SCORE)
    negatives_below = F.sum("n_negative").over(score_window) - col("n_negative")
    runs_df = runs_df.withColumn(
        "points", col("points") + 2.0 * col("n_positive") * negatives_below
    )
    sum_cols = [name for name in runs_df.columns if name not in (*groups, MODEL_SCORE)]
    return runs_df.groupBy(*groups).agg(*(F.sum(name).alias(name) for name in sum_cols))


def _merge_sorted_batch(batch: pa.RecordBatch, groups: Sequence[str]) -> pa.RecordBatch:
    """Merge the runs in a sorted batch like ``_merge_runs``, keeping each group's lowest score."""
    is_start = np.arange(len(batch)) == 0
    for name in groups:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    starts = np.flatnonzero(is_start)
    keys = [*groups, MODEL_SCORE]
    measures = {
        name: batch[name].to_numpy() for name in batch.schema.names[len(keys) :]
    }
    negatives_below = np.cumsum(measures["n_negative"]) - measures["n_negative"]
    negatives_below -= negatives_below[starts][np.cumsum(is_start) - 1]
    measures["points"] = (
        measures["points"] + 2.0 * measures["n_positive"] * negatives_below
    )
    sums = [np.add.reduceat(measure, starts) for measure in measures.values()]
    return pa.record_batch(
        [*batch.select(keys).take(starts).columns, *sums], schema=batch.schema
    )


def _merge_partition(
    groups: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_run = []
    for batch in batches:
        merged = _merge_sorted_batch(pa.concat_batches([*last_run, batch]), groups)
        yield merged[:-1]
        last_run = [merged[-1:]]
    yield from last_run


def _n_pairs() -> Column:
    return col("n_positive").cast("double") * col("n_negative")


def count_ranked_pairs(
    scored_df: DataFrame,
    groups: Sequence[str],
    extra_conditions: Mapping[str, Column] | None = None,
    guides: DataFrame | None = None,
) -> DataFrame:
    """Compute the per-group counts needed by ``auc``, plus a row count for each extra condition."""
    if guides is not None:
        ranges_df = aggregate_score_ranges(
            scored_df, guides, groups, MODEL_SCORE, extra_conditions or {}
        )
        return _merge_runs(
            ranges_df.withColumnRenamed(RANGE, MODEL_SCORE), [*groups, POSITION]
        )
    ship_package(scored_df.sparkSession)
    runs_df = _count_by_score(scored_df, groups, extra_conditions).withColumn(
        "points", _n_pairs()
    )
    sort_cols = [*groups, MODEL_SCORE]
    sorted_df = runs_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return _merge_runs(
        sorted_df.mapInArrow(partial(_merge_partition, list(groups)), runs_df.schema),
        groups,
    )


def auc_fraction() -> tuple[Column, Column]:
    """Return the AUC numerator and denominator for the output of ``count_ranked_pairs``."""
    return col("points"), 2 * _n_pairs()


def auc() -> Column:
    """Return the fraction of (positive, negative) pairs that are ranked correctly.

    Ties count as half. The result is null if there are no pairs.
    """
    return try_divide(*auc_fraction())


def exact_auc(
    scored_df: DataFrame, groups: Sequence[str], guides: DataFrame | None = None
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ``auc`` for each group."""
    return (
        count_ranked_pairs(scored_df, groups, guides=guides)
        .withColumn("auc", auc())
        .drop("points")
    )


def approximate_auc(
    scored_df: DataFrame, groups: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate ``exact_auc`` within ``max_error``, shuffling only one quantile sketch per class.

    Each class is summarized by m evenly spaced quantiles. This shifts its CDF, and therefore the
    AUC, by at most 1 / (2m) plus the sketch's rank error, regardless of tied scores.
    """
    if not 0 < max_error < 1:
        raise ValueError("max_error must lie between 0 and 1")
    n_quantiles = math.ceil(2 / max_error)
    midpoints = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles = percentile_approx(
        MODEL_SCORE, expr(f"array({midpoints})"), 4 * n_quantiles
    )
    quantiles_df = (
        scored_df.groupBy(*groups, LABEL)
        .agg(count("*").alias("n_rows"), quantiles.alias("quantiles"))
        .withColumn(MODEL_SCORE, explode("quantiles"))
    )
    is_positive = col(LABEL) == 1
    # Each group has at most 2m rows here, so the window partition size is bounded.
    score_window = Window.partitionBy(*groups).orderBy(MODEL_SCORE)
    mid_rank = (rank().over(score_window) + count("*").over(score_window)) / 2
    rank_stats_df = (
        quantiles_df.select(*groups, LABEL, "n_rows", mid_rank.alias("mid_rank"))
        .groupBy(*groups)
        .agg(
            F.max(when(is_positive, col("n_rows")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("n_rows")).otherwise(0)).alias("n_negative"),
            avg(when(is_positive, col("mid_rank"))).alias("mean_rank"),
        )
    )
    auc_expr = (col("mean_rank") - (n_quantiles + 1) / 2) / n_quantiles
    return rank_stats_df.select(
        *groups,
        "n_positive",
        "n_negative",
        when(col("n_negative") > 0, auc_expr).alias("auc"),
    )


def cumulative_counts_by_score(
    scored_df: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Return each distinct score's ``point_no``, ``tp`` and ``fp`` at or above it, and totals."""
    return with_running_totals(
        _count_by_score(scored_df, groups),
        groups,
        [desc(MODEL_SCORE)],
        {"point_no": lit(1), "tp": col("n_positive"), "fp": col("n_negative")},
    )


def roc_points(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, numbered from the highest; the origin is point 0."""
    totals_df = cumulative_counts_by_score(scored_df, groups)
    point = struct("point_no", col(MODEL_SCORE).alias("threshold"), "tp", "fp")
    origin = expr(
        "named_struct('point_no', 0L, 'threshold', double(null), 'tp', 0L, 'fp', 0L)"
    )
    points = when(col("point_no") == 1, array(origin, point)).otherwise(array(point))
    return totals_df.select(*groups, inline(points), "tp_total", "fp_total").select(
        *groups,
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "tp_total").alias("tpr"),
        try_divide("fp", "fp_total").alias("fpr"),
    )
