"""Rank array-valued scores, such as one per model or boosting round, without exploding the rows.

Each task sorts and counts scores in bounded chunks, then packs the counts into one binary record
per score range. Only these records are shuffled, and each range is aggregated independently.
Range boundaries come from a sample of the rows. They affect load balancing, never the results.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, posexplode_outer, row_number
from pyspark.sql.types import StructType

from buycast.schema import LABEL
from buycast.session import ship_package

POSITION = "position"
RANGE = "_range"
# Sample one in this many rows for range boundaries, giving about half a million scores per range.
ROWS_PER_GUIDE = 2**13
_GUIDES_PER_RANGE = 64
_RANGES_PER_TASK = 8
_SCORES_AT_ONCE = 2**21
# Including its group and label columns, a row uses at least as much memory as this many scores.
_MIN_SCORES_PER_ROW = 16
_TALLY = np.dtype([("score", np.float64), ("n", np.int32)])

# Maps (*group values, position) to range boundaries: the scores at which a new range starts.
type Cuts = Mapping[tuple, Sequence[float]]


def aggregate_score_ranges(
    scored_df: DataFrame,
    guides: DataFrame,
    groups: Sequence[str],
    scores: str,
    count_conditions: Mapping[str, Column],
) -> DataFrame:
    """Aggregate class counts, ``points`` and extra counts per group, position and score range.

    ``scores`` and each of ``count_conditions`` must be equal-length arrays without nulls. Each
    positive-negative pair in a range adds 2 to ``points`` if the positive is higher, 1 if tied.
    """
    spark = scored_df.sparkSession
    counted = list(count_conditions)
    ship_package(spark)
    cuts = _compute_range_boundaries(guides, groups, scores)
    n_ranges = sum(len(boundaries) + 1 for boundaries in cuts.values())
    n_tasks = max(n_ranges // _RANGES_PER_TASK, spark.sparkContext.defaultParallelism)
    keys = [*groups, POSITION, RANGE]

    def build_schema(*columns: str) -> StructType:
        fields = [
            f"{POSITION} int",
            f"{RANGE} int",
            *columns,
            *(f"{name} long" for name in counted),
        ]
        return StructType(
            [*scored_df.select(*groups).schema, *StructType.fromDDL(", ".join(fields))]
        )

    conditions = (condition.alias(name) for name, condition in count_conditions.items())
    packed_df = scored_df.select(*groups, LABEL, scores, *conditions).mapInArrow(
        partial(_pack_range_counts, list(groups), scores, counted, cuts),
        build_schema("is_positive boolean", "tallies binary"),
    )
    by_range = packed_df.repartition(n_tasks, *keys).groupBy(*keys)
    return by_range.applyInArrow(
        lambda packed_counts: _aggregate_range(keys, counted, packed_counts),
        build_schema("n_positive long", "n_negative long", "points double"),
    )


def _compute_range_boundaries(
    guides: DataFrame, groups: Sequence[str], scores: str
) -> Cuts:
    score_window = Window.partitionBy(*groups, POSITION).orderBy("_score")
    # Plain posexplode makes Spark duplicate the whole scoring expression in an empty-array filter.
    boundaries_df = (
        guides.select(*groups, posexplode_outer(scores).alias(POSITION, "_score"))
        .withColumn("_rank", row_number().over(score_window))
        .filter(col("_rank") % _GUIDES_PER_RANGE == 0)
    )
    cuts = defaultdict(list)
    for *key, score, _ in boundaries_df.collect():
        cuts[tuple(key)].append(score)
    return {
        key: np.unique(np.array(boundaries, float)) for key, boundaries in cuts.items()
    }


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], scores: str
) -> Iterator[pa.Table]:
    buffer, n_scores = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_scores += max(len(batch[scores].flatten()), _MIN_SCORES_PER_ROW * len(batch))
        if n_scores >= _SCORES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, n_scores = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_groups(chunk: pa.Table, names: Sequence[str]) -> Iterator[pa.Table]:
    """Group the chunk by the named columns and yield one table per group."""
    indexed = chunk.select(names).append_column("_row", pa.array(np.arange(len(chunk))))
    grouped = indexed.group_by(names, use_threads=False).aggregate([("_row", "list")])
    chunk = chunk.combine_chunks()
    return (chunk.take(row_indices.values) for row_indices in grouped["_row_list"])


def _transpose_lists(lists: pa.ChunkedArray) -> np.ndarray:
    values = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists)).T


def _pack_range_counts(
    groups: list[str],
    scores: str,
    counted: list[str],
    cuts: Cuts,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = [*groups, POSITION, RANGE, "is_positive", "tallies", *counted]
    for chunk in _chunk_batches(batches, scores):
        packed_batches = []
        for rows in _iter_groups(chunk, [*groups, LABEL]):
            *group, label = (rows[name][0] for name in (*groups, LABEL))
            extra_counts = [
                _transpose_lists(rows[name]).sum(axis=1) for name in counted
            ]
            for position, position_scores in enumerate(_transpose_lists(rows[scores])):
                key = (*(value.as_py() for value in group), position)
                range_ids, score_counts = _count_scores_by_range(
                    position_scores, cuts.get(key, ())
                )
                is_first = np.arange(len(range_ids)) == 0
                columns = [
                    *(pa.repeat(value, len(range_ids)) for value in group),
                    np.full_like(range_ids, position),
                    range_ids,
                    np.full(len(range_ids), label.as_py() == 1),
                    score_counts,
                    *(is_first * count[position] for count in extra_counts),
                ]
                packed_batches.append(pa.record_batch(columns, names))
        if packed_batches:
            yield pa.concat_batches(packed_batches)


def _count_scores_by_range(
    scores: np.ndarray, cuts: Sequence[float]
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids of the non-empty ranges and the packed (score, count) pairs of each."""
    distinct, counts = np.unique(scores, return_counts=True)
    score_counts = np.empty(len(distinct), _TALLY)
    score_counts["score"], score_counts["n"] = distinct, counts
    ends = np.append(distinct.searchsorted(cuts), len(distinct))
    range_ids = np.flatnonzero(np.diff(ends, prepend=0))
    offsets = (np.append(0, ends[range_ids]) * _TALLY.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(score_counts.view(np.uint8))]
    return range_ids.astype(np.int32), pa.Array.from_buffers(
        pa.binary(), len(range_ids), buffers
    )


def _aggregate_range(
    keys: list[str], counted: list[str], packed_counts: pa.Table
) -> pa.Table:
    def unpack_sorted_counts(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.frombuffer(
            b"".join(packed_counts["tallies"].filter(mask).to_pylist()), _TALLY
        )
        scores = pairs["score"].copy()
        counts = pairs["n"].astype(np.int64)
        order = scores.argsort()
        return scores.take(order), counts.take(order)

    is_positive = packed_counts["is_positive"].to_numpy()
    (positives, n_positive), (negatives, n_negative) = map(
        unpack_sorted_counts, (is_positive, ~is_positive)
    )
    cum_negatives = np.append(0.0, np.cumsum(n_negative))
    points = sum(
        cum_negatives[negatives.searchsorted(positives, side)]
        for side in ("left", "right")
    )
    sums = {
        "n_positive": n_positive.sum(),
        "n_negative": n_negative.sum(),
        "points": (points * n_positive).sum(),
        **{name: packed_counts[name].to_numpy().sum() for name in counted},
    }
    return pa.table(
        {key: packed_counts[key][:1] for key in keys}
        | {k: [v] for k, v in sums.items()}
    )
