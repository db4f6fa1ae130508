"""Exact order statistics (k-th smallest value) at any scale, without sorting or shuffling rows.

Each pass builds a histogram over a fixed number of ordered buckets. The bucket containing a target
rank is subdivided in the next pass, until it holds one distinct value. Only bucket counts are
shuffled, so skew, such as one value in a third of the rows, adds no cost. Two or three passes
handle millions of rows, and each additional pass handles about 2,000 times as many.

Used to compute medians, exact-size samples, fold boundaries and tree split thresholds.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, inline, nanvl, when

from buycast.functions.sql_text import literal

# The value range is unknown on the first pass, so values are rounded to this many significant bits.
_LEADING_BITS = 7
# At this precision, a bucket typically holds less than 0.1% of the values.
_LEADING_BITS_FOR_ONE_PASS = 10
_NUM_SUB_BUCKETS = 2048


class Selection(NamedTuple):
    """A group's value count and the value at each requested rank (1-based)."""

    n_values: int
    at_rank: dict[int, float | int]


class _Bucket(NamedTuple):
    low: float | int
    high: float | int
    n_values: int
    group: int


def order_statistics(
    df: DataFrame,
    get_ranks: Callable[[dict[int, int]], Mapping[int, Iterable[int]]],
    rank_error: float = 0.0,
) -> dict[int, Selection]:
    """Select values by rank from ``df``, which has an integer ``group`` and a numeric ``value``.

    ``get_ranks`` receives the size of each non-empty group and returns the ranks to find in it.
    Missing values are ignored. Intended for a small number of groups, such as columns, classes or
    folds. ``rank_error`` is the allowed rank error as a fraction of group size, and saves passes.
    """
    df = df.select(col("group").cast("int"), "value").dropna()
    n_bits = _LEADING_BITS_FOR_ONE_PASS if rank_error else _LEADING_BITS
    buckets = _count_buckets(
        df, "group", [_round_to_leading_bits(col("value"), n_bits)]
    )
    sizes = {
        group: sum(b.n_values for b in histogram)
        for group, histogram in buckets.items()
    }
    selections = {group: Selection(size, {}) for group, size in sizes.items()}

    # Each search is (target rank, key of the buckets to search, rank within those buckets).
    searches = [
        (rank, group, rank)
        for group, ranks in get_ranks(sizes).items()
        for rank in set(ranks)
    ]
    while True:
        bucket_ids, pending = {}, []
        for rank, key, position in searches:
            bucket, position = _locate_bucket(buckets[key], position)
            tolerance = rank_error * sizes[bucket.group]
            if bucket.low == bucket.high or position - 1 <= tolerance:
                selections[bucket.group].at_rank[rank] = bucket.low
            elif bucket.n_values - position <= tolerance:
                selections[bucket.group].at_rank[rank] = bucket.high
            else:
                pending.append(
                    (rank, bucket_ids.setdefault(bucket, len(bucket_ids)), position)
                )
        if not pending:
            return selections
        buckets, searches = _refine_buckets(df, bucket_ids), pending


def thresholds(df: DataFrame, max_bins: int) -> dict[int, list[float]]:
    """Compute each group's split thresholds from all rows, as midpoints between adjacent values.

    A group with at most ``max_bins`` distinct values is split between every adjacent pair, however
    rare. Other groups get ``max_bins`` roughly equal-frequency bins, plus splits at a quarter as
    many ranks in each tail, down to the last row, so that a few outliers can be isolated.
    """
    df = df.select(col("group").cast("int"), "value").dropna()
    bucket_exprs = [_round_to_leading_bits(col("value"), _LEADING_BITS_FOR_ONE_PASS)]
    buckets = _count_buckets(df, "group", bucket_exprs)
    while True:
        results = {
            group: _find_bin_thresholds(hist, max_bins)
            for group, hist in buckets.items()
        }
        to_refine = [
            bucket
            for _, coarse_buckets in results.values()
            for bucket in coarse_buckets
        ]
        if not to_refine:
            return {group: splits for group, (splits, _) in results.items()}
        ids = {bucket: bucket_id for bucket_id, bucket in enumerate(to_refine)}
        refined = _refine_buckets(df, ids)
        buckets = {
            group: [
                child for b in hist for child in (refined[ids[b]] if b in ids else [b])
            ]
            for group, hist in buckets.items()
        }


def _find_bin_thresholds(
    buckets: list[_Bucket], max_bins: int
) -> tuple[list[float], set[_Bucket]]:
    """Return the thresholds at the current resolution and the buckets that need refining."""
    cum_counts = list(accumulate(bucket.n_values for bucket in buckets))
    split_after, to_refine = set(range(len(buckets))), set(buckets)
    if len(buckets) > max_bins:
        size, n_tail = cum_counts[-1], max_bins // 4
        depths = [(step / n_tail) ** 1.5 for step in range(1, n_tail + 1)]
        tail_ranks = [round((size / max_bins) ** (1 - depth)) for depth in depths]
        quantile_ranks = [size * step // max_bins for step in range(1, max_bins)]
        split_after, to_refine = set(), set()
        for rank in (
            *tail_ranks,
            *quantile_ranks,
            *(size - rank for rank in tail_ranks),
        ):
            index = bisect_left(cum_counts, rank)
            n_values = buckets[index].n_values
            overshoot = cum_counts[index] - rank
            split_after.add(index - (2 * overshoot > n_values))
            if 8 * min(overshoot, n_values - overshoot) > min(
                rank, size - rank, size / max_bins
            ):
                to_refine.add(buckets[index])
    gaps = [
        (buckets[i].high, buckets[i + 1].low)
        for i in sorted(split_after - {-1, len(buckets) - 1})
    ]
    midpoints = [
        mid if (mid := lower / 2 + upper / 2) < upper else lower
        for lower, upper in gaps
    ]
    return midpoints, {bucket for bucket in to_refine if bucket.low != bucket.high}


def _round_to_leading_bits(value: Column, n_bits: int) -> Column:
    """Round using Veltkamp splitting, which preserves order and is cheaper than a logarithm."""
    # Scale down so finite values cannot overflow. Infinities yield NaN, so nanvl restores them.
    scaled = value * 2.0**-53
    product = scaled * (2.0 ** (53 - n_bits) + 1)
    return nanvl(product - (product - scaled), scaled)


def _count_buckets(
    df: DataFrame, key: str, bucket_exprs: list[Column]
) -> dict[int, list[_Bucket]]:
    """Return the non-empty buckets for each ``key``, in ascending order."""
    counts_df = df.groupBy(key, *bucket_exprs).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("n_values"),
        F.min("group").alias("owner"),
    )
    arrow_table = counts_df.select(key, "low", "high", "n_values", "owner").toArrow()
    buckets = defaultdict(list)
    for key_value, *fields in sorted(
        zip(*arrow_table.to_pydict().values(), strict=True)
    ):
        buckets[key_value].append(_Bucket(*fields))
    return buckets


def _locate_bucket(buckets: list[_Bucket], position: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the value at ``position`` and its position in that bucket."""
    cum_counts = list(accumulate(bucket.n_values for bucket in buckets))
    index = bisect_left(cum_counts, position)
    if position < 1 or index == len(buckets):
        raise ValueError(f"no value has rank {position}")
    return buckets[index], position - cum_counts[index] + buckets[index].n_values


def _refine_buckets(
    df: DataFrame, bucket_ids: Mapping[_Bucket, int]
) -> dict[int, list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets, or by distinct value if it is small."""
    by_group = defaultdict(list)
    for (low, high, n_values, group), bucket_id in bucket_ids.items():
        by_group[group].append(
            f"struct({', '.join(map(literal, (bucket_id, low, high, n_values)))})"
        )
    entries = ", ".join(
        f"{group}, array({', '.join(structs)})" for group, structs in by_group.items()
    )
    group_buckets = inline(expr(f"try_element_at(map({entries}), `group`)"))

    value = col("value")
    start = col("start")
    stop = col("stop")
    exploded_df = df.select("*", group_buckets.alias("parent", "start", "stop", "size"))
    matched_df = exploded_df.filter(value.between(start, stop))
    sub_bucket = floor((value - start) / (stop - start) * _NUM_SUB_BUCKETS)
    return _count_buckets(
        matched_df, "parent", [sub_bucket, when(col("size") <= _NUM_SUB_BUCKETS, value)]
    )
