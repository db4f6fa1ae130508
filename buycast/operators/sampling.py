"""Deterministic, exact-size sampling, class balancing and holdout splits.

A sample of n rows takes the n lowest seeded hashes of the row keys. Finding the n-th lowest hash
needs only counts, and sampling is then a row-level filter: no rows are sorted or shuffled, and the
result is independent of partitioning and task retries. ``keys`` must uniquely identify a row.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from buycast.functions.hashing import row_hash, hash_to_unit_interval
from buycast.functions.labels import is_labelled
from buycast.operators.order_statistics import order_statistics
from buycast.operators.weights import value_for_class, count_classes
from buycast.schema import CLASSES, ID, LABEL

# Default holdout fraction (of the labelled rows) and seed.
HOLDOUT_FRACTION = 0.25
HOLDOUT_SEED = 59


def mark_sample(
    frame: DataFrame, n: int, seed: int = 0, keys: Sequence[str] = (ID,)
) -> DataFrame:
    """Add a ``chosen`` flag, true for exactly ``n`` rows. Raise if ``n`` exceeds the row count."""

    def get_sample_size(sizes: dict[int, int]) -> int:
        if not 0 <= n <= sum(sizes.values()):
            raise ValueError(f"cannot draw {n} of {sum(sizes.values())} rows")
        return n

    return frame.withColumn(
        "chosen",
        _first_n_condition(frame, row_hash(keys, seed, "sample"), get_sample_size),
    )


def mark_balanced(
    frame: DataFrame, seed: int = 0, keys: Sequence[str] = (ID,)
) -> DataFrame:
    """Return labelled rows with a ``kept`` flag that undersamples to the minority class size."""
    labelled_df = frame.filter(is_labelled())
    return labelled_df.withColumn(
        "kept", balanced_sample_condition(labelled_df, seed, keys)
    )


def mark_roughly_balanced(
    frame: DataFrame, seed: int = 0, keys: Sequence[str] = (ID,)
) -> DataFrame:
    """Approximate ``mark_balanced`` with one count, sampling each class at its ``keep_rate``."""
    class_counts = count_classes(frame)
    keep_rate = value_for_class(
        [min(class_counts) / max(count, 1) for count in class_counts]
    )
    is_sampled = hash_to_unit_interval(row_hash(keys, seed, "balance")) < keep_rate
    return frame.filter(is_labelled()).withColumns(
        {"keep_rate": keep_rate, "kept": is_sampled}
    )


def mark_holdout(
    frame: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    keys: Sequence[str] = (ID,),
) -> DataFrame:
    """Return labelled rows with ``split``: 'test' for ``fraction`` (rounded up), else 'train'."""
    labelled_df = frame.filter(is_labelled())
    is_holdout = holdout_condition(labelled_df, fraction, seed, keys)
    return labelled_df.withColumn("split", when(is_holdout, "test").otherwise("train"))


def mark_balanced_then_holdout(
    frame: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    balance_seed: int = 0,
    keys: Sequence[str] = (ID,),
) -> DataFrame:
    """Undersample, then split into roughly balanced 'train' and 'test'; mark the rest 'dropped'."""
    labelled_df = frame.filter(is_labelled())
    is_sampled = balanced_sample_condition(labelled_df, balance_seed, keys)
    is_holdout = holdout_condition(labelled_df.filter(is_sampled), fraction, seed, keys)
    return labelled_df.withColumn(
        "split",
        when(~is_sampled, "dropped").when(is_holdout, "test").otherwise("train"),
    )


def mark_holdout_then_balanced(
    frame: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    balance_seed: int = 0,
    keys: Sequence[str] = (ID,),
) -> DataFrame:
    """Split like ``mark_holdout``, then undersample only 'train'; mark the rest 'dropped'."""
    labelled_df = frame.filter(is_labelled())
    is_holdout = holdout_condition(labelled_df, fraction, seed, keys)
    is_sampled = balanced_sample_condition(
        labelled_df.filter(~is_holdout), balance_seed, keys
    )
    return labelled_df.withColumn(
        "split", when(is_holdout, "test").when(is_sampled, "train").otherwise("dropped")
    )


def count_classes_by_step(
    split_df: DataFrame, steps: Mapping[str, list[str]]
) -> DataFrame:
    """Return ``(step, purchase, n_rows)``; ``steps`` maps each step to the splits it includes."""
    step_exprs = [
        when(col("split").isin(splits), step) for step, splits in steps.items()
    ]
    return (
        split_df.groupBy("split", LABEL)
        .count()
        .withColumn("step", explode(array_compact(array(*step_exprs))))
        .groupBy("step", LABEL)
        .agg(F.sum("count").alias("n_rows"))
    )


def balanced_sample_condition(
    labelled_df: DataFrame, seed: int = 0, keys: Sequence[str] = (ID,)
) -> Column:
    """Return a predicate selecting equally many rows per class, or no rows if a class is absent."""
    return _first_n_condition(
        labelled_df,
        row_hash(keys, seed, "balance"),
        lambda sizes: min(sizes.get(label, 0) for label in CLASSES),
        group=col(LABEL),
    )


def holdout_condition(
    frame: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = HOLDOUT_SEED,
    keys: Sequence[str] = (ID,),
) -> Column:
    """Return a predicate selecting an unstratified ``fraction`` of the rows, rounded up."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    # Parse as a decimal: in floating point, 0.07 * 100 is slightly over 7 and would round up to 8.
    exact_fraction = Fraction(str(fraction))
    return _first_n_condition(
        frame,
        row_hash(keys, seed, "holdout"),
        lambda sizes: math.ceil(exact_fraction * sum(sizes.values())),
    )


def _first_n_condition(
    frame: DataFrame,
    sort_key: Column,
    get_sample_size: Callable[[dict[int, int]], int],
    group: Column | None = None,
) -> Column:
    """Return a predicate selecting the first n rows of each group by ``sort_key``.

    ``get_sample_size`` computes n from the group sizes.
    """
    group = lit(0) if group is None else group

    def get_cutoff_ranks(sizes: dict[int, int]) -> dict[int, list[int]]:
        sample_size = get_sample_size(sizes)
        return {key: [sample_size] for key in sizes if sample_size > 0}

    cutoffs = order_statistics(
        frame.select(group.alias("group"), sort_key.alias("value")), get_cutoff_ranks
    )
    is_sampled = lit(False)
    for key, selection in cutoffs.items():
        for cutoff in selection.at_rank.values():
            is_sampled |= (group == key) & (sort_key <= cutoff)
    return is_sampled
