"""Evenly sized cross-validation folds.

Only the values at the fold boundaries are computed. A row's fold is then the number of
boundaries below it, so assigning folds neither sorts nor shuffles the table. ``keys``
identify a row and break ties between rows that share an id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when

from buycast.functions.hashing import row_hash
from buycast.functions.labels import is_labelled
from buycast.operators.order_statistics import Selection, order_statistics
from buycast.schema import ID, LABEL


def stratified_fold_columns(
    df: DataFrame, fold_counts: Sequence[int], keys: Sequence[str] = (ID,)
) -> dict[int, Column]:
    """For each k, build a fold column that splits each class's rows into k folds by ascending id."""
    tiebreaker = None if tuple(keys) == (ID,) else row_hash(keys, 0, "ties")
    return _ntile_columns(
        df.filter(is_labelled()), col(LABEL), col(ID), fold_counts, tiebreaker
    )


def shuffled_fold_columns(
    df: DataFrame,
    fold_counts: Sequence[int],
    seed: int = 0,
    keys: Sequence[str] = (ID,),
) -> dict[int, Column]:
    """For each k, build a fold column that splits labelled rows into k random, unstratified folds."""
    return _ntile_columns(
        df.filter(is_labelled()), lit(0), row_hash(keys, seed, "folds"), fold_counts
    )


def with_stratified_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Return the labelled rows with a zero-based ``fold``, preserving the class ratio in each."""
    fold = stratified_fold_columns(df, [n_folds])[n_folds]
    return df.filter(is_labelled()).withColumn("fold", fold)


def with_shuffled_folds(
    df: DataFrame, n_folds: int = 5, seed: int = 0, keys: Sequence[str] = (ID,)
) -> DataFrame:
    """Return the labelled rows with a random zero-based ``fold``, without stratification."""
    fold = shuffled_fold_columns(df, [n_folds], seed, keys)[n_folds]
    return df.filter(is_labelled()).withColumn("fold", fold)


def training_fold_conditions(n_folds: int) -> dict[int, Column]:
    """Map each held-out fold to the filter condition that selects its training rows."""
    return {fold: col("fold") != fold for fold in range(n_folds)}


def _ntile_boundaries(n_rows: int, n_buckets: int) -> list[int]:
    """Return the last rank of every bucket except the final one. Larger buckets come first."""
    bucket_size, remainder = divmod(n_rows, n_buckets)
    return [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, n_buckets)
    ]


def _ntile_columns(
    df: DataFrame,
    group_col: Column,
    order_col: Column,
    bucket_counts: Sequence[int],
    tiebreaker: Column | None = None,
) -> dict[int, Column]:
    if min(bucket_counts) < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    ranking_cols = group_col.alias("group"), order_col.alias("value")
    selections = order_statistics(
        df.select(*ranking_cols),
        lambda sizes: {
            key: [
                rank
                for n_buckets in bucket_counts
                for rank in _ntile_boundaries(size, n_buckets)
            ]
            for key, size in sizes.items()
        },
    )
    boundary_tiebreakers = {}
    if tiebreaker is not None and selections:
        boundary_tiebreakers = _find_boundary_tiebreakers(
            df.select(*ranking_cols, tiebreaker.alias("tie")), selections
        )

    def is_after_boundary(key: int, rank: int) -> Column:
        boundary = selections[key].at_rank[rank]
        if not boundary_tiebreakers:
            return order_col > boundary
        return (order_col > boundary) | (order_col == boundary) & (
            tiebreaker > boundary_tiebreakers[key, rank]
        )

    def build_bucket_column(n_buckets: int) -> Column:
        bucket = lit(None).cast("int")
        for key, (size, _) in selections.items():
            n_boundaries_below = sum(
                is_after_boundary(key, rank).cast("int")
                for rank in _ntile_boundaries(size, n_buckets)
            )
            bucket = when(group_col == key, n_boundaries_below).otherwise(bucket)
        return bucket

    return {n_buckets: build_bucket_column(n_buckets) for n_buckets in bucket_counts}


def _find_boundary_tiebreakers(
    df: DataFrame, selections: dict[int, Selection]
) -> dict[tuple[int, int], int]:
    """Map each ``(group, rank)`` boundary to its row's ``tie``, which orders rows of equal value."""
    boundaries = [
        (key, *boundary)
        for key, selection in selections.items()
        for boundary in selection.at_rank.items()
    ]
    group_col = col("group")
    value_col = col("value")
    n_below = df.agg(
        *(
            count_if((group_col == key) & (value_col < value))
            for key, _, value in boundaries
        )
    ).first()
    ties = array(
        *(
            when((group_col == key) & (value_col == value), col("tie"))
            for key, _, value in boundaries
        )
    )
    tie_ranks = {i: [rank - n_below[i]] for i, (_, rank, _) in enumerate(boundaries)}
    ties_df = df.select(posexplode(ties).alias("group", "value"))
    tie_selections = order_statistics(ties_df, lambda _: tie_ranks)
    return {
        boundary[:2]: tie_selections[i].at_rank[tie_ranks[i][0]]
        for i, boundary in enumerate(boundaries)
    }
