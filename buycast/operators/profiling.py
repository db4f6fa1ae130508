"""Customer table profiling: class counts, medians, modes, categorical levels and missing values."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from buycast.functions.missing import nan_to_null, null_if_nan
from buycast.operators.frames import union_with_tag
from buycast.operators.order_statistics import order_statistics
from buycast.operators.running_totals import with_rank, with_running_totals
from buycast.schema import LABEL


class Median(NamedTuple):
    """The count of non-missing values and their median, None if there are none."""

    n_values: int
    value: float | None

    @property
    def fill(self) -> float:
        """The imputation value: the median, or 0 if the column has no values."""
        return self.value or 0.0


def exact_medians[K](df: DataFrame, exprs: Mapping[K, Column]) -> dict[K, Median]:
    """Compute each expression's median in shared passes, averaging the middle two for even counts.

    Avoids Spark's built-in ``median``, which holds every distinct value of a column in one task.
    """
    return _compute_medians(df, exprs, lambda n: ((n + 1) // 2, n // 2 + 1))


def approximate_medians[K](
    df: DataFrame, exprs: Mapping[K, Column], rank_error: float = 0.001
) -> dict[K, Median]:
    """Return an observed value within ``rank_error`` of the median rank for each expression.

    This usually takes a single pass; more are needed only when values are tightly clustered.
    """
    if not 0 <= rank_error < 1:
        raise ValueError("rank_error must lie between 0 and 1")
    return _compute_medians(df, exprs, lambda n: ((n + 1) // 2,), rank_error)


def _compute_medians[K](
    df: DataFrame,
    exprs: Mapping[K, Column],
    get_median_ranks: Callable[[int], tuple[int, ...]],
    rank_error: float = 0.0,
) -> dict[K, Median]:
    medians = dict.fromkeys(exprs, Median(0, None))
    if not exprs:
        return medians
    values = array(*exprs.values()).cast("array<double>")
    selections = order_statistics(
        df.select(posexplode(values).alias("group", "value")),
        lambda sizes: {group: get_median_ranks(size) for group, size in sizes.items()},
        rank_error,
    )
    keys = list(exprs)
    for group, (n_values, values_by_rank) in selections.items():
        median = sum(value / len(values_by_rank) for value in values_by_rank.values())
        medians[keys[group]] = Median(n_values, median)
    return medians


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, number_value, text_value, n_rows)`` per distinct non-missing value."""

    def build_value_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return struct(
            lit(name).alias("column_name"),
            (null_if_nan(name) if is_numeric else lit(None))
            .cast("double")
            .alias("number_value"),
            (lit(None) if is_numeric else col(name)).cast("string").alias("text_value"),
        )

    return (
        df.select(inline(array(*map(build_value_struct, columns))))
        .dropna(how="all", subset=["number_value", "text_value"])
        .groupBy("column_name", "number_value", "text_value")
        .agg(count("*").alias("n_rows"))
    )


def find_all_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``value_counts`` rows for each column's modes, numbering ties by ``mode_no``."""
    counts_df = value_counts(df, columns)
    # One row per profiled column, so this is small enough to broadcast.
    max_counts_df = counts_df.groupBy("column_name").agg(
        F.max("n_rows").alias("n_rows")
    )
    modes_df = counts_df.join(
        broadcast(max_counts_df), ["column_name", "n_rows"], "left_semi"
    )
    return with_rank(
        modes_df, ["column_name"], ["number_value", "text_value"], "mode_no"
    ).select(
        "column_name",
        col("mode_no").cast("int"),
        "number_value",
        "text_value",
        "n_rows",
    )


def count_labels(df: DataFrame) -> DataFrame:
    """Count rows per non-null label, including invalid labels, and rank by descending count."""
    counts_df = df.dropna(subset=LABEL).groupBy(LABEL).agg(count("*").alias("n_rows"))
    ranked_df = with_rank(
        counts_df.withColumn("column_name", lit(LABEL)),
        ["column_name"],
        [desc("n_rows"), LABEL],
        "size_rank",
    )
    return ranked_df.select(LABEL, "n_rows", col("size_rank").cast("int"))


def compare_levels(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each level's row count in both tables, and its one-hot index if seen in training."""
    combined_df = union_with_tag(
        {
            "training": training_df.select(*columns),
            "scoring": scoring_df.select(*columns),
        }
    )
    counts_df = (
        combined_df.unpivot("source", list(columns), "column_name", "level")
        .dropna(subset="level")
        .groupBy("column_name", "level")
        .agg(
            count_if(col("source") == "training").alias("n_training"),
            count_if(col("source") == "scoring").alias("n_scoring"),
        )
    )
    in_training = col("n_training") > 0
    indexed_df = with_running_totals(
        counts_df, ["column_name"], ["level"], {"position": in_training.cast("int")}
    )
    level_index = (
        when(in_training, col("position") - 1).cast("int").alias("level_index")
    )
    return indexed_df.select(
        "column_name", "level", level_index, "n_training", "n_scoring"
    )


def profile_missing(df: DataFrame, cohort: str, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing-value count and rate, grouped by the ``cohort`` column."""
    counts_df = (
        nan_to_null(df)
        .groupBy(cohort)
        .agg(
            count("*").alias("n_rows"), *(count_if(isnull(c)).alias(c) for c in columns)
        )
    )
    return counts_df.unpivot(
        [cohort, "n_rows"], list(columns), "column_name", "n_missing"
    ).select(
        cohort,
        "column_name",
        "n_rows",
        "n_missing",
        (col("n_missing") / col("n_rows")).alias("missing_share"),
    )
