"""Missing-value indicators, and imputation with values fitted on training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from buycast.functions.missing import nan_to_null, null_count, null_flag
from buycast.operators.profiling import exact_medians, value_counts

NULL_COUNT = "num_null"


def flag_name(name: str) -> str:
    """Return the name of a column's missing-value indicator."""
    return f"{name}_isna"


def with_null_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``num_null``, the per-row count of missing values in ``columns``."""
    return nan_to_null(df).withColumn(NULL_COUNT, null_count(columns))


def with_null_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``NAME_isna`` indicator for each of ``columns``."""
    return nan_to_null(df).withColumns(
        {flag_name(name): null_flag(name) for name in columns}
    )


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column, or 0 for a column with no values."""
    medians = exact_medians(df, {name: col(name) for name in columns})
    return {name: median.fill for name, median in medians.items()}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float | str]:
    """Compute the mode of each column that has values, breaking ties by the lowest value."""
    mode = F.min(struct(-col("n_rows"), "number_value", "text_value"))
    mode_rows = value_counts(df, columns).groupBy("column_name").agg(mode).collect()
    return {
        name: text if number is None else number
        for name, (_, number, text) in mode_rows
    }


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    """Replace each missing value with its column's fill value."""
    return nan_to_null(df).withColumns(
        {
            name: coalesce(name, lit(fill_value))
            for name, fill_value in fill_values.items()
        }
    )
