"""Missing-value handling. Numbers are missing when null or NaN, strings only when null."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType

from buycast.functions.sql_text import quoted


def null_if_nan(column: Column | str) -> Column:
    """Replace NaN with null in a numeric column."""
    if isinstance(column, str):
        return expr(f"nanvl({quoted(column)}, null)")
    return nanvl(column, lit(None))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column of ``df``."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: null_if_nan(name) for name in float_columns})


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns) or "0")


def null_flag(column: str) -> Column:
    """Return 1 where the column is null and 0 otherwise."""
    return null_count([column])
