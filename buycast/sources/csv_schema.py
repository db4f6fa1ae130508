"""Infer the schema of each CSV file from all of its lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, posexplode, size, when
from pyspark.sql.types import DoubleType, LongType

from buycast.functions.csv_fields import field_text, split_record, strict_number
from buycast.operators.frames import with_column_no_pushdown

# Ordered from narrowest to widest; a column gets the widest type that any of its values needs.
_TYPES = ("bigint", "double", "string")


def narrowest_type_index(text: Column) -> Column:
    """Return the index of the narrowest type that can represent ``text``, or null if it is null."""
    return (
        when(text.isNull(), None)
        .when(strict_number(text, LongType()).isNotNull(), _TYPES.index("bigint"))
        .when(strict_number(text, DoubleType()).isNotNull(), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )


def type_name(type_index: Column) -> Column:
    """Map a column's maximum ``narrowest_type_index`` to a type name, or 'double' if null."""
    return get(lit(list(_TYPES)), coalesce(type_index, lit(_TYPES.index("double"))))


def infer_columns(
    lines: DataFrame, file_keys: tuple[str, ...] = ("file_name",)
) -> DataFrame:
    """Return one row per file and column, with its inferred type and non-null and missing counts.

    Empty lines, malformed lines and lines with more fields than their header are ignored. A column
    with no values defaults to 'double'. Lines are pre-aggregated by file, line width and position
    before the join with the headers, so one very large file does not cause skew.
    """
    records = with_column_no_pushdown(
        lines.filter(col("line") != ""), "fields", split_record(col("line"))
    )
    headers = records.filter(col("line_no") == 1).select(
        *file_keys,
        size("fields").alias("header_width"),
        posexplode("fields").alias("position", "column_name"),
    )

    text = field_text(col("field"))
    field_stats = (
        records.filter(col("line_no") != 1)
        .select(
            *file_keys,
            size("fields").alias("line_width"),
            posexplode("fields").alias("position", "field"),
        )
        .groupBy(*file_keys, "position", "line_width")
        .agg(
            count("*").alias("n_fields"),
            count(text).alias("n_values"),
            F.max(narrowest_type_index(text)).alias("type"),
        )
    )

    def null_if_too_wide(name: str):
        return when(col("line_width") <= col("header_width"), col(name))

    columns = (
        headers.join(field_stats, [*file_keys, "position"], "left")
        .groupBy(*file_keys, "position", "column_name")
        .agg(
            F.sum(null_if_too_wide("n_fields")).alias("n_fields"),
            F.sum(null_if_too_wide("n_values")).alias("n_values"),
            F.max(null_if_too_wide("type")).alias("type"),
        )
        .fillna({"n_fields": 0, "n_values": 0})
    )
    # Every line has a first field, so the maximum field count equals the line count.
    n_lines = F.max("n_fields").over(Window.partitionBy(*file_keys))
    return columns.select(
        *file_keys,
        (col("position") + 1).alias("column_no"),
        "column_name",
        type_name(col("type")).alias("inferred_type"),
        "n_values",
        (n_lines - col("n_values")).alias("n_missing"),
    )
