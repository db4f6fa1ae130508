"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 64 * 2**20


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from fitted values or summary rows without launching Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Apply ``union_by_name``, recording each DataFrame's name in a leading ``tag_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, raising ``ValueError`` if the column count differs."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of ``dfs`` uses, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_column_no_pushdown(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated only once per row by blocking predicate pushdown.

    Spark inlines a regular column's expression into every filter that references it. It cannot
    push those filters through a generator, so a one-row explode avoids repeating costly parsing.
    """
    return df.withColumn(name, explode(array(column)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` serialised as JSON, as an upper bound on the size of its values."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``max_bytes``; otherwise return ``df``."""
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash of ``df`` that is independent of row order."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
