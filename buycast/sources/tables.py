"""Read input tables, each stored as a ``NAME.parquet`` file or directory in one data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buycast.operators.frames import rename_by_position, union_with_tag
from buycast.session import run_concurrently
from buycast.sources.csv_lines import read_lines
from buycast.sources.storage import exists, stored_bytes

CUSTOMER_TABLES = ("training_rows", "scoring_rows")
# Caps the size of a micro-batch, and therefore the data for any single key in it.
MAX_BATCH_BYTES = 8 * 2**30
# Spark's minimum input split size. A row group is never split across tasks.
_LEAST_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(
    rows: DataFrame, key: str, data_dir: str, *names: str
) -> DataFrame:
    """Repartition ``rows`` by ``key`` if the named source tables are too small to use all cores."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(
        stored_bytes(spark, f"{data_dir}/{name}.parquet") for name in names
    )
    return (
        rows.repartition(cores, key)
        if total_bytes < cores * _LEAST_SPLIT_BYTES
        else rows
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table whose rows are expensive to process, applying ``repartition_if_small``."""
    return repartition_if_small(read_table(spark, data_dir, name), key, data_dir, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def read_csv_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read numbered CSV lines from ``NAME.parquet``, falling back to raw files under ``NAME``."""
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return read_lines(spark, f"{data_dir}/{name}")


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training table of historical customers."""
    return read_table(spark, data_dir, "training_rows")


def read_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and scoring tables, renaming the scoring columns by position to match."""
    training, scoring = read_tables(spark, data_dir, *CUSTOMER_TABLES)
    return training, rename_by_position(scoring, training.columns)


def union_customers(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Union the two customer tables, tagging each row with its ``source``."""
    return union_with_tag({"training": training, "scoring": scoring})


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` in size-limited micro-batches."""
    # By default Spark ignores files over a week older than the newest, even if they just arrived.
    options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read one table from the data directory as a stream."""
    # The file source only accepts a single file through a glob pattern, hence the braces.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", schema)
