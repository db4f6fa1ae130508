"""Persist a fitted feature state so later runs can prepare features without the training table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buycast.operators.preparation import FeatureState
from buycast.sources.storage import (
    is_committed,
    read_document,
    write_document,
    write_table,
)


def save_level_tables(state: FeatureState, output: str) -> None:
    """Write the state's level tables to ``output/levels``, skipping any already committed."""
    for levels in state.level_tables.values():
        if not is_committed(
            levels.table.sparkSession, f"{output}/levels/{levels.name}"
        ):
            write_table(levels.table, f"{output}/levels", levels.name)


def read_level_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a table written by ``save_level_tables``."""
    return spark.read.parquet(f"{output}/levels/{name}")


def save_feature_state(
    spark: SparkSession, state: FeatureState, output: str
) -> FeatureState:
    """Write ``output/feature_state`` and return the reloaded state."""
    save_level_tables(state, output)
    write_document(spark, state.to_document(), output, "feature_state")
    return load_feature_state(spark, output)


def load_feature_state(spark: SparkSession, output: str) -> FeatureState:
    """Load the state that ``save_feature_state`` wrote to ``output``."""
    document = read_document(spark, output, "feature_state")
    return FeatureState.from_document(
        document, partial(read_level_table, spark, output)
    )
