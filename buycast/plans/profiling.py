"""Profiling queries for the customer tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from buycast.functions.labels import is_labelled
from buycast.operators import profiling
from buycast.operators.frames import create_small_df
from buycast.plans import sql_parts as sql
from buycast.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    DISCRETE_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
)
from buycast.sources.tables import union_customers, read_customers, read_training


def _medians_to_df(
    spark: SparkSession, medians: dict[str, profiling.Median]
) -> DataFrame:
    rows = [(name, *median) for name, median in medians.items()]
    return create_small_df(
        spark, rows, "column_name string, n_values bigint, median double"
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric attribute for use in imputation."""
    numeric_cols = {name: col(name) for name in NUMERIC_COLUMNS}
    return _medians_to_df(
        spark, profiling.exact_medians(read_training(spark, data_dir), numeric_cols)
    )


COLUMN_MEDIANS_SQL = f"WITH {sql.CUSTOMERS} " + sql.union_per_column(
    "SELECT '{0}' AS column_name, count({0}) AS n_values, median({0}) AS median FROM training",
    NUMERIC_COLUMNS,
)


def column_medians_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate medians with a relative rank error of at most ``rank_error``.

    Cheaper than ``column_medians``. Each result is an actual value from its column.
    """
    numeric_cols = {name: col(name) for name in NUMERIC_COLUMNS}
    medians = profiling.approximate_medians(
        read_training(spark, data_dir), numeric_cols, rank_error
    )
    return _medians_to_df(spark, medians)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each discrete attribute, including ties."""
    return profiling.find_all_modes(read_training(spark, data_dir), DISCRETE_COLUMNS)


COLUMN_MODES_SQL = f"""
WITH {sql.CUSTOMERS},
cells(column_name, number_value, text_value) AS (
    SELECT 'age', age, NULL::VARCHAR FROM training WHERE age IS NOT NULL UNION ALL
    {sql.union_per_column("SELECT '{0}', NULL, {0} FROM training WHERE {0} IS NOT NULL", CATEGORICAL_COLUMNS)}),
modes AS (
    SELECT column_name, number_value, text_value, count(*) AS n_rows FROM cells GROUP BY 1, 2, 3
    QUALIFY n_rows = max(n_rows) OVER (PARTITION BY column_name))
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY number_value, text_value))::INT
        AS mode_no,
    number_value, text_value, n_rows
FROM modes"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label, including invalid labels, and rank by descending count."""
    return profiling.count_labels(read_training(spark, data_dir))


CLASS_COUNTS_SQL = """
SELECT purchase, count(*) AS n_rows,
    (row_number() OVER (ORDER BY count(*) DESC, purchase))::INT AS size_rank
FROM training_rows WHERE purchase IS NOT NULL GROUP BY purchase"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the one-hot category levels of the training and scoring tables."""
    return profiling.compare_levels(
        *read_customers(spark, data_dir), CATEGORICAL_COLUMNS
    )


CATEGORY_LEVELS_SQL = f"""
WITH {sql.CUSTOMERS},
cells(source, column_name, level) AS (
    {sql.union_per_column("SELECT source, '{0}', {0} FROM customers WHERE {0} IS NOT NULL", CATEGORICAL_COLUMNS)}),
counts AS (
    SELECT column_name, level, count(*) FILTER (source = 'training') AS n_training,
        count(*) FILTER (source = 'scoring') AS n_scoring
    FROM cells GROUP BY column_name, level)
SELECT column_name, level,
    CASE WHEN n_training > 0
        THEN row_number() OVER (PARTITION BY column_name, n_training > 0 ORDER BY level) - 1
    END::INT AS level_index,
    n_training, n_scoring
FROM counts"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's null rate for buyers, non-buyers, unlabelled and scoring rows."""
    cohort = (
        when(col("source") == "scoring", "scoring")
        .when(is_labelled(), concat(lit("class_"), col(LABEL).cast("string")))
        .otherwise("unlabelled")
    )
    customers_df = union_customers(*read_customers(spark, data_dir)).withColumn(
        "cohort", cohort
    )
    return profiling.profile_missing(customers_df, "cohort", ATTRIBUTES)


MISSING_PROFILE_SQL = f"""
WITH {sql.CUSTOMERS},
cells(source, purchase, column_name, missing) AS (
    {sql.union_per_column("SELECT source, purchase, '{0}', {0} IS NULL FROM customers", ATTRIBUTES)})
SELECT CASE WHEN source = 'scoring' THEN 'scoring'
        WHEN purchase IN (0, 1) THEN 'class_' || purchase ELSE 'unlabelled' END AS cohort,
    column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
    n_missing / n_rows AS missing_share
FROM cells GROUP BY cohort, column_name"""
