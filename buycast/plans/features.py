"""Feature preparation queries: the individual steps and the full pipeline."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from buycast.jobs.holdout import Holdout
from buycast.operators import encoding, imputation, preparation, scaling
from buycast.operators.folds import training_fold_conditions, with_stratified_folds
from buycast.operators.frames import create_small_df
from buycast.operators.preparation import CUSTOMER_FEATURES, fit_feature_state
from buycast.plans import sql_parts as sql
from buycast.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    DISCRETE_COLUMNS,
    NULL_FLAG_COLUMNS,
    ID,
    LABEL,
    NUMERIC_COLUMNS,
    SALARY_FLOOR,
    SCALED_COLUMNS,
)
from buycast.session import run_concurrently
from buycast.sources import csv_export
from buycast.sources.saved_features import save_feature_state
from buycast.sources.storage import resolve_output_dir, write_table
from buycast.sources.tables import union_customers, read_customers, read_training

_PREPARED_COLUMNS = (*CUSTOMER_FEATURES.compact_names, LABEL)


def _write_by_source(customers: DataFrame, output: str, name: str) -> None:
    """Write the tables ``training_NAME`` and ``scoring_NAME``."""

    def write_source(source: str) -> None:
        source_df = customers.filter(col("source") == source).drop("source")
        write_table(source_df, output, f"{source}_{name}")

    run_concurrently(
        customers.sparkSession,
        [partial(write_source, "training"), partial(write_source, "scoring")],
    )


def row_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing attributes per customer, excluding the id and the label."""
    null_counts = imputation.with_null_count(
        union_customers(*read_customers(spark, data_dir)), ATTRIBUTES
    )
    return null_counts.select("source", ID, imputation.NULL_COUNT)


ROW_NULL_COUNT_SQL = f"""
WITH {sql.CUSTOMERS} SELECT source, id, {sql.NULL_COUNT} AS num_null FROM customers"""


def null_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's missing attributes before imputation."""
    flagged = imputation.with_null_flags(
        union_customers(*read_customers(spark, data_dir)), NULL_FLAG_COLUMNS
    )
    return flagged.select("source", ID, *map(imputation.flag_name, NULL_FLAG_COLUMNS))


NULL_FLAGS_SQL = (
    f"WITH {sql.CUSTOMERS} SELECT source, id, {sql.NULL_FLAGS} FROM customers"
)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in both tables with the training medians."""
    training, scoring = read_customers(spark, data_dir)
    medians = imputation.fit_medians(training, NUMERIC_COLUMNS)
    return imputation.fill_missing(union_customers(training, scoring), medians).select(
        "source", ID, *NUMERIC_COLUMNS
    )


IMPUTE_MEDIAN_SQL = f"""
WITH {sql.CUSTOMERS}
SELECT source, id,
    {sql.format_each("coalesce({0}, (SELECT median({0}) FROM training), 0) AS {0}", NUMERIC_COLUMNS)}
FROM customers"""


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing discrete values in both tables with the training modes."""
    training, scoring = read_customers(spark, data_dir)
    modes = imputation.fit_modes(training, DISCRETE_COLUMNS)
    return imputation.fill_missing(union_customers(training, scoring), modes).select(
        "source", ID, *DISCRETE_COLUMNS
    )


_FILL_WITH_MODE = """coalesce({0}, (
    SELECT {0} FROM training WHERE {0} IS NOT NULL
    GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1)) AS {0}"""
IMPUTE_MODE_SQL = f"""
WITH {sql.CUSTOMERS} SELECT source, id, {sql.format_each(_FILL_WITH_MODE, DISCRETE_COLUMNS)} FROM customers"""


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write both tables one-hot encoded and return each customer's active indicators."""
    training, scoring = read_customers(spark, data_dir)
    levels = encoding.fit_levels(
        training, {name: col(name) for name in CATEGORICAL_COLUMNS}
    )
    encoded = encoding.encode_levels(union_customers(training, scoring), levels)
    indicators = encoding.expand_indicators(encoded, levels, ["source", ID])
    _write_by_source(indicators, resolve_output_dir(spark, output), "indicators")
    encoding_columns = [
        column
        for name, known_levels in levels.items()
        for column in (
            lit(len(known_levels)).alias(f"{name}_width"),
            encoding.index_column_name(name),
            encoding.hot_name(name),
        )
    ]
    return encoded.select("source", ID, *encoding_columns)


_INDEXED_LEVELS = """{0}_levels AS (
    SELECT {0}, (row_number() OVER (ORDER BY {0}) - 1)::INT AS {0}_index, '{0}_' || {0} AS {0}_hot
    FROM training WHERE {0} IS NOT NULL GROUP BY {0})"""
_ONE_HOT_COLUMNS = (
    "(SELECT count(*) FROM {0}_levels)::INT AS {0}_width, {0}_index, {0}_hot"
)
ONE_HOT_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.format_each(_INDEXED_LEVELS, CATEGORICAL_COLUMNS)}
SELECT source, id, {sql.format_each(_ONE_HOT_COLUMNS, CATEGORICAL_COLUMNS)}
FROM customers {sql.format_each("LEFT JOIN {0}_levels USING ({0})", CATEGORICAL_COLUMNS, " ")}"""


def clip_lower(
    spark: SparkSession, data_dir: str, floor: float = SALARY_FLOOR
) -> DataFrame:
    """Clip implausibly low salaries to the lower bound ``floor``."""
    clipped = scaling.clip_below(
        union_customers(*read_customers(spark, data_dir)), "salary", floor
    )
    return clipped.select("source", ID, "salary", "was_clipped")


CLIP_LOWER_SQL = f"""
WITH {sql.CUSTOMERS}
SELECT source, id, CASE WHEN c.salary < 1796 THEN 1796 ELSE c.salary END AS salary,
    coalesce(c.salary < 1796, false) AS was_clipped
FROM customers c"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert balance and salary in both tables to z-scores using training statistics."""
    training, scoring = read_customers(spark, data_dir)
    moments = scaling.fit_moments(
        training, {name: col(name) for name in SCALED_COLUMNS}
    )
    return scaling.to_z_scores(union_customers(training, scoring), moments).select(
        "source", ID, *SCALED_COLUMNS
    )


_TRAINING_Z_SCORE = """({0} - (SELECT avg({0}) FROM training))
    / (SELECT coalesce(nullif(stddev_pop({0}), 0), 1) FROM training) AS {0}"""
STANDARDIZE_SQL = f"""
WITH {sql.CUSTOMERS} SELECT source, id, {sql.format_each(_TRAINING_Z_SCORE, SCALED_COLUMNS)} FROM customers"""


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare both tables with training statistics and write them with the same one-hot columns."""
    training, scoring = read_customers(spark, data_dir)
    state = fit_feature_state(training)
    prepared = state.apply(union_customers(training, scoring))
    wide_features = preparation.to_wide_features(prepared, state, ["source", ID, LABEL])
    _write_by_source(wide_features, resolve_output_dir(spark, output), "features")
    return prepared.select("source", ID, *_PREPARED_COLUMNS)


PREPARE_FEATURES_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.prepared_cte("customers")}
SELECT source, id, {sql.FEATURES}, purchase FROM prepared"""


def prepare_features_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy features, fitting scaling and category levels separately per table.

    The null count also includes the id and the label. Prefer ``prepare_features``.
    """
    training, scoring = read_customers(spark, data_dir)
    state = fit_feature_state(
        training, replace(CUSTOMER_FEATURES, counted=tuple(training.columns))
    )
    scoring_state = preparation.refit_scales_and_levels(state, scoring)
    return union_customers(state.apply(training), scoring_state.apply(scoring)).select(
        "source", ID, *_PREPARED_COLUMNS
    )


_OWN_Z_SCORE = "({0} - avg({0}) OVER own) / coalesce(nullif(stddev_pop({0}) OVER own, 0), 1) AS {0}"
PREPARE_FEATURES_PER_TABLE_SQL = f"""
WITH {sql.CUSTOMERS}
SELECT source, id, {sql.FEATURES}, purchase FROM (
    SELECT * REPLACE ({sql.format_each(_OWN_Z_SCORE, SCALED_COLUMNS)},
            num_null + (purchase IS NULL)::INT + (id IS NULL)::INT AS num_null),
        {sql.format_each("'{0}_' || {0} AS {0}_hot", CATEGORICAL_COLUMNS)}
    FROM ({sql.imputed_select("customers", "training")})
    WINDOW own AS (PARTITION BY source))"""


def prepare_features_split_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare labelled and new customers, excluding the holdout from fitting to avoid leakage."""
    training, scoring = read_customers(spark, data_dir)
    holdout = Holdout.of(training)
    customers = union_customers(
        holdout.rows, scoring.withColumn("split", lit("scoring"))
    )
    return holdout.state.apply(customers).select(
        "source", ID, "split", *_PREPARED_COLUMNS
    )


def feature_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the feature state, then return all of its values after reloading it."""
    fitted_state = fit_feature_state(read_training(spark, data_dir))
    loaded_state = save_feature_state(
        spark, fitted_state, resolve_output_dir(spark, output)
    )
    return preparation.feature_state_to_df(spark, loaded_state)


_SCALE_ROW = (
    "SELECT '{0}', 'scale', '', coalesce(nullif(stddev_pop({0}), 0), 1) FROM learnt"
)
FEATURE_STATE_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.format_each(_INDEXED_LEVELS, CATEGORICAL_COLUMNS)},
learnt AS ({sql.imputed_select("training", "training")})
SELECT 'salary' AS column_name, 'floor' AS statistic, '' AS level, 1796::DOUBLE AS fitted_value
UNION ALL
{sql.union_per_column("SELECT '{0}', 'median', '', coalesce(median({0}), 0) FROM training", NUMERIC_COLUMNS)}
UNION ALL {sql.union_per_column("SELECT '{0}', 'mean', '', coalesce(avg({0}), 0) FROM learnt", SCALED_COLUMNS)}
UNION ALL {sql.union_per_column(_SCALE_ROW, SCALED_COLUMNS)}
UNION ALL {sql.union_per_column("SELECT '{0}', 'level', {0}, {0}_index FROM {0}_levels", CATEGORICAL_COLUMNS)}"""


def fold_feature_state(
    spark: SparkSession, data_dir: str, n_folds: int = 4
) -> DataFrame:
    """Return imputation and scaling statistics for each fold, fitted on the other folds only."""
    folds_df = with_stratified_folds(read_training(spark, data_dir), n_folds)
    medians, moments = preparation.fit_numeric_statistics(
        folds_df, training_fold_conditions(n_folds)
    )
    rows = [
        (*key, median.n_values, median.fill, *moments.get(key, (None, None)))
        for key, median in medians.items()
    ]
    statistics_ddl = "n_values bigint, median double, mean double, deviation double"
    return create_small_df(
        spark, rows, f"fold int, column_name string, {statistics_ddl}"
    )


FOLD_FEATURE_STATE_SQL = f"""
WITH {sql.CUSTOMERS},
folded AS (
    SELECT *, ntile(4) OVER (PARTITION BY purchase ORDER BY id) - 1 AS own_fold
    FROM training WHERE purchase IN (0, 1)),
wanted(fold, column_name) AS ({sql.union_per_column("SELECT unnest([0, 1, 2, 3]), '{0}'", NUMERIC_COLUMNS)}),
cells(own_fold, name, cell) AS (
    {sql.union_per_column("SELECT own_fold, '{0}', {0} FROM folded", NUMERIC_COLUMNS)}),
seen AS (
    SELECT *, coalesce(median(cell) OVER (PARTITION BY fold, column_name), 0) AS fill,
        CASE name WHEN 'balance' THEN coalesce(cell, fill)
            WHEN 'salary' THEN greatest(coalesce(cell, fill), 1796) END AS cleaned
    FROM wanted LEFT JOIN cells ON name = column_name AND own_fold <> fold)
SELECT fold, column_name, count(cell) AS n_values, min(fill) AS median, avg(cleaned) AS mean,
    stddev_pop(cleaned) AS deviation
FROM seen GROUP BY fold, column_name"""


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix: a label and an ordered feature array with names in its metadata."""
    training = read_training(spark, data_dir)
    state = fit_feature_state(training)
    return preparation.build_feature_matrix(state.apply(training), state)


_INDICATOR_LIST = "[(level IS NOT DISTINCT FROM {0})::DOUBLE FOR level IN {0}_list]"
_LEVEL_LIST = (
    "(SELECT coalesce(list({0} ORDER BY {0}), []) FROM {0}_levels) AS {0}_list"
)
FEATURES_AND_LABEL_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.format_each(_INDEXED_LEVELS, CATEGORICAL_COLUMNS)}, {sql.prepared_cte("training")}
SELECT id, purchase AS label,
    [{", ".join(sql.DENSE_FEATURES)}] || {sql.format_each(_INDICATOR_LIST, CATEGORICAL_COLUMNS, " || ")} AS features
FROM (SELECT *, {sql.format_each(_LEVEL_LIST, CATEGORICAL_COLUMNS)} FROM prepared WHERE purchase IN (0, 1))"""


def feature_export(
    spark: SparkSession, data_dir: str, output: str | None = None, separator: str = ","
) -> DataFrame:
    """Write the wide training features as CSV, then read them back and summarise each feature."""
    training = read_training(spark, data_dir)
    state = fit_feature_state(training)
    wide_features = preparation.to_wide_features(
        state.apply(training), state, keep=[ID, LABEL]
    )
    path = csv_export.write_csv(
        wide_features, resolve_output_dir(spark, output), "features", separator
    )
    reloaded_df = csv_export.read_csv(spark, path, wide_features.schema, separator)
    return csv_export.summarize_columns(reloaded_df, skip=2)


_INDICATOR_CELLS = """
    SELECT known.{0}_hot, (known.{0} IS NOT DISTINCT FROM prepared.{0})::DOUBLE
    FROM (SELECT unnest((SELECT list(l) FROM {0}_levels l)) AS known, {0} FROM prepared) prepared"""
FEATURE_EXPORT_SQL = f"""
WITH {sql.CUSTOMERS}, {sql.format_each(_INDEXED_LEVELS, CATEGORICAL_COLUMNS)}, {sql.prepared_cte("training")},
cells(feature, cell) AS (
    {sql.union_per_column("SELECT '{0}', {0}::DOUBLE FROM prepared", sql.DENSE_FEATURES)}
    UNION ALL {sql.union_per_column(_INDICATOR_CELLS, CATEGORICAL_COLUMNS)})
SELECT feature, count(cell) AS n_values, min(cell) AS min_value, max(cell) AS max_value,
    sum(abs(cell)) AS sum_abs
FROM cells GROUP BY feature"""
