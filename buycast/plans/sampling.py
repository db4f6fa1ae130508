"""Queries for sampling, class balancing, holdout splits, fold assignment and class weights."""

from pyspark.sql import DataFrame, SparkSession

from buycast import presets
from buycast.functions.labels import is_labelled
from buycast.operators import folds, sampling
from buycast.operators.weights import with_class_weights
from buycast.schema import ID, LABEL
from buycast.sources.storage import resolve_output_dir, write_table
from buycast.sources.tables import read_training


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``n`` customers (10% by default) and write them to the ``sample`` table."""
    training_df = read_training(spark, data_dir)
    n = (training_df.count() + 9) // 10 if n is None else n
    flagged_df = sampling.mark_sample(training_df, n, seed)
    write_table(
        flagged_df.filter("chosen").drop("chosen"),
        resolve_output_dir(spark, output),
        "sample",
    )
    return flagged_df.select(ID, LABEL, "chosen")


def balance_classes(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Undersample to the minority class size and write the sample to the ``balanced`` table."""
    flagged_df = sampling.mark_balanced(read_training(spark, data_dir), seed)
    write_table(
        flagged_df.filter("kept").drop("kept"),
        resolve_output_dir(spark, output),
        "balanced",
    )
    return flagged_df.select(ID, LABEL, "kept")


def balance_classes_approx(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Undersample to approximately the minority class size, using a single count pass."""
    flagged_df = sampling.mark_roughly_balanced(read_training(spark, data_dir), seed)
    return flagged_df.select(ID, LABEL, "keep_rate", "kept")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = sampling.HOLDOUT_FRACTION,
    seed: int = sampling.HOLDOUT_SEED,
) -> DataFrame:
    """Split labelled customers into train and test sets and write both to the ``splits`` table."""
    split_df = sampling.mark_holdout(read_training(spark, data_dir), fraction, seed)
    written_df = write_table(
        split_df, resolve_output_dir(spark, output), "splits", "split"
    )
    return written_df.select(ID, LABEL, "split")


def balance_then_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the classes before splitting, so both splits are about 50% buyers."""
    split_df = sampling.mark_balanced_then_holdout(read_training(spark, data_dir))
    splits_by_step = {
        "balanced": ["train", "test"],
        "train": ["train"],
        "test": ["test"],
    }
    counts_df = sampling.count_classes_by_step(split_df, splits_by_step)
    write_table(counts_df, resolve_output_dir(spark, output), "class_counts")
    return split_df.select(ID, LABEL, "split")


def split_then_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split first and balance only the training rows, so the holdout keeps the true class ratio."""
    split_df = sampling.mark_holdout_then_balanced(read_training(spark, data_dir))
    splits_by_step = {
        "before_balancing": ["train", "dropped"],
        "after_balancing": ["train"],
    }
    counts_df = sampling.count_classes_by_step(split_df, splits_by_step)
    write_table(counts_df, resolve_output_dir(spark, output), "class_counts")
    return split_df.select(ID, LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to k unshuffled stratified folds, for k = 3, 4 and 5."""
    training_df = read_training(spark, data_dir)
    fold_cols = folds.stratified_fold_columns(training_df, [3, 4, 5])
    return training_df.filter(is_labelled()).select(
        ID,
        LABEL,
        *(fold.alias(f"fold_of_{n_folds}") for n_folds, fold in fold_cols.items()),
    )


STRATIFIED_FOLDS_SQL = """
SELECT id, purchase, (ntile(3) OVER class - 1)::INT AS fold_of_3,
    (ntile(4) OVER class - 1)::INT AS fold_of_4, (ntile(5) OVER class - 1)::INT AS fold_of_5
FROM training_rows WHERE purchase IN (0, 1)
WINDOW class AS (PARTITION BY purchase ORDER BY id)"""


def shuffled_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly assign customers to equal-sized folds without stratification."""
    folds_df = folds.with_shuffled_folds(read_training(spark, data_dir), n_folds, seed)
    return folds_df.select(ID, LABEL, "fold")


def class_weights(
    spark: SparkSession,
    data_dir: str,
    positive_multiplier: float = presets.POSITIVE_MULTIPLIER,
    mapped: tuple[float, float] = presets.MAPPED_CLASS_WEIGHTS,
) -> DataFrame:
    """Compute each labelled customer's sample weight under four class weighting strategies."""
    strategies = {
        "balanced_weight": "balanced",
        "unbalance_weight": "unbalance",
        "positive_weight": (1.0, positive_multiplier),
        "mapped_weight": mapped,
    }
    return with_class_weights(read_training(spark, data_dir), strategies).select(
        ID, LABEL, *strategies
    )


CLASS_WEIGHTS_SQL = """
SELECT id, purchase,
    count(*) OVER () / (2 * class_size) AS balanced_weight,
    max(class_size) OVER () / class_size AS unbalance_weight,
    CASE purchase WHEN 1 THEN 40 ELSE 1 END::DOUBLE AS positive_weight,
    CASE purchase WHEN 1 THEN 0.7 ELSE 0.3 END::DOUBLE AS mapped_weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY purchase) AS class_size
    FROM training_rows WHERE purchase IN (0, 1))"""
