import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from buycast.operators import folds, sampling
from buycast.plans import sampling as queries
from buycast.schema import CUSTOMER_SCHEMA
from tests.support import to_pandas_by_id, filter_labelled, load_customers


@pytest.fixture(scope="module")
def people(spark):
    return spark.range(40_000).withColumn("purchase", (col("id") % 4 == 0).cast("int"))


@pytest.fixture(scope="module")
def customers(awkward_dir):
    return filter_labelled(load_customers(awkward_dir))


def test_sample_has_exact_size_and_is_written_with_all_columns(
    spark, awkward_dir, output
):
    marked = to_pandas_by_id(queries.sample_exact(spark, awkward_dir, output))
    assert len(marked) == 620 and marked.chosen.sum() == 62
    written_sample = pd.read_parquet(f"{output}/sample")
    assert list(written_sample.columns) == CUSTOMER_SCHEMA.names
    assert set(written_sample.id) == set(marked.index[marked.chosen])


def test_sample_depends_on_seed_but_not_partitioning(people):
    def get_sampled_ids(df, seed):
        return {
            row.id
            for row in sampling.mark_sample(df, 500, seed).where("chosen").collect()
        }

    sampled_ids = get_sampled_ids(people, seed=1)
    assert (
        get_sampled_ids(people.repartition(5).sortWithinPartitions(desc("id")), seed=1)
        == sampled_ids
    )
    assert (
        len(sampled_ids) == 500
        and len(get_sampled_ids(people, seed=2) & sampled_ids) < 30
    )


@pytest.mark.parametrize("n", [0, 40_000])
def test_sample_supports_zero_or_all_rows(people, n):
    assert sampling.mark_sample(people, n).where("chosen").count() == n


def test_sample_rejects_size_larger_than_table(people):
    with pytest.raises(ValueError, match="cannot draw 40001 of 40000"):
        sampling.mark_sample(people, 40_001)


def test_balancing_and_holdout_are_uniform_and_independent_with_same_seed(people):
    marked = to_pandas_by_id(
        sampling.mark_balanced_then_holdout(people, seed=5, balance_seed=5)
    )
    test_rows = marked[marked.split == "test"]
    assert len(test_rows) == 5000
    assert abs(test_rows.purchase.sum() - 2500) < 4 * math.sqrt(1250)
    decile_counts = pd.Series(test_rows.index // 4000).value_counts()
    assert (abs(decile_counts - 500) < 4 * math.sqrt(500)).all()


def test_holdout_size_uses_decimal_arithmetic(people):
    marked_df = sampling.mark_holdout(people.where("id < 100"), fraction=0.07)
    assert marked_df.where("split = 'test'").count() == 7


def test_balancing_keeps_all_minority_class_rows(spark, awkward_dir, customers, output):
    marked = to_pandas_by_id(queries.balance_classes(spark, awkward_dir, output))
    n_minority = customers.purchase.value_counts().min()
    assert list(marked.index) == list(customers.index)
    assert marked.groupby("purchase").kept.sum().tolist() == [n_minority, n_minority]
    assert pd.read_parquet(f"{output}/balanced").shape == (
        2 * n_minority,
        len(CUSTOMER_SCHEMA),
    )


@pytest.mark.parametrize(
    "balance", [sampling.mark_balanced, sampling.mark_roughly_balanced]
)
def test_balancing_single_class_keeps_no_rows(people, balance):
    marked_df = balance(people.where("purchase = 1"))
    assert marked_df.groupBy("kept").count().collect() == [(False, 10_000)]


def test_approximate_balancing_is_within_sampling_error(spark, awkward_dir, customers):
    marked = to_pandas_by_id(queries.balance_classes_approx(spark, awkward_dir))
    n_majority, n_minority = customers.purchase.value_counts()
    assert set(marked.keep_rate) == {1.0, n_minority / n_majority}
    assert marked.kept[marked.keep_rate == 1].all()
    assert abs(marked.kept.sum() - 2 * n_minority) <= 3 * math.sqrt(n_minority)


def test_balance_then_split_samples_holdout_from_balanced_rows(
    spark, awkward_dir, customers, output
):
    marked = to_pandas_by_id(queries.balance_then_split(spark, awkward_dir, output))
    n_minority = customers.purchase.value_counts().min()
    assert (
        marked[marked.split != "dropped"].purchase.value_counts().tolist()
        == [n_minority] * 2
    )
    assert (marked.split == "test").sum() == math.ceil(n_minority / 2)
    report = pd.read_parquet(f"{output}/class_counts").groupby("step").n_rows.sum()
    assert report["balanced"] == report["train"] + report["test"] == 2 * n_minority


def test_split_then_balance_preserves_holdout(spark, awkward_dir, customers, output):
    unbalanced = to_pandas_by_id(queries.holdout_split(spark, awkward_dir, output))
    assert (unbalanced.split == "test").sum() == math.ceil(len(customers) / 4)
    assert (
        list(pd.read_parquet(f"{output}/splits/split=test").columns)
        == CUSTOMER_SCHEMA.names
    )

    marked = to_pandas_by_id(queries.split_then_balance(spark, awkward_dir, output))
    assert ((marked.split == "test") == (unbalanced.split == "test")).all()
    original_counts = unbalanced[unbalanced.split == "train"].purchase.value_counts()
    assert (
        marked[marked.split == "train"].purchase.value_counts().tolist()
        == [original_counts.min()] * 2
    )
    report = (
        pd.read_parquet(f"{output}/class_counts").set_index(["step", "purchase"]).n_rows
    )
    assert report["before_balancing"].to_dict() == original_counts.to_dict()


def test_shuffled_folds_are_evenly_sized_and_not_in_id_order(
    spark, awkward_dir, customers
):
    assignments = to_pandas_by_id(queries.shuffled_folds(spark, awkward_dir))
    fold_sizes = assignments.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert fold_sizes.sum() == len(customers) and assignments.fold[:60].nunique() == 5


def test_stratified_folds_are_evenly_sized_with_skewed_ids(people):
    skewed_df = people.selectExpr(
        "if(id % 3 = 0, 20000, id) AS id", "purchase", "id AS line_no"
    )
    for n_folds, fold_col in folds.stratified_fold_columns(
        skewed_df, [4, 5], ["line_no"]
    ).items():
        assignments = skewed_df.withColumn("fold", fold_col).toPandas()
        for _, class_rows in assignments.groupby("purchase"):
            fold_sizes = class_rows.fold.value_counts()
            assert (
                len(fold_sizes) == n_folds and fold_sizes.max() - fold_sizes.min() <= 1
            )
            assert class_rows.sort_values(["id", "fold"]).fold.is_monotonic_increasing


def test_class_smaller_than_fold_count_is_absent_from_last_folds(people):
    assignments = to_pandas_by_id(
        folds.with_stratified_folds(people.where("id < 8"), 4)
    )
    assert assignments.fold.tolist() == [0, 0, 0, 1, 1, 1, 2, 3]
