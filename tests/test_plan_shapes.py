"""Tests for the physical plan properties that queries need in order to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from buycast.catalog import discover_queries
from buycast.operators import lookups
from buycast.operators.frames import broadcast_if_small
from buycast.operators.sampling import mark_holdout_then_balanced
from buycast.session import session_settings, get_shared_dir
from buycast.sources.storage import write_bucketed
from buycast.sources.tables import read_table
from buycast.streaming.feed import daily_checks
from tests import support

QUERIES = discover_queries()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


def get_physical_plan(df) -> str:
    with session_settings(df.sparkSession, NO_BROADCAST_CONF):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "attach_by_id",
        "best_candidate",
        "category_levels",
        "class_counts",
        "column_medians_approx",
        "column_modes",
        "compare_models",
        "csv_infer_schema",
        "early_stopping_round",
        "roc_auc_approx",
        "roc_curve",
        "vote_metrics",
    ],
)
def test_plan_avoids_single_partition_cross_joins_and_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    for operator in ("SinglePartition", "CartesianProduct", "NestedLoopJoin", "Python"):
        assert operator not in plan


@pytest.mark.parametrize("name", ["prepare_features_split_first", "stratified_folds"])
def test_applying_fitted_values_avoids_shuffles_and_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_exact_sampling_avoids_shuffles(training):
    assert "Exchange" not in get_physical_plan(mark_holdout_then_balanced(training))


def test_metrics_report_scans_tables_once_with_pruning_and_pushdown(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["metrics_report"](spark, awkward_dir))
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<id:bigint,purchase:int>" in plan
    assert "In(purchase, [0,1])" in plan and "In(split, [test,train])" in plan


def test_broadcast_if_small_respects_size_threshold(training):
    ids_df = training.select("id")
    assert "Broadcast" in get_physical_plan(
        training.join(broadcast_if_small(ids_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        training.join(broadcast_if_small(ids_df, max_bytes=99), "id")
    )


@pytest.mark.parametrize("how", ["left", "inner", "anti"])
def test_large_lookup_join_salts_skewed_key(spark, monkeypatch, how):
    skewed_df = spark.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 1000), 1) AS key"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS _salt")
    monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", 0)
    joined_df = lookups.join_lookup(skewed_df, lookup_df, ["key"], ["id"], how)
    support.assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).count().toPandas()["count"]
        )
    assert partition_sizes.max() < 1.5 * partition_sizes.mean()


def test_auc_is_partially_aggregated_within_range_partitions(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["roc_auc"](spark, awkward_dir))
    operators = re.findall(r"Exchange \w+|MapInArrow", plan)
    assert operators[:3] == [
        "Exchange hashpartitioning",
        "MapInArrow",
        "Exchange rangepartitioning",
    ]


def test_join_does_not_shuffle_bucketed_labels(training, output):
    labels_df = write_bucketed(
        training.select("id", "purchase"), output, "labels", "id"
    )
    assert (
        get_physical_plan(training.select("id").join(labels_df, "id")).count("Exchange")
        == 1
    )


def test_daily_checks_aggregate_events_before_joining_levels(
    spark, awkward_dir, training
):
    levels_df = training.selectExpr("'area' AS column_name", "area AS level")
    plan = get_physical_plan(
        daily_checks(read_table(spark, awkward_dir, "scoring_feed"), levels_df)
    )
    join_subplan = re.sub(r"#\d+", "", plan[plan.index("SortMergeJoin") :])
    assert (
        "keys=[change_date, column_name, level], functions=[partial_sum" in join_subplan
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
