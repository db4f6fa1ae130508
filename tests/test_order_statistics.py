import math
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from buycast.operators.frames import create_small_df
from buycast.operators.order_statistics import order_statistics
from buycast.operators.profiling import (
    find_all_modes,
    approximate_medians,
    exact_medians,
)
from buycast.operators.running_totals import with_running_totals
from buycast.plans.profiling import column_medians_approx
from buycast.schema import NUMERIC_COLUMNS
from buycast.session import session_settings
from tests.support import assert_same_rows, load_customers

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_order_statistics(spark, values, value_type, ranks):
    df = create_small_df(
        spark, [(7, value) for value in values], f"group int, value {value_type}"
    )
    actual = order_statistics(df, lambda group_sizes: {7: ranks})
    assert actual == {
        7: (len(values), {rank: sorted(values)[rank - 1] for rank in ranks})
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=5, max_size=40))
def test_order_statistics_match_sorted_doubles_at_every_rank(spark, values):
    assert_order_statistics(spark, values, "double", range(1, len(values) + 1))


def test_order_statistics_handle_infinite_and_extreme_values(spark):
    values = [
        -math.inf,
        -1.7e308,
        -1e300,
        5e-324,
        1e-323,
        1e300,
        1.7e308,
        math.inf,
        math.inf,
    ]
    assert_order_statistics(spark, values * 1500, "double", range(1, 13_500, 1500))


def test_order_statistics_handle_values_clustered_near_mode(spark):
    values = [1 + k * 2**-52 for k in range(6000)] + [1.0] * 3000 + [1.004, -1e300]
    assert_order_statistics(spark, values, "double", [1, 2, 3002, 3003, 7000, 9002])


def test_order_statistics_handle_integers_beyond_double_precision(spark):
    values = [2**63 - 1 - k for k in range(5000)] + [-(2**63), 0]
    assert_order_statistics(spark, values, "bigint", [1, 2, 3, 2500, 5002])


def test_order_statistics_reject_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="rank 3"):
        assert_order_statistics(spark, [1, 2], "bigint", [3])


def test_medians_average_middle_values_and_ignore_null_and_nan(spark):
    rows = [
        (1.0, 0.0, None),
        (2.0, 1.0, math.nan),
        (3.0, None, None),
        (10.0, math.nan, None),
    ]
    df = create_small_df(spark, rows, "a double, b double, c double")
    medians = exact_medians(df, {name: col(name) for name in "abc"})
    assert medians == {"a": (4, 2.5), "b": (2, 0.5), "c": (0, None)}


def test_tied_modes_are_numbered_in_ascending_order(spark):
    rows = [
        (10.0, "b"),
        (9.0, "B"),
        (10.0, "b"),
        (9.0, "B"),
        (math.nan, None),
        (1.0, ""),
    ]
    modes_df = find_all_modes(
        create_small_df(spark, rows, "n double, t string"), ["n", "t"]
    )
    assert sorted(modes_df.collect()) == [
        ("n", 1, 9.0, None, 2),
        ("n", 2, 10.0, None, 2),
        ("t", 1, None, "B", 2),
        ("t", 2, None, "b", 2),
    ]


def test_approximate_medians_are_within_rank_error(spark, awkward_dir):
    customers = load_customers(awkward_dir)
    rows = column_medians_approx(spark, awkward_dir, rank_error=0.02).collect()
    assert {row.column_name for row in rows} == set(NUMERIC_COLUMNS)
    for name, n_values, median in rows:
        values = customers[name].dropna().to_numpy()
        assert n_values == len(values) and median in values
        assert (
            max(np.sum(values < median), np.sum(values > median)) <= 0.52 * n_values + 1
        )


def test_approximate_medians_are_within_rank_error_for_clustered_values(spark):
    (median,) = approximate_medians(
        spark.range(50_001), {"crowded": col("id") + 1e12}
    ).values()
    assert median.n_values == 50_001 and abs(median.value - 1e12 - 25_000) <= 50


def test_approximate_medians_are_null_for_empty_input(spark, empty_dir):
    rows = column_medians_approx(spark, empty_dir).collect()
    assert_same_rows(rows, [(name, 0, None) for name in NUMERIC_COLUMNS])


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(0)
    amounts = {"large": [rng.randint(0, 9) for _ in range(3000)], "small": [4, 5]}
    rows = [
        (group, -i, a)
        for group, values in amounts.items()
        for i, a in enumerate(values)
    ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "group string, place int, amount int"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = with_running_totals(
            df, ["group"], [desc("place")], {"sum": col("amount")}
        )
        actual = totals_df.select("group", "place", "sum", "sum_total").collect()
    expected = [
        (group, -i, running_total, sum(values))
        for group, values in amounts.items()
        for i, running_total in enumerate(accumulate(values))
    ]
    assert_same_rows(actual, expected)
