"""Test queries against hand-calculated results on small tables. All rows are synthetic."""

import math

import numpy as np
import pandas as pd
import pytest

from buycast.catalog import discover_queries
from buycast.schema import ATTRIBUTES
from tests import made_up_tables, support

QUERIES = discover_queries()


def make_customer(customer_id: int, purchase: int | None, **attributes) -> tuple:
    return (customer_id, *map(attributes.get, ATTRIBUTES), purchase)


# Customers 1 and 2 purchased, 3 and 4 did not, and 5 is unlabelled.
SAMPLE_CUSTOMERS = [
    make_customer(i, label, age=10.0 * i)
    for i, label in enumerate([1, 1, 0, 0, None], 1)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, tables: dict, **parameters):
        input_tables = {
            **dict.fromkeys(made_up_tables.TABLE_SCHEMAS, []),
            "training_rows": SAMPLE_CUSTOMERS,
            **tables,
        }
        return QUERIES[name](
            spark, made_up_tables.write(tmp_path, input_tables), **parameters
        )

    return run_query


def make_model_scores(split: str, **probabilities_by_model: list) -> list[tuple]:
    return [
        (customer_id, model, split, probability, None)
        for model, probabilities in probabilities_by_model.items()
        for customer_id, probability in enumerate(probabilities, 1)
    ]


def test_cv_results_and_best_candidate(run):
    probabilities_by_candidate = {
        1: [0.9, 0.9, 0.9, 0.1],
        2: [0.9, 0.9, 0.9, 0.5],
        3: [0.9, None, 0.1, None],
    }
    tables = {
        "search_candidates": [
            (candidate, "s", 2, f"#{candidate}")
            for candidate in probabilities_by_candidate
        ],
        "fold_scores": [
            (candidate, customer_id, customer_id % 2, probability)
            for candidate, probabilities in probabilities_by_candidate.items()
            for customer_id, probability in enumerate(probabilities, 1)
        ],
    }
    support.assert_same_rows(
        run("cv_results", tables).collect(),
        [(1, "s", 2, 5 / 6, 1 / 6), (2, "s", 2, 5 / 6, 1 / 6), (3, "s", 1, None, None)],
    )
    support.assert_same_rows(
        run("best_candidate", tables).collect(), [("s", 1, "#1", 5 / 6, 2)]
    )


def test_csv_schema_inference(run):
    lines = [
        "n,x,t,gap",
        "1,2,3,?",
        " -4 ,9223372036854775808,three",
        "1,2,3,4,too wide",
        '"open',
    ]
    result_df = run(
        "csv_infer_schema",
        {"training_csv": made_up_tables.enumerate_file_lines({"f": lines})},
    )
    assert sorted(row[2:] for row in result_df.collect()) == [
        (1, "n", "bigint", 2, 0),
        (2, "x", "double", 2, 0),
        (3, "t", "string", 2, 0),
        (4, "gap", "double", 0, 2),
    ]


def test_vote_metrics_by_rule_and_model_subset(run):
    scores = make_model_scores(
        "test", a=[1.0, 1.0, 0.0, 0.0], b=[1.0, 0.0, 1.0, 0.0], c=[0.0, 0.0, 0.0, 0.5]
    )
    count_columns = ["tp", "fp", "fn", "tn"]
    rule_metrics_df = run("vote_metrics", {"model_scores": scores}).select(
        "vote_rule", *count_columns, "f1"
    )
    support.assert_same_rows(
        rule_metrics_df.collect(),
        [("majority", 1, 0, 1, 2, 2 / 3), ("any", 2, 1, 0, 1, 0.8)],
    )
    subset_metrics_df = run(
        "vote_subset_metrics", {"model_scores": scores}, models=["a", "b"]
    )
    support.assert_same_rows(
        subset_metrics_df.select("members", *count_columns, "f1_rank").collect(),
        [("a", 2, 0, 0, 2, 1), ("a+b", 2, 1, 0, 1, 2), ("b", 1, 1, 1, 1, 3)],
    )


def test_imputation_values_are_fitted_out_of_fold(run):
    labelled_balances = [(1, 0.0), (1, 6.0), (0, 4.0), (0, None)]
    rows = [
        make_customer(i, label, balance=balance)
        for i, (label, balance) in enumerate(labelled_balances)
    ]
    result_df = run("fold_feature_state", {"training_rows": rows}, n_folds=2)
    support.assert_same_rows(
        result_df.where("column_name = 'balance'").collect(),
        [(0, "balance", 1, 6.0, 6.0, 0.0), (1, "balance", 2, 2.0, 2.0, 2.0)],
    )


def test_tuning_selects_and_applies_highest_threshold_on_tie(run, output):
    rows = [*SAMPLE_CUSTOMERS, make_customer(6, 1), make_customer(7, 0)]
    scores = make_model_scores(
        "train", m=[0.9, 0.2, 0.4, 0.3, 1.0], failed=[None, math.nan]
    )
    scores += [(6, "m", "test", 0.9, None), (7, "m", "test", 0.6, None)]
    scores += [(8, "m", "scoring", 0.9, None), (9, "m", "scoring", 0.8, None)] * 2
    tables = {"training_rows": rows, "model_scores": scores}
    support.assert_same_rows(
        run("tune_decision_threshold", tables, output=output).collect(),
        [("m", 0.9, 2 / 3, 1.0, 2 / 3, 2, 1)],
    )
    assert pd.read_parquet(f"{output}/predictions").sort_values(
        "id"
    ).prediction.tolist() == [1, 0]


def test_idle_settings_considers_only_top_level_numeric_values(run):
    expected_flags = {
        '{"depth": 3, "leaves": 9, "bagging_fraction": 0.5, "cat_smooth": 0}': (
            True,
            True,
            True,
        ),
        '{"depth": 3, "leaves": 8, "bagging_fraction": 5e-1, "bagging_freq": 1}': (
            False,
        )
        * 3,
        '{"depth": "3", "leaves": 9, "Cat_smooth": 1, "x": {"cat_smooth": 1}}': (False,)
        * 3,
        '{"bagging_fraction": 0, "bagging_freq": "2", "cat_smooth": true}': (
            False,
            True,
            False,
        ),
        '[{"cat_smooth": 1}]': (False,) * 3,
        '{"cat_smooth": 1} and more': (False,) * 3,
    }
    scores = {
        0: [0.1, 0.2],
        1: [0.2, 0.1],
        2: [0.1, 0.2, None],
        3: [math.nan],
        5: [0.1, 0.2],
    }
    tables = {
        "search_candidates": [
            (n, "ab"[n == 5], 2, params_json)
            for n, params_json in enumerate(expected_flags)
        ],
        "fold_scores": [
            (n, i, 0, p)
            for n, probabilities in scores.items()
            for i, p in enumerate(probabilities)
        ],
    }
    actual = sorted(run("idle_settings", tables).collect())
    assert [row[2:5] for row in actual] == list(expected_flags.values())
    assert [row.n_scores for row in actual] == [2, 2, 2, 0, 0, 2]
    assert [row.same_as for row in actual] == [None, None, 0, None, None, None]
