"""Tests that require large tables or high cardinality. All customers are generated from SQL expressions."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from buycast import presets
from buycast.learning.fitting import train
from buycast.learning.learners import Forest, Logistic, SupportVector
from buycast.operators.order_statistics import thresholds
from buycast.plans import features
from buycast.schema import CUSTOMER_SCHEMA, NUMERIC_COLUMNS
from tests import made_up_tables

N_ROWS = 100_000
N_AREAS = 160_000
TREE_LEARNERS = {
    "forest": Forest(trees=3, max_depth=3, max_features=None),
    "depthwise": replace(
        presets.DEPTHWISE, rounds=3, rate=1.0, max_depth=3, column_share=1.0
    ),
    "leafwise": replace(
        presets.LEAFWISE, rounds=2, rate=0.1, max_depth=3, column_share=1.0
    ),
}


def customers(spark, n_rows: int, **column_exprs: str):
    default_exprs = {
        **dict.fromkeys(NUMERIC_COLUMNS, "1"),
        "area": "'a'",
        "gender": "'F'",
        "purchase": "id % 2",
    }
    columns = {
        name: F.expr(expr) for name, expr in (default_exprs | column_exprs).items()
    }
    df = spark.range(n_rows).withColumns(columns)
    return df.select(
        *(col(field.name).cast(field.dataType) for field in CUSTOMER_SCHEMA)
    )


def test_trees_split_on_rare_value_and_distribution_tail(spark):
    has_no_card = "id % 2000 = 7"
    is_oldest = f"id >= {N_ROWS * 0.995}"
    customers_df = customers(
        spark,
        N_ROWS,
        card=f"NOT {has_no_card}",
        age="id",
        purchase=f"{has_no_card} OR {is_oldest}",
    )
    positives = (
        train(customers_df, TREE_LEARNERS)
        .score(customers_df, ["id", "purchase"])
        .where("prediction = 1")
        .toPandas()
    )
    for name in TREE_LEARNERS:
        model_positives = positives[positives.model == name]
        assert (model_positives.id % 2000 == 7).sum() == 50
        assert (
            model_positives.id >= N_ROWS * 0.995
        ).sum() >= 375 and model_positives.purchase.mean() >= 0.75


def test_thresholds_separate_low_cardinality_values_and_cover_both_tails(spark):
    low_cardinality_expr = "if(id = 5, 1e9 + 1e-6, 1e9 + id % 2)"
    values = F.expr(
        f"array({low_cardinality_expr}, 1e9 + id, 7D, if(id = 0, double('inf'), 0))"
    )
    actual = thresholds(
        spark.range(N_ROWS).select(posexplode(values).alias("group", "value")), 64
    )
    assert actual[0] == pytest.approx([1e9 + 5e-7, 1e9 + 0.5], abs=1e-6, rel=0)
    assert actual[2] == [] and actual[3] == [0]
    ranks = np.ceil(np.array(actual[1]) - 1e9)
    assert (ranks[0], ranks[-1]) == (1, N_ROWS - 1) and len(ranks) <= 63 + 2 * 16
    assert np.diff(ranks).max() <= 1.25 * N_ROWS / 64


def test_linear_models_converge_with_high_cardinality_area(spark):
    log_odds = "(id % 50 - 25) / 10 + (id % 4999 % 3 - 1)"
    customers_df = customers(
        spark,
        160_000,
        area="string(if(id % 3 = 0, 0, id % 4999))",
        age="20 + id % 50",
        purchase=f"pmod(hash(id), 1000) < 1000 / (1 + exp(-({log_odds})))",
    )
    learners = {"l2": Logistic(), "l1": Logistic(penalty="l1"), "svm": SupportVector()}
    model_set = train(customers_df, learners)
    assert all(model.converged for model in model_set.models.values())

    scored_df = model_set.only(["l2", "l1"]).score(
        customers_df, ["area_index", "purchase"]
    )
    residual_sum = F.sum(col("probability") - col("purchase"))
    gradients = (
        scored_df.groupBy("area_index").pivot("model", ["l2", "l1"]).agg(residual_sum)
    )
    gradients = gradients.toPandas().sort_values("area_index")
    l2_weights, l1_weights = (
        model_set.models[name].weights[18:-1] for name in ("l2", "l1")
    )
    np.testing.assert_allclose(gradients.l2, -l2_weights, atol=1e-3)
    np.testing.assert_allclose(
        gradients.l1[l1_weights != 0], -np.sign(l1_weights[l1_weights != 0]), atol=1e-3
    )
    assert gradients.l1.abs().max() < 1.001 and 0 < (l1_weights == 0).sum() < len(
        l1_weights
    )


@pytest.fixture(scope="module")
def many_areas_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("areas")
    area_expr = f"if(id < {N_AREAS}, format_string('%06d', id), 'hot')"
    for name in ("training_rows", "scoring_rows"):
        customers(spark, N_AREAS * 3 // 2, area=area_expr).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    weights = [
        ("m", "area_hot", 2.0),
        ("m", "area_000007", -3.0),
        ("m", "area_unseen", 9.0),
    ]
    tables = {
        "stored_models": [("m", "svm", 0.5)],
        "model_weights": weights,
        "model_trees": [],
    }
    return made_up_tables.write(data_dir, tables)
