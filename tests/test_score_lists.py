import math

import numpy as np
from pyspark.sql.functions import posexplode

from buycast.operators import score_lists
from buycast.operators.roc import exact_auc


def test_score_array_auc_matches_exploded_auc_regardless_of_boundary_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(score_lists, "_GUIDES_PER_RANGE", 20)
    rng = np.random.default_rng(0)
    edge_cases = [0.0, -0.0, math.inf, -math.inf, math.nan, 1.0, 1.0]
    rows = [
        (
            group,
            int(group != "one class" and rng.random() < 0.3),
            [rng.normal(), edge_cases[i % 7]],
        )
        for i in range(150)
        for group in ("a", None, "one class")
    ]
    arrays_df = spark.createDataFrame(
        rows, "name string, purchase int, model_score array<double>"
    )
    explode_expr = posexplode("model_score").alias("position", "model_score")
    exploded_df = arrays_df.select("name", "purchase", explode_expr)
    expected = set(exact_auc(exploded_df, ["name", "position"]).collect())
    assert len(expected) == 6
    for boundary_sample_df in (arrays_df, arrays_df.limit(0)):
        assert (
            set(exact_auc(arrays_df, ["name"], boundary_sample_df).collect())
            == expected
        )
