"""Test learners on minimal, degenerate training sets."""

from dataclasses import replace

import numpy as np
import pytest

from buycast import presets
from buycast.learning.fitting import train
from buycast.learning.learners import KERNELS, Forest, Logistic, SupportVector
from buycast.operators.frames import create_small_df
from buycast.schema import ATTRIBUTES, CUSTOMER_SCHEMA

LEARNERS = {
    "l1": Logistic(penalty="l1"),
    "l2": Logistic(penalty="l2"),
    **{kernel: SupportVector(kernel=kernel) for kernel in KERNELS},
    "forest": Forest(trees=20),
    "depthwise": replace(presets.DEPTHWISE, rounds=2),
    "leafwise": replace(presets.LEAFWISE, rounds=2),
}
NULL_ATTRIBUTES = [None] * len(ATTRIBUTES)


@pytest.mark.parametrize(
    "rows",
    [
        [
            (customer_id, *NULL_ATTRIBUTES, int(customer_id == 0))
            for customer_id in range(4)
        ],
        [
            (0, 300.0, "a", *NULL_ATTRIBUTES[2:], 0),
            (1, 900.0, "b", *NULL_ATTRIBUTES[2:], 1),
        ],
    ],
    ids=["no attributes", "two separable rows"],
)
def test_all_learners_produce_finite_scores(spark, training, output, rows, caplog):
    customers_df = create_small_df(spark, rows, CUSTOMER_SCHEMA.toDDL())
    models = train(customers_df, LEARNERS).save(spark, output)
    scored = models.score(training, ["id"]).toPandas()
    assert len(scored) == training.count() * len(LEARNERS)
    assert (
        np.isfinite(scored.model_score).all() and scored.prediction.isin([0, 1]).all()
    )
    assert "did not converge" not in caplog.text
