import numpy as np
import pytest

from buycast.learning import routing
from buycast.learning.models import Tree, route


@pytest.mark.parametrize("n_splits", [0, 1, 99, 256, 600])
def test_leaf_router_matches_tree_routing_and_caches_split_conditions(
    n_splits, monkeypatch
):
    rng = np.random.default_rng(0)
    calls = []
    original_fn = routing._passing
    monkeypatch.setattr(
        routing, "_passing", lambda *args: calls.append(args[1:]) or original_fn(*args)
    )
    values = rng.integers(8, size=(6, 5003))
    splits = tuple(
        (
            int(rng.integers(new_leaf)),
            int(rng.integers(6)),
            int(rng.integers(7)),
            new_leaf % 5 == 0,
        )
        for new_leaf in range(1, n_splits + 1)
    )
    tree = Tree(splits, rng.random(n_splits + 1))
    router = routing.LeafRouter(values)
    assert (router.predict(tree) == tree.predict(values)).all()

    leaves = rng.permutation(n_splits + 1)[::2].tolist()
    expected = [
        leaves.index(leaf) + 1 if leaf in leaves else 0
        for leaf in route(values, splits)
    ]
    assert router.places(splits, leaves).tolist() == expected
    assert len(calls) == len(set(calls))
