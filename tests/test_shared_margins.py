import pickle

import numpy as np

from buycast.learning import boosting
from buycast.learning.blocks import Block
from buycast.learning.models import Tree


def test_boosters_share_margin_arrays_until_trees_diverge():
    codes = np.arange(10_000)[None] % 2
    block = Block(codes, codes[0], None, None, {})
    tree_a, tree_b = (
        Tree(((0, 0, 0, False),), np.array([0.0, leaf_value])) for leaf_value in (1, 10)
    )
    for trees in (
        [tree_a, tree_a, tree_a, tree_b],
        [tree_a, tree_a, tree_b, tree_a],
        [tree_a] * 4,
    ):
        margins = boosting._update_margins(
            {booster_id: [tree] for booster_id, tree in enumerate(trees)}, block
        )
        block = block._replace(margins=pickle.loads(pickled := pickle.dumps(margins)))
    assert (
        np.array(list(block.margins.values())) == codes * [[3], [3], [12], [12]]
    ).all()
    assert len(pickled) < 3.1 * block.margins[0].nbytes
