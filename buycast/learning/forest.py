"""Random forest training. Each pass over the data grows all trees of all forests by one level."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np

from buycast.learning.blocks import Block, sampling_multiplier
from buycast.learning.growing import Node, TreeParams, grow_tree, to_tree
from buycast.learning.histograms import measure_histograms
from buycast.learning.learners import FitSpec, Forest
from buycast.learning.lockstep import Training, train_in_lockstep
from buycast.learning.models import Model, TreeModel
from buycast.learning.training_set import TrainingSet

# In a bootstrap sample of a large table, each row's count follows a Poisson(1) distribution.
# This lookup table maps 16 random bits to that count.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_MIN_IN_BAG_DRAW = int(np.argmax(_BOOTSTRAP_COUNTS > 0)) << 16


class _BootstrapTarget(NamedTuple):
    """Squared error on the 0/1 labels of a bootstrap sample.

    Split gain corresponds to the decrease in Gini impurity, and a leaf's value is its weighted
    fraction of positive labels.
    """

    subset_bit: int
    class_weights: tuple[float, float]
    multiplier: int

    def rows(self, block: Block) -> np.ndarray:
        in_bag = block.draw(self.multiplier) >= _MIN_IN_BAG_DRAW
        return in_bag & block.in_subset(self.subset_bit)

    def derivatives(
        self, block: Block, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        label = block.label.take(rows)
        sample_counts = _BOOTSTRAP_COUNTS.take(
            block.draw(self.multiplier).take(rows) >> 16
        )
        weight = np.take(self.class_weights, label) * sample_counts
        return -weight * label, weight


def fit_forests(training: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
    """Train one forest per fit. All ``fits`` must have the same ``max_bins``.

    Forests that differ only in tree count or depth share their trees, truncated as needed.
    """
    max_bins = fits[0].learner.max_bins
    bins = training.bins(max_bins)

    def get_tree_keys(fit: FitSpec) -> list[tuple[FitSpec, int]]:
        n_features = _features_per_split(fit.learner, bins.n_features)
        base_learner = replace(
            fit.learner, trees=1, max_depth=1, max_features=n_features
        )
        return [
            (FitSpec(base_learner, fit.subset), i) for i in range(fit.learner.trees)
        ]

    depths = {}
    for fit in fits:
        for tree_key in get_tree_keys(fit):
            depths[tree_key] = max(depths.get(tree_key, 0), fit.learner.max_depth)
    # Keep trees with the same bootstrap sample adjacent so that tasks draw each sample only once.
    depths = dict(
        sorted(
            depths.items(), key=lambda item: _build_bootstrap_target(training, *item[0])
        )
    )
    root_nodes = train_in_lockstep(
        [_grow_tree(training, *tree_key, depth) for tree_key, depth in depths.items()],
        partial(training.codes(max_bins).total, partial(measure_histograms, bins)),
    )
    roots_by_key = dict(zip(depths, root_nodes, strict=True))

    def build_forest(fit: FitSpec) -> Model:
        params = _build_tree_params(fit.learner, fit.learner.max_depth)
        trees = (
            bins.decode(to_tree(roots_by_key[key], params))
            for key in get_tree_keys(fit)
        )
        return TreeModel("forest", 0.0, tuple(trees))

    return [build_forest(fit) for fit in fits]


def _features_per_split(learner: Forest, n_features: int) -> int:
    requested = learner.max_features or n_features
    return (
        max(1, int(requested * n_features))
        if requested < 1
        else min(int(requested), n_features)
    )


def _build_tree_params(learner: Forest, max_depth: int) -> TreeParams:
    return TreeParams(
        max_depth,
        min_leaf_rows=learner.min_leaf_rows,
        min_split_rows=learner.min_split_rows,
    )


def _grow_tree(
    training: TrainingSet, fit: FitSpec, tree_id: int, max_depth: int
) -> Training[Node]:
    learner = fit.learner
    bins = training.bins(fit.learner.max_bins)
    rng = np.random.default_rng([learner.seed, tree_id, 1])

    def sample_features(n_nodes: int) -> np.ndarray:
        shuffled = rng.random((n_nodes, bins.n_features)).argsort(axis=1)
        return shuffled[:, : learner.max_features].astype(
            np.min_scalar_type(bins.n_features)
        )

    return grow_tree(
        _build_bootstrap_target(training, fit, tree_id),
        _build_tree_params(learner, max_depth),
        bins,
        sample_features,
    )


def _build_bootstrap_target(
    training: TrainingSet, fit: FitSpec, tree_id: int
) -> _BootstrapTarget:
    multiplier = sampling_multiplier(fit.learner.seed, tree_id)
    return _BootstrapTarget(
        training.bits[fit.subset], training.class_weights(fit), multiplier
    )
