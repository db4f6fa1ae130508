"""Gradient-boosted tree training. Each pass grows one tree level for many boosters at once."""

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from buycast.learning.bins import Bins
from buycast.learning.blocks import Block, Blocks, Margins, sampling_multiplier
from buycast.learning.growing import TreeParams, grow_tree, to_tree
from buycast.learning.histograms import HistogramRequest, measure_histograms
from buycast.learning.learners import FitSpec
from buycast.learning.lockstep import Training, train_in_lockstep
from buycast.learning.models import Model, Tree, TreeModel, logistic
from buycast.learning.routing import LeafRouter
from buycast.learning.training_set import TrainingSet
from buycast.session import run_concurrently

# Each booster in a run caches a four-byte margin per row.
MAX_BOOSTERS_PER_RUN = 64
# With fewer boosters than this, the startup overhead of a pass exceeds its compute time.
_BOOSTERS_WORTH_A_RUN = 6
# Tasks re-evaluate uncached trees on every pass. Refreshing the cached margins costs about as
# much as evaluating this many splits, so the cache is refreshed once that count is reached.
_SPLITS_PER_REFRESH = 1500


class _LogLossTarget(NamedTuple):
    """The log-loss objective of one booster, evaluated at its current margins."""

    booster: int
    intercept: float
    subset_bit: int
    class_weights: tuple[float, float]
    row_share: float
    multiplier: int

    def rows(self, block: Block) -> np.ndarray:
        rows = block.in_subset(self.subset_bit)
        if self.row_share < 1:
            rows &= block.draw(self.multiplier) < int(self.row_share * 2**32)
        return rows

    def derivatives(
        self, block: Block, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        label = block.label.take(rows)
        weight = np.take(self.class_weights, label)
        probability = logistic(
            _get_margin(block, self.booster).take(rows) + self.intercept
        )
        return weight * (probability - label), weight * (
            probability * (1 - probability)
        )


def _get_margin(block: Block, booster: int) -> np.ndarray:
    has_margin = booster in block.margins
    return (
        block.margins[booster] if has_margin else np.zeros(len(block.label), np.float32)
    )


def _update_margins(
    new_trees: Mapping[int, Sequence[Tree]],
    block: Block,
    router: LeafRouter | None = None,
) -> Margins:
    """Return the block's updated margins for only the boosters in ``new_trees``.

    Boosters with identical trees so far share one array, which is computed and stored once.
    """
    margins = {}
    margin_cache = {}
    router = router or LeafRouter(block.values)
    for booster, trees in new_trees.items():
        key = id(block.margins.get(booster)), *(
            (t.splits, t.values.tobytes()) for t in trees
        )
        if key not in margin_cache:
            margin = _get_margin(block, booster)
            for splits, values in trees:
                margin = margin + router.predict(
                    Tree(splits, values.astype(np.float32))
                )
            margin_cache[key] = margin
        margins[booster] = margin_cache[key]
    return margins


def _compute_booster_histograms(
    bins: Bins,
    new_trees: Mapping[int, Sequence[Tree]],
    block: Block,
    requests: Sequence[HistogramRequest],
    sums: Sequence[np.ndarray],
) -> None:
    router = LeafRouter(block.values)
    updated_block = block._replace(margins=_update_margins(new_trees, block, router))
    measure_histograms(bins, updated_block, requests, sums, router)


class BoostingRun:
    """A resumable training run for a group of boosters with the same ``max_bins``.

    Use as a context manager. ``trees`` holds each booster's trees, which split on bin codes.
    """

    def __init__(self, training: TrainingSet, fits: Sequence[FitSpec]):
        self._training = training
        self._fits = fits
        self._bins = training.bins(fits[0].learner.max_bins)
        self._codes = self._blocks = training.codes(fits[0].learner.max_bins)
        self.trees = [[] for _ in fits]
        self._decoded = [[] for _ in fits]
        # A running hash of each booster's trees. Equal hashes imply equal margins.
        self._histories = [b""] * len(fits)
        self._n_cached = [0] * len(fits)
        self._splits_applied = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(self._blocks)

    def train(self, up_to: float = math.inf) -> list[TreeModel]:
        """Resume each booster until its last round or round ``up_to``, and return the models."""
        boosters = range(len(self._fits))
        train_in_lockstep(
            [self._boost(booster, up_to) for booster in boosters], self._answer
        )
        return [
            TreeModel("boosted", self._intercept(fit), tuple(trees))
            for fit, trees in zip(self._fits, self._decoded, strict=True)
        ]

    def _intercept(self, fit: FitSpec) -> float:
        negatives, positives = self._training.class_sizes[fit.subset]
        return math.log(positives / negatives) if fit.learner.from_log_odds else 0.0

    def _boost(self, booster: int, up_to: float) -> Training[None]:
        fit = self._fits[booster]
        trees = self.trees[booster]
        learner = fit.learner
        n_features = self._bins.n_features
        tree_params = TreeParams(
            max_depth=learner.max_depth,
            max_leaves=learner.max_leaves,
            min_leaf_rows=learner.min_leaf_rows,
            min_leaf_weight=learner.min_leaf_weight,
            min_gain=learner.min_gain,
            l1=learner.l1,
            l2=learner.l2,
        )
        while len(trees) < min(learner.rounds, up_to):
            target = _LogLossTarget(
                booster,
                self._intercept(fit),
                self._training.bits[fit.subset],
                self._training.class_weights(fit),
                learner.row_share,
                sampling_multiplier(learner.seed, len(trees) // learner.redraw_every),
            )
            shuffled = np.random.default_rng([learner.seed, len(trees), 1]).permutation(
                n_features
            )
            features = shuffled[: max(1, round(learner.column_share * n_features))]
            features = features.astype(np.min_scalar_type(n_features))
            root = yield from grow_tree(target, tree_params, self._bins, features)
            trees.append(to_tree(root, tree_params, learner.rate))
            self._decoded[booster].append(self._bins.decode(trees[-1]))
            payload = repr(trees[-1].splits).encode() + trees[-1].values.tobytes()
            self._histories[booster] = hashlib.sha256(
                self._histories[booster] + payload
            ).digest()

    def _answer(self, requests: list[HistogramRequest]) -> list[np.ndarray]:
        """Compute histograms, deduplicating requests from boosters that have not yet diverged."""
        keys = [
            (
                self._histories[target.booster],
                target[1:],
                splits,
                tuple(leaves),
                features.tobytes(),
            )
            for target, splits, leaves, features, _ in requests
        ]
        unique_requests = dict(zip(keys, requests, strict=True))
        sums = dict(
            zip(
                unique_requests,
                self._sum_up(list(unique_requests.values())),
                strict=True,
            )
        )
        return [sums[key] for key in keys]

    def _sum_up(self, requests: list[HistogramRequest]) -> list[np.ndarray]:
        new_trees = {
            booster: trees[self._n_cached[booster] :]
            for booster, trees in enumerate(self.trees)
            if len(trees) < self._fits[booster].learner.rounds
        }
        self._splits_applied += sum(
            len(t.values) for trees in new_trees.values() for t in trees
        )
        previous_blocks = self._blocks
        if self._splits_applied >= _SPLITS_PER_REFRESH:
            self._blocks = previous_blocks.updated(partial(_update_margins, new_trees))
            self._n_cached = [len(trees) for trees in self.trees]
            self._splits_applied = 0
            new_trees = dict.fromkeys(new_trees, ())
        pending_trees = {
            target.booster: new_trees[target.booster] for target, *_ in requests
        }
        try:
            return self._blocks.total(
                partial(_compute_booster_histograms, self._bins, pending_trees),
                requests,
            )
        finally:
            if previous_blocks is not self._blocks:
                self._release(previous_blocks)

    def _release(self, blocks: Blocks) -> None:
        if blocks is not self._codes:
            blocks.release()


def fit_boosters(training: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
    """Train a boosted model for each of ``fits``.

    A booster with fewer rounds is a prefix of a longer one, and a leaf limit that ``max_depth``
    makes unreachable has no effect, so fits that differ only in those ways are trained once. If a
    pass would leave cores idle, boosters are spread across concurrent runs, with the same result.
    """

    def dedup_key(fit: FitSpec) -> FitSpec:
        max_leaves = min(fit.learner.max_leaves or math.inf, 2**fit.learner.max_depth)
        return FitSpec(
            replace(fit.learner, rounds=1, max_leaves=max_leaves), fit.subset
        )

    def train_group(group: Sequence[FitSpec]) -> dict[FitSpec, TreeModel]:
        with BoostingRun(training, group) as run:
            return dict(zip(map(dedup_key, group), run.train(), strict=True))

    longest_fits = {
        dedup_key(fit): fit for fit in sorted(fits, key=lambda fit: fit.learner.rounds)
    }
    models = {}
    for batch in batched(longest_fits.values(), MAX_BOOSTERS_PER_RUN):
        n_runs = max(
            min(training.passes_at_once, len(batch) // _BOOSTERS_WORTH_A_RUN), 1
        )
        runs = [partial(train_group, batch[offset::n_runs]) for offset in range(n_runs)]
        for group_models in run_concurrently(training.spark, runs):
            models |= group_models
    return [models[dedup_key(fit)].first(fit.learner.rounds) for fit in fits]
