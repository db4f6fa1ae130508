from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from buycast.learning.bins import Bins
from buycast.learning.blocks import Block, Blocks
from buycast.learning.fitting import fit_models
from buycast.learning.histograms import HistogramRequest, measure_histograms
from buycast.learning.layout import FeatureLayout
from buycast.learning.learners import Boosting, FitSpec
from buycast.learning.models import route, to_document
from buycast.learning.training_set import TrainingSet


@pytest.mark.parametrize("weight", [1, 2**14], ids=["light rows", "heavy rows"])
def test_low_cardinality_columns_are_bundled_with_exact_sums(weight):
    rng = np.random.default_rng(0)
    bin_counts = [70, 9, 1, *[2] * 8, 6, 301]
    bins = Bins(
        [np.arange(n_bins - 1) for n_bins in bin_counts[:-2]],
        FeatureLayout(3, 11, (5, 300)),
    )
    assert len(bins.bundles) == 4

    codes = np.array(
        [rng.integers(n_bins, size=4000) for n_bins in bin_counts], np.uint16
    )
    derivatives = rng.integers((-(2**22), 0), 2**22, (4000, 2)) * weight / 2**22
    target = SimpleNamespace(
        rows=lambda _: codes[0] > 5, derivatives=lambda _, idx: derivatives[idx].T
    )
    splits = ((0, 0, 30, False), (1, 11, 2, True))
    leaves = [2, 0]
    features = np.array([[0, 1, 3, 12, 20], [4, 10, 13, 14, 315]])
    leaf_masks = [(route(codes, splits) == leaf) & (codes[0] > 5) for leaf in leaves]
    sum_masks = [leaf_masks[0] | leaf_masks[1]]
    for slot, candidate in np.argwhere(bins.candidates(features)):
        sum_masks.append(
            leaf_masks[slot] & (route(codes, [(0, *bins.test(candidate))]) == 1)
        )

    sums = np.zeros(3 * len(sum_masks))
    request = HistogramRequest(target, splits, leaves, features, len(sums))
    measure_histograms(bins, Block(codes, None, None, None, {}), [request], [sums])
    assert sums.reshape(-1, 3).tolist() == [
        [*derivatives[mask].sum(0), mask.sum()] for mask in sum_masks
    ]


def test_booster_histogram_requests_are_deduplicated_until_trees_diverge(
    training, state, monkeypatch
):
    request_counts, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda *args: request_counts.append(len(args[2])) or original_total(*args),
    )
    baseline = Boosting(rounds=2, max_depth=1)
    learners = [
        baseline,
        replace(baseline, min_leaf_weight=0.002),
        replace(baseline, rate=0.5),
    ]
    with TrainingSet(state.apply(training), state) as training_set:
        batch_models = fit_models(training_set, dict(enumerate(map(FitSpec, learners))))
        assert request_counts == [1, 2]
        for i, learner in enumerate(learners):
            assert to_document(batch_models[i]) == to_document(
                fit_models(training_set, {0: FitSpec(learner)})[0]
            )
