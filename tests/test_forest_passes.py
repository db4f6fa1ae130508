from types import SimpleNamespace

import numpy as np
import pytest

from buycast.learning import histograms, models
from buycast.learning.bins import Bins
from buycast.learning.blocks import Block
from buycast.learning.layout import FeatureLayout


def test_trees_with_same_resample_share_full_block_scan_with_exact_sums(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 2**18
    bin_counts = [60] * 4 + [1]
    derivative_calls = []
    histogram_calls = []
    bins = Bins(
        [np.arange(n_bins - 1) for n_bins in bin_counts], FeatureLayout(5, 5, ())
    )
    original_histogram = histograms._histogram
    monkeypatch.setattr(
        histograms,
        "_histogram",
        lambda *args: histogram_calls.append(1) or original_histogram(*args),
    )
    codes = np.array(
        [rng.integers(n_bins, size=n_rows) for n_bins in bin_counts], np.uint8
    )
    derivatives = rng.integers((-(2**25), 0), (2**22, 2**25), (n_rows, 2)) / 2**22
    target = SimpleNamespace(
        rows=lambda _: codes[3] > 0,
        derivatives=lambda _, idx: derivative_calls.append(1) or derivatives[idx].T,
    )
    splits = ((0, 0, 30, False), (1, 1, 20, False), (0, 2, 40, False))
    leaf_ids = models.route(codes, splits)
    requests = []
    expected = []
    request_specs = [
        ([0, 1, 2, 3], [[0, 1], [2, 4], [3, 4], [1, 4]]),
        ([3, 1], [[4], [0]]),
    ]
    for leaves, features in request_specs:
        leaf_masks = [(leaf_ids == leaf) & (codes[3] > 0) for leaf in leaves]
        features = np.array(features)
        sum_masks = [np.any(leaf_masks, axis=0)]
        for slot, candidate in np.argwhere(bins.candidates(features)):
            sum_masks.append(
                leaf_masks[slot]
                & (models.route(codes, [(0, *bins.test(candidate))]) == 1)
            )
        expected.append([[*(mask @ derivatives), mask.sum()] for mask in sum_masks])
        size = 3 * len(sum_masks)
        requests.append(
            histograms.HistogramRequest(target, splits, leaves, features, size)
        )

    sums = [np.zeros(request.size) for request in requests]
    histograms.measure_histograms(
        bins, Block(codes, None, None, None, {}), requests, sums
    )
    assert [request_sums.reshape(-1, 3).tolist() for request_sums in sums] == expected
    assert len(derivative_calls) == 1 and len(histogram_calls) == 2


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_levelwise_traversal_of_large_trees_matches_route(n_rows, monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.choice([-1, 0, 1, 2, 3, np.nan, np.inf, -np.inf], (6, n_rows))
    splits = tuple(
        (leaf, int(rng.integers(6)), int(rng.integers(3)), leaf % 4 == 1)
        for depth in range(8)
        for leaf in range(2**depth)
    )
    expected = models.route(values, splits)
    monkeypatch.delattr(models, "route")
    assert (
        models.Tree(splits, np.arange(256)).predict(values).tolist()
        == expected.tolist()
    )
