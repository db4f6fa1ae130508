"""Histogram-based growth of a single tree, with one pass over the data per level.

A node with gradient sum G and Hessian sum H has the score ``shrink(G)^2 / (H + l2)``. Split gain
is the sum of the child scores minus the parent score (Chen and Guestrin, 2016).

With a leaf limit, the result is identical to best-first growth (Ke et al., 2017) but does not
need a pass per leaf. Each pass builds histograms for all leaves that best-first growth reaches
given the gains known so far. Gains found later at deeper levels can only remove leaves from that
set, never add to it.
"""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np

from buycast.learning.bins import Bins
from buycast.learning.histograms import HistogramRequest, Target
from buycast.learning.lockstep import Training
from buycast.learning.models import Split, Tree

# Gains below this fraction of the parent's score are treated as rounding error.
_GAIN_EPSILON = 1e-12
# Indices of the gradient sum, Hessian sum and row count in a node's sums or a histogram row.
_G, _H, _ROWS = range(3)


class TreeParams(NamedTuple):
    """Growth limits and regularisation parameters for a single tree."""

    max_depth: int
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0

    def shrunk(self, sums: np.ndarray) -> np.ndarray:
        """Return the gradient sums, soft-thresholded by ``l1``."""
        grad = sums[:, _G]
        return grad - np.clip(grad, -self.l1, self.l1) if self.l1 else grad

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``sums``."""
        return -self.shrunk(sums) / np.maximum(sums[:, _H] + self.l2, _GAIN_EPSILON)

    def score(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf score (twice the loss reduction) for each row of ``sums``."""
        return self.shrunk(sums) ** 2 / np.maximum(sums[:, _H] + self.l2, _GAIN_EPSILON)

    def allows_leaf(self, sums: np.ndarray) -> np.ndarray:
        """Return a mask of the sums that meet the minimum row count and weight for a leaf."""
        enough_rows = sums[:, _ROWS] >= max(self.min_leaf_rows, 1)
        return enough_rows & (sums[:, _H] >= self.min_leaf_weight)

    def allows_split(self, node: "Node") -> bool:
        """Return whether the node has enough rows and weight to be considered for a split."""
        _, weight, n_rows = node.sums
        enough_rows = n_rows >= max(self.min_split_rows, 2 * self.min_leaf_rows)
        return enough_rows and weight >= 2 * self.min_leaf_weight


@dataclass(slots=True, eq=False)
class Node:
    """A tree node with its sums (G, H, row count) and, once found, its best split."""

    depth: int
    sums: list[float]
    gain: float = 0.0
    test: tuple[int, int, bool] | None = None
    children: Sequence["Node"] = ()
    histogram: np.ndarray | None = None


def grow_tree(
    target: Target,
    params: TreeParams,
    bins: Bins,
    features: np.ndarray | Callable[[int], np.ndarray],
) -> Training[Node]:
    """Find the splits of one tree and return its root.

    ``features`` is either a fixed feature set for the whole tree or a function that samples
    features for a given number of nodes. A fixed set allows histogram subtraction: only the
    smaller child's histogram is computed, and its sibling's is derived from the parent's.
    """
    sample_per_node = callable(features)

    def request_histograms(splits: tuple[Split, ...], leaves: list[int]):
        leaf_features = (
            features(len(leaves))
            if sample_per_node
            else np.tile(features, (len(leaves), 1))
        )
        candidates = bins.candidates(leaf_features)
        size = 3 * (1 + np.count_nonzero(candidates))
        sums = (
            yield HistogramRequest(target, splits, leaves, leaf_features, size)
        ).reshape(-1, 3)
        return sums[0], sums[1:], candidates

    total, right_sums, candidates = yield from request_histograms((), [0])
    root = Node(0, total.tolist(), histogram=None if sample_per_node else right_sums)
    if params.allows_split(root):
        _choose_splits([root], right_sums, candidates, params, bins)

    for depth in range(params.max_depth - 1):
        splits, internal_nodes, leaves = _apply_splits_best_first(root, params)
        leaf_ids = {node: leaf for leaf, node in enumerate(leaves)}
        parents = [
            node
            for node in internal_nodes
            if node.depth == depth and any(map(params.allows_split, node.children))
        ]
        if not parents:
            break
        if sample_per_node:
            nodes = [
                child
                for p in parents
                for child in p.children
                if params.allows_split(child)
            ]
            _, right_sums, candidates = yield from request_histograms(
                splits, [leaf_ids[node] for node in nodes]
            )
        else:
            by_size = (
                sorted(p.children, key=lambda child: child.sums[_ROWS]) for p in parents
            )
            smaller, larger = zip(*by_size, strict=True)
            _, right_sums, candidates = yield from request_histograms(
                splits, [leaf_ids[node] for node in smaller]
            )
            sibling_sums = (
                np.concatenate([parent.histogram for parent in parents]) - right_sums
            )
            nodes, right_sums = [*smaller, *larger], np.concatenate(
                [right_sums, sibling_sums]
            )
            candidates = np.concatenate([candidates, candidates])
            for node, histogram in zip(
                nodes, right_sums.reshape(len(nodes), -1, 3), strict=True
            ):
                node.histogram = histogram
        _choose_splits(nodes, right_sums, candidates, params, bins)
    return root


def to_tree(root: Node, params: TreeParams, learning_rate: float = 1.0) -> Tree:
    """Convert ``root`` to a ``Tree`` limited by ``params``, scaling values by ``learning_rate``."""
    splits, _, leaves = _apply_splits_best_first(root, params)
    return Tree(
        splits, learning_rate * params.value(np.array([leaf.sums for leaf in leaves]))
    )


def _choose_splits(
    nodes: list[Node],
    right_sums: np.ndarray,
    candidates: np.ndarray,
    params: TreeParams,
    bins: Bins,
) -> None:
    """Assign each node its best valid split, if the gain is sufficient. Ties go to the first."""
    n_candidates = candidates.sum(axis=1)
    totals = np.array([node.sums for node in nodes])
    left_sums = totals.repeat(n_candidates, axis=0) - right_sums
    parent_score = params.score(totals).repeat(n_candidates)
    gain = params.score(right_sums) + params.score(left_sums) - parent_score
    is_valid = params.allows_leaf(right_sums) & params.allows_leaf(left_sums)
    is_valid &= gain > params.min_gain + _GAIN_EPSILON * parent_score

    flat_idx = np.flatnonzero(candidates)
    gain_by_bin = np.zeros(candidates.shape)
    gain_by_bin.put(flat_idx, gain * is_valid)
    split_node_ids = np.flatnonzero(gain_by_bin.max(axis=1))
    best_bins = gain_by_bin.argmax(axis=1)[split_node_ids]
    best = flat_idx.searchsorted(split_node_ids * bins.n_bins + best_bins)
    best_splits = (
        split_node_ids,
        best_bins,
        gain[best],
        left_sums[best],
        right_sums[best],
    )
    for node_id, best_bin, best_gain, *child_sums in zip(
        *(array.tolist() for array in best_splits), strict=True
    ):
        node = nodes[node_id]
        node.gain, node.test = best_gain, bins.test(best_bin)
        node.children = [Node(node.depth + 1, sums) for sums in child_sums]


def _apply_splits_best_first(
    root: Node, params: TreeParams
) -> tuple[tuple[Split, ...], list[Node], list[Node]]:
    """Apply known splits, highest gain first, and return the splits, internal nodes and leaves."""
    splits, parents, leaves = [], [], [root]
    tiebreaker = count()
    heap = [(-root.gain, next(tiebreaker), 0)] if root.children else []
    while heap and len(leaves) != params.max_leaves:
        leaf = heapq.heappop(heap)[2]
        parent = leaves[leaf]
        splits.append((leaf, *parent.test))
        parents.append(parent)
        leaves[leaf] = parent.children[0]
        leaves.append(parent.children[1])
        for child_id in (leaf, len(splits)):
            if leaves[child_id].children and leaves[child_id].depth < params.max_depth:
                heapq.heappush(
                    heap, (-leaves[child_id].gain, next(tiebreaker), child_id)
                )
    return tuple(splits), parents, leaves
