"""Fitted models: small immutable objects that score an array of prepared rows.

``score`` returns a margin for linear and kernel models, which predict class 1 above 0, and a
probability for tree models, which predict class 1 above 0.5. Every row goes through the same
sequence of operations, so identical rows get identical scores regardless of position in a batch.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np

from buycast.learning.kernels import Landmarks
from buycast.learning.layout import FeatureLayout

# (leaf to split, column to test, threshold or level, whether the split is categorical)
type Split = tuple[int, int, float, bool]

_SWEPT_SPLITS = 127
# Moving every row down one tree level costs about as much as applying this many splits.
_SPLITS_PER_LEVEL = 7


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def route(values: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    """Return the leaf index of each row.

    Rows start in leaf 0. Split k (1-based) moves the rows of its leaf that exceed the threshold,
    or match the level, into the new leaf k. Early splits have large leaves, so scanning all rows
    is faster than indexing a subset. Later splits only touch the rows in their own leaf, so the
    cost per row grows with tree depth rather than with the number of leaves.
    """
    leaves = np.zeros(values.shape[1], np.min_scalar_type(len(splits)))
    index_type, rows_by_leaf = leaves.dtype.type, {}
    for new_leaf, (leaf, column, threshold, is_categorical) in enumerate(
        splits, start=1
    ):
        compare = np.equal if is_categorical else np.greater
        if new_leaf <= _SWEPT_SPLITS:
            goes_right = compare(values[column], threshold) & (leaves == leaf)
            leaves += goes_right.view(np.uint8) * index_type(new_leaf - leaf)
        else:
            rows = (
                rows_by_leaf[leaf]
                if leaf in rows_by_leaf
                else np.flatnonzero(leaves == leaf)
            )
            goes_right = compare(values[column].take(rows), threshold)
            rows_by_leaf[leaf], rows_by_leaf[new_leaf] = (
                rows[~goes_right],
                rows[goes_right],
            )
            leaves[rows_by_leaf[new_leaf]] = new_leaf
    return leaves


class _NodeArrays(NamedTuple):
    """A tree stored as parallel arrays indexed by node.

    A row goes to the right child, ``onward + 1``, if its value is in (``low``, ``high``], and to
    the left child, ``onward``, otherwise. A leaf has an empty interval and points to itself.
    """

    depth: int
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    onward: np.ndarray
    leaf: np.ndarray

    def route(self, values: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, in one step per tree level regardless of split count."""
        rows = np.arange(values.shape[1])
        offsets = self.column * values.shape[1]
        flat_values = values.ravel()
        nodes = np.zeros_like(rows)
        for _ in range(self.depth):
            row_values = flat_values.take(offsets.take(nodes) + rows)
            goes_right = (row_values > self.low.take(nodes)) & (
                row_values <= self.high.take(nodes)
            )
            nodes = self.onward.take(nodes) + goes_right
        return self.leaf.take(nodes)


@lru_cache(1024)
def _build_node_arrays(splits: tuple[Split, ...]) -> _NodeArrays:
    left_children = np.arange(2 * len(splits) + 1)
    columns, leaves = np.zeros((2, len(left_children)), np.intp)
    low, high = np.full((2, len(left_children)), np.inf)
    node_by_leaf, depths = [0], [0]
    for new_leaf, (leaf, column, threshold, is_categorical) in enumerate(
        splits, start=1
    ):
        node = node_by_leaf[leaf]
        left_child = 2 * new_leaf - 1
        columns[node], low[node], left_children[node] = column, threshold, left_child
        if is_categorical:
            low[node], high[node] = math.nextafter(threshold, -math.inf), threshold
        leaves[left_child], leaves[left_child + 1], node_by_leaf[leaf] = (
            leaf,
            new_leaf,
            left_child,
        )
        node_by_leaf.append(left_child + 1)
        depths += [depths[node] + 1] * 2
    return _NodeArrays(max(depths), columns, low, high, left_children, leaves)


class Tree(NamedTuple):
    """A decision tree: splits in the format that ``route`` expects, and one value per leaf."""

    splits: tuple[Split, ...]
    values: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        n_splits = len(self.splits)
        if n_splits > _SPLITS_PER_LEVEL * n_splits.bit_length():
            nodes = _build_node_arrays(self.splits)
            if n_splits > _SPLITS_PER_LEVEL * nodes.depth:
                return self.values.take(nodes.route(values))
        return self.values.take(route(values, self.splits))


class TreeModel(NamedTuple):
    """A 'forest' averages its trees; a 'boosted' model adds them to its intercept as log odds."""

    kind: str
    intercept: float
    trees: tuple[Tree, ...]

    def first(self, n_trees: int) -> Self:
        """Return a copy of the model truncated to its first ``n_trees`` trees."""
        return self._replace(trees=self.trees[:n_trees])

    def total(self, values: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the sum of the tree predictions for each row."""
        return sum(
            (tree.predict(values) for tree in self.trees), np.zeros(values.shape[1])
        )

    def score(self, values: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        if self.kind == "forest":
            return self.total(values, layout) / max(len(self.trees), 1)
        return logistic(self.intercept + self.total(values, layout))


class LinearModel(NamedTuple):
    """A 'logistic' or 'svm' model with one weight per feature."""

    kind: str
    intercept: float
    weights: np.ndarray
    converged: bool = True

    def total(self, values: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the weighted sum of the features for each row."""
        total = sum(
            self.weights[column] * values[column] for column in range(layout.n_dense)
        )
        for column, span in layout.level_features().items():
            total += np.append(self.weights[span], 0.0)[values[column].astype(int)]
        return total

    def score(self, values: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the margin for each row."""
        return self.total(values, layout) + self.intercept


class KernelModel(NamedTuple):
    """A support vector classifier with one weight per landmark."""

    kind: str
    intercept: float
    weights: np.ndarray
    landmarks: Landmarks
    converged: bool = True

    def score(self, values: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the margin for each row."""
        margin = np.full(values.shape[1], self.intercept)
        similarities = self.landmarks.similarity(values, layout, repeatable=True)
        for weight, similarity in zip(self.weights, similarities, strict=True):
            margin += weight * similarity
        return margin


type Model = LinearModel | KernelModel | TreeModel


def to_document(value):
    """Serialise a model, or any of its components, to JSON-compatible values."""
    if hasattr(value, "_asdict"):
        return {name: to_document(item) for name, item in value._asdict().items()}
    if isinstance(value, tuple):
        return [to_document(item) for item in value]
    return value.tolist() if isinstance(value, np.ndarray | np.generic) else value


def from_document(document: dict) -> Model:
    """Deserialise a model from the output of ``to_document``."""
    if "trees" in document:
        trees = (
            Tree(tuple(map(tuple, tree["splits"])), np.array(tree["values"]))
            for tree in document["trees"]
        )
        return TreeModel(**document | {"trees": tuple(trees)})
    fields = document | {"weights": np.array(document["weights"])}
    if "landmarks" not in document:
        return LinearModel(**fields)
    kernel, *arrays = (document["landmarks"][name] for name in Landmarks._fields)
    return KernelModel(
        **fields | {"landmarks": Landmarks(kernel, *map(np.array, arrays))}
    )
