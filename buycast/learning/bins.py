"""Feature binning, which limits tree splits to a few dozen candidate thresholds per column."""

import math
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from buycast.learning.layout import FeatureLayout
from buycast.learning.models import Tree

# Low-cardinality columns are bundled as long as their combined bin code fits in one byte.
_MAX_BUNDLE_CODES = 256
_MAX_BUNDLED_WIDTH = 48


class FeatureBundle(NamedTuple):
    """Columns aggregated in a single pass, grouped by their combined bin code."""

    columns: tuple[int, ...]
    widths: tuple[int, ...]
    are_levels: tuple[bool, ...]
    bins: np.ndarray

    @property
    def n_codes(self) -> int:
        """The number of possible combined codes."""
        return math.prod(self.widths)

    def codes(self, codes: np.ndarray) -> np.ndarray:
        """Compute each row's combined code, given the bin codes of all columns."""
        combined = codes[self.columns[0]]
        for column, width in zip(self.columns[1:], self.widths[1:], strict=True):
            combined = combined * width + codes[column]
        return combined

    def moved(self, histograms: np.ndarray) -> np.ndarray:
        """Sum each histogram over the combined codes that match each split in ``bins``."""
        if len(self.columns) > 1:
            return histograms @ _build_split_masks(self.widths, self.are_levels)
        return (
            histograms
            if self.are_levels[0]
            else histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
        )


@cache
def _build_split_masks(
    widths: tuple[int, ...], are_levels: tuple[bool, ...]
) -> np.ndarray:
    """Build an indicator matrix of which combined codes (rows) match each bin's split (columns)."""
    codes = np.unravel_index(np.arange(math.prod(widths)), widths)
    masks = [
        (np.equal if is_categorical else np.greater_equal).outer(
            column_codes, np.arange(width)
        )
        for column_codes, width, is_categorical in zip(
            codes, widths, are_levels, strict=True
        )
    ]
    return np.hstack(masks).astype(complex)


def _bundle_columns(widths: Sequence[int]) -> list[list[int]]:
    """Group splittable columns into bundles using first-fit decreasing on their bin counts."""
    singletons, bundles = [], []
    for column in sorted(range(len(widths)), key=lambda column: -widths[column]):
        if widths[column] > _MAX_BUNDLED_WIDTH:
            singletons.append([column])
        elif widths[column] > 1:
            for bundle in bundles:
                if (
                    math.prod(widths[member] for member in (*bundle, column))
                    <= _MAX_BUNDLE_CODES
                ):
                    bundle.append(column)
                    break
            else:
                bundles.append([column])
    return singletons + bundles or [[0]]


class Bins:
    """The bins of all columns, indexed consecutively.

    A numeric value's bin code is the number of edges below it; a categorical value's is its level
    index plus 1. Every bin except a column's first is a candidate split. A categorical split
    matches the rows of that level, and a numeric split the rows in that bin or any higher one.
    """

    def __init__(self, edges: Sequence[np.ndarray], layout: FeatureLayout):
        self.edges = edges
        self.n_features = layout.n_features
        widths = np.array([*map(len, edges), *layout.level_counts]) + 1
        self.starts = np.cumsum(widths) - widths
        self.n_bins = int(widths.sum())
        self.column = np.repeat(np.arange(len(widths)), widths)

        code = np.arange(self.n_bins) - self.starts[self.column]
        is_categorical = self.column >= layout.n_dense
        one_hot_index = layout.n_dense + np.cumsum(is_categorical & (code > 0)) - 1
        # Each column's first bin gets an out-of-range feature index, so it is never sampled.
        self.feature = np.where(
            code == 0,
            self.n_features,
            np.where(is_categorical, one_hot_index, self.column),
        )
        self.bundles = [
            FeatureBundle(
                tuple(columns),
                tuple(widths[columns].tolist()),
                tuple(column >= layout.n_dense for column in columns),
                np.concatenate(
                    [np.flatnonzero(self.column == column) for column in columns]
                ),
            )
            for columns in _bundle_columns(widths.tolist())
        ]
        columns = np.arange(len(widths))
        self._members = np.column_stack(
            [np.isin(columns, b.columns) for b in self.bundles]
        )
        self._code_type = np.min_scalar_type(widths.max() - 1)

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Convert an array of preprocessed feature values to bin codes."""
        codes = np.empty(values.shape, self._code_type)
        for column, edges in enumerate(self.edges):
            codes[column] = np.searchsorted(edges, values[column])
        codes[len(self.edges) :] = values[len(self.edges) :] + 1
        return codes

    def candidates(self, features: np.ndarray) -> np.ndarray:
        """Return a mask of candidate split bins for each row of feature indices."""
        feature_mask = np.zeros((len(features), self.n_features + 1), bool)
        feature_mask[np.arange(len(features))[:, None], features] = True
        return feature_mask[:, self.feature]

    def bundles_of(self, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the bundles with any candidate bin, for each row of ``candidates``."""
        return np.logical_or.reduceat(candidates, self.starts, axis=1) @ self._members

    def test(self, bin_index: int) -> tuple[int, int, bool]:
        """Return a bin's split condition as (column, bin code threshold, is_categorical)."""
        column = int(self.column[bin_index])
        code = bin_index - int(self.starts[column])
        is_categorical = column >= len(self.edges)
        return column, code if is_categorical else code - 1, is_categorical

    def decode(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin codes to preprocessed feature values."""
        splits = tuple(
            (
                leaf,
                column,
                code - 1 if categorical else float(self.edges[column][code]),
                categorical,
            )
            for leaf, column, code, categorical in tree.splits
        )
        return Tree(splits, tree.values)
