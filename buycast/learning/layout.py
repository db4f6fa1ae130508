"""How prepared features are laid out in the NumPy arrays that tasks work on."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from buycast.functions.sql_text import quoted
from buycast.operators.encoding import index_column_name
from buycast.operators.preparation import FeatureState

# Up to this many levels are cheaper to multiply out as indicators than to sum by level number.
_LOW_CARDINALITY_LIMIT = 12


class FeatureLayout(NamedTuple):
    """An array has one row per *column*: the dense features, then one level number per category.

    A *feature* is a dense column or one level of a category. The first ``n_numbers`` dense
    columns are measurements; the others are counts and flags. No level is written as -1.
    """

    n_numbers: int
    n_dense: int
    level_counts: tuple[int, ...]

    @classmethod
    def of(cls, state: FeatureState) -> Self:
        """The layout of frames prepared by ``state``."""
        level_counts = tuple(len(known) for known in state.levels.values())
        return cls(len(state.spec.numbers), len(state.spec.dense_names), level_counts)

    @property
    def n_features(self) -> int:
        """The number of features, counting every level."""
        return self.n_dense + sum(self.level_counts)

    def level_features(self) -> dict[int, range]:
        """The features that belong to each category column."""
        spans, start = {}, self.n_dense
        for column, count in enumerate(self.level_counts, start=self.n_dense):
            spans[column] = range(start, start + count)
            start += count
        return spans

    def locate(self, feature: int) -> tuple[int, int | None]:
        """The column of a feature, and its level if it is an indicator."""
        for column, span in self.level_features().items():
            if feature in span:
                return column, feature - span.start
        return feature, None

    def sparse_features(self) -> dict[int, range]:
        """The ``level_features`` of the categories that are never spread into indicators."""
        return {
            c: span
            for c, span in self.level_features().items()
            if len(span) > _LOW_CARDINALITY_LIMIT
        }

    def expand(self, values: np.ndarray) -> np.ndarray:
        """The array with one row per feature that is not sparse."""
        indicators = [
            values[column] == np.arange(len(span))[:, None]
            for column, span in self.level_features().items()
            if len(span) <= _LOW_CARDINALITY_LIMIT
        ]
        return np.vstack([values[: self.n_dense], *indicators])


def value_columns(state: FeatureState) -> list[str]:
    """The SQL expressions over a prepared frame that make up its array."""
    return [
        *map(quoted, state.spec.dense_names),
        *(f"coalesce({quoted(index_column_name(name))}, -1)" for name in state.levels),
    ]


def arrow_to_matrix(arrays: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """The Arrow data of ``value_columns`` as one array."""
    return np.stack(
        [array.to_numpy(zero_copy_only=False) for array in arrays], dtype=np.float64
    )
