"""Route a block of rows through many trees, caching split results across trees."""

import operator
from collections.abc import Sequence
from functools import lru_cache, partial, reduce

import numpy as np

from buycast.learning.models import Split, Tree, route

# Maximum number of bitsets (one bit per row) cached for splits. The same limit applies to leaves.
_MAX_SETS = 512


class LeafRouter:
    """Assigns rows to the same leaves as ``route``, using two bitset operations per split."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._everyone = np.packbits(np.ones(values.shape[1], bool))
        self._passing = lru_cache(_MAX_SETS)(partial(_passing, values))

    def places(self, splits: Sequence[Split], leaves: Sequence[int]) -> np.ndarray:
        """Return the 1-based index in ``leaves`` of each row's leaf, or 0 if it is not listed."""
        n_rows = self._values.shape[1]
        index_dtype = np.min_scalar_type(len(leaves))
        if len(splits) >= _MAX_SETS:
            leaf_to_index = np.zeros(len(splits) + 1, index_dtype)
            leaf_to_index[leaves] = np.arange(1, len(leaves) + 1)
            return leaf_to_index.take(route(self._values, splits))

        leaf_masks = [self._everyone]
        for leaf, column, threshold, is_level in splits:
            leaf_masks.append(
                leaf_masks[leaf] & self._passing(column, threshold, is_level)
            )
            leaf_masks[leaf] = leaf_masks[leaf] ^ leaf_masks[-1]
        indices = np.zeros(n_rows, index_dtype)
        for bit in reversed(range(len(leaves).bit_length())):
            masks_for_bit = (
                leaf_masks[leaf] for k, leaf in enumerate(leaves, 1) if k >> bit & 1
            )
            indices += indices
            indices += np.unpackbits(reduce(operator.or_, masks_for_bit), count=n_rows)
        return indices

    def predict(self, tree: Tree) -> np.ndarray:
        """Return the leaf value for each row."""
        return tree.values.take(self.places(tree.splits, range(1, len(tree.values))))


def _passing(
    values: np.ndarray, column: int, threshold: float, is_level: bool
) -> np.ndarray:
    return np.packbits(
        (np.equal if is_level else np.greater)(values[column], threshold)
    )
