"""Executor-side NumPy and Arrow utilities shared by several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values) + 1, bool)
    is_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    bounds = np.flatnonzero(is_start)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, lengths = find_runs(sorted_values)
    return sorted_values[starts], lengths


def merge_value_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge one or more ``count_values`` results by summing the counts for each value."""
    if len(partials) == 1:
        return partials[0]
    values, counts = (np.concatenate(arrays) for arrays in zip(*partials, strict=True))
    order = np.argsort(values, kind="stable")
    starts, _ = find_runs(values[order])
    return values[order[starts]], np.add.reduceat(counts[order], starts)


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in ascending ``sorted_keys``, or ``len(sorted_keys)`` if absent."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices


def pairs_in_runs(sorted_values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs with equal values, in batches no larger than the input."""
    left, offset = np.arange(len(sorted_values)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(sorted_values)]
        left = left[sorted_values[left] == sorted_values[left + offset]]
        yield left, left + offset


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by a numeric ``key`` so that no key spans multiple output tables."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_key_start)])
            buffer = []
        buffer.append(batch.slice(last_key_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
