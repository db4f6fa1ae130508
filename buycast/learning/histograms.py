"""Executor-side histograms for tree learners: sums over each candidate split's right child."""

import math
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import groupby
from typing import NamedTuple, Protocol

import numpy as np

from buycast.learning.bins import Bins, FeatureBundle
from buycast.learning.blocks import Block
from buycast.learning.models import Split
from buycast.learning.routing import LeafRouter

# Derivatives are quantised to multiples of 1 / _GRID. For up to two billion rows, their sums are
# then exact in any order, so the choice between near-tied splits does not depend on partitioning.
_GRID = 2.0**22
# Every integer below this is exactly representable as a double.
_MAX_EXACT = 2.0**53
# Bundles with up to this many codes can share a sweep over the rows.
_NARROW = 256
# Filtering to the rows of unfinished leaves is worthwhile when less than this fraction remains.
_FEW_LEAVES = 0.4

# A bundle, the leaves that requested it, and their sums with shape (n_leaves, n_codes).
type BundleSums = tuple[FeatureBundle, np.ndarray, np.ndarray]


class Target(Protocol):
    """The training rows and loss derivatives that a tree is fitted to."""

    def rows(self, block: Block) -> np.ndarray:
        """Return a mask of the rows used to train the tree."""

    def derivatives(
        self, block: Block, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of the loss at the given row indices."""


class HistogramRequest(NamedTuple):
    """A request for histograms of ``leaves`` in a partial tree, each on its row of ``features``.

    The result has three columns: gradient sum, Hessian sum and row count. The first row holds
    the totals over all requested leaves, followed by one row per leaf and candidate split.
    """

    target: Target
    splits: tuple[Split, ...]
    leaves: list[int]
    features: np.ndarray
    size: int


class _GradientBatch(NamedTuple):
    """A batch of rows from a block, with their bundle codes and packed derivatives.

    ``amounts`` packs the derivatives, in integer grid steps, into complex numbers. The real part
    is ``gradient * (base - 1) + 1`` and the imaginary part is ``hessian * base + 1``. The row
    count of a sum can be recovered from the two remainders, provided that it is less than
    ``base * (base - 1)``.
    """

    rows: np.ndarray
    codes: np.ndarray
    amounts: np.ndarray
    base: int

    def unpacked(self, sums: np.ndarray) -> np.ndarray:
        """Unpack sums of ``amounts`` into gradient, Hessian and row count columns."""
        grad = sums.real.astype(np.int64)
        hess = sums.imag.astype(np.int64)
        base = self.base
        remainder = hess % base
        n_rows = remainder + (grad - remainder) % (base - 1) * base
        scaled_sums = np.column_stack([grad - n_rows, hess - n_rows, n_rows])
        return scaled_sums / (_GRID * (base - 1), _GRID * base, 1)


def measure_histograms(
    bins: Bins,
    block: Block,
    requests: Sequence[HistogramRequest],
    sums: Sequence[np.ndarray],
    router: LeafRouter | None = None,
) -> None:
    """Add the block's histograms to ``sums`` in place. Runs on executors.

    Consecutive requests with the same target share its rows and derivatives.
    """
    router = router or LeafRouter(block.values)
    codes = np.column_stack([bundle.codes(block.values) for bundle in bins.bundles])
    for target, group in groupby(
        zip(requests, sums, strict=True), lambda pair: pair[0].target
    ):
        group = list(group)
        group_slots = [
            router.places(request.splits, request.leaves) for request, _ in group
        ]
        rows = np.flatnonzero(
            (reduce(np.bitwise_or, group_slots) > 0) & target.rows(block)
        )
        for batch in _build_gradient_batches(
            codes, rows, *target.derivatives(block, rows)
        ):
            for (request, request_sums), slots in zip(group, group_slots, strict=True):
                candidates = bins.candidates(request.features)
                request_sums += _histogram(bins, candidates, slots, batch).ravel()


def _build_gradient_batches(
    codes: np.ndarray, rows: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> Iterator[_GradientBatch]:
    """Quantise and pack derivatives, recursively halving batches until their sums stay exact."""
    base = math.isqrt(len(rows)) + 2
    max_abs = max(grad.max(initial=0), -grad.min(initial=0), hess.max(initial=0))
    if (max_abs * _GRID + 2) * base * len(rows) >= _MAX_EXACT and len(rows) > 1:
        for half in zip(
            *(np.array_split(array, 2) for array in (rows, grad, hess)), strict=True
        ):
            yield from _build_gradient_batches(codes, *half)
        return
    packed = np.empty(len(rows), complex)
    quantised = np.empty(len(rows))
    components = (grad, np.rint, base - 1, packed.real), (
        hess,
        np.ceil,
        base,
        packed.imag,
    )
    for derivative, round_fn, factor, component in components:
        round_fn(np.multiply(derivative, _GRID, out=quantised), out=quantised)
        quantised *= factor
        np.add(quantised, 1, out=component)
    yield _GradientBatch(rows, codes.take(rows, axis=0, mode="wrap"), packed, base)


def _histogram(
    bins: Bins, candidates: np.ndarray, places: np.ndarray, part: _GradientBatch
) -> np.ndarray:
    """Compute one batch's partial histogram for a request."""
    slots = places.take(part.rows, mode="wrap").astype(np.intp)
    bundle_mask = bins.bundles_of(candidates)
    # Rows in a leaf with no candidate splits must still count towards the total.
    bundle_mask[~bundle_mask.any(axis=1), -1] = True
    sum_bundles = (
        _sum_common_bundles
        if (bundle_mask == bundle_mask[0]).all()
        else _sum_per_leaf_bundles
    )

    by_bin = np.zeros(candidates.shape, complex)
    by_leaf = np.zeros(len(bundle_mask), complex)
    for bundle, leaves, by_code in sum_bundles(bins, bundle_mask, slots, part):
        by_bin[leaves[:, None], bundle.bins] = bundle.moved(by_code)
        by_leaf[leaves] = by_code.sum(axis=1)
    return part.unpacked(np.append(by_leaf.sum(), by_bin[candidates]))


def _sum_common_bundles(
    bins: Bins, wanted: np.ndarray, slots: np.ndarray, part: _GradientBatch
) -> Iterator[BundleSums]:
    """Aggregate with one sweep per bundle when all leaves request the same bundles.

    Slot 0 collects the rows outside the requested leaves.
    """
    leaves = np.arange(len(wanted))
    offsets = cache(slots.__mul__)
    flat_idx = np.empty_like(slots)
    for bundle_id in np.flatnonzero(wanted[0]):
        bundle = bins.bundles[bundle_id]
        by_code = np.zeros((len(leaves) + 1, max(bundle.n_codes, _NARROW)), complex)
        np.add(offsets(by_code.shape[1]), part.codes[:, bundle_id], out=flat_idx)
        np.add.at(by_code.ravel(), flat_idx, part.amounts)
        yield bundle, leaves, by_code[1:, : bundle.n_codes]


def _sum_per_leaf_bundles(
    bins: Bins, wanted: np.ndarray, slots: np.ndarray, part: _GradientBatch
) -> Iterator[BundleSums]:
    """Aggregate with shared sweeps when leaves request different bundles."""
    schedule = _schedule_sweeps(
        wanted, np.array([bundle.n_codes > _NARROW for bundle in bins.bundles])
    )
    by_sweep = list(_run_sweeps(bins, schedule, slots, part))
    for bundle, sweeps in zip(bins.bundles, schedule.T, strict=True):
        if sweep_leaves := {
            i: np.flatnonzero(sweeps == i) for i in set(sweeps.tolist()) - {-1}
        }:
            by_code = [
                by_sweep[i][leaves, : bundle.n_codes]
                for i, leaves in sweep_leaves.items()
            ]
            yield bundle, np.concatenate(list(sweep_leaves.values())), np.concatenate(
                by_code
            )


def _schedule_sweeps(wanted: np.ndarray, is_wide: np.ndarray) -> np.ndarray:
    """Return the sweep index for each (leaf, bundle) pair, or -1 if it was not requested.

    A sweep can aggregate a different narrow bundle for each leaf, so few sweeps are needed when
    each leaf requests few bundles. Wide bundles are scheduled first, each in a dedicated sweep.
    """
    dedicated = is_wide & wanted.any(axis=0)
    order = np.argsort(-wanted.sum(axis=0), kind="stable")
    shared = (wanted & ~is_wide)[:, order].cumsum(axis=1)[
        :, order.argsort()
    ] + dedicated.sum()
    return np.where(is_wide, dedicated.cumsum(), shared) * wanted - 1


def _run_sweeps(
    bins: Bins, turns: np.ndarray, slots: np.ndarray, part: _GradientBatch
) -> Iterator[np.ndarray]:
    """Yield each sweep's sums by (leaf, code) for the bundles scheduled in ``turns``."""
    codes, packed = part.codes, part.amounts
    last_sweeps = np.append(-1, turns.max(axis=1))
    n_retained = len(turns)
    flat_idx = offsets = row_offsets = width = None
    for sweep in range(last_sweeps.max() + 1):
        if (
            n_active := np.count_nonzero(last_sweeps >= sweep)
        ) < _FEW_LEAVES * n_retained:
            active_rows = np.flatnonzero(
                (last_sweeps >= sweep).take(slots, mode="wrap")
            )
            slots, codes, packed = (
                arr.take(active_rows, axis=0) for arr in (slots, codes, packed)
            )
            n_retained = n_active
            flat_idx = None
            row_offsets = None
            width = None
        bundle_ids = np.flatnonzero((turns == sweep).any(axis=0))
        if len(bundle_ids) == 1:
            sweep_codes = codes[:, bundle_ids[0]]
        else:
            if row_offsets is None:
                row_offsets = np.arange(0, codes.size, codes.shape[1])
            flat_idx = np.append(0, (turns == sweep).argmax(axis=1)).take(
                slots, mode="wrap", out=flat_idx
            )
            flat_idx += row_offsets
            sweep_codes = codes.take(flat_idx, mode="wrap")
        if (
            required_width := max(bins.bundles[bundle_ids[0]].n_codes, _NARROW)
        ) != width:
            offsets = slots * required_width
            width = required_width
        by_code = np.zeros((len(last_sweeps), width), complex)
        flat_idx = np.add(offsets, sweep_codes, out=flat_idx)
        np.add.at(by_code.ravel(), flat_idx, packed)
        yield by_code[1:]
