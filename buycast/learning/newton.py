"""Newton's method for regularised logistic and hinge loss.

Each iteration needs one pass over the data to aggregate the loss, gradient and Hessian; a fit
takes 5 to 20 iterations regardless of feature scaling. Categorical features are aggregated by
level index, so a pass is linear in the row count and a step is linear in the level count.

Both losses have the form ``softness * log(1 + exp((offset - y * margin) / softness))``, where
``softness`` is the smoothing parameter. Log loss has offset 0 and softness 1. Hinge loss has
offset 1, and is approximated by reducing the smoothing until the duality gap shows that the
exact hinge objective is close to its minimum.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np

from buycast.learning.blocks import Block
from buycast.learning.kernels import Comparison, KernelFeatures
from buycast.learning.layout import FeatureLayout
from buycast.learning.lockstep import Training
from buycast.learning.quadratic import Quadratic

MAX_PASSES = 300
# Convergence tolerances for the predicted decrease and the duality gap, relative to the objective.
_LOG_LOSS_TOLERANCE = 1e-9
_HINGE_TOLERANCE = 3e-4
_HINGE_GAP = 4e-3
# With little smoothing, rows far from the hinge point have no curvature, so steps would overshoot.
# Adding this value divided by their distance damps the steps without changing the minimum.
_DISTANT_CURVATURE = 0.25


class Loss(NamedTuple):
    """A loss function over a feature basis, summed across the rows of one subset."""

    basis: FeatureLayout | KernelFeatures
    subset_bit: int
    class_weights: tuple[float, float]
    is_hinge: bool

    @property
    def core(self) -> np.ndarray:
        """Indices of the weights that are not aggregated by level index, intercept last."""
        is_core = np.ones(self.basis.n_features + 1, bool)
        for span in self.basis.sparse_features().values():
            is_core[span.start : span.stop] = False
        return np.flatnonzero(is_core)


class Objective(NamedTuple):
    """The objective ``c * loss + penalty``. The last weight is the unpenalised intercept."""

    loss: Loss
    c: float
    penalty: str

    def penalty_at(self, weights: np.ndarray) -> float:
        """Evaluate the L1 or L2 penalty at ``weights``."""
        coefs = weights[:-1]
        return np.abs(coefs).sum() if self.penalty == "l1" else coefs @ coefs / 2

    def value_at(self, point: "Point") -> float:
        """Evaluate the objective at ``point``."""
        return self.c * point.loss + self.penalty_at(point.weights)

    def promise(self, point: "Point", target: np.ndarray) -> float:
        """Return the predicted decrease in the objective at ``target``, linearising the loss."""
        penalty_decrease = self.penalty_at(point.weights) - self.penalty_at(target)
        return penalty_decrease - self.c * point.gradient @ (target - point.weights)


class Point(NamedTuple):
    """A loss and its derivatives at given weights, reusable by any objective with that loss.

    ``hessian`` has one row per weight but only one column per core weight. An indicator equals
    its square, so the intercept column also holds each level's diagonal entry.
    """

    weights: np.ndarray
    softness: float
    loss: float
    gap: float
    gradient: np.ndarray
    hessian: np.ndarray


class Solution(NamedTuple):
    """The fitted weights and the last evaluated point, which can warm-start similar fits."""

    weights: np.ndarray
    converged: bool
    point: Point


class _LossRequest(NamedTuple):
    loss: Loss
    weights: np.ndarray
    softness: float

    @property
    def size(self) -> int:
        return 2 + len(self.weights) * (1 + len(self.loss.core))

    @property
    def key(self) -> tuple:
        """Deduplication key. For example, fits differing only in ``c`` share a first request."""
        basis, *rest = self.loss
        return *map(id, basis), *rest, self.weights.tobytes(), self.softness


class _DesignMatrix(NamedTuple):
    """Core features for one subset of a block, with row indices sorted by each category."""

    label: np.ndarray
    core: np.ndarray
    matrix: np.ndarray
    by_level: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _build_linear_design(
    label: np.ndarray, values: np.ndarray, loss: Loss
) -> _DesignMatrix:
    by_level = []
    for column, span in loss.basis.sparse_features().items():
        levels = values[column].astype(np.int32)
        order = levels.argsort()[np.count_nonzero(levels < 0) :]
        features = span.start + levels[order]
        by_level.append(
            (order, features, np.flatnonzero(np.diff(features, prepend=-1)))
        )
    matrix = np.vstack([loss.basis.expand(values), np.ones(len(label))])
    return _DesignMatrix(label, loss.core, matrix, by_level)


def _build_designs(
    label: np.ndarray, values: np.ndarray, losses: Sequence[Loss]
) -> Iterator[_DesignMatrix]:
    """Yield a design matrix per loss for the same rows, reusing work across consecutive losses."""
    basis = cached_landmarks = None
    for loss in losses:
        if basis is None or any(
            new is not old for new, old in zip(loss.basis, basis, strict=True)
        ):
            basis = loss.basis
            if isinstance(basis, KernelFeatures):
                if basis.landmarks.values is not cached_landmarks:
                    cached_landmarks = basis.landmarks.values
                    comparison = Comparison(basis.landmarks, values, basis.layout)
                design = _DesignMatrix(
                    label, loss.core, np.empty((basis.n_features + 1, len(label))), []
                )
                basis.write(comparison, design.matrix[:-1])
                design.matrix[-1] = 1
            else:
                design = _build_linear_design(label, values, loss)
        yield design


def measure_losses(
    block: Block, requests: Sequence[_LossRequest], sums: Sequence[np.ndarray]
) -> None:
    """Accumulate each request's loss and derivatives over ``block`` into ``sums``.

    Runs on executors. Requests on the same rows share landmark comparisons and design matrices.
    """

    def sort_key(index: int) -> tuple:
        basis, subset_bit, *_ = requests[index].loss
        if isinstance(basis, KernelFeatures):
            return subset_bit, id(basis.landmarks.values), id(basis.landmarks)
        return (subset_bit,)

    for bit, group in groupby(
        sorted(range(len(requests)), key=sort_key), lambda i: sort_key(i)[0]
    ):
        group, rows = list(group), np.flatnonzero(block.in_subset(bit))
        losses = [requests[index].loss for index in group]
        designs = _build_designs(
            block.label[rows], block.values.take(rows, axis=1), losses
        )
        for index, design in zip(group, designs, strict=True):
            _accumulate_loss(design, requests[index], sums[index])


def _accumulate_loss(
    design: _DesignMatrix, request: _LossRequest, sums: np.ndarray
) -> None:
    loss, weights, softness = request
    margin = weights[design.core] @ design.matrix
    for order, features, _ in design.by_level:
        margin[order] += weights.take(features)
    row_weight = np.take(loss.class_weights, design.label)
    sign = 2.0 * design.label - 1
    violation = float(loss.is_hinge) - sign * margin
    exp_term = np.exp(-np.minimum(np.abs(violation) / softness, 100))
    dual = np.where(violation > 0, 1, exp_term) / (1 + exp_term)
    hinge = np.maximum(violation, 0)
    sums[0] += row_weight @ (hinge + softness * np.log1p(exp_term))
    sums[1] += row_weight @ (hinge - dual * violation)

    gradient = -sign * dual * row_weight
    curvature = exp_term / (softness * (1 + exp_term) ** 2)
    if loss.is_hinge:
        curvature += _DISTANT_CURVATURE / np.sqrt(softness**2 + violation**2)
    sqrt_weight = np.sqrt(row_weight * curvature)
    scaled = design.matrix * sqrt_weight
    derivatives = sums[2:].reshape(len(weights), -1)
    derivatives[design.core] += np.column_stack(
        [design.matrix @ gradient, scaled @ scaled.T]
    )
    for order, features, starts in design.by_level:
        terms = np.vstack([gradient, scaled * sqrt_weight]).take(order, axis=1)
        derivatives[features[starts]] += np.add.reduceat(terms, starts, axis=1).T


def minimise(objective: Objective, start: Point | None = None) -> Training[Solution]:
    """Minimise ``objective`` from zero, or warm-start from a point evaluated for the same loss."""
    loss = objective.loss
    origin = np.zeros(loss.basis.n_features + 1)
    point = start or (
        yield from _evaluate_loss(loss, origin, 0.5 if loss.is_hinge else 1.0)
    )
    step_size = 1.0
    for _ in range(MAX_PASSES):
        value = objective.value_at(point)
        duality_gap = objective.c * point.gap
        # Update the core plus the high-cardinality category with the largest predicted decrease.
        spans = list(loss.basis.sparse_features().values()) or [range(0)]
        candidates = [_minimise_quadratic(objective, point, span) for span in spans]
        target = max(candidates, key=partial(objective.promise, point))
        step = target - point.weights
        predicted_decrease = objective.promise(point, target)
        if not loss.is_hinge:
            if predicted_decrease <= _LOG_LOSS_TOLERANCE * value:
                return Solution(target, True, point)
        elif duality_gap <= _HINGE_GAP * value:
            if predicted_decrease <= _HINGE_TOLERANCE * value:
                return Solution(point.weights, True, point)
        elif predicted_decrease <= duality_gap / 2 and step_size == 1:
            point = yield from _evaluate_loss(loss, target, point.softness / 2)
            continue
        trial = yield from _evaluate_loss(
            loss, point.weights + step_size * step, point.softness
        )
        if value - objective.value_at(trial) >= 0.01 * step_size * predicted_decrease:
            point, step_size = trial, min(1.0, 4 * step_size)
        else:
            step_size /= 3
    return Solution(point.weights, False, point)


def _evaluate_loss(loss: Loss, weights: np.ndarray, softness: float) -> Training[Point]:
    if isinstance(loss.basis, KernelFeatures) and loss.basis.can_whiten_sums:
        return (yield from _evaluate_then_whiten(loss, weights, softness))
    return (yield from _sum_over_rows(loss, weights, softness))


def _evaluate_then_whiten(
    loss: Loss, weights: np.ndarray, softness: float
) -> Training[Point]:
    """Aggregate over raw kernel values, then whiten once. Valid because whitening is linear."""
    whitening = np.pad(loss.basis.whitening, (0, 1))
    whitening[-1, -1] = 1
    raw_loss = loss._replace(basis=loss.basis._replace(whitening=None))
    point = yield from _sum_over_rows(raw_loss, weights @ whitening, softness)
    gradient = whitening @ point.gradient
    hessian = whitening @ point.hessian @ whitening.T
    return point._replace(weights=weights, gradient=gradient, hessian=hessian)


def _sum_over_rows(loss: Loss, weights: np.ndarray, softness: float) -> Training[Point]:
    sums = yield _LossRequest(loss, weights, softness)
    if not np.isfinite(sums).all():
        raise ValueError(
            "the features hold infinite values, or values too large to square"
        )
    derivatives = sums[2:].reshape(len(weights), -1)
    return Point(
        weights, softness, sums[0], sums[1], derivatives[:, 0], derivatives[:, 1:]
    )


def _minimise_quadratic(objective: Objective, point: Point, span: range) -> np.ndarray:
    """Minimise the penalised quadratic approximation over only the core and ``span`` weights."""
    core = objective.loss.core
    levels = slice(span.start, span.stop)
    c = objective.c

    def damping(diagonal: np.ndarray) -> np.ndarray:
        # Indicators are collinear with the intercept, so the Hessian is singular without damping.
        return 1e-10 * diagonal + 1e-12

    core_hessian = c * point.hessian[core]
    cross_hessian = c * point.hessian[levels]
    core_hessian += np.diag(damping(core_hessian.diagonal()))
    diagonal = cross_hessian[:, -1] + damping(cross_hessian[:, -1])
    weights = point.weights.copy()
    quadratic = Quadratic(
        core_hessian,
        cross_hessian,
        diagonal,
        core_hessian @ weights[core]
        + weights[levels] @ cross_hessian
        - c * point.gradient[core],
        cross_hessian @ weights[core]
        + diagonal * weights[levels]
        - c * point.gradient[levels],
    )
    if objective.penalty == "l2":
        weights[core], weights[levels] = quadratic.ridge_minimum()
    else:
        weights[core], weights[levels] = quadratic.sparse_minimum(weights[core])
    return weights
