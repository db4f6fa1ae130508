"""Logistic regression and support vector machine training."""

import logging
from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import col

from buycast.learning.kernels import KernelFeatures, Landmarks
from buycast.learning.layout import value_columns
from buycast.learning.learners import FitSpec, SupportVector
from buycast.learning.lockstep import train_in_lockstep
from buycast.learning.models import KernelModel, LinearModel, Model
from buycast.learning.newton import (
    Loss,
    Objective,
    Point,
    Solution,
    measure_losses,
    minimise,
)
from buycast.learning.training_set import TrainingSet
from buycast.operators.scaling import fit_moments
from buycast.operators.weights import ClassWeight, compute_class_weights
from buycast.session import run_concurrently

logger = logging.getLogger(__name__)


def fit_linear(training: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
    """Train all ``fits`` in shared passes over the data.

    Logistic fits that differ only in regularisation have nearly the same optimum. One is solved
    first and used to warm-start the others, which then need few additional passes.
    """
    fits_by_loss = defaultdict(list)
    for fit in dict.fromkeys(fits):
        fits_by_loss[_loss_key(fit)].append(fit)
    losses = _build_losses(training, list(fits_by_loss))

    def evaluate_requests(requests: list) -> list[np.ndarray]:
        unique_requests = {request.key: request for request in requests}
        sums = training.values().total(measure_losses, list(unique_requests.values()))
        sums_by_key = dict(zip(unique_requests, sums, strict=True))
        return [sums_by_key[request.key] for request in requests]

    def solve(start_points: dict[FitSpec, Point | None]) -> dict[FitSpec, Solution]:
        solvers = [
            minimise(
                Objective(losses[_loss_key(fit)], fit.learner.c, fit.learner.penalty),
                start,
            )
            for fit, start in start_points.items()
        ]
        return dict(
            zip(
                start_points, train_in_lockstep(solvers, evaluate_requests), strict=True
            )
        )

    cold_starts = [
        group if losses[key].is_hinge else group[:1]
        for key, group in fits_by_loss.items()
    ]
    solutions = solve({fit: None for group in cold_starts for fit in group})
    solutions |= solve(
        {
            fit: solutions[group[0]].point
            for group in fits_by_loss.values()
            for fit in group
            if fit not in solutions
        }
    )
    for fit, solution in solutions.items():
        if not solution.converged:
            logger.warning("%s did not converge", fit)
    return [_build_model(losses[_loss_key(fit)], solutions[fit]) for fit in fits]


class _LossKey(NamedTuple):
    """Identifies a fit's loss. Log loss has no kernel, and a linear kernel has no landmarks."""

    subset: Hashable
    class_weight: ClassWeight
    kernel: str | None = None
    landmark_draw: tuple | None = None


def _loss_key(fit: FitSpec) -> _LossKey:
    learner, subset = fit
    if not isinstance(learner, SupportVector):
        return _LossKey(subset, learner.class_weight)
    sample_spec = (
        None
        if learner.kernel == "linear"
        else (subset, learner.landmarks, learner.seed)
    )
    return _LossKey(subset, learner.class_weight, learner.kernel, sample_spec)


def _build_losses(training: TrainingSet, keys: list[_LossKey]) -> dict[_LossKey, Loss]:
    sample_specs = list({key.landmark_draw for key in keys} - {None})
    samples = run_concurrently(
        training.spark,
        [partial(_sample_landmarks, training, *spec) for spec in sample_specs],
    )

    def build_loss(key: _LossKey) -> Loss:
        basis = training.layout
        if key.landmark_draw:
            landmarks = Landmarks(
                key.kernel, *samples[sample_specs.index(key.landmark_draw)]
            )
            basis = KernelFeatures.on(landmarks, training.layout)
        class_weights = compute_class_weights(
            key.class_weight, training.class_sizes[key.subset]
        )
        return Loss(
            basis, training.bits[key.subset], class_weights, key.kernel is not None
        )

    return {key: build_loss(key) for key in keys}


def _sample_landmarks(
    training: TrainingSet, subset: Hashable, n_landmarks: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subset's standardisation centre and scale, and up to ``n_landmarks`` random rows."""
    numeric_cols = {name: col(name) for name in training.state.spec.numbers}
    moments = fit_moments(
        training.rows.filter(training.subsets[subset]), numeric_cols
    ).values()
    n_unscaled = training.layout.n_dense - len(numeric_cols)
    center = np.array([stats.mean for stats in moments] + [0.0] * n_unscaled)
    scale = np.array([stats.scale for stats in moments] + [1.0] * n_unscaled)
    landmarks_df = (
        training.random_rows(subset, about=2 * n_landmarks + 100, seed=seed)
        .orderBy("lot")
        .limit(n_landmarks)
        .selectExpr(*value_columns(training.state))
    )
    return center, scale, np.array(landmarks_df.collect(), np.float64).T


def _build_model(loss: Loss, solution: Solution) -> Model:
    weights = solution.weights[:-1]
    intercept = float(solution.weights[-1])
    if isinstance(loss.basis, KernelFeatures):
        landmark_weights = weights @ loss.basis.whitening
        return KernelModel(
            "svm", intercept, landmark_weights, loss.basis.landmarks, solution.converged
        )
    kind = "svm" if loss.is_hinge else "logistic"
    return LinearModel(kind, intercept, weights, solution.converged)
