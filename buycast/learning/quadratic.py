"""Solvers for a penalised quadratic over a few core weights and the levels of one category.

Each row has one level, so the level block of the Hessian is diagonal. Given the core weights,
each level weight therefore has a closed form, and only a core-sized system needs to be solved.
The last core weight is the intercept, which is not penalised.
"""

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 100
_BISECTIONS = 60


class Quadratic(NamedTuple):
    """The quadratic ``w'Aw / 2 - b'w`` in block form.

    ``core``, ``cross`` and ``diagonal`` are the blocks of A. ``core_pull`` and ``level_pull``
    are the blocks of the right-hand side b.
    """

    core: np.ndarray
    cross: np.ndarray
    diagonal: np.ndarray
    core_pull: np.ndarray
    level_pull: np.ndarray

    def ridge_minimum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal core and level weights under the L2 penalty ``w'w / 2``."""
        hessian, rhs = self._without_levels(1 / (self.diagonal + 1), self.level_pull)
        core = np.linalg.solve(hessian + np.diag(self._penalised), rhs)
        return core, (self.level_pull - self.cross @ core) / (self.diagonal + 1)

    def sparse_minimum(self, core: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal core and level weights under an L1 penalty, starting from ``core``.

        Repeatedly solves the problem with the level weights' signs fixed until they stabilise.
        """
        for _ in range(_MAX_STEPS):
            signs = np.sign(self._levels(core))
            reduced = self._without_levels(
                np.abs(signs) / self.diagonal, self.level_pull - signs
            )
            target = _feature_sign_search(*reduced, self._penalised, core)
            if np.array_equal(np.sign(self._levels(target)), signs):
                return target, self._levels(target)
            is_better = self._value(target) < self._value(core)
            core = target if is_better else self._lowest_between(core, target)
        return core, self._levels(core)

    @property
    def _penalised(self) -> np.ndarray:
        return np.append(np.ones(len(self.core) - 1), 0.0)

    def _without_levels(
        self, inv_diag: np.ndarray, rhs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return A and b for the core weights, eliminating the levels by Schur complement."""
        scaled_cross = self.cross.T * inv_diag
        return (
            self.core - scaled_cross @ self.cross,
            self.core_pull - scaled_cross @ rhs,
        )

    def _levels(self, core: np.ndarray) -> np.ndarray:
        residual = self.level_pull - self.cross @ core
        return (residual - residual.clip(-1, 1)) / self.diagonal

    def _value(self, core: np.ndarray) -> float:
        core_value = (
            core @ (self.core @ core / 2 - self.core_pull) + np.abs(core[:-1]).sum()
        )
        return core_value - self.diagonal @ self._levels(core) ** 2 / 2

    def _lowest_between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        direction = end - start
        penalty_mask = self._penalised
        for _ in range(_BISECTIONS):
            midpoint = (start + end) / 2
            gradient = (
                self.core @ midpoint
                - self.core_pull
                + self._levels(midpoint) @ self.cross
            )
            is_decreasing = (
                gradient + np.sign(midpoint) * penalty_mask
            ) @ direction < 0
            start, end = (midpoint, end) if is_decreasing else (start, midpoint)
        return end


def _feature_sign_search(
    hessian: np.ndarray,
    rhs: np.ndarray,
    penalty_mask: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise ``w'Aw / 2 - b'w + |w|`` for a small, dense A (Lee et al., 2006).

    With the signs of the weights fixed, the problem is a linear system. A weight that would
    change sign is set to 0 instead, and the zero weight with the largest absolute gradient is
    added to the active set.
    """
    weights = initial_weights.copy()
    signs = np.sign(initial_weights) * penalty_mask
    for _ in range(20 * len(weights)):
        active = (signs != 0) | (penalty_mask == 0)
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (rhs - signs)[active]
        )
        sign_changes = np.flatnonzero(target * signs < 0)
        if len(sign_changes):
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - target[sign_changes]
            )
            weights += step_sizes.min() * (target - weights)
            leaving_index = sign_changes[step_sizes.argmin()]
            weights[leaving_index] = signs[leaving_index] = 0
            continue
        weights = target
        residual = np.where(active, 0, rhs - hessian @ weights)
        entering_index = np.abs(residual).argmax()
        if abs(residual[entering_index]) <= 1 + 1e-6:
            break
        signs[entering_index] = np.sign(residual[entering_index])
    return weights
