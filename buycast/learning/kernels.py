"""Kernel approximation using landmark rows (the Nystrom method; Williams and Seeger, 2001).

An exact kernel machine compares every pair of rows. Comparing each row with a fixed number of
landmarks instead gives explicit features, on which a linear classifier trains in linear time.
"""

from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from buycast.learning.layout import FeatureLayout

# Eigenvalues below this fraction of the largest are either rounding error or negative (the
# sigmoid kernel is not positive definite).
_MIN_EIGENVALUE_RATIO = 1e-10
# At this eigenvalue ratio, sums of products of kernel values retain about four significant digits.
_MIN_SUMMABLE_RATIO = 1e-6
# Below this ratio of features to landmarks, whitening each row saves more time than it costs.
_MIN_FEATURE_RATIO = 0.7
# For x up to twice this value, exp(x) and exp(-x) neither overflow nor underflow a double.
_MAX_EXPONENT = 300


class Landmarks(NamedTuple):
    """Prepared landmark rows, with the centre and scale used to standardise the dense columns."""

    kernel: str
    center: np.ndarray
    scale: np.ndarray
    values: np.ndarray

    def similarity(
        self, values: np.ndarray, layout: FeatureLayout, repeatable: bool = False
    ) -> np.ndarray:
        """Return the kernel matrix, with shape (n_landmarks, n_rows).

        Rounding in the fast matrix product can depend on a row's position in the batch. Set
        ``repeatable`` to use a slower product that is independent of position.
        """
        landmarks, landmark_levels = self._parts(self.values, layout)
        rows, row_levels = self._parts(values, layout)
        product = (
            np.einsum("fm,fn->mn", landmarks, rows)
            if repeatable
            else landmarks.T @ rows
        )
        for landmark_codes, row_codes in zip(landmark_levels, row_levels, strict=True):
            product += landmark_codes[:, None] == row_codes
        if self.kernel == "rbf":
            product *= 2
            product -= _squared_norm(landmarks, landmark_levels)[:, None]
            product -= _squared_norm(rows, row_levels)
        product /= layout.n_features
        if self.kernel == "poly":
            return product * product * product
        return (np.exp if self.kernel == "rbf" else np.tanh)(product, out=product)

    def _parts(
        self, values: np.ndarray, layout: FeatureLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``values`` into standardised dense columns and categorical levels.

        Missing levels become NaN so that they never compare equal.
        """
        dense = values[: layout.n_dense]
        levels = values[layout.n_dense :]
        scaled = (dense - self.center[:, None]) / self.scale[:, None]
        return scaled, np.where(levels < 0, np.nan, levels)


def _squared_norm(dense: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return sum(dense * dense) + np.isfinite(levels).sum(axis=0)


class Comparison:
    """Dot products of rows with landmarks, and their exponential, cached for use by all kernels."""

    def __init__(self, landmarks: Landmarks, values: np.ndarray, layout: FeatureLayout):
        landmark_rows, landmark_levels = landmarks._parts(landmarks.values, layout)
        rows, row_levels = landmarks._parts(values, layout)
        self._mark_lengths = (
            _squared_norm(landmark_rows, landmark_levels)[:, None] / layout.n_features
        )
        self._row_lengths = _squared_norm(rows, row_levels) / layout.n_features
        unique_levels = [np.unique(levels)[:, None] for levels in landmark_levels]
        landmark_rows = np.vstack(
            [landmark_rows, *map(np.equal, unique_levels, landmark_levels)]
        )
        rows = np.vstack([rows, *map(np.equal, unique_levels, row_levels)])
        self._product = (landmark_rows.T / layout.n_features) @ rows

    @cached_property
    def _exponential(self) -> np.ndarray:
        doubled = self._product + self._product
        with np.errstate(over="ignore"):
            return np.exp(doubled, out=doubled)

    def write(self, kernel: str, out: np.ndarray) -> None:
        """Write the kernel matrix, as defined by ``Landmarks.similarity``, to ``out``."""
        if kernel == "poly":
            np.square(self._product, out=out)
            out *= self._product
        elif kernel == "sigmoid":
            np.divide(-2, np.add(self._exponential, 1, out=out), out=out)
            out += 1
        elif self._row_lengths.max(initial=self._mark_lengths.max()) <= _MAX_EXPONENT:
            np.multiply(self._exponential, np.exp(-self._row_lengths), out=out)
            out *= np.exp(-self._mark_lengths)
        else:
            np.exp(2 * self._product - self._mark_lengths - self._row_lengths, out=out)


class KernelFeatures(NamedTuple):
    """Explicit features whose dot products approximate the kernel.

    If ``whitening`` is None, the features are the raw kernel values.
    """

    landmarks: Landmarks
    layout: FeatureLayout
    whitening: np.ndarray | None

    @classmethod
    def on(cls, landmarks: Landmarks, layout: FeatureLayout) -> Self:
        """Build the feature map from the eigendecomposition of the landmarks' kernel matrix."""
        eigvals, eigvecs = np.linalg.eigh(
            landmarks.similarity(landmarks.values, layout)
        )
        usable = eigvals > _MIN_EIGENVALUE_RATIO * max(eigvals.max(), 0.0)
        return cls(landmarks, layout, (eigvecs[:, usable] / np.sqrt(eigvals[usable])).T)

    @property
    def n_features(self) -> int:
        """The number of explicit features."""
        return (
            self.landmarks.values.shape[1]
            if self.whitening is None
            else len(self.whitening)
        )

    @property
    def can_whiten_sums(self) -> bool:
        """Whether whitening after aggregation, instead of per row, is both faster and accurate."""
        n_features, n_landmarks = self.whitening.shape
        if n_features < _MIN_FEATURE_RATIO * n_landmarks:
            return False
        inverse_eigvals = np.square(self.whitening).sum(axis=1)
        return _MIN_SUMMABLE_RATIO * inverse_eigvals.max() < inverse_eigvals.min()

    def sparse_features(self) -> dict[int, range]:
        """Return an empty mapping, since all explicit features are dense."""
        return {}

    def write(self, comparison: Comparison, out: np.ndarray) -> None:
        """Write the compared rows' features to ``out``, with shape (n_features, n_rows)."""
        if self.whitening is None:
            comparison.write(self.landmarks.kernel, out)
        else:
            kernel_matrix = np.empty((self.whitening.shape[1], out.shape[1]))
            comparison.write(self.landmarks.kernel, kernel_matrix)
            np.matmul(self.whitening, kernel_matrix, out=out)
