"""Learners and their hyperparameters. Learners are immutable; use ``replace`` to derive one."""

from collections.abc import Hashable
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from buycast.operators.weights import ClassWeight

ALL_ROWS = "all"
MAX_BINS = 64
KERNELS = ("linear", "poly", "rbf", "sigmoid")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression, minimising ``c`` times the summed log loss plus a weight penalty.

    The penalty is the sum of absolute weights ('l1') or half the sum of their squares ('l2').
    The intercept is not penalised.
    """

    c: float = 1.0
    penalty: str = "l2"
    class_weight: ClassWeight = "none"

    def __post_init__(self) -> None:
        _require(self.c > 0, "c must be positive")
        _require(self.penalty in ("l1", "l2"), "penalty must be 'l1' or 'l2'")


@dataclass(frozen=True)
class SupportVector:
    """An SVM, minimising ``c`` times the summed hinge loss plus half the sum of squared weights.

    Non-linear kernels are approximated using ``landmarks`` rows sampled with ``seed``, after
    standardising the numeric features. All rows still contribute to the loss.
    """

    c: float = 0.8
    kernel: str = "linear"
    class_weight: ClassWeight = "none"
    landmarks: int = 128
    seed: int = 0
    penalty: ClassVar[str] = "l2"

    def __post_init__(self) -> None:
        _require(self.c > 0 and self.landmarks > 0, "c and landmarks must be positive")
        _require(self.kernel in KERNELS, f"kernel must be one of {KERNELS}")


@dataclass(frozen=True)
class Forest:
    """A random forest trained on bootstrap samples with the Gini criterion.

    ``max_features`` is the number of features considered per split: a count, a fraction if below
    1, or None for all. A numeric feature with up to ``max_bins`` distinct values can be split
    between any two. Others get ``max_bins`` quantile bins, plus a quarter as many extra cut
    points in both tails.
    """

    trees: int = 50
    max_depth: int = 7
    max_features: float | None = 0.5
    min_leaf_rows: int = 11
    min_split_rows: int = 30
    max_bins: int = MAX_BINS
    class_weight: ClassWeight = "none"
    seed: int = 0

    def __post_init__(self) -> None:
        _require(
            self.trees > 0 and self.max_depth > 0,
            "trees and max_depth must be positive",
        )
        _require(
            self.max_features is None or self.max_features > 0,
            "max_features must exceed 0",
        )
        _require(self.max_bins > 1, "max_bins must exceed 1")


@dataclass(frozen=True)
class Boosting:
    """Second-order gradient-boosted trees for log loss.

    A leaf with gradient sum G and Hessian sum H has the value ``-shrink(G, l1) / (H + l2)`` and
    requires H to be at least ``min_leaf_weight``. Trees grow level-wise if ``max_leaves`` is None,
    and best-first otherwise. Each tree uses a ``column_share`` fraction of the features and a
    ``row_share`` fraction of the rows. Rows are resampled every ``redraw_every`` rounds.
    The initial margin is the unweighted log odds if ``from_log_odds`` is set, and 0 otherwise.
    See ``Forest`` for ``max_bins``.
    """

    rate: float = 0.1
    rounds: int = 100
    max_depth: int = 6
    max_leaves: int | None = None
    min_leaf_rows: int = 20
    min_leaf_weight: float = 0.001
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    redraw_every: int = 1
    column_share: float = 1.0
    from_log_odds: bool = True
    max_bins: int = MAX_BINS
    class_weight: ClassWeight = "none"
    seed: int = 0

    def __post_init__(self) -> None:
        _require(
            min(self.rate, self.rounds, self.max_depth, self.redraw_every) > 0,
            "rate, rounds, max_depth and redraw_every must be positive",
        )
        _require(
            self.max_leaves is None or self.max_leaves > 1, "max_leaves must exceed 1"
        )
        _require(self.max_bins > 1, "max_bins must exceed 1")
        _require(
            min(self.l1, self.l2, self.min_gain, self.min_leaf_weight) >= 0,
            "l1, l2, min_gain and min_leaf_weight must not be negative",
        )
        _require(
            0 < self.row_share <= 1 and 0 < self.column_share <= 1,
            "row_share and column_share must be above 0 and at most 1",
        )


type Learner = Logistic | SupportVector | Forest | Boosting


class FitSpec(NamedTuple):
    """One model to train: a learner and the training subset to fit it on."""

    learner: Learner
    subset: Hashable = ALL_ROWS
