"""Default hyperparameters and search grids for purchase prediction."""

from dataclasses import replace

from buycast.learning.learners import KERNELS, Boosting, Forest, Logistic, SupportVector
from buycast.tuning.search import Search
from buycast.tuning.stages import PickRounds, PickSettings


def inclusive_range(start: float, stop: float, step: float = 1) -> list:
    """Return the values from ``start`` to ``stop`` inclusive, in increments of ``step``."""
    return [
        round(start + i * step, 10) for i in range(round((stop - start) / step) + 1)
    ]


# Baseline hyperparameters for the five model families, before tuning.
LOGISTIC = Logistic(c=1.0, penalty="l2")
SVM = SupportVector(c=0.8, kernel="linear")
FOREST = Forest(
    trees=50, max_depth=7, max_features=0.5, min_leaf_rows=11, min_split_rows=30
)
DEPTHWISE = Boosting(
    rate=0.1,
    rounds=100,
    max_depth=5,
    min_leaf_rows=1,
    min_leaf_weight=1.0,
    l2=1.0,
    row_share=0.8,
    column_share=0.8,
    from_log_odds=False,
    seed=13,
)
LEAFWISE = Boosting(
    rate=0.01,
    rounds=60,
    max_depth=6,
    max_leaves=32,
    min_leaf_rows=20,
    row_share=0.9,
    redraw_every=6,
    column_share=0.65,
)
LEARNERS = {
    "logistic": LOGISTIC,
    "svm": SVM,
    "forest": FOREST,
    "depthwise": DEPTHWISE,
    "leafwise": LEAFWISE,
}

# Fixed class weights. The (class 0, class 1) pair upweights buyers mildly, the multiplier strongly.
MAPPED_CLASS_WEIGHTS = (0.3, 0.7)
POSITIVE_MULTIPLIER = 40.0

# Full grid search for each model family.
FULL_SEARCHES = {
    "logistic": Search(
        LOGISTIC,
        {"c": inclusive_range(0.5, 1.9, 0.1), "penalty": ["l1", "l2"]},
        folds=4,
    ),
    "svm": Search(
        SVM, {"c": inclusive_range(0.1, 1.9, 0.1), "kernel": KERNELS}, folds=4
    ),
    "forest": Search(
        FOREST,
        {
            "class_weight": ["balanced", "none"],
            "max_depth": [2, 4, 6, 8],
            "max_features": inclusive_range(2, 7),
            "trees": inclusive_range(50, 175, 25),
        },
        folds=4,
    ),
    "depthwise": Search(
        DEPTHWISE,
        {
            "column_share": inclusive_range(0.1, 0.9, 0.1),
            "min_gain": inclusive_range(0.1, 0.7, 0.1),
            "max_depth": inclusive_range(3, 9),
            "min_leaf_weight": inclusive_range(3.0, 9.0),
            "row_share": inclusive_range(0.1, 0.9, 0.1),
        },
        folds=4,
    ),
    "leafwise": Search(
        replace(LEAFWISE, column_share=0.8, redraw_every=8, l1=0.6),
        {
            "rate": [0.02, 0.05, 0.07],
            "max_depth": inclusive_range(10, 35, 5),
            "rounds": inclusive_range(50, 90, 10),
            "max_leaves": [100, 200, 300],
        },
        folds=5,
    ),
}

# Reduced grids for routine runs.
QUICK_SEARCHES = {
    "logistic": FULL_SEARCHES["logistic"],
    "svm": FULL_SEARCHES["svm"].trying(c=[0.1, 1.9]),
    "forest": FULL_SEARCHES["forest"].trying(
        max_depth=[2, 8], max_features=[2, 7], trees=[50]
    ),
    "depthwise": FULL_SEARCHES["depthwise"].trying(
        column_share=[0.8],
        min_gain=[0.1],
        max_depth=[3, 5],
        min_leaf_weight=[3.0, 9.0],
        row_share=[0.8],
    ),
    "leafwise": FULL_SEARCHES["leafwise"].trying(
        rate=[0.02, 0.07], max_depth=[10], rounds=[50, 60], max_leaves=[100]
    ),
}

# Single-parameter sweeps: the base learner and the candidate values for each hyperparameter.
SWEEP_LEARNER = replace(LEAFWISE, class_weight="unbalance")
SWEEP_FOLDS = 3
SWEEP_AXES = {
    "rate": [0.01, 0.02, 0.05, 0.1, 0.15],
    "rounds": inclusive_range(50, 90, 10),
    "max_depth": inclusive_range(3, 9),
    "max_leaves": inclusive_range(16, 38, 2),
    "min_leaf_rows": inclusive_range(5, 24),
    "row_share": [0.6, 0.7, 0.8, 0.9, 0.95, 1.0],
    "redraw_every": inclusive_range(3, 7),
    "column_share": inclusive_range(0.5, 0.95, 0.05),
    "l1": [0.0, 0.01, 0.05, 0.1, 0.4, 0.5, 0.6],
    "l2": [0.0, 0.05, 0.1, 0.2, 0.5, 1.0],
}

# Staged tuning: the initial learner and the six stages with their full grids.
STAGED_LEARNER = Boosting(
    rate=0.1,
    rounds=1000,
    max_depth=6,
    max_leaves=30,
    column_share=0.8,
    redraw_every=5,
    class_weight="unbalance",
)
_PENALTIES = [0.0, 0.001, 0.01, 0.03, 0.08, 0.3, 0.5]
FULL_STAGES = (
    PickRounds(rate=0.1, max_rounds=1000),
    PickSettings(
        0.05,
        {
            "max_depth": inclusive_range(3, 7),
            "max_leaves": inclusive_range(50, 160, 10),
        },
    ),
    PickSettings(
        0.05,
        {
            "min_leaf_rows": inclusive_range(5, 24),
            "min_leaf_weight": inclusive_range(0, 0.004, 0.001),
        },
    ),
    PickSettings(
        0.05,
        {
            "column_share": inclusive_range(0.2, 0.9, 0.1),
            "row_share": inclusive_range(0.6, 1, 0.1),
        },
    ),
    PickSettings(0.05, {"l1": _PENALTIES, "l2": _PENALTIES}),
    PickRounds(rate=0.005, max_rounds=10_000),
)

# The same stages with only each hyperparameter's min and max values, and fewer boosting rounds.
QUICK_STAGES = tuple(
    (
        replace(stage, max_rounds=29)
        if isinstance(stage, PickRounds)
        else replace(
            stage, grid={name: [min(v), max(v)] for name, v in stage.grid.items()}
        )
    )
    for stage in FULL_STAGES
)

# Manually tuned hyperparameters for the final model.
FINAL_LEARNER = Boosting(
    rate=0.001,
    rounds=29,
    max_depth=7,
    max_leaves=50,
    min_leaf_rows=19,
    l2=0.08,
    class_weight="unbalance",
)
