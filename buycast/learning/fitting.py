"""Entry point for training models on any combination of learners and data subsets."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from buycast.learning.boosting import fit_boosters
from buycast.learning.forest import fit_forests
from buycast.learning.learners import Boosting, FitSpec, Forest, Learner
from buycast.learning.linear import fit_linear
from buycast.learning.models import Model
from buycast.learning.scoring import ModelSet
from buycast.learning.training_set import TrainingSet
from buycast.operators.preparation import FeatureState, fit_feature_state
from buycast.schema import ID
from buycast.session import run_concurrently

_TREE_TRAINERS = {Forest: fit_forests, Boosting: fit_boosters}


def fit_models[K](training: TrainingSet, fits: Mapping[K, FitSpec]) -> dict[K, Model]:
    """Train all ``fits`` in shared passes. Raise ``ValueError`` if a subset lacks either class."""
    fits_by_trainer = defaultdict(dict)
    for key, fit in fits.items():
        negatives, positives = training.class_sizes[fit.subset]
        if not (negatives and positives):
            raise ValueError(
                f"training needs both classes, but subset {fit.subset!r} has {negatives} rows "
                f"of class 0 and {positives} of class 1"
            )
        trainer = _TREE_TRAINERS.get(type(fit.learner), fit_linear)
        fits_by_trainer[trainer, getattr(fit.learner, "max_bins", None)][key] = fit
    results = run_concurrently(
        training.spark,
        [
            partial(fn, training, list(group.values()))
            for (fn, _), group in fits_by_trainer.items()
        ],
    )
    models = {}
    for group, group_models in zip(fits_by_trainer.values(), results, strict=True):
        models.update(zip(group, group_models, strict=True))
    return {key: models[key] for key in fits}


def train(
    customers_df: DataFrame,
    learners: Mapping[str, Learner],
    state: FeatureState | None = None,
    keys: Sequence[str] = (ID,),
) -> ModelSet:
    """Train each named learner on the labelled rows of a raw customer table.

    Features are preprocessed with ``state``, which by default is fitted on all of ``customers_df``.
    """
    state = state or fit_feature_state(customers_df)
    fits = {name: FitSpec(learner) for name, learner in learners.items()}
    with TrainingSet(state.apply(customers_df), state, keys=keys) as training:
        return ModelSet(state, fit_models(training, fits))
