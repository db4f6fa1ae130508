"""Model validation: leakage-free out-of-fold scoring and class-balancing comparisons."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from buycast.functions.labels import is_labelled
from buycast.learning.fitting import fit_models, train
from buycast.learning.learners import FitSpec, Learner
from buycast.learning.scoring import ModelSet
from buycast.learning.training_set import TrainingSet
from buycast.operators.folds import training_fold_conditions, with_stratified_folds
from buycast.operators.frames import union_by_name
from buycast.operators.metrics import COUNT_COLUMNS, quality
from buycast.operators.preparation import fit_feature_state, fit_feature_states
from buycast.operators.sampling import balanced_sample_condition, holdout_condition
from buycast.schema import ID, LABEL
from buycast.session import run_concurrently


def score_out_of_fold(df: DataFrame, learner: Learner, n_folds: int = 4) -> DataFrame:
    """Score each labelled row using a model and feature state fitted only on the other folds."""
    folds_df = with_stratified_folds(df, n_folds)
    subsets = training_fold_conditions(n_folds)
    states = fit_feature_states(folds_df, subsets)

    def score_fold(fold: int) -> DataFrame:
        models = train(folds_df.filter(subsets[fold]), {"model": learner}, states[fold])
        return models.score(folds_df.filter(~subsets[fold]), [ID, LABEL, "fold"]).drop(
            "model"
        )

    tasks = [partial(score_fold, fold) for fold in subsets]
    return union_by_name(run_concurrently(df.sparkSession, tasks))


def compare_balancing_strategies(df: DataFrame, learner: Learner) -> DataFrame:
    """Compute unweighted holdout metrics for ``learner`` under four class-balancing strategies.

    'plain' is the baseline, 'weighted' uses class weights, 'split_then_balance' undersamples the
    training rows, and 'balance_then_split' undersamples first and so has its own holdout set.
    """
    labelled_df = df.filter(is_labelled())

    def split_first():
        is_holdout = holdout_condition(labelled_df)
        return is_holdout, balanced_sample_condition(labelled_df.filter(~is_holdout))

    def balance_first():
        in_sample = balanced_sample_condition(labelled_df)
        return in_sample, holdout_condition(labelled_df.filter(in_sample))

    state, (is_holdout, in_train_sample), (in_sample, is_sample_test) = (
        run_concurrently(
            df.sparkSession,
            [partial(fit_feature_state, df), split_first, balance_first],
        )
    )
    # Strategy name -> (learner, training filter, test filter).
    strategies = {
        "plain": (learner, ~is_holdout, is_holdout),
        "weighted": (
            replace(learner, class_weight="balanced"),
            ~is_holdout,
            is_holdout,
        ),
        "balance_then_split": (
            learner,
            in_sample & ~is_sample_test,
            in_sample & is_sample_test,
        ),
        "split_then_balance": (learner, ~is_holdout & in_train_sample, is_holdout),
    }
    subsets = {name: train_filter for name, (_, train_filter, _) in strategies.items()}
    with TrainingSet(state.apply(labelled_df), state, subsets) as training:
        fits = {
            name: FitSpec(estimator, name)
            for name, (estimator, _, _) in strategies.items()
        }
        models = ModelSet(state, fit_models(training, fits))

    is_test_row, n_train = lit(False), lit(None)
    for name, (_, _, test_filter) in strategies.items():
        matches_strategy = col("model") == name
        is_test_row |= matches_strategy & test_filter
        n_train = when(matches_strategy, sum(training.class_sizes[name])).otherwise(
            n_train
        )
    metrics_df = quality(
        models.score(labelled_df, [ID, LABEL]).filter(is_test_row), ["model"]
    )
    return metrics_df.select(
        col("model").alias("strategy"),
        n_train.cast("long").alias("n_train"),
        sum(map(col, COUNT_COLUMNS)).alias("n_test"),
        *COUNT_COLUMNS,
        "f1",
        "auc",
    )
