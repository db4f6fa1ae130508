"""Queries that train models with fixed hyperparameters and return predictions or metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from buycast import presets
from buycast.jobs import validation
from buycast.jobs.holdout import ROW_COLUMNS, Holdout, predict_and_vote, report_quality
from buycast.learning.fitting import train
from buycast.learning.learners import Learner, Logistic
from buycast.operators.frames import create_small_df
from buycast.schema import ID, LABEL, MODEL_FAMILIES
from buycast.sources.csv_export import SUBMISSION_HEADER
from buycast.sources.storage import resolve_output_dir, write_document
from buycast.sources.tables import (
    CUSTOMER_TABLES,
    union_customers,
    read_customers,
    read_training,
    repartition_if_small,
)


def _train_and_score_all(
    spark: SparkSession, data_dir: str, output: str | None, name: str, learner: Learner
) -> DataFrame:
    """Train on all labelled rows, save the model, and score both tables with the reloaded copy."""
    training_df, scoring_df = read_customers(spark, data_dir)
    models = train(training_df, {name: learner}).save(
        spark, resolve_output_dir(spark, output)
    )
    return models.score(union_customers(training_df, scoring_df), ["source", ID])


def _train_and_score_with_holdout(
    spark: SparkSession, data_dir: str, output: str | None, name: str, learner: Learner
) -> DataFrame:
    """Train on the 'train' split, save the model, and score training, holdout and new customers."""
    training_df, scoring_df = read_customers(spark, data_dir)
    holdout = Holdout.of(training_df)
    models = holdout.train({name: learner}, resolve_output_dir(spark, output))
    customers_df = repartition_if_small(
        holdout.with_new_customers(scoring_df), ID, data_dir, *CUSTOMER_TABLES
    )
    return models.score(customers_df, ROW_COLUMNS).select(
        *ROW_COLUMNS, "probability", "prediction"
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Predict each customer's purchase probability with L2-regularised logistic regression."""
    learner = replace(presets.LOGISTIC, **settings)
    scored_df = _train_and_score_all(spark, data_dir, output, "logistic", learner)
    return scored_df.select("source", ID, "probability", "prediction")


def logistic_class_weighted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``logistic_regression`` with a higher class weight for buyers than for non-buyers."""
    return logistic_regression(
        spark, data_dir, output, class_weight=presets.MAPPED_CLASS_WEIGHTS
    )


def logistic_l1_weights(
    spark: SparkSession, data_dir: str, output: str | None = None, c: float = 0.5
) -> DataFrame:
    """Return the coefficients of a sparse, L1-regularised logistic regression.

    The convergence status is written to ``fit_report``.
    """
    trained_models = train(
        read_training(spark, data_dir), {"sparse": Logistic(c=c, penalty="l1")}
    )
    model = trained_models.models["sparse"]
    report = {"converged": model.converged}
    write_document(spark, report, resolve_output_dir(spark, output), "fit_report")
    names = [*trained_models.state.feature_names, "(intercept)"]
    weights = [*model.weights.tolist(), model.intercept]
    rows = [
        (name, weight, weight != 0) for name, weight in zip(names, weights, strict=True)
    ]
    return create_small_df(
        spark, rows, "feature string, weight double, selected boolean"
    )


def linear_svm(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Train a linear SVM and return each customer's margin and prediction."""
    scored_df = _train_and_score_all(
        spark, data_dir, output, "svm", replace(presets.SVM, **settings)
    )
    return scored_df.select("source", ID, "margin", "prediction")


def kernel_svm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    kernels: Sequence[str] = ("rbf", "poly", "sigmoid"),
    **settings,
) -> DataFrame:
    """Train one SVM per kernel and return each labelled customer's margin and prediction."""
    holdout = Holdout.of(read_training(spark, data_dir))
    learners = {
        kernel: replace(presets.SVM, kernel=kernel, **settings) for kernel in kernels
    }
    models = holdout.train(learners, resolve_output_dir(spark, output))
    scored_df = models.score(holdout.rows, [ID, "split", LABEL]).withColumnRenamed(
        "model", "kernel"
    )
    return scored_df.select("kernel", ID, "split", LABEL, "margin", "prediction")


def random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Train a random forest and score customers.

    ``settings`` overrides the preset hyperparameters, e.g. ``class_weight='balanced'``.
    """
    learner = replace(presets.FOREST, **settings)
    return _train_and_score_with_holdout(spark, data_dir, output, "forest", learner)


def boosted_depthwise(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Scores of boosted trees grown level by level."""
    learner = replace(presets.DEPTHWISE, **settings)
    return _train_and_score_with_holdout(spark, data_dir, output, "depthwise", learner)


def boosted_leafwise(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Scores of boosted trees grown best leaf first; ``l1``, ``l2`` or ``class_weight`` vary it."""
    learner = replace(presets.LEAFWISE, **settings)
    return _train_and_score_with_holdout(spark, data_dir, output, "leafwise", learner)


def final_fit_report(
    spark: SparkSession, data_dir: str, output: str | None = None, **settings
) -> DataFrame:
    """Report training and holdout metrics for the manually tuned, class-weighted boosted model."""
    output = resolve_output_dir(spark, output)
    holdout = Holdout.of(read_training(spark, data_dir))
    models = holdout.train(
        {"final": replace(presets.FINAL_LEARNER, **settings)}, output
    )
    return report_quality(models, holdout, output).withColumnRenamed(
        "final", "metric_value"
    )


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Sequence[str] = MODEL_FAMILIES,
) -> DataFrame:
    """Train the model families on the same split and compare their evaluation metrics."""
    output = resolve_output_dir(spark, output)
    holdout = Holdout.of(read_training(spark, data_dir))
    trained_models = holdout.train(
        {name: presets.LEARNERS[name] for name in models}, output
    )
    return report_quality(trained_models, holdout, output)


def train_and_vote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Sequence[str] = MODEL_FAMILIES,
    header: tuple[str, str] = SUBMISSION_HEADER,
) -> DataFrame:
    """Train the model families and combine their predictions for each customer by voting."""
    output = resolve_output_dir(spark, output)
    training_df, scoring_df = read_customers(spark, data_dir)
    holdout = Holdout.of(training_df)
    trained_models = holdout.train(
        {name: presets.LEARNERS[name] for name in models}, output
    )
    return predict_and_vote(trained_models, holdout, scoring_df, output, header)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled customer's out-of-fold purchase probability.

    The customer's fold is excluded when fitting both the model and the feature statistics.
    """
    scored_df = validation.score_out_of_fold(
        read_training(spark, data_dir), presets.LOGISTIC
    )
    return scored_df.select(ID, LABEL, "fold", "probability", "prediction")


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression holdout metrics across four class imbalance strategies."""
    return validation.compare_balancing_strategies(
        read_training(spark, data_dir), presets.LOGISTIC
    )
