import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql.functions import expr

from buycast.learning import newton
from buycast.learning.fitting import train
from buycast.learning.learners import Boosting, Forest, Logistic, SupportVector
from buycast.learning.models import LinearModel
from buycast.learning.scoring import ModelSet
from buycast.ml import with_feature_vector
from buycast.plans import training as queries
from buycast.plans.sampling import balance_then_split, split_then_balance
from buycast.schema import NUMERIC_COLUMNS
from buycast.sources.storage import read_document
from tests import support


@pytest.fixture(scope="module")
def everyone(awkward_dir):
    return support.load_customers(awkward_dir)


@pytest.fixture(scope="module")
def labels(everyone):
    return support.filter_labelled(everyone).purchase


@pytest.fixture(scope="module")
def matrix(everyone):
    return support.features(support.filter_labelled(everyone), everyone)


@pytest.mark.parametrize(
    ("query", "class_weights"),
    [
        (queries.logistic_regression, (1, 1)),
        (queries.logistic_class_weighted, (0.3, 0.7)),
    ],
)
def test_logistic_models_match_reference_solution(
    spark, awkward_dir, everyone, matrix, labels, query, class_weights
):
    weights = support.fit_ridge_logistic(matrix, labels, class_weights=class_weights)
    scored = support.to_pandas_by_id(query(spark, awkward_dir))
    for source in ("training", "scoring"):
        features = support.features(
            support.load_customers(awkward_dir, f"{source}_rows"), everyone
        )
        actual = scored[scored.source == source]
        np.testing.assert_allclose(
            actual.probability,
            support.predict_probabilities(features, weights),
            rtol=1e-5,
        )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_l1_weights_satisfy_optimality_conditions(
    spark, awkward_dir, matrix, labels, output
):
    weights_pdf = (
        queries.logistic_l1_weights(spark, awkward_dir, output)
        .toPandas()
        .set_index("feature")
    )
    weights = weights_pdf.weight[[*matrix.columns, "(intercept)"]].to_numpy()
    residuals = support.predict_probabilities(matrix, weights) - labels.to_numpy()
    *gradient, intercept_gradient = (
        0.5 * support.add_intercept_column(matrix).T @ residuals
    )
    gradient = np.array(gradient)
    signs = np.sign(weights[:-1])
    assert abs(intercept_gradient) < 1e-4
    np.testing.assert_allclose(gradient[signs != 0], -signs[signs != 0], atol=1e-3)
    assert (abs(gradient[signs == 0]) <= 1 + 1e-3).all() and 5 < (
        signs == 0
    ).sum() < len(signs) - 3
    assert (weights_pdf.selected == (weights_pdf.weight != 0)).all()
    assert read_document(spark, output, "fit_report") == {"converged": True}


def compute_hinge_objective(model, matrix, labels, c):
    margins = matrix.to_numpy() @ model.weights + model.intercept
    loss = np.maximum(0, 1 - (2 * labels - 1) * margins).sum()
    return c * loss + model.weights @ model.weights / 2


def test_linear_svm_objective_matches_mllib(
    spark, awkward_dir, training, state, matrix, labels, output
):
    scored = support.to_pandas_by_id(
        queries.linear_svm(spark, awkward_dir, output).where("source = 'training'")
    )
    model = ModelSet.load(spark, output).models["svm"]
    np.testing.assert_allclose(
        scored.margin[matrix.index], matrix @ model.weights + model.intercept
    )
    assert (scored.prediction == (scored.margin > 0)).all()

    features_df = with_feature_vector(
        state.apply(training.where("purchase IN (0, 1)")), state
    )
    svc_params = {
        "regParam": 1 / (0.8 * len(labels)),
        "standardization": False,
        "maxIter": 500,
    }
    mllib_model = LinearSVC(labelCol="purchase", **svc_params).fit(features_df)
    reference_model = LinearModel(
        "svm", mllib_model.intercept, mllib_model.coefficients.toArray()
    )
    assert compute_hinge_objective(model, matrix, labels, 0.8) == pytest.approx(
        compute_hinge_objective(reference_model, matrix, labels, 0.8), rel=0.005
    )


def test_logistic_models_reach_optimum_with_two_high_cardinality_columns(training):
    customers_df = training.withColumn("gender", expr("string(pmod(hash(id), 40))"))
    learners = {
        "l2": Logistic(c=0.5, class_weight=(0.3, 0.7)),
        "l1": Logistic(c=2, penalty="l1"),
    }
    models = train(customers_df, learners).models
    l2_weights, l1_weights = (
        np.append(model.weights, model.intercept) for model in models.values()
    )
    customers_pdf = support.to_pandas_by_id(customers_df)
    labelled = support.filter_labelled(customers_pdf)
    matrix = support.features(labelled, customers_pdf)
    labels = labelled.purchase.to_numpy()

    reference_weights = support.fit_ridge_logistic(matrix, labels, 0.5, (0.3, 0.7))
    expected = support.predict_probabilities(matrix, reference_weights)
    np.testing.assert_allclose(
        support.predict_probabilities(matrix, l2_weights), expected, rtol=1e-3
    )
    gradient = (
        2
        * matrix.to_numpy().T
        @ (support.predict_probabilities(matrix, l1_weights) - labels)
    )
    signs = np.sign(l1_weights[:-1])
    np.testing.assert_allclose(gradient[signs != 0], -signs[signs != 0], atol=0.01)
    assert (abs(gradient) <= 1.01).all() and all(
        model.converged for model in models.values()
    )


def test_kernel_svm_is_exact_when_all_rows_are_landmarks(
    spark, awkward_dir, everyone, output
):
    scored = support.to_pandas_by_id(
        queries.kernel_svm(spark, awkward_dir, output, landmarks=500)
    )
    model_set = ModelSet.load(spark, output)
    train_rows = everyone.loc[
        scored.index[(scored.split == "train") & (scored.kernel == "rbf")]
    ]
    features = support.features(train_rows, train_rows)
    numeric_cols = list(NUMERIC_COLUMNS)
    features[numeric_cols] -= features[numeric_cols].mean()
    features[numeric_cols] /= features[numeric_cols].std(ddof=0)
    dot_products = features.to_numpy() @ features.to_numpy().T / features.shape[1]
    sq_norms = np.diag(dot_products)
    grams = {
        "poly": dot_products**3,
        "rbf": np.exp(2 * dot_products - sq_norms - sq_norms[:, None]),
    }

    for kernel, gram in grams.items():
        margins = scored[scored.kernel == kernel].margin[train_rows.index].to_numpy()
        kernel_term = margins - model_set.models[kernel].intercept
        penalty = kernel_term @ np.linalg.lstsq(gram, kernel_term, rcond=1e-12)[0] / 2
        objective = (
            0.8 * np.maximum(0, 1 - (2 * train_rows.purchase - 1) * margins).sum()
            + penalty
        )
        assert (
            1
            <= objective
            / support.compute_hinge_lower_bound(gram, train_rows.purchase, 0.8)
            < 1.005
        )


def test_approximate_kernels_generalise_and_score_duplicates_identically(
    spark, awkward_dir, everyone
):
    scored = support.to_pandas_by_id(queries.kernel_svm(spark, awkward_dir))
    for _, kernel_rows in scored.groupby("kernel"):
        test_rows = kernel_rows[kernel_rows.split == "test"]
        assert support.auc(test_rows.purchase, test_rows.margin) > 0.8
        row_keys = everyone.loc[kernel_rows.index].astype(str).agg("|".join, axis=1)
        assert row_keys.duplicated().any()
        assert (kernel_rows.margin.groupby(row_keys).nunique() == 1).all()


def test_out_of_fold_scores_exclude_held_out_fold_from_training(
    spark, awkward_dir, everyone
):
    scored = support.to_pandas_by_id(queries.out_of_fold_scores(spark, awkward_dir))
    labelled = support.filter_labelled(everyone)
    assert (scored.fold == support.stratified_folds(labelled, 4)).all()
    for fold in range(4):
        train_rows = labelled[scored.fold != fold]
        test_rows = labelled[scored.fold == fold]
        weights = support.fit_ridge_logistic(
            support.features(train_rows, train_rows), train_rows.purchase
        )
        expected = support.predict_probabilities(
            support.features(test_rows, train_rows), weights
        )
        np.testing.assert_allclose(
            scored.probability[test_rows.index], expected, rtol=1e-5
        )


def test_balancing_strategies_use_same_splits_as_sampling_queries(
    spark, awkward_dir, matrix, labels
):
    comparison = (
        queries.balancing_comparison(spark, awkward_dir)
        .toPandas()
        .set_index("strategy")
    )
    balanced_split = support.to_pandas_by_id(
        split_then_balance(spark, awkward_dir)
    ).split
    unbalanced_split = balanced_split.replace("dropped", "train")
    class_counts = (
        labels[unbalanced_split == "train"].value_counts().sort_index().to_numpy()
    )
    strategies = {
        "plain": (unbalanced_split, (1, 1)),
        "weighted": (unbalanced_split, class_counts.sum() / (2 * class_counts)),
        "split_then_balance": (balanced_split, (1, 1)),
        "balance_then_split": (
            support.to_pandas_by_id(balance_then_split(spark, awkward_dir)).split,
            (1, 1),
        ),
    }
    assert set(comparison.index) == set(strategies)
    for name, (split, class_weights) in strategies.items():
        train_mask = split == "train"
        test_mask = split == "test"
        weights = support.fit_ridge_logistic(
            matrix[train_mask], labels[train_mask], 1, class_weights
        )
        probability = support.predict_probabilities(matrix[test_mask], weights)
        expected = pd.Series(
            {
                "n_train": train_mask.sum(),
                "n_test": test_mask.sum(),
                "f1": support.f1(labels[test_mask], probability > 0.5),
                "auc": support.auc(labels[test_mask], probability),
            }
        )
        np.testing.assert_allclose(comparison.loc[name, expected.index], expected)


@pytest.mark.parametrize(
    "learner", [Logistic(), SupportVector(kernel="rbf"), Forest(), Boosting()]
)
def test_train_rejects_single_class_data(training, state, learner):
    with pytest.raises(ValueError, match="needs both classes"):
        train(training.where("purchase <> 1"), {"model": learner}, state)


def test_train_reports_non_convergence_at_max_passes(
    training, state, monkeypatch, caplog
):
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    assert not train(training, {"model": Logistic()}, state).models["model"].converged
    assert "did not converge" in caplog.text


@pytest.mark.parametrize(
    ("learner", "settings"),
    [
        (Logistic, {"penalty": "none"}),
        (SupportVector, {"kernel": "precomputed"}),
        (Forest, {"trees": 0}),
        (Boosting, {"row_share": 1.5}),
    ],
)
def test_learners_reject_invalid_hyperparameters(learner, settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        learner(**settings)
