import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from buycast.functions.ratios import rounded_ratio
from buycast.operators import metrics, roc, voting
from buycast.operators.frames import create_small_df
from buycast.plans import evaluation
from buycast.session import session_settings
from tests import support

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_scored_df(spark, rows):
    df = create_small_df(spark, rows, "model string, purchase int, model_score double")
    return df.withColumn("prediction", (col("model_score") > 0.5).cast("int"))


@pytest.fixture(scope="module")
def eight_rows(spark):
    pairs = [
        (1, 0.9),
        (1, 0.8),
        (0, 0.8),
        (1, 0.5),
        (0, 0.4),
        (1, 0.3),
        (0, 0.3),
        (0, 0.1),
    ]
    return make_scored_df(spark, [("m", *pair) for pair in pairs])


@pytest.fixture(scope="module")
def hard_scores():
    rng = random.Random(0)
    labels = [int(rng.random() < 0.3) for _ in range(6000)]
    gaussian_scores = [rng.gauss(label, 1) for label in labels]
    return labels, {
        "smooth": gaussian_scores,
        "crowded": [0.5 + score * 1e-13 for score in gaussian_scores],
        "one hot score": [
            0.0 if abs(score) < 0.5 else score for score in gaussian_scores
        ],
        "constant": [0.2] * len(labels),
    }


def test_quality_metrics_match_worked_example(eight_rows):
    support.assert_same_rows(
        metrics.quality(eight_rows, ["model"]).collect(),
        [("m", 2, 1, 2, 3, 0.625, 0.5, 2 / 3, 4 / 7, 0.75)],
    )


def test_roc_curve_matches_worked_example(spark, eight_rows):
    with session_settings(spark, NO_COALESCE_CONF):
        curve = sorted(roc.roc_points(eight_rows, ["model"]).collect())
    assert [(point.fpr, point.tpr) for point in curve] == [
        (0, 0),
        (0, 0.25),
        (0.25, 0.5),
        (0.25, 0.75),
        (0.5, 0.75),
        (0.75, 1),
        (1, 1),
    ]


def test_exact_and_approximate_auc_match_pairwise_reference(spark, hard_scores):
    labels, scores = hard_scores
    rows = [
        (name, *pair)
        for name in scores
        for pair in zip(labels, scores[name], strict=True)
    ]
    scored_df = make_scored_df(spark, [*rows, ("buyers", 1, 0.5), ("others", 0, 0.5)])
    expected = {name: support.auc(labels, values) for name, values in scores.items()}
    expected |= {"buyers": None, "others": None}
    with session_settings(spark, NO_COALESCE_CONF):
        exact = sorted(roc.exact_auc(scored_df, ["model"]).collect())
    assert {row.model: row.auc for row in exact} == pytest.approx(expected, abs=1e-12)
    for max_error in (0.002, 0.05):
        approximate = sorted(
            roc.approximate_auc(scored_df, ["model"], max_error).collect()
        )
        assert {row.model: row.auc for row in approximate} == pytest.approx(
            expected, abs=max_error
        )
        assert [row[:3] for row in approximate] == [row[:3] for row in exact]


def test_approximate_auc_query_is_within_tolerance_of_exact_sql(spark, awkward_dir):
    _, exact = support.run_sql(evaluation.ROC_AUC_SQL, awkward_dir)
    approximate = evaluation.roc_auc_approx(spark, awkward_dir).collect()
    assert {row[:4]: row[4] for row in approximate} == pytest.approx(
        {row[:4]: row[4] for row in exact}, abs=0.002
    )


def test_rounded_ratio_is_exact_for_ties_and_large_counts(spark):
    fractions = [
        (1, 32),
        (3, 32),
        (1, 160),
        (3, 160),
        (2, 3),
        (0, 5),
        (10**24 + 1, 160 * 10**24),
    ]
    rows = [
        (Decimal(numerator), Decimal(denominator))
        for numerator, denominator in [*fractions, (0, 0)]
    ]
    df = create_small_df(spark, rows, "top decimal(38,0), bottom decimal(38,0)")
    actual = [row[0] for row in df.select(rounded_ratio(df.top, df.bottom)).collect()]
    assert actual == [*(float(round(Fraction(*pair), 4)) for pair in fractions), None]


def test_legacy_report_uses_test_auc_as_train_auc(spark, awkward_dir):
    _, rows = support.run_sql(evaluation.METRICS_REPORT_SQL, awkward_dir)
    reference = {(model, metric): value for model, metric, value in rows}
    expected = [
        (m, metric, reference[m, metric.replace("train_auc", "test_auc")])
        for m, metric in reference
    ]
    legacy_df = evaluation.metrics_report(spark, awkward_dir, train_auc_from_test=True)
    support.assert_same_rows(legacy_df.collect(), expected)


@pytest.mark.parametrize(
    ("predictions", "expected"),
    [
        ([], (None, None)),
        ([0, 0, 0, 0], (0, 0)),
        ([1, 1, 0, 0], (1, 1)),
        ([1, 1, 0, 0, 0], (0, 1)),
        ([1, 1, 1, 0, 0], (1, 1)),
    ],
)
def test_majority_and_any_votes(spark, predictions, expected):
    votes_df = voting.vote_across_columns(
        spark.range(1), [lit(value) for value in predictions]
    )
    assert votes_df.select("vote_majority", "vote_any").first() == expected
