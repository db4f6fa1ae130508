import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from buycast import cli, presets
from buycast.learning.fitting import train
from buycast.learning.scoring import ModelSet
from buycast.plans import training as queries
from buycast.plans.loading import ALIGN_COLUMNS_SQL, CSV_SCAN_SQL
from buycast.schema import MODEL_FAMILIES
from buycast.sources.saved_features import load_feature_state
from tests import made_up_tables, support


@pytest.fixture
def folders(tmp_path):
    return (
        made_up_tables.write_csv_files(
            tmp_path / "past", made_up_tables.generate_training_files()
        ),
        made_up_tables.write_csv_files(
            tmp_path / "new", made_up_tables.generate_scoring_files()
        ),
    )


def accepted(sql, data_dir):
    columns, rows = support.run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns).sort_values("id", ignore_index=True)


def assert_report_matches_scores(report: pd.DataFrame, output: str):
    report = report.set_index("metric")
    assert len(report) == 10
    for (model, split), scores in pd.read_parquet(f"{output}/scores").groupby(
        ["model", "split"]
    ):
        true_positives = (scores.purchase & scores.prediction).sum()
        expected = {
            "accuracy_score": (scores.purchase == scores.prediction).mean(),
            "recall_score": true_positives / scores.purchase.sum(),
            "precision_score": true_positives / max(scores.prediction.sum(), 1),
            "f1_score": support.f1(scores.purchase, scores.prediction),
            "auc": support.auc(scores.purchase, scores.model_score),
        }
        assert expected["auc"] > 0.8
        for metric, value in expected.items():
            assert report.loc[f"{split}_{metric}", model] == pytest.approx(
                value, abs=5.1e-5
            )


def assert_submissions_match_votes(predictions: pd.DataFrame, models, output: str):
    positive_votes = predictions[list(models)].sum(axis=1)
    assert (predictions.vote_majority == (2 * positive_votes >= len(models))).all()
    assert (predictions.vote_any == (positive_votes > 0)).all()
    test_rows = predictions[predictions.split == "test"]
    scoring_rows = predictions[predictions.source == "scoring"]
    assert all(
        support.f1(test_rows.purchase, test_rows[model]) > 0.6 for model in models
    )
    for rule in ("vote_majority", "vote_any"):
        submission = support.read_csv_parts(f"{output}/submission_{rule}")
        assert list(submission.columns) == ["id", "prediction"]
        assert sorted(submission.values.tolist()) == sorted(
            scoring_rows[["id", rule]].values.tolist()
        )


def test_comparison_report_matches_saved_scores(
    spark, awkward_dir, output, short_boosters
):
    report = queries.train_and_compare_models(spark, awkward_dir, output).toPandas()
    assert list(report.columns) == ["metric", *MODEL_FAMILIES]
    assert_report_matches_scores(report, output)
    assert list(ModelSet.load(spark, output).models) == list(short_boosters)


def test_final_report_matches_saved_scores(spark, awkward_dir, output):
    report = queries.final_fit_report(spark, awkward_dir, output, rounds=2).toPandas()
    assert_report_matches_scores(
        report.rename(columns={"metric_value": "final"}), output
    )


def test_voting_supports_custom_model_list(spark, awkward_dir, output):
    models = ["forest", "logistic"]
    predictions = queries.train_and_vote(spark, awkward_dir, output, models).toPandas()
    assert_submissions_match_votes(predictions, models, output)


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    def train_and_score(data_dir):
        return support.to_pandas_by_id(
            queries.boosted_leafwise(spark, data_dir, rounds=2)
        )

    before = train_and_score(awkward_dir)
    holdout_ids = set(before.index[before.split == "test"])
    tables = made_up_tables.generate_edge_case_tables()
    tables["training_rows"] = [
        (*row[:-1], 1 - row[-1]) if row[0] in holdout_ids else row
        for row in tables["training_rows"]
    ][::-1]
    after = train_and_score(made_up_tables.write(tmp_path, tables))
    assert sorted(after.probability.items()) == sorted(before.probability.items())


def test_cli_scores_csv_files_with_saved_kernel_model(
    spark, training, state, folders, tmp_path, output
):
    learners = {"rbf": replace(presets.SVM, kernel="rbf"), "logistic": presets.LOGISTIC}
    saved_models = train(training, learners, state).save(spark, str(tmp_path))
    cli.main(
        [
            "score",
            str(tmp_path),
            folders[1],
            output,
            "--models",
            "rbf",
            "--header",
            "A",
            "B",
        ]
    )
    accepted_df = spark.read.parquet(f"{output}/lines/status=accepted")
    expected = (
        saved_models.only(["rbf"])
        .score(accepted_df, ["id"])
        .select("id", "prediction")
        .collect()
    )
    submission = support.read_csv_parts(f"{output}/submission_vote_majority")
    assert list(submission.columns) == ["A", "B"]
    support.assert_same_rows(submission.values.tolist(), expected)
    with pytest.raises(ValueError, match="no models named"):
        saved_models.only(["forest"])


def test_cli_exports_features(spark, folders, output):
    cli.main(["features", *folders, output])
    training_pdf, scoring_pdf = (
        support.read_csv_parts(f"{output}/{s}_features")
        for s in ("training", "scoring")
    )
    feature_names = load_feature_state(spark, output).feature_names
    assert (
        list(training_pdf.columns)
        == list(scoring_pdf.columns)
        == ["id", "purchase", *feature_names]
    )
    assert len(pd.read_parquet(f"{output}/scoring/refused_files")) == 3
    assert len(pd.read_parquet(f"{output}/training/quarantine")) > 0


def test_cli_runs_and_lists_queries(spark, awkward_dir, output, capsys):
    cli.main(["run", "sample_exact", awkward_dir, "--output", output, "--set", "n=5"])
    assert pd.read_parquet(f"{output}/result").chosen.sum() == 5
    cli.main(["list"])
    assert "sample_exact" in capsys.readouterr().out
