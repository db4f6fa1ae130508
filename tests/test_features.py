import inspect

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string

from buycast.catalog import discover_queries
from buycast.operators import encoding, lookups
from buycast.operators.frames import fingerprint, rename_by_position, create_small_df
from buycast.operators.preparation import FeatureSpec, fit_feature_state
from buycast.plans import features as queries
from buycast.sources.saved_features import save_feature_state
from tests import support


def test_split_first_features_are_fitted_on_train_split_only(spark, awkward_dir):
    prepared = support.to_pandas_by_id(
        queries.prepare_features_split_first(spark, awkward_dir)
    )
    customers = support.filter_labelled(support.load_customers(awkward_dir))
    train_rows = customers.loc[prepared.index[prepared.split == "train"]]
    tables = {
        "training": customers,
        "scoring": support.load_customers(awkward_dir, "scoring_rows"),
    }
    for source, raw_rows in tables.items():
        expected = support.features(raw_rows, train_rows).iloc[:, :18]
        actual = prepared[prepared.source == source]
        np.testing.assert_allclose(actual[expected.columns], expected, atol=1e-9)
        assert (
            actual.area_hot.notna() == raw_rows.area.isin(train_rows.area.dropna())
        ).all()
    assert set(prepared.split[prepared.source == "scoring"]) == {"scoring"}


def test_training_and_scoring_features_have_one_column_per_level(
    spark, awkward_dir, output
):
    queries.prepare_features(spark, awkward_dir, output)
    customers = support.load_customers(awkward_dir)
    for source, table in [("training", "training_rows"), ("scoring", "scoring_rows")]:
        expected = support.features(
            support.load_customers(awkward_dir, table), customers
        )
        features_df = spark.read.parquet(f"{output}/{source}_features")
        assert encoding.get_original_names(features_df) == [
            "id",
            "purchase",
            *expected.columns,
        ]
        np.testing.assert_allclose(
            support.to_pandas_by_id(features_df).iloc[:, 1:], expected, atol=1e-9
        )


def test_one_hot_encoding_is_case_sensitive(spark, awkward_dir, output):
    queries.one_hot(spark, awkward_dir, output)
    indicators = pd.read_parquet(f"{output}/training_indicators")
    gender_counts = support.load_customers(awkward_dir).gender.value_counts()
    assert indicators["gender_F"].sum() == gender_counts["F"]
    assert indicators["gender_f~2"].sum() == gender_counts["f"]


def test_disambiguation_suffix_avoids_name_collisions():
    assert encoding.disambiguate_names(["a", "A~2", "A"]) == ["a", "A~2", "A~3"]


def test_feature_names_are_stored_in_column_metadata(spark, awkward_dir):
    customers = support.load_customers(awkward_dir)
    metadata = (
        queries.features_and_label(spark, awkward_dir).schema["features"].metadata
    )
    assert metadata["feature_names"] == list(
        support.features(customers, customers).columns
    )


def test_export_supports_custom_separator_and_overwrites_previous_output(
    spark, sample_dir, awkward_dir, output
):
    queries.feature_export(spark, sample_dir, output)
    summary_df = queries.feature_export(spark, awkward_dir, output, separator=";")
    support.assert_matches_sql(summary_df, queries.FEATURE_EXPORT_SQL, awkward_dir)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_custom_feature_spec_can_be_fitted_saved_and_applied(spark, output):
    spec = FeatureSpec(
        numbers=("height", "constant", "unknown"),
        categories=("colour",),
        counted=("height", "colour"),
        flagged=("height",),
        scaled=("height", "constant"),
        floors={"height": 2.0},
    )
    rows = [(1, 0.1, None, "red"), (None, 0.1, None, None), (6, 0.1, None, "blue")]
    df = create_small_df(
        spark, rows, "height int, constant double, unknown double, colour string"
    )
    state = fit_feature_state(df, spec)
    assert save_feature_state(spark, state, output) == state

    heights = np.array([2, 3.5, 6])
    z_scores = ((heights - heights.mean()) / heights.std()).tolist()
    support.assert_same_rows(
        state.apply(df).select(spec.compact_names).collect(),
        [
            (z_scores[0], 0.0, 0.0, 0, 0, "colour_red"),
            (z_scores[1], 0.0, 0.0, 2, 1, None),
            (z_scores[2], 0.0, 0.0, 0, 0, "colour_blue"),
        ],
    )


def test_high_cardinality_levels_are_indexed_in_sorted_order(spark):
    df = spark.range(400).select("id", format_string("%03d", "id").alias("code"))
    levels = encoding.fit_levels(df.where("id < 300"), {"code": col("code")})
    encoded_df = encoding.encode_levels(df, levels).select("id", "code_index")
    support.assert_same_rows(
        encoded_df.collect(), [(i, i if i < 300 else None) for i in range(400)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "one_hot",
        "feature_state",
        "prepare_features_per_table",
        "features_and_label",
        "feature_export",
        "stream_prepare_features",
    ],
)
def test_table_backed_levels_match_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(encoding, "MAX_LISTED_LEVELS", 5)
    monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", 0)
    query = discover_queries()[name]
    sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    support.assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_rename_by_position_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="expected 2 columns, found 1"):
        rename_by_position(spark.range(1), ["id", "age"])


def test_fingerprint_depends_on_content_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(create_small_df(spark, rows, "a int, b int"))

    assert (
        fingerprint_rows((1, None), (2, 3))
        == fingerprint_rows((2, 3), (1, None))
        != fingerprint_rows((None, 1), (2, 3))
    )
