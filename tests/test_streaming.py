"""Check that streaming results match batch results across micro-batch boundaries and restarts."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from buycast.operators.frames import create_small_df
from buycast.plans import loading, streams
from buycast.session import session_settings
from buycast.streaming.tables import AppendTable, UpsertTable
from tests import made_up_tables, support

STREAMED_TABLES = {
    "stream_csv_ingest": "training_csv",
    "stream_prepare_features": "scoring_feed",
    "stream_score_votes": "scoring_feed",
    "stream_latest_predictions": "scoring_feed",
    "stream_input_checks": "scoring_feed",
    "stream_votes": "model_scores",
    "stream_daily_metrics": "model_scores",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, tmp_path, output, name, table
):
    query = getattr(streams, name)
    sql = getattr(streams, f"{name.upper()}_SQL")
    tables = made_up_tables.generate_edge_case_tables()
    rows = tables.pop(table)[::-1]
    data_dir = made_up_tables.write(tmp_path / "data", tables)
    for file_index in range(2):
        path = Path(data_dir, f"{table}.parquet", f"{file_index}.parquet")
        made_up_tables.write_parquet_file(path, table, rows[file_index::2])
        support.assert_matches_sql(query(spark, data_dir, output), sql, data_dir)


def test_partially_written_batch_is_replayed_idempotently(
    spark, awkward_dir, output, monkeypatch
):
    original_append = AppendTable.append

    def append_then_fail(table, batch_df, batch_id):
        original_append(table, batch_df, batch_id)
        if table.folder.endswith("quarantine"):
            raise OSError("storage is down")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(AppendTable, "append", append_then_fail)
        streams.stream_csv_ingest(spark, awkward_dir, output)

    counts_df = streams.stream_csv_ingest(spark, awkward_dir, output)
    support.assert_matches_sql(counts_df, streams.STREAM_CSV_INGEST_SQL, awkward_dir)
    valid_df = spark.read.parquet(f"{output}/rows").drop("batch", "line_no")
    support.assert_matches_sql(valid_df, loading.CSV_SCAN_SQL, awkward_dir)
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("batch")
    support.assert_matches_sql(quarantine_df, loading.CSV_REJECTS_SQL, awkward_dir)


def test_events_with_null_id_are_quarantined_once(spark, awkward_dir, output):
    streams.stream_latest_predictions(spark, awkward_dir, output)
    feed_df = spark.read.parquet(f"{awkward_dir}/scoring_feed.parquet")
    quarantine_df = UpsertTable(
        f"{output}/events_without_id", feed_df.schema, ["event_id"]
    ).read(spark)
    events = pd.read_parquet(f"{awkward_dir}/scoring_feed.parquet")
    expected = sorted(set(events.event_id[events.id.isna()]))
    assert sorted(row.event_id for row in quarantine_df.collect()) == expected != []


def test_stream_votes_counts_valid_score_after_null_score(spark, tmp_path, output):
    for file_index, probability in enumerate([None, 0.9]):
        path = tmp_path / "model_scores.parquet" / f"{file_index}.parquet"
        made_up_tables.write_parquet_file(
            path, "model_scores", [(1, "svm", "scoring", probability, None)]
        )
        (votes,) = streams.stream_votes(spark, str(tmp_path), output).collect()
        assert (votes.n_models, votes.n_yes) == (file_index, file_index)


def test_predictions_are_null_when_model_is_missing(spark, awkward_dir):
    latest_df = streams.stream_latest_predictions(spark, awkward_dir, model="forest")
    _, rows = support.run_sql(streams.STREAM_LATEST_PREDICTIONS_SQL, awkward_dir)
    support.assert_same_rows(
        latest_df.collect(), [(*row[:2], None, None) for row in rows]
    )


def test_upsert_keeps_highest_version_across_snapshots_and_replays(spark, output):
    schema = "key string, version int, value string"
    table = UpsertTable(
        output, StructType.fromDDL(schema), ["key"], ["version"], snapshot_every=2
    )
    batches = [
        [("a", 5, "newest"), ("b", None, "undated")],
        [("a", 4, "late"), ("c", 1, "z first")],
        [("b", 1, "dated"), ("c", 1, "second")],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(create_small_df(spark, batches[batch_id], schema), batch_id)
    current_df = table.read(spark)
    assert sorted(current_df.collect()) == [
        ("a", 5, "newest"),
        ("b", 1, "dated"),
        ("c", 1, "second"),
    ]
    assert not [path for path in current_df.inputFiles() if "changes/batch=0" in path]
