import csv
import gzip
import io
import random
from pathlib import Path

import pandas as pd

from buycast import cli
from buycast.operators.encoding import get_original_names
from buycast.plans import loading
from buycast.plans.evaluation import SUBMISSION_EXPORT_SQL, submission_export
from buycast.session import session_settings
from tests import made_up_tables, support

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def test_csv_directory_scan_matches_lines_table_scan(
    spark, awkward_dir, tmp_path, output
):
    made_up_tables.write_csv_files(
        tmp_path / "training_csv", made_up_tables.generate_training_files()
    )
    loaded_df = loading.csv_scan(spark, str(tmp_path), output)
    support.assert_matches_sql(loaded_df, loading.CSV_SCAN_SQL, awkward_dir)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    support.assert_matches_sql(quarantine_df, loading.CSV_REJECTS_SQL, awkward_dir)


def test_rejected_files_are_reported_with_column_counts(spark, awkward_dir, output):
    loading.align_columns(spark, awkward_dir, output)
    assert dict(spark.read.parquet(f"{output}/refused_files").collect()) == {
        "narrow.csv": 11,
        "wide.csv": 13,
        "broken.csv": None,
        "no header.csv": None,
    }


def test_load_merges_file_schemas_by_column_name(spark, tmp_path, output):
    files = {
        "first.csv": [
            "id,pay,Name",
            "1,10,Ann",
            "id,pay,Name",
            "",
            "2,?",
            "3,1,x,y",
            '4,"open',
        ],
        "reordered.csv": ['pay,name,"a.b, c",id,line_no', " 2.5 ,Bo,, 5 ,7"],
        "repeated.csv": ["id,id", "word,word"],
        "unnamed.csv": ["id,", "word,word"],
    }
    cli.main(
        ["load", made_up_tables.write_csv_files(tmp_path / "files", files), output]
    )
    loaded_df = spark.read.parquet(f"{output}/rows")
    assert get_original_names(loaded_df)[2:] == [
        "Name",
        "a.b, c",
        "id",
        "line_no",
        "name",
        "pay",
    ]
    support.assert_same_rows(
        loaded_df.collect(),
        [
            ("first.csv", 2, "Ann", None, 1, None, None, 10.0),
            ("first.csv", 5, None, None, 2, None, None, None),
            ("reordered.csv", 2, None, None, 5, 7, "Bo", 2.5),
        ],
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "line_no", "reason"
    )
    assert dict(quarantine_df.collect()) == {6: "too_many_fields", 7: "bad_quoting"}
    rejected_files = dict(spark.read.parquet(f"{output}/refused_files").collect())
    assert rejected_files == {
        "repeated.csv": "repeated_name",
        "unnamed.csv": "empty_name",
    }


def test_rerun_overwrites_only_submissions(spark, sample_dir, awkward_dir, output):
    submission_export(spark, sample_dir, output)
    Path(output, "notes.txt").write_text("keep")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        exported_df = submission_export(
            spark, awkward_dir, output, header=("Customer", "Will buy")
        )
    support.assert_matches_sql(exported_df, SUBMISSION_EXPORT_SQL, awkward_dir)

    part_files = list(Path(output, "submissions").rglob("*.csv"))
    assert len({path.parent.name.lower() for path in part_files}) == len(
        made_up_tables.MODELS
    )
    assert all(
        list(pd.read_csv(path).columns) == ["Customer", "Will buy"]
        for path in part_files
    )
    assert Path(output, "notes.txt").exists()
