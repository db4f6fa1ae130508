import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from buycast.operators import score_lists
from buycast.operators.metrics import build_quality_report


def test_batched_quality_report_matches_row_level_report(spark, monkeypatch):
    monkeypatch.setattr(score_lists, "_GUIDES_PER_RANGE", 5)
    rng = np.random.default_rng(0)
    rows = [
        (
            model,
            split,
            int(rng.random() < 0.3),
            round(rng.normal(), 1),
            [0, 1, None][i % 3],
        )
        for model, split in [("a", "train"), ("a", "test"), ("b", "train")]
        for i in range(200)
    ]
    schema = (
        "model string, split string, purchase int, model_score double, prediction int"
    )
    scored_df = spark.createDataFrame(rows, schema)
    report_df = build_quality_report(scored_df, is_guide=col("prediction") == 1)
    assert (
        "rangepartitioning"
        not in report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert set(report_df.collect()) == set(build_quality_report(scored_df).collect())


def test_chunk_size_is_bounded_for_single_score_rows():
    batch = pa.record_batch({"scores": [[0.5]] * 2**12})
    chunks = score_lists._chunk_batches(iter([batch] * 64), "scores")
    assert list(map(len, chunks)) == [2**17] * 2
