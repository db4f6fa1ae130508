"""Tests for the Arrow batching of texts sent to Python workers."""

from operator import methodcaller

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from buycast.llm.texts import prepare_text_tasks, sanitised_text, with_computed_columns

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 2**20


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_arrow_batches_are_limited_to_a_few_megabytes(session):
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    prepare_text_tasks(session)
    texts = session.range(0, 24, 1, 1).select(repeat(lit("a"), MEGABYTE))
    rows_per_batch = [
        row.n for row in texts.mapInArrow(count_batch_rows, "n long").collect()
    ]
    assert sum(rows_per_batch) == 24 and max(rows_per_batch) <= 4


def test_text_exceeding_batch_size_is_not_truncated(session):
    length = (col("id") * 5 * MEGABYTE).cast("int")
    texts = session.range(0, 3, 1, 1).select(repeat(lit("a"), length).alias("text"))
    schema = "word string, blank string, rest string"
    split_df = with_computed_columns(
        texts, sanitised_text(), methodcaller("partition", " "), schema
    )
    lengths = [n for (n,) in split_df.select(F.length("word")).collect()]
    assert lengths == [0, 5 * MEGABYTE, 10 * MEGABYTE]


def test_explicitly_configured_batch_size_is_preserved(session):
    session.conf.set(BATCH_SETTING, "32m")
    prepare_text_tasks(session)
    assert session.conf.get(BATCH_SETTING) == "32m"
