"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from buycast.schema import CLASSES, LABEL
from buycast.sources.csv_lines import accepted_rows, judge_lines, rejected_lines
from buycast.streaming.running import StreamJob, start
from buycast.streaming.tables import AppendTable


def _count_lines_by_file(judged: DataFrame) -> DataFrame:
    status = col("status")
    return judged.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(status == s).alias(f"n_{s}")
            for s in ("skipped", "accepted", "rejected")
        ),
        *(
            count_if((status == "accepted") & (col(LABEL) == label)).alias(
                f"n_class_{label}"
            )
            for label in CLASSES
        ),
    )


def ingest_lines(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamJob:
    """Append accepted lines to the ``rows`` table and rejected lines to ``quarantine``.

    The job's table is ``tallies``, with one row per file and batch; see ``sum_counts_by_file``.
    """
    validated = judge_lines(lines)
    transforms = {
        "rows": accepted_rows,
        "quarantine": rejected_lines,
        "tallies": _count_lines_by_file,
    }
    tables = {
        name: AppendTable(f"{output}/{name}", transform(validated).schema)
        for name, transform in transforms.items()
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, transform in transforms.items():
                tables[name].append(transform(batch), batch_id)
        finally:
            batch.unpersist()

    return StreamJob(
        start(validated, write_batch, output, trigger_interval), tables["tallies"]
    )


def sum_counts_by_file(batch_counts: DataFrame) -> DataFrame:
    """Sum the per-batch counts into one row per file."""
    count_columns = [name for name in batch_counts.columns if name != "file_name"]
    return batch_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
