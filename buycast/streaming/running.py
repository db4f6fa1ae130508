"""Start streaming jobs that resume from their checkpoints."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from buycast.session import session_settings
from buycast.streaming.tables import AppendTable, UpsertTable

# Duplicates can arrive arbitrarily late, so a watermark must not expire deduplication state.
# RocksDB keeps this unbounded state on disk and checkpoints only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: AppendTable | UpsertTable

    def result(self, spark: SparkSession) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read(spark)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``write_batch``, checkpointing under ``output``.

    With a ``trigger_interval`` such as '1 minute', the query runs indefinitely. Without one, it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with session_settings(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
