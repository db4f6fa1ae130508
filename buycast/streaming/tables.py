"""Parquet sinks with exactly-once micro-batch writes.

Each batch is written to a directory named after its id, so a batch replayed after a failure
overwrites its previous attempt. Readers only see committed directories.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from buycast.sources.storage import list_committed_children, overwrite_writer

_BATCH = "_batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table."""

    folder: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        overwrite_writer(df).parquet(f"{self.folder}/batch={batch_id}")

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(name.split("=")[1])
            for name in list_committed_children(spark, self.folder)
        )

    def read(
        self, spark: SparkSession, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batch_ids(spark) if batch_ids is None else batch_ids
        paths = [f"{self.folder}/batch={batch_id}" for batch_id in batch_ids]
        return spark.read.schema(self.schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table with the latest row per key, by ``version_columns`` then batch id.

    A batch writes only its changed rows, so write cost does not grow with the table. Readers merge
    the latest snapshot with subsequent changes, and every ``snapshot_every`` batches the result is
    compacted into a new snapshot. Directories older than the latest snapshot are never read again.
    """

    def __init__(
        self,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        version_columns: Sequence[str] = (),
        snapshot_every: int = 32,
    ):
        storage_schema = StructType([*schema, StructField(_BATCH, LongType())])
        self._changes = AppendTable(f"{folder}/changes", storage_schema)
        self._snapshots = AppendTable(f"{folder}/snapshots", storage_schema)
        self._names = schema.names
        self._keys = keys
        self._version = version_columns
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the changed rows of one micro-batch."""
        self._changes.append(
            df.withColumn(_BATCH, lit(batch_id).cast("long")), batch_id
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            if batch_id not in self._snapshots.batch_ids(df.sparkSession):
                self._snapshots.append(self._merged(df.sparkSession), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(spark).drop(_BATCH)

    def _merged(self, spark: SparkSession) -> DataFrame:
        snapshot_ids = self._snapshots.batch_ids(spark)[-1:]
        change_ids = [
            i
            for i in self._changes.batch_ids(spark)
            if i > max(snapshot_ids, default=-1)
        ]
        versions = self._snapshots.read(spark, snapshot_ids).union(
            self._changes.read(spark, change_ids)
        )
        return self._combined(versions).select(*self._names, _BATCH)

    def _combined(self, versions: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._names if name not in (*self._keys, *self._version)
        ]
        current = F.max(struct(*self._version, _BATCH, *value_columns)).alias("current")
        return (
            versions.groupBy(*self._keys).agg(current).select(*self._keys, "current.*")
        )


class TotalsTable(UpsertTable):
    """A table of running totals per key, summed across batches."""

    def _combined(self, versions: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name) for name in self._names if name not in self._keys
        ]
        return versions.groupBy(*self._keys).agg(*totals, F.max(_BATCH).alias(_BATCH))
