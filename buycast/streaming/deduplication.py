"""Deduplicate a stream, regardless of how late or how often duplicates arrive."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from buycast.session import ship_package


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each distinct value of ``keys``.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the task that owns its key, so
    a repeatedly resent record becomes a hot key. To limit the skew, each Arrow batch is
    deduplicated before the shuffle.
    """
    ship_package(stream.sparkSession)
    locally_deduped = stream.mapInArrow(
        partial(_deduplicate_within_batches, list(keys)), stream.schema
    )
    return locally_deduped.dropDuplicates(list(keys))


def _deduplicate_within_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_indices["_row_min"].to_numpy())
