"""Training data cached on the executors as NumPy blocks, and aggregation over those blocks.

This is the only module that uses RDDs. Boosting runs thousands of short passes over the same
cached blocks, and planning each as a SQL query would double its runtime. If an executor is lost,
blocks are recomputed from their lineage and margins from their last checkpoint.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from buycast.learning.layout import arrow_to_matrix
from buycast.learning.short_tasks import tune_short_task
from buycast.session import get_shared_dir, ship_package

# Approximate number of partial sums fetched by each reduce task.
MAX_FETCHED_SUMS = 2**22
# The driver reduces up to this fraction of MAX_FETCHED_SUMS itself, saving short passes a stage.
_DRIVER_SHARE = 1 / 32
_UPDATES_PER_CHECKPOINT = 10

type Margins = dict[int, np.ndarray]
# A slice of partial sums: ((slice index, partition index), (length, compressed bytes)).
type Slice = tuple[tuple[int, int], tuple[int, bytes]]


class Block(NamedTuple):
    """A batch of training rows. ``values`` is (n_columns, n_rows); other arrays are (n_rows,)."""

    values: np.ndarray
    label: np.ndarray
    subsets: np.ndarray
    lot: np.ndarray
    margins: Margins

    def in_subset(self, bit: int) -> np.ndarray:
        """Return a mask of the rows in the subset identified by ``bit``."""
        return (self.subsets & bit) != 0

    def draw(self, multiplier: int) -> np.ndarray:
        """Return a uniform 32-bit value per row, determined by its key and an odd multiplier."""
        return self.lot * np.uint32(multiplier)


def sampling_multiplier(*seeds: int) -> int:
    """Derive a deterministic odd multiplier for ``Block.draw`` from the given seeds."""
    return int(np.random.default_rng(seeds).integers(2**32)) | 1


# A measure accumulates a block's statistics into one buffer per request. A request is any object
# with a ``size``, which gives the length of its buffer.
type Measure = Callable[[Block, Sequence[Any], Sequence[np.ndarray]], None]


class Blocks:
    """An RDD of blocks that is cached once, with updatable margins cached in a separate RDD."""

    def __init__(self, rows: RDD, margins: RDD | None = None, n_updates: int = 0):
        self._rows, self._updates = rows, n_updates
        self._cached = (margins or rows).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        # RDDs that share a partitioner are unioned partition by partition.
        self._rdd = (
            rows.union(margins).mapPartitions(_attach_margins, True)
            if margins
            else rows
        )
        self._n_partitions = rows.getNumPartitions()

    @classmethod
    def pack(
        cls, rows: DataFrame, block_rows: int, encode: Callable, updatable: bool
    ) -> Self:
        """Pack a DataFrame of (label, subset bitmask, row hash, features...) into blocks.

        For updatable blocks, recomputing ``rows`` must always produce identical blocks.
        """
        get_shared_dir(rows.sparkSession)
        ship_package(rows.sparkSession)
        packed_df = rows.mapInArrow(partial(_pack, block_rows, encode), "block binary")
        keyed_rdd = packed_df.selectExpr("spark_partition_id()", "block").rdd
        if updatable:
            keyed_rdd = keyed_rdd.partitionBy(keyed_rdd.getNumPartitions(), int)
        return cls(keyed_rdd.map(lambda pair: pickle.loads(pair[1]), True))

    def updated(self, change: Callable[[Block], Margins]) -> "Blocks":
        """Return blocks with lazily updated margins. Release ``self`` after their first pass."""
        margins = self._rdd.mapPartitions(partial(_map_margins, change), True)
        new_blocks = Blocks(self._rows, margins, self._updates + 1)
        if new_blocks._updates % _UPDATES_PER_CHECKPOINT == 0:
            margins.checkpoint()
        return new_blocks

    def total(self, measure: Measure, requests: Sequence[Any]) -> list[np.ndarray]:
        """Sum ``measure`` over all blocks for each request, in a single Spark job.

        Partial sums are reduced on the executors, one slice per task, so they are collected once
        rather than once per partition. Only small results from one wave of tasks skip that stage.
        """
        ends = np.cumsum([request.size for request in requests])
        reduce_load = (self._n_partitions - 1) * ends[-1] / MAX_FETCHED_SUMS
        n_slices = min(max(math.ceil(reduce_load), 1), self._n_partitions)
        slices = self._rdd.mapPartitionsWithIndex(
            partial(_sum_partition, measure, requests, ends, n_slices)
        )
        if (
            reduce_load > _DRIVER_SHARE
            or self._n_partitions > self._rdd.context.defaultParallelism
        ):
            slices = slices.partitionBy(n_slices, itemgetter(0)).mapPartitions(
                _merge_slices
            )
        return np.split(
            np.concatenate(list(_sum_slices(slices.collect()).values())), ends[:-1]
        )

    def to_frame(
        self,
        spark: SparkSession,
        rows_of: Callable[[Block], Iterable[pa.RecordBatch]],
        ddl: str,
    ) -> DataFrame:
        """Build a DataFrame from the record batches that ``rows_of`` returns for each block."""
        batches = self._rdd.flatMap(rows_of).map(lambda batch: (pickle.dumps(batch),))
        return spark.createDataFrame(batches, "batch binary").mapInArrow(
            _deserialize_batches, ddl
        )

    def release(self) -> None:
        """Unpersist the margins, or the blocks themselves if there are no margins."""
        self._cached.unpersist()


def _pack(
    block_rows: int, encode: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in _rebatch(map(partial(_encoded, encode), batches), block_rows):
        block = Block(*map(np.ascontiguousarray, columns), {})
        yield pa.record_batch({"block": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]})


def _encoded(encode: Callable, batch: pa.RecordBatch) -> list[np.ndarray]:
    """Encode a record batch as block arrays that share no memory with the much larger batch."""
    label, subsets, row_hashes = (column.to_numpy() for column in batch.columns[:3])
    values = encode(arrow_to_matrix(batch.columns[3:]))
    return [
        values,
        label.astype(np.uint8),
        subsets.copy(),
        row_hashes.astype(np.uint32),
    ]


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pickle.loads(payload.as_py()) for batch in batches for payload in batch["batch"]
    )


def _rebatch(
    chunks: Iterable[list[np.ndarray]], batch_size: int
) -> Iterator[list[np.ndarray]]:
    def concat_chunks(buffer: list[list[np.ndarray]]) -> list[np.ndarray]:
        return [np.concatenate(arrays, axis=-1) for arrays in zip(*buffer, strict=True)]

    buffer, remaining = [], batch_size
    for chunk in chunks:
        while len(chunk[-1]) >= remaining:
            yield concat_chunks([*buffer, [array[..., :remaining] for array in chunk]])
            chunk, buffer, remaining = (
                [array[..., remaining:] for array in chunk],
                [],
                batch_size,
            )
        buffer.append(chunk)
        remaining -= len(chunk[-1])
    if remaining < batch_size:
        yield concat_chunks(buffer)


def _attach_margins(blocks_then_margins: Iterable[Block | Margins]) -> Iterator[Block]:
    blocks = []
    for item in blocks_then_margins:
        if isinstance(item, Block):
            blocks.append(item)
        else:
            yield blocks.pop(0)._replace(margins=item)


def _map_margins(
    change: Callable[[Block], Margins], blocks: Iterable[Block]
) -> Iterator[Margins]:
    tune_short_task()
    return map(change, blocks)


def _sum_partition(
    measure: Measure,
    requests: Sequence[Any],
    ends: np.ndarray,
    n_slices: int,
    partition: int,
    blocks: Iterable[Block],
) -> Iterator[Slice]:
    tune_short_task()
    sums = np.zeros(ends[-1])
    request_sums = np.split(sums, ends[:-1])
    for block in blocks:
        measure(block, requests, request_sums)
    for slice_id, slice_sums in enumerate(np.array_split(sums, n_slices)):
        yield (slice_id, partition), _compress_sums(slice_sums)


def _merge_slices(slices: Iterable[Slice]) -> list[Slice]:
    tune_short_task()
    return [
        ((slice_id, 0), _compress_sums(sums))
        for slice_id, sums in _sum_slices(slices).items()
    ]


def _sum_slices(slices: Iterable[Slice]) -> dict[int, np.ndarray]:
    """Sum each slice in partition order, so floating-point rounding is reproducible."""
    totals = {}
    for (slice_id, _), (length, payload) in sorted(slices):
        planes = np.frombuffer(
            pa.decompress(payload, 8 * length, "zstd", asbytes=True), np.uint8
        )
        totals[slice_id] = totals.get(slice_id, 0) + planes.reshape(
            8, length
        ).T.ravel().view(float)
    return totals


def _compress_sums(sums: np.ndarray) -> tuple[int, bytes]:
    """Byte-shuffle and compress the sums. Bytes at the same position are mostly similar or zero."""
    planes = sums.view(np.uint8).reshape(len(sums), 8).T.tobytes()
    return len(sums), pa.compress(planes, "zstd", asbytes=True)
