"""Shared training utilities: holdout splits, labelled examples and corpus counts."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, isnotnull

from buycast.functions.hashing import row_hash
from buycast.llm.arrays import merge_value_counts, count_values
from buycast.llm.texts import prepare_text_tasks, sanitised_text

MAX_LABELS = 500_000

_KEYS_PER_SORT = 2**22
_KEYS_PER_TASK = 2**20


def held_out(n_folds: int, fold: int) -> Column:
    """Flag holdout documents: those whose ``doc_id`` CRC-32 modulo ``n_folds`` equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return ``text`` and ``label`` for documents labelled 0 or 1 in ``labels[label_col]``.

    At most ``max_labels`` documents are sampled by id hash. This bounds the size of the broadcast
    join, which avoids shuffling text. Duplicate labels count once; conflicting labels,
    non-binary values and null ids are ignored.
    """
    valid_labels = (
        labels.filter(col(label_col).isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    if valid_labels.count() > max_labels:
        valid_labels = valid_labels.orderBy(row_hash(["doc_id"], 0, "labels")).limit(
            max_labels
        )
    texts = docs.select("doc_id", "text").join(broadcast(valid_labels), "doc_id")
    return texts.select(sanitised_text().alias("text"), col("label").cast("int"))


class _KeyCountBuffer:
    """Per-task buffer for map-side aggregation of counts by label and key."""

    def __init__(self):
        self.unsorted = defaultdict(list)
        self.n_unsorted = 0
        self.tallies = {}

    def add(self, label: str, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.unsorted[label].append(keys)
        self.n_unsorted += len(keys) + 1
        if self.n_unsorted >= _KEYS_PER_SORT:
            self._sort()
            if (
                sum(len(values) for values, _ in self.tallies.values())
                >= _KEYS_PER_TASK
            ):
                yield from self.drain()

    def drain(self) -> Iterator[pa.RecordBatch]:
        self._sort()
        while self.tallies:
            label, (keys, counts) = self.tallies.popitem()
            columns = [pa.repeat(label, len(keys)), keys.view(np.int64), counts]
            yield pa.record_batch(columns, ["label", "key", "n"])

    def _sort(self) -> None:
        for label, chunks in self.unsorted.items():
            existing = [self.tallies[label]] if label in self.tallies else []
            self.tallies[label] = merge_value_counts(
                [*existing, count_values(np.concatenate(chunks))]
            )
        self.unsorted, self.n_unsorted = defaultdict(list), 0


def count_keys(
    docs: DataFrame,
    label_col: Column,
    extract_keys: Callable[[str], Iterable[np.ndarray]],
) -> DataFrame:
    """Count each extracted 64-bit key by label, returning ``label`` (string), ``key`` and ``n``.

    Counts are pre-aggregated before the shuffle, so a frequent key costs one row per task.
    Rows with a null label are skipped.
    """
    prepare_text_tasks(docs.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _KeyCountBuffer()
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"], strict=True
            ):
                for keys in extract_keys(text.as_py()):
                    yield from buffer.add(label, keys)
        yield from buffer.drain()

    return (
        docs.filter(label_col.isNotNull())
        .select(label_col.cast("string").alias("label"), sanitised_text().alias("text"))
        .mapInArrow(count_partition, "label string, key long, n long")
        .groupBy("label", "key")
        .agg(F.sum("n").alias("n"))
    )
