"""Prepared, labelled training data in the formats that the learners consume."""

import math
import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, posexplode, struct, when

from buycast.functions.hashing import row_hash, hash_to_unit_interval
from buycast.functions.labels import is_labelled
from buycast.functions.sql_text import quoted
from buycast.learning.bins import Bins
from buycast.learning.blocks import Blocks
from buycast.learning.layout import FeatureLayout, value_columns
from buycast.learning.learners import ALL_ROWS, FitSpec
from buycast.operators.imputation import flag_name
from buycast.operators.order_statistics import thresholds
from buycast.operators.preparation import FeatureState
from buycast.operators.weights import compute_class_weights
from buycast.schema import CLASSES, ID, LABEL

# Rows per task: the minimum justifies the startup cost, and the maximum caps what a task caches.
_MIN_TASK_ROWS = 16_000
_MAX_TASK_ROWS = 1_000_000
_CODES_BLOCK_ROWS = 2**18
_VALUES_BLOCK_ROWS = 2**11


def task_count(n_rows: int, cores: int) -> int:
    """Return the number of tasks per pass.

    Counts above ``cores`` are rounded up to a multiple of it, so that no core sits idle.
    """
    min_tasks = math.ceil(n_rows / _MAX_TASK_ROWS)
    if min_tasks > cores:
        return math.ceil(min_tasks / cores) * cores
    return max(2, min_tasks, min(cores, n_rows // _MIN_TASK_ROWS))


class TrainingSet:
    """Labelled rows with named, possibly overlapping subsets, cached once and reused across fits.

    Use as a context manager to release the cache on exit. ``keys`` identify a row; all row
    sampling is derived from them, so models do not depend on the partitioning.
    """

    def __init__(
        self,
        prepared_df: DataFrame,
        state: FeatureState,
        subsets: Mapping[Hashable, Column] | None = None,
        keys: Sequence[str] = (ID,),
    ):
        subsets = {ALL_ROWS: lit(True), **(subsets or {})}
        self.spark = prepared_df.sparkSession
        self.state = state
        self.layout = FeatureLayout.of(state)
        self.rows = prepared_df.filter(is_labelled())
        self.subsets = subsets
        self.bits = {subset: 2**position for position, subset in enumerate(subsets)}
        self._keys = keys
        self._membership = sum(
            when(cond, self.bits[subset]).otherwise(0)
            for subset, cond in subsets.items()
        ).alias("_subsets")
        self._made = {}
        self._lock = threading.RLock()

        counts = self.rows.groupBy(self._membership, LABEL).count().collect()
        self.class_sizes = {
            subset: tuple(
                sum(
                    n_rows
                    for bits, label, n_rows in counts
                    if bits & bit and label == class_label
                )
                for class_label in CLASSES
            )
            for subset, bit in self.bits.items()
        }
        n_rows = sum(self.class_sizes[ALL_ROWS])
        self._cores = self.spark.sparkContext.defaultParallelism
        self._n_tasks = task_count(n_rows, self._cores)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for cached in self._made.values():
            if isinstance(cached, Blocks):
                cached.release()
        self._made.clear()

    @property
    def passes_at_once(self) -> int:
        """Number of passes that can run concurrently on the available cores."""
        return max(self._cores // self._n_tasks, 1)

    def class_weights(self, fit: FitSpec) -> tuple[float, float]:
        """Compute the two class weights for a fit from its own subset of rows."""
        return compute_class_weights(
            fit.learner.class_weight, self.class_sizes[fit.subset]
        )

    def random_rows(self, subset: Hashable, about: int, seed: int = 0) -> DataFrame:
        """Return a seeded sample of approximately ``about`` rows from a subset.

        The ``lot`` column holds the uniform random value used to sample each row.
        """
        fraction = about / max(sum(self.class_sizes[subset]), 1)
        rand = hash_to_unit_interval(row_hash(self._keys, seed, "representatives"))
        return self.rows.filter(self.subsets[subset] & (rand < fraction)).withColumn(
            "lot", rand
        )

    def spread_rows(self) -> DataFrame:
        """Repartition for scoring with many models. Large inputs already have enough partitions."""
        if self._n_tasks > self._cores:
            return self.rows
        return self.rows.repartition(self._n_tasks, *self._keys)

    def values(self) -> Blocks:
        """Return the cached blocks of feature values for linear and kernel learners."""
        return self._once(
            "values", partial(self._pack, _VALUES_BLOCK_ROWS, np.asarray, False)
        )

    def bins(self, max_bins: int) -> Bins:
        """Return the feature bins for tree learners, computed from all rows."""
        return self._once(("bins", max_bins), partial(self._find_bins, max_bins))

    def codes(self, max_bins: int) -> Blocks:
        """Return the cached blocks of bin codes for tree learners."""
        encode = self.bins(max_bins).encode
        return self._once(
            ("codes", max_bins), partial(self._pack, _CODES_BLOCK_ROWS, encode, True)
        )

    def _once[T](self, name: Hashable, factory: Callable[[], T]) -> T:
        with self._lock:
            if name not in self._made:
                self._made[name] = factory()
            return self._made[name]

    def _pack(self, block_rows: int, encode: Callable, updatable: bool) -> Blocks:
        hash_col = row_hash(self._keys, 0, "training").alias("_lot")
        projected_df = self.rows.select("*", self._membership, hash_col).selectExpr(
            LABEL, "_subsets", "_lot", *value_columns(self.state)
        )
        df = projected_df.repartition(self._n_tasks, "_lot")
        if updatable:
            df = df.sortWithinPartitions(
                "_lot", struct(*map(quoted, projected_df.columns))
            )
        return Blocks.pack(df, block_rows, encode, updatable)

    def _find_bins(self, max_bins: int) -> Bins:
        """Compute bin thresholds, skipping 0/1 flags because they have only one possible split."""
        names = self.state.spec.dense_names
        flags = set(map(flag_name, self.state.spec.flagged))
        non_flag_cols = [name for name in names if name not in flags]
        values = array(*non_flag_cols).cast("array<double>")
        edges = thresholds(
            self.rows.select(posexplode(values).alias("group", "value")), max_bins
        )
        edges_by_col = {
            non_flag_cols[index]: col_edges for index, col_edges in edges.items()
        }
        return Bins(
            [np.array(edges_by_col.get(name, [0.5])) for name in names], self.layout
        )


class Fold(NamedTuple):
    """Identifies the training subset that holds out fold ``number`` of ``n_folds``."""

    n_folds: int
    number: int


class FoldedTrainingSet(TrainingSet):
    """A training set split into folds. ``fold_columns`` maps each fold count to a fold column."""

    def __init__(
        self,
        prepared_df: DataFrame,
        state: FeatureState,
        fold_columns: Mapping[int, Column],
        keys: Sequence[str] = (ID,),
    ):
        self.fold_columns = fold_columns
        self.folds = {n: [Fold(n, index) for index in range(n)] for n in fold_columns}
        subsets = {
            fold: fold_columns[n] != fold.number
            for n in fold_columns
            for fold in self.folds[n]
        }
        super().__init__(prepared_df, state, subsets, keys)
