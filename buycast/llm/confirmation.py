"""Verify candidate clusters using exact Jaccard similarity on full shingle sets.

A task compares a tile (one or two blocks of a cluster) and emits a spanning forest of the verified
edges. Most clusters fit in one block. In larger clusters, two categories of document need no
comparisons within the category: those connected to the cluster's hub (``_AT_HUB``), and those
with so many unique shingles that no two can be similar (``_ALOOF``). Groups of near-duplicates, or
of pages sharing a template, therefore take linear time. Only the remaining block pairs are compared.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from buycast.llm.arrays import (
    pairs_in_runs,
    find_runs,
    label_components,
    rebatch_by_key,
)
from buycast.llm.components import connected_components
from buycast.llm.shingles import shingle_set
from buycast.llm.texts import prepare_text_tasks, sanitised_text, with_computed_columns
from buycast.operators.lookups import join_lookup
from buycast.session import checkpoint_df

# A document with more shingles than this occupies multiple slots in its block.
_SHINGLES_PER_SLOT = 1024
_MAX_MATRIX_CELLS = 2**22
_KINDS = _OPEN, _ALOOF, _AT_HUB = range(3)
_MEMBER_COLUMNS = ("doc_id", "cluster", "n_shingles", "text")


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with a zero diagonal.

    Frequent shingles are counted by matrix multiplication, and rare ones pair by pair.
    """
    n_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    shingles = shingles[order]
    _, doc_freq = find_runs(shingles)
    is_common = doc_freq > max(n_sets // 32, 1)

    sizes = np.zeros((n_sets, n_sets), np.int32)
    is_rare = np.repeat(~is_common & (doc_freq > 1), doc_freq)
    rare_set_ids = set_ids[is_rare]
    for left, right in pairs_in_runs(shingles[is_rare]):
        np.add.at(
            sizes.ravel(),
            rare_set_ids[left] * n_sets + rare_set_ids[right],
            np.int32(1),
        )
    sizes = sizes + sizes.T

    common_set_ids = set_ids[np.repeat(is_common, doc_freq)]
    n_columns = np.count_nonzero(is_common)
    step = _MAX_MATRIX_CELLS // n_sets
    columns = np.repeat(np.arange(n_columns), doc_freq[is_common])
    for start in range(0, n_columns, step):
        cells = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_sets, min(step, n_columns - start)), np.float32)
        incidence[common_set_ids[cells], columns[cells] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(sizes, 0)
    return sizes


def _similarity_mask(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a mask of the pairs that meet the Jaccard threshold, using integer arithmetic."""
    scaled_sizes = threshold.numerator * np.array([len(s) for s in sets])
    scale = np.int64(threshold.numerator + threshold.denominator)
    rows = zip(intersection_sizes(sets), scaled_sizes, strict=True)
    return np.array(
        [
            scale * overlaps >= scaled_size + scaled_sizes
            for overlaps, scaled_size in rows
        ]
    )


def _verify_tile(
    tile: pa.Table, width: int, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each document's smallest connected id, degree and hub connectivity, in id order."""
    is_similar = _similarity_mask(
        [shingle_set(text.as_py(), width) for text in tile["text"]], threshold
    )
    roots = label_components(len(tile), *np.nonzero(np.triu(is_similar)))
    hub_root = roots[tile["is_hub"].to_numpy()].max(initial=-1)
    return tile["doc_id"].to_numpy()[roots], is_similar.sum(axis=1), roots == hub_root


def _verify_tiles(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "tile"):
        tiles = map(table.slice, *find_runs(table["tile"].to_numpy()))
        results = zip(
            *(_verify_tile(tile, width, threshold) for tile in tiles), strict=True
        )
        for name, arrays in zip(("root", "n_links", "at_hub"), results, strict=True):
            table = table.append_column(name, [np.concatenate(arrays)])
        yield from table.to_batches()


def _shingle_list(text: str, width: int) -> tuple[np.ndarray]:
    return (shingle_set(text, width).view(np.int64),)


def _range_array(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


@dataclass(frozen=True)
class JaccardVerifier:
    """Checks exact Jaccard similarity of ``width``-word shingles against ``threshold``, in blocks."""

    width: int
    threshold: Fraction
    block_size: int

    def roots(self, clusters: DataFrame, docs: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for each document connected to a smaller id in its cluster.

        ``clusters`` has ``doc_id``, ``cluster`` and ``n_shingles``; ``docs`` has one text per id.
        """
        prepare_text_tasks(docs.sparkSession)
        block_counts = clusters.groupBy("cluster").agg(
            self._blocks_for(lit(True)).alias("n_blocks")
        )
        sized_clusters = checkpoint_df(
            join_lookup(clusters, checkpoint_df(block_counts), ["cluster"], ["doc_id"])
        )
        texts = docs.select("doc_id", sanitised_text().alias("text"))
        members = join_lookup(texts, sized_clusters, ["doc_id"], ["doc_id"], "inner")

        is_multi_block = col("n_blocks") > 1
        block_results = self._within_blocks(members, is_hub=lit(False))
        block_results = checkpoint_df(
            block_results.withColumn("text", when(is_multi_block, col("text")))
        )
        roots = (
            block_results.filter(~is_multi_block)
            .filter("root < doc_id")
            .selectExpr("doc_id AS node", "root")
        )
        multi_block_members = block_results.filter(is_multi_block)
        max_degree_doc = F.max(struct("n_links", "doc_id"))["doc_id"].alias("hub")
        hubs = checkpoint_df(multi_block_members.groupBy("cluster").agg(max_degree_doc))
        if not hubs.count():
            return roots

        with_hubs = join_lookup(multi_block_members, hubs, ["cluster"], ["doc_id"])
        hub_results = checkpoint_df(
            self._within_blocks(with_hubs, col("doc_id") == col("hub"))
        )
        cross_block_results = self._across_blocks(
            self._with_kinds(hub_results.filter("copy = 0"))
        )
        edges = hub_results.select("doc_id", "root").union(
            cross_block_results.select("doc_id", "root")
        )
        return roots.union(connected_components(edges))

    def _blocks_for(self, condition: Column) -> Column:
        """Return an aggregate counting the blocks needed for documents matching ``condition``."""
        slots = when(condition, ceil(col("n_shingles") / _SHINGLES_PER_SLOT)).otherwise(
            0
        )
        return ceil(F.sum(slots) / self.block_size)

    def _solved(self, members: DataFrame, tiles: Column, is_hub: Column) -> DataFrame:
        """Replicate each member to its ``tiles``, indexed by ``copy``, and verify each tile."""
        replicas = members.select(
            *_MEMBER_COLUMNS,
            "n_blocks",
            is_hub.alias("is_hub"),
            posexplode(tiles).alias("copy", "tile"),
        ).withColumn("tile", xxhash64("cluster", "tile"))
        return (
            replicas.repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(
                partial(_verify_tiles, width=self.width, threshold=self.threshold),
                f"{replicas.schema.toDDL()}, root long, n_links long, at_hub boolean",
            )
        )

    def _within_blocks(self, members: DataFrame, is_hub: Column) -> DataFrame:
        """Hash each cluster into blocks, replicate its hub to all of them, and verify each block."""
        assigned_block = array(pmod(xxhash64("doc_id"), "n_blocks"))
        blocks = when(is_hub, _range_array(lit(0), col("n_blocks"))).otherwise(
            assigned_block
        )
        return self._solved(members, blocks, is_hub)

    def _with_kinds(self, members: DataFrame) -> DataFrame:
        """Add a ``kind`` column classifying each member as ``_AT_HUB``, ``_ALOOF`` or ``_OPEN``.

        At threshold t, the symmetric difference of two similar sets is at most (1 - t) / t times
        their intersection. A set is ``_ALOOF`` if its unique shingles exceed half of that bound.
        """
        compute_shingles = partial(_shingle_list, width=self.width)
        unique_counts = (
            with_computed_columns(
                members.filter("NOT at_hub"),
                col("text"),
                compute_shingles,
                "set array<long>",
            )
            .select("cluster", "doc_id", explode("set").alias("shingle"))
            .groupBy("cluster", "shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
            .filter("n_holders = 1")
            .groupBy("doc_id")
            .count()
        )
        numerator, denominator, n_unique = *self.threshold.as_integer_ratio(), col(
            "count"
        )
        is_dissimilar = 2 * numerator * n_unique > (denominator - numerator) * (
            col("n_shingles") - n_unique
        )
        kind = when(col("at_hub"), _AT_HUB).when(is_dissimilar, _ALOOF).otherwise(_OPEN)
        with_counts = members.join(unique_counts, "doc_id", "left")
        return checkpoint_df(with_counts.select(*_MEMBER_COLUMNS, kind.alias("kind")))

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Hash each kind into separate blocks and verify the block pairs that may have matches."""
        kind = col("kind")
        bounds = array(lit(0), *accumulate(self._blocks_for(kind == k) for k in _KINDS))
        cluster_bounds = checkpoint_df(
            members.groupBy("cluster").agg(bounds.alias("bounds"))
        )
        start, stop, n_blocks = (
            get("bounds", index) for index in (kind, kind + 1, len(_KINDS))
        )
        assigned_block = start + pmod(xxhash64("doc_id"), stop - start)
        later_blocks = _range_array(
            when(kind == _OPEN, start).otherwise(stop), n_blocks
        )
        candidate_blocks = concat(_range_array(lit(0), start), later_blocks)
        tiles = transform(
            candidate_blocks, lambda block: sort_array(array(assigned_block, block))
        )
        with_bounds = join_lookup(
            members, cluster_bounds, ["cluster"], ["doc_id"]
        ).withColumn("n_blocks", n_blocks)
        return self._solved(with_bounds, tiles, is_hub=lit(False))
