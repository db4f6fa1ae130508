"""Chosen Path candidates for a set similarity join (Christiani, Pagh and Sivertsen, 2018).

Every document starts at the root of several independent trees. Each node samples 1 / threshold
signature positions on average and routes a document to one child per position, keyed by its
MinHash token at that position. Similar pairs share one child on average, while dissimilar pairs
are separated. Small nodes are compared exhaustively; oversized nodes are split again.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from buycast.llm.arrays import (
    pairs_in_runs,
    find_runs,
    hash_uint64,
    label_components,
    rebatch_by_key,
)
from buycast.llm.shingles import SIGNATURE_TOKENS
from buycast.operators.frames import union_by_name
from buycast.operators.lookups import join_lookup
from buycast.session import checkpoint_df

_LEVELS_PER_SHUFFLE = 5
_PIVOTS_PER_NODE = 32
_SAMPLES_PER_LEAF = 16
_DOCUMENTS_PER_STEP = 1024

_MEMBER_SCHEMA = "doc_id long, node long"
_RESULT_SCHEMA = "doc_id long, partner long, node long"


def required_tree_count(
    threshold: float, recall: float, depth: int = 2 * _LEVELS_PER_SHUFFLE
) -> int:
    """Return how many trees achieve ``recall`` at ``depth`` for pairs exactly at the threshold."""
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    collision_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * collision_prob
        collision_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def max_mismatches(threshold: float, miss_prob: float) -> int:
    """Return the mismatch limit a pair at the threshold exceeds with probability <= ``miss_prob``."""
    tail_prob, n = 0.0, SIGNATURE_TOKENS
    for mismatches in range(n, 0, -1):
        tail_prob += (
            math.comb(n, mismatches)
            * (1 - threshold) ** mismatches
            * threshold ** (n - mismatches)
        )
        if tail_prob > miss_prob:
            return mismatches
    return 0


def _decode_signatures(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_TOKENS
    )


def _expand_children(
    rows: np.ndarray, nodes: np.ndarray, tokens: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Descend one level. Sampling is seeded by node id, so it is consistent across tasks."""
    children = []
    for branch in range(math.ceil(1 / threshold)):
        hashes = hash_uint64(nodes + np.uint64(branch))
        is_sampled = (hashes >> 11) / 2**53 < 1 / threshold - branch
        sampled_tokens = tokens[rows[is_sampled], hashes[is_sampled] % SIGNATURE_TOKENS]
        children.append(
            (rows[is_sampled], hash_uint64(hashes[is_sampled] + sampled_tokens))
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*children, strict=True))


def _descend(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes each document reaches after descending ``_LEVELS_PER_SHUFFLE`` levels."""
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_STEP):
            chunk = batch.slice(start, _DOCUMENTS_PER_STEP)
            tokens = _decode_signatures(chunk["signature"])
            rows = np.repeat(np.arange(len(chunk)), chunk["nodes"].value_lengths())
            nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
            for _ in range(_LEVELS_PER_SHUFFLE):
                rows, nodes = _expand_children(rows, nodes, tokens, threshold)
            columns = [chunk["doc_id"].take(rows), nodes.view(np.int64)]
            yield pa.record_batch(columns, ["doc_id", "node"])


def _build_result_batch(ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Build a batch of documents with either a candidate ``partner`` or a ``node`` to expand."""
    nulls = pa.nulls(len(ids), pa.int64())
    return pa.record_batch({"doc_id": ids, "partner": nulls, "node": nulls} | columns)


def _compare_leaves(leaves: pa.Table, tolerance: int) -> pa.RecordBatch:
    """Compare all signatures within each leaf and return a spanning forest of the similar pairs."""
    tokens = _decode_signatures(leaves["signature"])
    ids, doc_indices = np.unique(leaves["doc_id"].to_numpy(), return_inverse=True)
    similar_pairs = [np.empty((2, 0), np.int64)]
    for left, right in pairs_in_runs(leaves["share"].to_numpy()):
        is_similar = (tokens[left] != tokens[right]).sum(
            axis=1, dtype=np.uint16
        ) <= tolerance
        similar_pairs.append(
            doc_indices[np.stack((left[is_similar], right[is_similar]))]
        )
    root_ids = ids[label_components(len(ids), *np.concatenate(similar_pairs, axis=1))]
    return _build_result_batch(ids[root_ids != ids], partner=root_ids[root_ids != ids])


def _process_oversized_node(shard: pa.Table, tolerance: int) -> pa.RecordBatch:
    """Link a shard's documents to one pivot, or mark their node for further splitting.

    Branching cannot split a node whose documents are mostly similar to one of them, so it stops
    there. Every shard of a node has the same pivots and therefore makes the same decision.
    """
    ids = shard["doc_id"].to_numpy()
    pivots = shard.filter(shard["signature"].is_valid())
    tokens = _decode_signatures(pivots["signature"])
    n_similar = ((tokens[:, None] != tokens).sum(axis=2) <= tolerance).sum(axis=1)
    if 2 * n_similar.max(initial=0) > len(pivots):
        return _build_result_batch(
            ids, partner=np.full(len(ids), pivots["doc_id"].to_numpy().min())
        )
    return _build_result_batch(ids, node=shard["node"].to_numpy())


def _process_shards(
    batches: Iterable[pa.RecordBatch], tolerance: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "share"):
        is_leaf = table["is_leaf"].to_numpy()
        yield _compare_leaves(table.filter(is_leaf), tolerance)
        oversized = table.filter(~is_leaf)
        for start, length in zip(
            *find_runs(oversized["share"].to_numpy()), strict=True
        ):
            yield _process_oversized_node(oversized.slice(start, length), tolerance)


def _find_shared_nodes(
    frontier: DataFrame, descend: Callable, leaf_size: int
) -> DataFrame:
    """Return ``doc_id``, ``node`` and shard index ``own_share``, dropping single-document leaves.

    A sample of documents is used to detect oversized nodes and estimate their ``size``. All
    documents can then be grouped in one shuffle, with each oversized node salted into
    ``n_shares`` shards of about ``leaf_size`` documents.
    """
    stride = max(leaf_size // _SAMPLES_PER_LEAF, 1)
    sample = frontier.filter(xxhash64("doc_id") % stride == 0).mapInArrow(
        descend, _MEMBER_SCHEMA
    )
    sizes = sample.groupBy("node").agg((count("*") * stride).alias("size"))
    oversized = checkpoint_df(sizes.filter(col("size") > leaf_size))
    return (
        join_lookup(
            frontier.mapInArrow(descend, _MEMBER_SCHEMA),
            oversized,
            ["node"],
            ["doc_id"],
        )
        .withColumn("n_shares", ceil(coalesce("size", lit(1)) / leaf_size))
        .withColumn("own_share", pmod(xxhash64("node", "doc_id"), "n_shares"))
        .withColumn("company", count("*").over(Window.partitionBy("node", "own_share")))
        .filter("company > 1 OR n_shares > 1")
    )


def _partition_by_shard(shared_nodes: DataFrame, signatures: DataFrame) -> DataFrame:
    """Repartition and sort by shard, keeping signatures only for leaf documents and pivots."""
    n_shards = col("n_shares")
    is_compared = (n_shards == 1) | (
        pmod(xxhash64("doc_id", "node"), "size") < _PIVOTS_PER_NODE
    )
    shards = when(is_compared, sequence(lit(0), n_shards - 1)).otherwise(
        array("own_share")
    )
    return (
        shared_nodes.join(signatures, "doc_id")
        .withColumn("share", explode(shards))
        .select(
            xxhash64("node", "share").alias("share"),
            "node",
            "doc_id",
            (n_shards == 1).alias("is_leaf"),
            when(is_compared, col("signature")).alias("signature"),
        )
        .repartition("share")
        .sortWithinPartitions("share")
    )


def find_candidate_edges(
    signatures: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return ``doc_id, partner`` edges connecting documents whose signatures may be similar.

    A node with n documents emits at most n edges rather than all pairs. A pair exactly at
    ``threshold`` is connected with probability ``recall`` even if it stays in oversized nodes for
    ten levels. Recall is much higher for pairs that are more similar or reach a leaf sooner.
    """
    roots = [
        xxhash64(lit(tree)) for tree in range(required_tree_count(threshold, recall))
    ]
    descend = partial(_descend, threshold=threshold)
    process_shards = partial(
        _process_shards, tolerance=max_mismatches(threshold, (1 - recall) / 100)
    )

    edges = []
    frontier = signatures.withColumn("nodes", array(*roots))
    while True:
        shards = _partition_by_shard(
            _find_shared_nodes(frontier, descend, leaf_size), signatures
        )
        results = checkpoint_df(shards.mapInArrow(process_shards, _RESULT_SCHEMA))
        edges.append(results.filter("partner IS NOT NULL").select("doc_id", "partner"))
        pending = results.filter("node IS NOT NULL")
        if not pending.count():
            return union_by_name(edges)
        pending_nodes = pending.groupBy("doc_id").agg(
            collect_set("node").alias("nodes")
        )
        frontier = pending_nodes.join(signatures, "doc_id")
