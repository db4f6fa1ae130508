"""Exact top-k inner product search using a Voronoi join (Lu, Shen, Chen and Ooi, 2012).

Queries are grouped by their nearest pivot. Each cell's radius and the distance from its pivot to
the k-th nearest candidate bound the distance to its queries' neighbours. Each candidate is
replicated only to the groups whose bounds include it, and a task scores one group against one
block of its candidates. If the vectors are not clustered, the bounds prune little and the join
degrades to a block nested loop join, with the same result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
)

from buycast.functions.hashing import row_hash
from buycast.llm.voronoi import Groups, SearchSpace, as_matrix, lift_queries, norms
from buycast.operators.frames import create_small_df
from buycast.session import checkpoint_df, ship_package

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_MAX_MATRIX_CELLS = 2**21
_INT64_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class JoinSizes:
    """Partitioning settings for the join. None of them affects the result."""

    max_pivots: int = 1024
    queries_per_group: int = 2048
    candidates_per_block: int = 8192


def quantise_vectors(
    vectors: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component x to floor(``scale`` * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = col(column).cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    quantised = transform(values, lambda x: floor(x * scale))
    return vectors.filter(is_finite).select("vec_id", quantised.alias("vector"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = forall("vector", lambda x: x.isNotNull()) & col("vec_id").isNotNull()
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return checkpoint_df(
        by_id.agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of a matrix with ``n_columns`` values per row."""
    max_rows = max(_MAX_MATRIX_CELLS // n_columns, 1)
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], space: SearchSpace
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, len(space.pivots)):
        distances = space.from_queries(batch["vector"])
        batch = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
        yield batch.append_column("distance", pa.array(distances.min(axis=1)))


def _closest_to_pivots(
    batches: Iterable[pa.RecordBatch], space: SearchSpace, count: int
) -> Iterator[pa.RecordBatch]:
    closest = np.empty((0, len(space.pivots)))
    for batch in _slice_batches(batches, len(space.pivots)):
        closest = np.vstack((closest, space.from_candidates(batch["vector"])))
        closest = np.sort(closest, axis=0)[:count]
    cells = np.tile(np.arange(len(space.pivots)), len(closest))
    yield pa.record_batch([cells, closest.ravel()], ["cell", "distance"])


def _summarise_cells(
    queries: DataFrame,
    candidates: DataFrame,
    space: SearchSpace,
    count: int,
    group_size: int,
) -> Groups:
    """Build query groups from each cell's size, radius and ``count`` closest candidates."""
    counts = np.zeros(len(space.pivots), np.int64)
    radii = np.zeros(len(space.pivots))
    for cell, *summary in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = summary
    closest = candidates.mapInArrow(
        partial(_closest_to_pivots, space=space, count=count),
        "cell long, distance double",
    )
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    kth_distances = np.full(len(space.pivots), np.inf)
    for cell, distance, _ in (
        closest.withColumn("n", rank).filter(col("n") == count).collect()
    ):
        kth_distances[cell] = distance
    return Groups.of(space, counts, radii, kth_distances, group_size)


def _count_needed(
    batches: Iterable[pa.RecordBatch], space: SearchSpace, groups: Groups
) -> Iterator[pa.RecordBatch]:
    candidate_counts = np.zeros(groups.size, np.int64)
    for batch in _slice_batches(batches, len(space.pivots)):
        for group_range, rows in groups.needs(space.from_candidates(batch["vector"])):
            candidate_counts[group_range.start] += len(rows)
    first_groups = np.flatnonzero(candidate_counts)
    yield pa.record_batch(
        [first_groups, candidate_counts[first_groups]], ["first_group", "needed"]
    )


def _replicate(
    batches: Iterable[pa.RecordBatch],
    space: SearchSpace,
    groups: Groups,
    n_blocks: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, len(space.pivots)):
        for group_range, rows in groups.needs(space.from_candidates(batch["vector"])):
            ids, vectors, id_hashes = batch.take(rows).columns
            blocks = id_hashes.to_numpy() % n_blocks[group_range.start]
            for group in group_range:
                columns = [np.full(len(rows), group), blocks, ids, vectors]
                yield pa.record_batch(columns, ["group", "block", "vec_id", "vector"])


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, max_norm: float
) -> np.ndarray:
    """Compute exact inner products, clamped to the int64 range.

    Doubles are exact only up to 2 ** 53, so scores that may be too large use Python integers.
    """
    if norms(queries).max() * max_norm < 2**52:
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    exact_scores = queries.astype(object) @ candidates.astype(object).T
    return exact_scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)


def _top_matches_in_block(
    queries: pa.Table, block: pa.Table, space: SearchSpace, count: int
) -> pa.Table:
    """Return each query's top ``count`` candidates in one block; ties go to smaller ids."""
    block, count = block.sort_by("vec_id"), min(count, len(block))
    ids = block["vec_id"].to_numpy()
    candidates = as_matrix(block["vector"], space.width)
    matches = [np.empty((3, 0), np.int64)]
    for batch in _slice_batches(queries.to_batches(), len(block)) if count else ():
        scores = _inner_products(
            as_matrix(batch["vector"], space.width), candidates, space.longest
        )
        cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
        above, tied = scores > cutoff, scores == cutoff
        max_ties = count - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        matches.append(
            [batch["vec_id"].to_numpy()[rows], ids[columns], scores[rows, columns]]
        )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _score_candidate_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    space: SearchSpace,
    count: int,
    sizes: JoinSizes,
) -> DataFrame:
    """Return scored pairs that form a superset of each query's top ``count`` matches."""
    cell_schema = "vec_id long, vector array<long>, cell long, distance double"
    queries = checkpoint_df(
        queries.mapInArrow(partial(_assign_cells, space=space), cell_schema)
    )
    groups = _summarise_cells(
        queries, candidates, space, count, sizes.queries_per_group
    )
    candidate_counts = candidates.mapInArrow(
        partial(_count_needed, space=space, groups=groups),
        "first_group long, needed long",
    )
    block_count = ceil(F.sum("needed") / sizes.candidates_per_block)
    n_blocks = dict(candidate_counts.groupBy("first_group").agg(block_count).collect())

    id_hash = row_hash(["vec_id"], 0, "block")
    candidate_tiles = candidates.withColumn("lot", id_hash).mapInArrow(
        partial(_replicate, space=space, groups=groups, n_blocks=n_blocks),
        "group long, block long, vec_id long, vector array<long>",
    )
    cells = enumerate(
        zip(groups.first_group.tolist(), groups.n_groups.tolist(), strict=True)
    )
    cell_layout = create_small_df(
        queries.sparkSession,
        [(cell, first, n_groups, n_blocks[first]) for cell, (first, n_groups) in cells],
        "cell long, first_group long, n_groups long, n_blocks long",
    )
    query_tiles = queries.join(broadcast(cell_layout), "cell").select(
        (col("first_group") + pmod(id_hash, "n_groups")).alias("group"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("block"),
        "vec_id",
        "vector",
    )
    tiles = query_tiles.groupBy("group", "block").cogroup(
        candidate_tiles.groupBy("group", "block")
    )
    return tiles.applyInArrow(
        lambda group, block: _top_matches_in_block(group, block, space, count),
        _MATCH_SCHEMA,
    )


def top_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: JoinSizes = JoinSizes()
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    Both inputs have ``vec_id`` and an integer ``vector``; the result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``. A query never matches its own id, ties go to the smaller id, and all
    candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded. Rows
    with a null id, vector or component are dropped, and duplicate ids keep their minimum vector.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_queries, query_dim = queries.agg(F.count("*"), F.max(size("vector"))).first()
    max_norm, dim = candidates.agg(
        F.max(sqrt(squared_norm)), F.max(size("vector"))
    ).first()
    if not n_queries or max_norm is None:
        return create_small_df(spark, [], _RESULT_SCHEMA)

    dim = max(dim, query_dim)
    n_pivots = min(4 * math.isqrt(n_queries), sizes.max_pivots)
    pivots = (
        queries.orderBy(row_hash(["vec_id"], 0, "pivots")).limit(n_pivots).toArrow()
    )
    space = SearchSpace(dim, max_norm, lift_queries(as_matrix(pivots["vector"], dim)))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        _score_candidate_pairs(queries, candidates, space, k + 1, sizes)
        .filter(col("query_id") != col("vec_id"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
