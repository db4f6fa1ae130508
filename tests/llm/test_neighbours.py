import math

import numpy as np

from buycast.llm import voronoi
from buycast.llm.neighbours import JoinSizes, quantise_vectors, top_neighbours
from buycast.operators.frames import create_small_df


def brute_force_neighbours(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def run_neighbour_search(spark, rows, k, every=1, sizes=JoinSizes()):
    vectors = create_small_df(spark, rows, "vec_id long, vector array<long>")
    vectors = vectors.selectExpr("*", "1 AS cell", "1 AS score")
    queries = vectors.filter(f"vec_id % {every} = 0")
    return sorted(top_neighbours(queries, vectors, k, sizes).collect())


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 500 * np.eye(8, dtype=int)[rng.integers(8, size=n_vectors)]
    return centres + rng.integers(-9, 9, centres.shape)


def test_matches_brute_force_with_clusters_skew_and_ties(spark):
    scattered = np.random.default_rng(1).integers(-200, 200, (90, 8))
    vectors = [
        [0] * 8,
        *make_clustered_vectors(300).tolist(),
        *scattered.tolist(),
        *[[300, 300]] * 200,
    ]
    actual = run_neighbour_search(
        spark, enumerate(vectors), 7, every=3, sizes=JoinSizes(64, 25, 100)
    )
    assert actual == brute_force_neighbours(vectors, range(0, len(vectors), 3), 7)


def test_handles_few_candidates_large_scores_and_invalid_rows(spark):
    vectors = [[2**30 + 1, 3], [2**30 + 1, 2], [], [-5]]
    rows = [*enumerate(vectors), (3, [-5]), (None, [1]), (8, None), (9, [1, None])]
    assert run_neighbour_search(spark, rows, 20) == brute_force_neighbours(
        vectors, range(4), 20
    )
    assert (
        run_neighbour_search(spark, rows[:1], 20)
        == run_neighbour_search(spark, [], 20)
        == []
    )


def test_candidates_are_routed_only_to_groups_within_distance_bound():
    vectors = make_clustered_vectors(800)
    space = voronoi.SearchSpace(
        8, voronoi.norms(vectors).max(), voronoi.lift_queries(np.eye(8))
    )
    query_dists = voronoi.distances(voronoi.lift_queries(vectors), space.pivots)
    candidate_dists = voronoi.distances(
        voronoi.lift_candidates(vectors, space.longest), space.pivots
    )
    counts = np.bincount(query_dists.argmin(axis=1))
    radii = query_dists.min(axis=1).max()
    groups = voronoi.Groups.of(
        space, counts, radii, np.sort(candidate_dists, axis=0)[5], capacity=130
    )
    routed = {
        group_range.start: set(rows)
        for group_range, rows in groups.needs(candidate_dists)
    }
    assert groups.size == 8 and sum(map(len, routed.values())) <= len(vectors)
    for query, cell in zip(vectors, query_dists.argmin(axis=1), strict=True):
        assert set(np.argsort(vectors @ query)[-6:]) <= routed[groups.first_group[cell]]


def test_quantisation_rounds_down_and_skips_invalid_vectors(spark):
    rows = enumerate([[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf]])
    embeddings = create_small_df(spark, rows, "vec_id long, embedding array<float>")
    assert quantise_vectors(embeddings, 64).collect() == [(0, [32, -1])]
