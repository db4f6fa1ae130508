import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc

from buycast.functions.hashing import row_hash
from buycast.learning import blocks, boosting, lockstep, models, training_set
from buycast.learning.blocks import sampling_multiplier
from buycast.learning.fitting import fit_models, train
from buycast.learning.learners import Boosting, FitSpec, Forest
from buycast.learning.models import to_document
from buycast.learning.scoring import ModelSet
from buycast.learning.training_set import TrainingSet
from buycast.plans import training as queries
from buycast.presets import DEPTHWISE
from buycast.sources.tables import read_table
from tests import support

MAX_BINS = 12
RANDOMISED_LEARNERS = {
    "forest": Forest(trees=3, max_depth=3, class_weight="balanced"),
    "boosted": Boosting(rounds=5, max_depth=2, row_share=0.7, column_share=0.6),
}


def compute_brute_force_leaf_values(
    candidates, gradients, hessians, in_bag, params: Boosting, min_split_rows=0
):
    """Return each row's leaf value, choosing each split by exhaustive search over leaves and candidates."""

    def soft_threshold_gradient(rows):
        return math.copysign(
            max(abs(gradients[rows].sum()) - params.l1, 0), gradients[rows].sum()
        )

    def score(rows):
        return soft_threshold_gradient(rows) ** 2 / (hessians[rows].sum() + params.l2)

    def is_large_enough(rows):
        has_enough_rows = in_bag[rows].sum() >= params.min_leaf_rows
        return has_enough_rows and hessians[rows].sum() >= params.min_leaf_weight

    leaves = [(0, np.ones(len(gradients), bool))]
    while len(leaves) != params.max_leaves:
        valid_splits = [
            (
                score(rows & split_mask) + score(rows & ~split_mask) - score(rows),
                leaf_index,
                split_mask,
            )
            for leaf_index, (depth, rows) in enumerate(leaves)
            if depth < params.max_depth and in_bag[rows].sum() >= min_split_rows
            for split_mask in candidates
            if is_large_enough(rows & split_mask)
            and is_large_enough(rows & ~split_mask)
        ]
        gain, leaf_index, split_mask = max(
            valid_splits, key=lambda s: round(s[0], 9), default=(0, 0, None)
        )
        if gain <= params.min_gain + 1e-9:
            break
        depth, rows = leaves.pop(leaf_index)
        leaves += [(depth + 1, rows & ~split_mask), (depth + 1, rows & split_mask)]
    return sum(
        rows * -soft_threshold_gradient(rows) / (hessians[rows].sum() + params.l2)
        for _, rows in leaves
    )


@pytest.fixture(scope="module")
def rows(training, state):
    with TrainingSet(state.apply(training), state) as cached:
        yield cached


@pytest.fixture(scope="module")
def labels(awkward_dir):
    return support.filter_labelled(support.load_customers(awkward_dir)).purchase


@pytest.fixture(scope="module")
def candidates(awkward_dir, rows):
    customers = support.load_customers(awkward_dir)
    matrix = (
        support.features(support.filter_labelled(customers), customers).to_numpy().T
    )
    edges = rows.bins(MAX_BINS).edges
    threshold_masks = [
        matrix[i] > edge + 1e-12
        for i, feature_edges in enumerate(edges)
        for edge in feature_edges
    ]
    return threshold_masks + list(matrix[len(edges) :] == 1)


def fit_predict_probabilities(rows, training, learner, labels):
    learner = replace(learner, max_bins=MAX_BINS)
    model_set = ModelSet(rows.state, fit_models(rows, {"model": FitSpec(learner)}))
    return support.to_pandas_by_id(model_set.score(training, ["id"])).probability[
        labels.index
    ]


@pytest.mark.parametrize(
    "learner",
    [
        replace(DEPTHWISE, max_depth=3, min_leaf_weight=3, min_gain=0.7),
        Boosting(
            max_depth=5, max_leaves=7, min_leaf_rows=15, l1=0.6, class_weight=(1, 2.5)
        ),
    ],
    ids=["level by level", "best leaf first"],
)
def test_boosting_matches_brute_force(rows, training, candidates, labels, learner):
    learner = replace(learner, rate=0.3, rounds=3, row_share=1.0, column_share=1.0)
    y = labels.to_numpy()
    weight = np.where(
        y == 1, 1 if learner.class_weight == "none" else learner.class_weight[1], 1
    )
    margin = np.full(
        len(y), math.log(y.mean() / (1 - y.mean())) if learner.from_log_odds else 0.0
    )
    for _ in range(learner.rounds):
        p = 1 / (1 + np.exp(-margin))
        gradients = weight * (p - y)
        hessians = weight * p * (1 - p)
        margin += learner.rate * compute_brute_force_leaf_values(
            candidates, gradients, hessians, y >= 0, learner
        )
    actual = fit_predict_probabilities(rows, training, learner, labels)
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-margin)), atol=1e-5)


def test_forest_matches_brute_force_on_poisson_bootstrap_samples(
    rows, training, candidates, labels
):
    learner = Forest(
        trees=2, max_depth=3, max_features=None, min_leaf_rows=11, min_split_rows=90
    )
    hashed_df = training.select("id", row_hash(["id"], 0, "training").alias("lot"))
    row_hashes = (
        support.to_pandas_by_id(hashed_df)
        .lot[labels.index]
        .to_numpy()
        .astype(np.uint32)
    )
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    params = Boosting(max_depth=3, min_leaf_rows=11)
    tree_probabilities = []
    for tree in range(learner.trees):
        draws = row_hashes * np.uint32(sampling_multiplier(learner.seed, tree)) >> 16
        weights = np.searchsorted(poisson_cdf, (draws + 0.5) / 2**16)
        assert abs(weights.mean() - 1) < 0.15
        tree_probabilities.append(
            compute_brute_force_leaf_values(
                candidates, -weights * labels.values, weights, weights > 0, params, 90
            )
        )
    np.testing.assert_allclose(
        fit_predict_probabilities(rows, training, learner, labels),
        np.mean(tree_probabilities, axis=0),
    )


def test_truncated_models_match_independently_trained_models(rows):
    small_specs = {
        name: FitSpec(learner) for name, learner in RANDOMISED_LEARNERS.items()
    }
    variant_specs = {
        "deep": FitSpec(replace(RANDOMISED_LEARNERS["forest"], trees=5, max_depth=5)),
        "long": FitSpec(replace(RANDOMISED_LEARNERS["boosted"], rounds=7)),
        "other seed": FitSpec(replace(RANDOMISED_LEARNERS["boosted"], seed=1)),
        "all rows": FitSpec(replace(RANDOMISED_LEARNERS["boosted"], row_share=1.0)),
        "one draw": FitSpec(replace(RANDOMISED_LEARNERS["boosted"], redraw_every=5)),
    }
    standalone = fit_models(rows, small_specs)
    batched = fit_models(rows, small_specs | variant_specs)
    for name in small_specs:
        assert to_document(standalone[name]) == to_document(batched[name])
    assert len({str(to_document(model)) for model in batched.values()}) == len(batched)


def test_models_are_independent_of_partitioning_and_batching(
    training, state, monkeypatch
):
    expected = train(training, RANDOMISED_LEARNERS, state).to_document()
    monkeypatch.setattr(training_set, "_MAX_TASK_ROWS", 80)
    monkeypatch.setattr(training_set, "_CODES_BLOCK_ROWS", 37)
    monkeypatch.setattr(boosting, "_SPLITS_PER_REFRESH", 1)
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(lockstep, "MAX_SUMS_PER_PASS", 2000)
    monkeypatch.setattr(blocks, "MAX_FETCHED_SUMS", 1)
    assert (
        train(
            training.orderBy(desc("salary")), RANDOMISED_LEARNERS, state
        ).to_document()
        == expected
    )


def test_boosters_split_across_runs_match_single_run(rows, monkeypatch):
    learner = replace(RANDOMISED_LEARNERS["boosted"], rounds=3, max_bins=MAX_BINS)
    specs = {seed: FitSpec(replace(learner, seed=seed)) for seed in range(5)}
    monkeypatch.setattr(boosting, "_BOOSTERS_WORTH_A_RUN", 1)
    monkeypatch.setattr(boosting, "_SPLITS_PER_REFRESH", 1)

    def train_in_runs(n_runs):
        monkeypatch.setattr(TrainingSet, "passes_at_once", n_runs)
        return [to_document(model) for model in fit_models(rows, specs).values()]

    assert train_in_runs(3) == train_in_runs(1)


def test_boosting_recovers_from_full_cache_eviction(
    spark, training, state, monkeypatch
):
    monkeypatch.setattr(boosting, "_SPLITS_PER_REFRESH", 1)
    monkeypatch.setattr(blocks, "_UPDATES_PER_CHECKPOINT", 2)
    specs = [FitSpec(RANDOMISED_LEARNERS["boosted"])]
    with TrainingSet(state.apply(training), state) as rows:
        with boosting.BoostingRun(rows, specs) as run:
            expected = to_document(run.train()[0])
        with boosting.BoostingRun(rows, specs) as run:
            run.train(up_to=4)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
            assert to_document(run.train()[0]) == expected
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_boosting_reuses_bin_codes_and_caches_only_margins(rows, monkeypatch):
    monkeypatch.setattr(boosting, "_SPLITS_PER_REFRESH", 1)
    learner = replace(RANDOMISED_LEARNERS["boosted"], max_bins=MAX_BINS)
    with boosting.BoostingRun(rows, [FitSpec(learner)]) as run:
        run.train(up_to=3)
        cached_margins = run._blocks._cached.collect()
        assert run._blocks._rows is rows.codes(MAX_BINS)._cached
    assert sum(margins[0].nbytes for margins in cached_margins) == 4 * sum(
        rows.class_sizes["all"]
    )


def test_leaf_assignment_is_independent_of_routing_strategy(monkeypatch):
    rng = np.random.default_rng(0)
    values = rng.integers(8, size=(6, 5000))
    splits = [
        (
            int(rng.integers(new_leaf)),
            int(rng.integers(6)),
            int(rng.integers(7)),
            new_leaf % 5 == 0,
        )
        for new_leaf in range(1, 301)
    ]
    expected = models.route(values, splits)
    for n_full_scan_splits in (0, 300):
        monkeypatch.setattr(models, "_SWEPT_SPLITS", n_full_scan_splits)
        assert (models.route(values, splits) == expected).all()


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (queries.random_forest, {}),
        (queries.boosted_depthwise, {"rounds": 4}),
        (
            queries.boosted_leafwise,
            {"rounds": 6, "l2": 0.5, "class_weight": "unbalance"},
        ),
    ],
)
def test_tree_models_achieve_high_holdout_auc(
    spark, awkward_dir, labels, query, settings
):
    scored = support.to_pandas_by_id(query(spark, awkward_dir, **settings))
    holdout = scored[scored.split == "test"]
    unlabelled = scored[scored.source == "scoring"]
    assert len(holdout) == math.ceil(len(labels) / 4) and len(scored) == len(
        labels
    ) + len(unlabelled)
    assert support.auc(holdout.purchase, holdout.probability) > 0.85
    assert len(unlabelled) == 81 and unlabelled.purchase.isna().all()
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
