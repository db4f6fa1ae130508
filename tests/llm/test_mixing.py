import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from buycast.llm.mixing import Mixture, mix_sources, plan_mixture
from buycast.llm.queries import MIXTURE
from buycast.operators import lookups
from buycast.operators.frames import create_small_df
from buycast.session import session_settings
from tests.llm import corpus

# In code point order, with null last.
SOURCES = ["", "B", "a", "empty", "ｚ", "\U0001d49c", None]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_capped_allocation(sizes: dict) -> dict:
    weights = dict(zip(SOURCES, cycle([3, 1, 2])))
    capped = {}
    while True:
        per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, w in weights.items()
            if w * per_weight > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [1, 30, 8, 0, 3, 20, 14], k=300)
    rows = [
        (n, corpus.prose(rng, rng.randint(0, 60)), None, s)
        for n, s in enumerate(sources)
    ]
    rows += [rows[0], (None, " a\tb\n", None, "B"), (-1, None, None, "empty")]
    return create_small_df(spark, rows, corpus.DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mixture(corpus.with_clashing_columns(docs), MIXTURE).collect()


def test_each_source_is_truncated_at_its_redistributed_target(plan):
    by_source = {
        source: [row for row in plan if row.source == source] for source in SOURCES
    }
    sizes = {
        source: sum(count_words(row.text) for row in rows)
        for source, rows in by_source.items()
    }
    assert len(plan) == 303
    for source, target in expected_capped_allocation(sizes).items():
        rows, offset = (
            sorted(by_source[source], key=lambda row: (row.offset, row.size)),
            0,
        )
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row.offset == offset
                and row.taken <= 2 * row.size == 2 * count_words(row.text)
            )
            offset += row.size
        epochs = [row.taken / row.size for row in rows if row.size]
        assert epochs == sorted(epochs, reverse=True)


@pytest.mark.parametrize(
    "lookup_bytes", [2**20, 0], ids=["few sources", "too many to broadcast"]
)
def test_word_counts_match_plan_regardless_of_partitioning(
    spark, docs, plan, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(lookups, "MAX_LOOKUP_BYTES", lookup_bytes)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        mixed = mix_sources(
            corpus.with_clashing_columns(docs.repartition(2)), MIXTURE
        ).collect()
    expected = Counter()
    actual = Counter()
    texts = {row.doc_id: row.text for row in plan}
    for row in plan:
        expected[row.doc_id] += row.taken
    for row in mixed:
        actual[row.doc_id] += count_words(row.text)
        assert texts[row.doc_id].startswith(row.text) and row.taken == "mine"
    assert actual == expected and {row.epoch for row in mixed} == {0, 1}


def test_budget_below_one_epoch_truncates_within_duplicate_rows(spark):
    rows = [(1, "one two three four", None, None)] * 5 + [(2, " ", None, None)]
    duplicates = create_small_df(spark, rows, corpus.DOCUMENT_SCHEMA)
    mixed = mix_sources(duplicates, Mixture(MIXTURE.weigh, scale=0.5)).collect()
    assert Counter(row.text for row in mixed) == {"one two three four": 2, "one two": 1}


def test_skips_unweighted_sources_and_respects_max_epochs(docs):
    def weight_only_source_a(sources):
        return sources.withColumn("weight", when(col("source") == "a", 1))

    actual = plan_mixture(
        docs, Mixture(weight_only_source_a, scale=9, max_epochs=3)
    ).collect()
    assert all(row.taken == 3 * row.size * (row.source == "a") for row in actual)


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, MIXTURE).collect() == []
