import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from buycast.llm.fingerprints import Fingerprinter, with_fingerprints
from buycast.operators.frames import create_small_df
from tests.llm import corpus


@pytest.mark.parametrize(
    "method", [Fingerprinter(), Fingerprinter(width=2, bins=128, bits=1)]
)
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, method):
    def make_pair(pair_id: int, size: int, n_shared: int) -> tuple:
        words = [
            f"{pair_id}-{size}-{i}"
            for i in range(2 * size - n_shared + method.width - 1)
        ]
        left = words[: size + method.width - 1]
        right = words[size - n_shared :]
        return (
            size,
            n_shared / (2 * size - n_shared),
            " ".join(left),
            " ".join(right).upper(),
        )

    cases = [(size, size * thirds // 3) for size in (3, 60, 900) for thirds in range(4)]
    rows = [make_pair(pair_id, *case) for case in cases for pair_id in range(15)]
    pairs = create_small_df(
        spark, rows, "size int, overlap double, one string, other string"
    )
    fingerprints = pairs.withColumns(
        {name: method.fingerprint(col(name)) for name in ("one", "other")}
    )
    similarity = method.likeness(col("one"), col("other")).alias("likeness")
    actual = fingerprints.select("size", "overlap", similarity).toPandas()
    for (_, jaccard), group in actual.groupby(["size", "overlap"]):
        assert group.likeness.mean() == pytest.approx(jaccard, abs=0.06)
        assert np.abs(group.likeness - jaccard).max() <= (0.3 if jaccard < 1 else 0)


def test_fingerprinting_handles_edge_cases(odd_docs, no_docs):
    actual = corpus.column(with_fingerprints(odd_docs.union(odd_docs)), "fingerprint")
    assert actual[::2] == actual[1::2] and {
        len(fingerprint) for fingerprint in actual
    } == {256}
    assert (
        len(set(actual[:6])) == 1
        and len(set(actual)) == len(corpus.EDGE_CASE_TEXTS) - 2
    )
    assert with_fingerprints(no_docs).collect() == []


def test_null_fingerprint_has_null_similarity(spark):
    similarity = Fingerprinter().likeness(lit("0" * 256), lit(None).cast("string"))
    assert spark.range(1).select(similarity).first() == (None,)
    with pytest.raises(ValueError, match="power of 2"):
        Fingerprinter(bins=100)
