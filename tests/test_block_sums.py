import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD

from buycast.learning import blocks
from buycast.session import ship_package


@pytest.mark.parametrize(
    "max_fetched", [2**22, 2**18], ids=["one slice", "several slices"]
)
def test_large_sums_are_compressed_and_collected_once(spark, monkeypatch, max_fetched):
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    monkeypatch.setattr(blocks, "MAX_FETCHED_SUMS", max_fetched)

    def accumulate(block, requests, sums):
        for acc in sums:
            acc += block * np.arange(len(acc))

    ship_package(spark)
    cached_blocks = blocks.Blocks(spark.sparkContext.parallelize(range(6), 6))
    sizes = [7, 100_000]
    totals = cached_blocks.total(
        accumulate, [SimpleNamespace(size=size) for size in sizes]
    )
    cached_blocks.release()
    assert [total.tolist() for total in totals] == [
        list(range(0, 15 * size, 15)) for size in sizes
    ]
    assert len(pickle.dumps(collected)) < 8 * sum(sizes) / 2


def test_small_sums_across_many_partitions_are_collected_once(spark, monkeypatch):
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )

    def accumulate(block, requests, sums):
        sums[0] += block

    ship_package(spark)
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    cached_blocks = blocks.Blocks(
        spark.sparkContext.parallelize([1] * n_partitions, n_partitions)
    )
    (total,) = cached_blocks.total(accumulate, [SimpleNamespace(size=5)])
    cached_blocks.release()
    assert total.tolist() == [n_partitions] * 5 and list(map(len, collected)) == [1]
