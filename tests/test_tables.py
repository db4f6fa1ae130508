from buycast.sources import tables


def test_repartitions_only_when_combined_table_size_is_small(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "stored_bytes", lambda *_: cores * 3 * 2**20)
    df = spark.range(0, 100, 1, 1)

    repartitioned_df = tables.repartition_if_small(df, "id", "data", "one")
    assert (
        repartitioned_df.rdd.getNumPartitions() == cores
        and sorted(repartitioned_df.collect()) == df.collect()
    )
    assert tables.repartition_if_small(df, "id", "data", "one", "other") is df
