"""Seeded shuffles, splits, batch assignment and exact positions."""

import math

from pyspark.sql import functions as F

from pixelframe.functions.keys import seeded_key
from pixelframe.operators import sampling
from pixelframe.operators.ordinal import with_position


def _ids(spark, n, parts):
    return spark.range(n).repartition(parts).select(F.col("id").cast("string").alias("key"))


def test_shuffle_is_a_permutation_and_partition_independent(spark):
    a = sampling.shuffle_rows(_ids(spark, 3000, 3), "key", 4)
    b = sampling.shuffle_rows(_ids(spark, 3000, 11), "key", 4)
    ra = {r["key"]: r["rank"] for r in a.collect()}
    rb = {r["key"]: r["rank"] for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(3000))


def test_split_is_disjoint_complete_and_seeded(spark):
    df = _ids(spark, 5000, 7)
    s = sampling.split_train_test(df, "key", 0.2, 4)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert sum(counts.values()) == 5000
    assert 800 < counts["test"] < 1200
    again = sampling.split_train_test(_ids(spark, 5000, 2), "key", 0.2, 4)
    assert s.exceptAll(again).count() == 0


def test_exact_split_sizes(spark):
    df = spark.range(11392).select(F.col("id").cast("string").alias("key"))
    s = sampling.split_train_test_exact(df, "key", 0.2, 4)
    counts = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 9113, "test": 2279}


def test_exact_split_takes_the_head_of_the_shuffle(spark):
    df = _ids(spark, 1000, 4)
    s = sampling.split_train_test_exact(df, "key", 0.2, 4)
    order = sampling.shuffle_rows(df, "key", 4)
    head = {r["key"] for r in order.where(F.col("rank") < math.ceil(200)).collect()}
    assert {r["key"] for r in s.where("split = 'test'").collect()} == head


def test_assign_batches_numbers_each_shard_densely(spark):
    df = _ids(spark, 2345, 5)
    out = sampling.assign_batches(df, "key", num_workers=3, batch_size=100, window=5, seed=5)
    rows = out.collect()
    assert len(rows) == 2345
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    for shard, rs in by_shard.items():
        sizes = {}
        for r in rs:
            sizes[r["batch"]] = sizes.get(r["batch"], 0) + 1
            assert r["round"] == r["batch"] // 5
        full = sorted(sizes)
        assert full == list(range(len(full)))
        assert all(v == 100 for b, v in sizes.items() if b != full[-1])


def test_assign_batches_computes_its_input_once(spark):
    """It may be costly, such as photos to decode."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = _ids(spark, 500, 3).mapInArrow(count, "key string")
    rows = sampling.assign_batches(df, "key", num_workers=3, seed=5, number_col="n").withColumn(
        "order", seeded_key(5, "key")).collect()
    assert computed.value == len(rows) == 500
    for shard in range(3):
        own = sorted((r["order"], r["key"], r["n"]) for r in rows if r["shard"] == shard)
        assert [n for _, _, n in own] == list(range(len(own)))


def test_more_shards_than_rows(spark):
    df = _ids(spark, 3, 1)
    out = sampling.assign_batches(df, "key", num_workers=10, batch_size=100, window=5)
    assert out.count() == 3
    assert out.where("batch = 0 and round = 0").count() == 3


def test_positions_within_hot_group(spark):
    """One group holding most rows still gets exact dense positions."""
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 10).alias("g"),
        F.col("id"))
    out = with_position(df, ["id"], group_by=["g"], num_partitions=16).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["id"], r["position"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_preview_is_ordered_top_n(spark):
    df = _ids(spark, 500, 5)
    out = sampling.preview(df, ["key"], 100).orderBy("rank").collect()
    assert [r["key"] for r in out] == sorted(str(i) for i in range(500))[:100]
    assert [r["rank"] for r in out] == list(range(100))
