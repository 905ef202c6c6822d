"""Seeded shuffles, train/test splits and data-parallel batch assignment.

Every random choice is a seeded MD5 key of the row's own id (``functions.keys``), so results
never depend on partitioning, row order or task retries, unlike ``randomSplit``/``rand``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import seeded_key, test_threshold
from .ordinal import with_position


def shuffle_rows(df: DataFrame, id_col: str, seed: int = 4, rank_col: str = "rank") -> DataFrame:
    """A repeatable pseudo-random order: ``rank`` is the position by (key(seed, id), id)."""
    keyed = df.withColumn("__key", seeded_key(seed, id_col))
    return with_position(keyed, ["__key", id_col], name=rank_col).drop("__key")


def split_train_test(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 4,
                     split_col: str = "split") -> DataFrame:
    """Disjoint, unstratified split: 'test' when key(seed, id) < floor(test_size * 2^32).

    A narrow projection: no shuffle, and each row's side depends on its id alone.
    """
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")
    side = F.when(seeded_key(seed, id_col) < F.lit(test_threshold(test_size)), F.lit("test")) \
        .otherwise(F.lit("train"))
    return df.withColumn(split_col, side)


def split_train_test_exact(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 4,
                           split_col: str = "split") -> DataFrame:
    """Exactly ceil(n * test_size) test rows: the first rows of the seeded order."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")
    n = df.count()
    n_test = math.ceil(n * test_size - 1e-9)
    ranked = shuffle_rows(df, id_col, seed, rank_col="__rank")
    return ranked.withColumn(
        split_col, F.when(F.col("__rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__rank")


def assign_batches(df: DataFrame, id_col: str, num_workers: int, batch_size: int = 100,
                   window: int = 5, seed: int = 5, number_col: str | None = None) -> DataFrame:
    """Give each row a worker ``shard``, a mini-batch number and a communication ``round``.

    shard = key(seed, id) mod num_workers; within a shard rows are numbered by (key, id),
    batch = n div batch_size and round = batch div window. The last partial batch is kept.
    With ``number_col`` the row's number n within its shard is kept too.
    """
    if num_workers < 1 or batch_size < 1 or window < 1:
        raise ValueError("num_workers, batch_size and window must be positive")
    keyed = df.withColumn("__key", seeded_key(seed, id_col)) \
        .withColumn("shard", (F.col("__key") % num_workers).cast("int"))
    # Keys are spread evenly, so equal ranges of them hold about as many rows.
    ranges = math.ceil(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / num_workers)
    place = F.col("shard") * ranges + F.shiftright(F.col("__key") * ranges, 32)
    numbered = with_position(
        keyed, ["__key", id_col], group_by=["shard"], name="__n", num_partitions=num_workers * ranges,
        partition=F.coalesce(place, F.lit(0)).cast("int"))
    batch = F.floor(F.col("__n") / batch_size).cast("bigint")
    out = (numbered.withColumn("batch", batch)
           .withColumn("round", F.floor(F.col("batch") / window).cast("bigint")))
    if number_col:
        out = out.withColumn(number_col, F.col("__n"))
    return out.drop("__key", "__n")


def preview(df: DataFrame, order_by: list[str], n: int = 100, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a fixed order, with their 0-based rank (a top-n, not a sort)."""
    top = df.orderBy(*order_by).limit(n)
    return with_position(top, order_by, name=rank_col, num_partitions=1) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def feature_dim(df: DataFrame, col: str = "features") -> int | None:
    """Width of the feature vectors, read from one row (None for an empty table)."""
    row = df.select(F.size(col)).limit(1).collect()
    return int(row[0][0]) if row else None


def select_model_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep only the columns training or scoring needs, before any Python step or cache."""
    return df.select(*cols)


def materialize(df: DataFrame, num_partitions: int, key: str | None = None) -> DataFrame:
    """Spread rows over ``num_partitions`` workers (by ``key`` when given) and pin them.

    The persisted copy spills to disk rather than failing, and a lost block is recomputed
    from the plan; ``count`` forces it once.
    """
    from pyspark import StorageLevel
    spread_df = df.repartition(num_partitions, key) if key else df.repartition(num_partitions)
    pinned = spread_df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned.count()
    return pinned
