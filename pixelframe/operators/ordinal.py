"""Exact 0-based positions in a sort order, globally or within groups, without one big task.

An unpartitioned window sorts everything in one task, and a window partitioned by group
does the same for a hot group. Instead the rows are range-partitioned on (group, order)
keys, so one group may span many partitions; each row takes its index inside its partition
from ``monotonically_increasing_id`` after a sort within the partition; and a small table
of per-(partition, group) counts gives each partition's offset within the group. The only
wide step on the rows themselves is the range shuffle; the count table has at most
(partitions + groups) rows. The ranged rows are checkpointed once (into the shared
checkpoint folder) so the counts and the rows they are joined back to come from the same
materialised partitions, whatever the planner does with either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(df: DataFrame, order_by: Sequence[str | Column],
                  group_by: Sequence[str] = (), name: str = "position",
                  num_partitions: int | None = None, partition: Column | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row by ``order_by`` within its ``group_by`` group.

    Rows equal in every order key get distinct consecutive positions in an arbitrary order,
    so order keys should be unique unless such rows are interchangeable. ``partition`` is a row's
    partition, from 0 to ``num_partitions`` - 1, if that is known: it must not fall along the order of
    a group. Without it the rows are computed once more beforehand, to find ranges of equal size.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(group_by)
    keys = _cols(groups) + _cols(order_by)
    dealt = (df.repartitionByRange(num_partitions, *keys) if partition is None
             else df.repartitionById(num_partitions, partition))
    ranged = (
        dealt.sortWithinPartitions(*keys)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("__pid", *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first"))
    before = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid", *groups, "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    offsets = offsets.select(
        F.col("__pid").alias("__opid"), *[F.col(g).alias(f"__o_{g}") for g in groups],
        "__first", "__offset")
    cond = F.col("__pid") == F.col("__opid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__o_{g}"))
    return (
        ranged.join(offsets, on=cond, how="inner")
        .withColumn(name, (F.col("__offset") + F.col("__idx") - F.col("__first")).cast("bigint"))
        .drop("__pid", "__opid", "__idx", "__first", "__offset", *[f"__o_{g}" for g in groups])
    )
