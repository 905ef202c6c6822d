"""Exact centroid clustering of integer vectors, sharded by dimension.

Vectors are cut into packs of rows and each pack into blocks of columns. A round of Lloyd's
algorithm never holds whole centroids in a task:

1. A task with one block of a pack and the same columns of the centroids computes the block's
   share of every squared distance.
2. The shares of a pack are added over its blocks; the least sum gives each row its cluster, and
   the rows' values are summed per cluster.
3. Spark adds these sums over all packs, and each block of columns replaces its own slice of the
   centroids.

All arithmetic is in integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import written

#: Bytes of distances that a task holds for one pack.
PACK_BYTES = 8 << 20
_PACK = "pack bigint, block int, rows int, data binary, ids binary"


def _packed(array: np.ndarray) -> bytes:
    """Integers in the least width that holds them all, after a byte that tells the width."""
    for size in (1, 2, 4, 8):
        kind = np.dtype(f"i{size}")
        if not array.size or (array.min() >= np.iinfo(kind).min
                              and array.max() <= np.iinfo(kind).max):
            return bytes([size]) + array.astype(kind).tobytes()
    raise ValueError("values outside 64 bits")


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"i{data[0]}", offset=1).astype(np.int64).reshape(rows, -1)


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _blocks_of(k: int, width: int):
    """Cut vectors into packs and column blocks; the row numbers travel with block 0."""
    def run(batches):
        pack = TaskContext.get().partitionId() << 32
        step = max(1, min(4096, PACK_BYTES // (8 * k)))
        for batch in batches:
            if not len(batch):
                continue
            values = _matrix(batch.column("vector"))
            ids = batch.column("row").to_numpy()
            for start in range(0, len(ids), step):
                part, own = values[start:start + step], ids[start:start + step]
                for block, at in enumerate(range(0, values.shape[1], width)):
                    yield pa.RecordBatch.from_pylist([{
                        "pack": pack, "block": block, "rows": len(own),
                        "data": _packed(part[:, at:at + width]),
                        "ids": None if block else own.tobytes()}], pa.schema([
                            ("pack", pa.int64()), ("block", pa.int32()), ("rows", pa.int32()),
                            ("data", pa.binary()), ("ids", pa.binary())]))
                pack += 1
    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integers, exactly; in floating point where no sum can reach 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**53 else a @ b


def _shares(batches):
    """The share of one column block in the distance of every row to every centroid."""
    for batch in batches:
        shares = []
        for data, rows, flat, k in zip(*(batch.column(c).to_pylist() for c in (
                "data", "rows", "slice", "k"))):
            x, c = _unpacked(data, rows), np.array(flat, np.int64).reshape(k, -1)
            shares.append(_packed((x * x).sum(1)[:, None] - 2 * _products(x, c.T)
                                  + (c * c).sum(1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("pack", "block", "rows", "data", "ids")]
            + [pa.array(shares, pa.binary())],
            ["pack", "block", "rows", "data", "ids", "shares"])


def _nearest(table: pa.Table) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """(blocks in order, cluster, distance) of a pack; the first of equally near centroids wins."""
    blocks = sorted(table.to_pylist(), key=lambda r: r["block"])
    total = sum(_unpacked(b["shares"], b["rows"]) for b in blocks)
    cluster = total.argmin(1)
    return blocks, cluster, total[np.arange(len(total)), cluster]


def _sums(table: pa.Table) -> pa.Table:
    """Per cluster and block of a pack, the number of rows and the sum of each column."""
    blocks, cluster, _ = _nearest(table)
    order = np.argsort(cluster, kind="stable")
    found, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
    parts = []
    for b in blocks:
        sums = np.add.reduceat(_unpacked(b["data"], b["rows"])[order], starts)
        width = sums.shape[1]
        parts.append(pa.table({
            "block": pa.array(np.full(sums.size, b["block"]), pa.int32()),
            "cluster": pa.array(np.repeat(found, width), pa.int32()),
            "dim": pa.array(np.tile(np.arange(width), len(found)), pa.int32()),
            "total": pa.array(sums.ravel()), "n": pa.array(np.repeat(counts, width))}))
    return pa.concat_tables(parts)


def _assigned(table: pa.Table) -> pa.Table:
    blocks, cluster, distance = _nearest(table)
    return pa.table({"row": pa.array(np.frombuffer(blocks[0]["ids"], np.int64)),
                     "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})


def _shared(packs: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every pack's blocks beside each other, with their shares of the distances."""
    slices = centroids.groupBy("block").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("cluster", "slice"))),
                              lambda c: c["slice"])).alias("slice"),
        F.count(F.lit(1)).cast("int").alias("k"))
    return packs.join(slices, "block").mapInArrow(_shares, _PACK + ", shares binary").groupBy("pack")


def largest_value(dims: int) -> int:
    """The size up to which components keep squared distances within 64 bits."""
    return int((2**62 / max(dims, 1)) ** 0.5 / 2)


def cluster_vectors(points: DataFrame, dims: int, order: list[Column], k: int = 40,
                    rounds: int = 5, width: int = 32) -> tuple[DataFrame, DataFrame]:
    """Assign every row of ``points`` to one of ``k`` clusters of its ``vector``.

    The rows first in ``order`` are the first centroids. Each round assigns all rows to their
    nearest centroid, the one of least number on ties, and moves each centroid to the mean of its
    rows, rounded down; one without rows stays. Returns ``points`` without ``vector`` but with
    ``cluster`` and ``distance`` (squared), and the centroids as (cluster, centroid). Rows whose
    vector is null, has another length than ``dims``, has a null component or one beyond
    ``largest_value(dims)`` are left out. Fewer rows than ``k`` give as many clusters as rows.
    ``width`` is the number of columns of a block.
    """
    ship_package(points.sparkSession)
    limit = F.lit(largest_value(dims))
    good = (F.size("vector") == dims) & F.coalesce(F.forall(
        "vector", lambda x: x.isNotNull() & x.between(-limit, limit)), F.lit(False))
    seeded = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    rows = written(points.where(good).select(
        F.monotonically_increasing_id().alias("row"), F.struct(
            *[c for c in points.columns if c != "vector"]).alias("kept"),
        F.col("vector").cast("array<bigint>").alias("vector"), seeded.alias("seed")), "vectors")
    packs = written(rows.select("row", "vector").mapInArrow(_blocks_of(k, width), _PACK), "packs")
    first = rows.orderBy("seed", "vector", "row").limit(k).agg(F.array_sort(F.collect_list(
        F.struct("seed", "vector", "row"))).alias("seeds"))
    centroids = written(first.select(F.posexplode("seeds").alias("cluster", "seed")).select(
        "cluster", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.lit(dims), F.lit(width)),
            lambda i: F.slice("seed.vector", i, width))).alias("block", "slice")), "centroids")
    for _ in range(rounds):
        sums = _shared(packs, centroids).applyInArrow(
            _sums, "block int, cluster int, dim int, total bigint, n bigint")
        means = sums.groupBy("block", "cluster", "dim").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).select(
            "block", "cluster", "dim", F.expr("(total - pmod(total, n)) div n").alias("mean"))
        moved = means.groupBy("block", "cluster").agg(F.transform(F.array_sort(F.collect_list(
            F.struct("dim", "mean"))), lambda x: x["mean"]).alias("moved"))
        centroids = written(centroids.join(moved, ["block", "cluster"], "left").select(
            "cluster", "block", F.coalesce("moved", "slice").alias("slice")), "centroids")
    nearest = _shared(packs, centroids).applyInArrow(
        _assigned, "row bigint, cluster int, distance bigint")
    whole = centroids.groupBy("cluster").agg(F.flatten(F.transform(F.array_sort(F.collect_list(
        F.struct("block", "slice"))), lambda b: b["slice"])).alias("centroid"))
    return written(rows.join(nearest, "row").select("kept.*", "cluster", "distance"),
                   "clusters"), whole


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with its distances summed over each cluster and over all rows.

    Pass a written table, as ``cluster_vectors`` returns. Sums beyond 64 bits are null. One row per
    cluster is broadcast.
    """
    def total(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(38,0)"))

    own = assigned.groupBy("cluster").agg(total("distance").alias("own"))
    both = own.agg(F.collect_list(F.struct("cluster", "own")).alias("all"), total("own").alias(
        "every")).select(F.inline("all"), "every")
    return assigned.join(F.broadcast(both), "cluster").withColumns({
        "cluster_inertia": F.col("own").try_cast("bigint"),
        "inertia": F.col("every").try_cast("bigint")}).drop("own", "every")
