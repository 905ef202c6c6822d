"""Training state of large networks, merged on the executors.

Weights and moments are cut into chunks and kept as a table in the shared folder. In a round each
shard gets all chunks beside its rows, trains and hands on its changes by chunk; the changes of a
chunk meet in one task, which writes its next state. The driver gets counts and losses only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import delete_folder, scratch_path

_STATE = "chunk int, t bigint, params binary, m binary, v binary"
_STATS = "shards int, steps int, rows bigint, loss double, correct bigint"
_STATS_COLUMNS = ["shards", "steps", "rows", "loss", "correct"]


def _array(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, np.float64)


class SpreadState:
    """The state of one training run between its rounds."""

    def __init__(self, spark: SparkSession, params: np.ndarray, m: np.ndarray, v: np.ndarray, t: int,
                 chunk_size: int) -> None:
        self.spark = spark
        rows = [(i, int(t), *(x[at:at + chunk_size].astype(np.float64).tobytes()
                              for x in (params, m, v)))
                for i, at in enumerate(range(0, len(params), chunk_size))]
        self.path = scratch_path(spark, "weights")
        spark.createDataFrame(rows, _STATE).repartition(len(rows)).write.parquet(self.path)

    def _table(self) -> DataFrame:
        return self.spark.read.schema(f"{_STATE}, {_STATS}").parquet(self.path)

    def advance(self, rows: DataFrame, slots: list[int], train: Callable, shard_schema,
                merge: Callable) -> dict:
        """Run one round on ``rows``, which lie by slot, and merge it; returns counts and losses.

        ``train(state, rows)`` gives a shard's changes by chunk from (weights, moments, moments,
        steps so far), and ``merge(rows)`` the sum and mean moments of one chunk's changes.
        """
        state = self._table().select("chunk", "t", "params", "m", "v")

        def shard(rows: pa.Table, state: pa.Table) -> pa.Table:
            parts = state.sort_by("chunk").to_pylist()
            whole = [np.concatenate([_array(p[c]) for p in parts]).astype(np.float32)
                     for c in ("params", "m", "v")]
            return train((*whole, parts[0]["t"]), rows)

        def next_state(changes: pa.Table, state: pa.Table) -> pa.Table:
            part = sorted(changes.to_pylist(), key=lambda r: r["shard"])
            old = state.to_pylist()[0]
            delta, m, v = merge(part)
            steps = max(r["steps"] for r in part)
            return pa.Table.from_pylist([{
                "chunk": old["chunk"], "t": old["t"] + steps,
                "params": (_array(old["params"]) + delta).tobytes(), "m": m.tobytes(),
                "v": v.tobytes(), "shards": len(part), "steps": steps,
                **{c: sum(r[c] for r in part) for c in ("rows", "loss", "correct")}}], _ARROW)

        everywhere = state.withColumn("slot", F.explode(F.array(*[F.lit(s).cast("bigint")
                                                                  for s in slots])))
        present = rows.select("slot").distinct()
        changes = rows.groupBy("slot").cogroup(
            everywhere.join(present, "slot", "left_semi").repartition(len(slots), "slot").groupBy(
                "slot")).applyInArrow(shard, shard_schema)
        path = scratch_path(self.spark, "weights")
        changes.groupBy("chunk").cogroup(state.groupBy("chunk")).applyInArrow(
            next_state, f"{_STATE}, {_STATS}").write.parquet(path)
        delete_folder(self.spark, self.path)
        self.path = path
        return self._table().where("chunk = 0").select(*_STATS_COLUMNS).first().asDict()

    def collect(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Weights, both moments and the number of steps, on the driver."""
        rows = self._table().orderBy("chunk").collect()
        params, m, v = (np.concatenate([_array(r[c]) for r in rows]) for c in ("params", "m", "v"))
        return params, m, v, rows[0]["t"]


_ARROW = pa.schema([("chunk", pa.int32()), ("t", pa.int64()), ("params", pa.binary()),
                    ("m", pa.binary()), ("v", pa.binary()), ("shards", pa.int32()),
                    ("steps", pa.int32()), ("rows", pa.int64()), ("loss", pa.float64()),
                    ("correct", pa.int64())])
