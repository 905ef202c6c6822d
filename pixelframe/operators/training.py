"""Data-parallel training of the convolutional classifier with synchronous merged rounds.

The scheme is accumulated gradient normalisation made synchronous, so runs are repeatable
and safe under task retries:

1. Every training row gets a worker ``shard``, a mini-batch and a communication ``round``
   (``sampling.assign_batches``).
2. In each round every shard runs up to ``window`` local Adam steps on its mini-batches of that
   round, from the same weights and Adam state, and hands on its weight change and moments.
3. The changes are merged in shard order. By default (``merge_on='workers'``) the workers stay in
   one barrier stage for many epochs and merge for themselves through files in the shared folder
   (``worker_stage``): a round starts no Spark job. This needs a folder that Python tasks can reach,
   and a cluster without dynamic allocation. Elsewhere each round can be a Spark job over persisted
   rows: with ``merge_on='driver'`` the driver merges, with ``'executors'`` the executors do, chunk
   by chunk (``spread_state``), for networks too large for it. The result is the same.
   ``combine='sum'`` (default) adds every shard's whole change, so with synchronous rounds a
   round is worth as many Adam steps as sequential training over the same mini-batches;
   ``combine='normalized'`` adds the sum over shards of ``change / steps`` (the accumulated
   gradient normalisation rule, which moves the centre about one step per shard and round);
   ``combine='mean'`` adds the row-weighted mean change. Moments are averaged.
4. One log row per (epoch, round) records the shards and rows that took part; the number of
   merged updates is the number of contributing (shard, round) pairs. With a state folder,
   weights, optimiser state and log are saved after every ``checkpoint_every`` rounds, and a
   restarted run resumes after the last saved round, so no round is lost or trained twice.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import network as nw
from . import worker_stage
from .layers import MINI_BATCH, Network, features_matrix
from ..session import delete_folder, ensure_checkpoint_dir, full_path, scratch_path, ship_package
from .sampling import assign_batches
from .spread_state import SpreadState


@dataclass
class TrainConfig:
    num_workers: int = 3
    window: int = 5
    batch_size: int = 100
    epochs: int = 50
    learning_rate: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    init_seed: int = 4
    shard_seed: int = 5
    combine: str = "sum"
    scale: float = 250.0
    checkpoint_every: int | None = None
    chunk_size: int = 1 << 20
    #: Rounds of a single worker that run in one job if the driver merges.
    rounds_per_job: int = 20
    #: Where the workers' changes meet. 'workers' takes one job for many epochs, the others one for
    #: each round; of these 'driver' is quicker for small networks and 'executors' spares the driver.
    merge_on: str = "workers"

    def __post_init__(self):
        if self.merge_on not in ("workers", "driver", "executors"):
            raise ValueError("merge_on must be 'workers', 'driver' or 'executors'")
        if self.combine not in ("sum", "normalized", "mean"):
            raise ValueError("combine must be 'sum', 'normalized' or 'mean'")
        if min(self.num_workers, self.window, self.batch_size, self.epochs) < 1:
            raise ValueError("workers, window, batch size and epochs must be positive")


@dataclass
class TrainResult:
    network: Network
    round_log: list[dict] = field(default_factory=list)
    history: list[dict] = field(default_factory=list)
    training_seconds: float = 0.0
    train_rows: int = 0
    prepare_seconds: float = 0.0

    @property
    def updates(self) -> int:
        return int(sum(r["shards"] for r in self.round_log))


#: Noise values for an example from which drawing them beside the training pays.
NOISE_AHEAD = 32
#: Noise values that are drawn together, so that small mini-batches do not wait for each other's.
NOISE_TOGETHER = 1 << 18


def adam_step(params, m, v, t, grad, cfg: TrainConfig):
    """One Adam update (Kingma and Ba), in float64 state; returns new params, m, v."""
    m = cfg.beta1 * m
    m += (1.0 - cfg.beta1) * grad
    v = cfg.beta2 * v
    square = grad * grad
    square *= 1.0 - cfg.beta2
    v += square
    # Both moments' corrections for their start at zero are numbers, so they need no pass of their own.
    change = np.sqrt(v)
    change *= 1.0 / math.sqrt(1.0 - cfg.beta2 ** t)
    change += cfg.epsilon
    np.divide(m, change, out=change)
    change *= cfg.learning_rate / (1.0 - cfg.beta1 ** t)
    return params - change, m, v


def round_rng(cfg: TrainConfig, epoch: int, rnd: int, shard: int) -> np.random.Generator:
    """The source of a shard's noise in one round."""
    seed = [cfg.init_seed, epoch, rnd, shard]
    # The same seed as the list, taken in half the time.
    return np.random.default_rng(np.array(seed, np.uint32) if max(seed) < 1 << 32 else seed)


@cache
def _noise_thread() -> ThreadPoolExecutor:
    return ThreadPoolExecutor(1)


def _first_examples(coming: Iterator[tuple[np.random.Generator, int]], least: int):
    """The next mini-batches, until they have ``least`` examples."""
    for rng, count in coming:
        yield rng, count
        least -= count
        if least <= 0:
            return


def _noise_ahead(spec: Network, coming: Iterable[tuple[np.random.Generator, int]]):
    """The dropout noise of each mini-batch of ``coming``, (its source, its number of examples).

    While some mini-batches are trained on, the noise of the next ones is drawn.
    """
    def draw(some):
        return [noise for (rng, count), same in groupby(some)
                for noise in nw.training_noise(spec.layers, count, rng, len(list(same)))]

    coming = iter(coming)
    values = sum(math.prod(layer.in_shape) for layer in spec.layers if layer.rate)
    if values < NOISE_AHEAD:
        for one in coming:
            yield from draw([one])
        return
    drawn = None
    while some := list(_first_examples(coming, NOISE_TOGETHER // max(1, values))):
        drawn, now = _noise_thread().submit(draw, some), drawn
        if now:
            yield from now.result()
    if drawn:
        yield from drawn.result()


def _training_pass(spec: Network, count: int) -> nw.TrainingPass:
    """The pass for mini-batches of ``count`` examples; a network keeps its last two."""
    kept = spec.__dict__.setdefault("passes", {})
    if count not in kept:
        if len(kept) > 1:
            kept.pop(next(iter(kept)))
        kept[count] = nw.TrainingPass(spec.layers, count)
    return kept[count]


def local_steps(spec: Network, params, m, v, t0, batches, cfg: TrainConfig, rng=None, noise=None):
    """Run Adam over ``batches`` (list of (x, labels)) from the central state.

    ``noise`` gives the dropout noise of one mini-batch after another; without it, ``rng`` draws it.
    Returns (delta, m, v, steps, rows, loss_sum, correct).
    """
    start = p = params.astype(np.float64)
    m = m.astype(np.float64)
    v = v.astype(np.float64)
    found = []
    noise = noise or _noise_ahead(spec, [(rng, len(labels)) for _, labels in batches])
    for step, (x, labels) in enumerate(batches, start=1):
        one = _training_pass(spec, len(labels))
        one.params[:] = p
        found.append(one.forward(x, next(noise)))
        p, m, v = adam_step(p, m, v, t0 + step, one.backward(found[-1], labels).astype(np.float64), cfg)
    labels = np.concatenate([labels for _, labels in batches])
    loss, correct = nw.loss_and_correct(np.concatenate(found, axis=1), labels)
    return p - start, m, v, len(batches), len(labels), loss, correct


_SHARD_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType()), T.StructField("shard", T.IntegerType()),
    T.StructField("round", T.LongType()),
    T.StructField("steps", T.IntegerType()), T.StructField("rows", T.LongType()),
    T.StructField("loss", T.DoubleType()), T.StructField("correct", T.LongType()),
    T.StructField("delta", T.BinaryType()),
    T.StructField("m", T.BinaryType()),
    T.StructField("v", T.BinaryType()),
])

def _mini_batches(table, spec: Network, cfg: TrainConfig):
    """Split one shard's rows (sorted by round, batch) into {round: [(x, labels), ...]}."""
    width = int(np.prod(spec.input_shape))
    x_all = features_matrix(table.column("features").combine_chunks(), width)
    if cfg.scale != 1.0:
        x_all = (x_all.astype(np.float64) / cfg.scale).astype(np.float32)
    x_all = x_all.reshape((len(x_all),) + spec.input_shape)
    labels = np.asarray(table.column("label").to_numpy(), dtype=np.int64)
    rounds = np.asarray(table.column("round").to_numpy())
    batch_ids = np.asarray(table.column("batch").to_numpy())
    cuts = np.flatnonzero((np.diff(batch_ids) != 0) | (np.diff(rounds) != 0)) + 1
    bounds = np.concatenate([[0], cuts, [len(batch_ids)]]).astype(int)
    out: dict[int, list] = {}
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b > a:
            out.setdefault(int(rounds[a]), []).append((x_all[a:b], labels[a:b]))
    return out


def _shard_fn(spec: Network, state_bc, cfg: TrainConfig, epoch: int):
    """Local Adam steps of one shard over the rounds present in its rows.

    With several rounds in one call (only when the merge is the identity, one shard with the
    'sum' or 'mean' rule) the shard carries its state from round to round itself; each round
    emits a stats row (chunk -1) and the final state is emitted in chunks.
    """
    def run(key, table):
        shard = int(table.column("shard")[0].as_py())
        params, m, v, t = state_bc.value
        table = table.sort_by([("round", "ascending"), ("batch", "ascending"),
                               ("seq", "ascending")])
        per_round = _mini_batches(table, spec, cfg)
        local = spec.copy_spec()
        p32 = np.asarray(params, np.float32)
        start = p32.astype(np.float64)
        out = {k: [] for k in ("chunk", "shard", "round", "steps", "rows", "loss", "correct",
                               "delta", "m", "v")}

        def emit(chunk, rnd, steps, rows, loss, correct, delta=None, mm=None, vv=None):
            for k, val in (("chunk", chunk), ("shard", shard), ("round", rnd), ("steps", steps),
                           ("rows", rows), ("loss", loss), ("correct", correct),
                           ("delta", delta), ("m", mm), ("v", vv)):
                out[k].append(val)

        total_steps = total_rows = total_correct = 0
        total_loss = 0.0
        for rnd in sorted(per_round):
            rng = round_rng(cfg, epoch, rnd, shard)
            delta, m, v, steps, rows, loss, correct = local_steps(
                local, p32, m, v, t, per_round[rnd], cfg, rng)
            p32 = (p32.astype(np.float64) + delta).astype(np.float32)
            t += steps
            total_steps += steps
            total_rows += rows
            total_loss += loss
            total_correct += correct
            if len(per_round) > 1:
                emit(-1, rnd, steps, rows, loss, correct)
        delta = p32.astype(np.float64) - start
        contrib = contribution(cfg.combine, delta, total_steps, total_rows)
        only = next(iter(per_round)) if len(per_round) == 1 else -1
        for c, lo in enumerate(range(0, len(params), cfg.chunk_size)):
            hi = min(len(params), lo + cfg.chunk_size)
            emit(c, only, total_steps, total_rows, total_loss, total_correct,
                 _bytes(contrib[lo:hi]), _bytes(m[lo:hi]), _bytes(v[lo:hi]))
        return pa.Table.from_pydict({
            "chunk": pa.array(out["chunk"], pa.int32()), "shard": pa.array(out["shard"], pa.int32()),
            "round": pa.array(out["round"], pa.int64()),
            "steps": pa.array(out["steps"], pa.int32()), "rows": pa.array(out["rows"], pa.int64()),
            "loss": pa.array(out["loss"], pa.float64()), "correct": pa.array(out["correct"], pa.int64()),
            "delta": pa.array(out["delta"], pa.binary()),
            "m": pa.array(out["m"], pa.binary()),
            "v": pa.array(out["v"], pa.binary()),
        })
    return run


def contribution(combine: str, delta: np.ndarray, steps: int, rows: int) -> np.ndarray:
    """What a shard adds to the merge for its weight change."""
    if combine == "normalized":
        return delta / max(steps, 1)
    return delta * rows if combine == "mean" else delta


def _bytes(values: np.ndarray) -> bytes:
    """Wire format of changes and moments: float32 bytes (merges add them in float64)."""
    return np.ascontiguousarray(values, dtype=np.float32).tobytes()


def _vector(blob) -> np.ndarray:
    return np.frombuffer(blob, dtype=np.float32).astype(np.float64)


def merge_shards(combine: str, deltas, ms, vs, rows):
    """Merged change and moments from arrays with a row for each shard, in shard order."""
    delta, m, v = (np.add.reduce(x, axis=0, dtype=np.float64) for x in (deltas, ms, vs))
    if combine == "mean":
        delta /= max(float(np.sum(rows)), 1.0)
    if len(ms) > 1:
        m /= len(ms)
        v /= len(ms)
    return delta, m, v


def _merge_chunk(part: list, combine: str):
    """Merged change and moments of one chunk from its shards' rows, in shard order."""
    return merge_shards(combine, *(np.stack([_vector(r[c]) for r in part])
                                   for c in ("delta", "m", "v")),
                        np.array([r["rows"] for r in part], np.float64))


def _merged(rows, combine: str) -> list[dict]:
    """One row per chunk of the model, merged over the shards."""
    by_chunk: dict[int, list] = {}
    for r in rows:
        if r["chunk"] >= 0:
            by_chunk.setdefault(r["chunk"], []).append(r)
    merged = []
    for chunk in sorted(by_chunk):
        part = sorted(by_chunk[chunk], key=lambda r: r["shard"])
        delta, m_mean, v_mean = _merge_chunk(part, combine)
        merged.append({"chunk": chunk, "shards": len(part),
                       "steps": max(r["steps"] for r in part),
                       "rows": int(sum(r["rows"] for r in part)),
                       "loss": float(sum(r["loss"] for r in part)),
                       "correct": int(sum(r["correct"] for r in part)),
                       "delta": delta, "m": m_mean, "v": v_mean})
    return merged


def shard_slots(spark, num_workers: int) -> dict[int, int] | None:
    """For each shard s, an integer whose Spark hash puts it in partition s of ``num_workers``.

    Hash partitioning of the shard numbers themselves collides (two shards in one task,
    run one after the other); partitioning on these slot values gives every shard its own
    task. Found with a small Spark query, as Spark's own hash decides the partition.
    """
    found: dict[int, int] = {}
    span = num_workers * 64
    cands = spark.range(span).select(
        "id", F.pmod(F.hash("id"), F.lit(num_workers)).alias("p")).collect()
    for r in cands:
        found.setdefault(int(r["p"]), int(r["id"]))
    return found if len(found) == num_workers else None


def assigned_rows(examples: DataFrame, id_col: str, cfg: TrainConfig, features_col: str,
                  label_col: str) -> DataFrame:
    """Every row with its shard, round, mini-batch and place in the shard."""
    return assign_batches(
        examples.select(id_col, F.col(features_col).alias("features"),
                        F.col(label_col).cast("int").alias("label")),
        id_col, cfg.num_workers, cfg.batch_size, cfg.window, cfg.shard_seed, number_col="seq").select(
        "shard", "round", "batch", "seq", "label", "features")


def prepare_training_table(examples: DataFrame, id_col: str, cfg: TrainConfig,
                           features_col: str = "features", label_col: str = "label") -> DataFrame:
    """Shard, batch and round every row, cut lineage, then partition by round and persist.

    The checkpoint (in the shared checkpoint folder) holds the ranked rows; the persisted
    table above it is range-partitioned and sorted by round, so a round finds its rows in one
    place. ``slot`` is the column that sends each shard to a task of its own.
    """
    spark = examples.sparkSession
    # assign_batches has already checkpointed the ranked rows; recomputing from there is a
    # scan plus a broadcast join, so no second checkpoint is taken.
    saved = assigned_rows(examples, id_col, cfg, features_col, label_col)
    slots = shard_slots(spark, cfg.num_workers)
    if slots:
        lookup = F.create_map(*[x for s, v in sorted(slots.items()) for x in (F.lit(s), F.lit(v))])
        saved = saved.withColumn("slot", lookup[F.col("shard")].cast("bigint"))
    else:
        saved = saved.withColumn("slot", F.col("shard").cast("bigint"))
    table = (saved.repartitionByRange("round")
             .sortWithinPartitions("round", "slot", "batch", "seq")
             .persist(StorageLevel.MEMORY_AND_DISK))
    table.count()
    return table


#: Bytes of features that a worker keeps at hand for the coming rounds.
STRETCH_BYTES = 256 << 20


class RoundRows:
    """The rows of one round after another, each shard's in a partition of its own.

    A stretch of rounds is partitioned by shard and persisted, so its rounds need no shuffle, and a
    worker never holds more than the stretch. A run that fits into one keeps it for all epochs.
    """

    def __init__(self, table: DataFrame, cfg: TrainConfig, width: int):
        self.table, self.num_workers = table, cfg.num_workers
        self.length = max(1, STRETCH_BYTES // (4 * width * cfg.batch_size * cfg.window))
        self.first, self.last, self.kept = 0, -1, None

    def rows(self, first: int, last: int) -> DataFrame:
        """The rows of the rounds ``first`` to ``last``."""
        if first < self.first or last > self.last:
            self.close()
            self.first, self.last = first, max(last, first + self.length - 1)
            self.kept = self.table.where(F.col("round").between(self.first, self.last)).repartition(
                self.num_workers, "slot").sortWithinPartitions("round", "batch", "seq").persist(
                StorageLevel.MEMORY_AND_DISK)
        return self.kept.where(F.col("round").between(first, last))

    def close(self) -> None:
        if self.kept is not None:
            self.kept.unpersist()


_STATE_SCHEMA = ("epoch int, round bigint, t bigint, params binary, m binary, v binary, "
                 "log string, history string, seen string")


def _save_state(spark, state_dir: str, epoch: int, rnd: int, t: int, params, m, v, log, history,
                seen):
    """Add a state; ``log`` and ``history`` hold what is new since the one before."""
    row = (int(epoch), int(rnd), int(t), params.astype(np.float64).tobytes(),
           m.astype(np.float64).tobytes(), v.astype(np.float64).tobytes(),
           json.dumps(log), json.dumps(history), json.dumps(seen))
    spark.createDataFrame([row], _STATE_SCHEMA).write.mode("append").parquet(state_dir)


def load_state(spark, state_dir: str):
    """The last saved (epoch, round) state of a run, or None when nothing was saved."""
    try:
        df = spark.read.schema(_STATE_SCHEMA).parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    r = df.orderBy(F.col("epoch").desc(), F.col("round").desc()).first()
    if r is None:
        return None
    parts = df.select("epoch", "round", "log", "history").orderBy("epoch", "round").collect()
    # A state that took another's place may stand beside it, if the run was stopped just then.
    log = {(x["epoch"], x["round"]): x for part in parts for x in json.loads(part["log"])}
    history = {x["epoch"]: x for part in parts for x in json.loads(part["history"])}
    return {
        "epoch": r["epoch"], "round": r["round"], "t": r["t"],
        "params": np.frombuffer(r["params"], np.float64).copy(),
        "m": np.frombuffer(r["m"], np.float64).copy(),
        "v": np.frombuffer(r["v"], np.float64).copy(),
        "log": list(log.values()),
        "history": list(history.values()),
        "seen": json.loads(r["seen"]),
    }


class StopTraining(Exception):
    """Raised when a run is stopped on purpose after a given number of rounds."""


def train(examples: DataFrame, spec: Network, cfg: TrainConfig, id_col: str = "id",
          features_col: str = "features", label_col: str = "label",
          validation: DataFrame | None = None, train_eval: DataFrame | None = None,
          state_dir: str | None = None, stop_after_rounds: int | None = None) -> TrainResult:
    """Train ``spec`` (layer kinds and sizes; weights are fresh, seeded) on ``examples``.

    ``validation`` / ``train_eval`` (rows with ``features_col`` and ``label_col``) are scored
    after every epoch with dropout off and give the history's val_* and loss/accuracy
    columns; without ``train_eval`` the training loss and accuracy are those seen during the
    epoch, with dropout active. ``state_dir`` enables saving and resuming.
    """
    spark = examples.sparkSession
    sc = spark.sparkContext
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    if cfg.merge_on == "workers":
        return _train_on_workers(examples, spec, cfg, id_col, features_col, label_col, validation,
                                 train_eval, state_dir, stop_after_rounds)
    bare = spec.copy_spec()
    started = time.perf_counter()
    table = prepare_training_table(examples, id_col, cfg, features_col, label_col)
    prepared_at = time.perf_counter()
    at_hand = RoundRows(table, cfg, int(np.prod(spec.input_shape)))
    # Evaluation sets are scored after every epoch: materialise them once.
    if validation is not None:
        validation = validation.select(features_col, label_col).checkpoint(eager=True)
    if train_eval is not None:
        train_eval = train_eval.select(features_col, label_col).checkpoint(eager=True)
    try:
        schedule = {r["round"]: (r["shards"], r["rows"]) for r in table.groupBy("round").agg(
            F.count_distinct("shard").alias("shards"), F.count(F.lit(1)).alias("rows")).collect()}
        if not schedule:
            raise ValueError("cannot train on an empty table")
        net = spec.copy_spec()
        nw.glorot_init(net.layers, cfg.init_seed)
        params = nw.get_params(net.layers).astype(np.float64)
        m = np.zeros_like(params)
        v = np.zeros_like(params)
        t = 0
        log: list[dict] = []
        history: list[dict] = []
        start_epoch, start_round = 1, 0
        nothing = resumed = {"loss": 0.0, "correct": 0, "rows": 0}
        if state_dir is not None:
            saved = load_state(spark, state_dir)
            if saved is not None:
                params, m, v, t = saved["params"], saved["m"], saved["v"], saved["t"]
                log, history = saved["log"], saved["history"]
                start_epoch, start_round = saved["epoch"], saved["round"] + 1
                if start_round > max(schedule):
                    start_epoch, start_round = start_epoch + 1, 0
                else:
                    resumed = saved["seen"]
        logged, told = len(log), len(history)
        rounds = sorted(schedule)
        # With one shard and the 'sum' or 'mean' rule the merge is the identity, so several
        # rounds can run in one job without changing any result.
        spread = SpreadState(spark, params, m, v, t, cfg.chunk_size) \
            if cfg.merge_on == "executors" else None
        slots = list((shard_slots(spark, cfg.num_workers) or {
            s: s for s in range(cfg.num_workers)}).values())
        alone = (cfg.num_workers == 1 and cfg.combine in ("sum", "mean") and spread is None
                 and not (state_dir is not None and cfg.checkpoint_every))
        per_job = cfg.rounds_per_job if alone else 1
        done = 0
        for epoch in range(start_epoch, cfg.epochs + 1):
            seen = dict(resumed if epoch == start_epoch else nothing)
            pending = [r for r in rounds if not (epoch == start_epoch and r < start_round)]
            for group in (pending[i:i + per_job] for i in range(0, len(pending), per_job)):
                round_started = time.perf_counter()
                rows = at_hand.rows(group[0], group[-1])
                if spread is not None:
                    head = spread.advance(
                        rows, slots, lambda state, rows: _shard_fn(
                            bare, SimpleNamespace(value=state), cfg, epoch)(None, rows),
                        _SHARD_SCHEMA, lambda part: _merge_chunk(part, cfg.combine))
                else:
                    state_bc = sc.broadcast((params.astype(np.float32), m.astype(np.float32),
                                             v.astype(np.float32), t))
                    collected = rows.groupBy("slot").applyInArrow(
                        _shard_fn(bare, state_bc, cfg, epoch), _SHARD_SCHEMA).collect()
                    merged = _merged(collected, cfg.combine)
                    state_bc.unpersist()
                    if not merged:
                        continue
                    params = params + np.concatenate([r["delta"] for r in merged])
                    m = np.concatenate([r["m"] for r in merged])
                    v = np.concatenate([r["v"] for r in merged])
                    head = merged[0]
                    t += int(head["steps"])
                seen["loss"] += head["loss"]
                seen["correct"] += head["correct"]
                seen["rows"] += head["rows"]
                if len(group) == 1:
                    log.append({"epoch": epoch, "round": int(group[0]),
                                "shards": int(head["shards"]), "rows": int(head["rows"]),
                                "seconds": round(time.perf_counter() - round_started, 3)})
                else:
                    stats = sorted((r for r in collected if r["chunk"] < 0), key=lambda r: r["round"])
                    log.extend({"epoch": epoch, "round": int(r["round"]), "shards": 1,
                                "rows": int(r["rows"])} for r in stats)
                done += len(group)
                last_round = group[-1] == rounds[-1]
                saving = state_dir is not None and cfg.checkpoint_every and (
                    done % cfg.checkpoint_every == 0 or last_round)
                if spread is not None and (saving or last_round and (
                        epoch == cfg.epochs or validation is not None or train_eval is not None)):
                    params, m, v, t = spread.collect()
                if last_round:
                    history.append(_epoch_metrics(epoch, seen, net, params, validation,
                                                  train_eval, features_col, label_col, cfg))
                if saving:
                    _save_state(spark, state_dir, epoch, group[-1], t, params, m, v, log[logged:],
                                history[told:], seen)
                    logged, told = len(log), len(history)
                if stop_after_rounds is not None and done >= stop_after_rounds:
                    raise StopTraining(f"stopped after {done} rounds")
            start_round = 0
        nw.set_params(net.layers, params.astype(np.float32))
        return TrainResult(network=net, round_log=log, history=history,
                           training_seconds=time.perf_counter() - started,
                           train_rows=int(sum(r for _, r in schedule.values())),
                           prepare_seconds=prepared_at - started)
    finally:
        at_hand.close()
        table.unpersist()


#: Bytes of weights that a stage may hand back for the evaluation of its epochs.
WEIGHT_BYTES = 64 << 20


def _train_on_workers(examples, spec, cfg, id_col, features_col, label_col, validation, train_eval,
                      state_dir, stop_after_rounds) -> TrainResult:
    """``train`` with workers that stay for many epochs and merge for themselves."""
    spark = examples.sparkSession
    sc = spark.sparkContext
    started = time.perf_counter()
    rows = assigned_rows(examples, id_col, cfg, features_col, label_col)
    prepared_at = time.perf_counter()
    net = spec.copy_spec()
    nw.glorot_init(net.layers, cfg.init_seed)
    params = nw.get_params(net.layers).astype(np.float64)
    m, v, t = None, None, 0
    log, history = [], []
    epoch, start_round, seen = 1, 0, {}
    saved = load_state(spark, state_dir) if state_dir is not None else None
    if saved is not None:
        params, m, v, t = saved["params"], saved["m"], saved["v"], saved["t"]
        log, history = saved["log"], saved["history"]
        epoch, start_round, seen = saved["epoch"], saved["round"] + 1, saved["seen"]
    saving = cfg.checkpoint_every if state_dir is not None else None
    sets = {prefix: df.select(features_col, label_col) for prefix, df in (
        ("", train_eval), ("val_", validation)) if df is not None}
    stretch = cfg.epochs if not sets else 1 if saving else max(1, WEIGHT_BYTES // params.nbytes)
    if stretch < cfg.epochs:
        sets = {prefix: df.checkpoint(eager=True) for prefix, df in sets.items()}
    folder = scratch_path(spark, "rounds")
    # One more follows the run and saves its states, while the others train on.
    tasks = max(1, min(cfg.num_workers + bool(saving), sc.defaultParallelism))
    done = 0
    try:
        while epoch <= cfg.epochs:
            last = min(cfg.epochs, epoch + stretch - 1)
            state = sc.broadcast((params, m, v, t))
            told = worker_stage.run(
                rows, tasks, spec.input_shape, cfg.scale, state, worker_stage.Stretch(
                    epoch, last, start_round, seen, bool(sets), last < cfg.epochs or bool(
                        saving and sets), saving and full_path(spark, state_dir),
                    saving, not sets, stop_after_rounds and stop_after_rounds - done),
                full_path(spark, folder), _shard_step(spec, cfg), _merge_step(cfg))
            state.unpersist()
            if not told.num_rows and not log:
                raise ValueError("cannot train on an empty table")
            entries = told.drop_columns(["t", "params", "m", "v"]).to_pylist()
            ends = told.filter(pc.is_valid(told["params"])).select(
                ["epoch", "t", "params", "m", "v"]).to_pylist()
            sums = {}
            for entry in entries:
                own = sums.setdefault(entry["epoch"], dict(seen) if start_round and entry[
                    "epoch"] == epoch else {"loss": 0.0, "correct": 0, "rows": 0})
                for name in own:
                    own[name] += entry[name]
            log += [{k: e[k] for k in ("epoch", "round", "shards", "rows", "seconds")} for e in entries]
            done += len(entries)
            stopped = stop_after_rounds is not None and done >= stop_after_rounds
            whole = [e for e in sums if not stopped or e in {x["epoch"] for x in ends}]
            told_now = [worker_stage.seen_metrics(e, sums[e]) for e in whole]
            for prefix, df in sets.items():
                found = evaluate_each(df, net, [np.frombuffer(x["params"]) for x in ends], features_col,
                                      label_col, cfg.scale)
                for row, (loss, accuracy) in zip(told_now, found):
                    row |= {f"{prefix}loss": loss, f"{prefix}accuracy": accuracy}
            history += told_now
            if ends and ends[-1]["epoch"] == last:
                params, m, v = (x and np.frombuffer(x) for x in (
                    ends[-1][name] for name in ("params", "m", "v")))
                t = ends[-1]["t"]
                if saving and sets:
                    _save_state(spark, state_dir, last, entries[-1]["round"], t, params, m, v,
                                log[-len(entries):], told_now, sums[last])
            if stopped:
                raise StopTraining(f"stopped after {done} rounds")
            epoch, start_round = last + 1, 0
    finally:
        delete_folder(spark, folder)
    nw.set_params(net.layers, params.astype(np.float32))
    return TrainResult(network=net, round_log=log, history=history,
                       training_seconds=time.perf_counter() - started,
                       train_rows=sum(r["rows"] for r in log if r["epoch"] == 1),
                       prepare_seconds=prepared_at - started)


def _shard_step(spec: Network, cfg: TrainConfig):
    """The local steps of a task's shards, turn by turn, for ``worker_stage.run``."""
    local = spec.copy_spec()

    def start(turns):
        def sources():
            for epoch, rnd, shard, counts in turns:
                rng = round_rng(cfg, epoch, rnd, shard)
                yield from ((rng, count) for count in counts)

        noise = _noise_ahead(local, sources())

        def step(state, batches):
            params, m, v, t = state
            delta, m, v, steps, rows, loss, correct = local_steps(
                local, params, m, v, t, batches, cfg, noise=noise)
            start = params.astype(np.float64)
            delta = (start + delta).astype(np.float32).astype(np.float64) - start
            return contribution(cfg.combine, delta, steps, rows), m, v, steps, rows, loss, correct
        return step
    return start


def _merge_step(cfg: TrainConfig):
    """The next state from the shards' records in shard order, for ``worker_stage.run``."""
    def merge(state, records):
        delta, m, v = merge_shards(cfg.combine, *(records[c] for c in ("delta", "m", "v", "rows")))
        return state[0] + delta, m, v, state[3] + int(records["steps"].max())
    return merge


def _epoch_metrics(epoch, seen, net, params, validation, train_eval, features_col, label_col, cfg):
    nw.set_params(net.layers, params.astype(np.float32))
    row = {"epoch": epoch}
    if train_eval is not None:
        loss, acc = evaluate(train_eval, net, features_col, label_col, cfg.scale)
    else:
        loss = seen["loss"] / seen["rows"] if seen["rows"] else None
        acc = seen["correct"] / seen["rows"] if seen["rows"] else None
    row["loss"], row["accuracy"] = loss, acc
    if validation is not None:
        row["val_loss"], row["val_accuracy"] = evaluate(validation, net, features_col, label_col,
                                                        cfg.scale)
    return row


def evaluate(df: DataFrame, net: Network, features_col: str = "features", label_col: str = "label",
             scale: float = 1.0, floor: float = 1e-7) -> tuple[float | None, float | None]:
    """Mean cross-entropy and first-maximum accuracy of ``net`` on ``df`` (dropout off)."""
    from .layers import predict
    scored = predict(df.select(features_col, label_col), net, features_col, scale=scale,
                     keep=[label_col])
    p = F.element_at("scores", F.col(label_col) + 1).cast("double")
    r = scored.agg(F.avg(-F.log(F.greatest(p, F.lit(floor)))).alias("loss"),
                   F.avg((F.col("prediction_index") == F.col(label_col)).cast("double"))
                   .alias("acc")).collect()[0]
    return r["loss"], r["acc"]


def evaluate_each(df: DataFrame, net: Network, weights: list[np.ndarray], features_col: str,
                  label_col: str, scale: float, floor: float = 1e-7) -> list[tuple]:
    """``evaluate`` for several weight vectors of one network, in one pass over ``df``."""
    sc = df.sparkSession.sparkContext
    sent = sc.broadcast([w.astype(np.float32) for w in weights])
    bare, width = net.copy_spec(), int(np.prod(net.input_shape))

    def score(batches):
        sums = np.zeros((len(sent.value), 3))
        for batch in batches:
            x_all = features_matrix(batch.column(features_col), width)
            y_all = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.int64)
            for lo in range(0, len(x_all), MINI_BATCH):
                x, y = x_all[lo:lo + MINI_BATCH], y_all[lo:lo + MINI_BATCH]
                if scale != 1.0:
                    x = (x.astype(np.float64) / scale).astype(np.float32)
                x = x.reshape((len(x),) + bare.input_shape)
                for own, vector in zip(sums, sent.value):
                    scores = nw.forward(nw.set_params(bare.layers, vector), x)
                    if np.isnan(scores).any():
                        raise ValueError("NaN in class scores")
                    p = scores[np.arange(len(y)), y].astype(np.float64)
                    own += (len(y), -np.log(np.maximum(p, floor)).sum(), (scores.argmax(axis=1) == y).sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums)), pa.int32()), *(pa.array(c) for c in sums.T.copy())],
            ["network", "rows", "loss", "correct"])

    found = {r["network"]: r for r in df.where(F.col(label_col).isNotNull()).repartition(
        sc.defaultParallelism).mapInArrow(
        score, "network int, rows double, loss double, correct double").groupBy("network").agg(
        *[F.sum(c).alias(c) for c in ("rows", "loss", "correct")]).collect()}
    sent.unpersist()
    return [(r["loss"] / r["rows"], r["correct"] / r["rows"]) if (r := found.get(i)) and r["rows"]
            else (None, None) for i in range(len(weights))]
