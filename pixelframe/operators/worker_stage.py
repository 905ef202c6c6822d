"""Workers that stay for many epochs, in one barrier stage.

Each task reads its rows once and keeps them in a temporary file. After every round the tasks hand
each other their shards' changes as files in the shared folder, and each task merges all of them for
itself, so a round starts no Spark job and sends nothing to the driver. The driver gets the log, and
the weights where an epoch's are asked for.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import network as nw
from .layers import features_matrix

_LOG = "epoch int, round bigint, shards int, rows bigint, loss double, correct bigint, seconds double"
_STATE = "t bigint, params binary, m binary, v binary"
_ARROW = pa.schema([
    ("epoch", pa.int32()), ("round", pa.int64()), ("shards", pa.int32()), ("rows", pa.int64()),
    ("loss", pa.float64()), ("correct", pa.int64()), ("seconds", pa.float64()), ("t", pa.int64()),
    ("params", pa.binary()), ("m", pa.binary()), ("v", pa.binary())])
_SAVED = pa.schema([
    ("epoch", pa.int32()), ("round", pa.int64()), ("t", pa.int64()), ("params", pa.binary()),
    ("m", pa.binary()), ("v", pa.binary()), ("log", pa.string()), ("history", pa.string()),
    ("seen", pa.string())])
#: Rounds whose log shares a file of saved states.
ROUNDS_PER_FILE = 1_000


class ShardRows:
    """The examples of a task's shards, in a temporary file that goes with the task.

    Every mini-batch is one block, laid out as a training step takes it, since each epoch reads it anew.
    """

    def __init__(self, batches: Iterator[pa.RecordBatch], shape: tuple[int, ...], scale: float):
        self.shape, self.width, self.size = shape, int(np.prod(shape)), 0
        self.file = tempfile.TemporaryFile()
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        self.key, self.parts = None, []
        for batch in batches:
            if batch.num_rows:
                self._add(batch, scale)
        self._write_block()
        self.file.flush()

    def _add(self, batch: pa.RecordBatch, scale: float) -> None:
        x = features_matrix(batch.column("features"), self.width)
        x = (x if scale == 1.0 else x.astype(np.float64) / scale).astype(np.float32)
        labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in ("round", "shard", "batch")])
        cuts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(x)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = keys[:, start].tolist()
            if key != self.key:
                self._write_block()
                self.key = key
            self.parts.append((x[start:end], labels[start:end]))

    def _write_block(self) -> None:
        """Write the mini-batch whose rows have come, perhaps in several Arrow batches."""
        if not self.parts:
            return
        x, labels = (np.concatenate(part) for part in zip(*self.parts))
        self.parts = []
        rnd, shard, _ = self.key
        self.places.setdefault(rnd, {}).setdefault(shard, []).append((self.size, len(x)))
        for part in labels, nw.examples_last(x.reshape((len(x),) + self.shape)):
            self.size += self.file.write(np.ascontiguousarray(part).data.cast("B"))

    @property
    def rounds(self) -> int:
        return max(self.places, default=-1) + 1

    def turns(self, epochs: range, start_round: int, rounds: int) -> Iterator[tuple[int, int, int, list[int]]]:
        """(epoch, round, shard, sizes of its mini-batches) in the order of training."""
        for epoch in epochs:
            for rnd in range(start_round if epoch == epochs[0] else 0, rounds):
                for shard, places in sorted(self.places.get(rnd, {}).items()):
                    yield epoch, rnd, shard, [count for _, count in places]

    def of(self, rnd: int) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """Each shard with rows in a round, and its mini-batches."""
        for shard, places in sorted(self.places.get(rnd, {}).items()):
            yield shard, [self._block(start, count) for start, count in places]

    def _block(self, start: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        block = os.pread(self.file.fileno(), count * (8 + 4 * self.width), start)
        x = np.frombuffer(block, np.float32, offset=8 * count)
        turned = (*self.shape[-1:], *self.shape[:-1], count)
        return nw.examples_last(x.reshape(turned)), np.frombuffer(block, np.int64, count)


class Meeting:
    """Where the tasks of a stage hand each other their changes, turn by turn."""

    def __init__(self, folder: str, task: int, tasks: int):
        self.task, self.tasks, self.turn = task, tasks, 0
        self.store, self.root = fs.FileSystem.from_uri(folder)
        if isinstance(self.store, fs.LocalFileSystem):
            self.store = _MountedFolder
        if tasks > 1:
            self.store.create_dir(self.root, recursive=True)

    def exchange(self, own: np.ndarray) -> np.ndarray:
        """The records of all tasks in this turn, by shard."""
        if self.tasks > 1:
            path = f"{self.root}/{self.turn}-{self.task}"
            _write(self.store, path, f"{path}.part", lambda out: out.write(own.view(np.uint8)))
            own = np.concatenate([own if task == self.task else np.frombuffer(
                self._read(f"{self.root}/{self.turn}-{task}"), own.dtype) for task in range(self.tasks)])
            # Who has written this turn has read the one before.
            if self.turn:
                self.store.delete_file(f"{self.root}/{self.turn - 1}-{self.task}")
            self.turn += 1
        order = own["shard"].argsort()
        return own if (order[1:] > order[:-1]).all() else own[order]

    def _read(self, path: str) -> bytes:
        wait = 0.00002
        while True:
            try:
                with self.store.open_input_stream(path) as file:
                    return file.read()
            except FileNotFoundError:
                time.sleep(wait)
                # Small steps, so that a task sleeps little longer than it has to.
                wait = min(1.2 * wait, 0.01)


class _MountedFolder:
    """What a meeting needs of a file system, for a mounted folder, where plain files are quicker."""

    @staticmethod
    def create_dir(path: str, recursive: bool) -> None:
        os.makedirs(path, exist_ok=True)

    @staticmethod
    def open_output_stream(path: str):
        return open(path, "wb", buffering=0)

    @staticmethod
    def open_input_stream(path: str):
        return open(path, "rb", buffering=0)

    move, delete_file = staticmethod(os.replace), staticmethod(os.remove)


def _write(store: fs.FileSystem | type[_MountedFolder], path: str, unfinished: str,
           write: Callable) -> None:
    """Write a file that others see only when it is whole."""
    with store.open_output_stream(unfinished) as out:
        write(out)
    store.move(unfinished, path)


class StateFiles:
    """Saves a run's state after rounds; a new state takes the place of this object's last one."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.root, recursive=True)
        self.last, self.log, self.history = None, [], []

    def save(self, epoch: int, rnd: int, state: tuple, seen: dict) -> None:
        params, m, v, t = state
        name = f"{epoch:06d}-{rnd:012d}-{uuid.uuid4().hex[:8]}.parquet"
        table = pa.Table.from_pylist([{
            "epoch": epoch, "round": rnd, "t": t, "params": params.tobytes(), "m": m.tobytes(),
            "v": v.tobytes(), "log": f"[{','.join(self.log)}]", "history": json.dumps(self.history),
            "seen": json.dumps(seen)}], _SAVED)
        _write(self.store, f"{self.root}/{name}", f"{self.root}/_{name}",
               lambda out: pq.write_table(table, out))
        if self.last:
            self.store.delete_file(f"{self.root}/{self.last}")
        self.last = name
        if len(self.log) >= ROUNDS_PER_FILE:
            self.last, self.log, self.history = None, [], []


@dataclass
class Stretch:
    """The epochs that one stage trains, and what it hands back and saves."""

    first: int
    last: int
    start_round: int
    seen: dict
    each_epoch: bool
    moments: bool
    state_dir: str | None = None
    save_every: int | None = None
    save_epoch_ends: bool = True
    stop_after: int | None = None


def seen_metrics(epoch: int, seen: dict) -> dict:
    """Loss and accuracy over the rows of an epoch as they were trained on."""
    rows = seen["rows"]
    return {"epoch": epoch, "loss": seen["loss"] / rows if rows else None,
            "accuracy": seen["correct"] / rows if rows else None}


def run(rows: DataFrame, tasks: int, shape: tuple[int, ...], scale: float, state, stretch: Stretch,
        folder: str, train: Callable, merge: Callable) -> pa.Table:
    """Train a stretch of epochs; one row per round, with the state at the ends of epochs.

    ``state`` is a broadcast (weights, moments, moments, steps so far); moments are null at the
    beginning, and handed back only if ``stretch.moments``. ``train(turns)`` is told a task's turns
    (``ShardRows.turns``) and gives a function of (state, batches) that it is called with for one turn
    after another, for a shard's (change, moments, moments, steps, rows, loss, correct).
    ``merge(state, records)`` gives the next state.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()
        own = ShardRows(batches, shape, scale)
        # The first task's name for this attempt keeps the files of a failed one apart.
        told = [json.loads(x) for x in context.allGather(json.dumps([own.rounds, uuid.uuid4().hex]))]
        rounds = max(n for n, _ in told)
        task = context.partitionId()
        meeting = Meeting(f"{folder}/{told[0][1]}", task, len(told))
        # The last task saves: with one task more than shards it has no others to train.
        files = StateFiles(stretch.state_dir) if stretch.save_every and task == len(told) - 1 else None
        size = (len(state.value[0]),)
        now = tuple(np.zeros(size) if x is None else np.asarray(x, np.float64)
                    for x in state.value[:3]) + (state.value[3],)
        record = np.dtype([("shard", "i8"), ("steps", "i8"), ("rows", "i8"), ("correct", "i8"),
                           ("loss", "f8"), ("delta", "f4", size), ("m", "f4", size), ("v", "f4", size)])
        done, epochs = 0, range(stretch.first, stretch.last + 1)
        step = train(own.turns(epochs, stretch.start_round, rounds))
        for epoch in epochs:
            begin = stretch.start_round if epoch == stretch.first else 0
            seen = dict(stretch.seen) if begin else {"loss": 0.0, "correct": 0, "rows": 0}
            log = []
            for rnd in range(begin, rounds):
                started = time.perf_counter()
                sent = tuple(x.astype(np.float32) for x in now[:3]) + (now[3],)
                changes = [(shard, *step(sent, mini)) for shard, mini in own.of(rnd)]
                mine = np.empty(len(changes), record)
                for at, (shard, delta, m, v, steps, count, loss, correct) in enumerate(changes):
                    for name, value in (("shard", shard), ("steps", steps), ("rows", count), (
                            "correct", correct), ("loss", loss), ("delta", delta), ("m", m), ("v", v)):
                        mine[name][at] = value
                met = meeting.exchange(mine)
                now = merge(now, met)
                done += 1
                last = rnd == rounds - 1
                stopping = stretch.stop_after is not None and done >= stretch.stop_after
                if task == 0 or files:
                    entry = {"epoch": epoch, "round": rnd, "shards": len(met),
                             "rows": int(met["rows"].sum()),
                             "seconds": round(time.perf_counter() - started, 3)}
                    sums = {"loss": float(met["loss"].sum()), "correct": int(met["correct"].sum())}
                    sums["rows"] = entry["rows"]
                    for name in seen:
                        seen[name] += sums[name]
                    if task == 0:
                        log.append({**entry, **sums})
                    if files:
                        files.log.append(json.dumps(entry))
                        if last:
                            files.history.append(seen_metrics(epoch, seen))
                        if (done % stretch.save_every == 0 or last) and (
                                stretch.save_epoch_ends or not last):
                            files.save(epoch, rnd, now, seen)
                if stopping:
                    break
            if log:
                if stretch.each_epoch or epoch == stretch.last:
                    log[-1] |= {"t": now[3], **{name: x.tobytes() for name, x in zip(
                        ("params", "m", "v") if epoch == stretch.last and stretch.moments
                        else ("params",), now)}}
                yield from pa.Table.from_pylist(log, _ARROW).to_batches()
            if stretch.stop_after is not None and done >= stretch.stop_after:
                return

    # Within a task, rows lie in the order in which rounds need them.
    return rows.repartitionById(tasks, (F.col("shard") % tasks).cast("int")).sortWithinPartitions(
        "round", "shard", "batch", "seq").mapInArrow(work, f"{_LOG}, {_STATE}", barrier=True).toArrow()
