"""Helpers that the corpus operators share: text columns, scratch tables and word hashing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BYTES_PER_SLICE = 512 << 10

_FACTOR = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often a lambda in it reads it."""
    return F.transform(F.array(value), body)[0]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    This cuts the lineage, survives lost executors, and tells Spark the table's real size, so
    that Spark itself can choose between a broadcast and a shuffle join.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows.join(groups, keys)``, where ``groups.n`` counts the rows of each group.

    Groups of more than a thousandth of all rows, at most 1,000 of them, are broadcast, so that
    their rows stay spread instead of meeting in one task. Pass written tables: both are read
    twice.
    """
    large = F.col("n") > rows.count() / 1000
    few = groups.where(large)
    others = rows.join(F.broadcast(few.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(few), keys).unionByName(
        others.join(groups.where(~large), keys))


def slices(texts: pa.Array, limit: int = BYTES_PER_SLICE):
    """(start, stop) row ranges of at most ``limit`` bytes each, or of one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start, n = 0, len(texts)
    while start < n:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _S33)) * _M1
    h = (h ^ (h >> _S33)) * _M2
    return h ^ (h >> _S33)


class WordHasher:
    """64-bit hashes of all words of many texts at once, without a Python object per word.

    Words are runs of bytes other than space and \\x09-\\x0D; A-Z count as a-z. A word's hash
    is a polynomial of its bytes' random values, taken from a running sum over the slice.
    """

    def __init__(self) -> None:
        values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
        values[65:91] = values[97:123]
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self.values = np.where(self.space, np.uint64(0), values)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << int(n - 1).bit_length()
            inverse = pow(_FACTOR, -1, 1 << 64)
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, f, np.uint64)], dtype=np.uint64)
                for f in (_FACTOR, inverse))

    def spans(self, texts: pa.Array):
        """(bytes, text bounds, word starts, word ends) of the texts laid end to end."""
        lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
        bounds = np.r_[0, np.cumsum(lengths)]
        raw = np.frombuffer("".join(x or "" for x in texts.to_pylist()).encode(), np.uint8)
        word = ~self.space[raw]
        before, after = np.r_[False, word[:-1]][:len(raw)], np.r_[word[1:], False][:len(raw)]
        before[bounds[:-1][lengths > 0]] = False
        after[bounds[1:][lengths > 0] - 1] = False
        return raw, bounds, np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1

    def hashes(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.run_sums(self.values[raw], starts, ends))

    def run_sums(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of values[start:end] for each pair, whatever its place in ``values``."""
        self._grow(len(values) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(values * self.powers[:len(values)], dtype=np.uint64)]
        return (sums[ends] - sums[starts]) * self.inverses[starts]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(word hashes, offsets): text i owns hashes[offsets[i]:offsets[i + 1]]."""
        raw, bounds, starts, ends = self.spans(texts)
        return self.hashes(raw, starts, ends), np.searchsorted(starts, bounds)
