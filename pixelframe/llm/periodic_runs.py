"""Stretches of words that repeat with a period, found on a grammar of the text.

Re-Pair replaces recurring pairs of neighbours by new symbols until no pair recurs, here all pairs
at once that no overlapping pair outnumbers. What is left of a text is paired up into one tree. A
run of words with a period lies whole in some symbol of this tree and crosses the boundary between
its two halves, so it is enough to look at that boundary, once per symbol, and to translate what
is found to all places where the symbol stands. A run that a symbol cuts off is part of the whole
run found elsewhere, and drops out.

A run with period q repeats four words next to the boundary at distance q, on one side or the
other. Their other places within the symbol give the periods to try; how far each one reaches is
found by comparing blocks of 1, 2, 4, ... words by their hashes. Texts in which no six words
recur hold no run of twelve and are passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package
from .common import mix, slices

RUN = T.ArrayType(T.StructType([T.StructField(n, T.LongType())
                                for n in ("start", "length", "period")]))
_TRIED = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _blocks(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """``out[k][i]``: a hash of the 2**k words from i on; too near the end it is of fewer."""
    out = [mix((words.astype(np.uint64) + np.uint64(1)) * _STEP)]
    while 2 << (len(out) - 1) <= longest:
        last, half = out[-1], 1 << (len(out) - 1)
        out.append(mix(last * _STEP + np.r_[last[half:], np.zeros(half, np.uint64)][:len(last)]))
    return out


def _recurring(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts in which six words in a row recur."""
    pairs = _blocks(words, 2)[1]
    if len(words) < 7:
        return text[:0]
    six = mix(mix(pairs[:-5] * _STEP + pairs[2:-3]) * _STEP + pairs[4:-1])
    inside = text[:-5] == text[5:]
    six, of = mix(six[inside] + text[:-5][inside].astype(np.uint64) * _STEP), text[:-5][inside]
    ordered = np.sort(six)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.unique(of[np.isin(six, twice)]) if len(twice) else text[:0]


def _merge(at: np.ndarray, keys: np.ndarray, symbols, starts, ends, texts, fresh: int):
    """The sequence after joining each symbol in ``at`` with its right neighbour."""
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    symbols, ends = symbols.copy(), ends.copy()
    ends[at] = ends[at + 1]
    symbols[at] = fresh + keys
    return symbols[keep], starts[keep], ends[keep], texts[keep]


def _grammar(words: np.ndarray, text: np.ndarray):
    """(start, boundary, end) of each symbol where it first stands, and all its places.

    The places are (symbol, start) pairs in order of the symbol.
    """
    starts = np.arange(len(words))
    sequence = (np.unique(words, return_inverse=True)[1], starts, starts + 1, text)
    fresh, found, places, total = int(sequence[0].max()) + 1, [], [], 0

    def join(at: np.ndarray, keys: np.ndarray) -> None:
        nonlocal sequence, fresh, total
        names, first, keys = np.unique(keys, return_index=True, return_inverse=True)
        _, begin, end, _ = sequence
        found.append(np.c_[begin[at], end[at], end[at + 1]][first])
        places.append(np.c_[total + keys, begin[at]])
        sequence = _merge(at, keys, *sequence, fresh)
        fresh, total = fresh + len(names), total + len(names)

    while True:
        symbols, _, _, texts = sequence
        pair = (symbols[:-1] << 32) | symbols[1:]
        pair[texts[:-1] != texts[1:]] = -1
        names, key, times = np.unique(pair, return_inverse=True, return_counts=True)
        weight = np.where((times > 1) & (names >= 0), times * len(names) + np.arange(len(names)), 0)
        weight = np.r_[0, weight[key], 0]
        best = (weight[1:-1] > 0) & (weight[1:-1] >= weight[:-2]) & (weight[1:-1] >= weight[2:])
        at = np.flatnonzero(best)
        if not len(at):
            break
        run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        join(at, key[at])
    while True:
        texts = sequence[3]
        rank = np.arange(len(texts)) - np.searchsorted(texts, texts)
        at = np.flatnonzero((rank[:-1] % 2 == 0) & (texts[:-1] == texts[1:]))
        if not len(at):
            break
        join(at, at)
    if not found:
        return np.empty((0, 3), np.int64), np.empty((0, 2), np.int64)
    places = np.concatenate(places)
    return np.concatenate(found), places[np.argsort(places[:, 0], kind="stable")]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items of each row: the row and the item's number in it."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _equal(blocks: list[np.ndarray], a: np.ndarray, b: np.ndarray, most: np.ndarray,
           forward: bool) -> np.ndarray:
    """How many words, at most ``most``, agree from a and b on, or before them."""
    done = np.zeros(len(a), np.int64)
    for k in range(len(blocks) - 1, -1, -1):
        for _ in range(2 if k == len(blocks) - 1 else 1):
            size = 1 << k
            x, y = (a + done, b + done) if forward else (a - done - size, b - done - size)
            fits = np.flatnonzero(done + size <= most)
            same = fits[blocks[k][x[fits]] == blocks[k][y[fits]]]
            done[same] += size
    return done


def _crossing(symbols: np.ndarray, blocks: list[np.ndarray], least: int):
    """(symbol, start, end, period) of the runs next to the boundaries of the symbols."""
    n = len(blocks[0])
    gram = np.unique(blocks[2], return_inverse=True)[1]
    ordered = np.sort(gram * n + np.arange(n))
    which = np.flatnonzero(symbols[:, 2] - symbols[:, 0] >= least)
    which = np.r_[which, which]
    start, boundary, end = symbols[which].T
    anchor = np.r_[boundary[:len(which) // 2] - 3, boundary[len(which) // 2:]]
    fits = (anchor >= start) & (anchor + 4 <= end)
    which, start, end, anchor = (x[fits] for x in (which, start, end, anchor))
    low = np.searchsorted(ordered, gram[anchor] * n + start)
    others = np.searchsorted(ordered, gram[anchor] * n + end - 3) - low
    some = np.flatnonzero(others > 1)
    part = np.cumsum(others[some]) // _TRIED
    for rows in np.split(some, np.flatnonzero(np.diff(part)) + 1):
        row, item = _spread(others[rows])
        row = rows[row]
        other = ordered[low[row] + item] % n
        period = np.abs(other - anchor[row])
        fits = (period > 0) & (2 * period <= end[row] - start[row])
        row, period, a = row[fits], period[fits], np.minimum(other, anchor[row])[fits]
        after = _equal(blocks, a, a + period, end[row] - a - period, True)
        before = _equal(blocks, a, a + period, a - start[row], False)
        long = after + before + period >= np.maximum(least, 2 * period)
        yield np.c_[which[row], a - before, a + period + after, period][long]


def find_runs(words: np.ndarray, text: np.ndarray, least: int = 12) -> np.ndarray:
    """(start, end, period) of all maximal runs of at least ``least`` words and two periods.

    ``text`` tells which text each word belongs to, in order; runs are sorted by start, period.
    """
    none = np.empty((0, 3), np.int64)
    symbols, places = _grammar(words, text)
    if not len(symbols):
        return none
    longest = int((symbols[:, 2] - symbols[:, 0]).max())
    blocks = _blocks(words, max(longest, 4))
    found = np.unique(np.concatenate([np.empty((0, 4), np.int64), *_crossing(
        symbols, blocks, least)]), axis=0)
    low, high = (np.searchsorted(places[:, 0], found[:, 0], side=s) for s in ("left", "right"))
    row, item = _spread(high - low)
    shift = places[low[row] + item, 1] - symbols[found[row, 0], 0]
    runs = np.c_[found[row, 1] + shift, found[row, 2] + shift, found[row, 3]]
    if not len(runs):
        return none
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (len(words) + 1) + runs[:, 1])
    whole = np.r_[True, runs[1:, 2] * (len(words) + 1) + runs[1:, 1] > reach[:-1]]
    runs = runs[whole]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)]]


def _of_texts(texts: list[bytes | None], least: int):
    """(runs, text without repeats) of each text."""
    split = [(t or b"").split() for t in texts]
    counts = np.array([len(w) for w in split])
    flat = [w for words in split for w in words]
    text = np.repeat(np.arange(len(split)), counts)
    base = np.cumsum(counts) - counts
    runs: list[list[dict]] = [[] for _ in split]
    if flat:
        ids = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
        chosen = np.flatnonzero(np.isin(text, _recurring(ids, text)))
        found = find_runs(ids[chosen], text[chosen], least) if len(chosen) else ()
        if len(found):
            begin = chosen[found[:, 0]]
            length, period = found[:, 1] - found[:, 0], found[:, 2]
            ends = np.zeros(len(flat) + 1, np.int64)
            np.add.at(ends, begin + period, 1)
            np.add.at(ends, begin + length, -1)
            kept = np.cumsum(ends)[:-1] == 0
            for of, s, n, p in zip(text[begin].tolist(), (begin - base[text[begin]]).tolist(),
                                   length.tolist(), period.tolist()):
                runs[of].append({"start": s, "length": n, "period": p})
            for of in np.unique(text[begin]).tolist():
                own = kept[base[of]:base[of] + counts[of]]
                split[of] = [split[of][i] for i in np.flatnonzero(own).tolist()]
    return runs, [b" ".join(words) for words in split]


def with_periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find the periodic stretches of every ``text`` and a text without their repeats.

    Words are what stands between spaces and \\x09-\\x0D. A run is a stretch of at least ``least``
    words and two periods in which words a period apart are equal, and which no neighbouring word
    extends; its period is the smallest. Returns the other columns of ``docs`` with ``runs``,
    (start, length, period) in words by start and period, and ``collapsed``, the words joined by
    one space without those that a run holds after its first period. Null and wordless texts have
    no runs and an empty ``collapsed``. Columns of these two names are replaced.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("text", "runs", "collapsed")]
    schema = T.StructType([docs.schema[c] for c in names] + [
        T.StructField("runs", RUN), T.StructField("collapsed", T.StringType())])
    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for start, stop in slices(texts):
                part = texts[start:stop].cast(pa.binary()).to_pylist()
                runs, collapsed = _of_texts(part, least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c)[start:stop] for c in names]
                    + [pa.array(runs, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names + ["runs", "collapsed"])

    return docs.select(*names, "text").mapInArrow(run, schema)
