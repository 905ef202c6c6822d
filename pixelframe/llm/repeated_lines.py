"""Removal of passages that repeat across documents, by winnowing over line hashes.

A text is cut into lines, long ones also where a sentence ends, and each line is hashed without
regard to case and spacing. The shortest runs of lines with at least ``min_words`` words that
start or end at each line are windows. The least line hash in a window is its fingerprint: two
equal windows share it, so each repeated passage of enough lines has a repeated fingerprint,
while only some lines are anyone's fingerprint. Windows with a repeated fingerprint are then
compared whole with their earliest occurrence. Windows that start at a line reach the first line
of a match and those that end at one its last, so together they cover its full length, and all
occurrences but the first are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import WordHasher, join_groups, mix, slices, written

_SALT = np.uint64(0xA24BAED4963EE407)
_LAST = np.zeros(256, bool)
_LAST[[ord(c) for c in ".!?"]] = True


def _windows(texts: pa.Array, min_words: int, hasher: WordHasher):
    """Arrays of the windows, and the (text, hash) of each line that is a fingerprint.

    A window has text, first and end byte, first and end word, fingerprint and two content keys.
    """
    raw, bounds, starts, ends = hasher.spans(texts)
    if not len(starts):
        none = np.empty(0, np.int64)
        return [none] * 5 + [none.view(np.uint64)] * 3, (none, none.view(np.uint64))
    words = hasher.hashes(raw, starts, ends)
    text = np.searchsorted(bounds, starts, side="right") - 1
    breaks = np.r_[0, np.cumsum(raw == 10)]
    first = np.r_[True, _LAST[raw[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
                  | (text[1:] != text[:-1])]
    lines = np.flatnonzero(first)
    stops = np.r_[lines[1:], len(words)]
    hashes = mix(hasher.run_sums(words, lines, stops))
    every = np.arange(len(lines))
    last = np.searchsorted(stops, lines + min_words)
    at = np.searchsorted(lines, stops - min_words, side="right") - 1
    other = (at >= 0) & (last[at] != every)
    at, last = np.r_[every, at[other]], np.r_[last, every[other]]
    full = last < len(lines)
    full[full] = text[lines[last[full]]] == text[lines[at[full]]]
    at, last = at[full], last[full]
    pairs = np.c_[at, last + 1].ravel()
    least = np.minimum.reduceat(np.r_[hashes, np.uint64(2**64 - 1)], pairs)[::2] if len(at) else \
        hashes[:0]
    a, b = lines[at], stops[last]
    of = text[a]
    after = np.where(b < len(starts), starts[np.minimum(b, len(starts) - 1)], len(raw))
    base = np.searchsorted(text, of)
    owner = text[lines]
    chosen = np.isin(_tagged(owner, hashes), _tagged(of, least))
    return [of, starts[a] - bounds[of], np.minimum(after, bounds[of + 1]) - bounds[of], a - base,
            b - base, least, hasher.run_sums(words, a, b),
            hasher.run_sums(mix(words ^ _SALT), a, b)], (owner[chosen], hashes[chosen])


def _tagged(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ (text.astype(np.uint64) * _SALT))


def _fingerprints(min_words: int):
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                _, (of, prints) = _windows(batch.column("text")[start:stop], min_words, hasher)
                _, once, times = np.unique(_tagged(of, prints), return_index=True,
                                           return_counts=True)
                of, prints = of[once] + start, prints[once]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(of)),
                     batch.column("text_key").take(pa.array(of)),
                     pa.array(prints.view(np.int64)), pa.array(times, pa.int64())],
                    ["doc_id", "text_key", "print", "times"])
    return run


def _candidates(min_words: int):
    """Windows of texts whose fingerprint is among the text's repeated ones."""
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                found, _ = _windows(batch.column("text")[start:stop], min_words, hasher)
                prints = batch.column("prints")[start:stop]
                owner = np.repeat(np.arange(stop - start), prints.value_lengths().to_numpy())
                values = prints.flatten().to_numpy().view(np.uint64)
                keep = np.isin(_tagged(found[0], found[5]), _tagged(owner, values))
                found = [x[keep] for x in found]
                of = pa.array(found[0] + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(of), batch.column("text_key").take(of),
                     *[pa.array(x.view(np.int64)) for x in found[1:5] + found[6:]]],
                    ["doc_id", "text_key", "from", "to", "word", "end", "key", "key2"])
    return run


def _cut(text: str, spans: list[dict]) -> str:
    raw, kept, at = text.encode(), [], 0
    for span in sorted(spans, key=lambda s: s["from"]):
        kept.append(raw[at:max(at, span["from"])])
        at = max(at, span["to"])
    return (b"".join(kept) + raw[at:]).decode().strip()


def _without_spans(columns: list[str]):
    def run(batches):
        for batch in batches:
            spans = batch.column("__spans")
            rows = np.flatnonzero(spans.is_valid())
            if len(rows):
                old = batch.column("text")
                cut = [_cut(old[i].as_py(), spans[i].as_py()) for i in rows.tolist()]
                new = pc.replace_with_mask(old, spans.is_valid(), pa.array(cut, old.type))
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", new)
                if "n_chars" in columns:
                    at = batch.schema.get_field_index("n_chars")
                    kind = batch.schema.field(at).type
                    batch = batch.set_column(at, "n_chars", pc.if_else(
                        spans.is_valid(), pc.utf8_length(new).cast(kind), batch.column(at)))
            yield batch.select(columns)
    return run


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, text_key, spans) of each document that repeats an earlier passage.

    ``spans`` are the (from, to) bytes of windows of at least ``min_words`` words that occur
    earlier, in order of doc_id and place; documents without an id come last. Rows equal in
    doc_id and text are one document. A passage that overlaps its own first occurrence stays.
    ``text_key`` tells apart texts under one doc_id.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias(
        "text_key"))
    prints = written(docs.mapInArrow(_fingerprints(min_words), "doc_id bigint, text_key bigint, "
                                     "print bigint, times bigint"), "line-prints")
    repeated = written(prints.groupBy("print").agg(
        F.count("*").alias("n"), F.sum("times").alias("uses")).where("uses > 1").select(
        "print", "n"), "line-repeats")
    marked = join_groups(prints, repeated, ["print"]).groupBy(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.collect_set("print").alias("prints"))
    suspects = docs.join(written(marked, "line-marks"), F.col("doc_id").eqNullSafe(F.col("id"))
                         & (F.col("text_key") == F.col("key"))).drop("id", "key")
    windows = written(suspects.mapInArrow(
        _candidates(min_words), "doc_id bigint, text_key bigint, from bigint, to bigint, "
                                "word bigint, end bigint, key bigint, key2 bigint"), "line-runs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "word", "end")
    first = written(windows.groupBy("key", "key2").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "line-firsts")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_key") == F.col("first.text_key"))
    later = join_groups(windows, first, ["key", "key2"]).where(
        ~same | (F.col("word") >= F.col("first.end")))
    return later.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("from", "to")).alias("spans"))


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every passage of at least ``min_words`` words left only where it comes first.

    Other text and all rows stay; a document that is a later copy as a whole keeps an empty text.
    ``n_chars``, where present, follows the new text.
    """
    found = written(repeated_passages(docs, min_words), "line-spans").select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"),
        F.col("spans").alias("__spans"))
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.xxhash64("text") == F.col("__key")), "left").select(*docs.columns, "__spans")
    return joined.mapInArrow(_without_spans(docs.columns), docs.schema)
