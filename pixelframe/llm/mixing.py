"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words, and the shares of a second column, such as the language,
should stay as they are. Among all document rates that meet the sources' targets, the mix takes
those closest to 1 in relative entropy, counted by word: exponentials of one multiplier per source
plus one per language, cut at the largest number of copies. The multipliers minimise a convex dual.
Given those of the languages, each source's own follows by itself; so Newton iterations run on the
few languages alone, and every step sums its slopes over all sources on the executors. The rates
are then rounded into whole copies, long documents first, each rounding carrying its error to the
next, so that a source ends within about one short document of its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordinal import with_position
from ..session import ship_package
from .common import written

#: Documents that share one rounding; a larger source is split into several.
GROUP_ROWS = 2_000
#: Rows equal in id, text and source that stay in one rounding group.
EQUAL_ROWS = 100
#: Languages of a smaller share of all words are balanced as one, so there are at most 21.
LEAST_SHARE = 0.05
#: Weight of the pull towards even languages; it settles shares that no tilt can reach.
RIDGE = 1e-3
STEPS = 30


def word_count(text: Column) -> Column:
    """Runs of anything but space and \\x09-\\x0D; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def capped_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """``sources(source, size, weight)`` with ``target``: the total size shared by weight.

    No target exceeds ``most`` times its source's size; the excess is shared among the others by
    weight, again and again until none is above. Only three sums reach the driver each time.
    """
    total = float(sources.agg(F.sum("size")).first()[0] or 0)
    limit, level, before = F.col("size") * most, 0.0, -1.0
    while level != before:
        full = limit <= F.col("weight") * level
        held, weight = sources.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if weight:
            level = max(level, (total - float(held or 0)) / float(weight))
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def source_rates(words: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float):
    """Rates [source, class] min(most, exp(a + tilt)), with each source's ``a`` at its target.

    ``words`` [source, class] holds sizes; every source has words and a target in (0, most * size].
    """
    pull = np.exp(tilt)
    low = np.log(target / (words * pull).sum(axis=1))
    high = np.maximum(low, np.log(most) - tilt.min())
    for _ in range(60):
        middle = (low + high) / 2
        taken = (words * np.minimum(most, np.exp(middle)[:, None] * pull)).sum(axis=1)
        low, high = np.where(taken < target, middle, low), np.where(taken < target, high, middle)
    return np.minimum(most, np.exp(high)[:, None] * pull)


def _slopes(tilt: np.ndarray, most: float):
    """Words taken per class and their derivatives by the tilt, in whole words, so that sums don't
    depend on the order of the rows."""
    def run(batches):
        for rows in batches:
            words = np.array(rows["words"].tolist(), float).reshape(len(rows), len(tilt))
            rates = source_rates(words, rows["target"].to_numpy(), tilt, most)
            taken = words * rates
            free = np.where(rates < most, taken, 0.0)
            shared = free / np.maximum(free.sum(axis=1), 1e-300)[:, None]
            slopes = -free[:, :, None] * shared[:, None, :]
            slopes[:, range(len(tilt)), range(len(tilt))] += free
            sums = np.r_[np.rint(taken).astype(np.int64).sum(axis=0),
                         np.rint(slopes).astype(np.int64).sum(axis=0).ravel()]
            yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})
    return run


def balance_classes(sources: DataFrame, goal: np.ndarray, most: float) -> np.ndarray:
    """The tilt of each class that brings ``sources(words, target)`` nearest to ``goal`` words.

    Newton steps on the dual; each reads one small table and returns one number per pair of
    classes. A goal that the sources' targets rule out is approached.
    """
    n, total = len(goal), float(goal.sum())

    def slope(tilt):
        found = sources.mapInPandas(_slopes(tilt, most), "place int, value bigint").groupBy(
            "place").agg(F.sum("value")).collect()
        sums = np.zeros(n + n * n)
        for place, value in found:
            sums[place] = value
        return (sums[:n] - goal + RIDGE * total * tilt,
                sums[n:].reshape(n, n) + RIDGE * total * np.eye(n))

    tilt = np.zeros(n)
    if n < 2 or not total:
        return tilt
    gradient, hessian = slope(tilt)
    for _ in range(STEPS):
        if np.abs(gradient).sum() <= 1e-4 * total:
            break
        step = np.linalg.solve(hessian, -gradient)
        step /= max(1.0, np.abs(step).max())
        while np.abs(step).max() > 1e-6:
            after, bent = slope(tilt + step)
            if np.linalg.norm(after) < np.linalg.norm(gradient):
                break
            step /= 2
        else:
            break
        tilt, gradient, hessian = tilt + step, after, bent
    return tilt


def _rates(tilt: np.ndarray, most: float):
    def run(batches):
        for rows in batches:
            words = np.array(rows["words"].tolist(), float).reshape(len(rows), len(tilt))
            rates = source_rates(words, rows["target"].to_numpy(), tilt, most)
            yield rows[["source"]].assign(rates=list(rates))
    return run


def _copies(most: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        copies, owed = np.zeros(len(rows), np.int64), 0.0
        words = rows["size"] * rows["rate"]
        after, later = rows["size"].sum() - rows["size"].cumsum(), words.sum() - words.cumsum()
        for i, (size, own, rest, coming) in enumerate(zip(
                rows["size"].tolist(), words.tolist(), after.tolist(), later.tolist())):
            owed += own
            if size:
                due = owed + coming
                # First what the shorter texts can still balance, then the nearest.
                copies[i] = min(range(most + 1), key=lambda n: (
                    max(0.0, n * size - due, due - n * size - most * rest), abs(owed - n * size)))
                owed -= size * copies[i]
        return rows[["doc_id", "text_key", "size", "source_size", "target"]].assign(copies=copies)
    return run


def _numbered_copies(sized: DataFrame) -> DataFrame:
    """``sized`` with ``order``, a hash that also tells equal rows apart, so that many of them
    don't meet in one rounding group."""
    counted = sized.groupBy(*sized.columns).agg(F.count("*").alias("equal"))
    parts = counted.withColumn("part", F.explode(F.expr(
        f"sequence(0, (equal - 1) div {EQUAL_ROWS})")))
    rows = parts.withColumn("nth", F.explode(F.expr(
        f"sequence(1, least({EQUAL_ROWS}, equal - part * {EQUAL_ROWS}))")))
    return rows.select(
        *sized.columns, F.xxhash64("doc_id", "text_key", "part").alias("spread"),
        F.xxhash64("doc_id", "text_key", "part", "nth").alias("order"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                even: str | None = None) -> DataFrame:
    """(doc_id, text_key, size, source_size, target, copies) of every row of
    ``docs(doc_id, text, source)``.

    Sources in order of code point, null last, weigh ``weights`` in turn. ``copies`` is how often
    the mix takes the document, 0 to ``most``. Within the sources' targets, values of the column
    ``even`` keep their shares of all words as nearly as they can. Empty texts count no words and
    are not taken. Reruns give the same result.
    """
    ship_package(docs.sparkSession)
    kind = F.col(even).cast("string") if even else F.lit(None).cast("string")
    sized = written(docs.select(
        "doc_id", "source", kind.alias("kind"), F.xxhash64("text").alias("text_key"),
        word_count(F.col("text")).alias("size")), "sizes")
    cells = written(sized.groupBy("source", "kind").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")), "cells")
    total = cells.agg(F.sum("size")).first()[0] or 0
    named = cells.where("kind is not null").groupBy("kind").agg(F.sum("size").alias("size")).where(
        F.col("size") > LEAST_SHARE * total).orderBy("kind").collect()
    goal = np.array([total - sum(k["size"] for k in named), *(k["size"] for k in named)], float)
    # 0 is the class of all other values; array_position counts from 1.
    place = F.coalesce(F.array_position(F.array(*[F.lit(k["kind"]) for k in named]), F.col(
        "kind")), F.lit(0)).cast("int") if named else F.lit(0)
    totals = written(cells.withColumn("class", place).groupBy("source").agg(
        F.sum("size").alias("size"), F.sum("rows").alias("rows"), F.array(*[
            F.sum(F.when(F.col("class") == i, F.col("size")).otherwise(0))
            for i in range(len(goal))]).alias("words")), "sources")
    ordered = with_position(totals, [F.col("source").isNull(), "source"], name="place")
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        (F.col("place") % len(weights) + 1).cast("int"))
    targets = written(capped_targets(
        written(ordered.withColumn("weight", turn), "weights"), most), "targets")
    worded = targets.where("size > 0 and target > 0").select("source", "words", "target")
    tilt = balance_classes(worded, goal, most)
    tilted = written(worded.mapInPandas(
        _rates(tilt, most), "source string, rates array<double>"), "rates")
    rates = written(targets.join(tilted.withColumnRenamed("source", "of"), F.col(
        "source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "rows", "target",
        "rates"), "source-rates")
    grouped = _numbered_copies(sized.withColumn("class", place).drop("kind")).join(
        rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", "order",
        F.coalesce(F.get("rates", F.col("class")), F.lit(0.0)).alias("rate"),
        F.pmod("spread", F.ceil(F.col("rows") / GROUP_ROWS)).alias("group"))
    return grouped.groupBy("source", "group").applyInPandas(
        _copies(most), "doc_id bigint, text_key bigint, size bigint, source_size bigint, "
                       "target double, copies bigint")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                    most: int = 3, even: str | None = None) -> DataFrame:
    """``docs`` with size, source_size, target and copies, as ``mix_sources`` gives them.

    Columns of these names are replaced. Rows equal in doc_id and text share their copies evenly,
    rounded to whole ones.
    """
    added = ["size", "source_size", "target", "copies"]
    shares = written(mix_sources(docs, weights, most, even).groupBy(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(
        *[F.max(c).alias(c) for c in added[:3]],
        F.round(F.avg("copies")).cast("bigint").alias("copies")), "copies")
    return docs.drop(*added).join(shares, F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.xxhash64("text") == F.col("__key"))).drop("__id", "__key")
