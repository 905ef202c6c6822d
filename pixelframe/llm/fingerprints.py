"""Document fingerprints that add up: a multiset hash over paragraphs, in DataFrame functions.

Every paragraph has a wide vector and a text's fingerprint is their sum, each lane modulo a power
of two. Texts of the same paragraphs in any order have equal fingerprints, and a paragraph is
added to or taken from a fingerprint without its text (``plus``, ``minus``).

The first four lanes come from a hash of the whole paragraph and tell texts apart. The others sum
up hashes of its word pairs, bit by bit: 62 counters, packed two to a lane, each with room for all
pairs of the longest text that a column can hold. As each pair sets half of the counters at
random, the angle between two texts' counters estimates how many pairs they share, which gives a
likeness from fingerprints alone (standard error about 0.12).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import let

EXACT, PACKED, BITS = 4, 31, 31
MASK = (1 << 62) - 1


def _lanes(a: Column, b: Column, sign: int) -> Column:
    return F.zip_with(a, b, lambda x, y: (x + sign * y).bitwiseAND(F.lit(MASK)))


def plus(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return _lanes(a, b, 1)


def minus(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``."""
    return _lanes(a, b, -1)


def _paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def _pairs(text: Column) -> Column:
    """A hash of every word with the one before it in its paragraph."""
    return F.flatten(F.transform(_paragraphs(text), lambda p: let(
        F.split(p, " +"), lambda words: F.transform(
            words, lambda w, i: F.xxhash64(w, F.get(words, i - 1))))))


def _exact(text: Column, lane: int) -> Column:
    return F.aggregate(_paragraphs(text), F.lit(0).cast("bigint"), lambda acc, p: (
        acc + F.xxhash64(p, F.lit(lane)).bitwiseAND(F.lit(MASK >> 1))).bitwiseAND(F.lit(MASK)))


def fingerprints(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``rows`` with ``name``, an array of longs, in place of the column ``text``.

    A null text counts as empty; its lanes are all 0. The last element is the number of word
    pairs. Equal rows come back as often as they came.
    """
    keys = [c for c in rows.columns if c != text]
    exact = [f"__exact{i}" for i in range(EXACT)]
    pairs = rows.select(*keys, *[_exact(F.col(text), i).alias(c) for i, c in enumerate(exact)],
                        _pairs(F.col(text)).alias("__pairs")).select(
        *keys, *exact, F.posexplode_outer("__pairs").alias("__at", "__pair"))
    sums = pairs.groupBy(*keys, *exact).agg(
        F.sum(F.when(F.coalesce("__at", F.lit(0)) == 0, 1).otherwise(0)).alias("__rows"),
        F.count("__pair").alias("__n"),
        *[F.sum(F.shiftrightunsigned("__pair", i).bitwiseAND(F.lit(1).cast("bigint"))).alias(
            f"__sum{i}") for i in range(2 * PACKED)])
    # Equal rows are summed together; packed only after the division, no counter meets the next.
    each = [F.coalesce(F.expr(c), F.lit(0).cast("bigint")) for c in [
        *(f"__sum{i} div __rows + shiftleft(__sum{i + PACKED} div __rows, {BITS})"
          for i in range(PACKED)), "__n div __rows"]]
    return sums.select(*keys, F.array(*exact, *each).alias(name), F.explode(
        F.sequence(F.lit(1), F.col("__rows"))).alias("__copy")).drop("__copy")


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _angles(fingerprint: Column) -> Column:
    """The counters of word pairs, each less its expected half."""
    n = F.element_at(fingerprint, -1)
    return F.flatten(F.transform(F.slice(fingerprint, EXACT + 1, PACKED), lambda x: F.array(*[
        (2 * F.shiftright(x, BITS * k).bitwiseAND(F.lit((1 << BITS) - 1)) - n).cast("double")
        for k in range(2)])))


def likeness(a: Column, b: Column) -> Column:
    """About the cosine of two texts' word pairs, 0 to 1; 1 for equal fingerprints."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    cosine = let(_angles(a), lambda x: let(_angles(b), lambda y: F.try_divide(
        dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``next_id`` and ``next_text``, the document after each by id.

    The first document follows the last. Rows that share an id follow one another by a hash of
    their text; rows without an id have no next. Ids are cut into as many ranges as the session
    has shuffle partitions; the first row of a range is copied to the end of the one before, so
    one shuffle suffices and no task sorts everything.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least, bounds = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()
    bounds = sorted({b for b in bounds or [] if b > least})
    known = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    place = F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(n))).otherwise(
        F.size(F.filter(known, lambda b: b <= F.col("doc_id")))).cast("int")
    seats = F.array(
        F.struct(place.alias("range"), F.lit(0).alias("guest")),
        F.when(F.array_contains(known, F.col("doc_id")), F.struct(
            (place - 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(F.col("doc_id") == least, F.struct(
            F.lit(len(bounds)).alias("range"), F.lit(2).alias("guest"))))
    seated = docs.select("doc_id", "text", F.explode(F.array_compact(seats)).alias("seat"))
    order = Window.partitionBy("seat.range").orderBy("seat.guest", "doc_id", F.xxhash64("text"))
    named = F.col("doc_id").isNotNull()
    return seated.select("doc_id", "text", "seat", *[
        F.when(named, F.lead(c).over(order)).alias(f"next_{c.removeprefix('doc_')}")
        for c in ("doc_id", "text")]).where("seat.guest = 0").drop("seat")
