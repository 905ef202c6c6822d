"""Near-duplicate documents: HyperMinHash sketches, banding, and a check on the full sets.

A document's distinct word shingles are hashed; the top bits of a hash pick one of 128 buckets
and a bucket keeps its least remainder as six bits of leading-zero count and ten bits of
mantissa. Four registers fill one 64-bit band, so a sketch is 32 longs. Documents that share a
band are candidates; the share of equal registers, less that of chance collisions, estimates
their likeness; pairs not clearly below the threshold are settled on their full shingle sets.

Documents with equal sets form one class first, so copies never meet pair by pair. Within a
band each class meets only a few leaders; links join most of a group at once, and just the
classes outside their band's main component are then compared with the others in the band: in a
crowded band block by block, where only links leave a task, not pairs. No candidate is dropped. With 32 bands of four, a pair of likeness 0.8 shares no band about once
in 20 million times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import WordHasher, mix, slices, written
from .components import connected_components

BUCKETS, MANTISSA = 128, 10
LEADERS = 4
#: Six standard errors of a likeness estimated from 128 registers.
MARGIN = 0.21
#: Members of a band up to which it lists its pairs, and from which it compares blocks of as many.
PAIRED, BLOCK = 32, 500
#: Two unequal registers agree by chance about this often.
CHANCE = 2.0 ** -MANTISSA / 3

_SEEDS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
#: An empty bucket borrows from the first filled one in its own order.
_ORDER = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)
_ORDER[np.arange(BUCKETS), np.argmax(_ORDER == np.arange(BUCKETS)[:, None], axis=1)] = _ORDER[:, 0]
_ORDER[:, 0] = np.arange(BUCKETS)


def shingle_sets(texts: pa.Array, width: int, hasher: WordHasher):
    """Each text's sorted distinct shingle hashes; fewer words than ``width`` are one shingle."""
    words, offsets = hasher(texts)
    n = max(0, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs += words[k:k + n] * _SEEDS[k]
    runs = mix(runs)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            yield mix(np.append(words[a:b] * _SEEDS[:b - a], _SEEDS[width + b - a]).sum(
                dtype=np.uint64, keepdims=True))
        else:
            yield words[:0]


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """The sketches of non-empty sets: one row each of packed 16-bit registers."""
    least = np.empty((len(sets), BUCKETS), np.uint64)
    for i, s in enumerate(sets):
        bucket = (s >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        filled = np.zeros(BUCKETS, bool)
        filled[bucket[first]] = True
        least[i, bucket[first]] = s[first] << np.uint64(7) | np.uint64(1)
        if len(first) < BUCKETS:
            donor = _ORDER[np.arange(BUCKETS), filled[_ORDER].argmax(axis=1)]
            least[i] = least[i, donor]
    zeros = 64 - np.frexp((least >> np.uint64(11)).astype(np.float64))[1] - 11
    mantissa = (least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    registers = (zeros.astype(np.uint16) << MANTISSA) | mantissa.astype(np.uint16)
    return registers.view(np.int64)


def _sketched(width: int):
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column("text")
            for start, stop in slices(texts):
                sets = list(shingle_sets(texts[start:stop], width, hasher))
                full = [s for s in sets if len(s)]
                rows = iter(bands(full)) if full else iter(())
                keys = [np.array([mix(s).sum(dtype=np.uint64), mix(s ^ _SEEDS[0]).sum(
                    dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], batch.column("text_key")[start:stop],
                     pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                     pa.array([next(rows) if len(s) else None for s in sets],
                              pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands"])
    return run


def _alike(threshold: float):
    """Keep pairs whose sketches do not rule out the threshold."""
    def run(batches):
        for batch in batches:
            a, b = (batch.column(f"bands_{side}").flatten().to_numpy().view(np.uint16)
                    .reshape(-1, BUCKETS) for side in "ab")
            equal = (a == b).mean(axis=1)
            likeness = (equal - CHANCE) / (1 - CHANCE)
            yield batch.select(["a", "b"]).filter(pa.array(likeness >= threshold - MARGIN))
    return run


def _sets(width: int):
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            texts = batch.column("text")
            for start, stop in slices(texts):
                found = [s.tobytes() for s in shingle_sets(texts[start:stop], width, hasher)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:stop], pa.array(found, pa.binary())],
                    ["id", "shingles"])
    return run


def _confirmed(percent: int):
    """Keep pairs that reach the threshold on their full sets."""
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int,
           percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` of class ids that are linked."""
    def with_sides(table: DataFrame, value: str, of: DataFrame) -> DataFrame:
        for side in "ab":
            of = of.join(table.select(F.col("id").alias(side),
                                      F.col(value).alias(f"{value}_{side}")), side)
        return of

    near = written(with_sides(classes, "bands", pairs).mapInArrow(
        _alike(percent / 100), "a bigint, b bigint"), "pairs")
    sets = _shingles(near.select(F.explode(F.array("a", "b")).alias("id")), classes, docs, width)
    return written(with_sides(sets, "shingles", near).mapInArrow(
        _confirmed(percent), "a bigint, b bigint"), "links")


def _shingles(ids: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the classes in ``ids``, from the text of one of their documents."""
    needed = ids.select("id").distinct().join(classes.select(
        "id", F.col("doc_id").alias("least_id"), F.col("text_key").alias("key")), "id")
    texts = docs.join(needed, F.col("doc_id").eqNullSafe(F.col("least_id"))
                      & (F.col("text_key") == F.col("key"))).select("id", "text")
    sets = written(texts.mapInArrow(_sets(width), "id bigint, shingles binary"), "sets")
    return sets.dropDuplicates(["id"]) if _repeats(sets) else sets


def _repeats(sets: DataFrame) -> bool:
    """Whether equal rows of the input gave a class its set twice."""
    return bool(sets.groupBy("id").count().where("count > 1").head(1))


def _leader_pairs(shared: DataFrame) -> DataFrame:
    """Every class of a band with each of the band's leaders."""
    leaders = shared.groupBy("band").agg(F.array_distinct(F.array(*[
        F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(LEADERS)])).alias("leaders"))
    return shared.join(leaders, "band").select("id", F.explode("leaders").alias("leader")).where(
        "id <> leader").select(F.least("id", "leader").alias("a"),
                               F.greatest("id", "leader").alias("b")).distinct()


def _open_bands(shared: DataFrame, links: DataFrame) -> DataFrame:
    """(band, id, component, main, n, n_rest) of the bands that hold several components.

    A band's main component is its largest; ``n_rest`` counts the classes outside it.
    """
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    placed = written(shared.join(found.join(sizes, "component").withColumnRenamed(
        "node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size")), "placed")
    split = placed.groupBy("band").agg(
        F.max_by("component", "size").alias("main"), F.min("component").alias("lo"),
        F.max("component").alias("hi"), F.count("*").alias("n")).where("lo < hi")
    placed = placed.join(split.select("band", "main", "n"), "band").drop("size")
    rest = placed.where("component <> main").groupBy("band").agg(F.count("*").alias("n_rest"))
    return written(placed.join(rest, "band"), "open")


def _open_pairs(bands_: DataFrame) -> DataFrame:
    """Pairs of different components that share a band."""
    rest = bands_.where("component <> main").select(
        "band", F.col("id").alias("x"), F.col("component").alias("of_x"))
    return rest.join(bands_, "band").where(
        "component <> of_x and (component = main or id < x)").select(
        F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")).distinct()


def _maybe_linked(threshold: float):
    """The rows of a block with a partner of another component that may reach the threshold."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sketch = np.stack(rows["bands"].to_numpy()).view(np.uint16)
        rest, of = rows["rest"].to_numpy(), rows["component"].to_numpy()
        keep = np.zeros(len(rows), bool)
        others = np.flatnonzero(~rest)
        for i in np.flatnonzero(rest):
            near = ((sketch[others] == sketch[i]).mean(axis=1) >= threshold - MARGIN) & (
                of[others] != of[i])
            keep[others[near]] = True
            keep[i] = near.any()
        return rows.loc[keep, ["band", "i", "j", "id", "component", "rest"]]
    return run


def _block_links(percent: int):
    """Links of a block's classes outside the main component, one to each other component."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        rest = rows["rest"].to_numpy()
        others, loose = rows[~rest], rows[rest]
        sets = [np.frombuffer(x, np.uint64) for x in others["shingles"]]
        if sets:
            sizes = np.array([len(x) for x in sets])
            owner, every = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            ids, of = others["id"].to_numpy(), others["component"].to_numpy()
            for x, own, raw in zip(loose["id"], loose["component"], loose["shingles"]):
                mine = np.frombuffer(raw, np.uint64)
                at = np.minimum(np.searchsorted(mine, every), len(mine) - 1)
                both = np.bincount(owner[mine[at] == every], minlength=len(sets))
                linked = np.flatnonzero(
                    (100 * both >= percent * (sizes + len(mine) - both)) & (of != own))
                linked = linked[np.unique(of[linked], return_index=True)[1]]
                found += [(min(x, y), max(x, y)) for y in ids[linked].tolist()]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _links_by_block(bands_: DataFrame, classes: DataFrame, docs: DataFrame, width: int,
                    percent: int) -> DataFrame:
    """The links that join different components within crowded bands."""
    def blocks(n: str) -> Column:
        return F.ceil(F.col(n) / BLOCK)

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), blocks(n) - 1))

    keys = ["band", "id", "component"]
    rows = bands_.select(*keys, F.lit(False).alias("rest"), block("n").alias("i"),
                         every("n_rest").alias("j")).unionByName(
        bands_.where("component <> main").select(
            *keys, F.lit(True).alias("rest"), every("n").alias("i"), block("n_rest").alias("j")))
    near = written(rows.join(classes.select("id", "bands"), "id").groupBy(
        "band", "i", "j").applyInPandas(
        _maybe_linked(percent / 100),
        "band bigint, i bigint, j bigint, id bigint, component bigint, rest boolean"), "blocks")
    sets = _shingles(near, classes, docs, width)
    return written(near.join(sets, "id").groupBy("band", "i", "j").applyInPandas(
        _block_links(percent), "a bigint, b bigint").distinct(), "links")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_key) of every row of ``docs(doc_id, text)``.

    Two documents are linked if 100 * common shingles >= ``percent`` * all their shingles.
    ``component_id`` is the least doc_id reachable over links, ``kept`` whether it is the row's
    own. Null and wordless texts have no shingles and are linked with nothing. Rows that repeat
    a doc_id are documents of their own. A null doc_id names a component only where no other
    can, and is kept only then. ``text_key`` tells apart texts under one doc_id.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = written(docs.mapInArrow(
        _sketched(width), "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, "
                          "bands array<bigint>"), "sketches")
    named = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    classes = written(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min(named).alias("least"), F.first("bands").alias("bands")).select(
        F.monotonically_increasing_id().alias("id"), "set_key", "least.doc_id", "least.text_key",
        "bands"), "classes")

    members = classes.select("id", F.posexplode("bands")).select(
        "id", F.xxhash64("pos", "col").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = written(members.join(crowded, "band"), "bands")
    tested = written(_leader_pairs(shared), "candidates")
    links = _links(tested, classes, docs, width, percent)
    open_bands = _open_bands(shared, links)
    rest = written(_open_pairs(open_bands.where(F.col("n") <= PAIRED)).join(
        tested, ["a", "b"], "left_anti"), "candidates")
    links = links.unionByName(_links(rest, classes, docs, width, percent)).unionByName(
        _links_by_block(open_bands.where(F.col("n") > PAIRED), classes, docs, width, percent))

    found = connected_components(links).join(
        classes.select(F.col("id").alias("node"), "set_key", "doc_id"), "node")
    names = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = found.join(names, "component").select("set_key", "component_id")
    alone = classes.select("set_key", F.col("doc_id").alias("own_id"))
    labels = alone.join(linked, "set_key", "left").select(
        "set_key", F.coalesce("component_id", "own_id").alias("component_id"))
    return sketches.drop("bands").join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"), "text_key").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.

    Wordless texts all stay, and so do differing texts without a doc_id, which name no group.
    Of rows equal in doc_id and text one stays.
    """
    apart = F.when((F.col("n_shingles") == 0) | F.col("component_id").isNull(), F.col("text_key"))
    kept = near_duplicates(docs, width, percent).where("kept").groupBy(
        F.col("component_id").alias("__kept_id"), apart.alias("apart")).agg(
        F.min("text_key").alias("__kept_key"))
    keyed = docs.withColumn("__key", F.xxhash64("text"))
    return keyed.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept_id"))
                      & F.col("__key").eqNullSafe(F.col("__kept_key")), "left_semi").dropDuplicates(
        ["doc_id", "__key"]).drop("__key")
