"""Benchmark decontamination by winnowing, in DataFrame functions only.

Both sides cut texts into words and hash every run of four. Of the seven runs inside a window
of ten words the least hash is the window's fingerprint, so two equal windows always have equal
fingerprints, while a document has only about one fingerprint for every four words. Documents
that share a fingerprint with the benchmark are read again; their windows with such a
fingerprint are compared word by word, which extends a hit over every shared window and leaves
out chance hits. A benchmark text shorter than a window is a window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, let, written

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 4


def word_list(text: Column) -> Column:
    """Words of a lower-cased text: runs of a-z, 0-9 and everything beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def _fingerprints(words: Column, length: int) -> Column:
    """The fingerprint of each window of ``length`` words, in order of the windows' starts."""
    run = min(RUN, length)
    width = length - run + 1
    none = F.array().cast("array<bigint>")

    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= length, F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (run - 1)),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(-1, run - 1)]))).otherwise(
            none)

    def least(found: Column) -> Column:
        return F.when(F.size(found) > 0, F.transform(
            F.sequence(F.lit(1), F.size(found) - (width - 1)),
            lambda i: F.array_min(F.slice(found, i, width)))).otherwise(none)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(runs(hashes), least))


def _windows(docs: DataFrame, keys: list[str], length: int) -> DataFrame:
    """(keys, start, print, words) of every window; fingerprints ignore case in all scripts."""
    listed = docs.select(*keys, word_list(ascii_lower(F.col("text"))).alias("words"),
                         word_list(F.lower("text")).alias("folded"), *(
                             ["prints"] if "prints" in docs.columns else []))
    listed = listed.withColumn("found", _fingerprints(F.col("folded"), length))
    return listed.select("*", F.posexplode("found").alias("start", "print")).withColumn(
        "window", F.array_join(F.slice("words", F.col("start") + 1, length), " "))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where benchmark texts occur in documents.

    Returns (doc_id, text_key, spans, items) for each document that holds a window of ``window``
    consecutive words of a benchmark text: ``spans`` are the (start, length) in words of all its
    hits, in order, and ``items`` the item_ids whose windows occur. ``text_key`` tells apart
    texts under one doc_id. Null and wordless texts hit nothing. Items without an id count as
    hits but are not listed; repeated items are listed once.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = benchmark.select("item_id", "text", F.least(
        F.size(word_list(ascii_lower(F.col("text")))), F.lit(window)).alias("length"))
    items = written(items.where("length > 0"), "items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    hits = None
    for length in lengths:
        wanted = _windows(items.where(F.col("length") == length), ["item_id"], length)
        wanted = written(wanted.groupBy("window").agg(
            F.first("print").alias("print"), F.collect_set("item_id").alias("items")), "windows")
        prints = docs.select("doc_id", "text_key", F.explode(F.array_distinct(_fingerprints(
            word_list(F.lower("text")), length))).alias("print"))
        marked = prints.join(written(wanted.select("print").distinct(), "prints"), "print")
        marked = written(marked.groupBy("doc_id", "text_key").agg(
            F.collect_set("print").alias("prints")), "marked")
        suspects = docs.join(marked.select(F.col("doc_id").alias("id"), F.col("text_key").alias(
            "key"), "prints"), F.col("doc_id").eqNullSafe(F.col("id")) & (
            F.col("text_key") == F.col("key"))).dropDuplicates(["doc_id", "text_key"])
        found = _windows(suspects, ["doc_id", "text_key"], length).where(
            F.array_contains("prints", F.col("print"))).select(
            "doc_id", "text_key", "start", "window")
        found = found.join(wanted.select("window", "items"), "window").select(
            "doc_id", "text_key", "items",
            F.struct("start", F.lit(length).alias("length")).alias("span"))
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.where("false").select(
            "doc_id", "text_key",
            F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
            F.array().cast(benchmark.select(F.array("item_id")).dtypes[0][1]).alias("items"))
    return hits.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def covered(spans: Column) -> Column:
    """How many words lie in any of the spans, which are in order of their starts."""
    state = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def step(acc: Column, span: Column) -> Column:
        end = (span["start"] + span["length"]).cast("bigint")
        start = F.greatest(span["start"].cast("bigint"), acc["end"])
        return F.struct(F.greatest(acc["end"], end).alias("end"),
                        (acc["n"] + F.greatest(end - start, F.lit(0))).alias("n"))

    return F.aggregate(spans, state, step, lambda acc: acc["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document, hit or not.

    ``n_hit`` counts the words inside benchmark windows. Null texts have no words.
    """
    hits = contaminated_words(docs, benchmark, window).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), covered(F.col("spans")).alias(
            "n_hit"), "items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(
        word_list(F.lower("text"))).cast("bigint").alias("n_words"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold ``window`` consecutive words of a benchmark text.

    Shorter benchmark texts, such as a single number, would fit too many documents by chance.
    """
    full = benchmark.where(F.size(word_list(ascii_lower(F.col("text")))) >= window)
    hits = contaminated_words(docs, full, window).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.xxhash64("text") == F.col("__key")), "left_anti")
