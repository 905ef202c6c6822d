"""The corpus jobs over the stored tables, each a thin query on one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination, fingerprints, license_scan, mixing, near_duplicates, page_text, periodic_runs,
    quality, repeated_lines, surrogates, url_filter, vector_clusters, web_archive,
)
from .common import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark texts."""
    found = decontamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, on four-word shingles."""
    return near_duplicates.near_duplicates(
        _table(spark, folder, "documents"), width=4, percent=80).drop("text_key")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of each document, learnt from three quarters of the labelled ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(False))
    model = quality.fit_rules(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of 50 words or more that occur earlier in the corpus."""
    return repeated_lines.without_repeated_passages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, by its source's target.

    Within the targets, languages keep their shares.
    """
    return mixing.mix_sources(_table(spark, folder, "documents"), even="lang").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document, of an edited copy, and their likeness.

    The edited copy ends, for its last quarter, with the beginning of the next document.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(
        "text", F.lit("")).alias("text"))
    cut = F.floor(F.length("text") / 4)
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.coalesce(
        F.substring("next_text", F.lit(1), cut), F.lit("")))
    rows = fingerprints.with_next(docs).select(
        "doc_id", F.xxhash64("text").alias("key"), F.length("text").cast("bigint").alias("n_chars"),
        "next_id", F.xxhash64("next_text").alias("next_key"), "text", edited.alias("edited"))
    both = rows.select("doc_id", "key", "n_chars", "next_id", "next_key", F.inline(F.array(
        F.struct(F.lit("").alias("edited_sha256"), F.col("text").alias("body")),
        F.struct(F.sha2("edited", 256).alias("edited_sha256"), F.col("edited").alias("body")))))
    found = written(fingerprints.fingerprints(both, "body", "sums"), "fingerprints")
    own = found.where("edited_sha256 = ''").groupBy("doc_id", "key").agg(
        F.first("sums").alias("own"))
    after = own.select(F.col("doc_id").alias("id"), F.col("key").alias("of"),
                       F.col("own").alias("next"))
    own = own.select(F.col("doc_id").alias("own_id"), F.col("key").alias("own_key"), "own")
    joined = found.where("edited_sha256 <> ''").join(
        own, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key"))).join(
        after, (F.col("next_id") == F.col("id")) & (F.col("next_key") == F.col("of")), "left")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("own")).alias(
            "fingerprint"), fingerprints.as_text(F.col("sums")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("sums")).alias("near_edited"),
        F.coalesce(fingerprints.likeness(F.col("own"), F.col("next")), F.lit(0.0)).alias(
            "near_next"))


def private_data_surrogates(spark: SparkSession, folder: str,
                            key: str = "corpus") -> DataFrame:
    """The documents with personal data and secrets replaced by surrogates."""
    return surrogates.with_surrogates(_table(spark, folder, "documents"), key)


#: The longest rule that fits a url decides.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl may keep, by rule or by the standing of their host."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_main_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of web archives written from the pages, as read back."""
    return web_archive.archive_round_trip(_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or carries, and where it first and last names one."""
    found = license_scan.license_notices(_table(spark, folder, "documents"))
    named = F.transform("places", lambda p: p["label"])
    carried = F.transform("notices", lambda n: n["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, carried)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform(
            "notices", lambda n: n["containment"])), F.lit(0.0))).alias("score"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic stretches of each document: how many, the longest, and digests of all."""
    found = periodic_runs.with_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias(
            "start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias(
            "period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def embedding_clusters(spark: SparkSession, folder: str, scale: int = 256) -> DataFrame:
    """Forty clusters of the 64-component embeddings, whose components count in 1/256 steps."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: F.abs(x) * scale < 2**62)
    points = _table(spark, folder, "embeddings").select(
        "vec_id", F.when(finite, steps).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = vector_clusters.cluster_vectors(
        points, 64, [drawn.isNull(), drawn], k=40, rounds=5)
    digests = centroids.select("cluster", F.sha2(F.array_join(F.transform(
        "centroid", lambda x: x.cast("string")), ","), 256).alias("centroid_sha256"))
    return vector_clusters.with_inertia(assigned).join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
