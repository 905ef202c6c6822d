"""Label-sheet ranges that the pictures contradict, told by networks that never saw the batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labelling, layers, training
from ..operators.ordinal import with_position
from ..session import scratch_path
from . import ingest, labels, scoring, train
from .training_set import PreparedPhotos

#: Positions that share a join key with the ranges over them.
SPAN = 1_000


def batch_groups(photos: DataFrame, groups: int = 3) -> DataFrame:
    """(batch_id, group) of every batch of ``photos(batch_id, label)``.

    Batches with labelled photos are dealt out in turn. The others join group 1, so that a batch
    lacks labelled photos in other groups only if no other batch has any.
    """
    batches = photos.groupBy("batch_id").agg(F.max(F.col("label").isNotNull()).alias("labelled"))
    dealt = with_position(batches.where("labelled").select("batch_id"), ["batch_id"], name="place")
    return dealt.select("batch_id", (F.col("place") % groups).cast("int").alias("group")).unionByName(
        batches.where("not labelled").select("batch_id", F.lit(1).alias("group")))


def range_evidence(sheets: DataFrame, classified: DataFrame) -> DataFrame:
    """Per distinct non-empty range of ``sheets``: images, agreeing and the class most of them get.

    ``classified(batch_id, position, found)`` holds one row per image; a null ``found`` counts as
    an image only. Rows and ranges meet by batch and span of positions, so that a large batch is
    spread over many tasks. Ranges may overlap or reach past the batch.
    """
    last = classified.groupBy("batch_id").agg(F.max("position").alias("last"))
    ranges = sheets.select(*labelling.SHEET_COLUMNS).where("lo < hi").distinct().join(
        last, "batch_id", "left")
    start = F.greatest("lo", F.lit(0))
    end = F.when(F.col("last").isNotNull(), F.least(F.col("hi") - 1, F.col("last")))
    spans = ranges.withColumn("span", F.explode_outer(F.when(start <= end, F.sequence(
        F.floor(start / SPAN), F.floor(end / SPAN))))).drop("last")
    images = classified.select(F.col("batch_id").alias("of"), "position", "found", F.floor(
        F.col("position") / SPAN).alias("within"))
    met = spans.join(images, (F.col("batch_id") == F.col("of")) & (F.col("span") == F.col(
        "within")) & (F.col("position") >= F.col("lo")) & (F.col("position") < F.col("hi")), "left")
    votes = F.array(*[F.count_if(F.col("found") == k) for k in range(labelling.NUM_CLASSES)])
    return met.groupBy(*labelling.SHEET_COLUMNS).agg(
        F.count("position").alias("images"),
        F.count_if(F.col("found") == F.col("label")).alias("agreeing"), votes.alias("votes")).select(
        *labelling.SHEET_COLUMNS, "images", "agreeing", F.when(F.array_max("votes") > 0, (
            F.array_position("votes", F.array_max("votes")) - 1).cast("int")).alias("found"))


def suspect_label_ranges(spark: SparkSession, base_dir: str, epochs: int = train.EPOCHS,
                         groups: int = 3) -> DataFrame:
    """How far the pictures bear out each range of every sheet version, invalid sheets included.

    The photos of each group of batches are classified by a network trained on the labelled ones
    of the other groups. ``agreeing`` and ``found`` are null for a batch if no other has any.
    """
    prepared = PreparedPhotos(spark, scratch_path(spark, "prepared-photos"))
    prepared.add(ingest.photo_contents(spark, base_dir))
    photos = prepared.images().drop("batch_id").join(labels.photo_labels(spark, base_dir), "path")
    path = scratch_path(spark, "audit-photos")
    photos.join(batch_groups(photos.select("batch_id", "label"), groups), "batch_id").write.parquet(
        path)
    rows = spark.read.parquet(path)
    spec = scoring.stored_network(spark, base_dir, scoring.PHOTO_MODEL)
    parts = []
    for group in range(groups):
        own, others = rows.where(F.col("group") == group), rows.where(
            (F.col("group") != group) & F.col("label").isNotNull())
        if others.isEmpty():
            parts.append(own.select("batch_id", "position", F.lit(None).cast("int").alias("found")))
            continue
        network = training.train(others, spec, train.classifier_config(scale=train.BYTE_SCALE, epochs=epochs),
                                 id_col="path").network
        parts.append(layers.predict(own, network, "features", scale=train.BYTE_SCALE, keep=[
            "batch_id", "position"]).select(
            "batch_id", "position", F.col("prediction_index").alias("found")))
    target = scratch_path(spark, "audit-classes")
    reduce(DataFrame.unionByName, parts).write.parquet(target)
    known, only = rows.where("label is not null").agg(
        F.count_distinct("batch_id"), F.min("batch_id")).first()
    alone = F.lit(known == 0) | (F.lit(known == 1) & F.col("batch_id").eqNullSafe(F.lit(only)))
    return range_evidence(labels.annotations(spark, base_dir), spark.read.parquet(target)).withColumn(
        "agreeing", F.when(~alone, F.col("agreeing")))
