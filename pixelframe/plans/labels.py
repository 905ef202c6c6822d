"""Label-sheet and photo-labelling jobs, and the seeded photo splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, images, labelling, sampling
from ..sources import photos
from ..sources.tables import read_table
from . import ingest

SEED = 4
TEST_SIZE = 0.2


def annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "annotations")


def current_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelling.latest_sheets(annotations(spark, base_dir))


def annotation_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current label ranges per batch: highest version only; invalid sheets rejected."""
    return labelling.current_ranges(current_sheets(spark, base_dir))


def sheet_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches whose current sheet is rejected, with the reason."""
    return labelling.sheet_rejections(current_sheets(spark, base_dir))


def sheet_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of all label sheets with annotators and verdict, to audit the annotators."""
    return labelling.sheet_history(annotations(spark, base_dir))


def photo_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file's position in its batch and class from the current sheet."""
    return labelling.photo_labels(ingest.photo_files(spark, base_dir),
                                  current_sheets(spark, base_dir))


def batch_label_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and class: labelled files and how many decode as images."""
    labels = photo_labels(spark, base_dir)
    decodable = photos.judge_files(ingest.photo_contents(spark, base_dir)).select(
        "path", (F.col("status") == "ok").cast("int").alias("__ok"))
    joined = labels.join(decodable, on="path", how="left")
    return joined.groupBy("batch_id", "label").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("__ok"), F.lit(0)).cast("bigint").alias("images"))


def labelled_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable photos with a non-null label from their batch's current sheet."""
    images = ingest.photo_images(spark, base_dir)
    labels = photo_labels(spark, base_dir).where(F.col("label").isNotNull()) \
        .select("path", "label")
    return images.join(labels, on="path", how="inner")


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled decodable photos split about 80/20 by a seeded hash of the path."""
    rows = labelled_images(spark, base_dir).select("path", "label")
    return sampling.split_train_test(rows, "path", TEST_SIZE, SEED)


def split_train_test_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled decodable photos with exactly ceil(n * 0.2) test rows by the seeded order."""
    rows = labelled_images(spark, base_dir).select("path", "label")
    return sampling.split_train_test_exact(rows, "path", TEST_SIZE, SEED)


def class_mean_photos(spark: SparkSession, base_dir: str, size: int = 64) -> DataFrame:
    """Each class's average photo at ``size`` x ``size`` RGB and the deviation at every position."""
    flat = images.flatten_images(labelled_images(spark, base_dir), size, size, "RGB", keep=("label",))
    return features.vector_moments(flat, "features", by=("label",)).withColumnRenamed(
        "rows", "photos")
