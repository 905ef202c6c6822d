"""Feature-preparation, sampling and counting jobs over the pixel example tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import arrays
from ..operators import features, metrics, sampling
from ..session import scratch_path
from ..sources import grid, lines, sinks
from . import ingest

DECLARED_MAX = 250.0
NUM_CLASSES = 9
SEED = 4


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 64 pixel columns of the wide table packed into one double array, header order."""
    return grid.assemble_features(ingest.pixel_grid(spark, base_dir))


def densify_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled vectors in full dense form with their count of non-zero values."""
    assembled = grid.assemble_features(ingest.pixel_grid(spark, base_dir))
    return assembled.select("source", "label", arrays.densify("features").alias("dense"),
                            arrays.count_nonzero("features").alias("n_nonzero"))


def index_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency ranks of the training examples' categories."""
    train = ingest.line_examples(spark, base_dir).where(F.col("split") == "train")
    return features.index_categories(train.select("category"))


def one_hot_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid wide-table example's label as a nine-slot one-hot vector."""
    ex = ingest.grid_examples(spark, base_dir)
    return ex.select("source", "label", arrays.one_hot("label", NUM_CLASSES).alias("label_encoded"))


def rescale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line examples' pixels mapped from the declared range 0-250 onto 0-1, unclipped."""
    ex = ingest.line_examples(spark, base_dir)
    return ex.select("example_key", "label",
                     arrays.rescale("features", 0.0, DECLARED_MAX, 0.0, 1.0)
                     .alias("features_normalized"))


def reshape_tensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescaled wide-table vectors read as 8x8x1 row-major tensors."""
    ex = ingest.grid_examples(spark, base_dir)
    scaled = arrays.divide_values("features", DECLARED_MAX)
    return ex.select("source", "label", arrays.reshape(scaled, (8, 8, 1)).alias("matrix"))


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-position mean and sample deviation of the training rows of the wide table."""
    train = ingest.grid_examples(spark, base_dir).where(F.col("split") == "train")
    return features.feature_statistics(train.select("features"))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-table examples z-scored per position with statistics fitted on training rows."""
    ex = ingest.grid_examples(spark, base_dir)
    scaler = features.Standardizer.fit(ex.where(F.col("split") == "train").select("features"))
    return ex.select("source", "split", "label", scaler.column("features").alias("scaled"))


def shuffle_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line examples in the seeded (seed 4) pseudo-random order, with their rank."""
    ex = ingest.line_examples(spark, base_dir).select("example_key", "label")
    return sampling.shuffle_rows(ex, "example_key", SEED).select("rank", "example_key", "label")


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worker shard, mini-batch and round of every training line example (3 workers)."""
    train = ingest.line_examples(spark, base_dir).where(F.col("split") == "train") \
        .select("example_key")
    return sampling.assign_batches(train, "example_key", num_workers=3, batch_size=100,
                                   window=5, seed=5).select("example_key", "shard", "batch", "round")


def count_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line examples per split, with and without repeated lines."""
    return metrics.count_examples(ingest.line_examples(spark, base_dir))


def count_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of classes per split and the majority class's share."""
    return metrics.count_classes(ingest.line_examples(spark, base_dir))


def pixel_range_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pixel file: examples, values above the declared maximum 250, and the largest value."""
    ex = ingest.line_examples(spark, base_dir)
    above = F.size(F.filter("features", lambda x: x > F.lit(DECLARED_MAX)))
    return ex.groupBy("source").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum(above).cast("bigint").alias("values_above"),
        F.max(F.array_max("features")).alias("max_value"))


def export_pixel_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid line examples written as CSV text in the seeded shuffled order (seed 4).

    The files go to ``out_dir`` (a new folder under the checkpoint folder by default), each
    starting with the header and holding a run of consecutive ranks. Returns (rank, value).
    """
    ex = lines.line_examples(ingest.pixel_lines(spark, base_dir), keep_text=True)
    text = sinks.example_text(ex)
    ranked = sampling.shuffle_rows(text, "example_key", SEED).select("rank", "value")
    sinks.write_pixel_csv(ranked, out_dir or scratch_path(spark, "pixel-csv"))
    return ranked
