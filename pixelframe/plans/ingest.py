"""Ingest jobs: raw pixel lines, the wide pixel table and landed photos into example tables.

Each function takes a session and the folder holding the stored tables and returns a lazy
DataFrame; nothing but writes and the decoding of JPEGs runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import grid, lines, photos, sinks
from ..sources.tables import read_table


def pixel_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pixel_lines").select("source", "value")


def pixel_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pixel_grid")


def photo_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "photo_files")


def photo_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files with their bytes (only the columns decoding needs)."""
    return photo_files(spark, base_dir).select("path", "batch_id", "content")


def line_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid labelled examples of the pixel lines (the examples table of line ingest)."""
    return lines.line_examples(pixel_lines(spark, base_dir))


def grid_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid labelled examples of the wide pixel table."""
    return grid.grid_examples(pixel_grid(spark, base_dir))


def decoded_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return photos.decode_files(photo_contents(spark, base_dir))


def photo_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decodable photos as an image table keyed by path."""
    return photos.photo_images(decoded_photos(spark, base_dir))


def ingest_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Validate the pixel lines once and write the examples table and the quarantine.

    Returns (examples, quarantine) read back from ``out_dir`` (a fresh folder under the
    checkpoint folder by default).
    """
    target = out_dir or scratch_path(spark, "line-ingest")
    schema = sinks.write_outputs(lines.line_outputs(pixel_lines(spark, base_dir)), target)
    return (sinks.read_output(spark, target, schema, "examples", lines.EXAMPLE_COLUMNS),
            sinks.read_output(spark, target, schema, "quarantine", lines.QUARANTINE_COLUMNS))


def ingest_grid(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Validate the wide table once and write the examples table and the quarantine."""
    target = out_dir or scratch_path(spark, "grid-ingest")
    schema = sinks.write_outputs(grid.grid_outputs(pixel_grid(spark, base_dir)), target)
    return (sinks.read_output(spark, target, schema, "examples", grid.EXAMPLE_COLUMNS),
            sinks.read_output(spark, target, schema, "quarantine", grid.QUARANTINE_COLUMNS))


def ingest_photos(spark: SparkSession, base_dir: str, out_dir: str | None = None):
    """Decode every landed file once and write the image table and the quarantine."""
    target = out_dir or scratch_path(spark, "photo-ingest")
    schema = sinks.write_outputs(photos.photo_outputs(decoded_photos(spark, base_dir)), target)
    return (sinks.read_output(spark, target, schema, "images", photos.IMAGE_COLUMNS),
            sinks.read_output(spark, target, schema, "quarantine", photos.QUARANTINE_COLUMNS))


# Queries ---------------------------------------------------------------------------------

def line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pixel CSV lines to a written table of labelled examples (and a quarantine)."""
    return ingest_lines(spark, base_dir)[0]


def line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel lines that are neither data, header nor blank, with the first rule broken."""
    return lines.line_quarantine(pixel_lines(spark, base_dir))


def drop_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pixel lines without their header lines, wherever those occur."""
    return lines.drop_header_rows(pixel_lines(spark, base_dir))


def parse_labeled_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-header, non-blank lines split into label, category and features, unjudged."""
    return lines.parse_labeled_lines(pixel_lines(spark, base_dir))


def feature_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pixel values the data lines carry: lines and files per width."""
    parsed = lines.parse_labeled_lines(pixel_lines(spark, base_dir))
    return parsed.groupBy("n_values").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("source").alias("files"))


def grid_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid wide-table rows written as labelled examples (invalid ones to a quarantine)."""
    return ingest_grid(spark, base_dir)[0]


def grid_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide-table rows that cannot be examples, with the reason."""
    return grid.grid_quarantine(pixel_grid(spark, base_dir))


def photo_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed photo files decoded by content into a written image table keyed by path."""
    return ingest_photos(spark, base_dir)[0]


def photo_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that are empty or cannot be decoded, with the reason."""
    return photos.photo_quarantine(photos.judge_files(photo_contents(spark, base_dir)))
