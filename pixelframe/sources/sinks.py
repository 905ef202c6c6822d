"""Sinks: pixel CSV text files and lossless image tables.

Writers always target a new folder (mode 'errorifexists'), so an input is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_PIXELS = 64
CSV_HEADER = "label," + ",".join(f"p{i}" for i in range(NUM_PIXELS))


def example_text(examples: DataFrame) -> DataFrame:
    """(example_key, value): each example's trimmed fields joined by commas."""
    return examples.select("example_key", F.col("text").alias("value"))


def write_pixel_csv(ranked: DataFrame, out_dir: str, num_files: int | None = None,
                    header: str = CSV_HEADER) -> None:
    """Write ``value`` lines in ``rank`` order to CSV files that each start with ``header``.

    Rows are range-partitioned on rank, so every file holds a contiguous run of ranks and
    files can be read back in name order. The single text column is written with a tab
    separator, so commas inside a line are never quoted.
    """
    spark = ranked.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ranked.repartitionByRange(n, "rank").sortWithinPartitions("rank")
     .select(F.col("value").alias(header))
     .write.mode("errorifexists").option("header", True).option("sep", "\t")
     .option("quote", '"').option("escapeQuotes", False).csv(out_dir))


def write_images(images: DataFrame, out_dir: str) -> None:
    """Store an image table losslessly as Parquet keyed by path (raw samples, no codec loss)."""
    (images.select("path", "height", "width", "channels", "data")
     .write.mode("errorifexists").parquet(out_dir))


def write_outputs(tagged: DataFrame, out_dir: str):
    """Write a frame tagged by ``output`` once, one folder per output value; returns its schema."""
    tagged.write.mode("errorifexists").partitionBy("output").parquet(out_dir)
    return tagged.schema


def read_output(spark, out_dir: str, schema, name: str, columns: list[str]) -> DataFrame:
    """One output of ``write_outputs``, with its own columns (empty when it has no rows)."""
    df = spark.read.schema(schema).parquet(out_dir)
    return df.where(F.col("output") == name).select(*columns)
