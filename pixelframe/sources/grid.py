"""The wide pixel table: one integer column per pixel, as a CSV read with a header gives it.

Validation, feature packing and quarantine are single projections over the scan, so Catalyst
prunes to the columns used and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .lines import landing_path

NUM_PIXELS = 64
NUM_CLASSES = 9
TEST_PREFIX = "incoming/wide/test_"


def pixel_columns(df: DataFrame, exclude: tuple[str, ...] = ("source", "label")) -> list[str]:
    """Every column except ``exclude``, in header order: the feature columns."""
    return [c for c in df.columns if c not in exclude]


def read_pixel_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read wide pixel CSV files with a header; every column is an int unless a schema is given.

    Names come from the header, and a field that is no whole number becomes null, so that the row can
    be quarantined. The path from the ``incoming`` folder on becomes the ``source`` column. All
    files must have their columns in the same order: reading one that has not fails.
    """
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if schema is not None:
        df = reader.schema(schema).csv(path)
        return df.select(landing_path().alias("source"), *df.columns)
    names = reader.csv(path).columns
    df = reader.schema(", ".join(f"`{c}` double" for c in names)).csv(path)
    whole = [F.when(F.col(c) == F.floor(c), F.col(c)).try_cast("int").alias(c) for c in names]
    return df.select(landing_path().alias("source"), *whole)


def _label_ok(label: Column) -> Column:
    return label.isNotNull() & label.between(0, NUM_CLASSES - 1)


def _null_count(cols: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def assemble_features(df: DataFrame, exclude: tuple[str, ...] = ("source", "label"),
                      dtype: str = "double") -> DataFrame:
    """Pack every non-excluded column into one array, in header order.

    Rows with a null feature are left out, as a vector assembler cannot hold them; the label
    is copied as it is.
    """
    cols = pixel_columns(df, exclude)
    no_null = F.lit(True)
    for c in cols:
        no_null = no_null & F.col(c).isNotNull()
    return df.where(no_null).select(
        "source", "label", F.array(*[F.col(c).cast(dtype) for c in cols]).alias("features"))


def grid_examples(df: DataFrame) -> DataFrame:
    """Valid rows as labelled examples: label in 0-8 and no null pixel; values kept as they are."""
    cols = pixel_columns(df)
    valid = _label_ok(F.col("label")) & (_null_count(cols) == 0)
    return df.where(valid).select(
        "source",
        F.when(F.col("source").startswith(TEST_PREFIX), F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
        F.col("label").cast("int").alias("label"),
        F.concat(F.lit("class_"), F.col("label").cast("string")).alias("category"),
        F.array(*[F.col(c).cast("float") for c in cols]).alias("features"),
    )


def grid_quarantine(df: DataFrame) -> DataFrame:
    """Rows that cannot be examples, with reason 'label' or 'pixel' and their null pixel count."""
    cols = pixel_columns(df)
    nulls = _null_count(cols)
    reason = F.when(~_label_ok(F.col("label")), F.lit("label")).when(nulls > 0, F.lit("pixel"))
    return (
        df.select("source", "label", reason.alias("reason"), nulls.cast("int").alias("null_pixels"))
        .where(F.col("reason").isNotNull())
    )


def grid_outputs(df: DataFrame) -> DataFrame:
    """One judgement of the wide table, rows tagged ``output`` 'examples' or 'quarantine'."""
    cols = pixel_columns(df)
    nulls = _null_count(cols)
    label_ok = _label_ok(F.col("label"))
    good = label_ok & (nulls == 0)
    return df.select(
        F.when(good, F.lit("examples")).otherwise(F.lit("quarantine")).alias("output"),
        "source",
        F.when(good, F.when(F.col("source").startswith(TEST_PREFIX), F.lit("test"))
               .otherwise(F.lit("train"))).alias("split"),
        F.col("label").cast("int").alias("label"),
        F.when(good, F.concat(F.lit("class_"), F.col("label").cast("string"))).alias("category"),
        F.when(good, F.array(*[F.col(c).cast("float") for c in cols])).alias("features"),
        F.when(~good, F.when(~label_ok, F.lit("label")).otherwise(F.lit("pixel"))).alias("reason"),
        F.when(~good, nulls.cast("int")).alias("null_pixels"),
    )


EXAMPLE_COLUMNS = ["source", "split", "label", "category", "features"]
QUARANTINE_COLUMNS = ["source", "label", "reason", "null_pixels"]
