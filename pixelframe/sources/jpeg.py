"""JPEG photos held as bytes in a table, decoded by Spark's image source.

That source reads files, so the tasks first write each different photo into a file of its own in
the scratch folder, through Spark's own writer, which reaches any store that Spark does. What
comes back is joined by the digest of the bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path, ship_package

SIGNATURE = b"\xff\xd8\xff"
_MARKER = re.compile(rb"\xff+[^\x00\xd0-\xd7\xff]")


def is_jpeg(content: Column) -> Column:
    """Whether the bytes begin as a JPEG does."""
    return F.substring(content, 1, len(SIGNATURE)) == F.lit(SIGNATURE)


def reaches_end(data: bytes) -> bool:
    """Whether a JPEG goes on to its end marker, stepping over segments and picture data.

    Readers fill up a photo that was cut short, so this is told before decoding.
    """
    at = 2
    while found := _MARKER.match(data, at):
        kind = data[found.end() - 1]
        if kind == 0xD9:
            return True
        at = found.end() + int.from_bytes(data[found.end():found.end() + 2])
        if kind == 0xDA:
            following = _MARKER.search(data, at)
            at = following.start() if following else len(data)
    return False


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = [reaches_end(x.as_py()) for x in batch.column("content")]
        yield batch.drop_columns(["content"]).append_column("whole", pa.array(whole, pa.bool_()))


def _red_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The image source gives blue first."""
    for batch in batches:
        data = [x.as_py() if n not in (3, 4) else np.frombuffer(x.as_buffer(), np.uint8).reshape(
            -1, n)[:, [2, 1, 0, 3][:n]].tobytes()
            for x, n in zip(batch.column("data"), batch.column("channels").to_pylist())]
        at = batch.schema.get_field_index("data")
        yield batch.set_column(at, "data", pa.array(data, pa.binary()))


def decode_jpegs(files: DataFrame) -> DataFrame:
    """One row per file of ``files(path, batch_id, content)``, all of them JPEGs by their start.

    Returns the columns of ``photos.decode_photos``. Photos that are cut short or that cannot be
    decoded have the status 'undecodable'. Equal files are decoded once.
    """
    spark = files.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "jpeg")
    keyed = files.select("path", "batch_id", F.length("content").cast("bigint").alias("length"),
                         F.concat(F.lit("sha-"), F.sha2("content", 256)).alias("key"), "content")
    keyed.mapInArrow(_judged, "path string, batch_id bigint, length bigint, key string, "
                              "whole boolean").write.parquet(f"{folder}/names")
    keyed.groupBy("key").agg(F.first("content").cast("string").alias("value")).write.partitionBy(
        "key").text(f"{folder}/files")
    names = spark.read.parquet(f"{folder}/names")
    images = spark.read.format("image").load(f"{folder}/files")
    if "key" not in images.columns:
        images = images.withColumn("key", F.lit(""))
    images = images.select("key", "image.height", "image.width", F.col("image.nChannels").alias(
        "channels"), "image.data")
    images = images.mapInArrow(_red_first, images.schema)
    ok = F.col("whole") & (F.col("height") > 0)
    return images.join(names, "key").select(
        "path", "batch_id", "length", F.when(ok, "ok").otherwise("undecodable").alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("height", "width", "channels", "data")])
