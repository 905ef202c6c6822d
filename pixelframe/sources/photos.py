"""Landed photo files: decoding by content into an image table, and quarantine.

The input is a binary-file listing (``path, batch_id, modified, length, content``), as
``spark.read.format("binaryFile")`` gives it. Decoding is per file, inside ``mapInArrow`` over
Arrow batches, with only the columns it needs; Spark spreads the files over tasks and nothing
is shuffled. The file name's extension is never trusted: only the bytes decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .jpeg import decode_jpegs, is_jpeg
from .png import UndecodableImage, decode_png

DECODED_SCHEMA = (
    "path string, batch_id bigint, length bigint, status string, "
    "height int, width int, channels int, data binary"
)

IMAGE_COLUMNS = ["path", "batch_id", "height", "width", "channels", "data"]
QUARANTINE_COLUMNS = ["path", "batch_id", "length", "reason"]
VERDICT_COLUMNS = ["path", "batch_id", "length", "status"]


def _uri(col):
    """Paths as Spark's file listing writes them ('file:///x' and 'file:/x' alike)."""
    return F.regexp_replace(col, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def read_photo_files(spark: SparkSession, path: str, batch_from_folder: bool = True) -> DataFrame:
    """List image files under ``path`` with Spark's binary-file source.

    ``batch_id`` is the name of the folder a file landed in when that is a number. The
    binary-file scan skips zero-length files, so files the listing holds but the scan did
    not return are added back with empty content (they are quarantined as 'empty').
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
          .withColumnRenamed("modificationTime", "modified")
          .withColumn("path", _uri(F.col("path"))))
    listed = spark.createDataFrame([(p,) for p in df.inputFiles()], "path string") \
        .select(_uri(F.col("path")).alias("path"))
    missing = [r["path"] for r in listed.join(df.select("path"), "path", "left_anti").collect()]
    if missing:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        rows = []
        for p in missing:
            hp = jvm.org.apache.hadoop.fs.Path(p)
            status = hp.getFileSystem(conf).getFileStatus(hp)
            rows.append((p, status.getModificationTime(), status.getLen(), bytearray()))
        empty = spark.createDataFrame(rows, "path string, ms bigint, length bigint, content binary") \
            .select("path", F.timestamp_millis("ms").alias("modified"), "length", "content")
        df = df.select("path", "modified", "length", "content").unionByName(empty)
    batch = F.element_at(F.split("path", "/"), -2).try_cast("bigint") if batch_from_folder \
        else F.lit(None).cast("bigint")
    return df.select("path", batch.alias("batch_id"), "modified", "length", "content")


#: Decoded bytes after which a task hands on what it has.
OUTPUT_BYTES = 32 << 20


def _decode(content: bytes | None) -> tuple:
    """(length, status, height, width, channels, data) of one file."""
    if not content:
        return 0, "empty", None, None, None, None
    try:
        return len(content), "ok", *decode_png(content)
    except UndecodableImage:
        return len(content), "undecodable", None, None, None, None


_DECODED_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def decoded(files: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [files.column("path"), files.column("batch_id"),
             *[pa.array(values, kind) for values, kind in zip(zip(*rows), _DECODED_TYPES)]],
            names=["path", "batch_id", "length", "status", "height", "width", "channels", "data"])

    for batch in batches:
        start, rows, size = 0, [], 0
        for content in batch.column("content"):
            rows.append(_decode(content.as_py()))
            size += len(rows[-1][-1] or b"")
            if size >= OUTPUT_BYTES:
                yield decoded(batch.slice(start, len(rows)), rows)
                start, rows, size = start + len(rows), [], 0
        if rows:
            yield decoded(batch.slice(start), rows)


def only_images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The image columns of decoded files, without those that are no images."""
    for batch in batches:
        good = batch.filter(pc.equal(batch.column("status"), "ok"))
        if len(good):
            yield good.select(IMAGE_COLUMNS)


def only_verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded files without their pixels."""
    for batch in batches:
        yield batch.select(VERDICT_COLUMNS)


def map_photos(files: DataFrame, *steps: Callable, schema: str = DECODED_SCHEMA) -> DataFrame:
    """Decode every file and pass it through ``steps`` over Arrow batches, in one pass.

    Pixels return to Spark only if the last step returns them. In tables PNG and JPEG files are
    told apart by their bytes, and JPEGs, if there are any, are written to the scratch folder for
    decoding. In streams only PNGs are decoded.
    """
    ship_package(files.sparkSession)

    def apply(table: DataFrame, *own: Callable) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for step in own:
                batches = step(batches)
            return batches
        return table.mapInArrow(run, schema) if own else table

    files = files.select("path", "batch_id", "content")
    jpeg = F.coalesce(is_jpeg(F.col("content")), F.lit(False))
    if files.isStreaming or files.where(jpeg).isEmpty():
        return apply(files, _decode_batches, *steps)
    return apply(files.where(~jpeg), _decode_batches, *steps).unionByName(
        apply(decode_jpegs(files.where(jpeg)), *steps))


def decode_photos(files: DataFrame) -> DataFrame:
    """Judge and decode every PNG: one row per file with its status and, if 'ok', its pixels.

    Works on tables and streams. Other files, JPEGs too, are 'undecodable'.
    status is 'ok', 'empty' (no bytes) or 'undecodable'. data holds height*width*channels
    bytes, rows top to bottom, pixels left to right, channels R, G, B, A (grey: one byte).
    """
    ship_package(files.sparkSession)
    return files.select("path", "batch_id", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def decode_files(files: DataFrame) -> DataFrame:
    """``decode_photos`` for tables that may hold JPEGs too."""
    return map_photos(files)


def judge_files(files: DataFrame) -> DataFrame:
    """The path, batch_id, length and status of every file."""
    return map_photos(files, only_verdicts,
                      schema="path string, batch_id bigint, length bigint, status string")


def photo_images(decoded: DataFrame) -> DataFrame:
    """The image table of decodable files, keyed by path."""
    return decoded.where(F.col("status") == "ok").select(
        "path", "batch_id", "height", "width", "channels", "data")


def photo_quarantine(decoded: DataFrame) -> DataFrame:
    """Files that are empty or cannot be decoded, with the reason."""
    return decoded.where(F.col("status") != "ok").select(
        "path", "batch_id", "length", F.col("status").alias("reason"))


def photo_outputs(decoded: DataFrame) -> DataFrame:
    """Decoded files tagged ``output`` 'images' or 'quarantine', for a single-pass write."""
    ok = F.col("status") == "ok"
    return decoded.select(
        F.when(ok, F.lit("images")).otherwise(F.lit("quarantine")).alias("output"),
        "path", "batch_id", "height", "width", "channels", "data", "length",
        F.when(~ok, F.col("status")).alias("reason"))
