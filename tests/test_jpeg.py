"""JPEG photos: completeness, decoding and the table of normal images."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators.images import convert_array, resize_array
from pixelframe.sources import grid, jpeg, photos
from tests.pngwrite import encode_png


def jpegs(spark, folder):
    files = spark.read.parquet(f"{folder}/camera_files.parquet")
    return [bytes(r.content) for r in files.where(jpeg.is_jpeg(F.col("content"))).collect()]


def test_end_of_a_photo_is_told_from_a_cut(spark, data_dir):
    whole = [x for x in jpegs(spark, data_dir) if x.endswith(b"\xff\xd9")]
    assert whole
    for data in whole:
        assert jpeg.reaches_end(data) and jpeg.reaches_end(data + b"\0\0")
        for cut in {3, 20, len(data) // 2, len(data) - 2, len(data) - 1}:
            assert not jpeg.reaches_end(data[:cut])
    # A made-up preview picture inside a segment has an end marker that is not the photo's.
    preview = b"\xff\xd8\xff\xe1\x00\x08\xff\xd8\xff\xd9\x00\x00"
    assert not jpeg.reaches_end(preview)


def test_landed_files_may_be_jpegs(spark, data_dir):
    # Made-up listing: a photo, its copy, the same cut short, a PNG and an empty file.
    photo = next(x for x in jpegs(spark, data_dir) if x.endswith(b"\xff\xd9"))
    png = encode_png(np.full((2, 3, 3), 9, np.uint8))
    rows = [("a.png", 1, photo), ("b.jpg", 1, photo), ("c.jpg", 2, photo[:-40]), ("d.jpg", 2, png),
            ("e.jpg", 3, b""), ("f.jpg", 3, None)]
    files = spark.createDataFrame(rows, "path string, batch_id long, content binary")
    found = {r.path: r for r in photos.decode_files(files).collect()}
    assert {p: r.status for p, r in found.items()} == {
        "a.png": "ok", "b.jpg": "ok", "c.jpg": "undecodable", "d.jpg": "ok", "e.jpg": "empty",
        "f.jpg": "empty"}
    assert found["a.png"].data == found["b.jpg"].data and found["d.jpg"].channels == 3
    only_cut = photos.decode_files(files.where("path = 'c.jpg'")).collect()
    assert [r.status for r in only_cut] == ["undecodable"]


def test_red_comes_first(spark, data_dir):
    photo = next(x for x in jpegs(spark, data_dir) if x.endswith(b"\xff\xd9"))
    row = photos.decode_files(spark.createDataFrame(
        [("a", 1, photo)], "path string, batch_id long, content binary")).first()
    read = spark.read.format("image")
    folder = spark.conf.get("spark.checkpoint.dir") + "/red-first"
    spark.createDataFrame([(bytearray(photo),)], "value binary").select(
        F.col("value").cast("string")).write.mode("overwrite").text(folder)
    blue_first = np.frombuffer(read.load(folder).first().image.data, np.uint8)
    assert (np.frombuffer(row.data, np.uint8).reshape(-1, row.channels)
            == blue_first.reshape(-1, row.channels)[:, ::-1]).all()


def test_reordered_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("label,p0,p1\n1,10,20\n")
    (tmp_path / "b.csv").write_text("label,p1,p0\n1,20,10\n")
    with pytest.raises(Exception, match="header"):
        grid.read_pixel_csv(spark, str(tmp_path)).collect()
    assert grid.read_pixel_csv(spark, str(tmp_path / "a.csv")).first().p0 == 10
