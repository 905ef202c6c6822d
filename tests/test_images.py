"""Photo decoding and image operators."""

import os
import struct
import tempfile
import zlib

import numpy as np
import pytest

from pixelframe.operators import images
from pixelframe.plans import ingest
from pixelframe.sources import photos
from pixelframe.sources.png import UndecodableImage, decode_png

from .pngwrite import encode_png


def _files_frame(spark, items):
    rows = [(path, 1, len(content), bytearray(content)) for path, content in items]
    return spark.createDataFrame(rows, "path string, batch_id bigint, length bigint, content binary")


def test_decode_keeps_rgb_order():
    img = np.array([[[10, 20, 30], [40, 50, 60]]], np.uint8)
    h, w, c, data = decode_png(encode_png(img))
    assert (h, w, c) == (1, 2, 3)
    assert list(data) == [10, 20, 30, 40, 50, 60]


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_decode_inverts_every_filter(channels):
    rng = np.random.default_rng(channels)
    img = rng.integers(0, 256, size=(11, 7, channels), dtype=np.uint8)
    h, w, c, data = decode_png(encode_png(img))
    assert (h, w, c) == img.shape
    assert data == img.tobytes()


def test_truncated_and_foreign_bytes_are_undecodable():
    good = encode_png(np.zeros((4, 4, 3), np.uint8))
    for bad in (good[:-12], good[:40], b"Thumbs.db junk", b"\xff\xd8\xff\xe0" + bytes(20)):
        with pytest.raises(UndecodableImage):
            decode_png(bad)


def test_spark_image_source_agrees(spark):
    """Spark's own decoder (BGR order) gives the same samples for colour images."""
    rng = np.random.default_rng(7)
    folder = tempfile.mkdtemp(prefix="pixelframe-png-")
    expected = {}
    for i, (h, w) in enumerate([(5, 9), (16, 16), (3, 2)]):
        img = rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
        path = os.path.join(folder, f"img_{i}.png")
        with open(path, "wb") as fh:
            fh.write(encode_png(img))
        expected[f"img_{i}.png"] = img
    rows = spark.read.format("image").load(folder).select("image.*").collect()
    assert len(rows) == 3
    for r in rows:
        img = expected[os.path.basename(r["origin"])]
        bgr = np.frombuffer(r["data"], np.uint8).reshape(r["height"], r["width"], r["nChannels"])
        assert np.array_equal(bgr[:, :, ::-1], img)
        _, _, _, ours = decode_png(encode_png(img))
        assert ours == img.tobytes()


def test_decode_photos_splits_good_and_bad(spark):
    # Made-up files for the test: a PNG under a JPG name, an empty file, a text file.
    good = encode_png(np.full((2, 3, 1), 9, np.uint8))
    files = _files_frame(spark, [("landing/1/a.JPG", good), ("landing/1/b.png", b""),
                                 ("landing/1/notes.txt", b"hello"),
                                 ("landing/1/c (1).png", good)])
    decoded = photos.decode_photos(files)
    ok = photos.photo_images(decoded).orderBy("path").collect()
    bad = {r["path"]: r["reason"] for r in photos.photo_quarantine(decoded).collect()}
    assert [r["path"] for r in ok] == ["landing/1/a.JPG", "landing/1/c (1).png"]
    assert ok[0]["channels"] == 1 and bytes(ok[0]["data"]) == bytes([9] * 6)
    assert bad == {"landing/1/b.png": "empty", "landing/1/notes.txt": "undecodable"}


def test_resize_example_and_identity():
    row = np.array([[10, 20, 30, 40]], np.uint8).reshape(1, 4, 1)
    assert images.resize_array(row, 1, 2).reshape(-1).tolist() == [20, 40]
    img = np.arange(16 * 16 * 3, dtype=np.int64).astype(np.uint8).reshape(16, 16, 3)
    assert np.array_equal(images.resize_array(img, 16, 16), img)


def test_grey_and_colour_conversion():
    px = np.array([[[10, 20, 30, 99]]], np.uint8)
    assert images.convert_array(px, "L").reshape(-1).tolist() == [18]
    assert images.convert_array(px, "RGB").reshape(-1).tolist() == [10, 20, 30]
    grey = np.array([[[7]]], np.uint8)
    assert images.convert_array(grey, "RGB").reshape(-1).tolist() == [7, 7, 7]


def test_convert_then_resize_equals_resize_then_convert():
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, size=(13, 9, 4), dtype=np.uint8)
    a = images.resize_array(images.convert_array(img, "RGB"), 16, 16)
    b = images.convert_array(images.resize_array(img, 16, 16), "RGB")
    assert np.array_equal(a, b)


def test_ingest_and_quarantine_account_for_every_file(spark, data_dir):
    n_files = ingest.photo_files(spark, data_dir).count()
    good = ingest.photo_ingest(spark, data_dir).count()
    bad = ingest.photo_quarantine(spark, data_dir).count()
    assert good + bad == n_files


@pytest.mark.parametrize("filters", [(4,), (3,), (1, 2), (0, 4, 1, 3, 2)])
def test_large_filtered_photo_decodes(filters):
    img = np.random.default_rng(3).integers(0, 256, (480, 640, 3), dtype=np.uint8)
    assert decode_png(encode_png(img, filters)) == (480, 640, 3, img.tobytes())


def test_malformed_palette_is_undecodable():
    data = encode_png(np.zeros((2, 2, 3), np.uint8))
    palette = b"PLTE" + bytes(4)  # made up for this test: not a multiple of three bytes
    chunk = struct.pack(">I", 4) + palette + struct.pack(">I", zlib.crc32(palette))
    with pytest.raises(UndecodableImage):
        decode_png(data[:33] + chunk + data[33:])
