"""Image-table operators: resize, colour conversion, flattening, scaling and profiling.

An image table has ``height, width, channels, data`` with ``data`` holding raw 8-bit samples
row-major and channels-last. Per-image pixel arithmetic runs in NumPy inside ``mapInArrow``
(images differ in size, so each is one small array); everything else is built-in Spark.
Resizing and conversion are fused into one pass when both are asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

MODES = {"L": 1, "RGB": 3, "RGBA": 4}


def nearest_index(size_in: int, size_out: int) -> np.ndarray:
    """Source index of each output index: floor((dst + 0.5) * in / out), in exact integers."""
    dst = np.arange(size_out, dtype=np.int64)
    return ((2 * dst + 1) * size_in) // (2 * size_out)


def resize_array(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Nearest-neighbour stretch of an (h, w, c) array to (height, width, c)."""
    h, w = img.shape[:2]
    if (h, w) == (height, width):
        return img
    return img[nearest_index(h, height)][:, nearest_index(w, width)]


def convert_array(img: np.ndarray, mode: str) -> np.ndarray:
    """Force an (h, w, c) array to mode 'L', 'RGB' or 'RGBA'.

    Grey is (299R + 587G + 114B + 500) div 1000; alpha is dropped without blending, or added
    as 255.
    """
    c = img.shape[2]
    if mode == "L":
        if c <= 2:
            return img[:, :, :1]
        rgb = img[:, :, :3].astype(np.int64)
        grey = (299 * rgb[:, :, 0] + 587 * rgb[:, :, 1] + 114 * rgb[:, :, 2] + 500) // 1000
        return grey.astype(np.uint8)[:, :, None]
    rgb = np.repeat(img[:, :, :1], 3, axis=2) if c <= 2 else img[:, :, :3]
    if mode == "RGB":
        return rgb
    if mode == "RGBA":
        if c == 4:
            return img
        if c == 2:
            return np.concatenate([rgb, img[:, :, 1:2]], axis=2)
        return np.concatenate([rgb, np.full(rgb.shape[:2] + (1,), 255, np.uint8)], axis=2)
    raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")


def image_array(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """View raw samples as an (h, w, c) uint8 array, checking the size."""
    arr = np.frombuffer(data, dtype=np.uint8)
    if arr.size != height * width * channels:
        raise ValueError("image data does not match its height, width and channels")
    return arr.reshape(height, width, channels)


OUTPUT_ROWS = 1024
OUTPUT_BYTES = 32 << 20


def _slices(batches: Iterator[pa.RecordBatch], row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Input batches cut into slices of at most OUTPUT_ROWS rows, and of OUTPUT_BYTES where each
    output row takes ``row_bytes`` (flattened floats are four times the bytes of their pixels)."""
    rows = min(OUTPUT_ROWS, max(1, OUTPUT_BYTES // max(row_bytes, 1)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _image_op(fn: Callable[[np.ndarray], np.ndarray], row_bytes: int = 0):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, row_bytes):
            hs = batch.column("height").to_pylist()
            ws = batch.column("width").to_pylist()
            cs = batch.column("channels").to_pylist()
            ds = batch.column("data").to_pylist()
            oh, ow, oc, od = [], [], [], []
            for h, w, c, d in zip(hs, ws, cs, ds):
                if d is None:
                    for values in (oh, ow, oc, od):
                        values.append(None)
                    continue
                out = np.ascontiguousarray(fn(image_array(h, w, c, d)))
                oh.append(out.shape[0])
                ow.append(out.shape[1])
                oc.append(out.shape[2])
                od.append(out.tobytes())
            cols = [batch.column(n) for n in batch.schema.names
                    if n not in ("height", "width", "channels", "data")]
            names = [n for n in batch.schema.names
                     if n not in ("height", "width", "channels", "data")]
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(oh, pa.int32()), pa.array(ow, pa.int32()),
                        pa.array(oc, pa.int32()), pa.array(od, pa.binary())],
                names=names + ["height", "width", "channels", "data"])
    return run


def _map_images(df: DataFrame, fn, keep: tuple[str, ...], row_bytes: int = 0) -> DataFrame:
    """Apply ``fn`` to every image; rows without data stay without."""
    ship_package(df.sparkSession)
    keep_cols = [c for c in keep if c in df.columns]
    schema = T.StructType(list(df.select(*keep_cols).schema.fields) + [
        T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()), T.StructField("data", T.BinaryType())])
    return df.select(*keep_cols, "height", "width", "channels", "data").mapInArrow(
        _image_op(fn, row_bytes), schema)


def resize_images(df: DataFrame, height: int, width: int,
                  keep: tuple[str, ...] = ("path", "batch_id")) -> DataFrame:
    """Stretch every image to height x width by nearest neighbour, keeping its channels."""
    return _map_images(df, lambda img: resize_array(img, height, width), keep, 4 * height * width)


def convert_color(df: DataFrame, mode: str = "RGB",
                  keep: tuple[str, ...] = ("path", "batch_id")) -> DataFrame:
    """Force every image to one channel layout: 'L', 'RGB' or 'RGBA'."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    return _map_images(df, lambda img: convert_array(img, mode), keep)


def prepare_images(df: DataFrame, height: int, width: int, mode: str = "RGB",
                   keep: tuple[str, ...] = ("path", "batch_id")) -> DataFrame:
    """Convert and resize in one pass (the two orders give the same pixels)."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    return _map_images(df, lambda img: resize_array(convert_array(img, mode), height, width), keep,
                       height * width * MODES[mode])


def flatten_step(height: int, width: int, mode: str):
    """A step over Arrow batches that replaces the image columns by ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = height * width * MODES[mode]
        for batch in _slices(batches, 4 * size):
            hs = batch.column("height").to_pylist()
            ws = batch.column("width").to_pylist()
            cs = batch.column("channels").to_pylist()
            ds = batch.column("data").to_pylist()
            values = np.empty(len(ds) * size, dtype=np.float32)
            for i, (h, w, c, d) in enumerate(zip(hs, ws, cs, ds)):
                img = resize_array(convert_array(image_array(h, w, c, d), mode), height, width)
                values[i * size:(i + 1) * size] = img.reshape(-1)
            offsets = pa.array(np.arange(len(ds) + 1, dtype=np.int32) * size)
            features = pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32()))
            names = [n for n in batch.schema.names if n not in ("height", "width", "channels", "data")]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [features],
                                             names=names + ["features"])
    return run


def flatten_images(df: DataFrame, height: int = 16, width: int = 16, mode: str = "RGB",
                   keep: tuple[str, ...] = ("path", "batch_id")) -> DataFrame:
    """Make every image ``height x width`` in ``mode`` and flatten it to one float vector.

    Element ``(r*width + c)*channels + k`` is channel k of pixel (r, c), from 0 to 255.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}")
    ship_package(df.sparkSession)
    keep_cols = [c for c in keep if c in df.columns]
    schema = T.StructType(list(df.select(*keep_cols).schema.fields) + [
        T.StructField("features", T.ArrayType(T.FloatType()))])
    return df.select(*keep_cols, "height", "width", "channels", "data").mapInArrow(
        flatten_step(height, width, mode), schema)


def normalize_pixels(col: Column | str, max_value: float = 255.0) -> Column:
    """Scale byte values to 0-1 by dividing by ``max_value``, as doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: x.cast("double") / F.lit(float(max_value)))


def image_profile(df: DataFrame) -> DataFrame:
    """Count images by (height, width, channels)."""
    return df.groupBy("height", "width", "channels").agg(F.count(F.lit(1)).alias("images"))
