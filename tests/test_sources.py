"""Readers of CSV files, text lines and landing folders; helpers around them."""

import os

import numpy as np
import pyarrow.parquet as pq

from pixelframe.operators import sampling
from pixelframe.plans import ingest
from pixelframe.sources import grid, lines, photos

from .pngwrite import encode_png


def test_wide_csv_reader_matches_stored_table(spark, data_dir, tmp_path):
    table = pq.read_table(os.path.join(data_dir, "pixel_grid.parquet")).to_pandas()
    clean = table.dropna()
    folder = tmp_path / "wide"
    folder.mkdir()
    clean.drop(columns=["source"]).head(300).to_csv(folder / "train_000.csv", index=False)
    df = grid.read_pixel_csv(spark, str(folder))
    assert df.columns[:3] == ["source", "label", "p0"] and len(df.columns) == 66
    assert df.count() == 300
    got = sorted(tuple(r)[1:] for r in df.collect())
    want = sorted(tuple(int(v) for v in r) for r in clean.drop(columns=["source"]).head(300).values)
    assert got == want


def test_files_keep_their_split_and_bad_fields_are_quarantined(spark, tmp_path):
    # Made-up files: one test row of each layout, and one wide row with a field that is no number.
    (tmp_path / "incoming" / "test").mkdir(parents=True)
    (tmp_path / "incoming" / "wide").mkdir()
    header, row = ",".join(["label", *(f"p{i}" for i in range(64))]), ",".join(["3"] + ["7"] * 64)
    (tmp_path / "incoming" / "test" / "a.csv").write_text(f"{header}\n{row}\n")
    (tmp_path / "incoming" / "wide" / "test_0.csv").write_text(f"{header}\n{row}\n{row[:-1]}NA\n")
    by_line = lines.read_labeled_lines(spark, str(tmp_path / "incoming" / "test"))
    assert [r.split for r in by_line.collect()] == ["test"]
    wide = grid.read_pixel_csv(spark, str(tmp_path / "incoming" / "wide"))
    assert [r.split for r in grid.grid_examples(wide).collect()] == ["test"]
    assert [r.reason for r in grid.grid_quarantine(wide).collect()] == ["pixel"]


def test_text_line_reader_gives_the_same_examples(spark, data_dir, tmp_path):
    stored = pq.read_table(os.path.join(data_dir, "pixel_lines.parquet")).to_pandas()
    folder = tmp_path / "incoming" / "train"
    folder.mkdir(parents=True)
    part = stored[stored.source == stored.source.iloc[0]]
    with open(folder / "one.csv", "w", newline="") as fh:
        fh.write("\n".join(part.value.tolist()) + "\n")
    read = lines.read_labeled_lines(spark, str(folder))
    from_table = lines.line_examples(spark.createDataFrame(part[["source", "value"]]))
    assert read.count() == from_table.count()
    cols = ["split", "example_key", "label", "category", "features"]
    assert read.select(cols).exceptAll(from_table.select(cols)).count() == 0


def test_landing_folder_reader(spark, tmp_path):
    # Made-up landing folder for the test: one PNG and one empty upload.
    (tmp_path / "17").mkdir()
    (tmp_path / "17" / "a.png").write_bytes(encode_png(np.full((3, 4, 3), 5, np.uint8)))
    (tmp_path / "17" / "b.jpg").write_bytes(b"")
    files = photos.read_photo_files(spark, str(tmp_path))
    decoded = photos.decode_photos(files)
    assert {r["batch_id"] for r in files.collect()} == {17}
    assert photos.photo_images(decoded).count() == 1
    assert [r["reason"] for r in photos.photo_quarantine(decoded).collect()] == ["empty"]


def test_helpers(spark, data_dir):
    ex = ingest.line_examples(spark, data_dir)
    assert sampling.feature_dim(ex) == 64
    assert sampling.select_model_columns(ex, ["features", "label"]).columns == ["features", "label"]
    pinned = sampling.materialize(ex.select("example_key"), 4, "example_key")
    assert pinned.rdd.getNumPartitions() == 4
    assert ex.select(lines.category_name("label").alias("c")).first()["c"].startswith("class_")
