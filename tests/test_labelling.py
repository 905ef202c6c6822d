"""Label ranges, label sheets and photo positions."""

import pytest
from pyspark.sql import functions as F

from pixelframe.operators import labelling


def test_landmark_ranges_golden(spark):
    df = spark.range(12000).select(F.col("id").alias("k"))
    out = labelling.label_by_ranges(df, ["k"], labelling.ranges_frame(spark))
    got = {r["position"]: r["label"] for r in out.where("position in (113, 114, 11391, 11392)").collect()}
    assert got == {113: 0, 114: 1, 11391: 8, 11392: 1}
    counts = {r["label"]: r["count"] for r in out.where("position < 11392").groupBy("label").count().collect()}
    assert counts[2] == 2556 and counts[0] == 114


def test_overlapping_ranges_are_rejected(spark):
    df = spark.range(10).select(F.col("id").alias("k"))
    ranges = spark.createDataFrame([(0, 5, 0), (4, 8, 2)], "lo bigint, hi bigint, label int")
    with pytest.raises(ValueError):
        labelling.label_by_ranges(df, ["k"], ranges)


def test_large_range_tables_use_bucketed_join(spark):
    df = spark.range(3000).select(F.col("id").alias("k"))
    ranges = spark.createDataFrame([(i * 20, i * 20 + 10, i % 9) for i in range(100)],
                                   "lo bigint, hi bigint, label int")
    out = {r["position"]: r["label"] for r in labelling.label_by_ranges(df, ["k"], ranges).collect()}
    for p in range(3000):
        i = p // 20
        expected = i % 9 if (p % 20 < 10 and i < 100) else 1
        assert out[p] == expected


SHEET = "batch_id bigint, version int, lo bigint, hi bigint, label int"


def test_sheet_rules(spark):
    # Made-up label sheets for the test, one batch per rule.
    rows = [
        (1, 1, 0, 5, 3), (1, 2, 0, 2, 4), (1, 2, 2, 9, 5), (1, 2, 2, 9, 5),  # v2 replaces v1
        (2, 1, 0, 5, 3), (2, 1, 3, 6, 2),                                    # overlap
        (3, 1, 0, 5, None), (3, 1, 7, 9, 1),                                 # null label
        (4, 1, 5, 2, 9), (4, 1, 0, 3, 2),                                    # inverted range ignored
    ]
    ann = spark.createDataFrame(rows, SHEET)
    sheets = labelling.latest_sheets(ann)
    merged = sorted(tuple(r) for r in labelling.current_ranges(sheets).collect())
    assert merged == [(1, 2, 0, 2, 4), (1, 2, 2, 9, 5), (4, 1, 0, 3, 2)]
    rej = {r["batch_id"]: (r["reason"], r["ranges"]) for r in labelling.sheet_rejections(sheets).collect()}
    assert rej == {2: ("overlap", 2), 3: ("label", 2)}


def test_upsert_in_any_grouping(spark):
    rows = [(1, 1, 0, 5, 3), (1, 2, 0, 2, 4), (1, 2, 2, 9, 5), (2, 1, 0, 5, 3), (2, 3, 1, 2, 0)]
    all_at_once = labelling.current_ranges(labelling.latest_sheets(spark.createDataFrame(rows, SHEET)))
    state = labelling.latest_sheets(spark.createDataFrame(rows[3:], SHEET))
    for chunk in (rows[:1], rows[1:3]):
        state = labelling.upsert_sheets(state, spark.createDataFrame(chunk, SHEET))
    assert sorted(map(tuple, labelling.current_ranges(state).collect())) == \
        sorted(map(tuple, all_at_once.collect()))


def test_photo_positions_and_labels_brute_force(spark):
    # Made-up file listing and sheets for the test.
    files = [(f"landing/{b}/{name}", b) for b in (7, 8)
             for name in ["b.png", "a.png", "é.png", "Z.png", "a (1).png", "c.png"]]
    # one hot batch with many files
    files += [(f"landing/9/img_{i:05d}.png", 9) for i in range(700)]
    fdf = spark.createDataFrame(files, "path string, batch_id bigint")
    sheets = labelling.latest_sheets(spark.createDataFrame(
        [(7, 1, 0, 2, 5), (7, 1, 4, 100, 8), (9, 1, 10, 650, 3)], SHEET))
    out = {r["path"]: (r["position"], r["label"]) for r in labelling.photo_labels(fdf, sheets).collect()}
    for b in (7, 8, 9):
        paths = sorted((p for p, bb in files if bb == b), key=lambda p: p.encode("utf-8"))
        for pos, p in enumerate(paths):
            if b == 7:
                label = 5 if pos < 2 else (8 if pos >= 4 else 1)
            elif b == 9:
                label = 3 if 10 <= pos < 650 else 1
            else:
                label = None
            assert out[p] == (pos, label), p


def test_sheet_history_lists_all_versions(spark):
    # Made-up sheets and annotator names for the test.
    rows = [(1, 1, 0, 5, 3, " Ann "), (1, 1, 0, 5, 3, "bo"), (1, 1, 4, 6, 2, "ANN"),
            (1, 2, 0, 5, 3, None), (2, 1, 5, 2, 9, ""), (3, 1, 0, 1, 9, "bo")]
    out = labelling.sheet_history(spark.createDataFrame(rows, SHEET + ", annotator string"))
    assert sorted(map(tuple, out.collect())) == [
        (1, 1, ["ann", "bo"], 2, "overlap"), (1, 2, [], 1, "valid"),
        (2, 1, [], 0, "valid"), (3, 1, ["bo"], 1, "label")]


def test_a_valid_sheet_without_ranges_gives_the_default(spark):
    files = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "path string, batch_id bigint")
    sheets = spark.createDataFrame([(1, 1, 3, 3, 7)], SHEET)
    out = {r["path"]: r["label"] for r in labelling.photo_labels(files, sheets).collect()}
    assert out == {"a": 1, "b": 1, "c": None}
