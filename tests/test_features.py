"""Column functions and fitted transforms: golden values and edge cases."""

import pytest
from pyspark.errors import PySparkException

from pixelframe.functions import arrays
from pixelframe.sources import lines


def test_parse_golden_line(spark):
    df = spark.createDataFrame([("f.csv", "3,0,125"), ("f.csv", "label,p0,p1")], "source string, value string")
    rows = lines.parse_labeled_lines(df).collect()
    assert len(rows) == 1
    assert rows[0]["features"] == [0.0, 125.0]
    assert rows[0]["category"] == "class_3" and rows[0]["label"] == 3


def test_header_rules_and_carriage_returns(spark):
    # Made-up lines for the test: headers in several spellings, CRLF endings, blanks.
    df = spark.createDataFrame(
        [("a", "label,p0"), ("a", "label\r"), ("a", "Label,p0"), ("a", " label,p0"), ("a", "  "),
         ("a", "")], "source string, value string")
    kept = [r["value"] for r in lines.drop_header_rows(df).collect()]
    assert kept == ["Label,p0", " label,p0", "  ", ""]
    assert lines.drop_header_rows(lines.drop_header_rows(df)).count() == len(kept)


def test_line_validation_reasons(spark):
    pixels = ",".join(["1"] * 64)
    # Made-up lines for the test, one per rule.
    df = spark.createDataFrame(
        [("incoming/train/x.csv", f"4,{pixels}\r"), ("incoming/test/y.csv", f" 04 ,{pixels}"),
         ("t", f"9,{pixels}"), ("t", f"3.0,{pixels}"), ("t", f"3,{pixels},1"),
         ("t", "3," + ",".join(["1"] * 63) + ",12..5"), ("t", "3," + ",".join(["1"] * 63) + ",NA"),
         ("t", "3," + ",".join([" 37 "] * 63) + ",37.0")],
        "source string, value string")
    ex, bad = lines.split_lines(df)
    got = {r["value"]: r["reason"] for r in bad.collect()}
    assert sorted(got.values()) == ["field_count", "label", "label", "pixel", "pixel"]
    rows = ex.orderBy("source").collect()
    assert len(rows) == 3
    assert {r["split"] for r in rows} == {"train", "test"}
    assert all(len(r["features"]) == 64 for r in rows)
    assert [r["label"] for r in rows if r["source"] == "incoming/test/y.csv"] == [4]


def test_rescale_golden_and_guard(spark):
    df = spark.createDataFrame([([0.0, 125.0, 250.0, 255.0],)], "v array<double>")
    out = df.select(arrays.rescale("v", 0, 250, 0, 1).alias("r")).first()["r"]
    assert out == pytest.approx([0, 0.5, 1, 1.02])
    with pytest.raises(ValueError):
        arrays.rescale("v", 3, 3)


def test_one_hot_golden_and_range_check(spark):
    df = spark.createDataFrame([(8,)], "label int")
    assert df.select(arrays.one_hot("label", 9).alias("o")).first()["o"] == [0.0] * 8 + [1.0]
    bad = spark.createDataFrame([(9,)], "label int")
    with pytest.raises(PySparkException):
        bad.select(arrays.one_hot("label", 9)).collect()


def test_reshape_golden_and_size_check(spark):
    df = spark.createDataFrame([([float(i) for i in range(12)],)], "v array<double>")
    out = df.select(arrays.reshape("v", (2, 2, 3)).alias("m")).first()["m"]
    assert out == [[[0, 1, 2], [3, 4, 5]], [[6, 7, 8], [9, 10, 11]]]
    back = df.select(arrays.flatten_tensor(arrays.reshape("v", (2, 2, 3))).alias("f")).first()["f"]
    assert back == [float(i) for i in range(12)]
    with pytest.raises(PySparkException):
        df.select(arrays.reshape("v", (2, 2, 2))).collect()


def test_argmax_first_on_ties_and_nan(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],)], "s array<double>")
    assert df.select(arrays.argmax("s").alias("i")).first()["i"] == 0
    nan = spark.createDataFrame([([0.1, float("nan")],)], "s array<double>")
    with pytest.raises(PySparkException):
        nan.select(arrays.argmax("s")).collect()


def test_densify_keeps_zeros(spark):
    df = spark.createDataFrame([([0.0] * 64,)], "features array<double>")
    r = df.select(arrays.densify("features").alias("d"), arrays.count_nonzero("features").alias("n")).first()
    assert r["d"] == [0.0] * 64 and r["n"] == 0


def test_densify_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.sparse(4, [1], [2.0]),)], ["v"])
    assert df.select(arrays.densify("v", vector=True).alias("d")).first()["d"] == [0, 2.0, 0, 0]
    back = df.select(arrays.to_vector(arrays.densify("v", vector=True)).alias("w")).first()["w"]
    assert list(back) == [0, 2.0, 0, 0]


def test_line_parsing_plans_use_no_python(spark, data_dir):
    from pixelframe.plans import features as fplans, ingest
    for df in (ingest.line_ingest(spark, data_dir), fplans.rescale_features(spark, data_dir),
               fplans.one_hot_labels(spark, data_dir), fplans.reshape_tensor(spark, data_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_grid_scan_prunes_columns(spark, data_dir):
    from pixelframe.plans import ingest
    df = ingest.grid_quarantine(spark, data_dir).select("source", "reason")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def test_pixel_csv_files_start_with_header_in_rank_order(spark, data_dir, tmp_path):
    import glob
    from pixelframe.plans import features as fplans
    from pixelframe.sources.sinks import CSV_HEADER
    out = str(tmp_path / "csv")
    ranked = fplans.export_pixel_csv(spark, data_dir, out)
    files = sorted(glob.glob(out + "/part-*"))
    assert files
    lines_out = []
    for f in files:
        with open(f) as fh:
            content = fh.read().splitlines()
        assert content[0] == CSV_HEADER
        lines_out += content[1:]
    expected = [r["value"] for r in ranked.orderBy("rank").collect()]
    assert len(lines_out) == len(expected)
    # repeated examples have equal text, so the sequences must match exactly
    assert lines_out == expected
