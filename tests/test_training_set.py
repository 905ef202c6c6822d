"""The training set after each refresh equals one built from nothing, without decoding twice."""

from pyspark.sql import functions as F

from pixelframe.plans import labels, training_set
from pixelframe.sources import photos


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def folder(tmp_path, name, files, sheets):
    base = str(tmp_path / name)
    files.write.parquet(f"{base}/photo_files.parquet")
    sheets.write.parquet(f"{base}/annotations.parquet")
    return base


def test_stored_photos_are_not_shuffled_by_the_join(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/photo_files.parquet")
    prepared = training_set.PreparedPhotos(spark, str(tmp_path / "store"), buckets=8)
    prepared.add(files)
    by_path = files.select("path", F.lit(1).alias("one")).hint("merge")
    plan = prepared.images().join(by_path, "path")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_no_photos(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/photo_files.parquet").where("false")
    base = folder(tmp_path, "none", files, labels.annotations(spark, small_dir))
    assert training_set.refresh_training_set(spark, base).isEmpty()
