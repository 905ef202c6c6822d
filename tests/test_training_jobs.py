"""The training jobs keep what they promise: accuracy, number of updates, saved chains."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pixelframe.plans import ingest, labels, train


def test_accuracy_with_few_and_many_workers(spark, data_dir):
    rows = train.compare_worker_counts(spark, data_dir, (3, 8, 20)).collect()
    assert [r.workers for r in rows] == [3, 8, 20]
    for row in rows:
        least = math.ceil(row.train_rows / 500)
        assert least <= row.updates / 50 <= least + row.workers - 1
        assert row.accuracy >= 0.9


def test_saved_chain_predicts_as_before(spark, data_dir, tmp_path):
    path = str(tmp_path / "chain")
    rows = train.grid_examples(spark, data_dir).where("split = 'train'")
    chain = train.fit_chain(spark, data_dir, rows, epochs=50)
    chain.save(path)
    examples = ingest.line_examples(spark, data_dir)
    before = chain.transform(examples).select(
        "source", "example_key", "label", "index_category", "prediction_index")
    after = train.classify_with_chain(examples, path)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert after.where("prediction_index = label").count() >= 0.9 * examples.count()
    with pytest.raises(Exception, match="already exists"):
        chain.save(path)
    assert PipelineModel.load(path).stages[1].getOutputCol() == "scaled"


def test_class_mean_photos_cover_all_labelled_photos(spark, data_dir):
    rows = labels.class_mean_photos(spark, data_dir).collect()
    assert sum(r.photos for r in rows) == labels.split_train_test(spark, data_dir).count()
    assert all(len(r["mean"]) == 12288 for r in rows)


def test_all_photos_are_classified(spark, small_dir):
    rows = train.classify_all_photos(spark, small_dir, epochs=2)
    assert rows.count() == ingest.photo_ingest(spark, small_dir).count()
    assert rows.where("prediction_index is null or (label is null) <> (split is null)").isEmpty()
    split = labels.split_train_test(spark, small_dir)
    known = rows.where("label is not null").select("path", "label", "split")
    assert known.exceptAll(split.select("path", "label", "split")).isEmpty()
    assert known.count() == split.count()


def test_photo_training_reports_its_updates(spark, small_dir):
    row = train.photo_train_evaluate(spark, small_dir).first()
    least = math.ceil(row.train_rows / 500)
    assert least <= row.updates / 50 <= least + 2
