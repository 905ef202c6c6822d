"""Label sheets merged micro-batch by micro-batch equal those merged at once."""

import random

import pytest

from pixelframe.operators import labelling
from pixelframe.plans import labels
from pixelframe.streaming.sheets import SheetTable, start_sheet_upserts


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("rewrite_every", [2, 50])
def test_both_tables_are_current_after_every_micro_batch(spark, tmp_path, rewrite_every):
    # Made-up sheets of 30 photo batches: up to three versions, some with faulty ranges.
    rng = random.Random(5)
    rows = [(batch, version, lo, lo + rng.choice([0, 9, 10, 10, 10, 12]), rng.choice([*range(9), 9]))
            for batch in range(30) for version in range(1, rng.randint(2, 4))
            for lo in range(0, rng.choice([10, 20, 40]), 10)]
    rng.shuffle(rows)
    schema = "batch_id long, version int, lo long, hi long, label int"
    table = SheetTable(spark, str(tmp_path / "sheets"), rewrite_every)
    cuts = [0, 20, 21, len(rows) // 2, len(rows)]
    for epoch, (start, stop) in enumerate(zip(cuts, cuts[1:])):
        entered = spark.createDataFrame(rows[start:stop] + rows[:3 * (epoch % 2)], schema)
        for _ in range(1 + epoch % 2):          # every second one is written again
            table.upsert(entered, epoch)
        sheets = labelling.latest_sheets(spark.createDataFrame(rows[:stop], schema))
        assert same(table.ranges(), labelling.current_ranges(sheets))
        assert same(table.rejections(), labelling.sheet_rejections(sheets))


def test_an_invalid_version_withdraws_ranges_and_a_later_one_restores_them(spark, tmp_path):
    # Made-up sheets of one photo batch; the second version has overlapping ranges.
    table = SheetTable(spark, str(tmp_path / "sheets"))
    steps = [([(1, 1, 0, 5, 2)], 1, 0), ([(1, 2, 0, 5, 2)], 1, 0), ([(1, 2, 3, 8, 4)], 0, 1),
             ([(1, 1, 7, 9, 3)], 0, 1), ([(1, 3, 0, 0, None)], 0, 0), ([(1, 4, 0, 9, 8)], 1, 0)]
    for epoch, (rows, ranges, rejected) in enumerate(steps):
        table.upsert(spark.createDataFrame(
            rows, "batch_id long, version int, lo long, hi long, label int"), epoch)
        assert (table.ranges().count(), table.rejections().count()) == (ranges, rejected), epoch


def test_stream_goes_on_after_a_stop(spark, data_dir, tmp_path):
    sheets = labels.annotations(spark, data_dir)
    landing, schema = str(tmp_path / "landing"), sheets.schema
    parts = sheets.randomSplit([0.3, 0.3, 0.4], seed=1)
    table = SheetTable(spark, str(tmp_path / "sheets"))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start_sheet_upserts(stream, table, str(tmp_path / "checkpoint")).awaitTermination()

    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        run()
    run()
    assert same(table.ranges(), labels.annotation_merge(spark, data_dir))
    assert same(table.rejections(), labels.sheet_rejections(spark, data_dir))
