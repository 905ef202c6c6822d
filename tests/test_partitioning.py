"""Results never depend on how the input is partitioned."""

from pixelframe.operators import labelling
from pixelframe.plans import ingest, labels
from pixelframe.sources import lines


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_examples_ignore_partitioning(spark, data_dir):
    raw = ingest.pixel_lines(spark, data_dir)
    _same(lines.line_examples(raw.repartition(1)), lines.line_examples(raw.repartition(13)))


def test_photo_labels_ignore_partitioning(spark, data_dir):
    files = ingest.photo_files(spark, data_dir).select("path", "batch_id")
    sheets = labels.current_sheets(spark, data_dir)
    a = labelling.photo_labels(files.repartition(1), sheets)
    b = labelling.photo_labels(files.repartition(7, "path"), sheets)
    _same(a, b)


def test_written_ingest_equals_lazy_examples(spark, data_dir):
    written, quarantine = ingest.ingest_lines(spark, data_dir)
    _same(written, lines.line_examples(ingest.pixel_lines(spark, data_dir)))
    _same(quarantine, lines.line_quarantine(ingest.pixel_lines(spark, data_dir)))
