"""The labelled photo training set, rebuilt from photos that were decoded and prepared once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import images, labelling, sampling
from ..operators.bucketed import BucketedTable
from ..session import scratch_path
from ..sources import photos
from ..sources.tables import read_table
from .images import SIZE
from .labels import SEED, TEST_SIZE, current_sheets

PREPARED_SCHEMA = ("path string, batch_id bigint, length bigint, status string, "
                   "features array<float>")


def _prepared(size: int):
    """A step over decoded files that flattens the images and keeps the others without features."""
    flatten = images.flatten_step(size, size, "RGB")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pc.equal(batch.column("status"), "ok")
            yield from flatten(iter([batch.filter(good)]))
            bad = batch.filter(pc.invert(good)).select(photos.VERDICT_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [*bad.columns, pa.nulls(len(bad), pa.list_(pa.float32()))],
                names=[*photos.VERDICT_COLUMNS, "features"])
    return run


class PreparedPhotos:
    """A stored table of landed photos as ``size`` x ``size`` RGB values, keyed by path.

    It also remembers the files that are no images, so that no file is decoded twice. A path
    stands for one upload: a file that changes under its path is not read again.
    """

    def __init__(self, spark: SparkSession, path: str, size: int = SIZE, buckets: int = 32) -> None:
        self.size = size
        self.table = BucketedTable(spark, f"{path.rstrip('/')}/{size}x{size}", PREPARED_SCHEMA,
                                   "path", buckets)

    def add(self, files: DataFrame) -> None:
        """Decode and store those of ``files(path, batch_id, content)`` that are not stored yet."""
        stored = self.table.rows().select("path")
        if not stored.isEmpty():
            new = files.select("path").join(stored, "path", "left_anti")
            # The narrow list of new paths comes first, so that no stored file's bytes are moved.
            files = files.join(new, "path", "left_semi")
        if not files.select("path").isEmpty():
            self.table.append(photos.map_photos(
                files, _prepared(self.size), schema=PREPARED_SCHEMA))

    def images(self) -> DataFrame:
        """(path, batch_id, features) of every decodable photo."""
        return self.table.rows().where("status = 'ok'").select("path", "batch_id", "features")

    def quarantine(self) -> DataFrame:
        """The stored files that are no images, with the reason."""
        return photos.photo_quarantine(self.table.rows())


def labelled_examples(prepared: PreparedPhotos, files: DataFrame, sheets: DataFrame) -> DataFrame:
    """(path, batch_id, label, split, values) of the photos that current label sheets give a class.

    Labels hang on a file's place among all files of its batch, so they are always worked out
    anew, from paths alone. The stored photos stay where they are in this join.
    """
    labels = labelling.photo_labels(files, sheets).where("label is not null").select(
        "path", "label")
    rows = sampling.split_train_test(prepared.images().join(labels, "path"), "path", TEST_SIZE, SEED)
    return rows.select("path", "batch_id", "label", "split",
                       images.normalize_pixels("features").alias("values"))


def refresh_training_set(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Bring the prepared photos up to date and write the labelled training set anew.

    Give the same ``store_dir`` each time, so that only new photos are decoded; ``out_dir`` must
    be new. The result is what a build from nothing gives.
    """
    files = read_table(spark, base_dir, "photo_files")
    prepared = PreparedPhotos(spark, store_dir or scratch_path(spark, "prepared-photos"))
    prepared.add(files.select("path", "batch_id", "content"))
    target = out_dir or scratch_path(spark, "training-set")
    examples = labelled_examples(prepared, files.select("path", "batch_id"),
                                 current_sheets(spark, base_dir))
    examples.write.mode("errorifexists").parquet(target)
    return spark.read.schema(examples.schema).parquet(target)
