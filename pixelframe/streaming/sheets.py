"""The current label sheets, kept up to date by upserts as sheet rows are entered.

Each micro-batch reads the kept sheets of only those photo batches that it has rows for, merges
and judges them, and adds the outcome to the table under its own number. What counts of a photo
batch is what was written last, so a newer sheet replaces its ranges and an invalid one withdraws
them. Some micro-batches write the sheets of all photo batches, so later ones need not read what
came before. Writing the same micro-batch again, as after a stop, adds nothing but equal rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.labelling import SHEET_COLUMNS, judged_rows, upsert_sheets

_SCHEMA = ("batch_id bigint, version int, lo bigint, hi bigint, label int, filled boolean, "
           "first boolean, ranges bigint, reason string, epoch bigint, whole boolean")
_COLUMNS = [*SHEET_COLUMNS, "filled", "first", "ranges", "reason"]


class SheetTable:
    """A table of current label sheets in a folder, with its valid ranges and its rejections."""

    def __init__(self, spark: SparkSession, path: str, rewrite_every: int = 50) -> None:
        """Every ``rewrite_every`` micro-batches all sheets are written anew."""
        self.spark, self.path, self.rewrite_every = spark, path, rewrite_every

    def rows(self, before: int | None = None) -> DataFrame:
        """The judged rows of the current sheets, as they were before a micro-batch or are now."""
        try:
            written = self.spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            written = self.spark.createDataFrame([], _SCHEMA)
        if before is not None:
            written = written.where(F.col("epoch") < before)
        start = written.where("whole").agg(F.max("epoch")).first()[0] or 0
        last = F.max("epoch").over(Window.partitionBy("batch_id"))
        return written.where(F.col("epoch") >= start).withColumn("__last", last).where(
            F.col("epoch") == F.col("__last")).select(*_COLUMNS).distinct()

    def ranges(self) -> DataFrame:
        """The non-empty ranges of all valid current sheets."""
        return self.rows().where("filled and reason is null").select(*SHEET_COLUMNS)

    def rejections(self) -> DataFrame:
        """The photo batches whose current sheet is invalid, with the reason."""
        return self.rows().where("first and reason is not null").select(
            "batch_id", "version", "reason", "ranges")

    def upsert(self, entered: DataFrame, epoch: int) -> None:
        """Merge the sheet rows of micro-batch ``epoch``."""
        whole = epoch % self.rewrite_every == self.rewrite_every - 1
        known = self.rows(before=epoch)
        if not whole:
            known = known.join(entered.select("batch_id").distinct(), "batch_id", "left_semi")
        judged_rows(upsert_sheets(known, entered)).select(*_COLUMNS).write.mode("append").parquet(
            f"{self.path}/epoch={epoch}/whole={str(whole).lower()}")


def start_sheet_upserts(entered: DataFrame, table: SheetTable, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` up to date with a stream of sheet rows, which may come in any order."""
    writer = entered.select(*SHEET_COLUMNS).writeStream.option(
        "checkpointLocation", checkpoint).foreachBatch(table.upsert)
    return (writer.trigger(availableNow=True) if available_now else
            writer.trigger(processingTime="10 seconds")).start()
