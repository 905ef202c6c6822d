"""Tables stored in buckets by a key, for data that is joined by that key again and again.

A join by the key reads such a table as it lies: only the other side is shuffled. Rows are added
without touching those already stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


class BucketedTable:
    """A Parquet table in a folder of its own, in ``buckets`` buckets by the hash of ``key``.

    The folder can be opened by later sessions. It carries the number of buckets in its name, so a
    table opened with another number is a new, empty one. One job at a time may add rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str,
                 buckets: int = 32) -> None:
        self.spark, self.key, self.buckets = spark, key, buckets
        location = f"{path.rstrip('/')}/{key}-{buckets}"
        self.name = f"bucketed_{hashlib.md5(location.encode()).hexdigest()}"
        quoted = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"create table if not exists {self.name} ({schema}) using parquet "
                  f"clustered by ({key}) sorted by ({key}) into {buckets} buckets "
                  f"location '{quoted}'")
        spark.catalog.refreshTable(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows; a run that fails adds none. Every task writes the file of one bucket."""
        rows.select(*self.rows().columns).repartition(self.buckets, self.key).write.insertInto(
            self.name)
