"""A keyed table on Parquet: one current row per key, fed by repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.dedupe import latest_by_key


class KeyedTable:
    """Batches merge into the table by key; the row with the largest ``order`` columns wins.

    A merge writes only its own batch, under the batch's name, so merging a
    batch again changes nothing. Rows are matched when the table is read: exact
    copies, also from different batches, count once in ``versions``.
    """

    def __init__(self, path: str, key: str, order: list[str]):
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def merge(self, rows: DataFrame, batch: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key, and ``versions``, its number of distinct rows."""
        return latest_by_key(spark.read.parquet(self.path).drop("batch"), self.key, self.order)
