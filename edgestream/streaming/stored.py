"""Tables that micro-batches write: one folder for each batch, and keyed tables split by hash.

A batch writes its rows to ``<table>/batch_id=N`` with overwrite, so a batch that is replayed after
a failure replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What Spark reports for a folder that is missing or that no write has finished in.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_there(spark: SparkSession, *paths: str) -> DataFrame | None:
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_YET:
            raise
        return None


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """All batches' rows, without the number of the batch."""
    rows = read_if_there(spark, table)
    return None if rows is None else rows.drop("batch_id")


class KeyedTable:
    """One row for each key, in ``parts`` folders by a hash of the key.

    A merge writes new versions of the parts that its keys fall in, beside the old ones, and then a
    record of which parts it wrote.  That record makes the merge count: one that was cut off before
    it leaves the table as it was, and one that is repeated changes nothing.  Choose ``parts`` once,
    so that a part fits in one task.  Superseded versions stay until the table's owner removes them.
    """

    def __init__(self, root: str, keys: list[str], parts: int = 32):
        self.root, self.keys, self.parts = root.rstrip("/"), keys, parts

    def _merges(self, spark: SparkSession) -> DataFrame | None:
        return read_if_there(spark, f"{self.root}/merges")

    def last(self, spark: SparkSession) -> int:
        """Number of the latest merge; -1 for a new table."""
        merges = self._merges(spark)
        return -1 if merges is None else merges.agg(F.max("batch_id")).first()[0]

    def read(self, spark: SparkSession, parts: list[int] | None = None) -> DataFrame | None:
        """The table, or those of its parts; null if there is nothing yet."""
        merges = self._merges(spark)
        if merges is None:
            return None
        if parts is not None:
            merges = merges.where(F.col("part").isin(parts))
        newest = merges.groupBy("part").agg(F.max("batch_id").alias("batch_id")).collect()  # a row for each part
        paths = [f"{self.root}/rows/batch_id={r['batch_id']}/part={r['part']}" for r in newest]
        return spark.read.parquet(*paths) if paths else None

    def merge(self, updates: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``updates``; ``combine`` makes one row for each key out of old and new ones."""
        spark = updates.sparkSession
        if read_if_there(spark, f"{self.root}/merges/batch_id={batch_id}") is not None:
            return
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        updates = updates.checkpoint()
        touched = updates.select(part.alias("part")).distinct().checkpoint()
        old = self.read(spark, [r["part"] for r in touched.collect()])
        merged = combine(updates if old is None else old.unionByName(updates))
        merged.withColumn("part", part).repartition("part").write.mode("overwrite").partitionBy("part").parquet(
            f"{self.root}/rows/batch_id={batch_id}")
        write_batch(touched.coalesce(1), f"{self.root}/merges", batch_id)
