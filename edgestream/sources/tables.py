"""Parquet tables of a data folder, read as batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read with Structured Streaming's file source.

    Of a table stored as a folder, new part files are picked up as they land; progress is
    tracked in the query's checkpoint.  The source only reads folders, so a table that is one
    file is found by its name in the folder above.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


#: Most input partitions that are dealt out anew: about 2 GB with splits of the default size.
FEW_SPLITS = 16


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding of a small table one input partition per core.

    A table stored in few row groups is redistributed round-robin so its parsing is not
    confined to one or two tasks.  Inputs of more than ``FEW_SPLITS`` partitions pass through
    unchanged, however many cores there are: shuffling their text would cost more.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS + 1):
        return df.repartition(cores)
    return df


def deal_out(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deal rows out evenly, or by ``keys``, before a step that makes very many rows of some and few of others.

    Rows stored together often need the same: all edges of an hour may lie in thousands of windows.
    """
    spark = df.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *(keys or []))
