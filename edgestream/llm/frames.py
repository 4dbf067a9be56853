"""Small helpers shared by the corpus operators: free column names, row numbers, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import ordered_position
from ..session import job_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _by_own_ids(docs: DataFrame, id_col: str) -> tuple[DataFrame, str] | None:
    """``docs`` with their ids as row numbers, if these are whole numbers, unique and never null."""
    if id_col not in docs.columns or not isinstance(docs.schema[id_col].dataType, T.IntegralType):
        return None
    ids = docs.select(F.col(id_col).alias("id"))
    if not ids.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return None
    row = free_name(docs, "row_number")
    return docs.withColumn(row, F.col(id_col).cast("long")), row


def _stored(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbers in reading order, written once to the shared folder and read from there."""
    spark = docs.sparkSession
    row = free_name(docs, "row_number")
    docs = docs.withColumn(row, F.monotonically_increasing_id())
    path = job_dir(spark, "numbered")
    docs.write.parquet(path)
    return spark.read.schema(docs.schema).parquet(path), row


def numbered(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name.

    Ids may be null or repeated, so operators tell documents apart by this number, in several
    passes.  Unique whole-number ids serve as they are.  Other rows are numbered once and
    stored: Spark cuts a table by the cores it has when a pass is planned, so numbers given
    anew in each pass could differ.
    """
    return _by_own_ids(docs, id_col) or _stored(docs)


def numbered_by(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """As ``numbered``, but with numbers that follow the ids: nulls first, equal ids as read."""
    if found := _by_own_ids(docs, id_col):
        return found
    docs, row = _stored(docs)
    ids = docs.select(F.col(id_col).alias("id"), F.col(row).alias("row"))
    places = ordered_position(ids, [], ["id", "row"], "place").select(F.col("row").alias(row), "place")
    place = free_name(docs, "place")
    places = places.withColumnRenamed("place", place)
    return docs.join(places, row).drop(row).withColumnRenamed(place, row), row


#: A key is common if it has more than one in so many rows; hence there are at most as many.
COMMON = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], anywhere: Column) -> DataFrame:
    """Inner join of ``rows`` with ``groups``: one row for each key, with ``n``, the rows that have it.

    The groups of common keys, at most ``COMMON``, go to all tasks, and the rows that have such
    a key are dealt out by ``anywhere`` (a long, as the first key is), so no task gets all of them.
    ``groups`` is read three times: pass a table or a checkpoint.
    """
    first, *others = keys
    group = F.struct(*[c for c in groups.columns if c not in keys])
    bound = (groups.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = groups.where(F.col("n") > bound).select(*keys, group.alias("common_group"))
    rare = groups.where(F.col("n") <= bound).select(F.col(first).alias("dealt_by"), *others, group.alias("rare_group"))
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn(
        "dealt_by", F.when(F.col("common_group").isNull(), F.col(first)).otherwise(anywhere))
    return (dealt.join(rare, ["dealt_by", *others], "left")
            .select(*rows.columns, F.coalesce("common_group", "rare_group").alias("found_group"))
            .where("found_group is not null").select(*rows.columns, "found_group.*"))


def extended(schema: T.StructType, added: dict[str, str], drop: tuple[str, ...] = ()) -> T.StructType:
    """``schema`` without ``drop`` and with ``added`` columns, which replace those of that name."""
    gone = {c.lower() for c in (*added, *drop)}
    kept = [f for f in schema.fields if f.name.lower() not in gone]
    new = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in added.items()]
    return T.StructType(kept + new)


def map_documents(docs: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, list]],
                  added: dict[str, str], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns that ``compute`` makes from each Arrow batch to the rows of ``docs``."""
    schema = extended(docs.schema, added, drop)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [arrow(new[n], added[n]) if n in new else batch.column(n) for n in names], names)
    return docs.mapInArrow(run, schema)


ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
         "binary": pa.binary(), "double": pa.float64(), "array<long>": pa.list_(pa.int64())}


def arrow(values, kind: str) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, ARROW[kind])


def table(columns: dict[str, object], schema: str) -> pa.RecordBatch:
    """A record batch of the columns named in a ``name type, ...`` schema."""
    parts = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([arrow(columns[n], k) for n, k in parts],
                                      [n for n, _ in parts])
