"""Contiguous shards of nearly equal size, by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .frames import free_name


def balanced_shards(docs: DataFrame, shards: int, size, order_by: list[str]) -> DataFrame:
    """Cut ``docs``, in the order of the named columns, into ``shards`` runs of equal total size.

    ``size`` is a column of sizes of 1 or more.  Rows are spread over tasks by ranges of the
    order; each range's total gives where it starts in the whole, and a row belongs to the
    shard that its middle falls in, so a shard's size is off by at most the largest row.
    Nulls sort first; equal rows keep the order in which they are read, so that a common key
    fills several ranges.  Adds ``size`` (long), ``shard`` (int, from 0) and ``slot`` (long,
    place in the shard, from 0); columns of those names are replaced.  Pass narrow rows:
    texts can be joined by key afterwards.
    """
    shared_dir(docs.sparkSession)
    tie, part, n, at, before = (free_name(docs, x) for x in ("tie", "part", "n", "at", "before"))
    order = [*order_by, tie]
    placed = (docs.withColumn("size", size.cast("long")).withColumn(tie, F.monotonically_increasing_id())
              .repartitionByRange(*order).withColumn(part, F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(part).agg(F.sum("size").alias(before), F.count(F.lit(1)).alias(n))
    starts = totals.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before),
                           F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n), 
                           F.sum(before).over(Window.partitionBy(F.lit(0))).alias(at))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # one row for each range of rows: a size bound by the number of tasks
    summed = placed.withColumns({f"{before}_in": F.sum("size").over(inside),
                                 f"{n}_in": F.row_number().over(inside)}).join(F.broadcast(starts), part)
    middle = 2 * (F.col(before) + F.col(f"{before}_in")) - F.col("size")
    shard = F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col(at))).cast("int")
    cut = summed.withColumn("shard", F.least(shard, F.lit(shards - 1))).withColumn(
        n, F.col(n) + F.col(f"{n}_in")).drop(part, at, before, tie, f"{before}_in", f"{n}_in")
    firsts = cut.groupBy("shard").agg(F.min(n).alias(at))
    return (cut.join(F.broadcast(firsts), "shard")  # one row for each shard
            .withColumn("slot", (F.col(n) - F.col(at)).cast("long")).drop(n, at))
