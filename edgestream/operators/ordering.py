"""Order-dependent columns computed without funnelling a group through one task.

``ordered_position`` numbers rows inside groups (e.g. edges of one window) in a total order.
Rows are range-partitioned and sorted across all tasks, each task numbers its own rows, and
a small table of per-(task, group) counts turns local numbers into group positions.  A group
holding a third of all rows is thus spread over many tasks instead of sorted in one.

``running_max_before`` gives every row the maximum of a value over all rows earlier in a
global order (e.g. the event-time high-water mark a stream has seen before each record).  Rows
are cut into blocks of consecutive order keys: a prefix maximum over per-block maxima plus a
running maximum inside each bounded block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_position(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     name: str = "position", cut_lineage: bool = True) -> DataFrame:
    """Add a 0-based position of each row within its group, in ``order_cols`` order.

    The order must be total within a group (end with a unique key).  The numbered rows are
    checkpointed to the shared folder so that both consumers of the numbering read the same
    partitioning, also after an executor is lost.
    """
    keys = [*group_cols, *order_cols]
    numbered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()))
    if cut_lineage:
        numbered = numbered.checkpoint(eager=True)
    stats = numbered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.drop("_n").select(*[F.col(c).alias(f"_s{i}") for i, c in
                                      enumerate(["_part", *group_cols])], "_first", "_offset")
    # null-safe on the group columns: a null group value is a group of its own
    cond = [numbered[c].eqNullSafe(stats[f"_s{i}"]) for i, c in
            enumerate(["_part", *group_cols])]
    out = numbered.join(stats, cond)
    out = out.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("long"))
    return out.drop("_part", "_local", "_first", "_offset",
                    *[f"_s{i}" for i in range(len(group_cols) + 1)])


def running_max_before(df: DataFrame, order_col: str, value_col: str, name: str,
                       block: int = 1_000_000, initial=None, parts: int | None = None) -> DataFrame:
    """Add ``name``: the max of ``value_col`` over rows with smaller ``order_col`` (null if none).

    ``order_col`` must be unique (a sequence number or offset); ``initial`` is a high-water
    mark carried in from earlier data.  Each block spans ``block`` consecutive order keys, so
    no window partition grows with the data.  Tasks sort whole rows of several blocks: ``parts``
    says how many tasks share them, so that callers who know the number of rows can keep it small.
    """
    b = F.floor(F.col(order_col) / block).cast("long")
    blocked = df.withColumn("_blk", b)
    per_block = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    prior = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_prior", F.max("_bmax").over(prior)).drop("_bmax")
    inside = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    dealt = blocked.repartition(parts, "_blk") if parts else blocked
    out = dealt.withColumn("_inside", F.max(value_col).over(inside)).join(
        per_block, "_blk", "left")
    found = [F.col("_prior"), F.col("_inside")]
    if initial is not None:
        found.append(F.lit(initial).cast("long"))
    return out.withColumn(name, F.greatest(*found)).drop("_blk", "_prior", "_inside")


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[str], columns: list[str],
                  name: str = "previous", block: int = 100_000) -> DataFrame:
    """Add ``name``: the struct of ``columns`` of the row before, in its group and order; null for the first.

    The order must be total.  Groups are cut into blocks of rows, and the last row of each is
    shown to the next one too, so a group of any size is spread over many tasks.
    """
    placed = ordered_position(df, group_cols, order_cols, "_place")
    own = F.floor(F.col("_place") / block)
    shown = F.when((F.col("_place") + 1) % block == 0, F.array(own, own + 1)).otherwise(F.array(own))
    blocks = placed.select("*", F.explode(shown).alias("_block"))
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(*group_cols, "_block").orderBy("_place"))
    return blocks.withColumn(name, before).where(F.col("_block") == own).drop("_place", "_block")
