"""Joins in which one key may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one in so many rows; hence there are at most as many.
COMMON = 1000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], anywhere: Column, name: str) -> DataFrame:
    """Add ``name``: the struct of the other columns of ``table`` for each row's ``keys``, or null.

    ``table`` has one row for each key.  Its rows for common keys, at most ``COMMON``, go to all
    tasks, and rows with such a key are dealt out by ``anywhere``, so no task gets all of them.
    Null keys find nothing.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("weight"))
    found = F.struct(*[c for c in table.columns if c not in keys])
    groups = table.select(*keys, found.alias(name)).join(counts, keys).checkpoint()
    bound = (groups.agg(F.sum("weight")).first()[0] or 0) / COMMON
    return look_up_weighed(rows, groups, keys, anywhere, "_group", bound).withColumn("_group", F.col(f"_group.{name}")).withColumnRenamed("_group", name)


def look_up_weighed(rows: DataFrame, table: DataFrame, keys: list[str], anywhere: Column, name: str, bound: float) -> DataFrame:
    """As ``look_up``, where ``table`` has a column ``weight``: at least the number of rows with the key.

    Keys that weigh more than ``bound`` are common.  The caller sees to it that these are few.
    """
    found = F.struct(*[c for c in table.columns if c not in (*keys, "weight")])
    common = table.where(F.col("weight") > bound).select(*keys, found.alias("_common"))
    rare = table.where(F.col("weight") <= bound).select(*keys, F.lit(0).alias("_deal"), found.alias("_rare"))
    settled = F.col("_common").isNotNull() | F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
    deal = F.when(settled, 1 + F.pmod(F.xxhash64(anywhere), F.lit(COMMON))).otherwise(0).cast("int")
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn("_deal", deal)
    return dealt.join(rare, [*keys, "_deal"], "left").select(*rows.columns, F.coalesce("_common", "_rare").alias(name))
