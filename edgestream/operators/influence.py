"""Influence of nodes over a whole graph: a random walk that starts anew now and then.

Nodes without links pass their share on to all nodes alike.  That only scales the result, so the
walk is summed up without it, and the sums are made to add up to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..session import shared_dir
from .joins import COMMON


def influence(links: DataFrame, damping: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``node, influence, links_in, links_out`` of every node on the distinct links ``src, dst``.

    ``error`` bounds each value's relative error.  A round follows all links by one more step and
    adds what arrives; rounds end when no node's value grows by more than a twentieth of ``error``.
    (What is still to come is the last growth times the steps of a walk, about 7 on average.)

    Links stay partitioned by source from round to round.  Sources with many of them, at most
    ``COMMON``, are kept apart: their links lie anywhere, and their values go to all tasks.
    """
    shared_dir(links.sparkSession)
    links = links.checkpoint()
    ends = links.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    nodes = ends.groupBy("node").agg(F.sum("i").alias("links_in"), F.sum("o").alias("links_out")).checkpoint()
    total, n = nodes.agg(F.sum("links_out"), F.count(F.lit(1))).first()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("influence"), "links_in", "links_out")
    busy = F.broadcast(nodes.where(F.col("links_out") > total / COMMON).select(F.col("node").alias("src")))
    common = links.join(busy, "src").persist(StorageLevel.MEMORY_AND_DISK)
    rare = links.join(busy, "src", "left_anti").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    state = nodes.select("*", F.lit(1.0 / n).alias("step"), F.lit(1.0 / n).alias("value"))
    growth = 1.0
    while growth > error / 20:
        passed = state.where("links_out > 0 and step > 0").select(
            F.col("node").alias("src"), (F.col("step") * damping / F.col("links_out")).alias("share"), "links_out")
        few = F.broadcast(passed.where(F.col("links_out") > total / COMMON))
        arrived = rare.join(passed, "src").select("dst", "share").unionByName(common.join(few, "src").select("dst", "share"))
        arrived = arrived.groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("arrived"))
        step = F.coalesce("arrived", F.lit(0.0))
        state = state.join(arrived, "node", "left").select(
            "node", "links_in", "links_out", step.alias("step"), (F.col("value") + step).alias("value")).checkpoint()
        growth = state.agg(F.max(F.col("step") / F.col("value"))).first()[0]
    common.unpersist()
    rare.unpersist()
    whole = state.agg(F.sum("value")).first()[0]
    return state.select("node", (F.col("value") / whole).alias("influence"), "links_in", "links_out")
