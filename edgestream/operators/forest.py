"""Following links upwards, where every node has at most one, by pointer doubling.

Each round a node takes over the pointer of the node it points to, so distances double and a
chain of n nodes takes log2(n) rounds.  Nodes on circles, and those that lead to one, never
arrive.  They are recognized by number: once a round starts with no more nodes under way than the
distance they have covered, all that have an end reach it in that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .joins import look_up


def roots(links: DataFrame) -> DataFrame:
    """``node, root, depth`` of every node that has a link and doesn't run into a circle.

    ``links`` has ``node`` (unique) and ``up``.  A root is a node without a link of its own.
    """
    shared_dir(links.sparkSession)
    state = links.select("node", F.col("up").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done")).checkpoint()
    covered = 1
    while under_way := state.where(~F.col("done")).count():
        targets = state.select(F.col("node").alias("root"), F.col("root").alias("next"), "depth", "done")
        ahead = F.col("ahead")
        moved = look_up(state.where(~F.col("done")), targets, ["root"], F.col("node"), "ahead").select(
            "node", F.coalesce(ahead["next"], "root").alias("root"), (F.col("depth") + F.coalesce(ahead["depth"], F.lit(0))).alias("depth"),
            F.coalesce(ahead["done"], F.lit(True)).alias("done"))
        state = state.where("done").unionByName(moved).checkpoint()
        if under_way <= covered:
            break
        covered *= 2
    return state.where("done").drop("done")
