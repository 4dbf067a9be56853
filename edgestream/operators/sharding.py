"""Consistent-hash sharding of edges over output nodes.

Each active node owns ``points`` positions on a 64-bit ring, placed by hashing its name and
point number; a key goes to the node of the first point at or after its own hash, wrapping
round.  Removing a node moves only the keys it owned.

The lookup is a range join written as an equi-join: the ring is cut into arcs, every arc is
split at the top 16 bits of the hash (65,536 buckets), and a key joins the arcs of its
bucket with a range check.  The arc table has at most ``nodes * points + 65,536`` rows
whatever the data size, which bounds what is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import ring_position

POINTS_PER_NODE = 2000
_BUCKET_SHIFT = 48
_MIN, _MAX = -9_223_372_036_854_775_808, 9_223_372_036_854_775_807


def ring_points(nodes: DataFrame, points: int = POINTS_PER_NODE) -> DataFrame:
    """``node_name, pos`` for every point of every node in ``nodes``."""
    pts = nodes.select("node_name", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    return pts.select("node_name", ring_position(
        F.concat(F.col("node_name"), F.lit("#"), F.col("i").cast("string"))).alias("pos"))


def ring_arcs(nodes: DataFrame, points: int = POINTS_PER_NODE) -> DataFrame:
    """Arcs ``[lo, hi]`` of the ring with their owner node, split per hash bucket.

    The ring is bounded by the node list, so its ordering window runs on one partition.
    """
    pts = ring_points(nodes, points)
    order = Window.orderBy("pos", "node_name")
    arcs = pts.select("node_name", F.col("pos").alias("hi"),
                      F.lag("pos").over(order).alias("_prev"),
                      F.first("node_name").over(order.rowsBetween(
                          Window.unboundedPreceding, Window.unboundedFollowing)).alias("_first"),
                      F.max("pos").over(order.rowsBetween(
                          Window.unboundedPreceding, Window.unboundedFollowing)).alias("_top"))
    main = arcs.select("node_name",
                       F.when(F.col("_prev").isNull(), F.lit(_MIN))
                        .otherwise(F.col("_prev") + 1).alias("lo"), "hi")
    main = main.filter(F.col("lo") <= F.col("hi"))
    wrap = (arcs.filter(F.col("_prev").isNull() & (F.col("_top") < F.lit(_MAX)))
            .select(F.col("_first").alias("node_name"), (F.col("_top") + 1).alias("lo"),
                    F.lit(_MAX).alias("hi")))
    both = main.unionByName(wrap)
    bucket = F.explode(F.sequence(F.shiftright("lo", _BUCKET_SHIFT),
                                  F.shiftright("hi", _BUCKET_SHIFT)))
    return both.select("node_name", "lo", "hi", bucket.alias("bucket"))


def assign_nodes(df: DataFrame, arcs: DataFrame, key_col: str = "edge_id",
                 name: str = "node_name") -> DataFrame:
    """Add the node owning each row's key.  ``arcs`` is bounded, so it is broadcast."""
    h = ring_position(F.col(key_col))
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", _BUCKET_SHIFT))
    a = F.broadcast(arcs.select(F.col("node_name").alias("_node"), "lo", "hi", "bucket"))
    cond = ((keyed["_b"] == a["bucket"]) & (keyed["_h"] >= a["lo"]) & (keyed["_h"] <= a["hi"]))
    out = keyed.join(a, cond, "inner").drop("_h", "_b", "lo", "hi", "bucket")
    return out.withColumnRenamed("_node", name)


def active_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("active"))


def shard_edges(edges: DataFrame, nodes: DataFrame, points: int = POINTS_PER_NODE) -> DataFrame:
    """Every edge row with the node of its edge id on the ring of active nodes."""
    return assign_nodes(edges, ring_arcs(active_nodes(nodes), points))


def shard_moves(edges: DataFrame, nodes: DataFrame, removed: str | None = None,
                points: int = POINTS_PER_NODE) -> DataFrame:
    """Edge ids whose node changes when one active node (by default the one of smallest
    ``node_id``) leaves the ring; both assignments are computed, not assumed."""
    active = active_nodes(nodes)
    if removed is None:
        removed = active.orderBy("node_id").select("node_name").first()["node_name"]
    keys = edges.select("edge_id").distinct()
    before = assign_nodes(keys, ring_arcs(active, points), name="old_node")
    after = assign_nodes(before, ring_arcs(active.filter(F.col("node_name") != removed), points),
                         name="new_node")
    return after.filter(F.col("old_node") != F.col("new_node")).select("edge_id", "old_node",
                                                                       "new_node")


def write_sharded(df: DataFrame, path: str, shard_col: str = "node_name",
                  mode: str = "overwrite") -> None:
    """Write rows partitioned by shard, one folder per node; every task writes the shards it
    holds, so no shard is funnelled through a single task."""
    df.write.mode(mode).partitionBy(shard_col).parquet(path)
