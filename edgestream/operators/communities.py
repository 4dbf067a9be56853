"""Communities: groups of nodes with many more links among them than chance would give.

Nodes move to the neighbouring community that raises the modularity most, communities are merged
into single nodes, and the same is done with these.  When merging gains nothing more, single nodes
move again, starting from the communities found.

All nodes decide at once.  In each round a coin shares the communities out into those that only
give nodes and those that only take them, so two neighbours never just change places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import job_dir
from .components import connected_components
from .joins import COMMON, look_up_weighed

#: Rounds of moves before communities are merged.
ROUNDS = 4
#: Merging stops when it raises the modularity by less than this, and the search when a whole cycle does.
LEAST_GAIN = 5e-3


def _stored(rows: DataFrame) -> DataFrame:
    """``rows``, written to the shared folder.

    A checkpoint would pass on what Spark has inferred about its columns, which piles up from round to round.
    """
    path = job_dir(rows.sparkSession, "communities")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _takes(community: Column, turn: int) -> Column:
    return F.pmod(F.xxhash64(community, F.lit(turn)), F.lit(2)) == 0


def _move(nodes: DataFrame, links: DataFrame, total: int, turn: int) -> DataFrame:
    """``nodes`` after one round.  No key's rows outnumber its links, so links tell common keys."""
    sizes = nodes.groupBy("community").agg(F.sum("degree").alias("size"))
    bound = total / COMMON
    placed = look_up_weighed(nodes, sizes.select("*", F.col("size").alias("weight")), ["community"], F.col("node"), "c", bound).select(
        "node", "degree", "community", "c.size")
    near = look_up_weighed(links, placed.select(F.col("node").alias("to"), "community", "size", F.col("degree").alias("weight")),
                           ["to"], F.col("node"), "c", bound)
    ties = near.select("node", "degree", "c.community", "c.size", "links", F.lit(False).alias("own")).unionByName(
        placed.select("*", F.lit(0).alias("links"), F.lit(True).alias("own")))
    ties = ties.groupBy("node", "degree", "community", "size").agg(F.sum("links").alias("links"), F.max("own").alias("own"))
    others = F.col("size") - F.when(F.col("own"), F.col("degree")).otherwise(0)
    score = F.col("links") - F.col("degree") * (others / total)
    choice = ties.withColumn("score", score).groupBy("node", "degree").agg(
        F.max(F.when(F.col("own"), F.struct("score", "community"))).alias("now"),
        F.max(F.when(~F.col("own") & _takes(F.col("community"), turn), F.struct("score", "community"))).alias("best"))
    moves = ~_takes(F.col("now.community"), turn) & (F.col("best.score") > F.col("now.score") + 1e-9)
    return _stored(choice.select("node", "degree", F.when(moves, F.col("best.community")).otherwise(F.col("now.community")).alias("community")))


def _merge(nodes: DataFrame, links: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """Each community as one node, and the links between them."""
    merged = _stored(nodes.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")))
    place = nodes.select("node", "community", F.col("degree").alias("weight"))
    ends = look_up_weighed(links, place, ["node"], F.col("to"), "a", total / COMMON)
    ends = look_up_weighed(ends, place.withColumnRenamed("node", "to"), ["to"], F.col("node"), "b", total / COMMON)
    between = ends.select(F.col("a.community").alias("node"), F.col("b.community").alias("to"), "links").where("node != to")
    between = between.groupBy("node", "to").agg(F.sum("links").alias("links"))
    return merged, _stored(_with_degrees(between, merged, total))


def _with_degrees(links: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    found = look_up_weighed(links, nodes.select("node", "degree", F.col("degree").alias("weight")), ["node"], F.col("to"), "n", total / COMMON)
    return found.select("node", "n.degree", "to", "links")


def modularity(merged: DataFrame, between: DataFrame, total: int) -> float:
    """Of a division whose communities are the nodes of ``merged``; exact sums, so reruns agree."""
    degree = F.col("degree").cast("decimal(19,0)")
    squares = merged.agg(F.sum(degree * degree)).first()[0]
    return 1 - (between.agg(F.sum("links")).first()[0] or 0) / total - int(squares) / total ** 2


def communities(pairs: DataFrame) -> DataFrame:
    """``node, community, community_size`` of every node on the distinct pairs ``a, b``, each given one way round.

    ``community`` is the least node in it.  The members of a community are connected within it.
    Equal pairs give equal communities, in whatever order they come.
    """
    pairs = _stored(pairs)
    total = 2 * pairs.count()
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
                                         F.struct(F.col("b").alias("node"), F.col("a").alias("to")))), F.lit(1).cast("long").alias("links"))
    single = _stored(both.groupBy("node").agg(F.sum("links").alias("degree")))
    single_links = _stored(_with_degrees(both, single, total))
    found = best = single.withColumn("community", F.col("node"))
    reached, gain, turn = -1.0, 1.0, 0
    while total and gain >= LEAST_GAIN:
        nodes, links, members, last = found, single_links, None, -1.0
        while True:
            for turn in range(turn + 1, turn + 1 + ROUNDS):
                nodes = _move(nodes, links, total, turn)
            if members is None:
                members = nodes
            else:
                place = nodes.select(F.col("node").alias("community"), F.col("community").alias("into"), F.col("degree").alias("weight"))
                members = _stored(look_up_weighed(members, place, ["community"], F.col("node"), "c", total / COMMON).select(
                    "node", "degree", F.col("c.into").alias("community")))
            merged, links = _merge(nodes, links, total)
            quality = modularity(merged, links, total)
            if quality < last + LEAST_GAIN:
                break
            last, nodes = quality, merged.withColumn("community", F.col("node"))
        found = members
        gain = quality - reached
        if gain > 0:
            reached, best = quality, found
    place = best.select("node", "community", F.col("degree").alias("weight"))
    inside = look_up_weighed(pairs, place.withColumnRenamed("node", "a"), ["a"], F.col("b"), "x", total / COMMON)
    inside = look_up_weighed(inside, place.withColumnRenamed("node", "b"), ["b"], F.col("a"), "y", total / COMMON)
    parts = connected_components(single.select(F.col("node").alias("v")), inside.where("x.community = y.community").select("a", "b"), [])
    return parts.select(F.col("v").alias("node"), F.col("component").alias("community"), "component_size").withColumnRenamed(
        "component_size", "community_size")
