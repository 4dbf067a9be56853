"""A Merkle manifest of a table: one hash for all of it, and a proof for each row.

Rows are hashed, and the leaves of each group, in order, form a tree: every run of ``FAN`` nodes
becomes one node above, until one is left.  The groups' roots form a tree of the same kind, with
one root for the table.  A row's proof lists the siblings on its way to that root, so whoever
holds the root can check one row without the rest of the table.

The proofs come from pointer jumping.  Each run of siblings starts with the segment of the proof
that leads one level up.  A self-join then appends the segment of the run it points to and takes
over that run's pointer, which doubles the distance each time, until all runs reach the root.
Rows take the segments of their run, so the joins see one row in ``FAN``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import ordered_position
from ..session import shared_dir
from .frames import join_groups

FAN = 16
#: What names a run of siblings: its place in its level, its tree, and the level.
RUN = ["run", "tree", "level"]
UP = [f"up_{c}" for c in RUN]
#: The tree of the groups' roots; a group's tree is called "n" (null) or "s" and the group.
TOP = "top"
PATH = "array<struct<before:string,after:string>>"
#: Runs that one task takes; upper levels have few, and would be cut into many empty partitions.
RUNS_IN_TASK = 10_000


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over the columns: each as its UTF-8 byte count, a colon and its text, or ``-`` if null."""
    def written(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The hashes of a proof, level by level and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _stored(rows: DataFrame, most: int) -> DataFrame:
    """Store rows, of which there are about ``most``, in as few partitions as they need."""
    return rows.coalesce(most // RUNS_IN_TASK + 1).checkpoint()


def _runs(nodes: DataFrame, member: Column, level: int) -> DataFrame:
    """Every ``FAN`` consecutive nodes of a tree as one row, with their members in order."""
    in_order = F.array_sort(F.collect_list(member), lambda a, b: (a["place"] - b["place"]).cast("int"))
    return nodes.groupBy(F.floor(F.col("place") / FAN).alias("run"), "tree").agg(
        in_order.alias("members")).select("run", "tree", F.lit(level).alias("level"), "members")


def _alone() -> Column:
    """Whether a run is the only node of its tree: the root."""
    return (F.col("run") == 0) & (F.size("members") == 1)


def _above(runs: DataFrame) -> DataFrame:
    """The node that each run becomes; a root stays as it is."""
    joined = F.sha2(F.array_join(F.transform("members", lambda m: m["hash"]), ""), 256)
    own = F.when(_alone(), F.col("members")[0]["hash"]).otherwise(joined)
    return runs.select("tree", F.col("run").alias("place"), own.alias("hash"), F.struct(*RUN).alias("of"))


def _climb(nodes: DataFrame, level: int, number: int) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from a ``number`` of nodes (``tree, place, hash, of``); returns their runs and their roots."""
    runs, roots = [], []
    while True:
        own = _stored(_runs(nodes, F.struct("place", "hash", "of"), level), number)
        first = F.col("members")[0]
        roots.append(own.where(_alone()).select("tree", first["hash"].alias("hash"), first["of"].alias("of")))
        own = own.where(~_alone())
        number = own.count()
        if not number:
            return runs, reduce(DataFrame.unionByName, roots)
        runs.append(own)
        nodes, level = _above(own), level + 1


def _step(place: Column, members: Column) -> Column:
    """The siblings before and after a member of a run."""
    def side(inner):
        return F.array_join(F.transform(F.filter(members, inner), lambda m: m["hash"]), "")
    return F.struct(side(lambda m: m["place"] < place).alias("before"), side(lambda m: m["place"] > place).alias("after"))


def _jump(pointers: DataFrame, number: int) -> DataFrame:
    """Double the distance of all pointers until none is left."""
    while not (live := pointers.where("up_run is not null")).isEmpty():
        further = pointers.select(*[F.col(c).alias(u) for c, u in zip(RUN, UP, strict=True)],
                                  F.struct(*UP, "path", "subroot").alias("next"))
        groups = _stored(live.groupBy(*UP).agg(F.count(F.lit(1)).alias("n")).join(further, UP), number)
        moved = join_groups(live, groups, UP, F.col("run")).select(
            *RUN, *[F.col(f"next.{u}").alias(u) for u in UP], F.concat("path", "next.path").alias("path"),
            F.coalesce("subroot", "next.subroot").alias("subroot"))
        pointers = _stored(pointers.where("up_run is null").unionByName(moved), number)
    return pointers


def prove(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that carry their hash in ``leaf_col``.

    A group's leaves stand in the order of their ids, null first and equal ids by hash; a null
    group is one of its own and comes first.  ``path`` has the siblings before and after the row's
    node on each level; ``fold`` computes the root from it.  Equal rows are leaves of their own.
    An empty table gives no rows.  Leave out wide columns: the hash stands for them.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    group = F.col(group_col).cast("string")
    leaves = ordered_position(rows.select(
        F.coalesce(F.concat(F.lit("s"), group), F.lit("n")).alias("tree"), F.col(id_col).alias("id"),
        F.col(leaf_col).alias("hash"), F.struct(*[F.col(c) for c in rows.columns]).alias("row")), ["tree"], ["id", "hash"], "place")
    lowest = _runs(leaves, F.struct("place", "hash", "row"), 0).checkpoint()
    number = lowest.count()
    runs, subroots = _climb(_above(lowest), 1, number)
    tops = ordered_position(subroots.withColumnRenamed("tree", "own"), [], ["own"], "place")
    top_runs, tops = _climb(tops.select(F.lit(TOP).alias("tree"), "place", "hash", "of"), 0, number)
    root = tops.first()
    last = dict.fromkeys(RUN) if root is None else root["of"].asDict()
    reached = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(last[c])) for c in RUN])
    shape = f"run long, tree string, level int, up_run long, up_tree string, up_level int, path {PATH}, subroot string"
    pointers = spark.createDataFrame([], shape)
    for own in [*runs, *top_runs]:
        member = own.select("*", F.explode("members").alias("m"))
        crosses = (F.col("tree") == TOP) & (F.col("level") == 0)
        pointers = pointers.unionByName(member.select(
            *[F.col(f"m.of.{c}").alias(c) for c in RUN], *[F.when(~reached, F.col(c)).alias(u) for c, u in zip(RUN, UP, strict=True)],
            F.array(_step(F.col("m.place"), F.col("members"))).alias("path"), F.when(crosses, F.col("m.hash")).alias("subroot")))
    paths = _jump(_stored(pointers, number), number).select(*RUN, F.col("path").alias("further"), "subroot")
    own = F.when(~_alone(), F.array(_step(F.col("m.place"), F.col("members")))).otherwise(F.array().cast(PATH))
    root_hash = F.lit(None if root is None else root["hash"]).cast("string")
    proofs = lowest.join(paths, RUN, "left").select("*", F.explode("members").alias("m")).select(
        "m.row", F.coalesce("subroot", root_hash).alias("subroot"), root_hash.alias("root"),
        F.concat(own, F.coalesce("further", F.array().cast(PATH))).alias("path"))
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "path")]
    return proofs.select(*[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "path")
