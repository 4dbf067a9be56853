"""Distinct edges and vertices: window snapshots, current tables and dimensions.

"Latest" is decided by ``(ts_ms, seq)``; a null time sorts below any value.  Each task keeps one
candidate per key before the shuffle, so a vertex or edge that occurs in a third of all rows
costs one row per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import assign_windows, floor_to
from .edges import endpoint_occurrences

W = ["window_start_ms", "window_end_ms"]
SNAPSHOT_EDGE = ["edge_id", "seq", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms",
                 "props"]
CURRENT_EDGE = ["edge_id", "seq", "label", "remark", "src_id", "src_label", "dst_id", "dst_label",
                "ts_ms", "props", "src_props", "dst_props"]


def _latest(cols: list[str], order: list[str]):
    return F.max_by(F.struct(*cols), F.struct(*order))


#: More than any 64-bit number.
_STEP = "10000000000000000000"


def time_rank(number: Column) -> Column:
    """``ts_ms`` (null below all) and then ``number`` as one decimal.

    Spark finds its maximum by hashing; a struct, or wide columns beside it, would be sorted.
    """
    ts = F.coalesce(F.col("ts_ms"), F.lit(-2**63)).cast("decimal(19,0)")
    return (ts * F.lit(_STEP).cast("decimal(20,0)")).cast("decimal(38,0)") + number.cast("decimal(19,0)")


def ranked_number(rank: Column) -> Column:
    """The number in a ``time_rank``; it must not be negative."""
    return F.pmod(rank, F.lit(_STEP).cast("decimal(20,0)")).cast("long")


def snapshot_edges(edges: DataFrame, window_ms, slide_ms, columns: list[str] | None = None) -> DataFrame:
    """One row per window and edge id, at its latest version within that window.

    Only ids, times and ``seq``, which must be unique, are repeated for each window; the other
    columns are joined to the latest rows.
    """
    rest = [c for c in columns or SNAPSHOT_EDGE if c not in ("edge_id", "seq")]
    win = assign_windows(edges.select("edge_id", "ts_ms", time_rank(F.col("seq")).alias("_rank")), window_ms, slide_ms)
    out = win.groupBy(*W, "edge_id").agg(F.max("_rank").alias("_rank"))
    latest = out.select(*W, "edge_id", ranked_number(F.col("_rank")).alias("seq"))
    return latest.join(edges.select("seq", *rest), "seq").select(*W, *(columns or SNAPSHOT_EDGE))


def window_occurrences(edges: DataFrame, window_ms, slide_ms, with_props: bool = True,
                       order: tuple[str, ...] = ("ts_ms", "seq")) -> DataFrame:
    """Endpoint occurrences (source role 0, target role 1) in every window holding the edge."""
    occ = endpoint_occurrences(edges, extra=list(dict.fromkeys(["ts_ms", *order])),
                               with_props=with_props)
    return assign_windows(occ, window_ms, slide_ms)


def _with_props(latest: DataFrame, edges: DataFrame, rank: str) -> DataFrame:
    """Add the properties of the occurrence that each row's ``rank`` (of ``2 * seq + role``) names."""
    number = ranked_number(F.col(rank))
    found = latest.withColumn("_seq", F.shiftright(number, 1)).withColumn("_role", number.bitwiseAND(1))
    sides = edges.select(F.col("seq").alias("_seq"), "src_props", "dst_props")
    return found.join(sides, "_seq").withColumn("props", F.when(F.col("_role") == 0, F.col("src_props")).otherwise(F.col("dst_props")))


def snapshot_vertices(edges: DataFrame, window_ms, slide_ms) -> DataFrame:
    """One row per window and (label, id) vertex with the props of its latest occurrence;
    the target wins within one row, even when its props are null."""
    occ = window_occurrences(edges, window_ms, slide_ms, with_props=False)
    latest = occ.groupBy(*W, "label", "id").agg(F.max(time_rank(2 * F.col("seq") + F.col("role"))).alias("_rank"))
    return _with_props(latest, edges, "_rank").select(*W, "label", "id", "props")


def graph_size(edges: DataFrame, window_ms, slide_ms) -> DataFrame:
    """Distinct edges, distinct vertices and rows per window."""
    win = assign_windows(edges.select("edge_id", "ts_ms"), window_ms, slide_ms)
    per_edge = win.groupBy(*W, "edge_id").agg(F.count(F.lit(1)).alias("n"))
    e = per_edge.groupBy(*W).agg(F.count(F.lit(1)).alias("edge_count"),
                                 F.sum("n").cast("long").alias("row_count"))
    occ = window_occurrences(edges, window_ms, slide_ms, with_props=False, order=())
    v = (occ.groupBy(*W, "label", "id").agg(F.count(F.lit(1)).alias("n"))
         .groupBy(*W).agg(F.count(F.lit(1)).alias("vertex_count")))
    return e.join(v, W, "left").select(*W, "edge_count",
                                       F.coalesce("vertex_count", F.lit(0)).alias("vertex_count"),
                                       "row_count")


def latest_edges(edges: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per edge id: its latest row by (ts_ms, seq), and ``versions`` rows seen."""
    columns = columns or CURRENT_EDGE
    out = edges.groupBy("edge_id").agg(F.max(time_rank(F.col("seq"))).alias("_rank"), F.count(F.lit(1)).alias("versions"))
    latest = out.select("versions", ranked_number(F.col("_rank")).alias("seq"))
    return latest.join(edges.select(*columns), "seq").select(*columns, "versions")


def not_merged(batch: DataFrame, merged: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose (edge_id, seq) is not among those merged before."""
    if merged is None:
        return batch
    seen = merged.select(F.col("edge_id").alias("_edge"), F.col("seq").alias("_seq"))
    same = batch["edge_id"].eqNullSafe(seen["_edge"]) & batch["seq"].eqNullSafe(seen["_seq"])
    return batch.join(seen, same, "left_anti")


def merge_edges(current: DataFrame | None, batch: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """Merge a batch of edge rows into a current-edges table (as made by ``latest_edges``).

    A row replaces the stored version only when its (ts_ms, seq) is greater; ``versions`` adds
    up the rows seen, so batches may come in any order.  Each row must be merged only once:
    ``not_merged`` leaves out those that a table already holds.
    """
    columns = columns or CURRENT_EDGE
    if current is None:
        return latest_edges(batch, columns)
    return newest_versions(current.unionByName(latest_edges(batch, columns)), columns)


def newest_versions(both: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per edge id out of rows that ``latest_edges`` made of different batches."""
    rest = [c for c in columns or CURRENT_EDGE if c != "edge_id"]
    out = both.groupBy("edge_id").agg(
        _latest(rest, ["ts_ms", "seq"]).alias("_r"), F.sum("versions").cast("long").alias("versions"))
    return out.select("edge_id", *[F.col(f"_r.{c}").alias(c) for c in rest], "versions")


def first_copies(edges: DataFrame, key: str = "edge_id", order: str = "record_id",
                 columns: list[str] | None = None) -> DataFrame:
    """One row per key with the values of its lowest ``order`` row, and ``copies`` rows."""
    columns = columns or [c for c in edges.columns if c != key]
    rest = [c for c in columns if c != key]
    out = edges.groupBy(key).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_r"),
                                 F.count(F.lit(1)).alias("copies"))
    return out.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest], "copies")


def vertex_dimension(edges: DataFrame) -> DataFrame:
    """One row per (label, id) vertex: latest props, occurrences, first and last time seen.

    ``_order`` ranks the latest occurrence, so later batches can be merged with
    ``merge_vertex_dimension``.
    """
    occ = endpoint_occurrences(edges, extra=["ts_ms", "seq"])
    latest = occ.groupBy("label", "id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
        F.max(time_rank(2 * F.col("seq") + F.col("role"))).alias("_order"))
    return _with_props(latest, edges, "_order").select("label", "id", "props", "occurrences", "first_ms", "last_ms", "_order")


def merge_vertex_dimension(both: DataFrame) -> DataFrame:
    """One row per (label, id) out of rows that ``vertex_dimension`` made of different batches."""
    return both.groupBy("label", "id").agg(
        F.max_by("props", F.col("_order")).alias("props"),
        F.sum("occurrences").cast("long").alias("occurrences"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.max("_order").alias("_order"))


def approx_window_distinct_edges(edges: DataFrame, window_ms, slide_ms,
                                 rsd: float = 0.01) -> DataFrame:
    """Deliveries and an HyperLogLog++ estimate of distinct edge ids per window."""
    win = assign_windows(edges.select("edge_id", "ts_ms"), window_ms, slide_ms)
    out = win.groupBy(*W).agg(F.count(F.lit(1)).alias("deliveries"),
                              F.approx_count_distinct("edge_id", rsd).alias("_a"))
    return out.select(*W, "deliveries",
                      F.least(F.col("_a"), F.col("deliveries")).alias("approx_edges"))


def approx_distinct_vertices(edges: DataFrame, window_ms, slide_ms,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (label, id) vertices per window."""
    occ = window_occurrences(edges, window_ms, slide_ms, with_props=False, order=())
    key = F.concat_ws("\u0001", F.col("label"), F.col("id"))
    return occ.groupBy(*W).agg(F.approx_count_distinct(key, rsd).alias("approx_vertices"))


def busiest_vertices(edges: DataFrame, window_ms, slide_ms, k: int = 10) -> DataFrame:
    """Per window, the ``k`` vertices with most endpoint occurrences (ties: label, id).

    The rank filter lets Spark keep only the top rows of each window in every task before
    the shuffle, so a window holding most of the data is never sorted in one task.
    """
    occ = window_occurrences(edges, window_ms, slide_ms, with_props=False, order=())
    counts = occ.groupBy(*W, "label", "id").agg(F.count(F.lit(1)).alias("occurrences"))
    rank = F.row_number().over(Window.partitionBy(*W).orderBy(
        F.col("occurrences").desc(), F.col("label"), F.col("id")))
    out = counts.withColumn("rank", rank).filter(F.col("rank") <= k)
    return out.select(*W, "rank", "label", "id", "occurrences")


def tag_daily_activity(edges: DataFrame, day_ms: int = 86_400_000) -> DataFrame:
    """Per UTC day and tag: tagging edges (redeliveries included) and distinct tagged posts."""
    tagged = edges.filter((F.col("label") == "BelongTo") & (F.col("dst_label") == "Tag")
                          & F.col("ts_ms").isNotNull())
    day = floor_to(F.col("ts_ms"), day_ms).alias("day_start_ms")
    per_post = tagged.groupBy(day, F.col("dst_id").alias("tag_id"), "src_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("day_start_ms", "tag_id").agg(
        F.sum("n").cast("long").alias("edges"), F.count(F.lit(1)).alias("posts"))
