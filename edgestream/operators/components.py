"""Connected components per group (e.g. per window) with the large-star / small-star rounds.

Each round rewires every vertex towards the smallest vertex it can see, using only a
grouped ``min`` (partially aggregated before the shuffle, so a vertex with a huge degree is
no single heavy group) and equi-joins.  The rounds converge in O(log^2 n) steps to one star
per component centred on its smallest vertex (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014).  Vertices of windows are numbered once, so that the rounds
move and hash whole numbers instead of sorting long keys.  Each round's edge set is checkpointed to the shared
folder, which cuts the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.windows import assign_windows
from ..session import shared_dir
from .joins import COMMON, look_up_weighed

MAX_ROUNDS = 500


def _normalized(pairs: DataFrame, group: list[str], a: str, b: str) -> DataFrame:
    return (pairs.filter(F.col(a) != F.col(b))
            .select(*group, F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .distinct())


def _large_star(e: DataFrame, group: list[str]) -> DataFrame:
    both = e.select(*group, F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(*group, F.col("hi").alias("u"), F.col("lo").alias("v")))
    m = both.groupBy(*group, "u").agg(F.min("v").alias("_m"))
    m = m.select(*group, "u", F.least("u", "_m").alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, [*group, "u"]).select(*group, "v", "m")
    return _normalized(out, group, "v", "m")


def _small_star(e: DataFrame, group: list[str]) -> DataFrame:
    m = e.groupBy(*group, "hi").agg(F.min("lo").alias("m"))
    moved = e.join(m, [*group, "hi"]).select(*group, F.col("lo").alias("x"), "m")
    centre = m.select(*group, F.col("hi").alias("x"), "m")
    return _normalized(moved.unionByName(centre), group, "x", "m")


def _is_star_forest(e: DataFrame, group: list[str]) -> bool:
    """True when every component is a star centred on its least vertex: no vertex is the
    larger end of two edges, nor the larger end of one edge and the smaller end of another.

    Such an edge set is a fixed point of both star steps, so the rounds can stop there
    without running one more round to see that nothing changes.  One grouped aggregation,
    partially combined before the shuffle.
    """
    ends = e.select(*group, F.col("lo").alias("x"), F.lit(1).alias("_lo"),
                    F.lit(0).alias("_hi")).unionByName(
        e.select(*group, F.col("hi").alias("x"), F.lit(0).alias("_lo"), F.lit(1).alias("_hi")))
    per = ends.groupBy(*group, "x").agg(F.max("_lo").alias("_lo"), F.sum("_hi").alias("_hi"))
    return per.filter((F.col("_hi") > 1) | ((F.col("_lo") == 1) & (F.col("_hi") > 0))).isEmpty()


def connected_components(vertices: DataFrame, links: DataFrame, group: list[str],
                         max_rounds: int = MAX_ROUNDS, about: DataFrame | None = None) -> DataFrame:
    """Component of every vertex: the smallest vertex key connected to it.

    ``vertices`` has ``*group, v`` and any descriptive columns; ``links`` has ``*group, a, b``
    (undirected, self-loops and repeats allowed).  Returns the vertices, once per key, with
    ``component`` and ``component_size``.  ``about`` adds its columns by ``component``; it is joined
    while each component has one row.
    """
    shared_dir(links.sparkSession)
    e = _normalized(links, group, "a", "b").checkpoint(eager=True)
    # raw edges are rarely stars already, so the first round runs unchecked (stars are a
    # fixed point of the round, so it is harmless when they are)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e, group), group).checkpoint(eager=True)
        if _is_star_forest(e, group):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    centre = e.select(*group, F.col("hi").alias("v"), F.col("lo").alias("_c"))
    verts = vertices.dropDuplicates([*group, "v"])
    labelled = verts.join(centre, [*group, "v"], "left").withColumn(
        "component", F.coalesce("_c", "v")).drop("_c")
    sizes = labelled.groupBy(*group, "component").agg(F.count(F.lit(1)).alias("component_size"))
    if about is not None:
        sizes = sizes.join(about, "component")
    return labelled.join(sizes, [*group, "component"])


def _name(label: str, vertex: str) -> Column:
    return F.concat(F.col(label), F.lit(":"), F.col(vertex))


def number_vertices(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges as ``a, b, ts_ms`` with a number for each endpoint, and the numbered vertices.

    Numbers follow the order of ``label:id`` and then of the label's length, as labels may hold
    colons themselves.  Endpoints with a null label or id have none.
    """
    shared_dir(edges.sparkSession)
    ends = edges.where("ts_ms is not null").select(F.inline(F.array(*[
        F.struct(F.col(f"{side}_label").alias("label"), F.col(f"{side}_id").alias("id")) for side in ("src", "dst")])))
    order = [_name("label", "id"), F.length("label")]
    counted = ends.where("label is not null and id is not null").groupBy("label", "id").agg(F.count(F.lit(1)).alias("weight"))
    vertices = counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "v", F.monotonically_increasing_id()).checkpoint()
    bound = (vertices.agg(F.sum("weight")).first()[0] or 0) / COMMON
    rows = edges.where("ts_ms is not null").select("src_label", "src_id", "dst_label", "dst_id", "ts_ms")
    for side, number, other in (("src", "a", F.col("dst_id")), ("dst", "b", F.col("a.v"))):
        rows = rows.withColumnsRenamed({f"{side}_label": "label", f"{side}_id": "id"})
        rows = look_up_weighed(rows, vertices, ["label", "id"], F.struct(other, "ts_ms"), number, bound).drop("label", "id")
    return rows.select(F.col("a.v").alias("a"), F.col("b.v").alias("b"), "ts_ms").checkpoint(), vertices.drop("weight")


def window_components(edges: DataFrame, window_ms, slide_ms, named: bool = True) -> DataFrame:
    """Connected components of each window's edge graph, one row per (label, id) vertex.

    ``component_key`` tells components apart whose names are alike, as ``A:b`` + ``c`` and ``A`` + ``b:c``.

    ``component`` is the least ``label:id`` in it; endpoints with a null label or id add no
    vertex and link nothing; direction, self-loops and redeliveries do not matter.  Vertices are
    numbered before they are repeated for their windows, so the rounds move only numbers.  Without
    ``named`` they stay so, and ``label``, ``id`` and ``component`` are left out.
    """
    numbered, names = number_vertices(edges)
    win = assign_windows(numbered, window_ms, slide_ms)
    group = ["window_start_ms"]
    vertices = win.select(*group, F.explode(F.array("a", "b")).alias("v")).where("v is not null")
    links = win.where("a is not null and b is not null").select(*group, "a", "b")
    about = names.select(F.col("v").alias("component"), _name("label", "id").alias("_name")) if named else None
    comp = connected_components(vertices, links, group, about=about)
    end = (F.col("window_start_ms") + F.lit(int(window_ms))).alias("window_end_ms")
    key = F.col("component").alias("component_key")
    if not named:
        return comp.select(*group, end, "component_size", key)
    return comp.join(names, "v").select(*group, end, "label", "id", F.col("_name").alias("component"), "component_size", key)


def component_sizes(components: DataFrame) -> DataFrame:
    """How many components of each size every window has."""
    group = ["window_start_ms", "window_end_ms"]
    per = components.groupBy(*group, "component_key").agg(F.max("component_size").alias("component_size"))
    return per.groupBy(*group, "component_size").agg(F.count(F.lit(1)).alias("components"))
