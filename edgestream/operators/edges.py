"""The common edge layout and per-row projections of it.

Every job reads edges as rows of ``edge_id, label, src_id, src_label, dst_id, dst_label,
ts_ms, seq, props, src_props, dst_props``: both endpoints travel with the edge, so no vertex
lookup or join is ever needed to process a stream of edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..functions.times import event_ts


def empty_props():
    """An empty string-to-string property map."""
    return F.create_map().cast("map<string,string>")


LAYOUT = ["seq", "edge_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms",
          "edge_count", "props", "src_props", "dst_props"]
FLAT = ["seq", "edge_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms"]


def as_edges(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Present any edge collection (bounded or streaming) in the common layout.

    ``mapping`` renames source columns to layout names; missing property maps become empty
    (a null ``dst_props`` stays null), and each row carries a unit ``edge_count``.
    """
    mapping = mapping or {}
    src = {name: F.col(mapping.get(name, name)) for name in LAYOUT
           if mapping.get(name, name) in df.columns}
    cols = []
    for name in LAYOUT:
        if name == "edge_count":
            cols.append(F.lit(1).cast("long").alias(name))
        elif name in src:
            cols.append(src[name].alias(name))
        elif name.endswith("props"):
            cols.append(empty_props().alias(name))
        else:
            cols.append(F.lit(None).cast("long" if name in ("seq", "ts_ms") else "string")
                        .alias(name))
    return df.select(*cols)


def flatten_edges(edges: DataFrame) -> DataFrame:
    """Ids, labels and time of each edge; properties left out."""
    return edges.select(*FLAT)


def event_time_edges(edges: DataFrame) -> DataFrame:
    """Edges with an event-time TIMESTAMP for watermarks; rows without a time are left out."""
    return (edges.filter(F.col("ts_ms").isNotNull())
            .select("seq", "edge_id", "ts_ms", event_ts(F.col("ts_ms")).alias("event_ts")))


def endpoint_occurrences(edges: DataFrame, extra: Sequence[str] = ("seq", "edge_id", "ts_ms"),
                         with_props: bool = False) -> DataFrame:
    """Two rows per edge, its source (role 0) and its target (role 1), in one scan."""
    def side(role, prefix):
        fields = [F.lit(role).alias("role"), F.col(f"{prefix}_id").alias("id"),
                  F.col(f"{prefix}_label").alias("label")]
        if with_props:
            fields.append(F.col(f"{prefix}_props").alias("props"))
        return F.struct(*fields)
    return edges.select(*extra, F.inline(F.array(side(0, "src"), side(1, "dst"))))


def endpoints(edges: DataFrame) -> DataFrame:
    """Both endpoints of every edge as vertex occurrences (role source/target)."""
    occ = endpoint_occurrences(edges)
    return occ.select(
        "seq", F.when(F.col("role") == 0, F.lit("source")).otherwise(F.lit("target")).alias("role"),
        "edge_id", F.col("id").alias("vertex_id"), F.col("label").alias("vertex_label"), "ts_ms")


def to_label_graph(edges: DataFrame) -> DataFrame:
    """Each edge as an edge between labels: ids become labels, properties are emptied."""
    return edges.select(
        "seq", "label", F.col("src_label").alias("src_id"), "src_label",
        F.col("dst_label").alias("dst_id"), "dst_label", "ts_ms", empty_props().alias("props"),
        F.lit(1).cast("long").alias("edge_count"))


def apply_step(edges: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Chain a user's graph-to-graph step (any DataFrame function) onto an edge stream."""
    return edges.transform(step)


#: What a user's function yields for each edge, in this order.
MAPPED_EDGE = ("edge_id string, label string, src_id string, src_label string, dst_id string, dst_label string, "
               "ts_ms long, props map<string,string>")


def map_records_with(records: DataFrame, edges_of: Callable[[Row], Iterable[tuple]], reads: Sequence[str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """A user's Python generator as a mapping from one record to any number of edges.

    ``edges_of`` gets a row of the columns in ``reads`` and yields tuples as in ``MAPPED_EDGE``.
    Mappings that column expressions can state run faster with ``map_records``.
    """
    @F.udtf(returnType=MAPPED_EDGE)
    class Edges:
        def eval(self, record: Row):
            yield from edges_of(record)
    found = records.lateralJoin(Edges(F.struct(*[F.col(c).outer().alias(c) for c in reads])))
    return found.select(*keep, *[x.split()[0] for x in MAPPED_EDGE.split(", ")])


@dataclass
class EdgeSpec:
    """One edge a record may produce, written as Column expressions over the record."""
    label: Column
    src_id: Column
    src_label: Column
    dst_id: Column
    dst_label: Column
    ts_ms: Column
    edge_id: Column | None = None
    props: Column | None = None
    when: Column | None = None


def map_records(records: DataFrame, specs: Sequence[EdgeSpec],
                keep: Sequence[str] = ()) -> DataFrame:
    """A user's mapping from one raw record to any number of edges, as a reusable ingest step.

    Each spec yields at most one edge per record (none when its ``when`` is false); all specs
    are expanded with one ``inline`` so the mapping stays inside the JVM.
    """
    structs = []
    for i, s in enumerate(specs):
        edge_id = s.edge_id if s.edge_id is not None else F.lit(None).cast("string")
        structs.append(F.struct(
            F.lit(i).alias("spec"), (s.when if s.when is not None else F.lit(True)).alias("_ok"),
            edge_id.cast("string").alias("edge_id"), s.label.cast("string").alias("label"),
            s.src_id.cast("string").alias("src_id"), s.src_label.cast("string").alias("src_label"),
            s.dst_id.cast("string").alias("dst_id"), s.dst_label.cast("string").alias("dst_label"),
            s.ts_ms.cast("long").alias("ts_ms"),
            (s.props if s.props is not None else empty_props()).alias("props")))
    out = records.select(*keep, F.inline(F.array(*structs)))
    return out.filter(F.coalesce(F.col("_ok"), F.lit(False))).drop("_ok")
