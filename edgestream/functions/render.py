"""JSON rendering of edges, vertices and display frames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display colour of each vertex and relation label, in the order frames list them.
STYLES = [
    ("User", "#666666"),
    ("Tag", "#666699"),
    ("Weibo", "#6666CC"),
    ("Comment", "#669933"),
    ("Author", "#669966"),
    ("Fans", "#669999"),
    ("At", "#66CCCC"),
    ("Mentioned", "#66CC99"),
    ("ReplyOf", "#66CC66"),
]

JSON_OPTS = {"ignoreNullFields": "false"}


def styles_column() -> Column:
    """The fixed style list as an array of ``{name, style: {color}}`` structs."""
    return F.array(*[
        F.struct(F.lit(name).alias("name"), F.struct(F.lit(color).alias("color")).alias("style"))
        for name, color in STYLES
    ])


def version_text(window_ms, slide_ms, vertex_filter, edge_filter, with_grouping) -> Column:
    """Frame version ``slide-window-vertex-edge-Grouping|NoGrouping`` (null filters print as null)."""
    def text(v):
        return (v if isinstance(v, Column) else F.lit(v)).cast("string")
    grouping = with_grouping if isinstance(with_grouping, Column) else F.lit(bool(with_grouping))
    return F.concat_ws(
        "-", F.coalesce(text(slide_ms), F.lit("null")), F.coalesce(text(window_ms), F.lit("null")),
        F.coalesce(text(vertex_filter), F.lit("null")), F.coalesce(text(edge_filter), F.lit("null")),
        F.when(grouping, F.lit("Grouping")).otherwise(F.lit("NoGrouping")))


def edge_struct(edge_id: Column, label: Column, src_id: Column, dst_id: Column,
                ts_ms: Column, props: Column, count: Column | None = None) -> Column:
    """Edge as a frame shows it: ``{id, label, count, source, target, timestamp, properties}``."""
    return F.struct(
        edge_id.alias("id"), label.alias("label"),
        (count if count is not None else F.lit(1).cast("long")).alias("count"),
        src_id.alias("source"), dst_id.alias("target"), ts_ms.alias("timestamp"),
        props.alias("properties"))


def display_props(label: Column, props: Column) -> Column:
    """Vertex properties as frames show them: a Tag's ``desc`` is listed under ``des``."""
    return F.when(
        label == "Tag",
        F.transform_keys(props, lambda k, v: F.when(k == "desc", F.lit("des")).otherwise(k)),
    ).otherwise(props)


def vertex_struct(vertex_id: Column, label: Column, count: Column, props: Column) -> Column:
    """Vertex as a frame shows it: ``{id, label, count, properties}``."""
    return F.struct(vertex_id.alias("id"), label.alias("label"), count.alias("count"),
                    display_props(label, props).alias("properties"))


def frame_json(vertices: Column, edges: Column, version: Column, timestamp: Column) -> Column:
    """A display frame document ``{vertices, edges, version, styles, timestamp}``."""
    return F.to_json(F.struct(vertices.alias("vertices"), edges.alias("edges"),
                              version.alias("version"), styles_column().alias("styles"),
                              timestamp.alias("timestamp")), JSON_OPTS)


def frame_head(vertices: Column, edges: Column, version: Column) -> Column:
    """Frame document without its closing time: ``{"vertices":..,"edges":..,"version":..,
    "styles":..`` as text, to be completed by ``frame_with_time``."""
    doc = F.to_json(F.struct(vertices.alias("vertices"), edges.alias("edges"),
                             version.alias("version"), styles_column().alias("styles")),
                    JSON_OPTS)
    return F.regexp_replace(doc, "}$", "")


def frame_with_time(head: Column, timestamp: Column) -> Column:
    """Close a ``frame_head`` with the frame's ``timestamp`` (null prints as null)."""
    return F.concat(head, F.lit(',"timestamp":'), F.coalesce(timestamp.cast("string"),
                                                              F.lit("null")), F.lit("}"))
