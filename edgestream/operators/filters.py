"""Subgraph filters: by fixed label lists, by raw filter text, or by each edge's control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import (in_array, in_list, label_array, parse_label_list,
                                vertex_edge_occurs)


def filter_vertices(edges: DataFrame, vertex_labels: str | None) -> DataFrame:
    """Edges with either endpoint's label listed (not an induced subgraph)."""
    items = parse_label_list(vertex_labels)
    return edges.filter(in_list(F.col("src_label"), items) | in_list(F.col("dst_label"), items))


def filter_edges(edges: DataFrame, edge_labels: str | None) -> DataFrame:
    """Edges whose relation label is listed."""
    return edges.filter(in_list(F.col("label"), parse_label_list(edge_labels)))


def subgraph(edges: DataFrame, vertex_labels: str | None, edge_labels: str | None) -> DataFrame:
    """Both filters at once, in a single predicate."""
    v, e = parse_label_list(vertex_labels), parse_label_list(edge_labels)
    return edges.filter(in_list(F.col("label"), e)
                        & (in_list(F.col("src_label"), v) | in_list(F.col("dst_label"), v)))


def subgraph_substring(edges: DataFrame, vertex_text: str | None,
                       edge_text: str | None) -> DataFrame:
    """Edges whose labels occur anywhere in raw filter texts (summary-job matching)."""
    return edges.filter(vertex_edge_occurs(F.col("label"), F.col("src_label"),
                                           F.col("dst_label"), vertex_text, edge_text))


def control_pass(vertex_filter="vertex_filter", edge_filter="edge_filter"):
    """Predicate of the control-driven filter over per-row filter texts."""
    v, e = label_array(F.col(vertex_filter)), label_array(F.col(edge_filter))
    return in_array(F.col("label"), e) & (in_array(F.col("src_label"), v)
                                          | in_array(F.col("dst_label"), v))


def controlled_subgraph(stamped: DataFrame) -> DataFrame:
    """Edges that pass the label lists of their own control (see ``attach_controls``)."""
    return stamped.filter(control_pass())


def excluded_edges(stamped: DataFrame, path: str | None = None) -> DataFrame:
    """Edges the control-driven filter removes; optionally written to a table."""
    out = stamped.filter(~control_pass())
    if path:
        out.write.mode("overwrite").parquet(path)
    return out


def controlled_grouping(stamped: DataFrame) -> DataFrame:
    """Label-level edges where the edge's control turns grouping on; others unchanged."""
    g = F.col("with_grouping")
    return stamped.select(
        "*",
        F.when(g, F.col("src_label")).otherwise(F.col("src_id")).alias("_src"),
        F.when(g, F.col("dst_label")).otherwise(F.col("dst_id")).alias("_dst"),
        F.when(g, F.create_map().cast("map<string,string>")).otherwise(F.col("props"))
         .alias("_props"),
    ).drop("src_id", "dst_id", "props").withColumnsRenamed(
        {"_src": "src_id", "_dst": "dst_id", "_props": "props"}).withColumn(
        "grouped", g).withColumn("edge_count", F.lit(1).cast("long"))
