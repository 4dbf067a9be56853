"""Windowed label summaries: edge counts, vertex counts and the label-graph rewrites.

Counting happens once, per window and label triple, with map-side partial aggregation, so
the shuffle carries a handful of rows per window and task whatever the input size or the
skew of vertex ids.  Every other summary (vertex counts, weights, relation totals, merged
and split label graphs) is derived from those few rows instead of rescanning the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import vertex_edge_occurs
from ..functions.windows import assign_windows

W = ["window_start_ms", "window_end_ms"]
TRIPLE = ["label", "src_label", "dst_label"]

# The two relations the label graph shows as one: At edges are reversed into Author's
# direction and both are relabelled with this name.
MERGED_LABEL = "At | Author"


def edge_summary(edges: DataFrame, window_ms, slide_ms) -> DataFrame:
    """Rows per window and (label, src_label, dst_label); redeliveries count again."""
    win = assign_windows(edges.select("ts_ms", *TRIPLE), window_ms, slide_ms)
    return win.groupBy(*W, *TRIPLE).agg(F.count(F.lit(1)).alias("edge_count"))


def _label_weights(summary: DataFrame, src: str = "src_label") -> DataFrame:
    return summary.select(*W, F.inline(F.array(
        F.struct(F.col(src).alias("label"), F.col("edge_count").alias("n")),
        F.struct(F.col("dst_label").alias("label"), F.col("edge_count").alias("n")))))


def vertex_summary(summary: DataFrame) -> DataFrame:
    """Endpoint occurrences per window and vertex label (self-loops count twice)."""
    return (_label_weights(summary).groupBy(*W, "label")
            .agg(F.sum("n").cast("long").alias("vertex_count")))


def relation_summary(summary: DataFrame) -> DataFrame:
    """Edges per window and relation label, over all endpoint labels."""
    return summary.groupBy(*W, "label").agg(F.sum("edge_count").cast("long").alias("edge_count"))


def filter_summary(summary: DataFrame, vertex_text, edge_text) -> DataFrame:
    """Summary rows whose labels occur in raw filter texts (per-row Columns or fixed text)."""
    return summary.filter(vertex_edge_occurs(F.col("label"), F.col("src_label"),
                                             F.col("dst_label"), vertex_text, edge_text))


def vertex_weights(summary: DataFrame) -> DataFrame:
    """Each summary row's count added to both endpoint labels (twice when they are equal)."""
    out = (_label_weights(summary).groupBy(*W, "label")
           .agg(F.sum("n").cast("long").alias("weight")))
    return out.filter(F.col("weight") > 0)


def merge_relations(summary: DataFrame, first: str = "At", second: str = "Author",
                    merged: str = MERGED_LABEL) -> DataFrame:
    """Reverse ``first`` edges, relabel ``first`` and ``second`` as ``merged``, sum counts."""
    is_first = F.col("label") == first
    pair = F.col("label").isin(first, second)
    out = summary.select(
        *W,
        F.when(pair, F.lit(merged)).otherwise(F.col("label")).alias("label"),
        F.when(is_first, F.col("dst_label")).otherwise(F.col("src_label")).alias("src_label"),
        F.when(is_first, F.col("src_label")).otherwise(F.col("dst_label")).alias("dst_label"),
        "edge_count")
    return out.groupBy(*W, *TRIPLE).agg(F.sum("edge_count").cast("long").alias("edge_count"))


def twin_source(label=None, src_label=None):
    """Source vertex name with self-loop sources moved to a twin: Fans edges and Mentioned
    edges from a Weibo get ``<label>1`` (User1, Weibo1)."""
    label = F.col("label") if label is None else label
    src_label = F.col("src_label") if src_label is None else src_label
    rule = (label == "Fans") | ((label == "Mentioned") & (src_label == "Weibo"))
    return F.when(F.coalesce(rule, F.lit(False)), F.concat(src_label, F.lit("1"))).otherwise(src_label)


def split_self_loops(summary: DataFrame) -> DataFrame:
    """Vertex weights per window with self-loop sources moved to twin vertices."""
    moved = summary.withColumn("_src", twin_source())
    out = (_label_weights(moved, "_src").groupBy(*W, F.col("label").alias("vertex"))
           .agg(F.sum("n").cast("long").alias("weight")))
    return out.filter(F.col("weight") > 0)


def split_summary_sources(summary: DataFrame) -> DataFrame:
    """Summary rows with self-loop sources renamed to their twin vertex, counts summed."""
    out = summary.withColumn("src_label", twin_source())
    return out.groupBy(*W, *TRIPLE).agg(F.sum("edge_count").cast("long").alias("edge_count"))


def summary_graph(summary: DataFrame) -> DataFrame:
    """Edge rows and vertex rows of the summary in one table, told apart by ``kind``."""
    e = summary.select(*W, F.lit("edge").alias("kind"), *TRIPLE,
                       F.col("edge_count").alias("count"))
    v = vertex_summary(summary).select(
        *W, F.lit("vertex").alias("kind"), "label", F.lit(None).cast("string").alias("src_label"),
        F.lit(None).cast("string").alias("dst_label"), F.col("vertex_count").alias("count"))
    return e.unionByName(v)
