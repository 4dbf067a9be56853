"""Jobs over an exported edge table (``graph_edges``): summaries, snapshots, frames, shards.

Each job takes ``(spark, base_dir)`` plus its parameters, reads ``graph_edges`` from the
folder and returns a DataFrame; nothing is collected.  Windows default to one hour sliding
every twenty minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import assign_windows
from ..operators import components as comp
from ..operators import edges as ops
from ..operators import filters, frames, sharding, snapshots, summary
from ..operators.ordering import running_max_before
from ..session import shared_dir
from ..sources.tables import read_table
from ..streaming.ingest import merge_into_table
from ..streaming.publish import publish
from ..streaming.stored import read_batches

WINDOW_MS = 3_600_000
SLIDE_MS = 1_200_000
W = ["window_start_ms", "window_end_ms"]


def load_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_edges")


def as_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported table in the common edge layout, one row per delivery, unit count."""
    return ops.as_edges(load_edges(spark, base_dir))


def flatten_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.flatten_edges(load_edges(spark, base_dir))


def event_time_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.event_time_edges(load_edges(spark, base_dir))


def endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.endpoints(load_edges(spark, base_dir))


def to_label_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.to_label_graph(load_edges(spark, base_dir))


def drop_self_loops_step(edges: DataFrame) -> DataFrame:
    """Example user step: drop self-loops, then view the rest as a label graph."""
    kept = edges.filter(~((F.col("src_label") == F.col("dst_label"))
                          & (F.col("src_id") == F.col("dst_id"))))
    return ops.to_label_graph(kept)


def apply_graph_step(spark: SparkSession, base_dir: str, step=drop_self_loops_step) -> DataFrame:
    """Chain a user's graph-to-graph step (default: self-loops dropped, label graph) onto edges."""
    return ops.apply_step(ops.as_edges(load_edges(spark, base_dir)), step)


def _flat(df: DataFrame) -> DataFrame:
    return df.select(*ops.FLAT)


def filter_vertices(spark, base_dir, vertex_labels: str | None = "Comment") -> DataFrame:
    return _flat(filters.filter_vertices(load_edges(spark, base_dir), vertex_labels))


def filter_edges(spark, base_dir, edge_labels: str | None = "At,Fans") -> DataFrame:
    return _flat(filters.filter_edges(load_edges(spark, base_dir), edge_labels))


def subgraph(spark, base_dir, vertex_labels: str | None = "Comment",
             edge_labels: str | None = "Author") -> DataFrame:
    return _flat(filters.subgraph(load_edges(spark, base_dir), vertex_labels, edge_labels))


def subgraph_substring(spark, base_dir, vertex_text: str | None = "User",
                       edge_text: str | None = "At, Fans") -> DataFrame:
    return _flat(filters.subgraph_substring(load_edges(spark, base_dir), vertex_text, edge_text))


def sliding_windows(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    """Every edge once per window holding it."""
    e = load_edges(spark, base_dir).select("seq", "edge_id", "label", "ts_ms")
    return assign_windows(e, window_ms, slide_ms)


def edge_summary(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    s = summary.edge_summary(load_edges(spark, base_dir), window_ms, slide_ms)
    return s.select(*W, "label", "src_label", "dst_label", "edge_count")


def vertex_summary(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return summary.vertex_summary(summary.edge_summary(load_edges(spark, base_dir), window_ms,
                                                       slide_ms))


def relation_summary(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return summary.relation_summary(summary.edge_summary(load_edges(spark, base_dir), window_ms,
                                                         slide_ms))


def summary_graph(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return summary.summary_graph(summary.edge_summary(load_edges(spark, base_dir), window_ms,
                                                      slide_ms))


def filter_summary(spark, base_dir, vertex_text: str | None = "User",
                   edge_text: str | None = "Author,Fans", window_ms=WINDOW_MS,
                   slide_ms=SLIDE_MS) -> DataFrame:
    s = summary.edge_summary(load_edges(spark, base_dir), window_ms, slide_ms)
    return summary.filter_summary(s, vertex_text, edge_text).select(
        *W, "label", "src_label", "dst_label", "edge_count")


def vertex_weights(spark, base_dir, vertex_text: str | None = "User",
                   edge_text: str | None = "Author,Fans,At", window_ms=WINDOW_MS,
                   slide_ms=SLIDE_MS) -> DataFrame:
    s = summary.edge_summary(load_edges(spark, base_dir), window_ms, slide_ms)
    return summary.vertex_weights(summary.filter_summary(s, vertex_text, edge_text))


def merge_relations(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    s = summary.edge_summary(load_edges(spark, base_dir), window_ms, slide_ms)
    return summary.merge_relations(s).select(*W, "label", "src_label", "dst_label", "edge_count")


def split_self_loops(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    s = summary.edge_summary(load_edges(spark, base_dir), window_ms, slide_ms)
    return summary.split_self_loops(s)


def snapshot_edges(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return snapshots.snapshot_edges(load_edges(spark, base_dir), window_ms, slide_ms)


def snapshot_vertices(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return snapshots.snapshot_vertices(load_edges(spark, base_dir), window_ms, slide_ms)


def graph_size(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return snapshots.graph_size(load_edges(spark, base_dir), window_ms, slide_ms)


def upsert_edges(spark, base_dir, table_path: str | None = None) -> DataFrame:
    """Current edges table: one latest version per edge id.  With ``table_path`` the rows are
    merged into the stored table there (created when absent) and the merged table returned;
    rows merged before change nothing."""
    batch = load_edges(spark, base_dir)
    if table_path is None:
        return snapshots.latest_edges(batch)
    shared_dir(spark)
    return merge_into_table(batch, table_path)


def vertex_dimension(spark, base_dir) -> DataFrame:
    return snapshots.vertex_dimension(load_edges(spark, base_dir)).drop("_order")


def approx_window_distinct_edges(spark, base_dir, window_ms=WINDOW_MS,
                                 slide_ms=SLIDE_MS) -> DataFrame:
    return snapshots.approx_window_distinct_edges(load_edges(spark, base_dir), window_ms, slide_ms)


def approx_distinct_vertices(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return snapshots.approx_distinct_vertices(load_edges(spark, base_dir), window_ms, slide_ms)


def busiest_vertices(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS, k: int = 10):
    return snapshots.busiest_vertices(load_edges(spark, base_dir), window_ms, slide_ms, k)


def tag_daily_activity(spark, base_dir) -> DataFrame:
    return snapshots.tag_daily_activity(load_edges(spark, base_dir))


def touch_summary(edges: DataFrame, vertex_label: str = "User", window_ms: int = 21_600_000,
                  slide_ms: int = 7_200_000) -> DataFrame:
    """Edges with an endpoint of ``vertex_label`` counted per window and label triple."""
    touching = filters.filter_vertices(edges, vertex_label)
    s = summary.edge_summary(touching, window_ms, slide_ms)
    return s.select(*W, "src_label", "dst_label", "label", "edge_count")


def user_touch_windows(spark, base_dir, window_ms: int = 21_600_000,
                       slide_ms: int = 7_200_000) -> DataFrame:
    """Edges touching a User per 6-hour window sliding by 2 hours, by label triple."""
    return touch_summary(load_edges(spark, base_dir), "User", window_ms, slide_ms)


def window_components(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS) -> DataFrame:
    return comp.window_components(load_edges(spark, base_dir), window_ms, slide_ms).drop("component_key")


def window_component_sizes(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS):
    return comp.component_sizes(comp.window_components(load_edges(spark, base_dir), window_ms, slide_ms, named=False))


def batch_frames(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS,
                 frame_size: int = frames.FRAME_SIZE) -> DataFrame:
    out = frames.batch_frames(load_edges(spark, base_dir), window_ms, slide_ms, frame_size)
    return out.select(*W, "edge_id", "frame_no")


def edge_frames(spark, base_dir) -> DataFrame:
    return frames.edge_frames(load_edges(spark, base_dir))


def render_frames(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS,
                  frame_size: int = frames.FRAME_SIZE, frames_path: str | None = None,
                  topic: dict[str, str] | None = None) -> DataFrame:
    """Each window's frames as JSON; with ``frames_path`` also written there, and sent to a ``topic``."""
    rendered = frames.render_frames(load_edges(spark, base_dir), window_ms, slide_ms, frame_size)
    if frames_path is None:
        return rendered
    publish(rendered, frames_path, 0, ["window_start_ms", "window_end_ms", "frame_no"], topic)
    return read_batches(spark, frames_path)


def _nodes(spark, base_dir):
    return read_table(spark, base_dir, "shard_nodes")


def shard_edges(spark, base_dir, path: str | None = None) -> DataFrame:
    """The output shard of every edge; with ``path`` the edges are also written there, by shard."""
    out = sharding.shard_edges(load_edges(spark, base_dir), _nodes(spark, base_dir))
    if path:
        sharding.write_sharded(out, path)
    return out.select("seq", "edge_id", "node_name")


def shard_moves(spark, base_dir) -> DataFrame:
    return sharding.shard_moves(load_edges(spark, base_dir), _nodes(spark, base_dir))


def late_edges(spark, base_dir, delay_ms: int = 60_000) -> DataFrame:
    """Rows whose time is below the high-water mark of earlier rows (by seq) minus the delay."""
    e = load_edges(spark, base_dir).select("seq", "edge_id", "ts_ms")
    marked = running_max_before(e, "seq", "ts_ms", "_seen")
    marked = marked.withColumn("watermark_ms", F.col("_seen") - delay_ms)
    late = marked.filter(F.col("ts_ms").isNotNull() & (F.col("ts_ms") < F.col("watermark_ms")))
    return late.select("seq", "edge_id", "ts_ms", "watermark_ms",
                       (F.col("watermark_ms") - F.col("ts_ms")).alias("lateness_ms"))


# SQL (DuckDB dialect) stating what the jobs above return, over the raw tables registered
# as views under their own names; the tests compare each job with its statement.
# Windows are one hour sliding by twenty minutes, so every timed row lies in three windows.

# Rows of graph_edges with a time, once per window holding them.
_GRAPH_WINDOWS = """
w AS (
  SELECT e.*, e.ts_ms - e.ts_ms % 1200000 - e.i * 1200000 AS window_start_ms
  FROM (SELECT *, unnest([0, 1, 2]) AS i FROM graph_edges WHERE ts_ms IS NOT NULL) e
)"""

_COUNTS = f"""
WITH {_GRAPH_WINDOWS},
c AS (
  SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, label, src_label,
         dst_label, count(*) AS edge_count
  FROM w GROUP BY ALL
)"""

EDGE_SUMMARY_SQL = _COUNTS + """
SELECT * FROM c
"""

VERTEX_SUMMARY_SQL = _COUNTS + """
SELECT window_start_ms, window_end_ms, label, CAST(sum(n) AS BIGINT) AS vertex_count
FROM (SELECT window_start_ms, window_end_ms, src_label AS label, edge_count AS n FROM c
      UNION ALL
      SELECT window_start_ms, window_end_ms, dst_label AS label, edge_count AS n FROM c)
GROUP BY ALL
"""

RELATION_SUMMARY_SQL = _COUNTS + """
SELECT window_start_ms, window_end_ms, label, CAST(sum(edge_count) AS BIGINT) AS edge_count
FROM c GROUP BY ALL
"""

VERTEX_WEIGHTS_SQL = _COUNTS + """,
k AS (
  SELECT * FROM c
  WHERE strpos('Author,Fans,At', label) > 0
    AND (strpos('User', src_label) > 0 OR strpos('User', dst_label) > 0)
)
SELECT window_start_ms, window_end_ms, label, CAST(sum(n) AS BIGINT) AS weight
FROM (SELECT window_start_ms, window_end_ms, src_label AS label, edge_count AS n FROM k
      UNION ALL
      SELECT window_start_ms, window_end_ms, dst_label AS label, edge_count AS n FROM k)
GROUP BY ALL
HAVING sum(n) > 0
"""

FILTER_SUMMARY_SQL = _COUNTS + """
SELECT * FROM c
WHERE strpos('Author,Fans', label) > 0
  AND (strpos('User', src_label) > 0 OR strpos('User', dst_label) > 0)
"""

MERGE_RELATIONS_SQL = _COUNTS + """
SELECT window_start_ms, window_end_ms,
       CASE WHEN label IN ('At', 'Author') THEN 'At | Author' ELSE label END AS label,
       CASE WHEN label = 'At' THEN dst_label ELSE src_label END AS src_label,
       CASE WHEN label = 'At' THEN src_label ELSE dst_label END AS dst_label,
       CAST(sum(edge_count) AS BIGINT) AS edge_count
FROM c GROUP BY ALL
"""

SPLIT_SELF_LOOPS_SQL = _COUNTS + """,
s AS (
  SELECT *, CASE WHEN label = 'Fans' OR (label = 'Mentioned' AND src_label = 'Weibo')
                 THEN src_label || '1' ELSE src_label END AS src_vertex
  FROM c
)
SELECT window_start_ms, window_end_ms, vertex, CAST(sum(n) AS BIGINT) AS weight
FROM (SELECT window_start_ms, window_end_ms, src_vertex AS vertex, edge_count AS n FROM s
      UNION ALL
      SELECT window_start_ms, window_end_ms, dst_label AS vertex, edge_count AS n FROM s)
GROUP BY ALL
HAVING sum(n) > 0
"""

SUMMARY_GRAPH_SQL = _COUNTS + """
SELECT window_start_ms, window_end_ms, 'edge' AS kind, label, src_label, dst_label,
       edge_count AS count
FROM c
UNION ALL
SELECT window_start_ms, window_end_ms, 'vertex' AS kind, label, NULL AS src_label,
       NULL AS dst_label, CAST(sum(n) AS BIGINT) AS count
FROM (SELECT window_start_ms, window_end_ms, src_label AS label, edge_count AS n FROM c
      UNION ALL
      SELECT window_start_ms, window_end_ms, dst_label AS label, edge_count AS n FROM c)
GROUP BY window_start_ms, window_end_ms, label
"""

GRAPH_SIZE_SQL = f"""
WITH {_GRAPH_WINDOWS}
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms,
       count(DISTINCT edge_id) AS edge_count,
       (SELECT count(*) FROM (
          SELECT src_label, src_id FROM w w2 WHERE w2.window_start_ms = w.window_start_ms
          UNION
          SELECT dst_label, dst_id FROM w w3 WHERE w3.window_start_ms = w.window_start_ms))
         AS vertex_count,
       count(*) AS row_count
FROM w GROUP BY window_start_ms
"""

ENDPOINTS_SQL = """
SELECT seq, 'source' AS role, edge_id, src_id AS vertex_id, src_label AS vertex_label, ts_ms
FROM graph_edges
UNION ALL
SELECT seq, 'target' AS role, edge_id, dst_id AS vertex_id, dst_label AS vertex_label, ts_ms
FROM graph_edges
"""

_FLAT = "seq, edge_id, label, src_id, src_label, dst_id, dst_label, ts_ms"

FLATTEN_EDGES_SQL = f"SELECT {_FLAT} FROM graph_edges"

FILTER_VERTICES_SQL = f"""
SELECT {_FLAT} FROM graph_edges WHERE src_label = 'Comment' OR dst_label = 'Comment'
"""

FILTER_EDGES_SQL = f"""
SELECT {_FLAT} FROM graph_edges WHERE label IN ('At', 'Fans')
"""

SUBGRAPH_SQL = f"""
SELECT {_FLAT} FROM graph_edges
WHERE label = 'Author' AND (src_label = 'Comment' OR dst_label = 'Comment')
"""

SUBGRAPH_SUBSTRING_SQL = f"""
SELECT {_FLAT} FROM graph_edges
WHERE strpos('At, Fans', label) > 0
  AND (strpos('User', src_label) > 0 OR strpos('User', dst_label) > 0)
"""

SLIDING_WINDOWS_SQL = f"""
WITH {_GRAPH_WINDOWS}
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, seq, edge_id, label, ts_ms
FROM w
"""

BATCH_FRAMES_SQL = f"""
WITH {_GRAPH_WINDOWS},
latest AS (
  SELECT window_start_ms, edge_id, arg_max(seq, (ts_ms, seq)) AS seq, max(ts_ms) AS ts_ms
  FROM w GROUP BY ALL
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, edge_id,
       CAST((row_number() OVER (PARTITION BY window_start_ms ORDER BY ts_ms, seq, edge_id) - 1)
            // 50 AS BIGINT) AS frame_no
FROM latest
"""

BUSIEST_VERTICES_SQL = f"""
WITH {_GRAPH_WINDOWS},
o AS (
  SELECT window_start_ms, label, id, count(*) AS occurrences
  FROM (SELECT window_start_ms, src_label AS label, src_id AS id FROM w
        UNION ALL SELECT window_start_ms, dst_label, dst_id FROM w)
  GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start_ms
                                    ORDER BY occurrences DESC, label, id) AS INTEGER) AS rank
  FROM o
)
SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, rank, label, id, occurrences
FROM r WHERE rank <= 10
"""

TAG_DAILY_ACTIVITY_SQL = """
SELECT ts_ms - ts_ms % 86400000 AS day_start_ms, dst_id AS tag_id, count(*) AS edges,
       count(DISTINCT src_id) AS posts
FROM graph_edges
WHERE label = 'BelongTo' AND dst_label = 'Tag' AND ts_ms IS NOT NULL
GROUP BY ALL
"""

USER_TOUCH_WINDOWS_SQL = """
SELECT window_start_ms, window_start_ms + 21600000 AS window_end_ms, src_label, dst_label, label,
       count(*) AS edge_count
FROM (
  SELECT e.*, e.ts_ms - e.ts_ms % 7200000 - e.i * 7200000 AS window_start_ms
  FROM (SELECT *, unnest([0, 1, 2]) AS i FROM graph_edges
        WHERE ts_ms IS NOT NULL AND (src_label = 'User' OR dst_label = 'User')) e
)
GROUP BY ALL
"""

LATE_EDGES_SQL = """
WITH m AS (
  SELECT seq, edge_id, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 60000 AS watermark_ms
  FROM graph_edges
)
SELECT seq, edge_id, ts_ms, watermark_ms, watermark_ms - ts_ms AS lateness_ms
FROM m WHERE ts_ms IS NOT NULL AND ts_ms < watermark_ms
"""
