"""Jobs over the microblog activity topic (``social_messages``) and the control topic.

Ingest, rejects, JSON export and deduplication of decoded edges; the per-edge frame feed;
windowed summary graphs filtered by the control in force (merged At/Author relations and
split self-loops); raw window snapshots; batched frames per window and grouping mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.objects import with_object
from ..functions.render import JSON_OPTS, frame_json, version_text
from ..functions.windows import assign_windows, count_in_windows
from ..operators import controls as ctl
from ..operators import filters, frames, snapshots, summary
from ..operators.edges import EdgeSpec, empty_props, map_records, map_records_with
from ..sources import social
from ..sources.controls import DEFAULT_SLIDE_MS, DEFAULT_WINDOW_MS, control_history
from ..sources.tables import read_table, spread
from ..streaming.publish import publish
from .feeds import controlled_feed

WINDOW_MS = 3_600_000
SLIDE_MS = 1_200_000
W = ["window_start_ms", "window_end_ms"]
TRIPLE = ["label", "src_label", "dst_label"]


def load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "social_messages"))


def load_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.social_edges(load_messages(spark, base_dir))


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return control_history(read_table(spark, base_dir, "control_messages"))


def ingest_social_edges(spark, base_dir, edges_path: str | None = None,
                        rejects_path: str | None = None, strict: bool = False) -> DataFrame:
    """Decoded edges, one per valid message; optionally write edges and rejects tables."""
    edges, _ = social.ingest_social(load_messages(spark, base_dir), edges_path, rejects_path,
                                    strict)
    return edges


def social_rejects(spark, base_dir) -> DataFrame:
    return social.social_rejects(load_messages(spark, base_dir))


def edge_json(edges: DataFrame) -> DataFrame:
    """Each edge as one JSON object ``{id, label, count, source, target, timestamp, properties}``."""
    doc = F.struct(F.col("edge_id").alias("id"), F.col("label"), F.lit(1).alias("count"),
                   F.col("src_id").alias("source"), F.col("dst_id").alias("target"),
                   F.col("ts_ms").alias("timestamp"), F.col("props").alias("properties"))
    return edges.select("record_id", F.to_json(doc, JSON_OPTS).alias("json"))


def write_edge_json(spark, base_dir, path: str | None = None) -> DataFrame:
    """Every decoded edge as a JSON line; with ``path`` also written as text files."""
    out = edge_json(load_edges(spark, base_dir))
    if path:
        out.select("json").write.mode("overwrite").text(path)
    return out


def dedup_social_edges(spark, base_dir) -> DataFrame:
    """One edge per edge id: the copy with the lowest record id, and how many copies arrived."""
    cols = ["record_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms"]
    return snapshots.first_copies(load_edges(spark, base_dir), "edge_id", "record_id", cols)


def post_mapping_specs() -> list[EdgeSpec]:
    """Example user mapping: every message with a relation gives its edge and, for posts
    authored by a user, a reverse ``AuthoredBy`` edge; messages with no ids give nothing."""
    m = F.col("message")
    src, src_label = m["source"]["id"], m["source"]["label"]
    dst, dst_label = m["target"]["id"], m["target"]["label"]
    ts = m["timestamp"].try_cast("long")
    ok = src.isNotNull() & dst.isNotNull() & m["label"].isNotNull()
    return [
        EdgeSpec(label=m["label"], src_id=src, src_label=src_label, dst_id=dst,
                 dst_label=dst_label, ts_ms=ts, edge_id=m["id"], when=ok),
        EdgeSpec(label=F.lit("AuthoredBy"), src_id=dst, src_label=dst_label, dst_id=src,
                 dst_label=src_label, ts_ms=ts, edge_id=F.concat(m["id"], F.lit("/r")),
                 when=ok & (m["label"] == "Author")),
    ]


def custom_edge_mapping(spark, base_dir, mapping: list[EdgeSpec] | Callable[[Row], Iterable[tuple]] | None = None) -> DataFrame:
    """Apply a user's record-to-edges mapping to the raw topic (default: ``post_mapping_specs``).

    A mapping is a list of specs over ``message``, the parsed text, or a Python generator that gets
    a row of ``record_id, value, message`` (see ``map_records_with``).
    """
    parsed = with_object(load_messages(spark, base_dir), "message", "value", social.NESTED_SCHEMA)
    if callable(mapping):
        return map_records_with(parsed, mapping, ["record_id", "value", "message"], keep=["record_id"])
    return map_records(parsed, mapping or post_mapping_specs(), keep=["record_id"])


def social_feed(spark, base_dir) -> DataFrame:
    """Per-edge frames under the control in force: filter, dynamic windows, grouping."""
    edges = load_edges(spark, base_dir)
    return controlled_feed(edges, load_history(spark, base_dir),
                           ["record_id", "window_start_ms", "window_end_ms", "edge_id", "label"])


def controlled_summary(edges: DataFrame, history: DataFrame, window_ms, slide_ms) -> DataFrame:
    """Window counts filtered by the control valid at each window's end (substring match),
    At merged into Author and self-loop sources split to twins."""
    s = summary.edge_summary(edges, window_ms, slide_ms)
    stamped = ctl.attach_controls(s, history, time_col="window_end_ms")
    kept = summary.filter_summary(stamped, F.col("vertex_filter"), F.col("edge_filter"))
    merged = summary.merge_relations(kept.select(*W, *TRIPLE, "edge_count"))
    return summary.split_summary_sources(merged).select(*W, *TRIPLE, "edge_count")


def social_summary(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS, frames_path: str | None = None,
                   topic: dict[str, str] | None = None) -> DataFrame:
    """Label counts per window under the control valid at its end; with ``frames_path`` their frames
    are also written there, and sent to a ``topic``."""
    counts = controlled_summary(load_edges(spark, base_dir), load_history(spark, base_dir),
                                window_ms, slide_ms)
    if frames_path:
        publish(summary_frames(counts), frames_path, 0, [*W, "frame_no"], topic)
    return counts


def summary_frames(counts: DataFrame, version=None) -> DataFrame:
    """One JSON frame per window of a label summary: label-level edges and vertex weights."""
    framed = counts.select(
        *W, F.lit(0).cast("long").alias("frame_no"),
        F.concat_ws("|", *TRIPLE).alias("edge_id"), "label",
        F.col("src_label").alias("src_id"), "src_label", F.col("dst_label").alias("dst_id"),
        "dst_label", F.col("window_end_ms").alias("ts_ms"),
        F.create_map().cast("map<string,string>").alias("props"), "edge_count")
    no_props = counts.sparkSession.createDataFrame(
        [], "window_start_ms long, window_end_ms long, label string, id string, "
            "props map<string,string>")
    version = version if version is not None else F.lit("summary")
    return frames.render_window_frames(framed, no_props, version)


def controlled_snapshots(edges: DataFrame, history: DataFrame, window_ms, slide_ms) -> DataFrame:
    """Each window's raw subgraph passing the control valid at its end: one row per edge id,
    its latest (ts_ms, seq) version."""
    cols = ["edge_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms", "seq",
            "props", "src_props", "dst_props"]
    win = assign_windows(edges.select(*cols), window_ms, slide_ms)
    stamped = ctl.attach_controls(win, history, time_col="window_end_ms")
    kept = summary.filter_summary(stamped, F.col("vertex_filter"), F.col("edge_filter"))
    rest = [c for c in cols if c != "edge_id"]
    latest = kept.groupBy(*W, "edge_id").agg(
        F.max_by(F.struct(*rest), F.struct("ts_ms", "seq")).alias("_r"))
    return latest.select(*W, "edge_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def social_snapshots(spark, base_dir, window_ms=WINDOW_MS, slide_ms=SLIDE_MS, frames_path: str | None = None,
                     topic: dict[str, str] | None = None) -> DataFrame:
    """Each window's edges that pass the control valid at its end, each at its latest version; with
    ``frames_path`` their frames are also written there, and sent to a ``topic``."""
    snap = controlled_snapshots(load_edges(spark, base_dir), load_history(spark, base_dir),
                                window_ms, slide_ms)
    if frames_path:
        publish(snapshot_frames(snap), frames_path, 0, [*W, "frame_no"], topic)
    return snap.select(*W, "edge_id", "label", "src_id", "src_label", "dst_id", "dst_label",
                       "ts_ms", "seq")


def snapshot_frames(snap: DataFrame, frame_size: int = 50, version=None) -> DataFrame:
    """Window snapshots (as ``controlled_snapshots`` makes them) rendered as frames of at
    most ``frame_size`` edges."""
    details = snap.select(*frames.DETAIL_COLUMNS).dropDuplicates(["seq"])
    return frames.render_snapshots(snap.select(*W, *frames.KEY_COLUMNS), details, tuple(W),
                                   frame_size, version if version is not None else F.lit("snapshot"))


def social_batches(spark, base_dir, raw_frame_size: int = 50,
                   grouped_frame_size: int = 100) -> DataFrame:
    """Batched frames per dynamic window and grouping-mode run.

    Edges take their control (filters, window, slide, grouping, mode run).  Raw runs show a
    window's distinct edges at their latest version in frames of ``raw_frame_size``; grouped
    runs show label-level edges with counts in frames of ``grouped_frame_size``.  Raw and
    grouped rows never share a frame because the run number is part of the frame key.  Within
    a run, edges under controls with different filters form separate frame sequences of the
    same window, told apart by ``version``; a frame is keyed by window, run, version and
    ``frame_no``.
    """
    history = ctl.mode_runs(load_history(spark, base_dir))
    # decode the messages once: the decoded edges feed the controlled windows of both modes
    # and the detail lookups of raw frames; the checkpoint cuts the lineage in the shared folder
    cols = list(dict.fromkeys([*frames.KEY_COLUMNS, *frames.DETAIL_COLUMNS]))
    edges = load_edges(spark, base_dir).select(*cols).checkpoint(eager=True)
    narrow = edges.select(*frames.KEY_COLUMNS, "label")
    stamped = filters.controlled_subgraph(ctl.attach_controls(narrow, history, extra=["run_no"]))
    stamped = stamped.withColumn("run_no", F.coalesce(F.col("run_no").cast("long"), F.lit(0)))
    stamped = stamped.withColumn("version", version_text(
        F.col("window_ms"), F.col("slide_ms"), F.col("vertex_filter"), F.col("edge_filter"),
        F.col("with_grouping")))
    settings = F.col("window_ms"), F.col("slide_ms")
    own = ("run_no", "with_grouping", "version")
    group = (*W, *own)
    raw_out = frames.render_windows(stamped.filter(~F.col("with_grouping")), *settings, own, raw_frame_size,
                                    F.col("version"), edges)
    counts = count_in_windows(stamped.filter("with_grouping"), *settings, [*own, *TRIPLE],
                              "edge_count")
    label_edges = counts.select(
        *group, F.concat_ws("|", *TRIPLE).alias("edge_id"), "label",
        F.col("src_label").alias("src_id"), "src_label", F.col("dst_label").alias("dst_id"),
        "dst_label", F.col("window_end_ms").alias("ts_ms"), F.lit(0).cast("long").alias("seq"),
        F.create_map().cast("map<string,string>").alias("props"), "edge_count")
    grouped_framed = frames.cut_frames(label_edges, grouped_frame_size,
                                       order=("edge_id",), group=group)
    no_props = label_edges.select(*group, F.col("src_label").alias("label"),
                                  F.col("src_id").alias("id"),
                                  F.create_map().cast("map<string,string>").alias("props")).limit(0)
    grouped_out = frames.render_window_frames(grouped_framed, no_props, F.col("version"),
                                              group=group)
    both = raw_out.unionByName(grouped_out)
    return both.select(*W, "run_no", F.col("with_grouping").alias("grouped"), "version",
                       "frame_no", "edge_total", "vertex_total", "payload")


def closed_batches(closing, history: DataFrame, frame_size: int) -> DataFrame:
    """Frames of the windows that a batch of the message stream closes (see ``streaming.arrivals.Closing``).

    ``history`` is a control history with ``run_no``.  A run without grouping shows each edge id's
    latest version; one with grouping shows counts of label-level edges.
    """
    longest = history.agg(F.max("window_ms")).first()[0] or 0
    rows = closing.rows(max(longest, DEFAULT_WINDOW_MS)).withColumn("seq", F.col("record_id"))
    stamped = filters.controlled_subgraph(ctl.attach_controls(
        rows.select(*frames.KEY_COLUMNS, "label"), history, extra=["run_no"]))
    stamped = stamped.withColumn("run_no", F.coalesce(F.col("run_no").cast("long"), F.lit(0)))
    settings = F.col("window_ms"), F.col("slide_ms")
    own = ["run_no", "with_grouping"]
    group = (*W, *own)
    version = F.when(F.col("with_grouping"), "Grouping").otherwise("NoGrouping")
    raw = frames.render_changing_windows(stamped.where(~F.col("with_grouping")), tuple(own), frame_size, version, rows, closing.ends())
    counts = count_in_windows(stamped.where("with_grouping"), *settings, [*own, *TRIPLE], "edge_count").where(closing.ends())
    label_edges = counts.select(
        *group, F.concat_ws("|", *TRIPLE).alias("edge_id"), *TRIPLE, F.col("src_label").alias("src_id"),
        F.col("dst_label").alias("dst_id"), F.col("window_end_ms").alias("ts_ms"), empty_props().alias("props"), "edge_count")
    framed = frames.cut_frames(label_edges, frame_size, order=tuple(TRIPLE), group=group)
    no_props = label_edges.select(*group, "label", F.col("src_id").alias("id"), "props").limit(0)
    grouped = frames.render_window_frames(framed, no_props, version, group=group)
    return raw.unionByName(grouped).select(*W, "run_no", "frame_no", F.col("with_grouping").alias("grouped"),
                                           "edge_total", "vertex_total", "payload")


def control_frames_of(counts: DataFrame, history: DataFrame) -> DataFrame:
    """One JSON frame per window of a controlled summary, labelled with the settings valid at its end.

    A window has a row for each label triple, so its lists are short.  ``history`` has the sizes as
    the messages wrote them (``window_text``, ``slide_text``).
    """
    row = F.struct(F.col("label"), F.col("src_label").alias("source"), F.col("dst_label").alias("target"), F.col("edge_count").alias("count"))
    twin = (F.col("label") == "Fans") | ((F.col("label") == "Mentioned") & (F.col("src_label") == "Weibo1"))
    plain = F.when(F.coalesce(twin, F.lit(False)), F.expr("left(src_label, length(src_label) - 1)")).otherwise(F.col("src_label"))
    ends = counts.select(*W, F.inline(F.array(
        F.struct(F.col("src_label").alias("id"), plain.alias("label"), F.col("edge_count").alias("n")),
        F.struct(F.col("dst_label").alias("id"), F.col("dst_label").alias("label"), F.col("edge_count").alias("n")))))
    vertices = ends.groupBy(*W, "id").agg(F.min("label").alias("label"), F.sum("n").alias("count")).groupBy(*W).agg(
        F.array_sort(F.collect_list(F.struct("id", "label", "count"))).alias("vertices"))
    edges = counts.groupBy(*W).agg(F.array_sort(F.collect_list(row)).alias("edges"), F.sum("edge_count").alias("count_total"))
    both = ctl.attach_controls(edges.join(vertices, W), history, "window_end_ms", extra=["window_text", "slide_text"])
    default = {"slide_text": f"{DEFAULT_SLIDE_MS // 1000}.seconds", "window_text": f"{DEFAULT_WINDOW_MS // 1000}.seconds"}
    texts = [F.coalesce(c, F.lit(text)) for c, text in (*default.items(), ("vertex_filter", "null"), ("edge_filter", "null"))]
    both = both.withColumn("version", F.concat_ws("-", *texts, F.when(F.col("with_grouping"), "Grouping").otherwise("NoGrouping")))
    return both.select(*W, "version", F.size("edges").cast("long").alias("edge_total"), F.size("vertices").cast("long").alias("vertex_total"),
                       "count_total", frame_json(F.col("vertices"), F.col("edges"), F.col("version"), F.col("window_end_ms")).alias("payload"))


# SQL (DuckDB dialect) stating what the jobs above return, over the raw tables registered
# as views under their own names; the tests compare each job with its statement.


SOCIAL_REJECTS_SQL = """
WITH j AS (
  SELECT record_id, value,
         CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT' THEN value END AS obj
  FROM social_messages
), r AS (
  SELECT record_id, value,
    CASE
      WHEN obj IS NULL THEN 'bad_json'
      WHEN json_extract_string(obj, '$.label') IS NULL
        OR json_extract_string(obj, '$.label') NOT IN
           ('Author', 'At', 'Fans', 'ReplyOf', 'Mentioned', 'BelongTo') THEN 'bad_label'
      WHEN coalesce(json_type(obj, '$.source'), '') <> 'OBJECT'
        OR coalesce(json_type(obj, '$.target'), '') <> 'OBJECT'
        OR json_extract_string(obj, '$.source.id') IS NULL
        OR json_extract_string(obj, '$.target.id') IS NULL THEN 'bad_endpoint'
      WHEN json_extract_string(obj, '$.timestamp') IS NULL
        OR NOT regexp_matches(json_extract_string(obj, '$.timestamp'), '^-?[0-9]+$')
        OR TRY_CAST(json_extract_string(obj, '$.timestamp') AS BIGINT) IS NULL
        THEN 'bad_time'
    END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
