"""Streaming jobs over the tables, each run to the end of the available input.

Every job takes ``root``, the folder for its progress and outputs (a new one by default), and may
be started again with that ``root`` to resume.  ``source`` replaces the default input (the
table's file stream) with any streaming DataFrame of the same layout, e.g. a Kafka topic
read with ``edgestream.sources.topics.read_kafka``.  Each returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.render import version_text
from ..functions.windows import floor_to
from ..operators import controls as ctl
from ..operators import frames, snapshots, summary
from ..plans.feeds import feed_frames
from ..plans.social import closed_batches, control_frames_of
from ..session import job_dir, shared_dir
from ..sources import social, trips
from ..sources.controls import HISTORY_COLUMNS, by_arrival, control_history, with_validity
from ..sources.tables import read_table, stream_table
from . import ingest
from .arrivals import Arrivals, Closing
from .closed import closed_counts
from .publish import publish
from .runner import run_to_end
from .stored import read_batches

WINDOW_MS = 3_600_000
SLIDE_MS = 1_200_000
DELAY_MS = 25_200_000
HOUR_US = 3_600_000_000
W = ["window_start_ms", "window_end_ms"]
TRIPLE = ["label", "src_label", "dst_label"]


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    shared_dir(spark)
    return root.rstrip("/") if root else job_dir(spark, name)


def _source(spark, base_dir, table, source):
    return source if source is not None else stream_table(spark, base_dir, table)


def edge_arrivals(root: str, delay_ms: int = DELAY_MS, **then) -> Arrivals:
    """Rows of an edge table, as they are."""
    return Arrivals(root, "seq", delay_ms, lambda rows: rows.select(
        "*", F.col("ts_ms").alias("latest_ms"), F.lit(None).cast("string").alias("reason")), **then)


def social_arrivals(root: str, delay_ms: int = DELAY_MS, **then) -> Arrivals:
    """Social messages, with the time they arrived."""
    def decode(messages):
        arrival = F.unix_micros("arrival_ts").alias("arrival_us")
        return social.decode_messages(messages.select("record_id", "value", arrival), ("arrival_us",)).withColumn(
            "latest_ms", F.col("ts_ms"))
    return Arrivals(root, "record_id", delay_ms, decode, lambda records: records.drop("value"),
                    ("record_id", "value", "reason"), ("record_id",), **then)


def trip_arrivals(root: str, delay_ms: int = DELAY_MS, **then) -> Arrivals:
    """Trip lines: the edges of one line arrive together."""
    def decode(lines):
        return trips.decode_lines(lines).withColumn("latest_ms", F.greatest("start_ms", "stop_ms"))
    return Arrivals(root, "line_id", delay_ms, decode, lambda records: trips.edges_of_trips(records, keep=("seen_ms",)),
                    ("line_id", "file_name", "line_no", "value", "reason"), ("line_id", "line_no"), **then)


def closed_windows(spark, base_dir, root: str | None = None,
                   source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Edge counts per window and label triple, emitted once per closed window; rows dropped
    as late are written to ``<root>/late``."""
    root = _root(spark, "closed_windows", root)
    edge_arrivals(root, delay_ms).run(_source(spark, base_dir, "graph_edges", source))
    return closed_counts(spark, root, TRIPLE, window_ms, slide_ms, delay_ms)


def stream_vertex_weights(spark, base_dir, root: str | None = None,
                          source: DataFrame | None = None, vertex_text: str = "User",
                          edge_text: str = "Author,Fans,At", window_ms: int = WINDOW_MS,
                          slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Vertex-label weights of filtered summary rows, once per closed window."""
    root = _root(spark, "stream_vertex_weights", root)
    edge_arrivals(root, delay_ms).run(_source(spark, base_dir, "graph_edges", source))
    return closed_counts(spark, root, TRIPLE, window_ms, slide_ms, delay_ms, lambda closed: summary.vertex_weights(
        summary.filter_summary(closed, vertex_text, edge_text)).select(*W, "label", "weight"))


def trip_summary_stream(spark, base_dir, root: str | None = None,
                        source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                        slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Trip edges per window and label triple, once per closed window.

    Lines that are no trips go to ``<root>/rejects``, edges that come too late to ``<root>/late``.
    """
    root = _root(spark, "trip_summary_stream", root)
    trip_arrivals(root, delay_ms).run(_source(spark, base_dir, "trip_lines", source))
    return closed_counts(spark, root, TRIPLE, window_ms, slide_ms, delay_ms)


def _summary_in_force(closed: DataFrame, history: DataFrame) -> DataFrame:
    """The social summary of closed windows under the control valid at their end."""
    stamped = ctl.attach_controls(closed, history, time_col="window_end_ms")
    kept = summary.filter_summary(stamped, F.col("vertex_filter"), F.col("edge_filter"))
    merged = summary.merge_relations(kept.select(*W, *TRIPLE, "edge_count"))
    return summary.split_summary_sources(merged).select(*W, *TRIPLE, "edge_count")


def social_summary_stream(spark, base_dir, root: str | None = None,
                          source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                          slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS,
                          controls: DataFrame | None = None) -> DataFrame:
    """The controlled social summary, once per closed window, from the message topic.

    Messages are decoded per micro-batch; lateness is judged among valid edges in record
    order.  Closed windows take the control valid at their end from ``controls`` (by default
    the history built from ``control_messages``).
    """
    history = controls if controls is not None else control_history(read_table(spark, base_dir, "control_messages"))
    root = _root(spark, "social_summary_stream", root)
    social_arrivals(root, delay_ms).run(_source(spark, base_dir, "social_messages", source))
    return closed_counts(spark, root, TRIPLE, window_ms, slide_ms, delay_ms, lambda closed: _summary_in_force(closed, history))


def control_frames(spark, base_dir, root: str | None = None,
                   source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS,
                   controls: DataFrame | None = None, topic: dict[str, str] | None = None) -> DataFrame:
    """One JSON frame of the controlled social summary per closed window, with its settings' text.

    Frames are published once, to ``<root>/out`` and, with ``topic``, to a topic (see ``publish``).
    ``controls`` are control messages; by default the ``control_messages`` table.
    """
    messages = controls if controls is not None else read_table(spark, base_dir, "control_messages")
    history = control_history(messages, extra=("window_text", "slide_text"))
    root = _root(spark, "control_frames", root)
    social_arrivals(root, delay_ms).run(_source(spark, base_dir, "social_messages", source))
    return closed_counts(spark, root, TRIPLE, window_ms, slide_ms, delay_ms, lambda closed: control_frames_of(
        _summary_in_force(closed, history), history), topic)


def stream_snapshot_edges(spark, base_dir, root: str | None = None,
                          source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                          slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Each closed window's distinct edges at their latest version."""
    root = _root(spark, "stream_snapshot_edges", root)

    def closed(closing: Closing, batch_id: int) -> None:
        snap = snapshots.snapshot_edges(closing.rows(window_ms), window_ms, slide_ms).where(closing.ends())
        ingest.write_batch(snap, f"{root}/out", batch_id)
    edge_arrivals(root, delay_ms, closed=closed).run(_source(spark, base_dir, "graph_edges", source))
    return read_batches(spark, f"{root}/out")


def publish_frames(spark, base_dir, root: str | None = None,
                   source: DataFrame | None = None, window_ms: int = WINDOW_MS,
                   slide_ms: int = SLIDE_MS, delay_ms: int = DELAY_MS,
                   frame_size: int = frames.FRAME_SIZE, topic: dict[str, str] | None = None) -> DataFrame:
    """Rendered frames of closed windows, published once each to ``<root>/out`` and to a ``topic``.

    Edges are stored once, and a window's frames are rendered from them when it closes, so a
    published frame is never revised.
    """
    root = _root(spark, "publish_frames", root)
    version = version_text(window_ms, slide_ms, None, None, False)

    def closed(closing: Closing, batch_id: int) -> None:
        rows = closing.rows(window_ms)
        rendered = frames.render_windows(rows, window_ms, slide_ms, (), frame_size, version, shown=closing.ends())
        publish(rendered.select(*W, "frame_no", "edge_total", "vertex_total", "payload"), f"{root}/out", batch_id, [*W, "frame_no"], topic)
    edge_arrivals(root, delay_ms, closed=closed).run(_source(spark, base_dir, "graph_edges", source))
    return read_batches(spark, f"{root}/out")


def social_batches_stream(spark, base_dir, root: str | None = None,
                          source: DataFrame | None = None, delay_ms: int = DELAY_MS, frame_size: int = 100,
                          controls: DataFrame | None = None, topic: dict[str, str] | None = None) -> DataFrame:
    """Numbered frames of the social graph, once per closed window and run of one grouping mode.

    Edges take the window size, slide, filters and grouping of the control in force at their time,
    from ``controls`` (by default the history built from ``control_messages``).
    """
    history = ctl.mode_runs(controls if controls is not None else control_history(
        read_table(spark, base_dir, "control_messages")))
    root = _root(spark, "social_batches_stream", root)

    def closed(closing: Closing, batch_id: int) -> None:
        rendered = closed_batches(closing, history, frame_size)
        publish(rendered, f"{root}/out", batch_id, [*W, "run_no", "frame_no"], topic)
    social_arrivals(root, delay_ms, closed=closed).run(_source(spark, base_dir, "social_messages", source))
    return read_batches(spark, f"{root}/out")


def live_social_feed(spark, base_dir, root: str | None = None,
                     source: DataFrame | None = None, controls: DataFrame | None = None,
                     topic: dict[str, str] | None = None) -> DataFrame:
    """Per-edge frames of the social graph under settings that act when they arrive.

    Both inputs are streams: ``source`` of messages and ``controls`` of control messages (by
    default the tables).  Controls are read first, so every message finds the settings that had
    arrived before it.  An edge reaches the windows that end after all event times seen before it.
    Bad messages go to ``<root>/rejects``, bad controls to ``<root>/controls/rejects``.
    """
    root = _root(spark, "live_social_feed", root)
    _run_ingest(spark, base_dir, "control_messages", ingest.control_ingest(f"{root}/controls"), f"{root}/controls", controls)
    history = by_arrival(ingest.stored_settings(spark, f"{root}/controls"))

    def each(edges: DataFrame, batch_id: int) -> None:
        stamped = ctl.attach_controls(edges, history, "arrival_us", HOUR_US)
        fed = feed_frames(stamped, ["record_id", *W, "control_seq", "edge_id", "label"], F.col("seen_ms"))
        publish(fed, f"{root}/out", batch_id, ["record_id", *W], topic)
    social_arrivals(root, each=each).run(_source(spark, base_dir, "social_messages", source))
    return read_batches(spark, f"{root}/out")


def live_trip_feed(spark, base_dir, root: str | None = None,
                   source: DataFrame | None = None, delay_ms: int = DELAY_MS,
                   controls: DataFrame | None = None, topic: dict[str, str] | None = None) -> DataFrame:
    """Per-edge frames of the trip graph from arriving lines, for windows that are still open.

    A window is open until an event time of an earlier line passes its end by ``delay_ms``.
    Controls act from the times they carry; ``controls`` is their history.  Lines that are no trips
    go to ``<root>/rejects``.
    """
    history = controls if controls is not None else control_history(read_table(spark, base_dir, "control_messages"))
    root = _root(spark, "live_trip_feed", root)

    def each(edges: DataFrame, batch_id: int) -> None:
        fed = feed_frames(ctl.attach_controls(edges, history), ["line_id", "label", *W], F.col("seen_ms") - delay_ms)
        publish(fed, f"{root}/out", batch_id, ["line_id", "label", *W], topic)
    trip_arrivals(root, delay_ms, each=each).run(_source(spark, base_dir, "trip_lines", source))
    return read_batches(spark, f"{root}/out")


def trending_tags(spark, base_dir, root: str | None = None, source: DataFrame | None = None,
                  delay_ms: int = 600_000, most: int = 10) -> DataFrame:
    """The trending tags of every hour, appended when it closes: those used far more than over the day before.

    Uses are the different edges that put the tag on a post.  The score compares them with the hourly
    average of the 24 hours before, plus one.
    """
    root = _root(spark, "trending_tags", root)
    hour = 3_600_000

    def closed(closing: Closing, batch_id: int) -> None:
        tagged = closing.rows(25 * hour).where("label = 'BelongTo'")
        uses = tagged.select("edge_id", F.col("dst_id").alias("tag_id"), floor_to(F.col("ts_ms"), hour).alias("hour_start_ms")).distinct(
            ).groupBy("hour_start_ms", "tag_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        # an hour's uses also count for each of the 24 hours after it; there, only tags with uses are listed
        ahead = uses.select("tag_id", F.col("n").alias("m"), F.explode(F.sequence(F.lit(1), F.lit(24))).alias("h"), "hour_start_ms")
        before = ahead.groupBy((F.col("hour_start_ms") + F.col("h") * hour).alias("hour_start_ms"), "tag_id").agg(F.sum("m").alias("previous"))
        ended = uses.withColumn("window_end_ms", F.col("hour_start_ms") + hour).where(closing.ends())
        scored = ended.join(before, ["hour_start_ms", "tag_id"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)))
        scored = scored.withColumn("score", 24 * F.col("n") / (F.col("previous") + 24))
        rank = F.row_number().over(Window.partitionBy("hour_start_ms").orderBy(F.col("score").desc(), "tag_id"))
        ingest.write_batch(scored.withColumn("rank", rank).where(F.col("rank") <= most).select(
            "hour_start_ms", "rank", "tag_id", F.col("n").alias("uses"), "previous", "score"), f"{root}/out", batch_id)
    social_arrivals(root, delay_ms, closed=closed).run(_source(spark, base_dir, "social_messages", source))
    return read_batches(spark, f"{root}/out")


def _run_ingest(spark, base_dir, table, process, root, source=None):
    run_to_end(_source(spark, base_dir, table, source), process, f"{root}/checkpoint")


def stream_social_ingest(spark, base_dir, root: str | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """The social topic decoded continuously into ``<root>/out`` (edges) and ``<root>/rejects``."""
    root = _root(spark, "stream_social_ingest", root)
    _run_ingest(spark, base_dir, "social_messages", ingest.social_ingest(root), root, source)
    return read_batches(spark, f"{root}/out").select("record_id", "edge_id", "label", "src_id", "src_label", "dst_id",
                                                     "dst_label", "ts_ms")


def stream_trip_ingest(spark, base_dir, root: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Trip lines turned continuously into trip edges (``<root>/out``) and rejects."""
    root = _root(spark, "stream_trip_ingest", root)
    _run_ingest(spark, base_dir, "trip_lines", ingest.trip_ingest(root), root, source)
    return read_batches(spark, f"{root}/out").select("line_id", "label", "src_label", "dst_id", "dst_label", "ts_ms")


def stream_control_ingest(spark, base_dir, root: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Control messages appended continuously to ``<root>/out``; returns the history of all of them."""
    root = _root(spark, "stream_control_ingest", root)
    _run_ingest(spark, base_dir, "control_messages", ingest.control_ingest(root), root, source)
    return with_validity(ingest.stored_settings(spark, root)).select(*HISTORY_COLUMNS)


def stream_upsert_edges(spark, base_dir, root: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """The edge stream merged batch by batch into the current edges table."""
    root = _root(spark, "stream_upsert_edges", root)
    _run_ingest(spark, base_dir, "graph_edges", ingest.upsert_ingest(root), root, source)
    return ingest.edges_table(root).read(spark)


def vertex_dimension_stream(spark, base_dir, root: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """The vertices of the edge stream merged batch by batch into a stored table."""
    root = _root(spark, "vertex_dimension_stream", root)
    _run_ingest(spark, base_dir, "graph_edges", ingest.vertex_ingest(root), root, source)
    return ingest.vertices_table(root).read(spark).drop("_order")


# SQL (DuckDB dialect) stating what the jobs above return, over the raw tables registered
# as views under their own names; the tests compare each job with its statement.

# Rows kept by a stream with a 7-hour event-time delay, and the windows it has closed.
_KEPT_WINDOWS = """
WITH m AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS seen
  FROM graph_edges
), kept AS (
  SELECT * FROM m WHERE ts_ms IS NOT NULL AND (seen IS NULL OR ts_ms >= seen - 25200000)
), w AS (
  SELECT e.*, e.ts_ms - e.ts_ms % 1200000 - e.i * 1200000 AS window_start_ms
  FROM (SELECT *, unnest([0, 1, 2]) AS i FROM kept) e
), c AS (
  SELECT window_start_ms, window_start_ms + 3600000 AS window_end_ms, label, src_label,
         dst_label, count(*) AS edge_count
  FROM w
  WHERE window_start_ms + 3600000 <= (SELECT max(ts_ms) FROM graph_edges) - 25200000
  GROUP BY ALL
)"""

CLOSED_WINDOWS_SQL = _KEPT_WINDOWS + """
SELECT * FROM c
"""

STREAM_VERTEX_WEIGHTS_SQL = _KEPT_WINDOWS + """,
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
