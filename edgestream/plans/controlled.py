"""Jobs steered by the control history: settings per edge, controlled filters, dynamic
windows, control epochs and mode runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.windows import assign_windows, count_in_windows
from ..operators import controls as ctl
from ..operators import edges as ops
from ..operators import filters
from ..sources import controls as src
from ..sources.tables import read_table

W = ["window_start_ms", "window_end_ms"]


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.control_history(read_table(spark, base_dir, "control_messages"))


def control_history(spark, base_dir, controls_path: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Settings history: one row per valid control message with its validity interval.

    With paths, the history with its ids and version texts, and the rejected messages, are written there.
    """
    if controls_path and rejects_path:
        src.build_controls(read_table(spark, base_dir, "control_messages"), controls_path, rejects_path)
    return load_history(spark, base_dir)


def control_rejects(spark, base_dir) -> DataFrame:
    return src.control_rejects(read_table(spark, base_dir, "control_messages"))


def control_epochs(spark, base_dir) -> DataFrame:
    return ctl.control_epochs(load_history(spark, base_dir)).select(
        "seq", "valid_from_ms", "changed", "epoch")


def mode_runs(spark, base_dir) -> DataFrame:
    return ctl.mode_runs(load_history(spark, base_dir)).select(
        "seq", "with_grouping", "flipped", "run_no")


def stamped_edges(spark, base_dir, extra: list[str] | None = None,
                  history: DataFrame | None = None) -> DataFrame:
    """``graph_edges`` with the control settings in force at each edge's time."""
    history = history if history is not None else load_history(spark, base_dir)
    return ctl.attach_controls(read_table(spark, base_dir, "graph_edges"), history, extra=extra)


def attach_controls(spark, base_dir) -> DataFrame:
    return stamped_edges(spark, base_dir).select("seq", "ts_ms", *ctl.SETTINGS)


def controlled_subgraph(spark, base_dir) -> DataFrame:
    return filters.controlled_subgraph(stamped_edges(spark, base_dir)).select(*ops.FLAT)


def excluded_edges(spark, base_dir, path: str | None = None) -> DataFrame:
    out = filters.excluded_edges(stamped_edges(spark, base_dir)).select(*ops.FLAT, "control_seq")
    if path:
        out.write.mode("overwrite").parquet(path)
    return out


def controlled_grouping(spark, base_dir) -> DataFrame:
    return filters.controlled_grouping(stamped_edges(spark, base_dir)).select(
        "seq", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms", "props",
        "grouped", "edge_count")


def dynamic_windows(spark, base_dir) -> DataFrame:
    """Every edge once per window of the size and slide its control sets."""
    stamped = stamped_edges(spark, base_dir).select("seq", "control_seq", "ts_ms", "window_ms",
                                                    "slide_ms")
    win = assign_windows(stamped, F.col("window_ms"), F.col("slide_ms"))
    return win.select(*W, "seq", "control_seq", "ts_ms")


def epoch_edge_summary(spark, base_dir) -> DataFrame:
    """Edge counts per control epoch, dynamic window and label triple."""
    history = ctl.control_epochs(load_history(spark, base_dir))
    stamped = stamped_edges(spark, base_dir, extra=["epoch"], history=history)
    stamped = stamped.withColumn("epoch", F.coalesce(F.col("epoch").cast("long"), F.lit(0)))
    return count_in_windows(stamped, F.col("window_ms"), F.col("slide_ms"),
                            ["epoch", "label", "src_label", "dst_label"], "edge_count")


# SQL (DuckDB dialect) stating what the jobs above return, over the raw tables registered
# as views under their own names; the tests compare each job with its statement.

# Control messages decoded: sizes in ms (null when unreadable), validity, settings.
_CONTROLS = r"""
WITH j AS (
  SELECT msg_id, value, arrival_ts,
         CASE WHEN json_valid(value) AND try(json_type(value)) = 'OBJECT' THEN value END AS obj
  FROM control_messages
), f AS (
  SELECT *, obj IS NOT NULL AS is_object,
         json_extract_string(obj, '$.windowSize') AS ws,
         json_extract_string(obj, '$.slideSize') AS ss,
         json_extract_string(obj, '$.vertexLabel') AS vl,
         json_extract_string(obj, '$.edgeLabel') AS el,
         json_extract_string(obj, '$.withGrouping') AS wg,
         json_extract_string(obj, '$.timestamp') AS ts
  FROM j
), d AS (
  SELECT *,
    CASE WHEN regexp_matches(ws, '^[+-]?[0-9]+\.[A-Za-z]+$') THEN
      CASE lower(regexp_extract(ws, '\.([A-Za-z]+)$', 1))
        WHEN 'nanoseconds' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) // 1000000
        WHEN 'microseconds' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) // 1000
        WHEN 'milliseconds' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT)
        WHEN 'seconds' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) * 1000
        WHEN 'minutes' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) * 60000
        WHEN 'hours' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) * 3600000
        WHEN 'days' THEN TRY_CAST(regexp_extract(ws, '^([+-]?[0-9]+)', 1) AS BIGINT) * 86400000
      END END AS w_ms,
    CASE WHEN regexp_matches(ss, '^[+-]?[0-9]+\.[A-Za-z]+$') THEN
      CASE lower(regexp_extract(ss, '\.([A-Za-z]+)$', 1))
        WHEN 'nanoseconds' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) // 1000000
        WHEN 'microseconds' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) // 1000
        WHEN 'milliseconds' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT)
        WHEN 'seconds' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) * 1000
        WHEN 'minutes' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) * 60000
        WHEN 'hours' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) * 3600000
        WHEN 'days' THEN TRY_CAST(regexp_extract(ss, '^([+-]?[0-9]+)', 1) AS BIGINT) * 86400000
      END END AS s_ms
  FROM f
), r AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'bad_json'
         WHEN (ws IS NOT NULL AND (w_ms IS NULL OR w_ms < 1))
           OR (ss IS NOT NULL AND (s_ms IS NULL OR s_ms < 1)) THEN 'bad_size' END AS reason
  FROM d
), h AS (
  SELECT msg_id AS seq,
         coalesce(CASE WHEN regexp_matches(ts, '^-?[0-9]+$') THEN TRY_CAST(ts AS BIGINT) END,
                  epoch_ms(arrival_ts)) AS valid_from_ms,
         coalesce(w_ms, 30000) AS window_ms, coalesce(s_ms, 10000) AS slide_ms,
         vl AS vertex_filter, el AS edge_filter,
         coalesce(lower(wg) = 'true', false) AS with_grouping
  FROM r WHERE reason IS NULL
), hist AS (
  SELECT seq, valid_from_ms,
         lead(valid_from_ms) OVER (ORDER BY valid_from_ms, seq) AS valid_to_ms,
         window_ms, slide_ms, vertex_filter, edge_filter, with_grouping
  FROM h
)"""

CONTROL_HISTORY_SQL = _CONTROLS + """
SELECT * FROM hist
"""

CONTROL_REJECTS_SQL = _CONTROLS + """
SELECT msg_id, value, reason FROM r WHERE reason IS NOT NULL
"""

CONTROL_EPOCHS_SQL = _CONTROLS + """,
p AS (
  SELECT seq, valid_from_ms,
         window_ms <> lag(window_ms, 1, 30000) OVER o
           OR slide_ms <> lag(slide_ms, 1, 10000) OVER o
           OR with_grouping <> lag(with_grouping, 1, false) OVER o AS changed
  FROM hist
  WINDOW o AS (ORDER BY valid_from_ms, seq)
)
SELECT seq, valid_from_ms, changed,
       CAST(sum(CASE WHEN changed THEN 1 ELSE 0 END)
            OVER (ORDER BY valid_from_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS epoch
FROM p
"""

MODE_RUNS_SQL = _CONTROLS + """,
p AS (
  SELECT seq, valid_from_ms, with_grouping,
         with_grouping <> lag(with_grouping, 1, false) OVER (ORDER BY valid_from_ms, seq)
           AS flipped
  FROM hist
)
SELECT seq, with_grouping, flipped,
       CAST(sum(CASE WHEN flipped THEN 1 ELSE 0 END)
            OVER (ORDER BY valid_from_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS run_no
FROM p
"""
