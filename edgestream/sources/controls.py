"""Control messages: the history of analysis settings that steer filters, windows and grouping.

A message is JSON with ``windowSize``, ``slideSize`` (``<integer>.<unit>``), ``vertexLabel``,
``edgeLabel`` (comma lists), ``withGrouping`` and ``timestamp``.  Each valid message replaces
the previous settings in full and holds from its timestamp (its arrival time when it has
none) until the next message's.  The history is small and bounded by the number of control
messages, so its ordering window runs on a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.durations import duration_ms
from ..functions.objects import with_object
from ..functions.render import version_text
from ..functions.times import integer_text

# Settings in force before the first control message.
DEFAULT_WINDOW_MS = 30_000
DEFAULT_SLIDE_MS = 10_000
DEFAULT_WITH_GROUPING = False

CONTROL_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ["windowSize", "slideSize", "vertexLabel", "edgeLabel", "withGrouping", "timestamp"]])

HISTORY_COLUMNS = ["seq", "valid_from_ms", "valid_to_ms", "window_ms", "slide_ms",
                   "vertex_filter", "edge_filter", "with_grouping"]


def decode_controls(messages: DataFrame) -> DataFrame:
    """Every control message with its settings and ``reason`` (null when valid).

    Reasons: bad_json (not one JSON object), bad_size (a present size that does not read or
    is below 1 ms).  Missing or null sizes take the defaults.
    """
    df = with_object(messages.select("msg_id", "arrival_ts", "value"), "m", "value", CONTROL_SCHEMA)
    win, slide = duration_ms(F.col("m.windowSize")), duration_ms(F.col("m.slideSize"))

    def bad(text, ms):
        return text.isNotNull() & (ms.isNull() | (ms < 1))
    reason = (F.when(F.col("m").isNull(), F.lit("bad_json"))
              .when(bad(F.col("m.windowSize"), win) | bad(F.col("m.slideSize"), slide),
                    F.lit("bad_size")))
    return df.select(
        F.col("msg_id").alias("seq"), "msg_id", "value", reason.alias("reason"),
        F.coalesce(integer_text(F.col("m.timestamp")), F.unix_millis("arrival_ts"))
         .alias("valid_from_ms"), F.unix_micros("arrival_ts").alias("arrival_us"),
        F.coalesce(win, F.lit(DEFAULT_WINDOW_MS).cast("long")).alias("window_ms"),
        F.coalesce(slide, F.lit(DEFAULT_SLIDE_MS).cast("long")).alias("slide_ms"),
        F.coalesce("m.windowSize", F.lit(f"{DEFAULT_WINDOW_MS // 1000}.seconds")).alias("window_text"),
        F.coalesce("m.slideSize", F.lit(f"{DEFAULT_SLIDE_MS // 1000}.seconds")).alias("slide_text"),
        F.col("m.vertexLabel").alias("vertex_filter"),
        F.col("m.edgeLabel").alias("edge_filter"),
        F.coalesce(F.lower(F.col("m.withGrouping")) == "true", F.lit(False)).alias("with_grouping"))


def with_validity(settings: DataFrame) -> DataFrame:
    """Add ``valid_to_ms``: the next row's ``valid_from_ms`` in (valid_from_ms, seq) order."""
    order = Window.orderBy("valid_from_ms", "seq")
    return settings.withColumn("valid_to_ms", F.lead("valid_from_ms").over(order))


def by_arrival(settings: DataFrame) -> DataFrame:
    """A history in which settings hold from their arrival on, whatever time they carry.

    Of those that arrived up to some moment, the last by ``seq`` holds.  All times of this history
    are in microseconds.
    """
    earlier = Window.orderBy("arrival_us", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = settings.withColumn("newest", F.max("seq").over(earlier)).where("seq = newest")
    return with_validity(newest.withColumn("valid_from_ms", F.col("arrival_us"))).select(*HISTORY_COLUMNS)


def control_history(messages: DataFrame, with_ids: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One settings row per valid message, valid from its time until the next row's.

    ``extra`` names further columns of ``decode_controls`` to keep.

    ``with_ids`` adds ``config_id`` (window-slide-vertex-edge-grouping) and ``version``
    (slide-window-vertex-edge-Grouping|NoGrouping), the texts frames are labelled with.
    """
    valid = decode_controls(messages).filter(F.col("reason").isNull())
    out = with_validity(valid).select(*HISTORY_COLUMNS, *extra)
    if with_ids:
        out = out.withColumn("config_id", F.concat_ws(
            "-", F.col("window_ms").cast("string"), F.col("slide_ms").cast("string"),
            F.coalesce("vertex_filter", F.lit("null")), F.coalesce("edge_filter", F.lit("null")),
            F.col("with_grouping").cast("string")))
        out = out.withColumn("version", version_text(
            F.col("window_ms"), F.col("slide_ms"), F.col("vertex_filter"), F.col("edge_filter"),
            F.col("with_grouping")))
    return out


def control_rejects(messages: DataFrame) -> DataFrame:
    """Control messages that cannot become settings, with the reason."""
    return (decode_controls(messages).filter(F.col("reason").isNotNull())
            .select("msg_id", "value", "reason"))


def build_controls(messages: DataFrame, controls_path: str, rejects_path: str,
                   mode: str = "overwrite") -> DataFrame:
    """Write the controls table (with config ids and versions) and the rejects table."""
    history = control_history(messages, with_ids=True)
    history.write.mode(mode).parquet(controls_path)
    control_rejects(messages).write.mode(mode).parquet(rejects_path)
    return history
