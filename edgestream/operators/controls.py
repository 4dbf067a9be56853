"""Control settings on edges: the as-of join and the control epochs and mode runs.

Each edge takes the control row valid at its time (``valid_from_ms <= t < valid_to_ms``),
or the defaults before the first row.  The control history is bounded by the number of
control messages; it is split into time buckets so the lookup is an equi-join on the bucket
plus a range check.  Buckets span nine tenths of the controls, and there are at most
``MAX_BUCKETS`` of them, so the broadcast side has at most that many rows more than there are
control messages, whatever times the messages carry, and the edges are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.controls import DEFAULT_SLIDE_MS, DEFAULT_WINDOW_MS, DEFAULT_WITH_GROUPING

SETTINGS = ["control_seq", "window_ms", "slide_ms", "vertex_filter", "edge_filter",
            "with_grouping"]
MAX_BUCKETS = 20_000
_LONG_MAX = 9_223_372_036_854_775_807


def _bucket(t: Column, first: int, width: int, last: int) -> Column:
    """Number of the time bucket that holds ``t``; the outer ones hold all times beyond them."""
    place = (t.cast("double") - F.lit(float(first))) / F.lit(float(width))  # doubles keep the order of any times
    return F.greatest(F.least(F.floor(place), F.lit(last)), F.lit(0)).cast("int")


def attach_controls(df: DataFrame, controls: DataFrame, time_col: Column | str = "ts_ms",
                    bucket_ms: int = 3_600_000, extra: list[str] | None = None) -> DataFrame:
    """Add the settings in force at ``time_col`` to every row (none dropped or repeated).

    ``controls`` is a control history (``seq, valid_from_ms, valid_to_ms, window_ms, slide_ms,
    vertex_filter, edge_filter, with_grouping``).  ``control_seq`` is null where defaults
    apply.  ``extra`` names further control columns to carry (null under defaults).
    """
    extra = extra or []
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    # buckets span most controls; a few with odd times don't make them wider
    first, end = controls.agg(F.percentile_approx("valid_from_ms", F.array(F.lit(0.05), F.lit(0.95))).alias("p")).first()["p"] or (0, 0)
    width = max(bucket_ms, -(-(end - first) // MAX_BUCKETS))
    last = (end - first) // width + 1
    until = F.coalesce("valid_to_ms", F.lit(_LONG_MAX))
    held = F.sequence(_bucket(F.col("valid_from_ms"), first, width, last), _bucket(until, first, width, last))
    right = F.broadcast(controls.where(until > F.col("valid_from_ms")).select(
        F.col("seq").alias("control_seq"), "window_ms", "slide_ms", "vertex_filter", "edge_filter", "with_grouping", *extra,
        F.col("valid_from_ms").alias("_vf"), until.alias("_vt"), F.explode(held).alias("_bucket")))
    left = df.withColumn("_t", t).withColumn("_lb", _bucket(F.col("_t"), first, width, last))
    cond = ((left["_lb"] == right["_bucket"]) & (left["_t"] >= right["_vf"])
            & (left["_t"] < right["_vt"]))
    stamped = left.join(right, cond, "left").drop("_t", "_lb", "_bucket", "_vf", "_vt")
    return (stamped
            .withColumn("window_ms", F.coalesce("window_ms", F.lit(DEFAULT_WINDOW_MS).cast("long")))
            .withColumn("slide_ms", F.coalesce("slide_ms", F.lit(DEFAULT_SLIDE_MS).cast("long")))
            .withColumn("vertex_filter", F.col("vertex_filter").cast("string"))
            .withColumn("edge_filter", F.col("edge_filter").cast("string"))
            .withColumn("with_grouping",
                        F.coalesce(F.col("with_grouping").cast("boolean"),
                                   F.lit(DEFAULT_WITH_GROUPING)))
            .withColumn("control_seq", F.col("control_seq").cast("long")))


def control_epochs(history: DataFrame) -> DataFrame:
    """Number periods of unchanged window size, slide and grouping (filters never count).

    The first row is compared with the defaults; rows before the first change are epoch 0.
    The history is small, so the ordering window runs on one partition.
    """
    order = Window.orderBy("valid_from_ms", "seq")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def prev(c, default):
        return F.lag(c, 1, default).over(order)
    changed = ((F.col("window_ms") != prev("window_ms", DEFAULT_WINDOW_MS))
               | (F.col("slide_ms") != prev("slide_ms", DEFAULT_SLIDE_MS))
               | (F.col("with_grouping") != prev("with_grouping", DEFAULT_WITH_GROUPING)))
    out = history.withColumn("changed", changed)
    return out.withColumn("epoch", F.sum(F.col("changed").cast("long")).over(running))


def mode_runs(history: DataFrame) -> DataFrame:
    """Number runs of equal grouping mode, so raw and grouped output never share a frame."""
    order = Window.orderBy("valid_from_ms", "seq")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = F.col("with_grouping") != F.lag("with_grouping", 1, DEFAULT_WITH_GROUPING).over(order)
    out = history.withColumn("flipped", flipped)
    return out.withColumn("run_no", F.sum(F.col("flipped").cast("long")).over(running))
