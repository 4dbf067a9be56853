"""Event-time window assignment as Column expressions.

A window is ``[start, start + window_ms)`` with ``start`` a multiple of ``slide_ms`` from the
epoch (offset 0).  A row belongs to every window holding its time, so a row falls in
``ceil(window_ms / slide_ms)`` windows, or in none when the slide exceeds the window and the
time lies in a gap.  Size and slide may be Python ints (fixed settings) or Columns (settings
carried on each row by a control message), so the same expression serves sliding, tumbling
and control-driven windows, on batch and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrInt = Column | int


def _col(value: ColumnOrInt) -> Column:
    return value if isinstance(value, Column) else F.lit(int(value)).cast("long")


def window_range(ts_ms: Column, window_ms: ColumnOrInt,
                 slide_ms: ColumnOrInt) -> tuple[Column, Column]:
    """Starts of the first and last window holding ``ts_ms`` (both null when none).

    With ``r = ts mod slide`` the latest start is ``ts - r`` and a start ``ts - r - i*slide``
    holds ``ts`` while ``i*slide < window - r``.
    """
    size, slide = _col(window_ms), _col(slide_ms)
    rem = F.pmod(ts_ms, slide)
    last = ts_ms - rem
    count = F.floor((size - rem + slide - 1) / slide)  # ceil((size - rem) / slide)
    held = ts_ms.isNotNull() & (size > rem)
    return F.when(held, last - (count - 1) * slide), F.when(held, last)


def window_starts(ts_ms: Column, window_ms: ColumnOrInt, slide_ms: ColumnOrInt) -> Column:
    """Ascending array of the starts of all windows holding ``ts_ms`` (null when none)."""
    first, last = window_range(ts_ms, window_ms, slide_ms)
    return F.when(first.isNotNull(), F.sequence(first, last, _col(slide_ms)))


def assign_windows(df: DataFrame, window_ms: ColumnOrInt, slide_ms: ColumnOrInt,
                   ts_col: str = "ts_ms") -> DataFrame:
    """One output row per input row and window holding it, with ``window_start_ms`` and
    ``window_end_ms`` first.  Rows with a null time fall in no window."""
    size = _col(window_ms)
    out = df.withColumn("window_start_ms",
                        F.explode(window_starts(F.col(ts_col), window_ms, slide_ms)))
    out = out.withColumn("window_end_ms", F.col("window_start_ms") + size)
    rest = [c for c in out.columns if c not in ("window_start_ms", "window_end_ms")]
    return out.select("window_start_ms", "window_end_ms", *rest)


def count_in_windows(df: DataFrame, window_ms: ColumnOrInt, slide_ms: ColumnOrInt,
                     keys: list[str], count_col: str, ts_col: str = "ts_ms") -> DataFrame:
    """Rows per window and ``keys``, counted before they are repeated for each window.

    Rows with the same first and last window lie in the same windows, so only their counts
    are repeated: at most two per slide and key, however many rows and windows there are.
    """
    first, last = window_range(F.col(ts_col), window_ms, slide_ms)
    runs = (df.select(*keys, first.alias("_first"), last.alias("_last"),
                      _col(window_ms).alias("_size"), _col(slide_ms).alias("_slide"))
            .filter(F.col("_first").isNotNull())
            .groupBy(*keys, "_first", "_last", "_size", "_slide").agg(F.count(F.lit(1)).alias("_n")))
    start = F.explode(F.sequence("_first", "_last", F.col("_slide")))
    win = runs.select(start.alias("window_start_ms"), "_size", "_n", *keys)
    win = win.withColumn("window_end_ms", F.col("window_start_ms") + F.col("_size"))
    return win.groupBy("window_start_ms", "window_end_ms", *keys).agg(F.sum("_n").alias(count_col))


def floor_to(ts_ms: Column, period_ms: int) -> Column:
    """Start of the tumbling period (hour, day, ...) holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(int(period_ms)).cast("long"))
