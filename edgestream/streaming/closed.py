"""Counts in sliding event-time windows of a stream, each window once, when it has closed.

Spark's own windowed aggregation counts the edges that ``arrivals`` found on time.  A window closes
when it ends at or before the greatest event time minus the delay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrivals import kept_stream
from .publish import publish
from .runner import run_to_end
from .stored import read_batches

W = ["window_start_ms", "window_end_ms"]


def closed_counts(spark: SparkSession, root: str, keys: list[str], window_ms: int, slide_ms: int, delay_ms: int,
                  finish: Callable[[DataFrame], DataFrame] = lambda counts: counts,
                  topic: dict[str, str] | None = None) -> DataFrame:
    """Append ``finish`` of the counts of newly closed windows to ``<root>/out``; returns that table.

    The counts have the window, ``keys`` and ``edge_count``.  With ``topic``, rows with a ``payload`` are
    also sent there, keyed by their window.
    """
    shape = "window_start_ms long, window_end_ms long, " + ", ".join(f"{k} string" for k in keys) + ", edge_count long"
    stream = kept_stream(spark, root, delay_ms)
    if stream is not None:
        window = F.window("event_ts", f"{window_ms} milliseconds", f"{slide_ms} milliseconds").alias("w")
        counts = stream.groupBy(window, *keys).agg(F.count(F.lit(1)).alias("edge_count")).select(
            F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"), *keys, "edge_count")

        def emit(batch: DataFrame, batch_id: int) -> None:
            publish(finish(batch.checkpoint()), f"{root}/out", batch_id, W, topic)
        run_to_end(counts, emit, f"{root}/windows")
    out = read_batches(spark, f"{root}/out")
    return finish(spark.createDataFrame([], shape)) if out is None else out
