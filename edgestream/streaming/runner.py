"""Starting ``foreachBatch`` queries with a checkpoint, to the end of the input or forever."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_batches(source: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch of ``source``.

    Progress is kept in ``checkpoint``; restarting with the same folder resumes after the
    last committed batch.  Without ``processing_time`` the query processes everything
    available and stops (``availableNow``); with it the query keeps running.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(source: DataFrame, process: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None) -> None:
    """Process all input available now, then return (raises if the query failed)."""
    query = start_batches(source, process, checkpoint, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
