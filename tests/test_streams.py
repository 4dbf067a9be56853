"""Streaming jobs: the final result after stops and restarts equals the batch result."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edgestream.plans import controlled, graph, social
from edgestream.streaming import jobs

from .helpers import bag, duck_rows


def split_table(spark, base, name, order, parts, folder):
    """Write the table as ``parts`` files in arrival order, to be fed one per batch."""
    df = spark.read.parquet(f"{base}/{name}.parquet")
    n = df.count()
    step = n // parts + 1
    ranked = df.withColumn("_r", F.row_number().over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order)))
    for i in range(parts):
        piece = ranked.filter((F.col("_r") > i * step) & (F.col("_r") <= (i + 1) * step))
        piece.drop("_r").coalesce(1).write.parquet(f"{folder}/stage/{i}")
    return df.schema


def feed(spark, folder, schema, parts):
    """Move staged parts into the landing folder that the stream reads."""
    land = Path(folder) / "land"
    land.mkdir(exist_ok=True)
    for i in parts:
        for f in (Path(folder) / "stage" / str(i)).glob("*.parquet"):
            f.rename(land / f"part-{i}.parquet")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(land))


def test_closed_windows_survive_restart(spark, small_dir, scratch):
    schema = split_table(spark, small_dir, "graph_edges", "seq", 4, scratch)
    root = f"{scratch}/job"
    jobs.closed_windows(spark, small_dir, root=root, source=feed(spark, scratch, schema, [0, 1]))
    out = jobs.closed_windows(spark, small_dir, root=root,
                              source=feed(spark, scratch, schema, [2, 3]))
    cols, rows = duck_rows(small_dir, jobs.CLOSED_WINDOWS_SQL)
    assert out.columns == cols and bag(out.collect()) == bag(rows)
    late = spark.read.parquet(f"{root}/late").count()
    assert late > 0


def test_vertex_weights_stream_matches_sql(spark, small_dir, scratch):
    schema = split_table(spark, small_dir, "graph_edges", "seq", 3, scratch)
    out = jobs.stream_vertex_weights(spark, small_dir, root=f"{scratch}/job",
                                     source=feed(spark, scratch, schema, [0, 1, 2]))
    cols, rows = duck_rows(small_dir, jobs.STREAM_VERTEX_WEIGHTS_SQL)
    assert bag(out.collect()) == bag(rows)


def test_snapshot_stream_equals_batch_on_closed_windows(spark, small_dir, scratch):
    schema = split_table(spark, small_dir, "graph_edges", "seq", 3, scratch)
    out = jobs.stream_snapshot_edges(spark, small_dir, root=f"{scratch}/job",
                                     source=feed(spark, scratch, schema, [0, 1, 2]))
    # batch snapshot of the rows the stream keeps, on the windows it has closed
    from edgestream.operators import snapshots
    late = graph.late_edges(spark, small_dir, delay_ms=jobs.DELAY_MS).select("seq")
    edges = spark.read.parquet(f"{small_dir}/graph_edges.parquet")
    kept = edges.join(late, "seq", "left_anti")
    top = edges.agg(F.max("ts_ms")).first()[0]
    batch = snapshots.snapshot_edges(kept, jobs.WINDOW_MS, jobs.SLIDE_MS).filter(
        F.col("window_end_ms") <= top - jobs.DELAY_MS)
    assert bag(out.collect()) == bag(batch.collect())


def test_social_ingest_stream_equals_batch(spark, small_dir, scratch):
    schema = split_table(spark, small_dir, "social_messages", "record_id", 3, scratch)
    root = f"{scratch}/job"
    jobs.stream_social_ingest(spark, small_dir, root=root, source=feed(spark, scratch, schema, [0]))
    out = jobs.stream_social_ingest(spark, small_dir, root=root,
                                    source=feed(spark, scratch, schema, [1, 2]))
    batch = social.ingest_social_edges(spark, small_dir).select(*out.columns)
    assert bag(out.collect()) == bag(batch.collect())
    rejects = spark.read.parquet(f"{root}/rejects").drop("batch_id")
    assert bag(rejects.collect()) == bag(social.social_rejects(spark, small_dir).collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_social_summary_stream_equals_batch_summary_of_kept_rows(spark, small_dir, scratch, parts):
    schema = split_table(spark, small_dir, "social_messages", "record_id", parts, scratch)
    out = jobs.social_summary_stream(spark, small_dir, root=f"{scratch}/job",
                                     source=feed(spark, scratch, schema, range(parts)))
    edges = social.load_edges(spark, small_dir)
    kept, seen = [], None
    for r in edges.select("record_id", "ts_ms").orderBy("record_id").collect():
        if seen is None or r.ts_ms >= seen - jobs.DELAY_MS:
            kept.append(r.record_id)
        seen = r.ts_ms if seen is None else max(seen, r.ts_ms)
    batch = social.controlled_summary(
        edges.filter(F.col("record_id").isin(kept)), social.load_history(spark, small_dir),
        jobs.WINDOW_MS, jobs.SLIDE_MS).filter(F.col("window_end_ms") <= seen - jobs.DELAY_MS)
    rows = bag(out.collect())
    assert rows and rows == bag(batch.collect())


def test_control_stream_equals_history_after_restart(spark, small_dir, scratch):
    schema = split_table(spark, small_dir, "control_messages", "msg_id", 3, scratch)
    root = f"{scratch}/job"
    jobs.stream_control_ingest(spark, small_dir, root=root,
                               source=feed(spark, scratch, schema, [0, 1]))
    out = jobs.stream_control_ingest(spark, small_dir, root=root,
                                     source=feed(spark, scratch, schema, [2]))
    batch = controlled.control_history(spark, small_dir)
    assert out.count() > 0 and bag(out.select(*batch.columns).collect()) == bag(batch.collect())
    rejects = spark.read.parquet(f"{root}/rejects").select("msg_id", "reason")
    want = controlled.control_rejects(spark, small_dir).select("msg_id", "reason")
    assert bag(rejects.collect()) == bag(want.collect())
