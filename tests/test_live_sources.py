"""Ingest jobs fed by text folders, by records in the layout of a topic, and by tables of many files."""
from edgestream.sources.tables import read_table, stream_table
from edgestream.streaming import jobs

# made-up messages, one of them repeated and one cut off
MESSAGE = ('{"id": "%d", "label": "Fans", "source": {"id": "a", "label": "User"}, '
           '"target": {"id": "b", "label": "User"}, "timestamp": 5}')
MESSAGES = [MESSAGE % 1, MESSAGE % 2, MESSAGE % 2, '{"id": ']
TRIP = ('600,2021-01-01 00:00:04,2021-01-01 00:10:04,72,"A, B",40.1,-73.9,79,C,40.2,-73.8,9,Subscriber,1990,2')


def write_lines(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def test_table_of_many_files_is_streamed(spark, small_dir, tmp_path, scratch):
    edges = read_table(spark, small_dir, "graph_edges")
    edges.repartition(3).write.parquet(f"{tmp_path}/graph_edges.parquet")

    def count(frame, to):
        stream = frame.writeStream.format("parquet").option("path", f"{scratch}/{to}").option(
            "checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
        stream.awaitTermination()
        return spark.read.parquet(f"{scratch}/{to}").count()
    total = edges.count()
    assert count(stream_table(spark, str(tmp_path), "graph_edges"), "out") == total
    edges.limit(5).write.mode("append").parquet(f"{tmp_path}/graph_edges.parquet")
    assert count(stream_table(spark, str(tmp_path), "graph_edges"), "out") == total + 5
    assert jobs.closed_windows(spark, str(tmp_path)).count() > 0
