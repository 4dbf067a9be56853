"""What jobs write and publish, user mappings, and texts that are not quite one JSON object."""

import json
from collections import Counter

import pytest

from edgestream.functions.objects import with_object
from edgestream.operators import snapshots
from edgestream.operators.edges import to_label_graph
from edgestream.plans import controlled, graph, social

from .helpers import bag


def test_only_whole_strict_objects(spark):
    good = ['{"id":"1"}', ' {"id":1} ', '{"id":"1","x":{"y":[1,2]}}', "{}"]
    bad = ['{"id":"1"}]} junk', '{"id":"1"}]]} junk', '{"id":NaN}', '{"id":Infinity}', '{"id":"1"},{"id":"2"}', '{"id":"1"}],[1',
           '{"id":"1"}],[{"_end":"5"}]]}', '{"id":"1"} x', "[1]", "1", "null", "", '{"id":"1"', '{"id":01}', "{'id':1}", None]
    texts = spark.createDataFrame([(v,) for v in good + bad], "v string")
    assert [r.v for r in with_object(texts, "o", "v", social.social.NESTED_SCHEMA).collect() if r.o] == good


def test_snapshots_and_tables_of_all_columns(spark, odd_dir):
    rows = sorted(spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect(), key=lambda r: (r.ts_ms is not None, r.ts_ms or 0, r.seq))
    edges, vertices, current, known = {}, {}, {}, {}
    for r in rows:
        current[r.edge_id] = r
        for side in ("src", "dst"):
            vertex = r[f"{side}_label"], r[f"{side}_id"]
            times = [t for t in (known.get(vertex, (None,) * 4)[2], r.ts_ms) if t is not None]
            n, first = (known[vertex][1], known[vertex][3]) if vertex in known else (0, None)
            known[vertex] = (r[f"{side}_props"], n + 1, max(times, default=None), first if first is not None else r.ts_ms)
            for i in range(3 if r.ts_ms is not None else 0):
                vertices[(r.ts_ms // 1_200_000 - i) * 1_200_000, *vertex] = r[f"{side}_props"]
        for i in range(3 if r.ts_ms is not None else 0):
            edges[(r.ts_ms // 1_200_000 - i) * 1_200_000, r.edge_id] = r
    got = graph.snapshot_edges(spark, odd_dir)
    assert bag(got.collect()) == bag((start, start + 3_600_000, *(r[c] for c in snapshots.SNAPSHOT_EDGE)) for (start, _), r in edges.items())
    got = graph.snapshot_vertices(spark, odd_dir)
    assert bag(got.collect()) == bag((start, start + 3_600_000, label, i, props) for (start, label, i), props in vertices.items())
    versions = Counter(r.edge_id for r in rows)
    assert bag(graph.upsert_edges(spark, odd_dir).collect()) == bag((*(r[c] for c in snapshots.CURRENT_EDGE), versions[r.edge_id]) for r in current.values())
    assert bag(graph.vertex_dimension(spark, odd_dir).collect()) == bag((*v, props, n, first, last) for v, (props, n, last, first) in known.items())


@pytest.mark.parametrize("query", [graph.snapshot_edges, graph.snapshot_vertices, graph.upsert_edges, graph.vertex_dimension])
def test_latest_versions_are_found_without_sorting(spark, small_dir, query):
    assert "SortAggregate" not in query(spark, small_dir)._jdf.queryExecution().toString()


def test_user_mappings(spark, small_dir):
    def likes(record):  # a made-up mapping: one edge for each letter of a relation's name
        if record.message is not None and record.message.label == "Fans":
            for letter in record.message.label:
                yield None, letter, record.message.source.id, "User", str(record.record_id), "Record", None, {"n": "1"}
    got = social.custom_edge_mapping(spark, small_dir, likes)
    fans = [json.loads(r.value) for r in social.load_messages(spark, small_dir).collect() if r.record_id in {x.record_id for x in got.collect()}]
    assert fans and all(m["label"] == "Fans" for m in fans) and got.count() == 4 * len(fans)
    default = social.custom_edge_mapping(spark, small_dir)
    plan = default._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    edges = Counter(r.label for r in default.where("spec = 0").collect())
    decoded = Counter(r.label for r in social.load_edges(spark, small_dir).collect())
    assert all(edges[label] >= n for label, n in decoded.items())
    assert default.where("spec = 1").count() == edges["Author"]


def test_user_steps(spark, odd_dir):
    edges = graph.load_edges(spark, odd_dir)
    whole = bag(to_label_graph(edges).drop("props").collect())
    loops = bag(to_label_graph(edges.where("src_label = dst_label and src_id = dst_id")).drop("props").collect())
    unknown = bag(to_label_graph(edges.where("(src_label = dst_label and src_id = dst_id) is null")).drop("props").collect())
    assert bag(graph.apply_graph_step(spark, odd_dir).drop("props").collect()) == whole - loops - unknown
    assert graph.apply_graph_step(spark, odd_dir, lambda e: e.where("label = 'Fans'")).count() == edges.where("label = 'Fans'").count()


def test_written_and_published_results(spark, small_dir, scratch):
    topic = {"format": "json", "path": f"{scratch}/topic"}  # a folder stands in for the topic
    summary = social.social_summary(spark, small_dir, frames_path=f"{scratch}/summary", topic=topic)
    sent = spark.read.schema("key string, value string").json(f"{scratch}/topic").collect()
    windows = summary.select("window_start_ms").distinct().count()
    assert len(sent) == windows == len({r.key for r in sent})
    assert sum(e["count"] for r in sent for e in json.loads(r.value)["edges"]) == summary.agg({"edge_count": "sum"}).first()[0]
    snap = social.social_snapshots(spark, small_dir, frames_path=f"{scratch}/snapshots")
    assert spark.read.parquet(f"{scratch}/snapshots").agg({"edge_total": "sum"}).first()[0] == snap.count()
    rendered = graph.render_frames(spark, small_dir, frames_path=f"{scratch}/frames")
    assert bag(rendered.collect()) == bag(graph.render_frames(spark, small_dir).collect())
    shards = graph.shard_edges(spark, small_dir, f"{scratch}/shards")
    assert bag(spark.read.parquet(f"{scratch}/shards").select(*shards.columns).collect()) == bag(shards.collect())
    history = controlled.control_history(spark, small_dir, f"{scratch}/controls", f"{scratch}/rejects")
    stored = spark.read.parquet(f"{scratch}/controls")
    assert bag(stored.select(*history.columns).collect()) == bag(history.collect()) and stored.where("version is null or config_id is null").isEmpty()
    assert spark.read.parquet(f"{scratch}/rejects").count() == controlled.control_rejects(spark, small_dir).count()
