"""End-to-end jobs checked against brute-force Python over the same small tables."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgestream.plans import controlled, graph, social

from .helpers import bag

WINDOW, SLIDE = 3_600_000, 1_200_000


def windows_of(ts):
    last = ts - ts % SLIDE
    return [s for s in (last - 2 * SLIDE, last - SLIDE, last) if s <= ts < s + WINDOW]


def control_at(history, t):
    for h in history:
        if h.valid_from_ms <= t and (h.valid_to_ms is None or t < h.valid_to_ms):
            return h
    return None


def occurs(label, text):
    return not text or (label is not None and label in text)


@pytest.fixture(scope="module")
def social_inputs(spark, request):
    base = request.getfixturevalue("odd_dir")
    edges = social.ingest_social_edges(spark, base).collect()
    history = controlled.control_history(spark, base).collect()
    return base, edges, history


def test_social_summary_brute_force(spark, social_inputs):
    base, edges, history = social_inputs
    counts = Counter()
    for e in edges:
        for s in windows_of(e.ts_ms):
            counts[(s, e.label, e.src_label, e.dst_label)] += 1
    out = Counter()
    for (s, label, src, dst), n in counts.items():
        c = control_at(history, s + WINDOW)
        vtext, etext = (c.vertex_filter, c.edge_filter) if c else (None, None)
        if not (occurs(label, etext) and (occurs(src, vtext) or occurs(dst, vtext))):
            continue
        if label == "At":
            src, dst = dst, src
        if label in ("At", "Author"):
            label = "At | Author"
        if label == "Fans" or (label == "Mentioned" and src == "Weibo"):
            src = src + "1" if src is not None else None
        out[(s, s + WINDOW, label, src, dst)] += n
    got = {tuple(r[:5]): r.edge_count for r in social.social_summary(spark, base).collect()}
    assert got == dict(out)


def test_social_snapshots_brute_force(spark, social_inputs):
    base, edges, history = social_inputs
    best = {}
    for e in edges:
        for s in windows_of(e.ts_ms):
            c = control_at(history, s + WINDOW)
            vtext, etext = (c.vertex_filter, c.edge_filter) if c else (None, None)
            if not (occurs(e.label, etext)
                    and (occurs(e.src_label, vtext) or occurs(e.dst_label, vtext))):
                continue
            k = (s, e.edge_id)
            if k not in best or (e.ts_ms, e.seq) > (best[k].ts_ms, best[k].seq):
                best[k] = e
    want = {k: (v.label, v.src_id, v.dst_id, v.ts_ms, v.seq) for k, v in best.items()}
    got = {(r.window_start_ms, r.edge_id): (r.label, r.src_id, r.dst_id, r.ts_ms, r.seq)
           for r in social.social_snapshots(spark, base).collect()}
    assert got == want


def test_dynamic_windows_brute_force(spark, small_dir):
    edges = spark.read.parquet(f"{small_dir}/graph_edges.parquet").collect()
    history = controlled.control_history(spark, small_dir).collect()
    want = Counter()
    for e in edges:
        if e.ts_ms is None:
            continue
        c = control_at(history, e.ts_ms)
        size, slide = (c.window_ms, c.slide_ms) if c else (30000, 10000)
        s = e.ts_ms - e.ts_ms % slide
        while s > e.ts_ms - size:
            want[(s, s + size, e.seq, c.seq if c else None, e.ts_ms)] += 1
            s -= slide
    assert bag(controlled.dynamic_windows(spark, small_dir).collect()) == want


def test_snapshot_vertices_brute_force(spark, odd_dir):
    edges = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    best = {}
    for e in edges:
        if e.ts_ms is None:
            continue
        for role, (label, vid, props) in enumerate([(e.src_label, e.src_id, e.src_props),
                                                    (e.dst_label, e.dst_id, e.dst_props)]):
            for s in windows_of(e.ts_ms):
                k = (s, label, vid)
                order = (e.ts_ms, e.seq, role)
                if k not in best or order > best[k][0]:
                    best[k] = (order, props)
    want = {k: (tuple(sorted(v[1].items())) if v[1] is not None else None)
            for k, v in best.items()}
    got = {(r.window_start_ms, r.label, r.id):
           (tuple(sorted(r.props.items())) if r.props is not None else None)
           for r in graph.snapshot_vertices(spark, odd_dir).collect()}
    assert got == want


def test_vertex_dimension_brute_force(spark, odd_dir):
    edges = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    acc = defaultdict(lambda: {"n": 0, "ts": [], "best": None})
    for e in edges:
        for role, (label, vid, props) in enumerate([(e.src_label, e.src_id, e.src_props),
                                                    (e.dst_label, e.dst_id, e.dst_props)]):
            a = acc[(label, vid)]
            a["n"] += 1
            if e.ts_ms is not None:
                a["ts"].append(e.ts_ms)
            order = (e.ts_ms if e.ts_ms is not None else -2**63, e.seq, role)
            if a["best"] is None or order > a["best"][0]:
                a["best"] = (order, props)
    got = {(r.label, r.id): (r.occurrences, r.first_ms, r.last_ms, r.props)
           for r in graph.vertex_dimension(spark, odd_dir).collect()}
    want = {k: (a["n"], min(a["ts"], default=None), max(a["ts"], default=None), a["best"][1])
            for k, a in acc.items()}
    assert got == want


def test_render_frames_documents(spark, small_dir):
    frames = graph.render_frames(spark, small_dir).collect()
    flat = graph.batch_frames(spark, small_dir)
    sizes = {(r.window_start_ms, r.frame_no): r.n for r in flat.groupBy(
        "window_start_ms", "frame_no").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(frames) == len(sizes)
    for f in frames:
        doc = json.loads(f.payload)
        assert len(doc["edges"]) == f.edge_total == sizes[(f.window_start_ms, f.frame_no)] <= 50
        assert len(doc["vertices"]) == f.vertex_total
        ends = {(e["source"]) for e in doc["edges"]} | {e["target"] for e in doc["edges"]}
        assert {v["id"] for v in doc["vertices"]} == ends
        assert doc["timestamp"] == f.window_end_ms and len(doc["styles"]) == 9
        for v in doc["vertices"]:
            if v["label"] == "Tag" and v["properties"]:
                assert "desc" not in v["properties"]


def test_batch_frames_are_full_but_the_last(spark, odd_dir):
    rows = graph.batch_frames(spark, odd_dir, frame_size=7)
    per = rows.groupBy("window_start_ms", "frame_no").agg(F.count(F.lit(1)).alias("n"))
    last = per.groupBy("window_start_ms").agg(F.max("frame_no").alias("last"))
    bad = per.join(last, "window_start_ms").filter(
        (F.col("frame_no") < F.col("last")) & (F.col("n") != 7))
    assert bad.count() == 0


def test_edge_json_round_trip(spark, small_dir):
    edges = {r.record_id: r for r in social.ingest_social_edges(spark, small_dir).collect()}
    for r in social.write_edge_json(spark, small_dir).collect():
        doc, e = json.loads(r.json), edges[r.record_id]
        assert (doc["id"], doc["label"], doc["count"], doc["source"], doc["target"],
                doc["timestamp"], doc["properties"]) == (
            e.edge_id, e.label, 1, e.src_id, e.dst_id, e.ts_ms, e.props)


def test_approximate_counts_within_bounds(spark, odd_dir):
    approx = {r.window_start_ms: r for r in graph.approx_window_distinct_edges(
        spark, odd_dir).collect()}
    exact = {r.window_start_ms: r for r in graph.graph_size(spark, odd_dir).collect()}
    verts = {r.window_start_ms: r.approx_vertices for r in graph.approx_distinct_vertices(
        spark, odd_dir).collect()}
    for s, e in exact.items():
        a = approx[s]
        assert a.deliveries == e.row_count and a.approx_edges <= a.deliveries
        assert abs(a.approx_edges - e.edge_count) <= 0.05 * e.edge_count + 1
        assert abs(verts[s] - e.vertex_count) <= 0.05 * e.vertex_count + 1


def test_social_batches_frames_are_bounded_and_never_mixed(spark, odd_dir):
    rows = social.social_batches(spark, odd_dir).collect()
    assert rows
    keys = Counter((r.window_start_ms, r.window_end_ms, r.run_no, r.version, r.frame_no)
                   for r in rows)
    modes = defaultdict(set)
    for r in rows:
        modes[(r.window_start_ms, r.window_end_ms, r.run_no)].add(r.grouped)
        doc = json.loads(r.payload)
        assert len(doc["edges"]) == r.edge_total <= (100 if r.grouped else 50)
        assert len(doc["vertices"]) == r.vertex_total
        assert doc["timestamp"] == r.window_end_ms and doc["version"] == r.version
        assert r.version.endswith(
            "-Grouping" if r.grouped else "-NoGrouping")
        ends = {e["source"] for e in doc["edges"]} | {e["target"] for e in doc["edges"]}
        assert {v["id"] for v in doc["vertices"]} == ends
        if r.grouped:
            # a label-level edge is named by its non-null labels
            assert all(e["id"] == "|".join(x for x in (e["label"], e["source"], e["target"])
                                           if x is not None) for e in doc["edges"])
    # one document per frame, and a window's run is either raw or grouped, never both
    assert max(keys.values()) == 1 and all(len(m) == 1 for m in modes.values())
