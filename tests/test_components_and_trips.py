"""Window components, trip rollups, deduplication, epoch counts and edge projections,
checked against brute-force Python over the small tables with nulls, repeated rows and
repeated keys."""

import datetime as dt
from collections import Counter, defaultdict

from edgestream.operators.components import component_sizes, number_vertices, window_components
from edgestream.plans import controlled, graph, social

from .test_jobs import control_at, windows_of
from .test_operators import union_find

HOUR, DAY = 3_600_000, 86_400_000


def _key(label, vid):
    return None if label is None or vid is None else f"{label}:{vid}"


def _window_components_brute_force(rows):
    nodes, links = defaultdict(set), defaultdict(list)
    for e in rows:
        if e.ts_ms is None:
            continue
        a, b = _key(e.src_label, e.src_id), _key(e.dst_label, e.dst_id)
        for s in windows_of(e.ts_ms):
            nodes[s].update(k for k in (a, b) if k is not None)
            if a is not None and b is not None:
                links[s].append((a, b))
    return {s: union_find(links[s], sorted(nodes[s])) for s in nodes}


def test_window_components_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    want = {(s, k): v for s, comp in _window_components_brute_force(rows).items()
            for k, v in comp.items()}
    out = graph.window_components(spark, odd_dir).collect()
    got = {(r.window_start_ms, f"{r.label}:{r.id}"): (r.component, r.component_size) for r in out}
    assert len(got) == len(out)
    assert all(r.window_end_ms == r.window_start_ms + HOUR for r in out)
    assert got == want


def test_window_component_sizes_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    want = Counter()
    for s, comp in _window_components_brute_force(rows).items():
        for root, size in set(comp.values()):
            want[(s, size)] += 1
    got = {(r.window_start_ms, r.component_size): r.components
           for r in graph.window_component_sizes(spark, odd_dir).collect()}
    assert got == dict(want)


def _floor(t, period):
    return None if t is None else t - t % period


def test_label_graph_keeps_rows_and_counts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    out = graph.to_label_graph(spark, odd_dir).collect()
    assert len(out) == len(rows)
    by_seq = {r.seq: r for r in rows}
    for r in out:
        e = by_seq[r.seq]
        assert (r.label, r.src_id, r.src_label, r.dst_id, r.dst_label, r.ts_ms) == (
            e.label, e.src_label, e.src_label, e.dst_label, e.dst_label, e.ts_ms)
        assert r.props == {} and r.edge_count == 1


def test_event_time_is_exact_utc_millis(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    want = {r.seq: r.ts_ms for r in rows if r.ts_ms is not None}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = graph.event_time_edges(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    got = {}
    for r in out:
        ts = r.event_ts if r.event_ts.tzinfo else r.event_ts.astimezone(dt.timezone.utc)
        got[r.seq] = (ts.astimezone(dt.timezone.utc) - epoch) // dt.timedelta(milliseconds=1)
        assert r.ts_ms == want[r.seq]
    assert got == want


def test_dedup_social_edges_keep_lowest_record(spark, odd_dir):
    first, copies = {}, Counter()
    for e in social.ingest_social_edges(spark, odd_dir).collect():
        copies[e.edge_id] += 1
        if e.edge_id not in first or e.record_id < first[e.edge_id].record_id:
            first[e.edge_id] = e
    cols = ["record_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms"]
    want = {k: (*[getattr(e, c) for c in cols], copies[k]) for k, e in first.items()}
    got = {r.edge_id: (*[getattr(r, c) for c in cols], r.copies)
           for r in social.dedup_social_edges(spark, odd_dir).collect()}
    assert got == want


def test_epoch_edge_summary_brute_force(spark, odd_dir):
    history = controlled.control_history(spark, odd_dir).collect()
    epochs = {r.seq: r.epoch for r in controlled.control_epochs(spark, odd_dir).collect()}
    want = Counter()
    for e in spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect():
        if e.ts_ms is None:
            continue
        h = control_at(history, e.ts_ms)
        size, slide, epoch = ((30_000, 10_000, 0) if h is None
                              else (h.window_ms, h.slide_ms, epochs[h.seq]))
        for k in range((e.ts_ms - size) // slide + 1, e.ts_ms // slide + 1):
            want[(epoch, k * slide, k * slide + size, e.label, e.src_label, e.dst_label)] += 1
    got = {(r.epoch, r.window_start_ms, r.window_end_ms, r.label, r.src_label, r.dst_label):
           r.edge_count for r in controlled.epoch_edge_summary(spark, odd_dir).collect()}
    assert got == dict(want)


def test_as_edges_copies_every_row(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/graph_edges.parquet").collect()
    cols = ["edge_id", "label", "src_id", "src_label", "dst_id", "dst_label", "ts_ms", "props",
            "src_props", "dst_props"]
    want = {r.seq: (*[getattr(r, c) for c in cols], 1) for r in rows}
    out = graph.as_edges(spark, odd_dir).collect()
    got = {r.seq: (*[getattr(r, c) for c in cols], r.edge_count) for r in out}
    assert len(out) == len(rows) and got == want


def test_labels_with_colons_stay_apart(spark):
    rows = [("a:b", "c", "x", "1", 5), ("a", "b:c", "y", "2", 5), ("y", "2", "y", "3", 6)]
    edges = spark.createDataFrame(rows, "src_label string, src_id string, dst_label string, dst_id string, ts_ms long")
    got = sorted((r.label, r.id, r.component, r.component_size) for r in window_components(edges, 10, 10).collect())
    assert got == [("a", "b:c", "a:b:c", 3), ("a:b", "c", "a:b:c", 2), ("x", "1", "a:b:c", 2),
                   ("y", "2", "a:b:c", 3), ("y", "3", "a:b:c", 3)]
    alike = edges.where("ts_ms = 5").unionByName(spark.createDataFrame([("q", "1", "q", "2", 5)], edges.schema))
    sizes = component_sizes(window_components(alike, 10, 10)).collect()
    assert [(r.component_size, r.components) for r in sizes] == [(2, 3)]


def test_vertices_are_numbered_in_the_order_of_their_keys(spark):
    edges = spark.createDataFrame([("B", "1", "A", "2", 5), ("A", "2", None, "3", 5), ("A", "10", "B", "1", None)],
                                  "src_label string, src_id string, dst_label string, dst_id string, ts_ms long")
    rows, vertices = number_vertices(edges)
    number = {(r.label, r.id): r.v for r in vertices.collect()}
    assert sorted(number, key=number.get) == [("A", "2"), ("B", "1")]
    assert sorted((r.a, r.b) for r in rows.where("b is not null").collect()) == [(number["B", "1"], number["A", "2"])]
    assert [r.a for r in rows.where("b is null").collect()] == [number["A", "2"]]
