"""Live feeds and closed-window jobs, stopped and restarted, against plain loops over all records."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from edgestream.operators import filters
from edgestream.plans import graph, social
from edgestream.sources import controls as ctl
from edgestream.sources.tables import read_table
from edgestream.streaming import jobs

from .helpers import bag
from .test_streams import feed, split_table

DEFAULTS = (None, 30_000, 10_000, None, None, False)


def restarted(spark, base, job, table, order, scratch, **options):
    """The job's result after a run over two batches and another over the third."""
    schema = split_table(spark, base, table, order, 3, scratch)
    for parts in ([0, 1], [2]):
        out = job(spark, base, root=f"{scratch}/job", source=feed(spark, scratch, schema, parts), **options)
    return out


def seen_before(rows, order, time):
    """Greatest time among rows of smaller order, for each row's order."""
    seen, latest = {}, None
    for r in sorted(rows, key=lambda r: r[order]):
        seen[r[order]] = latest
        latest = r[time] if latest is None else max(latest, r[time])
    return seen, latest


def windows(ts, size, slide):
    start = ts - ts % slide
    while start + size > ts:
        yield start, start + size
        start -= slide


def fed(spark, edges, settings, open_after, keys):
    """(edge keys, window, ids) of every edge under its own settings, for windows still open."""
    schema = edges.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("control_seq", "long"), ("window_ms", "long"), ("slide_ms", "long"), ("vertex_filter", "string"),
        ("edge_filter", "string"), ("with_grouping", "boolean"))]).schema
    rows = [(*r, *settings(r)) for r in edges.collect()]
    want = Counter()
    for r in filters.controlled_subgraph(spark.createDataFrame(rows, schema)).collect():
        for start, end in windows(r.ts_ms, r.window_ms, r.slide_ms):
            if (after := open_after(r)) is None or end > after:
                ends = (r.src_label, r.dst_label) if r.with_grouping else (r.src_id, r.dst_id)
                want[(*(r[k] for k in keys), start, end, *ends, r.with_grouping)] += 1
    return want


def test_live_social_feed(spark, small_dir, scratch):
    base = small_dir
    out = restarted(spark, base, jobs.live_social_feed, "social_messages", "record_id", scratch)
    messages = read_table(spark, base, "social_messages")
    edges = social.load_edges(spark, base).drop("props", "src_props", "dst_props").join(
        messages.select("record_id", F.unix_micros("arrival_ts").alias("at")), "record_id")
    controls = ctl.decode_controls(read_table(spark, base, "control_messages")).where("reason is null").collect()
    seen, _ = seen_before(edges.collect(), "record_id", "ts_ms")

    def settings(r):
        c = max((c for c in controls if c.arrival_us <= r["at"]), key=lambda c: c.seq, default=None)
        return DEFAULTS if c is None else (c.seq, c.window_ms, c.slide_ms, c.vertex_filter, c.edge_filter, c.with_grouping)
    keys = ["record_id", "control_seq", "edge_id", "label"]
    want = fed(spark, edges, settings, lambda r: seen[r.record_id], keys)
    rows = out.collect()
    assert want and Counter((*(r[k] for k in keys), r.window_start_ms, r.window_end_ms, r.src_id, r.dst_id, r.grouped) for r in rows) == want
    assert all(json.loads(r.payload)["edges"][0]["id"] == r.edge_id for r in rows[:500])
    rejects = spark.read.parquet(f"{scratch}/job/rejects").select("record_id", "value", "reason")
    assert bag(rejects.collect()) == bag(social.social_rejects(spark, base).collect())


def kept_social(spark, base):
    edges = social.load_edges(spark, base).select("record_id", "edge_id", "label", "src_label", "src_id", "dst_label", "dst_id", "ts_ms").collect()
    seen, top = seen_before(edges, "record_id", "ts_ms")
    return [e for e in edges if seen[e.record_id] is None or e.ts_ms >= seen[e.record_id] - jobs.DELAY_MS], top


def test_social_batches_stream(spark, small_dir, scratch):
    base = small_dir
    size = 7
    out = restarted(spark, base, jobs.social_batches_stream, "social_messages", "record_id", scratch, frame_size=size)
    history = sorted(social.load_history(spark, base).collect(), key=lambda c: (c.valid_from_ms, c.seq))
    run, mode, runs = 0, False, {}
    for c in history:
        run, mode = run + (c.with_grouping != mode), c.with_grouping
        runs[c.seq] = run
    kept, top = kept_social(spark, base)
    control = {}
    for e in kept:
        control[e.record_id] = next((c for c in history if c.valid_from_ms <= e.ts_ms and (
            c.valid_to_ms is None or e.ts_ms < c.valid_to_ms)), None)
    schema = "record_id long, label string, src_label string, dst_label string, vertex_filter string, edge_filter string"
    rows = [(e.record_id, e.label, e.src_label, e.dst_label, c and c.vertex_filter, c and c.edge_filter) for e in kept for c in [control[e.record_id]]]
    passing = {r.record_id for r in filters.controlled_subgraph(spark.createDataFrame(rows, schema)).collect()}
    groups = defaultdict(list)
    for e in kept:
        c = control[e.record_id]
        if e.record_id in passing:
            for window in windows(e.ts_ms, c.window_ms if c else 30_000, c.slide_ms if c else 10_000):
                if window[1] <= top - jobs.DELAY_MS:
                    groups[(*window, runs[c.seq] if c else 0, c.with_grouping if c else False)].append(e)
    want = set()
    for (start, end, run, grouped), own in groups.items():
        if grouped:
            order = sorted({(e.label, e.src_label, e.dst_label) for e in own}, key=lambda t: [(x is not None, (x or "").encode()) for x in t])
            ends = [[(s, s), (d, d)] for _, s, d in order]
        else:
            latest = {}
            for e in sorted(own, key=lambda e: (e.ts_ms, e.record_id)):
                latest[e.edge_id] = e
            order = sorted(latest.values(), key=lambda e: (e.ts_ms, e.record_id))
            ends = [[(e.src_label, e.src_id), (e.dst_label, e.dst_id)] for e in order]
        for i in range(0, len(order), size):
            want.add((start, end, run, i // size, grouped, len(order[i:i + size]), len({v for both in ends[i:i + size] for v in both})))
    got = out.collect()
    assert want and len(got) == len(want) and {tuple(r)[:7] for r in got} == want
    assert all(len(json.loads(r.payload)["edges"]) == r.edge_total for r in got[:300])


def test_control_frames(spark, small_dir, scratch):
    base = small_dir
    out = restarted(spark, base, jobs.control_frames, "social_messages", "record_id", scratch)
    rows = defaultdict(list)
    for r in jobs.social_summary_stream(spark, base).collect():
        rows[r.window_start_ms, r.window_end_ms].append((r.label, r.src_label, r.dst_label, r.edge_count))
    history = ctl.control_history(read_table(spark, base, "control_messages")).collect()
    values = {r.msg_id: json.loads(r.value) for r in read_table(spark, base, "control_messages").collect() if r.msg_id in {c.seq for c in history}}
    got = {(r.window_start_ms, r.window_end_ms): r for r in out.collect()}
    assert rows and set(got) == set(rows) and out.count() == len(rows)
    for window, own in rows.items():
        r, frame = got[window], json.loads(got[window].payload)
        ids = [x for e in own for x in e[1:3]]
        assert (r.edge_total, r.vertex_total, r.count_total) == (len(own), len(set(ids)), sum(e[3] for e in own))
        assert Counter((e["label"], e["source"], e["target"], e["count"]) for e in frame["edges"]) == Counter(own)
        weights = Counter()
        for e in own:
            weights[e[1]] += e[3]
            weights[e[2]] += e[3]
        assert {v["id"]: v["count"] for v in frame["vertices"]} == weights
        assert all(v["label"] == {"User1": "User", "Weibo1": "Weibo"}.get(v["id"], v["id"]) for v in frame["vertices"])
        c = next((c for c in history if c.valid_from_ms <= window[1] and (c.valid_to_ms is None or window[1] < c.valid_to_ms)), None)
        texts = values[c.seq] if c else {}
        names = {"slideSize": "10.seconds", "windowSize": "30.seconds", "vertexLabel": "null", "edgeLabel": "null"}
        version = [default if texts.get(n) is None else texts[n] for n, default in names.items()]
        assert r.version == frame["version"] == "-".join([*version, "Grouping" if c and c.with_grouping else "NoGrouping"])
        assert frame["timestamp"] == window[1] and len(frame["styles"]) == 9


def test_vertex_dimension_stream(spark, odd_dir, scratch):
    base = odd_dir
    out = restarted(spark, base, jobs.vertex_dimension_stream, "graph_edges", "seq", scratch)
    want = bag(graph.vertex_dimension(spark, base).collect())
    assert bag(out.collect()) == want
    table = jobs.ingest.vertices_table(f"{scratch}/job")
    jobs.ingest.vertex_ingest(f"{scratch}/job")(spark.read.parquet(f"{scratch}/land/part-1.parquet"), 1)
    assert bag(table.read(spark).drop("_order").collect()) == want


def test_frames_are_sent_to_a_topic_once(spark, small_dir, scratch):
    # a folder of JSON files stands in for the topic
    topic = {"format": "json", "path": f"{scratch}/topic"}
    out = restarted(spark, small_dir, jobs.control_frames, "social_messages", "record_id", scratch, topic=topic)
    sent = spark.read.schema("key string, value string").json(f"{scratch}/topic").collect()
    assert sorted(r.value for r in sent) == sorted(r.payload for r in out.collect())
    assert len({r.key for r in sent}) == len(sent) > 0


def busy_edges(spark):
    """Edges of one time, stored together, each in a hundred windows."""
    return spark.range(400).coalesce(1).select(
        F.col("id").alias("record_id"), F.col("id").cast("string").alias("edge_id"), F.lit("Fans").alias("label"),
        *[F.lit(v).alias(c) for c, v in (("src_id", "a"), ("src_label", "User"), ("dst_id", "b"), ("dst_label", "User"))],
        *[F.create_map().cast("map<string,string>").alias(c) for c in ("props", "src_props", "dst_props")],
        F.lit(10**12).alias("ts_ms"), F.lit(1000).cast("long").alias("window_ms"), F.lit(10).cast("long").alias("slide_ms"),
        *[F.lit(None).cast("string").alias(c) for c in ("vertex_filter", "edge_filter")], F.lit(False).alias("with_grouping"))


def test_small_batch_is_taken_in_by_many_tasks(spark, scratch):
    rows = spark.range(20_000).select(F.col("id").alias("seq"), (F.col("id") * 7 % 1000).alias("ts_ms"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.edge_arrivals(scratch, 0).process(rows, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{scratch}/edges")
    assert stored.count() == 20_000 and stored.select("_metadata.file_path").distinct().count() > 1


def test_batch_of_one_file_is_decoded_by_many_tasks(spark, scratch):
    parts = []

    def decode(rows):
        parts.append(rows.rdd.getNumPartitions())
        return rows.select("*", F.col("ts_ms").alias("latest_ms"), F.lit(None).cast("string").alias("reason"))
    arrivals = jobs.edge_arrivals(scratch, 0)
    arrivals.decode = decode
    arrivals.process(spark.range(100).coalesce(1).select(F.col("id").alias("seq"), F.col("id").alias("ts_ms")), 0)
    assert parts == [spark.sparkContext.defaultParallelism]
