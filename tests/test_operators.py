"""Operators checked against brute-force Python on small rows built here."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgestream.functions.windows import assign_windows, count_in_windows
from edgestream.operators import components, ordering, sharding
from edgestream.streaming.stored import write_batch

from .helpers import bag


def test_window_assignment_matches_brute_force(spark):
    rows = [(t,) for t in [0, 1, 9, 10, 11, 29, 30, 31, 59, 61, 95, 100, None]]
    df = spark.createDataFrame(rows, "ts_ms long")
    for size, slide in [(30, 10), (30, 30), (10, 30), (25, 10), (7, 3)]:
        got = sorted((r.ts_ms, r.window_start_ms, r.window_end_ms)
                     for r in assign_windows(df, size, slide).collect())
        want = sorted((t, s, s + size) for (t,) in rows if t is not None
                      for s in range(-size - slide, t + 1, 1)
                      if s % slide == 0 and s <= t < s + size)
        assert got == want, (size, slide)
        twice = df.union(df).withColumn("key", F.lit("k"))
        counts = {(r.window_start_ms, r.window_end_ms): r.n
                  for r in count_in_windows(twice, size, slide, ["key"], "n").collect()}
        assert counts == {w: 2 * n for w, n in Counter(w[1:] for w in want).items()}


def test_ordered_position_matches_brute_force(spark):
    rnd = random.Random(7)
    # one group holds most rows, as a hot window would
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 50), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t long, id long").repartition(5)
    got = {r.id: r.position for r in ordering.ordered_position(df, ["g"], ["t", "id"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((x for x in rows if x[0] == g), key=lambda x: (x[1], x[2]))):
            want[r[2]] = pos
    assert got == want


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i * 3 + 1, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    for initial in (None, 900):
        got = {r.seq: r.seen for r in ordering.running_max_before(
            df, "seq", "ts", "seen", block=50, initial=initial).collect()}
        best, want = initial, {}
        for seq, ts in rows:
            want[seq] = best
            if ts is not None:
                best = ts if best is None else max(best, ts)
        assert got == want


def test_running_max_before_is_the_same_over_any_number_of_tasks(spark):
    rows = [(1, 5), (2, None), (2, None), (60, 3), (60, 3), (130, 9), (131, None), (None, 4), (260, 1)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    few, many = (bag(ordering.running_max_before(df, "seq", "ts", "seen", 50, 2, parts).collect()) for parts in (None, 7))
    assert few == many and sum(many.values()) == len(rows)


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comp.values() for n in c}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    links, vertices = [], []
    for g in ("w1", "w2"):
        nodes = [f"v{i:03d}" for i in range(rnd.randint(40, 80))]
        vertices += [(g, n) for n in nodes]
        pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(len(nodes) // 2)]
        # a long chain and a star, the shapes that need most rounds
        pairs += [(nodes[i], nodes[i + 1]) for i in range(10, 30)]
        pairs += [(nodes[0], n) for n in nodes[30:40]]
        links += [(g, a, b) for a, b in pairs]
        want = union_find(pairs, nodes)
        got_df = components.connected_components(
            spark.createDataFrame([(g, n) for n in nodes], "g string, v string"),
            spark.createDataFrame([(g, a, b) for a, b in pairs], "g string, a string, b string"),
            ["g"])
        got = {r.v: (r.component, r.component_size) for r in got_df.collect()}
        assert got == want


@pytest.mark.parametrize("pairs", [
    [],                                             # isolated vertices only
    [("a", "b")],                                   # one edge
    [("a", "b"), ("a", "c"), ("d", "e")],           # already stars around their least vertex
    [("c", "a"), ("c", "b"), ("e", "d")],           # stars around a larger vertex
    [("a", "a"), ("b", "b"), ("a", "b"), ("b", "a")],  # self-loops and repeats
])
def test_components_of_small_shapes(spark, pairs):
    nodes = ["a", "b", "c", "d", "e", "f"]
    got_df = components.connected_components(
        spark.createDataFrame([("w", n) for n in nodes], "g string, v string"),
        spark.createDataFrame([("w", a, b) for a, b in pairs], "g string, a string, b string"),
        ["g"])
    got = {r.v: (r.component, r.component_size) for r in got_df.collect()}
    assert got == union_find(pairs, nodes)


def test_shard_removal_moves_only_removed_nodes_keys(spark):
    nodes = spark.createDataFrame(
        [(i, f"node-{i}", i != 3) for i in range(1, 8)], "node_id long, node_name string, active boolean")
    edges = spark.createDataFrame([(f"edge-{i}",) for i in range(3000)], "edge_id string")
    assigned = sharding.shard_edges(edges, nodes, points=200)
    owners = {r.edge_id: r.node_name for r in assigned.collect()}
    assert len(owners) == 3000 and "node-3" not in set(owners.values())
    share = {n: sum(1 for v in owners.values() if v == n) for n in set(owners.values())}
    assert min(share.values()) > 3000 / 6 * 0.6
    moves = {r.edge_id: (r.old_node, r.new_node)
             for r in sharding.shard_moves(edges, nodes, points=200).collect()}
    assert set(moves) == {e for e, n in owners.items() if n == "node-1"}
    assert all(old == "node-1" and new not in ("node-1", "node-3") for old, new in moves.values())


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_vertex_counts_are_twice_the_rows(spark, request, data):
    from edgestream.plans import graph
    base = request.getfixturevalue(data)
    v = graph.vertex_summary(spark, base).groupBy("window_start_ms").agg(F.sum("vertex_count").alias("v"))
    e = graph.edge_summary(spark, base).groupBy("window_start_ms").agg(F.sum("edge_count").alias("e"))
    assert v.join(e, "window_start_ms").filter(F.col("v") != 2 * F.col("e")).count() == 0


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_controlled_filter_splits_input(spark, request, data):
    from edgestream.plans import controlled
    base = request.getfixturevalue(data)
    kept = {r.seq for r in controlled.controlled_subgraph(spark, base).collect()}
    dropped = {r.seq for r in controlled.excluded_edges(spark, base).collect()}
    total = spark.read.parquet(f"{base}/graph_edges.parquet").count()
    assert not kept & dropped and len(kept) + len(dropped) == total
