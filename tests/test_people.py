"""Jobs on users, posts, bikes and stations against plain loops, with chains, circles and very common keys."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgestream.operators import joins
from edgestream.operators.communities import communities
from edgestream.operators.forest import roots
from edgestream.operators.influence import influence
from edgestream.operators.ordering import with_previous
from edgestream.plans import people, social
from edgestream.streaming import jobs

from .helpers import bag
from .test_live_feeds import restarted, seen_before



def climb(up, node):
    """(root, depth), or None where the way runs into a circle."""
    depth, passed = 0, set()
    while node in up:
        if node in passed:
            return None
        passed.add(node)
        node, depth = up[node], depth + 1
    return node, depth


@pytest.mark.parametrize("shape", ["chain", "circles", "random", "star"])
def test_roots(spark, shape):
    pick = random.Random(4)
    up = {"chain": {i: i + 1 for i in range(100)},
          "circles": {**{i: (i + 1) % 40 for i in range(40)}, **{i: i - 1 for i in range(40, 60)}, **{i: i + 1 for i in range(100, 170)}, 200: 201, 201: 200},
          "random": {i: pick.randrange(500) for i in range(400)},
          "star": {i: 0 if i > 9 else 1000 + i for i in range(3000)}}[shape]
    up = {a: b for a, b in up.items() if a != b}
    got = {r.node: (r.root, r.depth) for r in roots(spark.createDataFrame(list(up.items()), "node long, up long")).collect()}
    assert got == {n: end for n in up if (end := climb(up, n))}


def test_previous_row_of_common_keys(spark):
    pick = random.Random(2)
    rows = [("hot" if pick.random() < 0.5 else f"k{pick.randrange(9)}" if pick.random() < 0.9 else None, i, pick.randrange(5)) for i in range(900)]
    got = with_previous(spark.createDataFrame(rows, "k string, i long, v long").repartition(4), ["k"], ["i"], ["i", "v"], block=7)
    before, want = {}, {}
    for k, i, v in rows:
        want[i], before[k] = before.get(k), (i, v)
    assert {r.i: r.previous and tuple(r.previous) for r in got.collect()} == want and got.count() == len(rows)


def test_look_up_of_common_and_null_keys(spark):
    rows = [(i, "hot" if i % 2 else None if i % 10 == 0 else f"k{i}") for i in range(5000)]
    table = spark.createDataFrame([("hot", 1), ("k2", 2), ("other", 3)], "k string, v int")
    got = joins.look_up(spark.createDataFrame(rows, "i long, k string"), table, ["k"], F.col("i"), "found").collect()
    assert len(got) == 5000 and all((r.found and r.found.v) == {"hot": 1, "k2": 2}.get(r.k) for r in got)


def posts_and_edges(spark, base):
    return sorted(social.dedup_social_edges(spark, base).collect(), key=lambda e: (e.ts_ms, e.record_id))


def test_reply_threads(spark, odd_dir):
    base = odd_dir
    edges = posts_and_edges(spark, base)
    up, when, authors = {}, {}, defaultdict(set)
    for e in edges:
        src, dst = (e.src_label, e.src_id), (e.dst_label, e.dst_id)
        if e.label == "ReplyOf" and src != dst:
            up[src], when[src] = dst, e.ts_ms
        if e.label == "Author":
            authors[dst].add(src)
    threads = defaultdict(list)
    for post in up:
        if end := climb(up, post):
            threads[end[0]].append((post, end[1]))
    want = {(*root, len(own), max(d for _, d in own), len(set().union(authors[root], *(authors[p] for p, _ in own))),
             min(when[p] for p, _ in own), max(when[p] for p, _ in own)) for root, own in threads.items()}
    got = people.reply_threads(spark, base).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_user_interactions(spark, odd_dir):
    base = odd_dir
    edges = posts_and_edges(spark, base)
    author = {(e.dst_label, e.dst_id): e.src_id for e in edges if e.label == "Author"}
    contacts = defaultdict(list)
    for e in edges:
        if e.label in ("ReplyOf", "Mentioned", "At"):
            to = e.dst_id if e.label == "At" else author.get((e.dst_label, e.dst_id))
            pair = author.get((e.src_label, e.src_id)), to
            if None not in pair and pair[0] != pair[1]:
                contacts[pair].append((e.label, e.ts_ms))
    want = {(*pair, *(sum(k == x for k, _ in own) for x in ("ReplyOf", "Mentioned", "At")), min(t for _, t in own), max(t for _, t in own))
            for pair, own in contacts.items()}
    got = people.user_interactions(spark, base).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def exact_influence(links):
    """By solving the linear equations."""
    users = sorted({u for pair in links for u in pair})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    out = Counter(a for a, _ in links)
    walk = np.zeros((n, n))
    for a, b in links:
        walk[place[b], place[a]] = 1 / out[a]
    for u in users:
        if not out[u]:
            walk[:, place[u]] = 1 / n
    values = np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))
    return dict(zip(users, values, strict=True))


@pytest.mark.parametrize("shape", ["random", "chain to a hub"])
def test_influence(spark, shape):
    pick = random.Random(1)
    links = {"random": {(pick.randrange(60), pick.randrange(90)) for _ in range(300)},
             "chain to a hub": {(i, i + 1) for i in range(20)} | {(i, 20) for i in range(100, 400)} | {(20, 50)}}[shape]
    links = {(a, b) for a, b in links if a != b}
    got = {r.node: r.influence for r in influence(spark.createDataFrame(list(links), "src long, dst long")).collect()}
    want = exact_influence(links)
    assert got.keys() == want.keys() and all(abs(got[u] / want[u] - 1) < 1e-3 for u in want)


def test_user_influence(spark, small_dir):
    base = small_dir
    edges = spark.read.parquet(f"{base}/graph_edges.parquet").collect()
    links = {(e.src_id, e.dst_id) for e in edges if (e.label, e.src_label, e.dst_label) == ("Fans", "User", "User") and e.src_id != e.dst_id}
    want, got = exact_influence(links), people.user_influence(spark, base).collect()
    assert len(got) == len(want) and all(abs(r.influence / want[r.user_id] - 1) < 1e-3 for r in got)
    ends = Counter(b for _, b in links), Counter(a for a, _ in links)
    assert all((r.links_in, r.links_out) == (ends[0][r.user_id], ends[1][r.user_id]) for r in got)


def test_vertex_history(spark, odd_dir):
    base = odd_dir
    edges, first = social.load_edges(spark, base).orderBy("record_id").collect(), {}
    for e in edges:
        first.setdefault(e.edge_id, e.record_id)
    shown = defaultdict(dict)
    for e in edges:
        if first[e.edge_id] == e.record_id:
            shown[e.src_label, e.src_id][e.ts_ms] = e.src_props
            shown[e.dst_label, e.dst_id][e.ts_ms] = e.dst_props
    want = Counter()
    for vertex, times in shown.items():
        periods = []
        for t in sorted(times):
            if not periods or periods[-1][1] != times[t]:
                periods.append((t, times[t]))
        for (t, props), after in zip(periods, [*periods[1:], (None, None)], strict=True):
            want[(*vertex, t, after[0], tuple(sorted(props.items())))] += 1
    got = people.vertex_history(spark, base)
    assert want and bag(got.collect()) == want


def test_vertex_history_orders_no_properties(spark, scratch, monkeypatch):
    """Texts stay out of the steps that order showings; null and empty labels are different vertices."""
    def message(ts, label, name, number):  # made-up messages
        return json.dumps({"id": f"e{number}", "label": "Fans", "timestamp": ts, "source": {"id": "1", "label": label, "name": name},
                           "target": {"id": "2", "label": "User"}})
    shown = [(10, None, "a"), (20, None, "a"), (30, None, "b"), (40, None, "a"), (10, "", "a"), (50, "", None)]
    rows = [(i, message(*x, i)) for i, x in enumerate(shown)]
    rows.append((9, message(60, None, "c", 0)))  # a retry of the first
    spark.createDataFrame(rows, "record_id long, value string").write.parquet(f"{scratch}/social_messages.parquet")
    moved = []
    monkeypatch.setattr(people, "with_previous", lambda df, *a: moved.extend(df.columns) or with_previous(df, *a))
    got = {(r.label, r.valid_from_ms, r.valid_to_ms, r.props.get("name")) for r in people.vertex_history(spark, scratch).collect() if r.id == "1"}
    assert got == {(None, 10, 30, "a"), (None, 30, 40, "b"), (None, 40, None, "a"), ("", 10, 50, "a"), ("", 50, None, None)}
    assert moved and not {"props", "content"} & {*moved}


def test_trending_tags(spark, small_dir, scratch):
    out = restarted(spark, small_dir, jobs.trending_tags, "social_messages", "record_id", scratch)
    edges, hour, delay = social.load_edges(spark, small_dir).collect(), 3_600_000, 600_000
    seen, top = seen_before(edges, "record_id", "ts_ms")
    uses = defaultdict(set)
    for e in edges:
        if e.label == "BelongTo" and (seen[e.record_id] is None or e.ts_ms >= seen[e.record_id] - delay):
            uses[e.ts_ms // hour, e.dst_id].add(e.edge_id)
    hours, want = defaultdict(list), set()
    for (h, tag), own in uses.items():
        previous = sum(len(uses.get((h - i, tag), ())) for i in range(1, 25))
        hours[h].append((-24 * len(own) / (previous + 24), tag.encode(), tag, len(own), previous))
    for h, tags in hours.items():
        if (h + 1) * hour <= top - delay:
            want |= {(h * hour, i + 1, tag, n, previous, -score) for i, (score, _, tag, n, previous) in enumerate(sorted(tags)[:10])}
    got = out.collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def modularity(pairs, member):
    inside, ends = Counter(member[a] for a, b in pairs if member[a] == member[b]), Counter(member[u] for pair in pairs for u in pair)
    return sum(inside[c] / len(pairs) - (n / 2 / len(pairs)) ** 2 for c, n in ends.items())


def louvain(pairs):
    """Nodes move one by one while that raises the modularity; then communities move as nodes do."""
    total, near = 2 * len(pairs), defaultdict(Counter)
    for a, b in pairs:
        near[a][b] += 1
        near[b][a] += 1
    member = {u: u for u in near}
    while True:
        degree = {u: sum(near[u].values()) for u in near}
        own, size, moved, again = {u: u for u in near}, Counter(degree), False, True
        while again:
            again = False
            for u in sorted(near):
                ties, size[own[u]] = Counter({own[u]: 0}), size[own[u]] - degree[u]
                for v, n in near[u].items():
                    ties[own[v]] += n * (v != u)
                score = {c: n - degree[u] * size[c] / total for c, n in ties.items()}
                best = max(sorted(score), key=score.get)
                if score[best] > score[own[u]] + 1e-9:
                    own[u], moved, again = best, True, True
                size[own[u]] += degree[u]
        if not moved:
            return member
        member, merged = {u: own[c] for u, c in member.items()}, defaultdict(Counter)
        for u in near:
            for v, n in near[u].items():
                merged[own[u]][own[v]] += n
        near = merged


def check_communities(pairs, rows):
    """Names, sizes, connection and quality of a division given as (node, community, size)."""
    member, near = {u: c for u, c, _ in rows}, defaultdict(set)
    assert len(rows) == len(member) and member.keys() == {u for pair in pairs for u in pair}
    for a, b in pairs:
        if member[a] == member[b]:
            near[a].add(b)
            near[b].add(a)
    sizes = Counter(member.values())
    for name, size in sizes.items():
        reached, ahead = {name}, [name]
        while ahead:
            ahead = [v for v in near[ahead.pop()] if v not in reached and not reached.add(v)] + ahead
        assert len(reached) == size and min(reached) == name
    assert all(n == sizes[c] for _, c, n in rows)
    assert modularity(pairs, member) >= 0.95 * modularity(pairs, louvain(pairs))


def test_communities_of_a_busy_node_and_close_groups(spark):
    groups = {(10 * g + i, 10 * g + j) for g in range(1, 13) for i in range(6) for j in range(i + 1, 6)}
    pairs = groups | {(10 * g + 5, 10 * g + 10) for g in range(1, 12)} | {(0, 200 + i) for i in range(60)} | {(0, 10)}
    got = communities(spark.createDataFrame(sorted(pairs), "a long, b long")).collect()
    check_communities(pairs, [tuple(r) for r in got])
    assert communities(spark.createDataFrame([], "a long, b long")).collect() == []


def test_user_communities(spark, small_dir):
    edges = spark.read.parquet(f"{small_dir}/graph_edges.parquet").collect()
    pairs = {tuple(sorted((e.src_id, e.dst_id))) for e in edges
             if (e.label, e.src_label, e.dst_label) == ("Fans", "User", "User") and e.src_id != e.dst_id}
    check_communities(pairs, [tuple(r) for r in people.user_communities(spark, small_dir).collect()])
