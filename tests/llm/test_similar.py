"""Links between similar texts and nearest vectors, against comparing everything with everything."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgestream.llm import similar_texts
from edgestream.llm.similar_texts import connected, least_equal, needed, similarity_classes, unite
from edgestream.llm.vector_search import top_k

from .made import WORD, clashes_kept, corpus, frame, unique


def classes(rows):
    """{id: (least id of its group, texts with its set, other sets linked to its own)}."""
    sets = {}
    for i, text, *_ in rows:
        own = WORD.findall(text or "")
        sets[i] = frozenset(tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))) if own else None
    copies = Counter(s for s in sets.values() if s)
    links = {s: [t for t in copies if t != s and len(s & t) >= 0.8 * len(s | t)] for s in copies}
    out = {}
    for i, s in sets.items():
        group, new = {s}, [s] if s else []
        while new:
            new = [t for x in new for t in links[x] if t not in group and not group.add(t)]
        out[i] = (min(j for j, t in sets.items() if t in group) if s else i, copies[s] if s else 1, len(links[s]) if s else 0)
    return out


def near_copies(n: int) -> list[tuple]:
    """Texts that differ from the first in up to three words each."""
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(n):
        own = list(base)
        for j in range(i % 4):
            own[(i * 13 + j * 31) % 100] = f"x{i}"
        rows.append((2000 + i, " ".join(own), None, None, i))
    return rows


@pytest.mark.parametrize("bucket_sets", [2000, 12])
def test_similar_documents(spark, bucket_sets):
    rows = unique(corpus()) + near_copies(60)
    found = similarity_classes(frame(spark, rows), bucket_sets=bucket_sets)
    assert clashes_kept(found)
    got = found.collect()
    assert {r["doc_id"]: (r["class_id"], r["n_copies"], r["n_links"]) for r in got} == classes(rows)
    assert sorted(r["doc_id"] for r in got if r["first_of_class"]) == sorted({r["class_id"] for r in got})


def test_sets_are_compared_once(spark, monkeypatch):
    """Tokens go only to sets that may be similar, and once where all runs bring the same ones together."""
    common = "one line that a lot of otherwise different texts have in common"
    rows = [(i, f"{common} " + " ".join(f"t{i}w{j}" for j in range(60)), None, None, i) for i in range(60)]
    pair = [f"p{j}" for j in range(400)]
    rows += [(100, " ".join(pair), None, None, 0), (101, " ".join([*pair, "more"]), None, None, 0)]
    compared = spark.sparkContext.accumulator(0)
    compare = similar_texts._compare

    def counted(threshold):
        inner = compare(threshold)

        def run(frame):
            compared.add(len(frame))
            return inner(frame)
        return run
    monkeypatch.setattr(similar_texts, "_compare", counted)
    got = similarity_classes(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_copies"], r["n_links"]) for r in got} == classes(rows)
    assert compared.value == 2


def test_needed_texts(spark):
    texts = spark.range(1000).select(F.col("id").alias("row"), F.col("id").cast("string").alias("text"))
    got = {r["row"] for r in needed(texts, texts.where("row % 50 = 0").select("row")).collect()}
    assert got >= set(range(0, 1000, 50))
    assert len(got) < 30
    assert needed(texts, texts.where("false")).collect() == []


def test_equal_draws_and_groups():
    least = least_equal(0.8, 24, 1e-6)
    missed = [sum(math.comb(24, i) * 0.8 ** i * 0.2 ** (24 - i) for i in range(n)) for n in (least, least + 1)]
    assert missed[0] <= 1e-6 < missed[1]
    group = np.arange(8)
    unite(group, np.array([5, 5, 6, 1]), np.array([3, 2, 7, 1]))
    assert group.tolist() == [0, 1, 2, 2, 4, 2, 6, 6]


def test_odd_ids_and_no_rows(spark):
    rows = corpus()
    got = similarity_classes(frame(spark, rows)).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(r[0] for r in rows)
    assert similarity_classes(frame(spark, [])).collect() == []


def test_connected_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "row long, other long")
    assert {r["row"]: r["group"] for r in connected(links).collect()} == {
        **dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_nearest_vectors(spark):
    # values in eighths, so that many scores tie
    rows = [(i, [((i * k * 37 + k) % 17 - 8) / 8 for k in range(1, 7)]) for i in range(600)]
    rows += [(700, None), (800, [1.0, None, 0, 0, 0, 0]), (900, [math.nan] * 6), (1000, [math.inf] * 6), (None, [1.0] * 6),
             (1100, []), (1200, [0.5] * 4), (1201, [0.25] * 4), (1300, [1e3] * 6)]
    rows = [(i, v and [None if x is None else float(x) for x in v], "x") for i, v in rows]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(4)
    good = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for i, v in good.items():
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in good.items() if j != i and len(w) == len(v))
            want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:10])}
    got = top_k(vectors).collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)
    assert top_k(vectors.where("false")).collect() == []
