"""Lines, byte strings and word passages that repeat, against direct searches of small tables."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgestream.llm import suffix_dedup
from edgestream.llm.frames import join_groups
from edgestream.llm.line_dedup import drop_repeated_lines
from edgestream.llm.passage_dedup import drop_repeated_passages
from edgestream.llm.similar_texts import similarity_classes
from edgestream.llm.suffix_dedup import drop_repeated_strings

from .made import WORD, clashes_kept, corpus, frame, unique

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
LOWER = {i: i + 32 for i in range(65, 91)}


def lines_left(rows):
    """{id: (text, lines, dropped)} by looking at every line."""
    holders = defaultdict(set)
    keys = {r[0]: [x.strip(BLANKS).translate(LOWER) for x in (r[1] or "").split("\n")] for r in rows}
    for i, own in keys.items():
        for key in own:
            if len(key) >= 40:
                holders[key].add(i)
    out = {}
    for i, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x, k in zip(own, keys[i], strict=True) if len(holders[k]) < 5 or max(holders[k]) == i]
        out[i] = "\n".join(kept), len(own), len(own) - len(kept)
    return out


def test_repeated_lines(spark):
    rows = unique(corpus())
    found = drop_repeated_lines(frame(spark, rows))
    assert clashes_kept(found)
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()}
    assert got == lines_left(rows)
    assert sum(x[2] for x in got.values()) > 20


def covered_bytes(texts: list[bytes], width: int) -> list[set[int]]:
    seen = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
    return [{j for i in range(len(t) - width + 1) if seen[t[i:i + width]] > 1 for j in range(i, i + width)}
            for t in texts]


@pytest.mark.parametrize(("width", "gram", "hot"), [(200, 32, 20_000), (40, 8, 20_000), (200, 32, 1), (40, 8, 2)])
def test_repeated_strings(spark, monkeypatch, width, gram, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_PATHS", hot)
    rows = [r for r in corpus(2, 60) if r[0] is not None or r[1]]
    found = drop_repeated_strings(frame(spark, rows), width=width, gram=gram)
    assert clashes_kept(found)
    texts = [(r[1] or "").encode() for r in rows]
    want = Counter()
    for r, data, gone in zip(rows, texts, covered_bytes(texts, width), strict=True):
        spans = sum(i - 1 not in gone for i in gone)
        want[r[0], bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), spans] += 1
    got = Counter((r["doc_id"], bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in found.collect())
    assert got == want
    assert sum(x[3] for x in got) > 1000


def test_common_passage_in_different_texts_is_not_merged_in_one_task(spark, monkeypatch):
    def merge(runs):
        raise AssertionError("suffixes of a common passage were sent to a merge")
    monkeypatch.setattr(suffix_dedup, "HOT_PATHS", 1)
    monkeypatch.setattr(suffix_dedup, "LoserTree", merge)
    pick = random.Random(5)
    passage, *around = ("".join(pick.choices("abcdefgh ", k=400)) for _ in range(81))
    rows = [(i, around[2 * i] + "<" + passage + ">" + around[2 * i + 1], None, None, i) for i in range(40)]
    got = {r["doc_id"]: r["n_removed"] for r in drop_repeated_strings(frame(spark, rows)).collect()}
    assert got == {i: len(gone) for i, gone in enumerate(covered_bytes([r[1].encode() for r in rows], 200))}
    assert min(got.values()) >= 402


def passages_left(rows, width=20):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        own = WORD.findall(text or "")
        gone = set()
        for at in range(len(own) - width + 1):
            window = tuple(own[at:at + width])
            if window in seen:
                gone.update(range(at, at + width))
            seen.add(window)
        out[i] = " ".join(w for j, w in enumerate(own) if j not in gone), len(own), len(gone)
    return out


@pytest.mark.parametrize("seed", [1, 3])
def test_repeated_passages(spark, seed):
    rows = unique(corpus(seed))
    found = drop_repeated_passages(frame(spark, rows))
    assert clashes_kept(found)
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found.collect()}
    assert got == passages_left(rows)
    assert sum(x[2] for x in got.values()) > 500


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_strings, drop_repeated_passages])
def test_null_and_repeated_ids_and_no_rows(spark, operator):
    rows = corpus()
    assert Counter(r["doc_id"] for r in operator(frame(spark, rows)).collect()) == Counter(r[0] for r in rows)
    assert operator(frame(spark, [])).collect() == []


def test_groups_joined_with_common_and_rare_keys(spark):
    keys = [0] * 1000 + [i // 2 for i in range(2, 2002)] + list(range(5000, 5100))
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, row long")
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("row").alias("last")).where("n > 1")
    found = join_groups(rows, groups, ["key"], F.xxhash64("row"))
    n, last = Counter(keys), {k: i for i, k in enumerate(keys)}
    assert found.columns == ["key", "row", "n", "last"]
    assert sorted(map(tuple, found.collect())) == sorted((k, i, n[k], last[k]) for i, k in enumerate(keys) if n[k] > 1)


@pytest.mark.parametrize("unique_ids", [True, False])
@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_strings, drop_repeated_passages, similarity_classes])
def test_table_cut_differently_in_later_passes(spark, scratch, operator, unique_ids):
    rows = unique(corpus()) if unique_ids else corpus()
    frame(spark, rows, 6).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "1")
        want = Counter(map(str, operator(docs).collect()))
        found = operator(spark.read.parquet(f"{scratch}/docs"))
        spark.conf.set(setting, "6")
        assert Counter(map(str, found.collect())) == want
    finally:
        spark.conf.unset(setting)
