"""Proofs of a table's rows, against trees built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from edgestream.llm import manifest

from .made import clashes_kept, corpus, frame


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the siblings before and after its node on each level."""
    places, paths = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for i, place in enumerate(places):
            first = place - place % 16
            run, at = leaves[first:first + 16], place - first
            paths[i].append(("".join(run[:at]), "".join(run[at + 1:])))
            places[i] = place // 16
        leaves = [digest(*leaves[i:i + 16]) for i in range(0, len(leaves), 16)]
    return leaves[0], paths


def proofs(rows):
    """(id, leaf, subroot, root, path) of rows given as (group, id, text)."""
    groups: dict = {}
    for group, i, text in rows:
        written = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, text)]
        groups.setdefault(group, []).append((i is not None, i or 0, digest(*written), i))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[g], key=lambda x: x[:3])]) for g in order]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((str(x[3]), x[2], subroot, root, path + top)
                  for g, (subroot, paths), top in zip(order, trees, tops, strict=True)
                  for x, path in zip(sorted(groups[g], key=lambda x: x[:3]), paths, strict=True))


MANY = [("big", i, "t" * (i % 7)) for i in range(700)] + [(f"g{i}", i, None) for i in range(40)] + [("pair", 1, "a"), ("pair", 1, "a")]
ODD = [(None if len(t or "") % 3 == 0 else f"é{len(t or '') % 5}", i, t) for i, t, *_ in corpus()]


@pytest.mark.parametrize("rows", [MANY, ODD, MANY[:1], MANY[:16], MANY[:17], MANY[699:701]], ids=len)
def test_proofs_equal_trees_in_memory(spark, rows):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "source string, doc_id long, text string, path string, place int")
    leaves = df.withColumn("leaf", manifest.row_hash([F.col("doc_id"), F.col("text")])).repartition(3)
    got = manifest.prove(leaves, "source", "doc_id")
    assert "place" in got.columns
    found = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert all(r["folded"] == r["root"] for r in found)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in found) == proofs(rows)


def test_a_changed_row_fails(spark):
    df = spark.createDataFrame(MANY, "source string, doc_id long, text string").withColumn("leaf", manifest.row_hash([F.col("text")]))
    other = manifest.fold(manifest.row_hash([F.concat("text", F.lit("!"))]), F.col("path"))
    assert manifest.prove(df, "source", "doc_id").where("text is not null").where(other == F.col("root")).isEmpty()


def test_empty_table_and_clashing_columns(spark):
    empty = frame(spark, []).withColumn("leaf", F.lit("x"))
    assert manifest.prove(empty, "row", "doc_id").collect() == []
    assert clashes_kept(manifest.prove(frame(spark, corpus()[:5]).withColumn("leaf", F.lit("x")), "row", "doc_id"))


def test_upper_levels_take_few_partitions(spark, monkeypatch):
    """A tree's upper levels have few nodes, so joins over them need no partition for each part of each level."""
    parts, jump = [], manifest._jump

    def seen(pointers, *rest):
        parts.append(pointers.rdd.getNumPartitions())
        return jump(pointers, *rest)
    monkeypatch.setattr(manifest, "_jump", seen)
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        proofs = manifest.prove(rows, "source", "doc_id")
        assert proofs.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 600
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts == [1]
