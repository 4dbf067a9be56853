"""Dropping lines that many documents repeat.

Two Bloom filters find the lines worth looking at.  The hashes of all long lines are dealt out
by value; each task notes those it has seen in a once-seen filter and passes on those that it
meets again.  These fill the twice-seen filter, which has a fixed greatest size and goes to all
tasks.  Only lines that it holds are shuffled with a 128-bit digest, which confirms them,
counts their documents and picks the one that keeps them.  A filter that is too full lets more
lines through to that step and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .frames import join_groups, map_documents, numbered, table

BLANKS = " \t\n\v\f\r"
#: Greatest size of the twice-seen filter: 2**28 bits, 32 MB.
FILTER_BITS = 28
BLOCK_BITS = 15


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line, a digest of its key, or none if the key is too short."""
    out: list[bytes | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(BLANKS) if len(line) >= min_chars else ""
        out.append(xxhash.xxh3_128_digest(key.encode().lower())
                   if len(key) >= min_chars else None)
    return out


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


class Bloom:
    """A Bloom filter with two probes, on numpy arrays of 64-bit hashes."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64((1 << bits) - 1)
        self.data = np.zeros(1 << (bits - 3), np.uint8) if data is None else data

    def probes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = hashes.view(np.uint64)
        return h & self.mask, (h >> np.uint64(34)) * np.uint64(0x9E3779B1) & self.mask

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        a, b = ((self.data[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1
                for p in self.probes(hashes))
        return (a & b).astype(bool)

    def add(self, hashes: np.ndarray) -> None:
        for p in self.probes(hashes):
            np.bitwise_or.at(self.data, p >> np.uint64(3),
                             np.left_shift(1, (p & np.uint64(7)).astype(np.uint8)).astype(np.uint8))


def _seen_again(lines: DataFrame) -> DataFrame:
    """Hashes that occur twice or more, with few others; ``lines`` has hash and often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = Bloom(27)
        for batch in batches:
            hashes, often = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            order = np.argsort(hashes, kind="stable")
            equal = np.zeros(len(hashes), bool)
            equal[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            again = np.unique(hashes[once.holds(hashes) | often | equal])
            once.add(hashes)
            yield table({"hash": again}, "hash long")
    return lines.repartition("hash").mapInArrow(run, "hash long")


def _twice_seen(spark, again: DataFrame):
    """The twice-seen filter of the given hashes, broadcast; its size has a fixed bound."""
    n = again.count()
    bits = min(FILTER_BITS, max(BLOCK_BITS + 3, int(16 * n).bit_length()))
    mask = (1 << bits) - 1
    first = F.col("hash").bitwiseAND(F.lit(mask))
    second = (F.shiftrightunsigned("hash", 34) * F.lit(0x9E3779B1)).bitwiseAND(F.lit(mask))
    words = (again.select(F.explode(F.array(first, second)).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("value")))
    blocks = (words.groupBy(F.shiftright("word", 9).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("word", "value"))).alias("words")))
    data = np.zeros(1 << (bits - 6), np.int64)
    for block in blocks.toLocalIterator():
        for word, value in block["words"]:
            data[word] = value
    return bits, spark.sparkContext.broadcast(data.tobytes())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop the lines that at least ``min_docs`` documents hold from all but the last of them.

    A line's key is the line without white space at both ends and with A-Z in lower case; keys
    of fewer than ``min_chars`` characters never count.  The document with the largest id keeps
    its lines (null ids are smallest; of rows with one id, the last read).  A null text is one
    empty line and becomes an empty text.  Returns all columns of ``docs`` with the new text,
    ``n_lines`` (before) and ``n_dropped``; columns of those names are replaced.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs, row = numbered(docs, id_col)
    texts = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [d[:8] for text in batch.column(0).to_pylist()
                     for d in set(line_digests(text, min_chars)) if d]
            values, counts = np.unique(np.frombuffer(b"".join(found), np.int64), return_counts=True)
            yield table({"hash": values, "often": counts > 1}, "hash long, often boolean")
    lines = texts.select("text").mapInArrow(hashes, "hash long, often boolean")
    again = _seen_again(lines).checkpoint()
    bits, twice = _twice_seen(spark, again)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bloom = Bloom(bits, np.frombuffer(twice.value, np.uint8))
        for batch in batches:
            rows = batch.column(0).to_pylist()
            own = [(r, d) for r, text in zip(rows, batch.column(2).to_pylist(), strict=True)
                   for d in set(line_digests(text, min_chars)) if d]
            half = _halves([d for _, d in own])
            ids = dict(zip(rows, batch.column(1).to_pylist(), strict=True))
            keep = np.flatnonzero(bloom.holds(np.ascontiguousarray(half[:, 0])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(half[keep, 0]), pa.array(half[keep, 1]),
                 pa.array([own[i][0] for i in keep], pa.int64()),
                 pa.array([ids[own[i][0]] for i in keep], batch.column(1).type)],
                ["a", "b", "row", "id"])
    kind = texts.schema["id"].dataType.simpleString()
    suspected = texts.mapInArrow(suspects, f"a long, b long, row long, id {kind}").checkpoint()
    common = (suspected.groupBy("a", "b")
              .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "row")).alias("last"))
              .where(F.col("n") >= min_docs).select("a", "b", "n", F.col("last.row").alias("last")).checkpoint())
    drops = (join_groups(suspected, common, ["a", "b"], F.xxhash64("row")).where("row != last")
             .groupBy("row").agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b")))
    a, b = (row + x for x in "ab")
    drops = drops.select(F.col("row").alias(row), F.col("a").alias(a), F.col("b").alias(b))

    def rewrite(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {text_col: [], "n_lines": [], "n_dropped": []}
        for text, x, y in zip(*(batch.column(c).to_pylist() for c in (text_col, a, b)), strict=True):
            kept = all_lines = (text or "").split("\n")
            if x:
                gone = {p.to_bytes(8, "little", signed=True) + q.to_bytes(8, "little", signed=True)
                        for p, q in zip(x, y, strict=True)}
                kept = [line for line, d in zip(all_lines, line_digests(text, min_chars), strict=True)
                        if d not in gone]
            out[text_col].append("\n".join(kept))
            out["n_lines"].append(len(all_lines))
            out["n_dropped"].append(len(all_lines) - len(kept))
        return out
    return map_documents(docs.join(drops, row, "left"), rewrite,
                         {text_col: "string", "n_lines": "long", "n_dropped": "long"}, (row, a, b))
