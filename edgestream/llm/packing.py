"""Packing documents into sequences of fixed length, best fit first.

Documents of equal length are alike for packing, so the sweeps work on counts: how many
documents have each length, how many sequences each gap.  Each superstep takes the longest
documents left; the smallest gaps that hold them are filled first, and what stays opens new
sequences; the gaps are updated for the next one.  There are at most as many lengths as a
sequence has tokens, so this table is small however many documents there are.  Which of them
takes which place is settled on the cluster by their rank among documents of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from . import tokens
from .frames import free_name, table

#: A run of places: documents of one length with ranks from ``rank`` on go, ``per`` to a sequence,
#: into sequences from ``sequence`` on, starting ``offset`` tokens into them.
PLACES = ("length", "rank", "sequence", "per", "offset")


def fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for all documents, given how many there are of each length up to ``size``."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, how many)
    places: list[tuple[int, int, int, int, int]] = []
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for gap in sorted(g for g in gaps if g >= length):
            per = gap // length
            runs = gaps.pop(gap)
            while runs and left:
                first, n = runs.pop()
                used = min(n, max(1, left // per))
                here = per if left >= per else left
                if used < n:
                    runs.append((first + used, n - used))
                places.append((length, rank, first, here, size - gap))
                gaps.setdefault(gap - here * length, []).append((first, used))
                rank, left = rank + used * here, left - used * here
            if runs:
                gaps.setdefault(gap, []).extend(runs)
            if not left:
                break
        per = size // length
        for n, here in ((left // per, per), (1, left % per)):
            if n and here:
                places.append((length, rank, opened, here, 0))
                gaps.setdefault(size - here * length, []).append((opened, n))
                rank, opened = rank + n * here, opened + n
        gaps.pop(0, None)
    return np.array(sorted(places), np.int64).reshape(-1, len(PLACES))


PIECE = "piece int, start long, length long, ids_crc32 long"
OWN = "part int, local_rank long"


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every worker can read; it must drop
    white space, so that words can be encoded apart.  Every document ends with ``end_id``, so
    a null or empty text is one token.  Documents longer than a sequence are cut into full
    pieces and a rest; no other is cut.  Returns one row per piece: the id (null and repeated
    ids are kept), ``piece``, ``start`` and ``length`` in the document's ids, ``ids_crc32``,
    ``sequence_id`` and ``offset`` there.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind = docs.schema[id_col].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, words = np.zeros(size + 1, np.int64), tokens.words(tokenizer)
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            for i, found in enumerate(words.encode(batch.column(1))):
                ids = np.append(found, np.uint32(end_id))
                for at in range(0, len(ids), size):
                    own = ids[at:at + size]
                    rows.append((i, at // size, at, len(own), zlib.crc32(own.astype("<u4").tobytes()), part, seen[len(own)]))
                    seen[len(own)] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            out = table(dict(zip(("piece", "start", "length", "ids_crc32", "part", "local_rank"), columns[1:], strict=True)),
                        f"{PIECE}, {OWN}")
            ids = batch.column(0).take(pa.array(columns[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *out.columns], ["id", *out.schema.names])
    pieces = docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        cut, f"id {kind.simpleString()}, {PIECE}, {OWN}").checkpoint()
    # ranks among pieces of one length: the rank within the task, after all earlier tasks
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = fit(totals, size)  # one count for each length: at most ``size`` rows
    shared = spark.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = (runs[:, 0] << 48) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            run = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            i = rank - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names[:-2]), pa.array(run[:, 2] + i // run[:, 3]),
                 pa.array(run[:, 4] + i % run[:, 3] * length)], names)
    names = ["id", *(x.split()[0] for x in PIECE.split(", ")), "sequence_id", "offset"]
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("local_rank") + F.col("before"))
    packed = ranked.select(*names[:-2], "rank").mapInArrow(
        place, f"id {kind.simpleString()}, {PIECE}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
