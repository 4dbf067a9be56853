"""Packing documents into full sequences of nearly equal training cost.

A piece of n tokens costs n for the layers that see each token alone, and n squared, at a lower
rate, for attention.  Documents are placed in descending length, each into the sequence of
lowest cost that has room for it.  Only when no sequence has room for a whole document is it cut.
The sequences are as many as the tokens fill: full ones, and for the rest sequences whose lengths
are powers of two, so that none needs padding.

Documents of equal length cost the same, so who goes where is settled for counts: how many
documents have each length, how many sequences each cost and room.  There are at most as many
lengths as a sequence has tokens, however many documents there are.  Each document then finds its
place by its rank among those of its length.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir
from . import tokens
from .frames import table


class Run(NamedTuple):
    """Where equally long documents go, one to a sequence, from ``rank`` and ``sequence`` on."""
    length: int
    start: int  # in the document: above 0 where an earlier part of it went elsewhere
    rank: int
    taken: int  # tokens from ``start`` on
    sequence: int
    offset: int


def balance(counts: dict[int, int], size: int, width: int) -> list[Run]:
    """Places for all documents, given how many there are of each length up to ``size``.

    ``width`` is the model's hidden size: attention over n tokens costs n / (6 * width) of what
    the other layers cost for them.
    """
    total = sum(length * n for length, n in counts.items())
    open_: list[tuple[int, int, int]] = []  # (cost, room, capacity) of sequences with enough room
    narrow: dict[int, set[tuple[int, int, int]]] = defaultdict(set)  # those with less, by room
    members: dict[tuple[int, int, int], list[tuple[int, int]]] = {}  # their (first sequence, number)
    items: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # (length, start, rank, number)
    for length, n in counts.items():
        items[length].append((length, 0, 0, n))
    runs: list[Run] = []

    def add(state: tuple[int, int, int], first: int, n: int, length: int) -> None:
        if state[1] and state not in members:
            if state[1] >= length:
                heapq.heappush(open_, state)
            else:
                narrow[state[1]].add(state)
        if state[1]:
            members.setdefault(state, []).append((first, n))

    def place(state: tuple[int, int, int], item: tuple[int, int, int, int], taken: int, length: int) -> int:
        """Put ``taken`` tokens of as many items as one run of sequences takes; returns how many."""
        cost, room, capacity = state
        first, n = members[state].pop()
        of, start, rank, left = item
        used = min(n, left)
        if used < n:
            members[state].append((first + used, n - used))
        runs.append(Run(of, start, rank, taken, first, capacity - room))
        add((cost + taken * (6 * width + taken), room - taken, capacity), first, used, length)
        return used

    if total >= size:
        add((0, size, size), 0, total // size, size)
    rest, sequence = total % size, total // size
    for bit in reversed(range(size.bit_length())):
        if rest >> bit & 1:
            add((0, 1 << bit, 1 << bit), sequence, 1, size)
            sequence += 1
    for length in range(size, 0, -1):
        for state in sorted(narrow.pop(length, ())):
            heapq.heappush(open_, state)
        for of, start, rank, left in items.pop(length, ()):
            while left:
                while open_ and (not members.get(open_[0])):
                    members.pop(heapq.heappop(open_), None)
                if open_:
                    used = place(open_[0], (of, start, rank, left), length, length)
                else:  # cut: fill up the sequences with most room, and go on with what is left
                    room = max(r for r, states in narrow.items() if states)
                    state = min(narrow[room])
                    used = place(state, (of, start, rank, left), room, length)
                    items[length - room].append((of, start + room, rank, used))
                    if not members[state]:
                        del members[state]
                        narrow[room].discard(state)
                rank, left = rank + used, left - used
    return runs


ENCODED = "tokens long, part int, full_rank long, rest_rank long, ids binary"
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_balanced(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, width: int = 1024,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all documents into full sequences of ``size`` tokens of like cost.

    ``tokenizer`` is the path of a byte-level tokenizer file that every worker can read.  Every
    document ends with ``end_id``, so a null or empty text is one token.  Returns one row per piece:
    the id (null and repeated ids are kept, each row being a document of its own), ``start`` and
    ``length`` in the document's ids, ``doc_tokens``, ``sequence_id``, ``offset`` there, and the
    piece's ``ids`` (little-endian unsigned 32-bit integers).  The last few sequences may be shorter;
    their lengths are powers of two.  An empty table gives no rows.

    The ids are written to the shared folder once and placed from there.
    """
    spark = docs.sparkSession
    root = job_dir(spark, "balanced_packing")
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokens.byte_level(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in ("tokens", "full_rank", "rest_rank", "ids")}
            for text in batch.column(1).to_pylist():
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id))
                full, rest = divmod(len(ids), size)
                for name, value in zip(columns, (len(ids), seen[size], seen[rest], ids.astype("<u4").tobytes()), strict=True):
                    columns[name].append(value)
                seen[size] += full
                seen[rest] += rest > 0
            new = table(columns | {"part": np.full(len(batch), part, np.int32)}, ENCODED)
            yield pa.RecordBatch.from_arrays([batch.column(0), *new.columns], ["id", *new.schema.names])
    (docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(encode, f"id {kind}, {ENCODED}")
     .write.option("compression", "zstd").parquet(f"{root}/encoded"))
    encoded = spark.read.parquet(f"{root}/encoded")
    # ranks among pieces of one length: the rank within the task, after all earlier tasks
    rest = (F.col("tokens") % size).alias("length")
    lengths = encoded.select("part", F.inline(F.array(
        F.struct(F.lit(size).cast("long").alias("length"), F.floor(F.col("tokens") / size).alias("n")),
        F.struct(rest, F.lit(1).cast("long").alias("n"))))).where("n > 0 and length > 0")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (lengths.groupBy("part", "length").agg(F.sum("n").alias("n"))
     .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{root}/counts"))
    counts = spark.read.parquet(f"{root}/counts")  # a stored table's size tells Spark whether to broadcast it
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(balance(totals, size, width))  # of one count for each length

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_start = defaultdict(list)
        for run in sorted(runs.value):
            by_start[run.length, run.start].append(run)
        ranks = {key: [run.rank for run in own] for key, own in by_start.items()}
        for batch in batches:
            rows: list[tuple] = []
            for i, (n, full, rest, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(1, 5)), strict=True)):
                for at in range(0, n, size):
                    length, start = min(size, n - at), 0
                    rank = full + at // size if length == size else rest
                    while start < length:
                        key = length, start
                        run = by_start[key][bisect_right(ranks[key], rank) - 1]
                        a = at + start
                        rows.append((i, a, run.taken, n, run.sequence + rank - run.rank, run.offset, ids[4 * a:4 * (a + run.taken)]))
                        start += run.taken
            columns = list(zip(*rows, strict=True)) or [()] * 7
            names = [x.split()[0] for x in PIECES.split(", ")]
            out = table(dict(zip(names, columns[1:], strict=True)), PIECES)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0], pa.int64())), *out.columns], ["id", *names])
    full_before = counts.where(F.col("length") == size).select("part", F.col("before").alias("full_before"))
    rest_before = counts.select("part", "length", F.col("before").alias("rest_before"))
    ranked = (encoded.withColumn("length", rest).join(full_before, "part", "left").join(rest_before, ["part", "length"], "left")
              .select("id", "tokens", F.expr("full_rank + full_before"), F.expr("rest_rank + rest_before"), "ids"))
    return ranked.mapInArrow(place, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)
