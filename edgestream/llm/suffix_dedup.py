"""Removing byte strings that occur more than once, by a distributed merge sort of suffixes.

Only suffixes that can matter are sorted.  The windows of ``width`` bytes are joined into paths
that share an anchor (see ``flat_texts.paths``).  A path whose anchor is unique holds no
repeat; paths that are equal as a whole are settled by their count.  For the rest, each task
sorts the suffixes that start at the anchors and sends them as front-coded runs: every suffix
as the length of the prefix it shares with the one before, and the bytes after it.  The
receiving task merges the runs with a loser tree that compares only what follows the prefixes
known to be equal.  The common prefixes in sorted order, with those of the reversed text before
the anchors, show which windows are equal.

An anchor in a passage that very many documents share has a path of its own in nearly each of
them, as the text around the passage differs.  Its windows are not sorted but counted by hash,
which adds up equal ones before they are sent (see ``count_windows``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .flat_texts import RangeHash, U, covered, parts, paths
from .frames import join_groups, map_documents, numbered, table

PATH = "row long, start int, windows int, anchor int, anchor_hash long, path_hash long"
RUN = "slice long, prefixes binary, rests binary, befores binary, row binary, start binary, windows binary, anchor binary"
#: The windows of an anchor with more different paths than this are counted instead of sorted.
HOT_PATHS = 20_000
#: Windows of one path that are compared as a whole first.
BAND = 32
BANDS = "middle long, whole long, row long, start int, windows int, hashes array<long>"


def read_paths(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Paths of all documents; ``texts`` has row and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, bounds in parts(batch.column(1)):
                found = paths(data.astype(U) + U(1), bounds, width, gram)
                yield table({"row": rows[first + found["document"]], "anchor_hash": found["anchor_hash"],
                             "path_hash": found["path_hash"], **{k: found[k].astype(np.int32) for k in (
                                 "start", "windows", "anchor")}}, PATH)
    return texts.mapInArrow(run, PATH)


def shared_prefixes(strings: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of a sorted byte matrix shares with the one before."""
    out = np.zeros(len(strings), np.int64)
    if len(strings) > 1:
        differ = strings[1:] != strings[:-1]
        out[1:] = np.where(differ.any(1), differ.argmax(1), strings.shape[1])
    return out


def byte_order(strings: np.ndarray) -> np.ndarray:
    """Order that sorts the rows of a byte matrix."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, :strings.shape[1]] = strings
    return np.lexsort(padded.view(">u8").astype(U).T[::-1])


def front_code(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as shared prefix lengths and the bytes after them."""
    shared = shared_prefixes(strings)
    rest = np.arange(strings.shape[1]) >= shared[:, None]
    return shared.astype(np.uint16).tobytes(), strings[rest].tobytes()


def decode_run(prefixes: bytes, rests: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """(shared prefix length, string) of a front-coded run."""
    last, at = b"", 0
    for shared in np.frombuffer(prefixes, np.uint16).tolist():
        last = last[:shared] + rests[at:at + width - shared]
        at += width - shared
        yield shared, last


def first_difference(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings of equal length, given a known part of it."""
    x = int.from_bytes(a[known:], "big") ^ int.from_bytes(b[known:], "big")
    return len(a) - -(-x.bit_length() // 8)


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there.

    For each run's next string the tree knows how much of it agrees with the last string put
    out.  Of two such strings, the one that agrees further comes first; only if they agree
    equally far are they compared, from there on.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes]]]):
        self.runs = runs
        self.size = 1 << max(0, (len(runs) - 1).bit_length())
        self.heads: list[bytes | None] = [None] * self.size
        self.shared = [0] * self.size
        self.losers = [0] * self.size
        for i, run in enumerate(runs):
            self.heads[i] = next(run, (0, None))[1]
        self.winner = self._play(1)

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._match(self._play(2 * node), self._play(2 * node + 1))
        return winner

    def _match(self, i: int, j: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length then refers to the winner."""
        a, b = self.heads[i], self.heads[j]
        if b is None:
            return i, j
        if a is None:
            return j, i
        if self.shared[i] != self.shared[j]:
            return (i, j) if self.shared[i] > self.shared[j] else (j, i)
        common = first_difference(a, b, self.shared[i])
        if common == len(a) or a[common] < b[common]:
            self.shared[j] = common
            return i, j
        self.shared[i] = common
        return j, i

    def __iter__(self) -> Iterator[tuple[int, int, bytes]]:
        """(run, prefix shared with the string before, string) in sorted order."""
        while (string := self.heads[self.winner]) is not None:
            i = self.winner
            yield i, self.shared[i], string
            self.shared[i], self.heads[i] = next(self.runs[i], (0, None))
            node = (i + self.size) // 2
            while node:
                i, self.losers[node] = self._match(i, self.losers[node])
                node //= 2
            self.winner = i


def equal_windows(after: np.ndarray, order: np.ndarray, before: np.ndarray, anchor: np.ndarray,
                  windows: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, items) for windows that start ``offset`` bytes before the anchor and repeat.

    ``after`` holds the shared prefixes of the suffixes in sorted order, ``order`` the items in
    that order, ``before`` the reversed bytes before each anchor.
    """
    n = len(order)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    back = byte_order(before)
    back_shared = shared_prefixes(before[back])
    back_place = np.empty(n, np.int64)
    back_place[back] = np.arange(n)
    for offset in range(int(anchor.max()) + 1):
        own = np.flatnonzero((anchor >= offset) & (anchor - windows < offset))
        if len(own) > 1:
            right = np.cumsum(after < width - offset)[place[own]]
            left = np.cumsum(back_shared < offset)[back_place[own]] if offset else 0
            _, which, counts = np.unique(right * (n + 1) + left, return_inverse=True, return_counts=True)
            if len(hit := own[counts[which] > 1]):
                yield offset, hit


def _runs(texts: DataFrame, width: int, gram: int, slices: int) -> DataFrame:
    """Front-coded runs of the suffixes at the anchors of chosen paths, one for each slice."""
    reach = width - gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_pylist()
            items = []
            for row, text, asked in zip(rows, batch.column("text").to_pylist(), batch.column("paths").to_pylist(), strict=True):
                data = bytes(reach) + text.encode() + bytes(width)
                for p in asked:
                    at = p["start"] + p["anchor"] + reach
                    items.append((row, data[at:at + width], data[at - reach:at][::-1], p["anchor_hash"] % slices,
                                  p["start"], p["windows"], p["anchor"]))
            if not items:
                continue
            row, after, before, part, start, windows, anchor = zip(*items, strict=True)
            after = np.frombuffer(b"".join(after), np.uint8).reshape(-1, width)
            before = np.frombuffer(b"".join(before), np.uint8).reshape(-1, reach)
            numbers = {"row": row, "start": start, "windows": windows, "anchor": anchor}
            numbers = {k: np.array(v, np.int64) for k, v in numbers.items()}
            part = np.array(part)
            order = byte_order(after)
            order = order[np.argsort(part[order], kind="stable")]
            out: dict[str, list] = {x.split()[0]: [] for x in RUN.split(", ")}
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                prefixes, rests = front_code(after[own])
                for k, v in {"slice": int(part[own[0]]), "prefixes": prefixes, "rests": rests, "befores": before[own].tobytes(),
                             **{k: v[own].tobytes() for k, v in numbers.items()}}.items():
                    out[k].append(v)
            yield table(out, RUN)
    return texts.mapInArrow(run, RUN)


def _bands(texts: DataFrame, width: int) -> DataFrame:
    """Chosen paths in bands, with hashes of the text that all windows of a band share (``middle``),
    of all its text (``whole``) and of each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chosen = batch.column("row").to_pylist(), batch.column("paths").to_pylist()
            for first, data, bounds in parts(batch.column("text")):
                found = []
                for i, base in enumerate(bounds[:-1].tolist()):
                    for p in chosen[first + i]:
                        start, windows, anchor = p["start"], p["windows"], p["anchor"]
                        while windows:
                            low = anchor // BAND * BAND  # offsets from the anchor: low .. low + BAND - 1
                            n = min(windows, anchor - low + 1)
                            found.append((rows[first + i], start, n, base + start, base + start + anchor - low))
                            start, windows, anchor = start + n, windows - n, anchor - n
                if not found:
                    continue
                row, start, n, at, middle = np.array(found, np.int64).T
                hashes = RangeHash(data.astype(U) + U(1))
                each = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield table({"middle": hashes.of(middle, np.maximum(middle, middle + width - BAND + 1)).view(np.int64),
                             "whole": hashes.of(at, at + n + width - 1).view(np.int64),
                             "row": row, "start": start.astype(np.int32), "windows": n.astype(np.int32),
                             "hashes": np.split(hashes.of(each, each + width).view(np.int64), np.cumsum(n)[:-1])}, BANDS)
    return texts.mapInArrow(run, BANDS)


def count_windows(texts: DataFrame, width: int) -> DataFrame:
    """Windows that repeat (row, start, windows) among the ``paths`` of ``texts``.

    Bands that are equal as a whole are settled by their count.  One of each kind is then split
    into single windows if another kind has the same middle, as equal windows have.  Both counts
    are aggregated before they are sent, so the copies of a passage never meet in one task.
    """
    anywhere = F.xxhash64("row", "start")
    bands = _bands(texts, width).checkpoint()
    kinds = bands.groupBy("whole", "middle").agg(
        F.min(F.struct("row", "start", "hashes")).alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    copied = kinds.where("n > 1").select("whole", "middle", "n")
    copies = join_groups(bands.drop("hashes"), copied, ["whole", "middle"], anywhere).select("row", "start", "windows")
    forks = kinds.groupBy("middle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    single = (join_groups(kinds.select("middle", "first.*"), forks, ["middle"], anywhere)
              .select("middle", "row", "start", F.posexplode("hashes").alias("step", "hash"))
              .select("hash", "middle", "row", (F.col("start") + F.col("step")).alias("start")))
    again = single.groupBy("hash", "middle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return copies.union(join_groups(single, again, ["hash", "middle"], anywhere).select("row", "start", F.lit(1)))


def drop_repeated_strings(docs: DataFrame, text_col: str = "text", width: int = 200, gram: int = 32) -> DataFrame:
    """Remove every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    Texts count as UTF-8 bytes; a string may repeat in the same document, overlapping itself,
    but never runs across documents.  All copies are removed, the first included.  Texts are
    judged as given.  Returns all columns, with ``kept`` (the bytes left, binary, since a
    character may be cut), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs of removed
    bytes); columns of those names are replaced.  A null text is empty.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs, row = numbered(docs)
    texts = docs.select(F.col(row).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    all_paths = read_paths(texts, width, gram)
    again = all_paths.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    anywhere = F.xxhash64("row", "start")
    repeated = join_groups(all_paths, again, ["anchor_hash"], anywhere).drop("n").checkpoint()
    same = repeated.groupBy("anchor_hash", "path_hash").agg(
        F.min(F.struct("row", "start", "windows", "anchor")).alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    copied = same.where("n > 1").select("anchor_hash", "path_hash", "n")
    copies = join_groups(repeated, copied, ["anchor_hash", "path_hash"], anywhere).select("row", "start", "windows")
    forks = same.groupBy("anchor_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    asked = join_groups(same.select("anchor_hash", "first.*"), forks, ["anchor_hash"], anywhere).checkpoint()
    hot, sorted_ = asked.where(F.col("n") > HOT_PATHS), asked.where(F.col("n") <= HOT_PATHS)
    if not hot.isEmpty():
        copies = copies.union(count_windows(texts.join(_by_row(hot), "row"), width))
    # slices of some ten thousand suffixes
    slices = max(1, sorted_.count() // 10_000)

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        tree = LoserTree([decode_run(p, r, width) for p, r in zip(frame["prefixes"], frame["rests"], strict=True)])
        sizes = frame["prefixes"].str.len().to_numpy() // 2
        taken = (np.cumsum(sizes) - sizes).tolist()
        order, after = np.zeros(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.int64)
        for i, (run, shared, _) in enumerate(tree):
            order[i], after[i] = taken[run], shared
            taken[run] += 1
        rows, start, windows, anchor = (np.frombuffer(b"".join(frame[k]), np.int64) for k in ("row", "start", "windows", "anchor"))
        before = np.frombuffer(b"".join(frame["befores"]), np.uint8).reshape(-1, width - gram)
        found = list(equal_windows(after, order, before, anchor, windows, width))
        if not found:
            return pd.DataFrame({"row": [], "start": [], "windows": []}).astype(np.int64)
        items = np.concatenate([x for _, x in found])
        at = (start + anchor)[items] - np.concatenate([np.full(len(x), offset) for offset, x in found])
        order = np.lexsort((at, rows[items]))  # consecutive windows as one range
        items, at = items[order], at[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(rows[items]) != 0)]))
        return pd.DataFrame({"row": rows[items[new]], "start": at[new], "windows": np.diff(np.append(new, len(at)))})
    runs = _runs(texts.join(_by_row(sorted_), "row"), width, gram, slices)
    equal = runs.groupBy("slice").applyInPandas(merge, "row long, start int, windows int")
    drops = copies.union(equal).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    return _without(docs, drops, row, text_col, width)


def _by_row(asked: DataFrame) -> DataFrame:
    return asked.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "anchor_hash")).alias("paths"))


def _without(docs: DataFrame, drops: DataFrame, row: str, text_col: str, width: int) -> DataFrame:
    a, b = row + "a", row + "b"
    drops = drops.select(F.col("row").alias(row), F.col("starts").alias(a), F.col("windows").alias(b))

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for text, starts, windows in zip(*(batch.column(c).to_pylist() for c in (text_col, a, b)), strict=True):
            kept = data = (text or "").encode()
            spans = 0
            if starts:
                at = np.array(starts)
                gone = covered(at, at + np.array(windows) + width - 1, len(data))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            for k, v in zip(out, (kept, len(data), len(data) - len(kept), spans), strict=True):
                out[k].append(v)
        return out
    return map_documents(docs.join(drops, row, "left"), cut,
                         {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}, (row, a, b))
