"""Linking documents whose word shingles overlap, by a chosen-path join.

A run of the join sends every set to the bucket of one token drawn from it: the least of its
tokens in an order that the run draws at random.  Two sets draw the same token with a
probability that is their Jaccard similarity.  Buckets that are too large are split by further
drawn tokens.  Small ones are divided into groups of sets that may be similar, judged by their
sizes and by how many of their drawn tokens are equal; only these groups are compared pair by
pair with exact similarities, and only if no earlier run has brought the same sets together.
Runs are repeated until a pair at the threshold is found with the wanted probability; runs in
which buckets were split count for less, so more follow for the sets in them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .flat_texts import BASE, RangeHash, U, mix, parts, word_hashes, words
from .frames import map_documents, numbered, table

#: Most sets, and most tokens, of a bucket that is compared pair by pair in one task.
BUCKET_SETS, BUCKET_TOKENS = 2000, 8_000_000
#: Splits of a bucket in one run; larger ones are then compared in tiles.
SPLITS = 3
#: Slots of the marks that tell which texts are needed; 64 of them are one row, sent to all tasks.
SLOTS = 1 << 24
#: Sets, on average, whose buckets are divided in one call.
CALL_SETS = 20_000
#: Share of the pairs that may be missed which dividing buckets may miss; the runs have the rest.
DIVIDING = 0.01
SET = "row long, size int, set_a long, set_b long, draws binary, sketch binary"


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all documents, each document's sorted without repeats, and their bounds.

    A text of fewer words than ``size`` has one shingle of all its words, or none.
    """
    starts, ends, own = words(data, bounds)
    n = np.diff(own)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    document = np.repeat(np.arange(len(n)), count)
    at = own[document] + np.arange(len(document)) - np.repeat(np.cumsum(count) - count, count)
    if not len(at):
        return np.zeros(0, U), np.zeros(len(n) + 1, np.int64)
    hashes = RangeHash(word_hashes(data, starts, ends)).of(at, np.minimum(at + size, own[document + 1]))
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    return hashes[new], np.searchsorted(document[new], np.arange(len(n) + 1))


def read_sets(texts: DataFrame, size: int, draws: int, skip: int = 0) -> DataFrame:
    """For each text with words: size and hash of its set, the tokens drawn from it, and a byte of each.

    ``skip`` tells how many draws came before, so that new ones are independent of them.
    """
    orders = [mix(np.array([BASE ^ (skip + i + 1)], U))[0] | U(1) for i in range(draws)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, bounds in parts(batch.column(1)):
                tokens, own = shingles(data, bounds, size)
                full = np.flatnonzero(np.diff(own))
                if not len(full):
                    continue
                drawn = np.empty((len(full), draws), U)
                for i, x in enumerate(orders):
                    ranks = tokens * x
                    ranks ^= ranks >> U(29)
                    ranks *= U(0xD6E8FEB86659FD93)
                    drawn[:, i] = np.minimum.reduceat(ranks, own[:-1][full])
                both = [np.add.reduceat(mix(tokens ^ U(k)), own[:-1][full]).view(np.int64) for k in (1, 2)]
                yield table({"row": rows[first + full], "size": np.diff(own)[full].astype(np.int32),
                             "set_a": both[0], "set_b": both[1], "draws": [x.tobytes() for x in drawn],
                             "sketch": [x.tobytes() for x in drawn.astype(np.uint8)]}, SET)
    return texts.mapInArrow(run, SET)


def needed(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts of ``rows``, and the few others that share a slot with one of them.

    Rows mark slots of a table of bounded size, so that most other texts are left out where they
    are read, not sent to a join first.
    """
    slot = F.pmod(F.xxhash64("row"), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), slot.bitwiseAND(63).cast("int")
    marks = rows.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return (texts.withColumn("word", word).join(F.broadcast(marks), "word")
            .where(F.getbit("marks", bit) == 1).select(*texts.columns))


def attach_tokens(texts: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` by ``tokens``, the sorted shingle hashes."""
    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        found = []
        for _, data, bounds in parts(batch.column("text")):
            tokens, own = shingles(data, bounds, size)
            found += [tokens[a:b].tobytes() for a, b in zip(own[:-1], own[1:], strict=True)]
        return {"tokens": found}
    return map_documents(texts, compute, {"tokens": "binary"}, ("text",))


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets have at least the threshold's Jaccard similarity, exactly."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    both = [np.concatenate(side) for side in (left, right)]
    which = [np.repeat(np.arange(len(s)), s) for s in sizes]
    if left is right:
        shared, held_by = np.unique(both[0], return_counts=True)
        shared = shared[held_by > 1]
    else:
        shared = np.intersect1d(*both)
    common = np.zeros((len(left), len(right)), np.float32)
    held = []
    for tokens, owner in zip(both, which, strict=True):
        place = np.searchsorted(shared, tokens)
        place[place == len(shared)] = 0
        hit = shared[place] == tokens if len(shared) else np.zeros(len(tokens), bool)
        order = np.argsort(place[hit], kind="stable")
        held.append((place[hit][order], owner[hit][order]))
    for at in range(0, len(shared), 2048):
        grids = []
        for (place, owner), n in zip(held, map(len, (left, right)), strict=True):
            a, b = np.searchsorted(place, [at, at + 2048])
            grid = np.zeros((n, 2048), np.float32)
            grid[owner[a:b], place[a:b] - at] = 1
            grids.append(grid)
        common += grids[0] @ grids[1].T
    # whole numbers below 2**24 are exact; compare without a division
    union = sizes[0][:, None] + sizes[1][None, :] - common
    return (common > 0) & (common >= threshold * union - 1e-6)


def roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of both sides, the least row that links connect them with."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], none).min(1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def least_equal(threshold: float, draws: int, missed: float) -> int:
    """How many equal draws all pairs at the threshold have, but for a share of at most ``missed``."""
    least, below = 0, (1 - threshold) ** draws
    while below <= missed:
        least += 1
        below += math.comb(draws, least) * threshold ** least * (1 - threshold) ** (draws - least)
    return least


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair of items; ``group`` holds the least item of everyone's group."""
    while len(a):
        a, b = group[a], group[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


BUCKET = "run int, key long, row long, tiles int"


def _divide(threshold: float, least: int):
    """Groups in whole buckets: sets linked by fitting sizes and at least ``least`` equal draws.

    A group's key is the row of one of its sets.  Sets that are alone are left out.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["run", "key", "size"], ignore_index=True)
        bucket, size = frame.groupby(["run", "key"]).ngroup().to_numpy(), frame["size"].to_numpy()
        sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1)
        group = np.arange(len(frame))
        # compare each set with the next larger one, then with the one after that, while sizes fit
        a, step = group[:-1].copy(), 1
        while len(a):
            a = a[a + step < len(frame)]
            a = a[(bucket[a] == bucket[a + step]) & (size[a] >= threshold * size[a + step] - 1e-6)]
            new = a[group[a] != group[a + step]]
            new = new[(sketch[new] == sketch[new + step]).sum(1) >= least]
            unite(group, new, new + step)
            step += 1
        rows = frame["row"].to_numpy()
        found = pd.DataFrame({"run": frame["run"], "key": rows[group], "row": rows, "tiles": np.int32(1)})
        return found[np.bincount(group, minlength=len(group))[group] > 1]
    return run


def _groups(buckets: DataFrame, sets: DataFrame, threshold: float, least: int) -> DataFrame:
    """The buckets, divided into groups of sets that may be similar; those in tiles stay whole."""
    small = buckets.where("tiles = 1")
    calls = math.ceil(small.count() / CALL_SETS) or 1
    call = F.pmod(F.xxhash64("run", "key"), F.lit(calls)).alias("call")
    divided = (small.join(sets.select("row", "size", "sketch"), "row").groupBy(call)
               .applyInPandas(_divide(threshold, least), BUCKET))
    return divided.union(buckets.where("tiles > 1").select("run", "key", "row", "tiles")).checkpoint()


LINK = "row long, other long, links long"


def _compare(threshold: float):
    """Links in one bucket or tile: how many each set has, and a row that it is connected with.

    A pair that met in an earlier run is not counted again: ``keys`` are the buckets of a set
    in all runs.  In a tile, rows of side 1 are compared with those of side 2.
    """
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, U) for x in frame["tokens"]]
        rows, side = frame["row"].to_numpy(), frame["side"].to_numpy()
        keys = np.stack(frame["keys"].to_list())
        one = bool((side == 0).all())
        a, b = (np.arange(len(rows)),) * 2 if one else (np.flatnonzero(side == 1), np.flatnonzero(side == 2))
        if not len(a) or not len(b):
            return pd.DataFrame({"row": [], "other": [], "links": []}).astype(np.int64)
        left = [sets[i] for i in a]
        linked = similar_pairs(left, left if one else [sets[i] for i in b], threshold)
        if one:
            np.fill_diagonal(linked, False)
        ends = roots(linked, rows[a], rows[b])
        some = linked.any(1), linked.any(0)
        for i in range(int(frame["run"].iloc[0])):
            linked &= keys[a, i][:, None] != keys[b, i][None, :]
        found = [pd.DataFrame({"row": rows[x], "other": end, "links": linked.sum(axis)})[any_]
                 for x, end, any_, axis in zip((a, b), ends, some, (1, 0), strict=True)]
        return found[0] if one else pd.concat(found)
    return run


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.8, size: int = 5, recall: float = 0.9999,
                       bucket_sets: int = BUCKET_SETS) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``threshold``.

    Sets hold the runs of ``size`` words of a text (all its words if it has fewer).  Documents
    with equal sets are one node of the graph.  Returns all columns with ``class_id`` (the
    least id in the document's connected group), ``n_copies`` (documents with its set),
    ``n_links`` (other sets linked to its own) and ``first_of_class`` (true for one document of
    each group, that with the least id); columns of those names are replaced.  Texts without
    words, null ones included, are alone in their class.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs, row = numbered(docs.drop("class_id", "n_copies", "n_links", "first_of_class"), id_col)
    texts = docs.select(F.col(row).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    def runs_for(splits: int) -> int:
        """Runs that find a pair at the threshold, if its buckets are split so often."""
        return math.ceil(math.log((1 - DIVIDING) * (1 - recall)) / math.log(1 - threshold ** (1 + splits)))
    runs = runs_for(0)
    draws = runs * (1 + SPLITS)
    sets = read_sets(texts, size, draws).checkpoint()
    nodes = sets.groupBy("set_a", "set_b", "size").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("n_copies"))
    nodes = nodes.checkpoint()
    chosen = sets.join(nodes.select(F.col("node").alias("row")), "row")
    buckets, split, splits = _buckets(chosen, 0, runs, bucket_sets)
    if splits:
        more = runs_for(splits) - runs
        again = read_sets(needed(texts, split).join(split, "row"), size, more * (1 + SPLITS), draws).checkpoint()
        buckets = buckets.union(_buckets(again, runs, more, bucket_sets)[0])
        runs += more
    least = least_equal(threshold, draws, DIVIDING * (1 - recall))
    buckets = _groups(buckets, sets, threshold, least)
    # a text's places travel to it, so that its tokens are sent once to each place and nowhere else
    filled = attach_tokens(needed(texts, buckets).join(_tiles(buckets, runs), "row"), size).select(
        "row", "keys", "tokens", F.inline("places"))
    links = (filled.groupBy("run", "key", "tile").applyInPandas(_compare(threshold), LINK)
             .groupBy("row", "other").agg(F.sum("links").alias("links")).checkpoint())
    groups = connected(links.select("row", "other"))
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    known = (sets.select("row", "set_a", "set_b", "size").join(nodes, ["set_a", "set_b", "size"])
             .join(groups.withColumnRenamed("row", "node"), "node", "left")
             .join(counts.withColumnRenamed("row", "node"), "node", "left")
             .select("row", F.coalesce("group", "node").alias("group"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    ids = docs.select(F.col(row).alias("row"), F.col(id_col).alias("id")).join(known, "row", "left").select(
        "row", "id", F.coalesce("group", "row").alias("group"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    firsts = ids.groupBy("group").agg(F.min(F.struct("id", "row")).alias("first"))
    found = ids.join(firsts, "group").select(
        F.col("row").alias(row), F.col("first.id").alias("class_id"), "n_copies", "n_links",
        (F.col("row") == F.col("first.row")).alias("first_of_class"))
    return docs.join(found, row).drop(row)


def _buckets(sets: DataFrame, first: int, runs: int, limit: int) -> tuple[DataFrame, DataFrame | None, int]:
    """Buckets with two or more sets (run, key, row, tiles) of ``runs`` runs, numbered from ``first``.

    Also returns the rows whose buckets were split, and how often at most.  What is still too
    large after all splits is compared in tiles.
    """
    kind = "row long, size int, run int, key long, more binary"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            drawn = np.frombuffer(b"".join(batch.column("draws").to_pylist()), np.int64).reshape(n, -1)
            yield table({"row": np.repeat(batch.column("row").to_numpy(), runs),
                         "size": np.repeat(batch.column("size").to_numpy(), runs),
                         "run": np.tile(np.arange(first, first + runs, dtype=np.int32), n),
                         "key": drawn[:, :runs].ravel(),
                         "more": [x.tobytes() for x in drawn[:, runs:].reshape(n * runs, SPLITS)]}, kind)
    left = sets.select("row", "size", "draws").mapInArrow(deal, kind)
    split, done = None, []
    for splits in range(SPLITS + 1):
        sizes = left.groupBy("run", "key").agg(F.count(F.lit(1)).alias("sets"), F.sum("size").alias("tokens"))
        sized = left.join(sizes.where("sets > 1"), ["run", "key"]).checkpoint()
        parts_ = F.greatest(F.col("sets") / limit, F.col("tokens") / BUCKET_TOKENS)
        done.append(sized.where(parts_ <= 1).select("run", "key", "row", F.lit(1).alias("tiles")))
        large = sized.where(parts_ > 1)
        if large.isEmpty():
            break
        if splits == SPLITS:
            done.append(large.select("run", "key", "row", F.ceil(2 * parts_).cast("int").alias("tiles")))
            break
        split = large.select("row").distinct() if split is None else split
        token = F.substring("more", 8 * splits + 1, 8)
        left = large.select("row", "size", "run", F.xxhash64("key", token).alias("key"), "more")
    return reduce(DataFrame.union, done), split, splits


def _tiles(buckets: DataFrame, runs: int) -> DataFrame:
    """For each row its ``places`` (bucket, tile, and side that it takes there) and its keys in all runs.

    Buckets whose sets were all together in one bucket of an earlier run have no places.
    """
    own = buckets.groupBy("row").agg(F.collect_list(F.struct("run", "key", "tiles")).alias("own"))
    all_keys = F.map_from_entries(F.transform("own", lambda b: F.struct(b["run"], b["key"])))
    keys = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda i: F.coalesce(F.element_at(all_keys, i), F.col("row")))
    members = own.select("row", "own", keys.alias("keys")).select("row", "keys", F.inline("own"))
    together = [(F.col("run") > i) & (F.min(F.get("keys", F.lit(i))) == F.max(F.get("keys", F.lit(i)))) for i in range(runs)]
    new = members.groupBy("run", "key").agg(reduce(Column.__or__, together).alias("met")).where("not met").drop("met")

    share = F.pmod(F.xxhash64("row"), "tiles").cast("int")

    def place(other):
        side = F.when(share == other, 0).when(share < other, 1).otherwise(2)
        return F.struct("run", "key", side.alias("side"),
                        (F.least(share, other) * F.col("tiles") + F.greatest(share, other)).alias("tile"))
    places = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), place)
    return members.join(new, ["run", "key"]).groupBy("row").agg(
        F.flatten(F.collect_list(places)).alias("places"), F.first("keys").alias("keys"))


def connected(links: DataFrame) -> DataFrame:
    """``row`` and ``group``, the least row that it is connected with; ``links`` has row and other.

    Every row points to a smaller or equal one; in each round it takes the least pointer among
    its neighbours and then that row's own pointer, so long chains shrink fast.
    """
    both = links.union(links.select("other", "row")).distinct().checkpoint()
    state = both.groupBy("row").agg(F.least(F.min("other"), F.col("row")).alias("group")).checkpoint()
    while True:
        near = both.join(state.withColumnRenamed("row", "other"), "other").groupBy("row").agg(F.min("group").alias("near"))
        closer = state.join(near, "row").select("row", "group", F.least("group", "near").alias("new"))
        jump = state.select(F.col("row").alias("new"), F.col("group").alias("next"))
        new = closer.join(jump, "new").select("row", "group", F.least("new", "next").alias("new")).checkpoint()
        state = new.select("row", F.col("new").alias("group"))
        if new.where("new < group").isEmpty():
            return state
