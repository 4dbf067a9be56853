"""Exact nearest vectors by integer inner product, found by narrowing histograms of scores.

Every query is scored against every row, block by block.  The scores are counted, not kept:
each round counts those in a query's current range in ``BINS`` bins, sums the counts over all
blocks, and narrows the range to the bin that holds the k-th greatest score.  When a range is
one value wide, the k-th score is known; a last pass returns the scores above it and, of the
rows tied at it, those with the least ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .frames import table

BINS = 1024
#: Vectors in a block: it bounds both the scores held at once and the queries in a task.
BLOCK = 1024
VECTORS = "width int, ids binary, numbers binary, norm double"


def _pack(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of usable vectors: first row number, ids, numbers floor(scale * x) and norms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(i, v) for i, v in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    if i is not None and v and None not in v and np.isfinite(v).all()]
            for width in {len(v) for _, v in kept}:
                same = [(i, v) for i, v in kept if len(v) == width]
                for at in range(0, len(same), BLOCK):
                    part = same[at:at + BLOCK]
                    numbers = np.floor(scale * np.array([v for _, v in part], np.float64))
                    yield table({"width": [width], "ids": [np.array([i for i, _ in part], np.int64).tobytes()],
                                 "numbers": [numbers.tobytes()],
                                 "norm": [float(np.sqrt((numbers ** 2).sum(1).max()))]}, VECTORS)
    packed = vectors.mapInArrow(run, VECTORS)
    return packed.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def _scores(numbers: bytes, others: bytes, width: int) -> np.ndarray:
    """Exact inner products: in floats while they stay below 2**53, else in integers."""
    a, b = (np.frombuffer(x, np.float64).reshape(-1, width) for x in (numbers, others))
    if np.abs(a).max() * np.abs(b).max() * width < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


QUERY = "width int, query_block int, own_blocks binary, places binary, query_ids binary, queries binary"


def _with_queries(step: int):
    """Keep the blocks that hold queries, and of them only the rows that are queries."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[[bool((np.frombuffer(x, np.int64) % step == 0).any()) for x in frame["ids"]]]
    return run


def top_k(vectors: DataFrame, k: int = 10, query_step: int = 100, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row whose id is divisible by ``query_step``, the ``k`` other rows with the highest scores.

    Returns ``query_id, rank (from 1), vec_id, score``; equal scores go to the smaller id.
    Components count as floor(scale * x), so scores are whole numbers (they must fit in 64
    bits).  Rows with a null id, and vectors that are null, empty or hold null or non-finite
    components, take no part; only vectors of equal length are compared.  Rows that repeat an
    id are rows of their own: each is a query, and a candidate for the others.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _pack(vectors.select(id_col, vector_col), scale)

    groups = -(-blocks.count() // query_step)

    def choose(key, frame: pd.DataFrame) -> pd.DataFrame:
        """The queries of about ``query_step`` blocks together: as many as a block has rows."""
        own, places, ids, numbers = [], [], [], []
        for x in frame.itertuples():
            all_ids = np.frombuffer(x.ids, np.int64)
            at = np.flatnonzero(all_ids % query_step == 0)
            own.append(np.full(len(at), x.block))
            places.append(at)
            ids.append(all_ids[at])
            numbers.append(np.frombuffer(x.numbers, np.float64).reshape(-1, x.width)[at])
        joined = [np.concatenate(v).tobytes() for v in (own, places, ids, numbers)]
        return pd.DataFrame([[*map(int, key), *joined]], columns=QUERY.replace(" int", "").replace(
            " binary", "").split(", "))[:len(joined[0])]
    packed = blocks.mapInPandas(_with_queries(query_step), blocks.schema)
    queries = (packed.groupBy("width", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("query_block"))
               .applyInPandas(choose, QUERY).checkpoint())
    top = blocks.agg(F.max("norm")).first()[0]
    if top is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    high = int(top * top * (1 + 1e-9)) + 1
    # a range starts at low and holds BINS bins of 2**shift values
    shift = max(0, (2 * high + 1).bit_length() - BINS.bit_length() + 1)
    # ranges: for each query its low end, and how many of the k scores lie above the range
    state = queries.select("width", "query_block", F.lit(None).cast("binary").alias("lows"),
                           F.lit(None).cast("binary").alias("needs"))

    def pairs(state: DataFrame) -> DataFrame:
        """Each block of queries beside each block of rows of its width, in tiles: queries are
        repeated for each share of the rows, rows for each block of queries."""
        numbers = F.sequence(F.lit(0), F.lit(shares - 1))
        rows = blocks.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(shares)).cast("int")).withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        return (queries.join(state, ["width", "query_block"]).withColumn("share", F.explode(numbers))
                .join(rows, ["width", "query_block", "share"]))

    def read(x) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = _scores(x.queries, x.numbers, x.width)
        n = len(scores)
        lows = np.full(n, -high, np.int64) if x.lows is None else np.frombuffer(x.lows, np.int64)
        needs = np.full(n, k, np.int64) if x.needs is None else np.frombuffer(x.needs, np.int64)
        own = np.ones(scores.shape, bool)
        here = np.flatnonzero(np.frombuffer(x.own_blocks, np.int64) == x.block)
        own[here, np.frombuffer(x.places, np.int64)[here]] = False
        return scores, own, lows, needs

    used = BINS
    while True:
        def count(batches: Iterator[pd.DataFrame], shift: int = shift, bins_used: int = used) -> Iterator[pd.DataFrame]:
            for frame in batches:
                for x in frame.itertuples():
                    scores, own, lows, _ = read(x)
                    bins = (scores - lows[:, None]) >> shift
                    own &= (bins >= 0) & (bins < bins_used)
                    flat = (np.arange(len(scores))[:, None] * BINS + bins)[own]
                    at, counts = np.unique(flat, return_counts=True)
                    yield pd.DataFrame({"width": x.width, "query_block": x.query_block, "query": at // BINS,
                                        "bin": at % BINS, "n": counts})
        counts = (pairs(state).mapInPandas(count, "width int, query_block int, query int, bin int, n long")
                  .groupBy("width", "query_block", "query", "bin").agg(F.sum("n").alias("n")))

        def narrow(counts: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            """One block of queries: at most BLOCK * BINS counts."""
            x = old.iloc[0]
            n = len(np.frombuffer(x.places, np.int64))
            lows = np.full(n, -high, np.int64) if x.lows is None else np.frombuffer(x.lows, np.int64)
            needs = np.full(n, k, np.int64) if x.needs is None else np.frombuffer(x.needs, np.int64)
            grid = np.zeros((n, BINS), np.int64)
            grid[counts["query"], counts["bin"]] = counts["n"]
            above = np.cumsum(grid[:, ::-1], 1)[:, ::-1]  # scores in this bin or a higher one
            enough = above >= needs[:, None]
            # the highest bin with enough scores, or the lowest bin if all are too few
            at = np.where(enough.any(1), BINS - 1 - np.argmax(enough[:, ::-1], 1), 0)
            higher = np.where(at + 1 < BINS, above[np.arange(n), np.minimum(at + 1, BINS - 1)], 0)
            return pd.DataFrame({"width": [x.width], "query_block": [x.query_block], "lows": [(lows + (at << shift)).tobytes()],
                                 "needs": [(needs - higher).tobytes()]})
        old = queries.select("width", "query_block", "places").join(state, ["width", "query_block"])
        state = counts.groupBy("width", "query_block").cogroup(old.groupBy("width", "query_block")).applyInPandas(
            narrow, "width int, query_block int, lows binary, needs binary").checkpoint()
        if shift == 0:
            break
        narrower = max(0, shift - BINS.bit_length() + 1)
        shift, used = narrower, 1 << (shift - narrower)  # the bins that the found one is cut into

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for x in frame.itertuples():
                scores, own, lows, needs = read(x)
                ids, query_ids = (np.frombuffer(v, np.int64) for v in (x.ids, x.query_ids))
                query, row = np.nonzero(own & (scores >= lows[:, None]))
                score = scores[query, row]
                order = np.lexsort((ids[row], -score, query))  # ties: no block needs to give more than k
                query, row, score = query[order], row[order], score[order]
                first = np.searchsorted(query, query)
                near = np.arange(len(query)) - first < k
                yield pd.DataFrame({"width": x.width, "query_block": x.query_block, "place": query[near],
                                    "query_id": query_ids[query[near]], "vec_id": ids[row[near]],
                                    "score": score[near]})
    best = Window.partitionBy("width", "query_block", "place").orderBy(F.desc("score"), "vec_id")
    return (pairs(state).mapInPandas(take, "width int, query_block int, place int, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
