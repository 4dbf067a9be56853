"""Removing long word passages that were seen before, over a compacted graph of word windows.

Every window of ``width`` words is an edge between the passages it starts and ends with.  Runs
of edges that share an anchor (see ``flat_texts.paths``) never branch within a document, so
each is compacted to one path where the text is read.  The paths then meet by anchor: of paths
that are equal as a whole, all but the first repeat it, and only where different paths fork
from one anchor are their single edges compared, after a join with the texts.  Coordinates in
the source documents say which occurrence is the first, and which words the others cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir, shared_dir
from .flat_texts import RangeHash, U, covered, mix, parts, paths, word_hashes, words
from .frames import map_documents, numbered_by, table

#: A range of windows as one number that sorts by start: start, windows, and whether an
#: earlier copy is known already.
START, WINDOWS = 1 << 11, 1 << 1
PLACE = "anchor_hash long, content_hash long, row long, span long"


def _places(anchor: np.ndarray, content: np.ndarray, row: np.ndarray, start: np.ndarray,
            windows: np.ndarray) -> pa.RecordBatch:
    """Rows to be compared by anchor and content.

    Of those that are equal already here, all but the first are marked and dealt out anywhere,
    so that a passage with very many copies doesn't burden one task.
    """
    span = start * START + windows * WINDOWS
    order = np.lexsort((span, row, content, anchor))
    anchor, content, row, span = (x[order] for x in (anchor, content, row, span))
    copy = np.zeros(len(order), bool)
    copy[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
    anywhere = mix(row.astype(U) * U(START) ^ span.astype(U)).view(np.int64)
    return table({"anchor_hash": np.where(copy, anywhere, anchor), "content_hash": content, "row": row,
                  "span": span + copy}, PLACE)


def read_paths(docs: DataFrame, row: str, text_col: str, width: int, gram: int) -> DataFrame:
    """Paths of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, bounds in parts(batch.column(1)):
                starts, ends, own = words(data, bounds)
                found = paths(word_hashes(data, starts, ends), own, width, gram)
                yield _places(found["anchor_hash"], found["path_hash"], rows[first + found["document"]],
                              found["start"], found["windows"])
    return docs.select(row, text_col).mapInArrow(run, PLACE)


def read_edges(asked: DataFrame, row: str, text_col: str, width: int) -> DataFrame:
    """Single windows of chosen paths; ``asked`` has documents with arrays of spans and anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(row).to_numpy()
            chosen = batch.column("paths").to_pylist()
            for first, data, bounds in parts(batch.column(text_col)):
                starts, ends, own = words(data, bounds)
                hashes = RangeHash(word_hashes(data, starts, ends))
                found = [(first + i, p["span"], p["anchor_hash"], own[i])
                         for i in range(len(bounds) - 1) for p in chosen[first + i]]
                document, span, anchor, base = map(np.array, zip(*found, strict=True))
                windows = span % START // WINDOWS
                step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                at = np.repeat(span // START, windows) + step
                flat = at + np.repeat(base, windows)
                yield _places(np.repeat(anchor, windows), hashes.of(flat, flat + width).view(np.int64),
                              rows[np.repeat(document, windows)], at, np.ones(len(at), np.int64))
    return asked.mapInArrow(run, PLACE)


def _with_copies(places: DataFrame) -> DataFrame:
    """Mark each row that has an earlier equal one (``copy``), and anchors of unequal ones (``forked``)."""
    same = Window.partitionBy("anchor_hash", "content_hash").orderBy("row", "span")
    anchor = Window.partitionBy("anchor_hash")
    return (places.withColumn("forked", F.min("content_hash").over(anchor) < F.max("content_hash").over(anchor))
            .withColumn("copy", (F.row_number().over(same) > 1) | (F.col("span") % WINDOWS == 1)))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = 20, gram: int = 6) -> DataFrame:
    """Remove each word that lies in a window of ``width`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same one (null ids
    come first; rows with equal ids follow in reading order).  Words are runs of characters
    other than ASCII white space.  Windows are judged on the texts as given.  Returns all
    columns with the new text (the words left, joined by one space), ``n_words`` (before) and
    ``n_removed``; columns of those names are replaced.  A null text becomes an empty one.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs, row = numbered_by(docs, id_col)
    found = _with_copies(read_paths(docs, row, text_col, width, gram)).where("copy or forked")
    stored = job_dir(spark, "passages")
    found.select("row", "span", "copy", F.when(~F.col("copy"), F.col("anchor_hash")).alias("anchor_hash")).write.parquet(stored)
    found = spark.read.parquet(stored)
    asked = found.where("not copy").groupBy(F.col("row").alias(row)).agg(
        F.collect_list(F.struct("span", "anchor_hash")).alias("paths"))
    edges = _with_copies(read_edges(docs.join(asked, row).select(row, text_col, "paths"), row, text_col, width))
    a = row + "a"
    drops = (found.where("copy").select("row", "span").union(edges.where("copy").select("row", "span"))
             .groupBy(F.col("row").alias(row)).agg(F.collect_list("span").alias(a)))

    def rewrite(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {text_col: [], "n_words": [], "n_removed": []}
        for text, spans in zip(*(batch.column(c).to_pylist() for c in (text_col, a)), strict=True):
            kept = found = (text or "").encode().split()
            if spans:
                at = np.array(spans) // START
                gone = covered(at, at + np.array(spans) % START // WINDOWS + width - 1, len(found))
                kept = [w for w, g in zip(found, gone.tolist(), strict=True) if not g]
            out[text_col].append(b" ".join(kept).decode())
            out["n_words"].append(len(found))
            out["n_removed"].append(len(found) - len(kept))
        return out
    return map_documents(docs.join(drops, row, "left"), rewrite,
                         {text_col: "string", "n_words": "long", "n_removed": "long"}, (row, a))
