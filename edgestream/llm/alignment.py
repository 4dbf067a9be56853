"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at the same byte, a
group closes: the shortest stretches that both write in whole tokens.  The two tokens that end
there are linked, and links counted over all texts tell which tokens stand for each other.

A long text is worked on in byte ranges, in different tasks.  A range gives a fragment: an open
prefix (tokens before the first common end), closed groups, and an open suffix.  Fragments compose
in any bracketing: a suffix and the prefix after it make one group.  So a tree of partial
results puts texts together, however long they are.  Ranges may end within a word; each task
reads on to the next word, and keeps the tokens that end within its own range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import job_dir
from . import tokens
from .frames import map_documents, numbered, table

#: Characters of a range.
RANGE = 1 << 16
#: How near to a range's end a word must begin and one must end.  Where none does, the range goes on.
REACH = 1 << 10
#: Ranges that one step of the tree puts together.
FAN = 16
#: Neither tokenizer has tokens that go on past the start of such a place.
BREAK = re.compile(r"(?<=\S) (?=\S)")


class Pieces:
    """Byte strings in one array, to be picked and joined by number."""

    def __init__(self, pieces: list[bytes]):
        self.size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.start[numbers] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class Pair:
    """Two tokenizers, and the tokens of both for one text."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece

        self.first = tokens.byte_level(byte_path)
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        special = set(self.first.special_tokens_set)
        names = {self.first.encode_single_token(t) for t in special}
        self.first_bytes = Pieces([b"" if i in names else self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)])
        self.second_bytes = Pieces(list(map(self._piece, range(self.second.get_piece_size()))))
        self.seconds = self.second.get_piece_size()
        if self.first.n_vocab * self.seconds > 1 << 32:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        self.ids = max(self.first.n_vocab, self.seconds)
        self.written = Pieces([b"%d%s" % (i, end) for end in (b",", b"|", b";") for i in range(self.ids)])

    def _piece(self, i: int) -> bytes:
        text = self.second.id_to_piece(i)
        return bytes([int(text[3:-1], 16)]) if self.second.is_byte(i) else text.replace("\u2581", " ").encode()

    def align(self, text: str, after: int = 0, until: int | None = None):
        """Tokens of `` text`` that end after byte ``after``, up to ``until``; null if they lose some of it.

        Returns both tokenizers' ids, and the places in them where both end together.
        """
        spaced = " " + text
        a = self.first.encode_to_numpy(spaced, disallowed_special=())
        b = np.array(self.second.encode(text), np.uint32)
        whole = np.frombuffer(spaced.encode(), np.uint8)
        if not (np.array_equal(self.first_bytes.join(a), whole) and np.array_equal(self.second_bytes.join(b), whole)):
            return None
        a_ends, b_ends = np.cumsum(self.first_bytes.size[a]), np.cumsum(self.second_bytes.size[b])
        if until is not None:
            (a, a_ends), (b, b_ends) = (
                (x[slice(*np.searchsorted(e, [after, until], "right"))], e[slice(*np.searchsorted(e, [after, until], "right"))])
                for x, e in ((a, a_ends), (b, b_ends)))
        place = np.searchsorted(b_ends, a_ends)
        together = np.append(b_ends, -1)[place] == a_ends
        return a, b, np.flatnonzero(together), place[together]

    def links(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> bytes:
        return (a[a_at].astype(np.uint32) * np.uint32(self.seconds) + b[b_at]).astype("<u4").tobytes()

    def groups(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> str:
        """Closed groups as ``a1,a2|b1;a3|b2,b3``; both last tokens must end together."""
        numbers = np.empty(len(a) + len(b), np.int64)
        a_codes, b_codes = a.astype(np.int64), b.astype(np.int64)
        a_codes[a_at] += self.ids
        b_codes[b_at] += 2 * self.ids
        a_sizes, b_sizes = np.diff(a_at, prepend=-1), np.diff(b_at, prepend=-1)
        numbers[np.arange(len(a)) + np.repeat(b_at + 1 - b_sizes, a_sizes)] = a_codes
        numbers[np.arange(len(b)) + np.repeat(a_at + 1, b_sizes)] = b_codes
        return self.written.join(numbers)[:-1].tobytes().decode()


@lru_cache(maxsize=2)
def pair(byte_path: str, piece_path: str) -> Pair:
    return Pair(byte_path, piece_path)


RESULT = "n_a long, n_b long, n_groups long, links binary, groups string"
#: A part of a text: null where a part of it has no tokens, and its lists of ids null where empty.
OPEN = "head_a string, head_b string, middle string, tail_a string, tail_b string"
FRAGMENT = f"n_a long, n_b long, n_groups long, links binary, {OPEN}"


def ranges(text: str, size: int, reach: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of a text: the words they touch, and after which byte of these they begin and end."""
    left, begin = -1, 0
    for cut in [*range(size, len(text), size), len(text)]:
        last = cut == len(text)
        before = [m.start() for m in BREAK.finditer(text, max(cut - reach, begin + 1), cut)]
        after = BREAK.search(text, cut, cut + reach)
        if not last and not (before and after):
            continue
        right = len(text) if last else after.start()
        skipped = len(text[max(left, 0):begin].encode()) + (left < 0 < begin)
        yield text[left + 1:right], skipped, skipped + len(text[begin:cut].encode()) + (left < 0)
        if not last:
            left, begin = before[-1], cut


def _listed(ids: np.ndarray) -> str | None:
    return ",".join(map(str, ids.tolist())) or None


def _fragment(both: Pair, found) -> tuple:
    if found is None:
        return (None,) * 9
    a, b, a_at, b_at = found
    counts = len(a), len(b), len(a_at), both.links(*found)
    if not len(a_at):
        return *counts, _listed(a), _listed(b), None, None, None
    a0, b0, a1, b1 = a_at[0] + 1, b_at[0] + 1, a_at[-1] + 1, b_at[-1] + 1
    middle = both.groups(a[a0:a1], b[b0:b1], a_at[1:] - a0, b_at[1:] - b0) if len(a_at) > 1 else None
    return *counts, _listed(a[:a0]), _listed(b[:b0]), middle, _listed(a[a1:]), _listed(b[b1:])


def _then(x: Column, y: Column) -> Column:
    return F.nullif(F.concat_ws(",", x, y), F.lit(""))


def compose(f: Column, g: Column) -> Column:
    """The fragment of two neighbouring ranges."""
    closed_f, closed_g = f["n_groups"] > 0, g["n_groups"] > 0
    group = F.concat(F.concat_ws(",", f["tail_a"], g["head_a"]), F.lit("|"), F.concat_ws(",", f["tail_b"], g["head_b"]))

    def head(c):
        return F.when(closed_f, f[f"head_{c}"]).otherwise(_then(f[f"head_{c}"], g[f"head_{c}"])).alias(f"head_{c}")

    def tail(c):
        return F.when(closed_g, g[f"tail_{c}"]).when(closed_f, _then(f[f"tail_{c}"], g[f"head_{c}"])).alias(f"tail_{c}")
    middle = F.when(closed_f & closed_g, F.concat_ws(";", f["middle"], group, g["middle"])).otherwise(F.coalesce(f["middle"], g["middle"]))
    return F.struct(*[(f[c] + g[c]).alias(c) for c in ("n_a", "n_b", "n_groups")], F.concat(f["links"], g["links"]).alias("links"),
                    head("a"), head("b"), middle.alias("middle"), tail("a"), tail("b"))


def _long_texts(texts: DataFrame, paths: tuple[str, str], size: int, reach: int) -> DataFrame:
    """``row`` and results of texts that several tasks share."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part, (words, after, until) in enumerate(ranges(text, size, reach)):
                    yield table({"row": [row], "part": [part], "words": [words], "after": [after], "until": [until]}, cuts)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pair(*paths)
        for batch in batches:
            rows = [_fragment(both, both.align(*x)) for x in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            names = [x.split()[0] for x in FRAGMENT.split(", ")]
            new = table(dict(zip(names, zip(*rows, strict=True), strict=True)), FRAGMENT)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new.columns], ["row", "part", *names])
    cuts = "row long, part long, words string, after long, until long"
    parts = texts.mapInArrow(cut, cuts).repartition("row", "part").mapInArrow(align, f"row long, part long, {FRAGMENT}").checkpoint()
    last = parts.agg(F.max("part")).first()[0] or 0
    own = F.struct(*[x.split()[0] for x in FRAGMENT.split(", ")])
    parts = parts.select("row", "part", own.alias("own"))
    while last:
        steps = F.array_sort(F.collect_list(F.struct("part", "own")), lambda a, b: (a["part"] - b["part"]).cast("int"))
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN).alias("part")).agg(steps.alias("steps")).select("row", "part", F.aggregate(
            F.slice("steps", 2, FAN), F.col("steps")[0]["own"], lambda f, g: compose(f, g["own"])).alias("own"))
        last //= FAN
    first = F.concat("own.head_a", F.lit("|"), "own.head_b")
    return parts.select("row", *[f"own.{c}" for c in ("n_a", "n_b", "n_groups", "links")],
                        F.concat_ws(";", first, "own.middle").alias("groups"))


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, text_col: str = "text",
          size: int = RANGE, reach: int = REACH) -> DataFrame:
    """Replace the text of each document by the alignment of its tokens.

    ``byte_tokenizer`` is a byte-level tokenizer file and ``piece_model`` a sentencepiece model,
    both readable by every worker.  Both see the text after a space.  Adds ``n_a`` and ``n_b``
    (tokens of each), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of each group in order),
    and ``links`` (a little-endian unsigned 32-bit number for each group: the first tokenizer's last
    id, times the second's number of tokens, plus its last id).  Texts that are null or empty, or
    that a tokenizer does not give back byte for byte, have no tokens.  Repeated rows stay.
    Texts of more than ``size`` characters are shared out between tasks.
    """
    paths = byte_tokenizer, piece_model
    added = dict(x.split() for x in RESULT.split(", "))
    names = list(added)

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        both, rows = pair(*paths), []
        for text in batch.column(text_col).to_pylist():
            found = both.align(text) if text else None
            rows.append((0, 0, 0, b"", "") if found is None else (
                len(found[0]), len(found[1]), len(found[2]), both.links(*found), both.groups(*found)))
        return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}
    long = F.coalesce(F.length(text_col) > size, F.lit(False))
    short_texts = map_documents(docs.where(~long), compute, added, (text_col,))
    kept = [c for c in docs.columns if c.lower() not in (*names, text_col.lower())]
    rest, row = numbered(docs.where(long))
    found = _long_texts(rest.select(F.col(row).alias("row"), F.col(text_col).alias("text")), paths, size, reach)
    nothing = {"long": F.lit(0), "binary": F.lit(b""), "string": F.lit("")}
    long_texts = rest.select(F.col(row).alias("row"), F.struct(*kept).alias("kept")).join(found, "row").select(
        *[F.col("kept")[c].alias(c) for c in kept],
        *[F.when(F.col("n_a").isNull(), nothing[kind]).otherwise(F.col(c)).alias(c) for c, kind in added.items()])
    return short_texts.unionByName(long_texts)


def score_links(aligned: DataFrame, piece_model: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows with ``links``, which are counted over all rows.

    A link's count is how often its two tokens are linked.  ``count_sum`` adds up the counts of a
    row's links; ``n_best`` is the number of those that no other link of the same second token
    exceeds.  Of two linked tokens, one ends with the other, so there are at most as many different
    links as both vocabularies have bytes: their counts fit in every task.
    """
    from sentencepiece import SentencePieceProcessor

    spark = aligned.sparkSession
    path = job_dir(spark, "alignment")
    aligned.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield table({"link": link.astype(np.int64), "n": n}, "link long, n long")
    counted = stored.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).orderBy("link").toArrow()
    links, counts = (counted.column(c).to_numpy() for c in ("link", "n"))
    seconds = links % SentencePieceProcessor(model_file=piece_model).get_piece_size()
    highest = np.zeros(int(seconds.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, seconds, counts)
    shared = spark.sparkContext.broadcast((links, counts, counts == highest[seconds]))

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        known, counts, best = shared.value
        own = batch.column("links").to_pylist()
        at = np.searchsorted(known, np.frombuffer(b"".join(own), "<u4").astype(np.int64))
        ends = np.cumsum([0, *(len(x) // 4 for x in own)])

        def total(values):
            return np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends])
        return {"n_best": total(best), "count_sum": total(counts)}
    return map_documents(stored, compute, {"n_best": "long", "count_sum": "long"})
