"""Encoding texts with byte-pair tokens, reusing chunks that documents share.

A rolling hash of the bytes cuts each text into chunks, so equal passages give equal chunks
wherever they stand.  A task encodes and decodes each distinct chunk once.  Where two chunks
meet, the words on both sides are encoded together; if that differs from what the chunks gave,
the chunks are joined and encoded as one, until the ids agree.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import tokens
from .flat_texts import RangeHash, U
from .frames import map_documents

WINDOW = 8
CHUNK_BYTES = 1024
#: Characters of chunks whose ids a worker keeps; beyond that it starts anew.
KEPT_CHARS = 16 << 20
#: Longer chunks are encoded part by part: they may hold more white space than ``tiktoken`` can read at once.
FAST_CHARS = 1 << 16
#: Parts of a text that end before each single space between two words; no token spans such a place.
PIECES = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+")


def cuts(data: np.ndarray) -> list[int]:
    """Where to cut UTF-8 text: at spaces after certain runs of ``WINDOW`` bytes."""
    if len(data) <= CHUNK_BYTES // 4:
        return []
    spaces = np.flatnonzero(data[WINDOW:] == 32)
    hashes = RangeHash(data.astype(U) + U(1)).of(spaces, spaces + WINDOW)
    # about one byte in six is a space
    return (spaces[hashes % U(CHUNK_BYTES // 6) == 0] + WINDOW).tolist()


class ChunkEncoder:
    """Encodes texts chunk by chunk; needs a tokenizer that loses nothing."""

    def __init__(self, path: str):
        self.tokenizer, self.words, self.fast = tokens.load(path), tokens.memo(path), tokens.exact_byte_level(path)
        self.chunks: dict[str, tuple[np.ndarray, str]] = {}
        self.kept = 0

    def encode_chunk(self, chunk: str) -> tuple[np.ndarray, str]:
        """Ids of a chunk, and the text that they decode to."""
        found = self.chunks.get(chunk)
        if found is None:
            if self.fast and len(chunk) <= FAST_CHARS:
                ids = self.fast.encode_to_numpy(chunk, allowed_special="all")
                found = ids, self.fast.decode(ids.tolist())
            else:
                ids = self.words.encode(PIECES.findall(chunk))
                found = ids, self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
            if self.kept > KEPT_CHARS:
                self.chunks, self.kept = {}, 0
            self.chunks[chunk] = found
            self.kept += len(chunk)
        return found

    def agree(self, left: str, right: str) -> bool:
        """Whether the words where two chunks meet have the same ids together as apart."""
        a, b = left[left.rfind(" ", 0, len(left) - 1) + 1:], right[:right.find(" ", 1) if " " in right[1:] else None]
        if not a or a[-1].isspace() or len(b) < 2 or b[1].isspace():
            return False
        return np.array_equal(self.words.encode([a + b]), self.words.encode([a, b]))

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """Ids of a text, and the text that they decode to."""
        data = text.encode()
        at = cuts(np.frombuffer(data, np.uint8))
        chunks: list[str] = []
        for a, b in zip([0, *at], [*at, len(data)], strict=True):
            chunk = data[a:b].decode()
            if chunks and not self.agree(chunks[-1], chunk):
                chunks[-1] += chunk
            else:
                chunks.append(chunk)
        found = [self.encode_chunk(c) for c in chunks]
        return np.concatenate([ids for ids, _ in found]), "".join(t for _, t in found)


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text they stand for.

    ``tokenizer`` is the path of a byte-level tokenizer file that every worker can read; no
    special tokens are added, but those written out in a text are recognized.  A null text is
    empty and has no ids.  Columns of those names are replaced.  Texts stay in their tasks:
    nothing is shuffled, and chunks are reused within a worker.
    """
    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        both = [encoder(tokenizer).encode(text or "") for text in batch.column(text_col).to_pylist()]
        return {"ids": [ids.astype("<u4").tobytes() for ids, _ in both], "decoded": [t for _, t in both]}
    return map_documents(docs, compute, {"ids": "binary", "decoded": "string"})
