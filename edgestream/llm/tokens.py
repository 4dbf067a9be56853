"""Tokenizers read once in each worker, and ids of words kept for reuse."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker keeps; beyond that it starts anew.
KEPT_WORDS = 700_000
#: Bytes of text whose words are encoded together.
TOGETHER = 8 << 20


@lru_cache(maxsize=4)
def load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are what runs in parallel
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Memo:
    """Ids of strings that a tokenizer encodes one by one, each string once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.bounds, self.size = np.zeros(1 << 20, np.uint32), np.zeros(KEPT_WORDS + 1, np.int64), 0

    def encode(self, words: list[str]) -> np.ndarray:
        """Ids of all words, one after the other."""
        if len(self.places) + len(words) > KEPT_WORDS:
            self.clear()
        if len(words) > KEPT_WORDS // 2:  # a very long text: in pieces
            half = len(words) // 2
            return np.concatenate([self.encode(words[:half]), self.encode(words[half:])])
        new = list(set(words).difference(self.places))
        if new:
            at = len(self.places)
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            ids = np.fromiter((i for x in found for i in x), np.uint32)
            if self.size + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
            self.ids[self.size:self.size + len(ids)] = ids
            self.bounds[at + 1:at + 1 + len(new)] = self.size + np.cumsum([len(x) for x in found])
            self.places.update(zip(new, range(at, at + len(new)), strict=True))
            self.size += len(ids)
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        start, length = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(start - ends + length, length) + np.arange(total)]


@lru_cache(maxsize=4)
def memo(path: str) -> Memo:
    return Memo(load(path))


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level files write each byte as one character: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a tokenizer file that drops white space, lower-cases, and marks word ends.

    Arrow splits the texts and finds their different words.  These become one text in which a zero
    byte ends each part of a word, as the mark does in the file's tokens, and ``tiktoken`` merges its
    bytes.  That is many times faster than encoding word by word, which is left for unusual characters.
    """
    #: ASCII signs, and letters whose lower case and normal form are single characters.
    PLAIN = "^[!-~À-ÖØ-öø-įĴ-ž]+$"

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        code, end = _bytes_of_characters(), parts["model"]["end_of_word_suffix"]
        if not end:
            raise ValueError(f"{path} does not mark word ends")
        self.pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = [t["content"] for t in parts["added_tokens"]]
        ranks = {bytes(map(code.__getitem__, token.removesuffix(end))) + b"\0" * token.endswith(end): i
                 for token, i in parts["model"]["vocab"].items() if token not in self.special}
        self.between = ranks[b"\n"]
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self.memo = memo(path)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in some order, and where each word's start there and how many it has."""
        plain = pc.match_substring_regex(words, self.PLAIN)
        for text in self.special:
            plain = pc.and_not(plain, pc.match_substring(words, text))
        parts = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), self.pattern, "\\0\0")
        ids = self.encoding.encode_to_numpy("\n".join([*parts.to_pylist(), ""]), disallowed_special=())
        others = [self.memo.encode([word]) for word in words.filter(pc.invert(plain)).to_pylist()]
        plain = plain.to_numpy(zero_copy_only=False)
        counts = np.empty(len(words), np.int64)
        counts[plain] = np.diff(np.flatnonzero(ids == self.between), prepend=-1) - 1
        counts[~plain] = [len(x) for x in others]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        start = np.empty(len(words), np.int64)
        start[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate([ids[ids != self.between], *others]), start, counts

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text (null: none)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + TOGETHER, "right")))
            words = pc.ascii_split_whitespace(texts.slice(first, last - first))
            bounds = np.asarray(words.offsets) - words.offsets[0].as_py()
            coded = words.flatten().dictionary_encode()
            ids, start, counts = self.encode_words(coded.dictionary)
            word = coded.indices.to_numpy()
            length = counts[word]
            ends = np.cumsum(length)
            joined = ids[np.repeat(start[word] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
            at = np.concatenate([[0], ends])[bounds]
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                yield joined[a:b]
            first = last


@lru_cache(maxsize=2)
def words(path: str) -> WordEncoder:
    return WordEncoder(path)


#: How byte-level tokenizer files split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def byte_level(path: str):
    """A byte-level tokenizer file as a ``tiktoken`` encoding, which is several times faster.

    The file must number its tokens in the order of its merges, as trained files do.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    if (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    vocabulary, code = parts["model"]["vocab"], _bytes_of_characters()
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(map(code.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def exact_byte_level(path: str):
    """``byte_level`` if it gives what the tokenizers library gives for this file, else None.

    It does not know files that add a space first, match special tokens loosely, or have tokens
    that are neither a byte nor merged from two others.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    split, decoder, model = parts["pre_tokenizer"] or {}, parts["decoder"] or {}, parts["model"]
    added, code = parts["added_tokens"], _bytes_of_characters()
    plain = (split.get("type") == decoder.get("type") == "ByteLevel" and not parts["normalizer"]
             and not split.get("add_prefix_space") and split.get("use_regex", True) and not model.get("dropout")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["content"].isascii() for t in added))
    own = model["vocab"].keys() - {t["content"] for t in added}
    if not plain or not code.keys() <= own or len(own) != len(code) + len(model["merges"]):
        return None
    try:
        return byte_level(path)
    except ValueError:
        return None
