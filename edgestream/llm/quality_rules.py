"""Line-first cleaning: drop lines that fail a rule, reject documents that lose too much text.

A line fails if it is made of symbols, if it is a menu of short items, or if known boilerplate
makes up more than a third of its words.  A document is also rejected if it has few words or
mostly repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .frames import map_documents

SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|cookie policy|accept cookies|enable javascript|privacy policy|terms of (?:use|service)"
    r"|sign up|log in|subscribe to|follow us|share this|click here|lorem ipsum)\b")
SEPARATORS = re.compile(r"\s[|»›·•>]\s")


def failed_line(line: str) -> bool:
    """Whether a line with words fails the punctuation, navigation or boilerplate rule."""
    words = line.split()
    symbols = sum(map(line.count, SYMBOLS))
    if symbols > 0.5 * len(words):
        return True
    items = SEPARATORS.split(line)
    if len(items) > 3 and len(words) < 4 * len(items):
        return True
    return 3 * sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line.lower())) > len(words)


def repeated_words(words: list) -> int:
    """Words inside windows of three that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    total, covered = 0, 0
    for i, w in enumerate(windows):
        if w in often:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measures(text: str, min_words: int, max_repeated: float, max_lost: float) -> Iterator:
    """The values of the columns that ``clean_lines`` adds, for one text."""
    data = text.encode()
    words = data.split()  # on the six ASCII white-space characters
    lines = text.split("\n")
    full = [line if line.strip(" \t\v\f\r") else None for line in lines]
    with_words = [x for x in full if x is not None]
    repeated = repeated_words(words)
    base_failed = len(words) < min_words or repeated > max_repeated * len(words)
    kept = [line for line, x in zip(lines, full, strict=True) if x is None or not failed_line(x)]
    cleaned = "\n".join(kept)
    yield cleaned
    yield len(words)
    yield len(text) - sum(map(text.count, " \t\n\v\f\r"))
    yield sum(map(text.count, SYMBOLS))
    yield len(with_words) - len(set(with_words))
    yield repeated
    yield base_failed
    yield not base_failed and len(text) - len(cleaned) <= max_lost * len(text)


ADDED = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
         "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean"}


def clean_lines(docs: DataFrame, text_col: str = "text", min_words: int = 50,
                max_repeated: float = 0.5, max_lost: float = 0.5) -> DataFrame:
    """Remove failing lines from each text and judge the document.

    ``kept`` is false for documents with fewer than ``min_words`` words, with more than
    ``max_repeated`` of their words in repeated windows of three, or that lose more than
    ``max_lost`` of their characters with the removed lines.  The counts describe the text as
    given: characters in words, symbols, lines equal to an earlier one, words in repeated
    windows.  A null text counts as empty: it has no words and fails.  Returns all columns
    with the cleaned text and the columns of ``ADDED``, which replace those of the same name.
    """
    columns = {text_col: "string", **ADDED}

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        rows = [tuple(measures(text or "", min_words, max_repeated, max_lost))
                for text in batch.column(text_col).to_pylist()]
        return dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True)) if rows else {
            c: [] for c in columns}
    return map_documents(docs, compute, columns)
