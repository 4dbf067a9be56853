"""Balanced packing: every id in one piece, no padding, and costs that are nearly equal."""

import os
import random
import struct
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from edgestream.llm.balanced_packing import balance, pack_balanced

from .made import corpus, frame

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def filled(places, size):
    """Check that pieces lie side by side; returns the sequences' lengths."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    lengths = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        lengths.append(at)
    short = [n for n in lengths if n != size]
    assert all(n < size and n & (n - 1) == 0 for n in short) and len(short) == len(set(short))
    return lengths


@pytest.mark.parametrize("size", [64, 1024])
def test_pieces(spark, size):
    rows = corpus() + [(3000, "<|endoftext|> a <|endoftext|>", None, None, 1)]
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = Counter((r[0], struct.pack(f"<{len(ids)}I", *ids)) for r in rows
                   for ids in [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]])
    got = pack_balanced(frame(spark, rows), BYTES, size).collect()
    assert sum(filled([(r["sequence_id"], r["offset"], r["length"]) for r in got], size)) == sum(len(ids) // 4 * n for (_, ids), n in want.items())
    assert all(len(r["ids"]) == 4 * r["length"] for r in got)
    once = {i for i, n in Counter(i for i, _ in want.elements()).items() if n == 1}
    pieces = defaultdict(list)
    for r in got:
        if r["doc_id"] in once:
            pieces[r["doc_id"], r["doc_tokens"]].append((r["start"], bytes(r["ids"])))
    joined = {(i, b"".join(ids for _, ids in sorted(own))) for (i, _), own in pieces.items()}
    assert joined == {(i, ids) for i, ids in want if i in once}
    assert all(sum(len(ids) for _, ids in own) == 4 * n for (_, n), own in pieces.items())
    assert pack_balanced(frame(spark, []), BYTES, size).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_costs(seed):
    pick = random.Random(seed)
    counts = Counter(min(256, int(pick.lognormvariate(3.5, 1)) + 1) for _ in range(1500))
    costs, places, runs = Counter(), [], balance(counts, 256, 64)
    for length, n in counts.items():
        for rank in range(n):
            start = 0
            while start < length:
                run = max(r for r in runs if r[:2] == (length, start) and r.rank <= rank)
                sequence = run.sequence + rank - run.rank
                places.append((sequence, run.offset, run.taken))
                costs[sequence] += run.taken * (6 * 64 + run.taken)
                start += run.taken
    lengths = filled(places, 256)
    assert sum(lengths) == sum(length * n for length, n in counts.items())
    full = [c for s, c in costs.items() if c > 256 * 6 * 64]
    longest = 256 * (6 * 64 + 256)
    assert max(full) <= longest and sum(full) / len(full) > 0.6 * longest
