"""Token alignment, against one search over whole texts; texts cut anywhere give the same result."""

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from edgestream.llm import tokens
from edgestream.llm.alignment import align, score_links

from .made import clashes_kept, corpus, frame

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = ["<|endoftext|>", "<s> </s> <unk> <0x41>", "  x 　 y", "é ́ a", "tab\tnew\r\n line  ", "   lead", "trail   ", " ", "１２３ 🙂👩‍👩‍👧 ️",
       "lost ▁ here", "\x00 \x1f \x7f \x85   x", "İstanbul ﬁ ǅ", "x" * 3000, "漢字" * 900]


def both_tokenizers():
    first = Tokenizer.from_file(BYTES)
    first.no_truncation()
    first.no_padding()
    first.encode_special_tokens = True
    code = tokens._bytes_of_characters()
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def first_bytes(i):
        return bytes(code[c] for c in first.id_to_token(i))

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
    return (lambda t: [(i, first_bytes(i)) for i in first.encode(" " + t, add_special_tokens=False).ids],
            lambda t: [(i, second_bytes(i)) for i in second.encode(t)])


def direct(text, first, second):
    """(tokens of each, groups) of one text."""
    if not text:
        return 0, 0, []
    a, b = first(text), second(text)
    if {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {(" " + text).encode()}:
        return 0, 0, []
    counts, groups = (len(a), len(b)), []
    while a or b:
        own, size = ([], []), [0, 0]
        while not own[0] or size[0] != size[1]:
            side = int(size[1] < size[0])
            i, piece = (a, b)[side].pop(0)
            own[side].append(i)
            size[side] += len(piece)
        groups.append(own)
    return *counts, groups


def test_alignment_equals_a_direct_search(spark):
    first, second = both_tokenizers()
    rows = corpus() + [(2000 + i, t, None, None, i) for i, t in enumerate(ODD)]
    found = [(r[0], *direct(r[1], first, second)) for r in rows]
    links = Counter((g[0][-1], g[1][-1]) for *_, groups in found for g in groups)
    highest = {b: max(n for (_, x), n in links.items() if x == b) for _, b in links}
    want = Counter()
    for i, n_a, n_b, groups in found:
        counts = [(links[g[0][-1], g[1][-1]], highest[g[1][-1]]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want[i, n_a, n_b, len(groups), text, sum(n == top for n, top in counts), sum(n for n, _ in counts)] += 1
    for size, reach in ((1 << 16, 1 << 10), (70, 30)):
        aligned = align(frame(spark, rows), BYTES, PIECES, size=size, reach=reach)
        assert clashes_kept(aligned)
        got = score_links(aligned, PIECES).select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_best", "count_sum").collect()
        assert Counter(map(tuple, got)) == want


def test_empty_table(spark):
    assert score_links(align(frame(spark, []), BYTES, PIECES), PIECES).collect() == []


def test_fast_byte_tokens_equal_the_file_s_tokenizer():
    tokenizer, fast, pick = Tokenizer.from_file(BYTES), tokens.byte_level(BYTES), random.Random(3)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = [r[1] or "" for r in corpus()] + ODD + ["".join(chr(pick.choice([
        pick.randrange(32, 127), pick.randrange(0x2000, 0x3100), pick.randrange(0xD7FF), 32, 10])) for _ in range(200)) for _ in range(300)]
    for text in texts:
        assert fast.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids
