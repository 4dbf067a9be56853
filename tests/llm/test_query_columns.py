"""Every column of the corpus queries over a stored table, against direct searches."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgestream.llm import queries

from .test_alignment import BYTES, both_tokenizers, direct
from .test_manifest import digest, tree

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(f"[^{BLANK}]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").collect(), key=lambda r: r.doc_id)


def rows(query, spark, odd_dir, columns):
    found = query(spark, odd_dir).select("doc_id", *columns).collect()
    result = {r.doc_id: tuple(r)[1:] for r in found}
    assert len(result) == len(found)
    return result


def test_repeated_lines(spark, odd_dir, docs):
    def key(line):
        return line.strip(BLANK).translate(CAPITALS)
    holders = defaultdict(set)
    for r in docs:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(r.doc_id)
    want = {}
    for r in docs:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        want[r.doc_id] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert any(n for _, n, _ in want.values())
    assert rows(queries.repeated_lines, spark, odd_dir, ["n_lines", "n_dropped", "kept_sha256"]) == want


def test_shards(spark, odd_dir, docs):
    got = rows(queries.document_shards, spark, odd_dir, ["size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    data = {r.doc_id: (r.text or "").encode() for r in docs}
    assert {i: x[:3] for i, x in got.items()} == {i: (len(t) + 16, zlib.crc32(t), "bytes") for i, t in data.items()}
    sizes, slots = Counter(), defaultdict(list)
    for size, _, _, shard, slot, grown in got.values():
        sizes[shard] += size
        slots[shard].append(slot)
        assert grown is None
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(40))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(x[0] for x in got.values())


def test_repeated_strings(spark, odd_dir, docs):
    size, places = 200, Counter()
    data = {r.doc_id: (r.text or "").encode() for r in docs}
    for t in data.values():
        places.update(hash(t[i:i + size]) for i in range(len(t) - size + 1))
    want = {}
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - size + 1):
            if places[hash(t[at:at + size])] > 1:
                gone[at:at + size] = True
        spans = int(np.sum(gone[1:] & ~gone[:-1]) + gone[0])
        want[i] = len(t), int(gone.sum()), spans, sha(np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes())
    assert any(n for _, n, _, _ in want.values())
    assert rows(queries.repeated_strings, spark, odd_dir, ["n_bytes", "n_removed", "n_spans", "kept_sha256"]) == want


def test_repeated_passages(spark, odd_dir, docs):
    seen, want = set(), {}
    for r in docs:
        words = WORD.findall(r.text or "")
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 19):
            window = hash(tuple(words[at:at + 20]))
            gone[at:at + 20] |= window in seen
            seen.add(window)
        want[r.doc_id] = len(words), int(gone.sum()), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert any(n for _, n, _ in want.values())
    assert rows(queries.repeated_passages, spark, odd_dir, ["n_words", "n_removed", "kept_sha256"]) == want


def test_measures(spark, odd_dir, docs):
    want = {}
    for r in docs:
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + j for i, g in enumerate(zip(words, words[1:], words[2:], strict=False)) if grams[g] > 1 for j in range(3)}
        want[r.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)),
                          len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))
    assert rows(queries.judged_documents, spark, odd_dir, [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]) == want


def test_encoded_documents_and_balanced_sequences(spark, odd_dir, docs):
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids, "<u4") for r in docs}
    assert rows(queries.encoded_documents, spark, odd_dir, ["n_tokens", "ids_sha256", "decoded_sha256"]) == {
        i: (len(x), sha(x.tobytes()), sha(tokenizer.decode(x.tolist(), skip_special_tokens=False))) for i, x in ids.items()}
    taken, sequences = Counter(), defaultdict(list)
    for r in queries.balanced_sequences(spark, odd_dir).collect():
        own = np.append(ids[r.doc_id], np.uint32(0)).astype("<u4")
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        taken.update((r.doc_id, r.start + i) for i in range(r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(taken) == sum(len(x) + 1 for x in ids.values()) == sum(taken.values())
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and (ends[-1] == 1024 or ends[-1] & (ends[-1] - 1) == 0)


def test_manifest(spark, odd_dir, docs):
    def leaf(r, text):
        return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (r.doc_id, r.source, r.lang, r.n_chars, text)))
    groups = defaultdict(list)
    for r in docs:
        groups[r.source].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r, r.text) for r in groups[g]]) for g in order]
    root, tops = tree([subroot for subroot, _ in trees])
    want = {}
    for g, (subroot, paths), top in zip(order, trees, tops, strict=True):
        for r, path in zip(groups[g], paths, strict=True):
            damaged = r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
            folded = leaf(r, r.text.translate(CAPITALS) if damaged else r.text)
            for before, after in path + top:
                folded = digest(before, folded, after)
            want[r.doc_id] = leaf(r, r.text), subroot, root, digest(*(b + a for b, a in path + top)), folded, folded == root
    assert rows(queries.documents_manifest, spark, odd_dir, ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]) == want


def test_aligned_tokens(spark, odd_dir, docs):
    found = {r.doc_id: direct(r.text, *both_tokenizers_once()) for r in docs}
    links = Counter((g[0][-1], g[1][-1]) for *_, groups in found.values() for g in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    want = {}
    for i, (n_a, n_b, groups) in found.items():
        counts = [(links[g[0][-1], g[1][-1]], highest[g[1][-1]]) for g in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want[i] = n_a, n_b, len(groups), len(groups), sum(n == top for n, top in counts), sum(n for n, _ in counts), sha(text) if n_a else ""
    assert rows(queries.aligned_tokens, spark, odd_dir, [
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]) == want


def both_tokenizers_once(made=[]):  # the tokenizers are slow to load
    if not made:
        made.extend(both_tokenizers())
    return made


def test_nearest_vectors(spark, odd_dir):
    table = {}
    for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect():
        vector = next(x for x in r if isinstance(x, list)) if any(isinstance(x, list) for x in r) else None
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            table[r.vec_id] = np.floor(1024 * np.array(vector, np.float64)).astype(np.int64)
    want = set()
    for i in (i for i in table if i % 100 == 0):
        scores = sorted((-int(table[i] @ v), j) for j, v in table.items() if j != i and len(v) == len(table[i]))
        want |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:10])}
    got = queries.nearest_vectors(spark, odd_dir).select("query_id", "rank", "vec_id", "score").collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want
