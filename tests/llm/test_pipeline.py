"""The five stages on a small folder of made-up documents."""

import os
import random

import corpus_pipeline
from edgestream.llm import queries

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def text(seed: int, changed: str = "") -> str:
    pick = random.Random(seed)
    lines = [" ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(9)) for _ in range(20)]
    return "\n".join([*lines[:10], lines[10] + changed, *lines[11:]])


def test_stages(spark, scratch):
    line = "This very line is shared by all the documents of the small table here."
    # the password is made up for the test
    texts = [f"{text(i)}\n{line}" for i in range(8)] + [text(3, " not"), "too short", None, text(20) + "\npassword=abcdefgh12345678"]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == COLUMNS
        rows = {r["doc_id"]: r for r in docs.collect()}
        assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
        kept.append(rows)
    good, lines, single, hidden = kept
    assert sorted(good) == [*range(9), 11]
    assert [i for i, r in lines.items() if line in r["text"]] == [7]
    assert sorted(single) == [*range(8), 11]
    assert hidden[11]["text"].endswith("\n[secret]")
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, scratch).collect()} == set(single)


def test_run_and_queries_over_stored_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    for query in (queries.repeated_lines, queries.document_shards, queries.repeated_strings, queries.similar_documents, queries.secrets,
                  queries.encoded_documents, queries.judged_documents, queries.repeated_passages):
        assert query(spark, odd_dir).count() == documents
    assert queries.packed_documents(spark, odd_dir).select("doc_id").count() >= documents
    assert queries.nearest_vectors(spark, odd_dir).count() > 0
