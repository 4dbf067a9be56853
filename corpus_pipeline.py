"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, data folder) that works on all documents the
one before it kept.  Run it with ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.llm import line_dedup, packing, quality_rules, secret_scan, similar_texts
from edgestream.llm.queries import tokenizer_path
from edgestream.session import job_dir
from edgestream.sources.tables import read_table


def _documents(docs: DataFrame, text: object, columns: list[str]) -> DataFrame:
    """The columns of the documents table, with the new text and its length."""
    new = docs.withColumn("text", text)
    if "n_chars" in columns:
        new = new.withColumn("n_chars", F.length("text").cast("long"))
    return new.select(*columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that fail the quality rules, and documents that the rules reject."""
    return _documents(quality_rules.clean_lines(docs).where("kept"), F.col("text"), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that many documents share in one of them."""
    return _documents(line_dedup.drop_repeated_lines(docs), F.col("text"), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similar_texts.similarity_classes(docs).where("first_of_class").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; all documents stay."""
    return _documents(secret_scan.find_secrets(docs), secret_scan.redact(F.col("text"), F.col("secrets")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_common_lines),
    ("similar documents", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    root = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    from edgestream.session import build_session

    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
