"""The corpus operators applied to whole tables of a data folder, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (alignment, balanced_packing, bpe, line_dedup, manifest, packing, passage_dedup, quality_rules, secret_scan,
               sharding, similar_texts, suffix_dedup, vector_search)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that five or more documents share."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal size."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", size.alias("bytes"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"))
    shards = sharding.balanced_shards(docs, 40, F.col("bytes"), ["doc_id", "text_crc32"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur elsewhere."""
    kept = suffix_dedup.drop_repeated_strings(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return vector_search.top_k(read_table(spark, sf_dir, "embeddings"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of similar texts and its number of links."""
    return similar_texts.similarity_classes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "class_id", "n_copies", "n_links")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in each document, and how many of the common kinds there are."""
    rules = secret_scan.RULES
    found = secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))
    names = F.array(*[F.lit(r.name) for r in rules])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{rules[kind].name}")
    return found.select("doc_id", *map(number, range(3)), F.sha2(joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias(
        "base_sha256"), joined(F.col("secrets")).alias("spans"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    done = bpe.encode_texts(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return done.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document's text, and whether the quality rules keep it."""
    judged = quality_rules.clean_lines(read_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages of 20 words that came up before."""
    kept = passage_dedup.drop_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 2048."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def documents_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's proof of belonging to the table, and whether it holds for a copy of the table.

    The copy stands for one that was damaged: every fifth document or so lost its capital letters.
    """
    docs = read_table(spark, sf_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    def leaf(text):
        return manifest.row_hash([*map(F.col, ("doc_id", "source", "lang", "n_chars")), text])
    text = F.col("text")
    rows = docs.select("doc_id", "source", leaf(text).alias("leaf"), F.when(
        damaged, leaf(F.translate(text, capitals, capitals.lower()))).alias("copy_leaf"))
    proofs = manifest.prove(rows, "source", "doc_id")
    folded = manifest.fold(F.coalesce("copy_leaf", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def balanced_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in full sequences of 1024, of nearly equal cost."""
    packed = balanced_packing.pack_balanced(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are."""
    pieces = tokenizer_path("piece_bpe_32k.model")
    aligned = alignment.align(read_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", F.floor(F.length("links") / 4).alias("n_links"), "n_best", "count_sum", "groups_sha256")
