"""Corpus jobs over a folder of tables stored as ``<name>.parquet``.

Each job takes a session and the folder, runs its operator over the whole table
and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    bpe,
    exact_dedup,
    importance,
    katz,
    line_dedup,
    manifest,
    mixing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    warc,
)
from cartwheel.llm.text import lower_ascii, whole_text
from cartwheel.sources.tables import load


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the combined quality rules accept it."""
    return quality_rules.score_documents(spark, load(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each group that stays."""
    return exact_dedup.find_copies(spark, load(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a curriculum of 150% of all words takes from every document, and when in training."""
    taken = (F.size("moments") * F.col("size")).cast("long")
    return mixing.plan_mix(spark, load(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "moments"
    )


def shuffled_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Shard and place of every document after a shuffle into training shards, read back from the files."""
    rows = sharding.shard_documents(spark, load(spark, root, "documents"), shards)
    text = whole_text("record.text")
    return rows.select(
        "record.doc_id",
        sharding.record_size(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked, named by their smallest document id."""
    print_text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.find_groups(spark, load(spark, root, "documents")).select(
        "doc_id", print_text.alias("fingerprint"), "component_id"
    )


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    The vocabulary file is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names if none is given.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return bpe.encode_documents(spark, load(spark, root, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Type, payload digest and reference of every page's record, read back from archives that store payloads once."""
    return warc.archive_pages(spark, load(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and chance of the top grade for every document.

    The ratings are 0 for poor text, 1 for sound but toxic text and 2 for sound text.
    """
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    ratings = labels.select("doc_id", F.when(F.col("quality") == 1, 2 - F.col("toxic")).otherwise(0 * F.col("quality")).alias("grade"))
    return quality_classifier.grade_documents(spark, docs, quality_classifier.fit_ratings(docs, ratings))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model of four fifths of the corpus."""
    docs = load(spark, root, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return katz.score_documents(spark, docs, fold == 1)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of the lines of every document that repeat an earlier line exactly or up to a tenth of their words."""
    return line_dedup.repeated_lines(spark, load(spark, root, "documents")).select("doc_id", "n_lines", "removed")


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur anywhere else."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return repeated_passages.find_repeats(spark, load(spark, root, "documents")).select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def verified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests and proofs of all documents, and whether each still leads to the root.

    A fifth of the documents, chosen by id, is checked with its text in lower case, as if changed after signing.
    """
    docs = load(spark, root, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    fields = [F.when(changed, lower_ascii(F.col("text"))).otherwise(F.col("text")) if name == "text" else F.col(name) for name in manifest.FIELDS]
    signed = manifest.build_manifest(spark, docs, received=manifest.leaf_digest(*fields))
    rows = manifest.prove(signed).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.col("received"), F.col("path")).alias("folded_root"),
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by likeness to the benchmark texts, and the ranks of the 5% that are drawn."""
    docs, target = load(spark, root, "documents"), load(spark, root, "benchmark")
    return importance.resample(spark, docs, target).select("doc_id", "n_features", "weight", "score", "rank")
