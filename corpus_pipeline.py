"""Prepares a corpus for training: quality, copies, near copies, mix and tokens.

Each stage takes a session, the documents that the stage before it left and the
folder of tables, and returns a DataFrame that is written as Parquet and read
again for the next stage. The last one returns the token ids of the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from cartwheel.llm.text import store
from cartwheel.sources.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject together."""
    return quality_rules.keep_good(spark, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal texts."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked."""
    return simhash.drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents to meet the sources' target weights, in training order."""
    return mixing.mix(spark, docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    name, stage = STAGES[-1]
    return store(spark, stage(spark, docs, sf_dir), name)
