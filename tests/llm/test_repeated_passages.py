"""Removal of repeated passages against a plain comparison of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import repeated_passages


def plain_cut(texts: list[str | None], length: int) -> list[bytes]:
    """What is left of each text after counting every string of ``length`` bytes."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i : i + length] for text in data for i in range(len(text) - length + 1))
    kept = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept.append(bytes(byte for byte, flag in zip(text, gone) if not flag))
    return kept


def made_up_texts() -> list[str | None]:
    """Random texts that share passages of many lengths, at their ends and inside, made up for the test."""
    draw = random.Random(5)

    def fresh(size: int) -> str:
        return "".join(draw.choices("abcdé ", k=size))

    shared = [fresh(size) for size in (30, 39, 40, 41, 60, 150, 400)]
    texts: list[str | None] = []
    for _ in range(60):
        parts = [fresh(draw.randrange(0, 80))]
        for passage in draw.choices(shared, k=draw.randrange(3)):
            cut = draw.randrange(0, 12)
            parts += [passage[cut:], fresh(draw.randrange(0, 60))]
        texts.append("".join(parts))
    return texts + [None, "", "ab" * 300, texts[3], texts[3], "x" * 39, "x" * 39, "y" * 40, "漢字" * 30 + fresh(50)]


@pytest.mark.parametrize("most", [repeated_passages.MOST_MEMBERS, 2])
def test_removal_equals_plain_comparison(spark, most):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = {r.doc_id: r for r in repeated_passages.find_repeats(spark, docs, 40, most).collect()}
    assert len(rows) == len(texts)
    for number, (text, kept) in enumerate(zip(texts, plain_cut(texts, 40), strict=True)):
        spans = [span.asDict() for span in rows[number].spans]
        assert repeated_passages.without((text or "").encode(), spans) == kept
        assert rows[number].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert rows[number].n_bytes == len((text or "").encode())
        assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))


def test_texts_without_repeats_keep_all_columns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 50 or None, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    kept = repeated_passages.drop_repeats(spark, docs, 40)
    assert kept.columns == ["doc_id", "text", "spans", "kept_bytes"]
    assert [bytes(r.kept_bytes) for r in kept.orderBy("spans").collect()] == plain_cut(texts, 40)


def test_odd_rows(spark, odd_docs, no_docs):
    rows = repeated_passages.find_repeats(spark, odd_docs)
    left = {(r.doc_id, r.n_bytes): r.removed for r in rows.withColumn("removed", F.size("spans")).collect()}
    assert rows.count() == odd_docs.count()
    assert left[(5, 150_000)] == 1 and left[(3, 0)] == 0
    assert repeated_passages.find_repeats(spark, no_docs).count() == 0
