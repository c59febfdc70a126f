"""Importance resampling against a plain count of all features."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from cartwheel.llm import importance


def plain_features(text: str | None) -> list[int]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [crc32(run.encode()) % 10_000 for run in runs]


def plain_scores(docs, target) -> list[tuple]:
    source, wanted = Counter(), Counter()
    for _, text, *_ in docs:
        source.update(plain_features(text))
    for text in target:
        wanted.update(plain_features(text))
    total, total_wanted = sum(source.values()), sum(wanted.values())
    scored = []
    for doc_id, text, *_ in docs:
        features = plain_features(text)
        ratios = [(wanted[b] + 1) * (total + 10_000) / ((source[b] + 1) * (total_wanted + 10_000)) for b in features]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        draw = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        scored.append((doc_id, len(features), weight, score))
    return scored


def made_up_docs():
    words = ["Zebra", "straße", "ÀB", "漢字", "x1", "tail", "THE", "of", "a" * 300]
    docs = [(i, " ".join(words[(i * k) % 9] for k in range(i)), "z") for i in range(60)]
    return docs + [(60, None, "z"), (61, "", None), (62, "--- !!", "z"), (5, docs[40][1], "z"), (5, docs[40][1], "z"), (None, "The\u0000tail_of  x1.\nend " * 9, "z")]


def test_scores_equal_plain_count(spark):
    docs, target = made_up_docs(), ["Zebra of the tail", None, "漢字 x1 x1"]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, score string").repartition(4)
    rows = importance.resample(spark, table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    expected = plain_scores(docs, target)
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_features, r.weight, r.score)) for r in rows)
    fit = sorted((r for r in rows if r.n_words >= 20), key=lambda r: (-r.score, r.doc_id is not None, r.doc_id))
    drawn = len(fit) * 30 // 100
    assert [r.rank for r in fit if r.rank] == list(range(1, drawn + 1))
    assert {r.doc_id for r in fit[:drawn]} == {r.doc_id for r in rows if r.rank}


def test_weights_keep_other_columns(spark, odd_docs, no_docs):
    gains = importance.bucket_gains(importance.count_features(odd_docs), importance.count_features(no_docs))
    weighed = importance.weigh_documents(odd_docs, gains)
    assert weighed.columns == [*odd_docs.columns, "n_words", "n_features", "weight"]
    assert weighed.count() == odd_docs.count()
    assert importance.resample(spark, no_docs, no_docs).count() == 0
