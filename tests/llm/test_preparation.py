"""Mixing, shards, tokens, archives, grades and language scores."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import bpe, katz, mixing, quality_classifier, sharding, warc
from tests.llm.test_filters import made_up_texts


def test_mix_meets_targets_in_training_order(spark):
    texts = made_up_texts(600, 1, 40)
    docs = spark.createDataFrame([(i, t, "abc"[i % 7 % 3]) for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    plan = mixing.plan_mix(spark, docs).collect()
    sizes = {s: sum(r.size for r in plan if r.source == s) for s in "abc"}
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source]
        assert sum(len(r.moments) * r.size for r in plan if r.source == source) == pytest.approx(target, abs=40)
    assert all(0 <= m <= 1 for r in plan for m in r.moments)
    assert sorted(plan) == sorted(mixing.plan_mix(spark, docs).collect())
    mixed = mixing.mix(spark, docs)
    assert mixed.columns == docs.columns
    moments = {r.doc_id: set(r.moments) for r in plan}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: len(m) for i, m in moments.items() if m})


def test_shards_hold_every_row_once(spark, odd_docs):
    rows = sharding.shard_documents(spark, odd_docs, 3).collect()
    assert Counter(r.record.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)


def test_shards_are_shuffled_in_small_buckets(spark, workdir):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(400, 2, 20))), "doc_id bigint, text string")
    rows = sharding.write_shards(spark, docs, 2, f"{workdir}/shards", bucket_bytes=4000).where("shard = 0").collect()
    order = [r.record.doc_id for r in sorted(rows, key=lambda r: r.slot)]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.3


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_library(spark, odd_docs, vocabulary_path):
    library = Tokenizer.from_file(vocabulary_path)
    for row, ids, decoded in (
        (r.text or "", r.ids, r.decoded)
        for r in bpe.encode_documents(spark, odd_docs, vocabulary_path).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect()
    ):
        expected = library.encode(row, add_special_tokens=False).ids
        assert ids == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_merges_of_overlapping_pairs(vocabulary_path):
    coder, library = bpe.TextCoder(bpe.Vocabulary.read(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    texts = ["a" * n for n in range(12)] + ["!!!!!!! ???", "I'LL don't 's", "ﬁé é İ ΑΣ", "x" * 3000]
    assert coder.encode(texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_archives_store_equal_payloads_once(spark, workdir):
    rows = [(3, "http://a/\n", "<p>é\r\n\r\nWARC/1.1</p>"), (1, "http://b/", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, None), (4, "http://c/", ""), (5, "u", "five")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    records = {r.page_id: r for r in warc.archive_pages(spark, pages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None),
    }
    assert bytes(records[1].payload).decode() == rows[0][2] and records[3].payload is None
    assert records[3].payload_bytes == records[1].payload_bytes == len(rows[0][2].encode())
    warc.write_archives(spark, pages, f"{workdir}/large", least_bytes=5)
    assert {r.page_id for r in warc.read_archives(spark, f"{workdir}/large").where("record_type = 'revisit'").collect()} == {3}
    assert warc.archive_pages(spark, pages.where("1 = 0")).count() == 0


def test_grades_on_held_out_texts(spark):
    texts = made_up_texts(900, 4)
    marks = [" fine", " so so", " awful"]  # made-up words that give the grade away
    docs = spark.createDataFrame([(i, t + marks[i % 3]) for i, t in enumerate(texts)], "doc_id bigint, text string")
    ratings = docs.where("doc_id < 600").selectExpr("doc_id", "2 - doc_id % 3 as grade")
    model = quality_classifier.fit_ratings(docs, ratings)
    assert np.all(np.diff(model.thresholds) >= 0)
    held_out = quality_classifier.grade_documents(spark, docs.where("doc_id >= 600"), model).collect()
    assert np.mean([r.kept == (r.doc_id % 3 == 0) for r in held_out]) > 0.9
    with pytest.raises(ValueError):
        quality_classifier.fit_ratings(docs, ratings.where("grade = 2"))


@pytest.mark.parametrize("order", [2, 3])
def test_chances_after_every_context_add_up(spark, order):
    texts = [t.split() for t in made_up_texts(50, 6)]
    model = katz.learn(spark, spark.createDataFrame([(" ".join(t),) for t in texts], "text string"), order)
    gains = {(r.key, r.part): r.gain for r in model.gains.collect()}
    words = np.unique(np.concatenate([katz.text_tokens(" ".join(t))[1:] for t in texts]))

    def key(run: list[int]) -> int:
        return run[0] if len(run) == 1 else int(katz.ngram_key(np.array([key(run[:-1])]), np.array([key(run[1:])]))[0])

    def chance(run: list[int]) -> float:
        if len(run) == 1:
            return model.new_word + gains.get((run[0], katz.WORD), 0)
        return chance(run[1:]) + gains.get((key(run[:-1]), katz.CONTEXT), 0) + gains.get((key(run), katz.KNOWN), 0)

    for text in texts[:8]:
        context = katz.text_tokens(" ".join(text))[: order - 1].tolist()
        every = [10 ** chance([*context, word]) for word in [*words.tolist(), 0]]  # 0 stands for all new words
        assert sum(every) == pytest.approx(1)


def test_rare_words_have_contexts_of_their_own(spark):
    common = " ".join(f"w{i}" for i in range(66_000))
    rare = [f"r{i}" for i in range(40)]
    docs = [(0, common), (1, common), (2, " ".join(rare)), (3, " ".join(rare)), (4, " ".join(reversed(rare)))]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in katz.score_documents(spark, docs, docs["doc_id"] > 2).collect()}
    assert score[3] > score[4] + 40


def test_longer_contexts_tell_word_orders_apart(spark):
    # Both held-out texts consist of known pairs; only the first has known triples.
    docs = [(i, t) for i, t in enumerate(["a b c", "x b y"] * 5 + ["a b c", "a b y"])]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    pairs, triples = ({r.doc_id: r.score for r in katz.score_documents(spark, docs, docs["doc_id"] > 9, n).collect()} for n in (2, 3))
    assert pairs[10] == pytest.approx(pairs[11])
    assert triples[10] > triples[11] + 0.5


def test_scores_prefer_known_word_order(spark, odd_docs, no_docs):
    texts = made_up_texts(40, 8) * 3
    turned = [" ".join(reversed(t.split())) for t in texts[:40]]
    docs = spark.createDataFrame(list(enumerate(texts + turned)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in katz.score_documents(spark, docs, docs["doc_id"] >= 80).collect()}
    assert all(rows[i].score > rows[i + 40].score for i in range(80, 120))
    assert rows[0].n_tokens == rows[0].n_known == 81
    odd = katz.score_documents(spark, odd_docs, odd_docs["doc_id"] == 6).collect()
    assert len(odd) == odd_docs.count() and all(np.isfinite([r.score, r.base_score]).all() for r in odd)
    assert katz.score_documents(spark, no_docs, no_docs["doc_id"] == 6).count() == 0
