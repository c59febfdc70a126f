"""Whole results of the corpus operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import exact_dedup, katz, mixing, sharding, warc


def draw_texts(count: int, seed: int, vocabulary: int = 12) -> list[str | None]:
    draw = random.Random(seed)
    texts = [" ".join(f"W{draw.randrange(vocabulary) ** 2 // vocabulary}é" for _ in range(draw.randrange(25))) for _ in range(count)]
    return [*texts, None, "", " \t\n", "never seen\x0bwords"]


class PlainKatz:
    """The backoff model with dictionaries and recursion."""

    def __init__(self, texts: list[list], order: int):
        runs = [Counter(tuple(t[i : i + n]) for t in texts for i in range(len(t) - n + 1)) for n in range(1, order + 1)]
        self.alone = {w: c for (w,), c in runs[0].items() if w != "<start>"}
        self.tokens = sum(self.alone.values())
        self.mass = self.tokens + 0.5 * (len(self.alone) + 1)
        self.after: dict[tuple, dict] = defaultdict(dict)
        self.discounts = [None, None]
        for own in runs[1:]:
            seen = Counter(own.values())
            self.discounts.append(katz.discounts([seen[r] for r in range(1, 7)]))
            for run, times in own.items():
                self.after[run[:-1]][run[-1]] = times

    def chance(self, context: tuple, word) -> float:
        if not context:
            return (self.alone.get(word, 0) + 0.5) / self.mass
        if context not in self.after:
            return self.chance(context[1:], word)
        after, discounts = self.after[context], self.discounts[len(context) + 1]
        kept = {w: c * discounts[c - 1] if c <= 5 else c for w, c in after.items()}
        unseen = 1 - sum(self.chance(context[1:], w) for w in after)
        times = sum(after.values())
        total = times if sum(kept.values()) < times else times + 1
        if word in after:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) / unseen * self.chance(context[1:], word)


@pytest.mark.parametrize("order", [2, 3])
def test_language_scores(spark, order):
    check_language_scores(spark, order)


@pytest.mark.parametrize("order", [2, 3])
def test_language_scores_with_shared_and_unranked_words(spark, order, monkeypatch):
    monkeypatch.setattr(katz, "RANKED_WORDS", 9)
    monkeypatch.setattr(katz, "TOKENS_PER_BUCKET", 40)
    check_language_scores(spark, order)


def check_language_scores(spark, order):
    texts = draw_texts(120, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokens = [["<start>", *(text or "").encode().lower().split(), "<end>"] for text in texts]
    model = PlainKatz([t for i, t in enumerate(tokens) if i % 4], order)
    rows = katz.score_documents(spark, docs, F.col("doc_id") % 4 == 0, order).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own) - 1, sum(w in model.alone for w in own[1:]))
        assert (row.held_out, row.train_tokens) == (row.doc_id % 4 == 0, model.tokens)
        assert row.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in own[1:]))
        chances = [model.chance(tuple(own[max(0, i - order + 1) : i]), own[i]) for i in range(1, len(own))]
        assert row.score == pytest.approx(sum(map(math.log10, chances)))


def test_targets_of_the_mix(spark):
    sizes = {"a": 30, "b": 900, "c": 400, "d": 2000, None: 70}
    rows = [(10 * i + k, "x " * (size // 10), source) for i, (source, size) in enumerate(sizes.items()) for k in range(10)]
    weights = dict(zip(sizes, [5, 2, 1, 5, 2], strict=True))
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_sources:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} or share
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    plan = mixing.plan_mix(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.source: r.target for r in plan} == pytest.approx(targets)


def test_mix_holds_repeated_rows_as_often_as_planned(spark):
    rows = [(1, "a b c", "x")] * 6 + [(None, "d e", "x")] * 4 + [(2, "f", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    planned = Counter()
    for row in mixing.plan_mix(spark, docs).collect():
        planned[row.doc_id] += len(row.moments)
    assert Counter(r.doc_id for r in mixing.mix(spark, docs).collect()) == +planned


def test_groups_of_equal_texts(spark):
    texts = draw_texts(60, 5, 2) * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_dedup.find_copies(spark, docs).collect()}
    assert found == {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}


def test_one_row_stays_of_copies_with_one_id_or_none(spark):
    rows = [(1, "a", "x"), (1, "a", "y"), (None, "b", "x"), (None, "b", "x"), (3, "c", "x"), (3, "d", "x"), (2, "a", "x"), (2, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_key string")
    left = exact_dedup.drop_copies(spark, docs)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([(2, "a", "x"), (None, "b", "x"), (3, "c", "x"), (3, "d", "x")])


def test_shards_by_size_checksum_and_place(spark):
    texts = draw_texts(80, 7)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = sharding.shard_documents(spark, docs, 4).collect()
    assert Counter((r.record.doc_id, zlib.crc32((r.record.text or "").encode())) for r in rows) == Counter(
        (i, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    )
    again = {r.record.doc_id: r.shard for r in sharding.shard_documents(spark, docs, 5).collect()}
    assert again == {r.record.doc_id: r.grown_shard for r in rows}


def test_archived_pages(spark):
    html = draw_texts(50, 9, 2) * 2
    pages = spark.createDataFrame([(i, f"http://p/{i}", h, "x") for i, h in enumerate(html)], "page_id bigint, url string, html string, payload string")
    first: dict[str, int] = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    expected = set()
    for i, h in enumerate(html):
        data = (h or "").encode()
        refers = None if first[h or ""] == i else first[h or ""]
        expected.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if refers is not None else "response", refers))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r) for r in warc.archive_pages(spark, pages).select(columns).collect()} == expected


def test_archives_are_joined_and_written_anew(spark, workdir):
    schema = "page_id bigint, url string, html string"
    warc.write_archives(spark, spark.createDataFrame([(5, "a", "one"), (6, "b", "one"), (7, "c", "two")], schema), f"{workdir}/old")
    warc.write_archives(spark, spark.createDataFrame([(2, "d", "two"), (9, "e", "three"), (10, "f", "three")], schema), f"{workdir}/new")
    both = warc.read_archives(spark, f"{workdir}/old").union(warc.read_archives(spark, f"{workdir}/new"))
    both = both.where("page_id != 9")  # its revisit, page 10, has no response any more
    warc.write_records(spark, both, f"{workdir}/joined")
    joined = warc.read_archives(spark, f"{workdir}/joined")
    assert {r.page_id: (r.record_type, r.refers_to) for r in joined.collect()} == {
        2: ("response", None), 5: ("response", None), 6: ("revisit", 5), 7: ("revisit", 2), 10: ("revisit", 9),
    }
    filled = {r.page_id: r.payload and bytes(r.payload) for r in warc.fill_revisits(joined).collect()}
    assert filled == {2: b"two", 5: b"one", 6: b"one", 7: b"two", 10: None}


def test_files_of_long_records_hold_fewer(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 40_000)  # 10 bytes for each of 4,000 records
    rows = [(i, "u", f"{i:05}" * (1 if i < 40 else 400)) for i in range(60)]
    warc.write_archives(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1), f"{workdir}/a")
    assert warc.read_archives(spark, f"{workdir}/a").count() == 60
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{workdir}/a").select("length").collect()]
    assert len(sizes) > 2 and max(sizes) < 40_000 + 60 * 600
