"""Quality rules, exact copies, near copies and repeated lines against plain versions of each."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cartwheel.llm import exact_dedup, line_dedup, quality_rules, simhash
from cartwheel.llm.cuckoo import CuckooFilter


def made_up_texts(count: int, seed: int, words: int = 80) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(500)}ord" for _ in range(words)) + "." for _ in range(count)]


def plain_measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for own in places.values() if len(own) > 1 for i in own for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_count(spark, odd_docs):
    texts = ["a b c a b c x a b c", "l 1\nl 1\n \nl 2", "a a a a a", "* # <b> c&d"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts, 10)], "doc_id bigint, text string")
    docs = docs.union(odd_docs.select("doc_id", "text"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = Counter((r[0], *r[1:]) for r in quality_rules.measure(docs).select("doc_id", *columns).collect())
    assert got == Counter((r.doc_id, *plain_measures(r.text)) for r in docs.collect())


def test_rules_together_reject_junk_and_keep_prose(spark):
    good = made_up_texts(300, 1)
    junk = [" ".join(w + "***" for w in text.split()) for text in made_up_texts(40, 2)]
    docs = spark.createDataFrame(list(enumerate(good + junk + ["short"])), "doc_id bigint, text string")
    kept = {r.doc_id for r in quality_rules.keep_good(spark, docs).collect()}
    assert kept == set(range(300))


def test_clean_corpus_stays_whole(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(200, 3))), "doc_id bigint, text string")
    assert quality_rules.keep_good(spark, docs).count() == 200


def test_cuckoo_filter_holds_forgets_and_overflows():
    draw = random.Random(5)
    digests = [draw.getrandbits(64) for _ in range(5000)]
    held = CuckooFilter.holding(digests, room=16)
    assert all(d in held for d in digests)
    for digest in digests[:2500]:
        held.remove(digest)
    assert all(d in held for d in digests[2500:])
    assert sum(d in held for d in digests[:2500]) < 25


def test_largest_id_of_equal_texts_stays(spark, odd_docs):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(spark, odd_docs).collect()}
    assert {(1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)} <= rows
    left = exact_dedup.drop_copies(spark, odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([2, 4, 5, 6, None])


def test_withdrawn_text_can_come_back(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id bigint, text string")
    digests = exact_dedup.digest_documents(docs)
    index = exact_dedup.update_index(None, digests)
    index = exact_dedup.update_index(index, digests.where("doc_id = 1"), digests.where("doc_id = 2"))
    assert {(r.keep_id, r.group_size) for r in index.collect()} == {(1, 1), (3, 1)}


def test_fingerprint_groups_match_all_pairs(spark, odd_docs):
    texts = made_up_texts(60, 7, 300)
    texts += [" ".join(t.split()[:-2]) for t in texts[:30]] + [" ".join(t.split()[3:]) for t in texts[:30]]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id bigint, text string").union(odd_docs.select("doc_id", "text"))
    rows = simhash.find_groups(spark, docs).where("doc_id is not null").collect()
    prints = np.array([r.fingerprint for r in rows]).view(np.uint64)
    group = [r.doc_id for r in rows]
    for _ in rows:
        near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
        group = [min(group[j] for j in own) for own in near]
    assert [r.component_id for r in rows] == group
    assert len(set(group)) < len({r.doc_id for r in rows})


def within_a_tenth(a: list[str], b: list[str]) -> bool:
    if a == b:
        return True
    if min(len(a), len(b)) < line_dedup.NEAR_FROM_WORDS:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= max(1, max(len(a), len(b)) // 10)


def test_repeated_lines_match_all_pairs(spark):
    draw = random.Random(11)
    base = [[f"w{draw.randrange(6)}" for _ in range(draw.choice([3, 8, 9, 12, 19, 20, 33, 50]))] for _ in range(30)]
    docs = []
    for doc_id in range(120):
        lines = []
        for _ in range(draw.randrange(5)):
            words = list(draw.choice(base))
            for _ in range(draw.choice([0, 0, 1, 2, 4, 6])):
                at = draw.randrange(len(words))
                words[at : at + draw.randrange(2)] = [f"w{draw.randrange(6)}"] * draw.randrange(2)
            lines.append(" ".join(words[draw.randrange(2) :]))
        docs.append((doc_id, "\n".join(lines)))
    seen, expected = [], {}
    for doc_id, text in docs:
        expected[doc_id] = []
        for number, line in enumerate(text.split("\n")):
            if words := line.split():
                if any(within_a_tenth(words, other) for other in seen):
                    expected[doc_id].append(number)
                seen.append(words)
    found = line_dedup.repeated_lines(spark, spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.removed for r in found} == expected


def test_near_lines_meet_at_one_key():
    """Lines that share several keys are compared, and their words sent, for the first of these only."""
    keys = [3, 5, 8, 9]
    rows = [{"key": key, "line": line, "words": 30, "low": 7, "high": 1, "rarest": keys} for key in keys for line in (1, 2)]
    rows.append({"key": 8, "line": 4, "words": 30, "low": 7, "high": 1, "rarest": [8, 99, 99, 99]})
    met = line_dedup._partner_task(pa.Table.from_pylist(rows)).to_pylist()
    assert {(r["key"], r["of_line"]) for r in met} == {(3, 1), (3, 2), (8, 1), (8, 2), (8, 4)}


def test_texts_lose_their_repeated_lines(spark):
    rows = [(1, "a b\n\nc d", "x"), (2, "e f\na b\n\ng h", "y"), (2, "i j\nk l", "z"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, removed string")
    left = line_dedup.drop_repeated_lines(spark, docs)
    assert left.columns == docs.columns
    assert {tuple(r) for r in left.collect()} == {rows[0], (2, "e f\n\ng h", "y"), rows[2], rows[3]}


def test_empty_and_odd_tables(spark, odd_docs, no_docs):
    for step in (quality_rules.keep_good, exact_dedup.drop_copies, simhash.drop_near_copies, line_dedup.repeated_lines):
        assert step(spark, no_docs).count() == 0
        assert step(spark, odd_docs).count() <= odd_docs.count()
