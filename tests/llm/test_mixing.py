"""The source mix on odd tables: empty sources, repeated rows, nulls."""

from __future__ import annotations

import pytest

from cartwheel.llm import mixing

SCHEMA = "doc_id bigint, text string, source string"


def plan(spark, rows):
    found = mixing.plan_mix(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("words", [0, 40])
def test_nothing_is_taken_from_a_source_without_words(spark, words):
    rows = [(i, " ", "a") for i in range(5)] + [(9, None, None)] + [(10 + i, "word " * words, "b") for i in range(20)]
    found = plan(spark, rows)
    assert all(not r.moments and r.target == 0 for r in found if not r.source_size)
    taken = sum(len(r.moments) * r.size for r in found)
    assert taken == pytest.approx(1.5 * 20 * words, abs=words)


def test_repeated_rows_and_missing_ids_are_rows_of_their_own(spark):
    rows = [(1, "a b c", "x")] * 3 + [(None, "a b c", "x"), (None, "d", None)]
    found = plan(spark, rows)
    assert sorted(r.size for r in found) == [1, 3, 3, 3, 3]
    assert {(r.source, r.source_size) for r in found} == {("x", 12), (None, 1)}
    assert sum(len(r.moments) * r.size for r in found) == pytest.approx(1.5 * 13, abs=3)
