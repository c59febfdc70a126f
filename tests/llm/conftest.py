"""Documents with nulls, ties, repeats and clashing column names, made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, "one two three four five six seven eight", "b", "x"),
        (2, "one two three four five six seven eight", "a", "x"),
        (2, "one two three four five six seven eight", "a", "x"),
        (3, None, None, None),
        (4, "", "a", None),
        (5, "word " * 30_000, "a", "y"),
        (6, "Ünïcode — 漢字 ΑΣ <|endoftext|>\n\n\tend", None, "y"),
        (None, "a text without an id", "b", "y"),
    ]
    # Columns named like those that the operators add.
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, kept string").selectExpr(
        "*", "kept as digest", "kept as size", "kept as shard", "kept as moment"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("1 = 0")
