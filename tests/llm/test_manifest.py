"""Dataset manifests against a plain tree of hashes."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cartwheel.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [None if value is None else str(value) for value in row[:5]]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The last node over ``leaves`` and the siblings of each leaf, run by run."""
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    proofs: list[list[str]] = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_proofs(rows) -> list[tuple]:
    def order(value):
        return value is not None, value

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (order(r[1]), order(r[0]), plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [plain_tree([plain_leaf(row) for row in group]) for group in groups.values()]
    root, above = plain_tree([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, proofs), top in zip(groups.values(), trees, above, strict=True):
        for row, proof in zip(group, proofs, strict=True):
            found.append((row[0], plain_leaf(row), subroot, root, digest("".join(proof + top))))
    return found


def proofs(spark, docs):
    rows = manifest.prove(manifest.build_manifest(spark, docs))
    return rows.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(rows.path), manifest.fold(rows.leaf, rows.path))


@pytest.mark.parametrize("sources", [1, 3, 20])
def test_proofs_equal_a_plain_tree(spark, sources):
    sizes = [1, 16, 17, 300, 33] + [2] * 15
    rows = [(s * 1000 + i, None if s == 2 else f"ß{s}", "en", i, f"Text {i}", "x") for s in range(sources) for i in range(sizes[s])]
    rows += [(None, "ß0", None, None, None, "x"), (7, "ß0", None, 0, "", "x"), (7, "ß0", None, 0, "", "x")]
    got = [tuple(row) for row in proofs(spark, spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(map(str, plain_proofs(rows))) == sorted(str(row[:5]) for row in got)
    assert all(row[5] == row[3] for row in got)


def test_changed_text_fails(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"Text {i}", "") for i in range(40)], SCHEMA)
    changed = manifest.leaf_digest(docs.doc_id, docs.source, docs.lang, docs.n_chars, docs.lang)
    rows = manifest.prove(manifest.build_manifest(spark, docs, received=changed))
    assert rows.where(manifest.fold(rows.received, rows.path) == rows.root).count() == 0


def test_empty_table(spark):
    assert proofs(spark, spark.createDataFrame([], SCHEMA)).count() == 0
