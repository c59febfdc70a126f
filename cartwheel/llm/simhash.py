"""Near-duplicate documents by SimHash fingerprints, searched with tables of pivot distances.

A fingerprint has a bit for each bit that is set in over half of the hashes of a
text's three-word shingles. Documents are linked if their fingerprints differ in
at most three of 64 bits, and connected documents form a group.

Fingerprints that differ in three bits agree on at least two of five stretches of
bits, so only fingerprints that share two stretches meet. Among these, distances
to many fixed reference fingerprints, the pivots, are computed once for each. Two
fingerprints are at least as far apart as their distances to any pivot differ, so
pairs with a difference above three are discarded, and the rest is verified.

Equal fingerprints are combined first, and each batch reports a tree of links
instead of all pairs, so thousands of copies stay a small job.

Texts are lower-cased (A to Z only) and split at ASCII white space. Shorter texts
are one shingle; null and empty texts have the fingerprint zero, which links like
any other. Repeated rows share a group. Rows without an id are grouped by those
with one. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import drop_marked, store, text_key, whole_text
from cartwheel.plans.components import connect

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
STRETCHES = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit, number of bits
PIVOTS = np.random.default_rng(2024).integers(0, 2**64, 24, dtype=np.uint64)
ROWS_PER_GROUP = 300_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit fingerprint, as a signed integer."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        ones += np.unpackbits(hashes[start : start + (1 << 15)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_task(shingle_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["doc_id", "text_key", "fingerprint"]
            )

    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, fingerprint`` of every row of ``docs`` (``doc_id, text``)."""
    text = whole_text()
    rows = docs.select(F.col("doc_id").cast("bigint"), text_key(text).alias("text_key"), text.alias("text"))
    return rows.mapInArrow(_fingerprint_task(shingle_words), "doc_id bigint, text_key bigint, fingerprint bigint")


def _tree(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each node to the smallest one it is connected to, in place of all links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def close_pairs(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes with equal keys whose fingerprints differ in at most ``most_bits`` bits, as a tree."""
    first = np.bitwise_count(prints ^ PIVOTS[0])
    order = np.lexsort((first, keys))
    keys, prints, nodes = keys[order], prints[order], nodes[order]
    to_pivots = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left = np.arange(len(keys))
    a = b = np.empty(0, np.int64)
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(keys)]
        right = left + step
        # Rows are sorted by key and distance to the first pivot: past the bound, no later row can match.
        near = (keys[left] == keys[right]) & (to_pivots[right, 0] - to_pivots[left, 0] <= most_bits)
        left, right = left[near], right[near]
        apart = np.abs(to_pivots[left] - to_pivots[right]).max(axis=1, initial=0)
        i, j = left[apart <= most_bits], right[apart <= most_bits]
        same = np.bitwise_count(prints[i] ^ prints[j]) <= most_bits
        a, b = np.append(a, nodes[i[same]]), np.append(b, nodes[j[same]])
        if len(a) > PAIRS_AT_ONCE:
            a, b = _tree(a, b)
    return _tree(a, b) if len(a) else (a, b)


def _pair_task(most_bits: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        keys, prints, nodes = (table[c].to_numpy() for c in ("key", "fingerprint", "node"))
        a, b = close_pairs(keys, prints.view(np.uint64), nodes, most_bits)
        return pa.table({"a": a, "b": b})

    return run


def find_groups(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Every row of ``docs`` with its group: ``doc_id, text_key, fingerprint, component_id``.

    The group's id is the smallest document id in it. ``most_bits`` is three at most.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fingerprints are compared up to {MOST_BITS} bits, not {most_bits}")
    rows = store(spark, fingerprints(docs, shingle_words), "fingerprints")
    prints = store(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    keys = []
    for k, pair in enumerate(combinations(STRETCHES, 2)):
        (a, a_bits), (b, b_bits) = pair
        low = F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << a_bits) - 1))
        high = F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit((1 << b_bits) - 1))
        keys.append((F.lit(k).cast("long") * (1 << 26)) + low * (1 << 13) + high)
    parts = max(1, math.ceil(prints.count() * len(keys) / ROWS_PER_GROUP))
    links = (
        prints.where("node is not null")
        .select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
        .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
        .groupBy("part")
        .applyInArrow(_pair_task(most_bits), "a bigint, b bigint")
    )
    groups = prints.join(connect(spark, links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(store(spark, groups, "fingerprint-groups"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id"
    )


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, all columns unchanged."""
    groups = find_groups(spark, docs, shingle_words, most_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id", "text_key")
    return drop_marked(docs, store(spark, dropped, "near-copies"))
