"""Exact deduplication of whole texts with an index of live digests.

A text is known by its SHA-256 digest. The index is a table with one row per
live text: its digest, the id of the document that stays (the largest) and the
number of copies. Rows are dealt out by digest, and each partition works behind
a cuckoo filter: a digest that the filter does not hold is new and is stored at
once; a hit is verified against the stored keys of its bucket. Texts can also be
withdrawn, which removes their digests. When the filter overflows it is rebuilt
at twice the size from the stored keys.

Copies are combined within each scan task first, so a text that makes up a
third of the corpus reaches its partition as a few rows.

A null text counts as empty, and empty texts are equal to each other. Rows that
repeat a document id and text stand for the same document and get the same
verdict; of those that stay, ``drop_copies`` returns one row. A null id never wins
over another id; a group without ids is treated like rows with the same id. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.cuckoo import CuckooFilter, FilterFull
from cartwheel.llm.text import drop_marked, merge_repeats, store, text_key, whole_text

INDEX_COLUMNS = "digest binary, keep_id bigint, group_size bigint"
_CHANGE = "digest binary, keep_id bigint, group_size bigint, step int"
STORED, WITHDRAWN, ADDED = 0, 1, 2
BATCH = 50_000
DIGESTS_PER_PARTITION = 500_000  # about 150 MB of a worker's memory


class DigestIndex:
    """The live digests of one partition: stored keys in buckets behind a cuckoo filter."""

    def __init__(self) -> None:
        self._filter = CuckooFilter()
        self._buckets: dict[int, list[list]] = {}
        self.lookups = 0

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[:8], "big")

    def _verified(self, key: int, digest: bytes) -> list | None:
        """The stored entry of this very digest; only filter hits come here."""
        self.lookups += 1
        return next((entry for entry in self._buckets.get(key, ()) if entry[0] == digest), None)

    def _keys(self) -> Iterator[int]:
        return (key for key, entries in self._buckets.items() for _ in entries)

    def add(self, digest: bytes, keep_id: int | None, copies: int) -> None:
        key = self._key(digest)
        entry = self._verified(key, digest) if key in self._filter else None
        if entry is not None:
            entry[2] += copies
            if entry[1] is None or keep_id is not None and keep_id > entry[1]:
                entry[1] = keep_id
            return
        self._buckets.setdefault(key, []).append([digest, keep_id, copies])
        try:
            self._filter.add(key)
        except FilterFull:
            self._filter = CuckooFilter.holding(self._keys(), self._filter.room * 2)

    def withdraw(self, digest: bytes) -> None:
        key = self._key(digest)
        entry = self._verified(key, digest) if key in self._filter else None
        if entry is None:
            return
        self._filter.remove(key)
        self._buckets[key].remove(entry)
        if not self._buckets[key]:
            del self._buckets[key]

    def __iter__(self) -> Iterator[list]:
        return (entry for entries in self._buckets.values() for entry in entries)


def _apply_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = DigestIndex()
    for batch in batches:
        for digest, keep_id, copies, step in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if step == WITHDRAWN:
                index.withdraw(digest)
            else:
                index.add(digest, keep_id, copies)
    rows: list[list] = []
    for entry in index:
        rows.append(entry)
        if len(rows) == BATCH:
            yield _index_batch(rows)
            rows = []
    yield _index_batch(rows)


def _index_batch(rows: list[list]) -> pa.RecordBatch:
    digests, ids, sizes = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.record_batch(
        [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())],
        ["digest", "keep_id", "group_size"],
    )


def _combine_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest for every few batches of a task: the largest id and the number of rows."""

    def combined(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pa.Table.from_batches(held).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
        sizes = pc.cast(groups["count_all"], pa.int64())
        table = pa.table({"digest": groups["digest"], "keep_id": groups["doc_id_max"], "group_size": sizes})
        yield from table.to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH * 10:
            yield from combined(held)
            held = []
    if held:
        yield from combined(held)


def digest_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, digest`` of every row."""
    text = F.col("text")
    return docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id", text_key(text).alias("text_key"), F.unhex(F.sha2(text, 256)).alias("digest")
    )


def update_index(index: DataFrame | None, added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after withdrawing texts (``digest``) and adding documents (``doc_id, digest``).

    Withdrawals come first, so a text that is withdrawn and added again is live
    with its new copies alone. The number of partitions follows the number of rows.
    """
    parts = []
    if index is not None:
        parts.append(index.select("digest", "keep_id", "group_size", F.lit(STORED).alias("step")))
    if withdrawn is not None:
        no_id = F.lit(None).cast("bigint").alias("keep_id")
        parts.append(withdrawn.select("digest", no_id, F.lit(0).cast("bigint").alias("group_size"), F.lit(WITHDRAWN).alias("step")).distinct())
    if added is not None:
        copies = added.select("doc_id", "digest").mapInArrow(_combine_copies, INDEX_COLUMNS)
        parts.append(copies.withColumn("step", F.lit(ADDED)))
    rows = sum(table.count() for table in (index, added) if table is not None)
    changes = parts[0]
    least = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for part in parts[1:]:
        changes = changes.union(part)
    changes = changes.repartition(max(least, math.ceil(rows / DIGESTS_PER_PARTITION)), "digest")
    if len(parts) > 1:
        changes = changes.sortWithinPartitions("step")
    return changes.mapInArrow(_apply_changes, INDEX_COLUMNS)


def find_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its group: ``doc_id, text_key, digest, keep_id, group_size, kept``."""
    digests = store(spark, digest_documents(docs), "text-digests")
    index = store(spark, update_index(None, digests), "digest-index")
    return digests.join(index, "digest").select(
        "doc_id", "text_key", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that with the largest id, all columns unchanged."""
    copies = store(spark, find_copies(spark, docs).where("group_size > 1").select("doc_id", "text_key", "kept"), "repeated-texts")
    left = drop_marked(docs, copies.where(~F.col("kept")).select("doc_id", "text_key"))
    repeated = copies.where("kept").groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    return left if repeated.isEmpty() else merge_repeats(left, store(spark, repeated, "repeated-rows"))
