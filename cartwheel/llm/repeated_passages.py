"""Removes passages that occur anywhere else, whole texts compared as UTF-8 bytes.

A byte goes if a string of ``length`` bytes that covers it also starts at another
place of the corpus, in the same text or in another. Strings never cross texts,
overlaps count, and all strings are judged on the texts as given.

The method is that of a suffix array built by bucket refinement, without the order
that removal does not need: places whose texts begin alike share a bucket, and a
bucket is split by the buckets that its members have some bytes further on. So the
depth to which the members agree doubles with each step.

1. A few places of each text, those with the least identifier of a gram in reach of
   every string, form the first buckets. Spark counts them. Most have one member,
   and the strings around them are known to occur once.
2. Buckets whose members agree in everything around them are settled as well: all
   of it repeats. One member of such a group stands for it from here on.
3. The text around the other members is brought together by bucket, and each task
   refines the buckets of its share to the full length, on the bytes themselves.

Buckets with more different members than a task should hold are split by the whole
string at each place instead and counted by Spark, so one passage may occur in any
share of the documents. Texts with an equal copy are known to go whole.

A null text counts as empty. Repeated rows and rows without an id are documents of
their own. Texts shorter than ``length`` stay as they are. An empty table gives an
empty result. Extra columns pass through ``drop_repeats`` unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import store, whole_text

LENGTH = 400
GRAM = 128
MOST_MEMBERS = 4096  # different surroundings of one gram that a single task refines
CHUNK = 1 << 16  # places whose identifiers are computed at a time
SHARE = 1 << 21  # bytes of text that are refined at a time

_ANCHORS = "gram bigint, around bigint, text_id binary, first int, last int"
_PIECES = "bucket bigint, text_id binary, first int, last int, piece binary"
_RUNS = "text_id binary, first int, last int"
_CUT = "text_id binary, spans array<struct<start:int,end:int>>, kept_sha256 string"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of strings made of two parts, from the parts' identifiers."""
    ids = left * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(32)
    ids += right
    ids *= np.uint64(0xC2B2AE3D27D4EB4F)
    ids ^= ids >> np.uint64(29)
    return ids


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every place as a number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", buffer=np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)


def _deeper(ids: np.ndarray, depth: int, length: int) -> np.ndarray:
    """Identifiers of ``length`` bytes at every place, refined from those of ``depth`` bytes."""
    while depth < length:
        step = min(depth, length - depth)
        ids, depth = _joined(ids[:-step], ids[step:]), depth + step
    return ids


def string_ids(data: np.ndarray, length: int) -> np.ndarray:
    """An identifier of the ``length`` (8 or more) bytes at every place."""
    return _deeper(_eights(data), 8, length)


def _least(keys: np.ndarray, reach: int) -> np.ndarray:
    """The least of each ``reach`` neighbouring keys."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        keys, width = np.minimum(keys[:-step], keys[step:]), width + step
    return keys


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of equal neighbours."""
    cuts = np.flatnonzero(values[1:] != values[:-1])
    return np.append(0, cuts + 1), np.append(cuts, len(values) - 1)


def _anchors(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The gram that each string of a batch's texts is filed under, with the run of strings that share it.

    Texts lie one after another in the batch; runs end where a text does.
    """
    texts = batch.column("text").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    long = np.flatnonzero(np.diff(offsets) >= length)
    if not len(long):
        return
    starts, ends = offsets[long], offsets[long + 1] - length
    place_bits = np.uint64(0xFFFFFF)
    for low in range(int(offsets[0]), int(offsets[-1]) - length + 1, CHUNK):
        part = data[low : min(low + CHUNK + length - 1, int(offsets[-1]))]
        grams = string_ids(part, gram)
        whole = _deeper(grams, gram, length)
        keys = (grams & ~place_bits) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_least(keys, length - gram + 1) & place_bits).astype(np.int64)
        opened = np.bincount(np.clip(starts - low, 0, len(anchor)), minlength=len(anchor) + 1)
        closed = np.bincount(np.clip(ends + 1 - low, 0, len(anchor)), minlength=len(anchor) + 1)
        inside = np.cumsum(opened - closed)[:-1] > 0
        first, last = _runs(np.where(inside, anchor, -1))
        kept = inside[first]
        first, last = first[kept], last[kept]
        around = _joined(_joined(whole[first], whole[last]), (last - first).astype(np.uint64))
        of_text = np.searchsorted(starts, first + low, "right") - 1
        yield pa.record_batch(
            [
                pa.array(grams[anchor[first]].view(np.int64)),
                pa.array(around.view(np.int64)),
                batch.column("text_id").take(pa.array(long[of_text])),
                pa.array((first + low - starts[of_text]).astype(np.int32)),
                pa.array((last + low - starts[of_text]).astype(np.int32)),
            ],
            ["gram", "around", "text_id", "first", "last"],
        )


def refine(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """The places of ``data`` whose ``length`` bytes occur at another place too.

    ``room`` says how many bytes belong to a place; strings beyond them do not
    count. Each place points to the end of its bucket in the order of all places.
    A bucket is refined by sorting its members on the pointers of a later place,
    which earlier refinements have updated. Buckets with one member are done.
    """
    places = np.flatnonzero(room >= 8)
    pointer = np.zeros(len(data) + 1, np.int64)
    keys, depth = _eights(data)[places], 8
    ends = np.full(len(places), len(places) - 1, np.int64)
    while True:
        order = np.argsort(keys if depth == 8 else ends << 32 | keys)
        places, keys, ends = places[order], keys[order], ends[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ends[1:] != ends[:-1]))
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(places)))
        # A part of a bucket ends before the members that sort after it.
        bucket_last = np.flatnonzero(np.append(ends[1:] != ends[:-1], True))
        after = np.repeat(bucket_last, np.diff(np.append(-1, bucket_last))) - np.repeat(first + sizes - 1, sizes)
        pointer[places] = ends - after
        shared = np.repeat(sizes, sizes) > 1
        if depth == length:
            return places[shared]
        step = min(depth, length - depth)
        depth += step
        places = places[shared & (room[places] >= depth)]
        if not len(places):
            return places
        ends, keys = pointer[places], pointer[places + step]


def _refine_share(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Runs of repeated strings in the pieces of whole buckets."""
    sizes = np.array([len(row[4]) for row in rows])
    offsets = np.append(0, np.cumsum(sizes))
    data = np.frombuffer(b"".join(row[4] for row in rows), np.uint8)
    room = np.repeat(offsets[1:], sizes) - np.arange(offsets[-1])
    places = np.sort(refine(data, room, length))
    row_of = np.searchsorted(offsets, places, "right") - 1
    first, last = _runs(places - np.arange(len(places)) + row_of * (offsets[-1] + 1)) if len(places) else ([], [])
    ids = [rows[r][1] for r in row_of[first]] if len(places) else []
    begin = np.array([row[2] for row in rows])[row_of] + places - offsets[row_of]
    return pa.record_batch(
        [pa.array(ids, pa.binary()), pa.array(begin[first].astype(np.int32)), pa.array(begin[last].astype(np.int32))]
        if len(places)
        else [pa.array([], pa.binary()), pa.array([], pa.int32()), pa.array([], pa.int32())],
        ["text_id", "first", "last"],
    )


def _refine_buckets(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= SHARE and row[0] != held[-1][0]:
                    yield _refine_share(held, length)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield _refine_share(held, length)

    return run


def _cut_pieces(length: int, most: int):
    """The text around the places to refine; for crowded buckets the identifier of every string instead."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for text_id, text, marks in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "marks")), strict=True):
                for mark in marks:
                    if mark["members"] is None:
                        continue
                    first, last = mark["first"], mark["last"]
                    piece = text[first : last + length]
                    if mark["members"] <= most:
                        rows.append((mark["gram"], text_id, first, last, piece))
                        continue
                    ids = string_ids(np.frombuffer(piece, np.uint8), length).view(np.int64)
                    rows.extend((i, text_id, at, at, None) for at, i in enumerate(ids.tolist(), first))
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            types = (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary())
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.record_batch(arrays, ["bucket", "text_id", "first", "last", "piece"])

    return run


def _cut_texts(length: int):
    """Merges the repeated strings of a text into spans and digests what is left."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "runs")), strict=True):
                spans: list[dict] = []
                for first, last in sorted((run["first"], run["last"]) for run in runs):
                    if spans and first <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], last + length)
                    else:
                        spans.append({"start": first, "end": last + length})
                rows.append((text_id, spans, hashlib.sha256(without(text, spans)).hexdigest()))
            ids, spans, digests = zip(*rows, strict=True) if rows else ((), (), ())
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            arrays = [pa.array(ids, pa.binary()), pa.array(spans, span), pa.array(digests, pa.string())]
            yield pa.record_batch(arrays, ["text_id", "spans", "kept_sha256"])

    return run


def without(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the bytes of ``spans``, which are in order and apart."""
    ends = [0] + [span["end"] for span in spans]
    starts = [span["start"] for span in spans] + [len(text)]
    return b"".join(text[end:start] for end, start in zip(ends, starts, strict=True))


def _identified(docs: DataFrame) -> DataFrame:
    """``doc_id, text, digest, text_id``: the text's digest and the half of it that names the text in joins."""
    digest = F.unhex(F.sha2("text", 256))
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("digest", digest)
    return rows.withColumn("text_id", F.substring("digest", 1, 16))


def _judge_anchors(spark: SparkSession, anchors: DataFrame, copied: DataFrame) -> DataFrame:
    """Marks of each text: ``text_id, first, last, gram, members``.

    Strings from ``first`` to ``last`` are repeated if ``members`` is null;
    otherwise they are to be refined in a bucket of so many different members.
    """
    place = F.xxhash64("text_id", "first")
    groups = anchors.groupBy("gram", "around").agg(F.count("*").alias("copies"), F.max(place).alias("witness"))
    groups = store(spark, groups, "passage-groups")
    buckets = groups.groupBy("gram").agg(F.sum("copies").alias("size"), F.count("*").alias("members")).where("size > 1")
    groups = groups.join(buckets, "gram").drop("size")
    live = anchors.join(groups, ["gram", "around"]).select("text_id", "first", "last", "gram", "members", "copies", (place == F.col("witness")).alias("speaks"))
    live = store(spark, live.distinct(), "passage-places")
    none = F.lit(None).cast("bigint")
    repeated = live.where("copies > 1").join(copied, "text_id", "left_anti")
    repeated = repeated.select("text_id", "first", "last", none.alias("gram"), none.alias("members"))
    open_places = live.where("members > 1 and speaks").select("text_id", "first", "last", "gram", "members")
    return repeated.union(open_places)


def _repeated_strings(spark: SparkSession, texts: DataFrame, length: int, most: int) -> DataFrame:
    """``text_id, first, last`` of the repeated strings that the texts marked for it hold."""
    pieces = store(spark, texts.mapInArrow(_cut_pieces(length, most), _PIECES), "passage-pieces")
    refined = pieces.where("piece is not null").repartition("bucket").sortWithinPartitions("bucket")
    refined = refined.mapInArrow(_refine_buckets(length), _RUNS)
    single = pieces.where("piece is null").select("bucket", "text_id", "first", "last")
    repeated = single.groupBy("bucket").agg(F.count("*").alias("copies")).where("copies > 1")
    return refined.union(single.join(repeated, "bucket").select("text_id", "first", "last"))


def find_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, most: int = MOST_MEMBERS) -> DataFrame:
    """Every row of ``docs`` with its repeated bytes.

    Returns ``doc_id, text_id, n_bytes, spans, kept_sha256``: the spans are in
    order and apart, and the digest is that of all other bytes. ``length`` is 16 or more.
    """
    gram = length * GRAM // LENGTH if length >= 8 * LENGTH // GRAM else 8

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _anchors(batch, length, gram)

    identified = _identified(docs)
    rows = identified.select("doc_id", "text_id", F.octet_length("text").alias("n_bytes"), "digest")
    rows = store(spark, rows, "passage-texts")
    long_rows = rows.where(F.col("n_bytes") >= length)
    speakers = long_rows.groupBy("text_id").agg(F.count("*").alias("copies"), F.max("doc_id").alias("speaker"))
    speakers = store(spark, speakers, "passage-copies")
    copied = speakers.where("copies > 1").select("text_id")

    found = identified.select("text_id", "text").mapInArrow(anchors, _ANCHORS)
    marks = _judge_anchors(spark, store(spark, found, "passage-anchors"), copied)
    marks = marks.groupBy("text_id").agg(F.collect_list(F.struct("first", "last", "gram", "members")).alias("marks"))
    marks = marks.join(speakers, "text_id").select(F.col("text_id").alias("marked"), "speaker", "marks")
    same = (identified["text_id"] == marks["marked"]) & identified["doc_id"].eqNullSafe(marks["speaker"])
    texts = identified.join(marks, same).select("text_id", F.col("text").cast("binary").alias("text"), "marks")
    texts = store(spark, texts, "passage-marked")

    known = texts.select("text_id", F.inline("marks")).where("members is null").select("text_id", "first", "last")
    runs = known.union(_repeated_strings(spark, texts, length, most)).join(copied, "text_id", "left_anti")
    runs = runs.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    cut = texts.select("text_id", "text").join(runs, "text_id").mapInArrow(_cut_texts(length), _CUT)
    cut = store(spark, cut, "passage-spans").dropDuplicates(["text_id"])

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("end")))
    is_copied = F.col("copies") > 1
    return rows.join(speakers, "text_id", "left").join(cut, "text_id", "left").select(
        "doc_id",
        "text_id",
        "n_bytes",
        F.when(is_copied, whole).otherwise(F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))).alias("spans"),
        F.when(is_copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
    )


def drop_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept_bytes``: the bytes of each text that occur nowhere else.

    Spans may begin and end inside a character, so what is left is binary.
    """
    spans = find_repeats(spark, docs, length).select(F.col("text_id").alias("_text_id"), "spans").distinct()
    data = whole_text(docs["text"]).cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.transform(spans["spans"], lambda span: span["end"]))
    starts = F.concat(F.transform(spans["spans"], lambda span: span["start"]), F.array(F.octet_length(data)))
    parts = F.zip_with(ends, starts, lambda end, start: F.substring(data, end + 1, start - end))
    kept = F.aggregate(parts, F.lit(b""), lambda left, right: F.concat(left, right))
    named = F.substring(F.unhex(F.sha2(whole_text(docs["text"]), 256)), 1, 16) == spans["_text_id"]
    return docs.join(spans, named).select(*[docs[c] for c in docs.columns], kept.alias("kept_bytes"))
