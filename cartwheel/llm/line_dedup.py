"""Removes lines that repeat an earlier line, exactly or up to a tenth of their words.

Equal lines are combined first. Two different lines are near copies if few words
added, dropped or replaced turn one into the other: at most one for every ten words
of the longer line, and one for shorter lines.

Near copies share most of their words. Every line sorts its distinct words from rare
to common and uses one more of them as keys than a near copy can have changed; two
near copies then have the first word that they share among the keys of both. How common
a word is comes from a sample, which settles the cost alone: any order of the words finds
the same pairs. Lines that share a key and are of similar length first compare 128 bits,
of which every word flips one, so that an edit changes two at most. Only lines that this
leaves with a partner are read again, and compared word by word until an earlier line is near.

Lines are split at line feeds and compared by their words. Lines of fewer than
eight words have only exact copies. Blank lines and null or empty texts have
nothing to remove. The earliest line is the one with the smallest document id and
line number; rows without an id come first. Rows that repeat an id and text keep
the same lines. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import store, text_key, whole_text

NEAR_FROM_WORDS = 8
WORDS_PER_EDIT = 10
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
BYTE_VALUES = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64)
SAMPLED_TEXTS = 4000
SLOT_BITS = 18  # words are counted in so many slots of their hashes
CODE_BITS = 31  # a key is how common a word is and so many bits of its hash
KEY_BITS = 6 + CODE_BITS  # leaves 27 bits for the lines of a batch: it has 2 ** 31 bytes at most, and such a line 16 or more
FILTER_BITS = 26
RAREST = 4  # keys of a line that tell whether a pair has met before
PARITY_BITS = 12
KEYS_PER_GROUP = 1_000_000
WORDS_PER_GROUP = 4_000_000
LEAST_GROUPS = 65  # small corpora use many tasks too
ROWS_AT_ONCE = 200


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64)), dtype=np.uint64)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on each other."""
    for shift in (32, 29):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _word_marks(codes: np.ndarray, bits: int) -> np.ndarray:
    """One of ``2 ** bits`` numbers for each of the sorted codes; equal ones get different numbers, the same in every line."""
    at = np.arange(len(codes))
    first = np.maximum.accumulate(np.where(np.append(True, codes[1:] != codes[:-1])[: len(codes)], at, 0))
    marks = _mixed((codes & np.uint64(2**KEY_BITS - 1)) + (at - first).astype(np.uint64) * np.uint64(BASE))
    return marks >> np.uint64(64 - bits)


class Lines:
    """Hashes of the lines of several texts.

    A word is the sum of its bytes' values times the powers of BASE, a line that of its word hashes.
    """

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        begins, ends = ends[:-1] - ends[0], ends[1:] - ends[0]
        if len(Lines.powers) <= len(data):
            Lines.powers, Lines.inverse = _powers(BASE, len(data)), _powers(pow(BASE, -1, 2**64), len(data))

        filled = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        first, last = filled.copy(), filled.copy()
        first[1:] &= ~filled[:-1]
        last[:-1] &= ~filled[1:]
        some = begins < ends
        first[begins[some]], last[ends[some] - 1] = filled[begins[some]], filled[ends[some] - 1]
        first, last = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * Lines.powers[: len(data)], dtype=np.uint64))
        self.hashes = _mixed((sums[last + 1] - sums[first]) * Lines.inverse[first])

        feeds = np.flatnonzero(data == ord("\n"))
        text = np.append(np.arange(len(texts)), np.searchsorted(ends, feeds, "right"))
        begin = np.append(begins, feeds + 1)
        order = np.lexsort((begin, text))
        text, start = text[order], np.searchsorted(first, begin[order])
        words = np.diff(np.append(start, len(first)))
        number = np.arange(len(text)) - np.searchsorted(text, text)
        self.text, self.number, self.start, self.words = (x[words > 0] for x in (text, number, start, words))
        place = np.arange(len(self.hashes)) - np.repeat(self.start, self.words)
        sums = self.hashes * _powers(BASE, self.words.max(initial=0))[place]
        self.hash = _mixed(np.add.reduceat(sums, self.start) if len(sums) else sums).view(np.int64)

    def compared(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What finds the near copies of lines that can have some: their keys in the order of the lines, how many each line has, and its parity.

        The parity is 128 bits in two halves, of which every word flips one.
        """
        near = self.words >= NEAR_FROM_WORDS
        words = self.words[near]
        word = self.hashes[np.repeat(near, self.words)]
        code = common[word >> np.uint64(64 - SLOT_BITS)] << np.uint64(CODE_BITS) | word & np.uint64(2**CODE_BITS - 1)
        code = np.sort(np.repeat(np.arange(len(words), dtype=np.uint64), words) << np.uint64(KEY_BITS) | code)
        parity = np.zeros((2, len(near)), np.int64)
        if len(words):
            mark = _word_marks(code, 7)
            bit = np.uint64(1) << (mark & np.uint64(63))
            upper = mark > 63
            parity[:, near] = [np.bitwise_xor.reduceat(bit * half, np.cumsum(words) - words).view(np.int64) for half in (~upper, upper)]
        code = code[np.append(True, code[1:] != code[:-1])[: len(code)]]
        distinct = np.bincount((code >> np.uint64(KEY_BITS)).astype(np.int64), minlength=len(words))
        sizes = np.minimum(distinct, 1 + np.maximum(1, words // (WORDS_PER_EDIT - 1)))
        rank = np.arange(len(code)) - np.repeat(np.cumsum(distinct) - distinct, distinct)
        keys = code[rank < np.repeat(sizes, distinct)] & np.uint64(2**KEY_BITS - 1)
        all_sizes = np.zeros(len(near), np.int64)
        all_sizes[near] = sizes
        return keys.view(np.int64), all_sizes, parity


def _slot_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, times = np.unique(Lines(batch.column(0)).hashes >> np.uint64(64 - SLOT_BITS), return_counts=True)
        yield pa.record_batch([pa.array(slots.astype(np.int32)), pa.array(times)], ["slot", "times"])


def _common_words(texts: DataFrame) -> np.ndarray:
    """How common the words of every slot are in a sample of the texts, from 0 to 63."""
    sample = texts.select("text").sample(min(1.0, SAMPLED_TEXTS / max(1, texts.count())), seed=1)
    counts = sample.mapInArrow(_slot_task, "slot int, times bigint").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    common = np.zeros(2**SLOT_BITS, np.uint64)
    common[counts["slot"].to_numpy()] = np.minimum(63, 3 * np.log2(counts["times"].to_numpy()))
    return common


def _line_task(common) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lines = Lines(part.column(1))
                keys, sizes, parity = lines.compared(common.value)
                yield pa.record_batch(
                    [
                        *(part.column(i).take(pa.array(lines.text)) for i in (0, 2)),
                        pa.array(lines.number, pa.int32()),
                        pa.array(lines.hash),
                        pa.array(lines.words, pa.int32()),
                        *map(pa.array, parity),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(keys)),
                    ],
                    ["doc_id", "text_key", "line_no", "line", "words", "low", "high", "keys"],
                )

    return run


def _partner_task(table: pa.Table) -> pa.Table:
    """The keys and lines for which another line with the same key may be a near copy, judged by length and parity.

    With a column ``rarest``, some other keys of each line, pairs do not count that share one of these before this key.
    """
    order = np.lexsort((table["words"].to_numpy(), table["key"].to_numpy()))
    key, line, words, low, high = (table[c].to_numpy()[order] for c in ("key", "line", "words", "low", "high"))
    edits = np.maximum(1, words // WORDS_PER_EDIT)
    rarest = np.empty((0, len(key)), np.int64)
    if "rarest" in table.column_names:
        rarest = pc.list_flatten(table["rarest"]).to_numpy().reshape(len(key), -1)[order].T
    partner = np.zeros(len(key), bool)
    i, distance = np.arange(len(key)), 0
    while len(i):
        distance += 1
        i = i[i + distance < len(key)]
        j = i + distance
        i = i[(key[i] == key[j]) & (words[j] - words[i] <= edits[j])]  # lines further on are longer still
        a = i[~(partner[i] & partner[i + distance])]
        b = a + distance
        flips = [np.bitwise_count((half[a] ^ half[b]).view(np.uint64)).astype(int) for half in (low, high)]
        near = sum(flips) <= 2 * edits[b]
        a, b = a[near], b[near]
        for own in rarest:
            for other in rarest:
                apart = (own[a] != other[b]) | (own[a] >= key[a])
                a, b = a[apart], b[apart]
        partner[a] = partner[b] = True
    return pa.table({"key": key[partner], "of_line": line[partner]})


def _line_filter(lines: DataFrame) -> np.ndarray:
    """2 ** FILTER_BITS bits, set for the given lines at their first places; as large for every corpus.

    Other lines may share a bit. They are read in vain, which costs time alone.
    """
    place = F.col("line").bitwiseXOR(F.coalesce("doc_id", F.lit(0))).bitwiseXOR(F.shiftleft(F.col("line_no").cast("bigint"), 16))
    places = lines.select((place.bitwiseAND(F.lit(2**FILTER_BITS - 1)) + 1).alias("place"))
    part = F.bitmap_bucket_number("place").alias("part")
    found = places.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    wanted = np.zeros((2**FILTER_BITS // 2**15, 2**12), np.uint8)
    for number, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist(), strict=True):
        wanted[number - 1] = np.frombuffer(bits, np.uint8)
    return wanted.ravel()


CANDIDATE = "doc_id bigint, line_no int, line bigint, codes binary"


def _candidate_task(wanted) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lines that the filter holds, with 32 bits of each word's hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lines = Lines(part.column(1))
                doc_id = part.column(0).take(pa.array(lines.text))
                place = lines.hash ^ doc_id.fill_null(0).to_numpy() ^ lines.number << 16
                place &= 2**FILTER_BITS - 1
                chosen = (wanted.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0) & (lines.words >= NEAR_FROM_WORDS)
                codes = lines.hashes[np.repeat(chosen, lines.words)].astype(np.uint32)
                ends = np.append(0, np.cumsum(4 * lines.words[chosen])).astype(np.int32)
                yield pa.record_batch(
                    [
                        doc_id.filter(pa.array(chosen)),
                        pa.array(lines.number[chosen], pa.int32()),
                        pa.array(lines.hash[chosen]),
                        pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(codes)]),
                    ],
                    [column.split()[0] for column in CANDIDATE.split(", ")],
                )

    return run


def near_copies(a: list[int], b: list[int]) -> bool:
    """Whether one edit for every ten words of the longer line, or a single one, turns one line into the other."""
    edits = max(1, max(len(a), len(b)) // WORDS_PER_EDIT)
    if abs(len(a) - len(b)) > edits:
        return False
    if len(a) == len(b) and sum(map(ne, a, b)) <= edits:
        return True
    # Edit distance a column at a time: bits hold where the distance rises or falls from one word of a to the next.
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    rises, falls = every, 0
    for word in b:
        same = places.get(word, 0)
        level = ((same & rises) + rises ^ rises) | same
        up, down = falls | every & ~(level | rises), rises & level
        distance += (up & last > 0) - (down & last > 0)
        up, down = up << 1 | 1, down << 1
        same |= falls
        rises, falls = every & (down | ~(same | up)), every & up & same
    return distance <= edits


def _near_task(table: pa.Table) -> pa.Table:
    """Lines that have an earlier near copy among the lines with the same key."""
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    keys, lines = table["key"].to_numpy(), table["line"].to_numpy()
    order = np.lexsort((table["line_no"].to_numpy(), ids, keys))
    held: dict[int, tuple[list[int], int]] = {}
    near: set[int] = set()
    ends = np.append(np.flatnonzero(np.diff(keys[order])) + 1, len(order))
    for group in np.split(order, ends[:-1]):
        earlier: list[int] = []
        for line, i in zip(lines[group].tolist(), group.tolist(), strict=True):
            if line not in held:
                codes = np.frombuffer(table["codes"][i].as_py(), np.uint32)
                marks = _word_marks(np.sort(codes).astype(np.uint64), PARITY_BITS).astype(np.int64)
                odd = np.bincount(marks, minlength=2**PARITY_BITS) % 2 > 0
                held[line] = codes.tolist(), int.from_bytes(np.packbits(odd).tobytes())
            words, bits = held[line]
            for place, other in enumerate(earlier if line not in near else ()):
                other_words, other_bits = held[other]
                edits = max(1, max(len(words), len(other_words)) // WORDS_PER_EDIT)
                if (bits ^ other_bits).bit_count() <= 2 * edits and other != line and near_copies(words, other_words):
                    near.add(line)
                    earlier.insert(0, earlier.pop(place))  # most near copies are near to the same line
                    break
            earlier.append(line)
    return pa.table({"line": pa.array(sorted(near), pa.int64())})


def _find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``of_doc, of_text, removed`` for each text with lines that repeat an earlier one: their numbers, from 0."""
    texts = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"), text_key(whole_text()).alias("text_key"))
    common = spark.sparkContext.broadcast(_common_words(texts))
    lines = texts.mapInArrow(_line_task(common), "doc_id bigint, text_key bigint, line_no int, line bigint, words int, low bigint, high bigint, keys array<bigint>")
    lines = store(spark, lines, "text-lines")
    first = F.min(F.struct("doc_id", "line_no", "text_key")).alias("first")
    distinct = lines.groupBy("line").agg(first, *[F.first(c).alias(c) for c in ("words", "low", "high", "keys")])
    distinct = store(spark, distinct, "distinct-lines")

    groups = max(LEAST_GROUPS, 1 + (distinct.agg(F.sum(F.size("keys"))).first()[0] or 0) // KEYS_PER_GROUP)
    keys = distinct.select("line", "words", "low", "high", F.explode("keys").alias("key"))
    partners = keys.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_partner_task, "key bigint, of_line bigint")
    partners = partners.groupBy("of_line").agg(F.sort_array(F.collect_list("key")).alias("shared"))
    partners = distinct.join(partners, F.col("line") == F.col("of_line"))
    partners = store(spark, partners.select("line", "first", "words", "low", "high", "shared"), "lines-with-partners")

    # Most near copies share several keys. They need to meet at the first one only.
    rarest = F.transform(F.sequence(F.lit(0), F.lit(RAREST - 1)), lambda n: F.coalesce(F.get("shared", n), F.lit(2**KEY_BITS)))
    keys = partners.select("line", "words", "low", "high", rarest.alias("rarest"), F.explode("shared").alias("key"))
    meetings = keys.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_partner_task, "key bigint, of_line bigint")
    meetings = meetings.groupBy("of_line").agg(F.collect_list("key").alias("shared"))
    partners = partners.drop("shared").join(meetings, F.col("line") == F.col("of_line"))
    partners = store(spark, partners.select("line", "first.doc_id", "first.line_no", "words", "low", "high", "shared"), "lines-to-compare")

    candidates = texts.select("doc_id", "text").mapInArrow(_candidate_task(spark.sparkContext.broadcast(_line_filter(partners))), CANDIDATE)
    same = [candidates[c].eqNullSafe(partners[c]) for c in ("line", "doc_id", "line_no")]
    # Sorted on both sides at every size, so that the cost follows the input.
    candidates = candidates.join(partners.hint("merge"), same).select(
        F.explode("shared").alias("key"), partners["line"], partners["doc_id"], partners["line_no"], "codes"
    )
    groups = max(LEAST_GROUPS, 1 + (partners.agg(F.sum(F.col("words") * F.size("shared"))).first()[0] or 0) // WORDS_PER_GROUP)
    near = candidates.groupBy(F.pmod("key", F.lit(groups))).applyInArrow(_near_task, "line bigint").distinct()
    settled = distinct.join(near.withColumn("near", F.lit(True)), "line", "left").select("line", "first", "near")
    settled = store(spark, settled, "settled-lines")

    own = F.struct("doc_id", "line_no", "text_key")
    gone = lines.join(settled, "line").where(F.col("near") | ~own.eqNullSafe(F.col("first")))
    removed = gone.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    return removed.withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, text_key, n_lines, removed``.

    ``n_lines`` counts lines with words; ``removed`` holds the numbers, from 0, of
    the lines that repeat an earlier one.
    """
    counts = docs.select(
        "doc_id",
        text_key(whole_text()).alias("text_key"),
        F.size(F.filter(F.split(whole_text(), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).alias("n_lines"),
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return counts.join(_find_repeats(spark, docs), same_text, "left").select(
        "doc_id", "text_key", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the lines that ``repeated_lines`` lists in their texts, all other columns unchanged."""
    gone = _find_repeats(spark, docs)
    same_text = docs["doc_id"].eqNullSafe(gone["of_doc"]) & (text_key(whole_text(docs["text"])) == gone["of_text"])
    left = F.filter(F.split(docs["text"], "\n"), lambda line, number: ~F.array_contains(gone["removed"], number))
    text = F.when(gone["removed"].isNull(), docs["text"]).otherwise(F.array_join(left, "\n")).alias("text")
    return docs.join(gone, same_text, "left").select(*[text if c == "text" else docs[c] for c in docs.columns])
