"""Draws the documents that resemble a target corpus most, by importance weights.

Words and runs of two and three words are hashed into buckets. A bucket's gain is
the logarithm of how much more often the target uses it than the documents do, and
a document's weight is the sum of its gains. Random noise on the weights turns the
highest scores into a sample without replacement.

Each task puts the distinct words of its texts into an Aho-Corasick automaton, with
a delimiter at both ends and the word's CRC and length as payload. A scan of the
texts then yields payloads only, and the CRC of a run of words is composed from
those of its neighbours, without building the run's text.

Words are runs of letters, digits and characters outside ASCII, A-Z in lower case.
A null text has no words and a weight of zero. Documents without an id and
repeated rows are scored and ranked like others. An empty target gives gains by the
documents' counts alone, and an empty table an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.ranks import number_rows
from cartwheel.llm.text import store, whole_text

BUCKETS = 10_000
BLOCK = 4_000_000  # bytes of text that share an automaton

_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BYTE = np.arange(256, dtype=np.uint32)


def _one_zero() -> np.ndarray:
    """What a zero byte at the end does to a CRC: one table for each of the CRC's four bytes."""
    low = _BYTE.copy()
    for _ in range(8):
        low = (low >> 1) ^ np.where(low & 1, np.uint32(0xEDB88320), np.uint32(0))
    return np.stack([low, _BYTE, _BYTE << 8, _BYTE << 16])


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    shifted = tables[0][crcs & 255]
    for byte in (1, 2, 3):
        shifted = shifted ^ tables[byte][(crcs >> (8 * byte)) & 255]
    return shifted


class CrcComposer:
    """CRCs of joined strings from the CRCs and lengths of their parts."""

    def __init__(self) -> None:
        self._powers = [_one_zero()]
        self._tables: dict[int, np.ndarray] = {}

    def _zeros(self, count: int) -> np.ndarray:
        """The tables for ``count`` zero bytes, from those for powers of two."""
        if count not in self._tables:
            tables = None
            for power in range(count.bit_length()):
                if power == len(self._powers):
                    self._powers.append(_apply(self._powers[-1], self._powers[-1]))
                if count >> power & 1:
                    tables = self._powers[power] if tables is None else _apply(self._powers[power], tables)
            self._tables[count] = tables
        return self._tables[count]

    def join(self, left: np.ndarray, right: np.ndarray, right_lengths: np.ndarray) -> np.ndarray:
        """CRC of each left string followed by its right one."""
        lengths, which = np.unique(right_lengths, return_inverse=True)
        tables = np.stack([self._zeros(int(length)) for length in lengths]) if len(lengths) else np.zeros((1, 4, 256), np.uint32)
        joined = right.copy()
        for byte in range(4):
            joined ^= tables[which, byte, (left >> np.uint32(8 * byte)) & 255]
        return joined


def _payloads(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """CRC and length of every word of ``texts``, packed into one number, and each text's number of words."""
    automaton = ahocorasick.Automaton()
    for word in set(" ".join(texts).split(" ")) - {""}:
        automaton.add_word(f" {word} ", len(word) << 32 | crc32(word.encode("latin-1")))
    if not len(automaton):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.fromiter((payload for _, payload in automaton.iter(text)), np.int64) for text in texts]
    return np.concatenate(found), np.array([len(payloads) for payloads in found])


def _features(texts: list[str], composer: CrcComposer, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature, and each text's number of words."""
    packed, sizes = _payloads(texts)
    crcs, lengths = (packed & 0xFFFFFFFF).astype(np.uint32), packed >> 32
    text = np.repeat(np.arange(len(texts)), sizes)
    spaced = composer.join(np.full(len(crcs), crc32(b" "), np.uint32), crcs, lengths)
    runs, texts_of = [crcs], [text]
    for size in (2, 3):
        longer = composer.join(runs[-1][: len(crcs) - size + 1], spaced[size - 1 :], lengths[size - 1 :] + 1)
        runs.append(longer)
        texts_of.append(np.where(text[size - 1 :] == text[: len(longer)], text[: len(longer)], -1))
    feature, of_text = np.concatenate(runs), np.concatenate(texts_of)
    whole = of_text >= 0
    return (feature[whole] % buckets).astype(np.int64), of_text[whole], sizes


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """Texts of a batch in normal form, one byte a character, in blocks; with the number of the first text."""
    held: list[str] = []
    size = 0
    for number, text in enumerate(batch.column("text").to_pylist()):
        held.append(f" {text.encode().translate(_NORMAL).decode('latin-1')} ")
        size += len(held[-1])
        if size >= BLOCK:
            yield number + 1 - len(held), held
            held, size = [], 0
    if held:
        yield batch.num_rows - len(held), held


def _count(buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer, counts = CrcComposer(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch):
                counts += np.bincount(_features(texts, composer, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    return run


def count_features(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (``text``) fall into each bucket."""
    counted = texts.select(whole_text().alias("text")).mapInArrow(_count(buckets), "bucket bigint, features bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():  # a row per bucket at most
        counts[bucket] = features
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the source's smoothed shares of each bucket."""
    above, below = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = (((t + 1) * above) / ((s + 1) * below) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words, n_features, weight``; other columns pass through, but for those of these names."""
    kept = [c for c in docs.columns if c not in ("n_words", "n_features", "weight")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = CrcComposer()
        for batch in batches:
            words, weights = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            features = np.zeros(batch.num_rows, np.int64)
            for first, texts in _blocks(batch):
                bucket, text, sizes = _features(texts, composer, len(gains))
                part = slice(first, first + len(texts))
                words[part] = sizes
                features[part] = np.bincount(text, minlength=len(texts))
                weights[part] = np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
            columns = [batch.column(f"_{c}") for c in kept] + [pa.array(values) for values in (words, features, weights)]
            yield pa.record_batch(columns, [*kept, "n_words", "n_features", "weight"])

    schema = docs.select(*kept).schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return docs.select(whole_text().alias("text"), *[F.col(c).alias(f"_{c}") for c in kept]).mapInArrow(run, schema)


def noise(doc_id: Column, seed: int = 42) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draw = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its score, and its ``rank`` from 1 if it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Returns ``doc_id, text_crc32, n_words, n_features, weight, score, rank``.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    weighed = weigh_documents(docs.select("doc_id", "text"), gains)
    scored = weighed.select(
        "doc_id",
        F.crc32(whole_text()).alias("text_crc32"),
        "n_words",
        "n_features",
        "weight",
        (F.col("weight") + noise(F.col("doc_id"))).alias("score"),
    )
    scored = store(spark, scored, "importance-scores")
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    order = [F.desc("score"), F.asc("doc_id"), F.asc("text_crc32")]
    ranked = number_rows(spark, fit, [], order).withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.union(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
