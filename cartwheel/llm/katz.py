"""Scores texts with a Katz backoff language model learned from the corpus itself.

The model counts runs of one to ``order`` neighbouring words (n-grams), with a text's
start and end as words too. N-grams seen up to five times are discounted by
Good-Turing's estimate, and the freed probability goes to the words not seen after
the same context, in proportion to their chance after the context's last words. So
the chance of a word is that of the longest n-gram if it is known, else the backoff
weight of the context times the word's chance after the context without its first
word, down to the word alone. After every context the chances of all words add up
to one.

Every n-gram counts for itself, whatever the size of the vocabulary. All that the
chance of a word depends on, apart from how often words occur alone, are n-grams that
agree in the word before it. So each word travels once, with the words before it, to
the bucket of its preceding word, which counts the n-grams and scores the word at the
same time. No table of n-grams is stored. Words travel packed: a frequent word as its
rank, any other as its 64-bit hash.

Discounts depend on the whole corpus, so a first pass over the buckets surveys how
many n-grams were seen how often. It also adds up what no bucket knows alone: how
often words outside the ranking occur, and the pairs that begin with a word so common
that several buckets share it.

The logarithm of a text's chance is a sum over its words: each adds its chance alone,
the backoff weight of every context before it, and what each known n-gram gains over
backing off. Buckets send these sums back in fixed point, packed by text.

Texts are lower-cased (A to Z only) and split at ASCII white space. Null and empty
texts consist of their end alone. Repeated rows are scored one by one. Documents
without an id are learned from. With nothing to learn from, every word is equally
new and both scores still are finite.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import store, whole_text

DISCOUNTED = 5
START = xxhash.xxh64_digest(b"\n\n")
END = xxhash.xxh64_digest(b"\n")
NOTHING = 0  # stands where a text has no word, before its start
RANKED_WORDS = 1_000_000  # below 2 ** 20, so that a rank takes three bytes and two fit into a sort key
TOP_WORDS = 30_000  # most lookups end among these
TOKENS_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 60_000  # below 2 ** 16
TOKENS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 65  # small corpora use many tasks too
FIXED_POINT = 2.0**28
WORD, KNOWN, CONTEXT = 0, 1, 2  # what a gain is for: a word alone, a longer n-gram, or an n-gram as the context of the next word
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def text_tokens(text: str) -> np.ndarray:
    """64-bit hashes of a text's start, its words, and its end."""
    words = text.encode("utf-8").lower().split()
    return np.frombuffer(b"".join([START, *map(xxhash.xxh64_digest, words), END]), np.int64)


def _hash_long(values: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    p1, p2, p3, p4, p5 = PRIMES
    mixed = values * p2
    found = (seed + (p5 + np.uint64(8))) ^ ((mixed << np.uint64(31) | mixed >> np.uint64(33)) * p1)
    found = (found << np.uint64(27) | found >> np.uint64(37)) * p1 + p4
    found = (found ^ found >> np.uint64(33)) * p2
    found = (found ^ found >> np.uint64(29)) * p3
    return found ^ found >> np.uint64(32)


def ngram_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The key of n-grams from those of their first and their last n - 1 words; equals Spark's ``xxhash64(context, suffix)``."""
    return _hash_long(suffix.view(np.uint64), _hash_long(context.view(np.uint64), np.uint64(42))).view(np.int64)


def _run_key(words: list[np.ndarray]) -> np.ndarray:
    """The keys of n-grams from the hashes of their words in order."""
    while len(words) > 1:
        words = [ngram_key(a, b) for a, b in pairwise(words)]
    return words[0]


def discounts(seen: list[int]) -> list[float]:
    """Good-Turing discounts for n-grams seen 1 to 5 times, from how many n-grams were seen 1 to 6 times.

    Where the estimate does not lie between 0 and 1, as in small corpora, half an occurrence is taken off.
    """
    found = []
    tail = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        better = (r + 1) * seen[r] / (r * seen[r - 1]) if seen[r - 1] else 0.0
        discount = (better - tail) / (1 - tail) if tail < 1 else 0.0
        found.append(discount if 0 < discount < 1 else 1 - 0.5 / r)
    return found


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], list[np.ndarray]]]:
    """Slices of the batches and the tokens of their texts (the last column), about ``TOKENS_AT_ONCE`` at a time."""
    parts: list[pa.RecordBatch] = []
    tokens: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            parts.append(batch.slice(start, 200))
            own = [text_tokens(text) for text in parts[-1].column(batch.num_columns - 1).to_pylist()]
            tokens += own
            size += sum(map(len, own))
            if size >= TOKENS_AT_ONCE or len(tokens) + 200 > TEXTS_AT_ONCE:
                yield parts, tokens
                parts, tokens, size = [], [], 0
    if tokens:
        yield parts, tokens


def _count_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in _chunks(batches):
        words, times = np.unique(np.concatenate([own[1:] for own in tokens]), return_counts=True)
        yield pa.record_batch([pa.array(words), pa.array(times)], ["word", "times"])


def _find(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class Ranking:
    """The frequent words by rank, after NOTHING and the start of a text, and how n-grams are dealt to buckets."""

    order: int
    buckets: int
    hashes: np.ndarray
    times: np.ndarray
    in_order: np.ndarray  # the same hashes sorted, and the rank of each
    by_hash: np.ndarray
    common: np.ndarray  # whether several buckets share what follows a word; the last place is for words without rank

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """The rank of each word; those without one get the number of ranks."""
        rank = pc.index_in(pa.array(words), pa.array(self.hashes[:TOP_WORDS])).fill_null(-1).to_numpy().astype(np.int64)
        rest = np.flatnonzero(rank < 0)
        at, found = _find(words[rest], self.in_order)
        rank[rest] = np.where(found, self.by_hash[at], len(self.hashes))
        return rank


def _rank_words(words: DataFrame, order: int) -> tuple[Ranking, int, int]:
    """The ranking, and the number of all and of different words in ``word, times``."""
    seen = np.array(sorted(map(tuple, words.groupBy("times").count().collect()), reverse=True), np.int64).reshape(-1, 2)
    tokens, different = int(seen.prod(axis=1).sum()), int(seen[:, 1].sum())
    fitting = seen[np.cumsum(seen[:, 1]) <= RANKED_WORDS, 0]
    top = words.where(F.col("times") >= int(fitting.min(initial=tokens + 1))).select("word", "times").toArrow()
    hashes, times = top["word"].to_numpy(), top["times"].to_numpy()
    by_times = np.lexsort((hashes, -times))
    hashes = np.concatenate([[NOTHING], np.frombuffer(START, np.int64), hashes[by_times]])
    buckets = max(LEAST_BUCKETS, 1 + 2 * math.ceil(tokens / TOKENS_PER_BUCKET / 2))
    times = np.append([0, 0], times[by_times])
    by_hash = np.argsort(hashes)
    return Ranking(order, buckets, hashes, times, hashes[by_hash], by_hash.astype(np.int32), np.append(times > TOKENS_PER_BUCKET // 2, False)), tokens, different


def _squeeze(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of whole numbers, all first bytes first."""
    return b"".join((values >> 8 * i).astype(np.uint8).tobytes() for i in range(width))


def _expand(data: np.ndarray, width: int) -> np.ndarray:
    """The numbers without sign that ``_squeeze`` packed."""
    planes = data.reshape(width, -1)
    return sum(planes[i].astype(np.int64) << 8 * i for i in range(width))


def _pack_sums(texts: np.ndarray, sums: list[np.ndarray]) -> bytes:
    """Sums for some texts of a chunk: words, known words, and the gains of words alone and of all n-grams."""
    fixed = [*sums[:2], *(np.rint(gain * FIXED_POINT) for gain in sums[2:])]
    data = _squeeze(texts, 2) + b"".join(_squeeze(values.astype(np.int64), 8) for values in fixed)
    return pa.compress(data, "zstd", asbytes=True)


PACKED = "bucket bigint, first bigint, learned int, tokens int, body binary, others binary"


def _pack_task(shared, by_text: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word with the words before it, packed for the buckets; in the order of texts and with their places if ``by_text``.

    Sums over the words with a rank need no bucket. They travel as a row without tokens, with the number of texts as ``learned``.
    """

    def pack(ranking: Ranking, first: int, held_out: np.ndarray, tokens: list[np.ndarray]) -> Iterator[tuple]:
        lengths = np.array([len(own) for own in tokens])
        ends = np.cumsum(lengths)
        hashes = np.append(np.concatenate(tokens), NOTHING)
        ranks = ranking.ranks(hashes)
        text = np.repeat(np.arange(len(tokens)), lengths - 1)
        word = np.arange(len(text)) + text + 1
        start = (ends - lengths)[text]
        places = [word] + [np.where(word - back >= start, word - back, len(hashes) - 1) for back in range(1, max(ranking.order, 2))]
        if by_text:
            times = np.append(ranking.times, 0)[ranks[word]]
            sums = [np.bincount(text, values, len(tokens)) for values in (times > 0, np.log10(2 * times + 1))]
            yield first % ranking.buckets, first, len(tokens), 0, _pack_sums(np.arange(len(tokens)), [lengths - 1, *sums, sums[1]]), b""

        bucket = hashes[places[1]].view(np.uint64)
        beside = places[2] if ranking.order > 2 else word
        common = ranking.common[ranks[places[1]]]
        bucket[common] = _hash_long(hashes[beside[common]].view(np.uint64), bucket[common])
        bucket = (bucket % np.uint64(ranking.buckets)).astype(np.int64)
        key = 2 * bucket + held_out[text]
        if by_text:
            by_bucket = np.sort((key << 40) + np.arange(len(key))) & (1 << 40) - 1
        else:
            by_bucket = np.argsort((key << 40) + (ranks[places[1]] << 20) + ranks[beside])
        places, text = [place[by_bucket] for place in places], text[by_bucket]
        columns = [ranks[place] for place in places]
        bounds = np.append(0, np.cumsum(np.bincount(key, minlength=2 * ranking.buckets)))
        for b in np.flatnonzero(np.diff(bounds[::2])):
            part = slice(bounds[2 * b], bounds[2 * b + 2])
            own = np.concatenate([column[part] for column in columns])
            body = _squeeze(own, 3) + (_squeeze(np.diff(text[part], prepend=0), 2) if by_text else b"")
            others = hashes[np.concatenate([place[part] for place in places])[own == len(ranking.hashes)]].tobytes()
            sizes = int(bounds[2 * b + 1] - part.start), int(part.stop - part.start)
            yield int(b), first, *sizes, pa.compress(body, "zstd", asbytes=True), others

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        names = [column.split()[0] for column in PACKED.split(", ")]
        for parts, tokens in _chunks(batches):
            held_out = np.concatenate([part.column(1).to_numpy(zero_copy_only=False) for part in parts])
            rows = pack(shared.value, parts[0].column(0)[0].as_py(), held_out, tokens)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return run


class Bucket:
    """The words of one bucket, each with the words before it, as numbers: ranks, and further ones for words without rank."""

    def __init__(self, ranking: Ranking, packed: pa.Table, by_text: bool):
        self.ranking = ranking
        columns = max(ranking.order, 2)
        rows = [row for row in packed.select(["first", "learned", "tokens", "body", "others"]).to_pylist() if row["tokens"]]
        words, self.texts = [np.empty((columns, 0), np.int64)], []
        for row in rows:
            size = row["tokens"]
            body = np.frombuffer(pa.decompress(row["body"], size * (3 * columns + 2 * by_text), "zstd"), np.uint8)
            words.append(_expand(body[: 3 * columns * size], 3).reshape(columns, size))
            if by_text:
                self.texts.append((row["first"], np.cumsum(_expand(body[3 * columns * size :], 2)) & 0xFFFF))
        others, number = np.unique(np.frombuffer(b"".join(row["others"] for row in rows), np.int64), return_inverse=True)
        for row, own in zip(rows, words[1:], strict=True):
            count = len(row["others"]) // 8
            own[own == len(ranking.hashes)] = len(ranking.hashes) + number[:count]
            number = number[count:]
        self.words = np.concatenate(words, axis=1)
        self.learned = np.concatenate([np.empty(0, bool), *(np.arange(row["tokens"]) < row["learned"] for row in rows)])
        self.others = others
        self.hashes = np.append(ranking.hashes, others)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The numbers of words, from their hashes; all are in the ranking or the bucket."""
        ranks = self.ranking.ranks(words)
        return np.where(ranks < len(self.ranking.hashes), ranks, len(self.ranking.hashes) + np.searchsorted(self.others, words))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 2: the places of words that end such an n-gram, the context and n-gram of each, and
        for each n-gram its last two parts as one number, one of its places, and how often it was seen in texts to learn from."""
        at, context = np.arange(len(self.learned)), self.words[1]
        for n in range(2, self.ranking.order + 1):
            if n > 2:
                longer = self.words[n - 1][at] != NOTHING
                at = at[longer]
                context = np.unique(context[longer] * len(self.hashes) + self.words[n - 1][at], return_inverse=True)[1]
            parts, ngram = np.unique(context * len(self.hashes) + self.words[0][at], return_inverse=True)
            one = np.zeros(len(parts), np.int64)
            one[ngram] = np.arange(len(at))
            yield at, context, ngram, parts, one, np.bincount(ngram, self.learned[at], len(parts)).astype(np.int64)


SURVEY = "bucket bigint, context bigint, word bigint, times bigint"


def _survey_task(shared) -> Callable[[pa.Table], pa.Table]:
    """How many n-grams of each length were seen 1 to 6 times, as ``-length, 0, times seen, n-grams``; and
    the bucket's share of what it does not know alone, with the context 0 for words."""

    def run(packed: pa.Table) -> pa.Table:
        bucket, number = Bucket(shared.value, packed, by_text=False), packed["bucket"][0].as_py()
        word = bucket.words[0]
        others = np.unique(word[word >= len(shared.value.hashes)])
        times = np.bincount(word, bucket.learned, len(bucket.hashes)).astype(np.int64)
        found = [(np.full(len(others), number), np.zeros_like(others), bucket.hashes[others], times[others])]
        common = np.append(shared.value.common, np.zeros(len(bucket.others), bool))
        for n, (_, context, _, _, one, times) in enumerate(bucket.ngrams(), 2):
            if n == 2:
                part = common[context[one]]
                pairs = one[part]
                found.append((np.full(len(pairs), number), bucket.hashes[context[pairs]], bucket.hashes[word[pairs]], times[part]))
                times = times[~part]
            seen = np.arange(1, DISCOUNTED + 2)
            found.append((np.full(len(seen), -n), np.zeros_like(seen), seen, np.bincount(np.minimum(times, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[seen]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=["bucket", "context", "word", "times"])

    return run


def _keep(times: np.ndarray, discount: list[float]) -> np.ndarray:
    return times * np.array([1.0, *discount, 1.0])[np.minimum(times, DISCOUNTED + 1)]


def _weigh_contexts(times: np.ndarray, kept: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the discounted counts after each context are divided by, and its backoff weight; both 1 for unknown contexts.

    Takes sums over the words seen after the context: their counts, discounted counts, and chances after the shorter context.
    """
    # Where nothing was freed, one more occurrence makes room; where every word was seen, there is nothing to leave room for.
    room = 1 - shorter > 1e-12
    total = np.where(room, times + (times <= kept), kept)
    total = np.where(times > 0, total, 1.0)
    backoff = np.where(room & (times > 0), (1 - kept / total) / np.where(room, 1 - shorter, 1.0), 1.0)
    return total, backoff


@dataclass(frozen=True)
class Weights:
    """What buckets need to know of the whole corpus."""

    mass: float
    discounts: list[list[float]]  # for each length from 2
    contexts: np.ndarray  # sorted hashes of the words that buckets share
    totals: np.ndarray
    backoffs: np.ndarray


def _gains(bucket: Bucket, weights: Weights, facts: pa.Table) -> Iterator[tuple]:
    """As ``Bucket.ngrams``, with the gain of each place's context and n-gram in place of counts; first the counts of all words."""
    context, word, times = (facts[name].to_numpy() for name in ("context", "word", "times"))
    alone = np.append(bucket.ranking.times, np.zeros(len(bucket.others), np.int64))
    alone[bucket.numbers(word[context == NOTHING])] = times[context == NOTHING]
    yield alone
    chance = (alone[bucket.words[0]] + 0.5) / weights.mass
    for n, (at, context_of, ngram, parts, one, seen) in enumerate(bucket.ngrams(), 2):
        if n == 2:
            pairs = context != NOTHING
            seen[np.searchsorted(parts, bucket.numbers(context[pairs]) * len(bucket.hashes) + bucket.numbers(word[pairs]))] = times[pairs]
        own, shorter, kept = context_of[one], chance[at[one]], _keep(seen, weights.discounts[n - 2])
        size = int(context_of.max(initial=-1)) + 1
        total, backoff = _weigh_contexts(*(np.bincount(own, values, size) for values in (seen, kept, shorter * (seen > 0))))
        if n == 2 and len(weights.contexts):
            common = bucket.numbers(weights.contexts)
            here = common < size
            total[common[here]], backoff[common[here]] = weights.totals[here], weights.backoffs[here]
        known = seen > 0
        longer = np.where(known, kept / total[own], 1.0)
        gain = np.where(known, np.log10(longer / np.where(known, backoff[own] * shorter, 1.0)), 0.0)
        chance[at] = longer[ngram]
        yield at, one[known], np.log10(backoff)[context_of], gain[ngram]


def _score_task(shared, weights: Weights) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Packed sums for the texts of each chunk."""

    def run(facts: pa.Table, packed: pa.Table) -> pa.Table:
        done = packed.filter(pc.equal(packed["tokens"], 0))
        answers = list(zip(*(done[name].to_pylist() for name in ("first", "learned", "body")), strict=True))
        bucket = Bucket(shared.value, packed, by_text=True)
        alone, *levels = _gains(bucket, weights, facts)
        times = np.where(bucket.words[0] >= len(shared.value.hashes), alone[bucket.words[0]], 0)
        base = np.log10(2 * times + 1)
        gain = base.copy()
        for at, _, context_gain, own_gain in levels:
            gain[at] += context_gain + own_gain
        start = 0
        for first, text in bucket.texts:
            part = slice(start, start := start + len(text))
            used, place = np.unique(text, return_inverse=True)
            sums = [np.bincount(place, values[part], len(used)) for values in (times > 0, base, gain)]
            answers.append((first, len(used), _pack_sums(used, [np.zeros(len(used)), *sums])))
        return pa.table([pa.array([a[i] for a in answers], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.binary()))], names=["first", "texts", "body"])

    return run


SUMS = ["n_tokens", "n_known", "base_gain", "gain"]


def _sum_task(answers: pa.Table) -> pa.Table:
    """All sums of each text of a chunk."""
    first, found = answers["first"][0].as_py(), np.zeros((4, 2**16))
    for size, body in zip(answers["texts"].to_pylist(), answers["body"], strict=True):
        data = np.frombuffer(pa.decompress(body.as_buffer(), 34 * size, "zstd"), np.uint8)
        text, sums = _expand(data[: 2 * size], 2), data[2 * size :].reshape(4, -1)
        found[:, text] += [_expand(own, 8) for own in sums]
    text = np.flatnonzero(found[0])
    tokens, known, base, gain = found[:, text]
    return pa.table([first + text, tokens, known, base / FIXED_POINT, gain / FIXED_POINT], names=["row", *SUMS])


def _gain_task(shared, weights: Weights) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The gains of all known n-grams of two words or more and of their contexts, by key."""

    def run(facts: pa.Table, packed: pa.Table) -> pa.Table:
        bucket = Bucket(shared.value, packed, by_text=False)
        _, *levels = _gains(bucket, weights, facts)
        found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))]
        for n, (at, one, context_gain, own_gain) in enumerate(levels, 2):
            words = [bucket.hashes[bucket.words[back][at[one]]] for back in reversed(range(n))]
            context, place = np.unique(_run_key(words[:-1]), return_index=True)
            found.append((_run_key(words), np.full(len(one), KNOWN, np.int32), own_gain[one]))
            found.append((context, np.full(len(context), CONTEXT, np.int32), context_gain[one][place]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], names=["key", "part", "gain"])

    return run


@dataclass(frozen=True)
class Survey:
    """What a first pass over the corpus finds out."""

    words: DataFrame  # word, times
    tokens: int
    shared: Broadcast  # the ranking
    weights: Weights
    facts: DataFrame  # bucket, context, word, times: whole counts of what the buckets do not know alone


def _survey(spark: SparkSession, docs: DataFrame, order: int) -> Survey:
    """Count the n-grams of the rows of ``docs`` (``row, held_out, text``) that are not held out."""
    parts = docs.where(~F.col("held_out")).select("text").mapInArrow(_count_task, "word bigint, times bigint")
    words = store(spark, parts.groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    ranking, tokens, different = _rank_words(words, order)
    mass = tokens + 0.5 * (different + 1)
    shared = spark.sparkContext.broadcast(ranking)
    packed = docs.mapInArrow(_pack_task(shared, by_text=False), PACKED)
    found = store(spark, packed.groupBy("bucket").applyInArrow(_survey_task(shared), SURVEY), "ngram-survey")

    whole = found.where("bucket >= 0").groupBy("context", "word").agg(F.sum("times").alias("times"), F.collect_set("bucket").alias("buckets"))
    pairs = whole.where((F.col("context") != NOTHING) & (F.col("times") > 0))
    seen = np.zeros((order + 1, DISCOUNTED + 2), np.int64)
    for n, times, ngrams in found.where("bucket < 0").groupBy(-F.col("bucket"), "word").agg(F.sum("times")).collect():
        seen[n, times] = ngrams
    totals, contexts = np.empty((0, 3)), np.empty(0, np.int64)
    if ranking.common.any():
        for times, ngrams in pairs.where(F.col("times") <= DISCOUNTED + 1).groupBy("times").count().collect():
            seen[2, times] += ngrams
    discount = [discounts(own[1:].tolist()) for own in seen[2:]]
    if ranking.common.any() and discount:
        kept = F.col("times") * F.coalesce(F.get(F.array(*map(F.lit, discount[0])), F.col("times").cast("int") - 1), F.lit(1.0))
        rows = pairs.select("context", "word", "times").union(words.select(F.lit(NOTHING).cast("long"), "word", "times"))
        alone = F.max(F.when(F.col("context") == NOTHING, F.col("times"))).over(Window.partitionBy("word"))
        rows = rows.select("context", "times", kept.alias("kept"), alone.alias("alone")).where(F.col("context") != NOTHING)
        sums = rows.groupBy("context").agg(F.sum("times"), F.sum("kept"), F.sum((F.col("alone") + 0.5) / mass)).collect()
        contexts, totals = np.array([r[0] for r in sums], np.int64), np.array([r[1:] for r in sums], float).reshape(-1, 3)
    weights = Weights(mass, discount, contexts, *_weigh_contexts(*totals.T))
    facts = whole.select(F.explode("buckets").alias("bucket"), "context", "word", "times")
    return Survey(words, tokens, shared, weights, facts)


@dataclass(frozen=True)
class KatzModel:
    """What every n-gram adds to the log10 chance of a text, over a text of new words alone."""

    order: int
    tokens: int
    new_word: float  # log10 chance of a word that was never seen
    gains: DataFrame  # key, part, gain; an n-gram can have a row as such and one as a context


def learn(spark: SparkSession, texts: DataFrame, order: int) -> KatzModel:
    """The model of the column ``text``."""
    docs = texts.select(F.lit(0).cast("long").alias("row"), F.lit(False).alias("held_out"), whole_text().alias("text"))
    survey = _survey(spark, docs, order)
    packed = docs.mapInArrow(_pack_task(survey.shared, by_text=False), PACKED)
    longer = survey.facts.groupBy("bucket").cogroup(packed.groupBy("bucket")).applyInArrow(
        _gain_task(survey.shared, survey.weights), "key bigint, part int, gain double"
    )
    alone = survey.words.select(F.col("word").alias("key"), F.lit(WORD).alias("part"), F.log10(2 * F.col("times") + 1).alias("gain"))
    # Buckets that share a word repeat its gains.
    return KatzModel(order, survey.tokens, math.log10(0.5 / survey.weights.mass), alone.union(longer.dropDuplicates(["key", "part"])))


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Learn from the rows of ``docs`` (``doc_id, text``) that are not held out, and score all rows.

    The chance of a word depends on the ``order - 1`` words before it. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score``: the base is the log10
    chance of the text's words regardless of their order.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), whole_text().alias("text"))
    texts = numbered.select("row", "held_out", "text")
    survey = _survey(spark, texts, order)
    packed = texts.mapInArrow(_pack_task(survey.shared, by_text=True), PACKED)
    answers = survey.facts.groupBy("bucket").cogroup(packed.groupBy("bucket")).applyInArrow(
        _score_task(survey.shared, survey.weights), "first bigint, texts int, body binary"
    )
    sums = answers.groupBy("first").applyInArrow(_sum_task, "row bigint, " + ", ".join(f"{name} double" for name in SUMS))
    new_words = F.col("n_tokens") * math.log10(0.5 / survey.weights.mass)
    return numbered.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(survey.tokens).cast("long").alias("train_tokens"),
        (new_words + F.col("base_gain")).alias("base_score"),
        (new_words + F.col("gain")).alias("score"),
    )
