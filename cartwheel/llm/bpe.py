"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Reads vocabulary files of lower-casing byte-level tokenizers with word ends and
gives the ids that the ``tokenizers`` library gives for them. A task splits its
texts into words and encodes each new word once. New words are encoded together:
the symbols of all of them lie in one flat array, and in every round each word
joins its pair of lowest rank, found by binary search over the sorted pair keys.
Words in which no pair can be joined leave the array.

Null and empty texts have no ids and decode to the empty text. Repeated rows are
encoded alike. An empty table gives an empty result. Characters that Unicode gained
after version 15 may be split into words differently.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.text import whole_text

WORD_END = "</w>"
ROWS_AT_ONCE = 500
MOST_CACHED_WORDS = 500_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all others for the
    characters from U+0100 on, in order.
    """
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in itself else next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tables of a tokenizer; about 2 MB for 50,000 tokens."""

    tokens: list[str]
    special: dict[str, int]
    word_pattern: str
    inner_ids: np.ndarray  # id of each byte inside a word
    last_ids: np.ndarray  # id of each byte at a word's end
    pair_keys: np.ndarray  # left id * len(tokens) + right id, sorted
    pair_ranks: np.ndarray
    pair_joined: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, special = stored["model"]["vocab"], {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = [""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in [*ids.items(), *special.items()]:
            tokens[i] = token
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * len(tokens) + ids[b] for a, b in pairs], np.int64)
        joined = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        letters = byte_letters()
        return cls(
            tokens=tokens,
            special=special,
            word_pattern=stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            inner_ids=np.array([ids[c] for c in letters], np.int64),
            last_ids=np.array([ids[c + WORD_END] for c in letters], np.int64),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int64),
            pair_joined=joined[order],
        )

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word (not empty)."""
        data = [w.encode("utf-8") for w in words]
        sizes = np.array([len(d) for d in data], np.int64)
        flat = np.frombuffer(b"".join(data), np.uint8)
        symbols = self.inner_ids[flat]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last_ids[flat[ends]]
        owners = np.repeat(np.arange(len(words)), sizes)
        done: list[np.ndarray] = [np.empty(0, np.int64)] * len(words)
        while len(symbols):
            keys = symbols[:-1] * len(self.tokens) + symbols[1:]
            found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            joins = (self.pair_keys[found] == keys) & (owners[:-1] == owners[1:])
            ranks = np.append(np.where(joins, self.pair_ranks[found], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            for k in np.flatnonzero(lowest == NO_RANK):
                done[owners[starts[k]]] = symbols[starts[k] : starts[k] + lengths[k]]
            at = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
            # In a row of overlapping pairs, as in "aaa", every other one counts, from the left.
            first = np.append(True, np.diff(at) != 1)[: len(at)]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self.pair_joined[found[at]]
            stays = np.repeat(lowest != NO_RANK, lengths)
            stays[at + 1] = False
            symbols, owners = symbols[stays], owners[stays]
        return done


class TextCoder:
    """Encodes and decodes texts; every word is encoded once in a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = regex.compile(vocabulary.word_pattern).findall
        self._special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
        self._ids: dict[str, tuple[int, ...]] = {}

    def _split(self, text: str) -> list[str]:
        """The words of a text, and its special tokens as they are."""
        words: list[str] = []
        for k, part in enumerate(self._special(text)):
            if k % 2:
                words.append(part)
            else:
                # Letters are lowered one by one: a sigma at a word's end is no exception.
                words += self._words(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        split = [self._split(text) for text in texts]
        if not self._ids or len(self._ids) > MOST_CACHED_WORDS:
            self._ids = {token: (i,) for token, i in self._vocabulary.special.items()}
        new = list(set().union(*split) - self._ids.keys())
        for word, ids in zip(new, self._vocabulary.encode_words(new) if new else (), strict=True):
            self._ids[word] = tuple(ids.tolist())
        return [list(chain.from_iterable(map(self._ids.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens with a space between them, as the vocabulary defines no other way to join them."""
        return " ".join(map(self._vocabulary.tokens.__getitem__, ids))


def _coder_task(vocabulary) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TextCoder(Vocabulary(**vocabulary.value))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = coder.encode(rows.column(1).to_pylist())
                decoded = [coder.decode(i) for i in ids]
                yield pa.record_batch(
                    [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    return run


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``docs`` (``doc_id, text``)."""
    vocabulary = spark.sparkContext.broadcast(vars(Vocabulary.read(vocabulary_path)))
    rows = docs.select("doc_id", whole_text().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_coder_task(vocabulary), f"doc_id {id_type}, ids array<int>, decoded string")
