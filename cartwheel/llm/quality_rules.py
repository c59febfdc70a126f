"""Quality rules combined by weak supervision.

Each rule looks at one measured property of a text and votes "good", votes
"bad" or abstains. No rule decides alone: expectation-maximisation over the
counts of vote patterns estimates how often each rule is right, without labels,
and every document gets the posterior probability of being good text.

Two hard limits come first: a text of under 50 words, or one in which more than
half of the words lie in repeated three-word windows, is rejected outright.

The texts are read once, by SQL functions alone. The estimation sees one count
per vote pattern, at most three to the power of the number of rules, whatever
the size of the corpus.

Null and empty texts have no words and are rejected. Repeated rows are judged
alike. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import store, text_key, whole_text, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5


def _repeated_words(windows: Column) -> Column:
    """Words inside repeated windows, from the sorted ``(hash, place)`` pairs of a text's windows."""
    last = F.size(windows) - 1
    repeated = F.filter(
        windows,
        lambda x, i: ((i > 0) & (F.get(windows, i - 1)["hash"] == x["hash"]))
        | ((i < last) & (F.get(windows, i + 1)["hash"] == x["hash"])),
    )
    places = F.array_sort(F.transform(repeated, lambda x: x["place"]))
    start = F.struct(F.lit(-3).alias("before"), F.lit(0).alias("covered"))
    return F.aggregate(
        places,
        start,
        lambda a, p: F.struct(p.alias("before"), (a["covered"] + F.least(F.lit(3), p - a["before"])).alias("covered")),
        lambda a: a["covered"].cast("long"),
    )


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """Measured properties per row: ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines, n_stops``, and the ``carried`` columns of ``docs``."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(
        F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int"))).otherwise(
            F.array().cast("array<int>")
        ),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
    )
    pairs = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    none = F.array().cast("array<struct<hash:bigint,place:int>>")
    return (
        docs.select("doc_id", *carried, whole_text().alias("text"))
        .select("doc_id", *carried, "text", words(text).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            *carried,
            text_key(text).alias("text_key"),
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"[.!?。！？]")).cast("long").alias("n_stops"),
            "words",
        )
        .withColumn("hashes", hashes)
        .withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), pairs).otherwise(none))
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")))
        .drop("words", "hashes", "windows")
    )


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) where ``bad`` holds, else good (1) where ``good`` holds, else abstains (0)."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return F.expr(f"case when {self.bad} then -1 when {self.good} then 1 else 0 end")


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("symbol_share", "n_symbols > 0.05 * word_chars", "n_symbols <= 0.01 * word_chars"),
    Rule("sentences", "n_stops * 150 < n_words", "n_stops * 60 >= n_words"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 11 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.15 * n_words"),
)


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and per rule how often it is right when it votes on a good and on a bad text."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        total = math.log(self.good_share / (1 - self.good_share))
        for vote, g, b in zip(votes, self.right_on_good, self.right_on_bad, strict=True):
            if vote:
                total += math.log(g / (1 - b)) if vote > 0 else math.log((1 - g) / b)
        return total


def fit_votes(patterns: dict[tuple[int, ...], int], n_rules: int, rounds: int = 200, weight: float = 20.0) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    The start takes rules as mostly right on good texts and as often silent about
    what is wrong with a bad one, since each knows one kind of fault. Every
    estimate is drawn towards that start with the weight of ``weight`` texts. A
    vote never counts against what it says: a good vote is at least as likely on
    good texts as on bad ones, so "good" keeps its meaning.
    """
    total = sum(patterns.values())
    model = VoteModel(0.5, (0.9,) * n_rules, (0.4,) * n_rules)
    for _ in range(rounds):
        good = {p: n / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(p))))) for p, n in patterns.items()}
        on_good, on_bad = [], []
        for r in range(n_rules):
            votes = [(p[r], good[p], n - good[p]) for p, n in patterns.items() if p[r]]
            seen_good, seen_bad = sum(v[1] for v in votes), sum(v[2] for v in votes)
            hit_good, hit_bad = sum(v[1] for v in votes if v[0] > 0), sum(v[2] for v in votes if v[0] < 0)
            right = min(0.999, max(0.5, (hit_good + 0.9 * weight) / (seen_good + weight)))
            on_good.append(right)
            on_bad.append(min(0.999, max(1 - right, (hit_bad + 0.4 * weight) / (seen_bad + weight))))
        share = min(0.99, max(0.01, (sum(good.values()) + 0.5 * weight) / (total + weight)))
        last, model = model, VoteModel(share, tuple(on_good), tuple(on_bad))
        if max(map(abs, (a - b for a, b in zip(_numbers(last), _numbers(model), strict=True)))) < 1e-7:
            break
    return model


def _numbers(model: VoteModel) -> tuple[float, ...]:
    return (model.good_share, *model.right_on_good, *model.right_on_bad)


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, keep_from: float = KEEP_FROM) -> DataFrame:
    """Adds ``base_failed``, ``quality`` (posterior probability of good text) and ``kept`` to measured rows.

    ``measured`` is read twice, so pass a stored table.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    rows = measured.withColumn("base_failed", base_failed)
    counts = rows.where(~F.col("base_failed")).groupBy([r.vote().alias(r.name) for r in rules]).count().collect()
    model = fit_votes({tuple(row[:-1]): row[-1] for row in counts}, len(rules))
    odds = F.lit(math.log(model.good_share / (1 - model.good_share)))
    for rule, g, b in zip(rules, model.right_on_good, model.right_on_bad, strict=True):
        vote = rule.vote()
        odds = odds + F.when(vote > 0, math.log(g / (1 - b))).when(vote < 0, math.log((1 - g) / b)).otherwise(0.0)
    return rows.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)
    )


def score_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id, text``)."""
    return judge(store(spark, measure(docs), "text-measures"))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules accept, all columns unchanged.

    Rows are stored beside their measures, so the verdict needs no join and no text is shuffled.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("record"))
    return judge(store(spark, measure(rows, "record"), "measured-texts")).where("kept").select("record.*")
