"""Grades texts with an ordinal model fitted on graded ratings.

A cumulative-link model has one weight per hashed text feature, shared by all
grades, and an ordered threshold between each two neighbouring grades: the
probability of a grade above k is the logistic function of the text's score minus
threshold k. From these follow the expected grade and the probability of the top
grades, which selects documents.

Features are the distinct lower-case words of a text and the distinct last three
characters of its words. The model is fitted on at most ``sample_rows`` rated rows,
chosen by a hash of their ids, and applied to every row.

Null and empty texts have no features and get what the thresholds alone say.
Ratings that are null are left out of the fit; with fewer than two different
grades there is nothing to fit, which is an error. Repeated rows are graded alike.
An empty table of documents gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.text import whole_text

FEATURES = 1 << 18
SAMPLE_ROWS = 8000
KEEP_FROM = 0.5


def text_features(text: str) -> np.ndarray:
    """Hashed features of a text, each once."""
    words = set(text.encode("utf-8").lower().split())
    ends = {b" " + word[-3:] for word in words}
    found = np.fromiter(map(crc32, (*words, *ends)), np.int64, len(words) + len(ends))
    return np.unique(found & (FEATURES - 1)).astype(np.int32)


@dataclass(frozen=True)
class GradeModel:
    """Weights per feature and ascending thresholds between the grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -60, 60)))

    def score(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.log(2.0 + len(features)))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 600, rate: float = 0.5, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps over shuffled batches; reruns agree."""
    levels = int(grades.max()) if len(grades) else 0
    if levels < 1 or len(np.unique(grades)) < 2:
        raise ValueError("ratings need at least two different grades")
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1e-6)
    tails = np.array([np.mean(grades > k) for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    thresholds, seen_thresholds = np.log((1 - tails) / tails), np.full(levels, 1e-6)
    sizes = np.array([len(r) for r in rows])
    random = np.random.default_rng(0)
    batches = max(1, len(rows) // 200)
    for _ in range(math.ceil(steps / batches)):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, batches):
            features = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes[batch])
            scale = 1 / np.log(2.0 + sizes[batch])
            scores = np.bincount(owner, weights[features], len(batch)) * scale
            above = GradeModel(weights, thresholds).above(scores)
            # P(grade = k) is a difference of two tails; its log has this gradient in the score.
            tail = np.column_stack([np.ones(len(batch)), above, np.zeros(len(batch))])
            slope = tail * (1 - tail)
            at = grades[batch]
            chance = np.maximum(tail[np.arange(len(at)), at] - tail[np.arange(len(at)), at + 1], 1e-9)
            up, down = slope[np.arange(len(at)), at] / chance, slope[np.arange(len(at)), at + 1] / chance
            step = np.bincount(features, ((up - down) * scale)[owner], FEATURES) / len(batch) - decay * weights
            seen += step**2
            weights += rate * step / np.sqrt(seen) * (step != 0)
            move = np.zeros(levels + 2)
            np.add.at(move, at, -up)
            np.add.at(move, at + 1, down)
            move = move[1:-1] / len(batch)
            seen_thresholds += move**2
            thresholds = np.maximum.accumulate(thresholds + rate / 5 * move / np.sqrt(seen_thresholds))
    return GradeModel(weights, thresholds)


def _feature_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(text.as_py()) for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(features, pa.list_(pa.int32()))], ["grade", "features"])


def fit_ratings(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on the texts of at most ``sample_rows`` rated rows; ``ratings`` has ``doc_id, grade``."""
    chosen = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = chosen.select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int"))
    rated = docs.select("doc_id", whole_text().alias("text")).join(chosen, F.col("doc_id") == F.col("rated_id"))
    table = rated.select("grade", "text").mapInArrow(_feature_task, "grade int, features array<int>").toArrow()
    rows = [row.values.to_numpy() for row in table["features"]]
    # Rows arrive in the order of the tasks that end first.
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), crc32(rows[i].tobytes())))
    return fit([rows[i] for i in order], table["grade"].to_numpy()[order].astype(np.int64))


def _grade_task(model) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = GradeModel(*model.value)
        for batch in batches:
            scores = np.array([grades.score(text_features(text.as_py())) for text in batch.column(1)], float)
            above = grades.above(scores)
            yield pa.record_batch(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, -1])], ["doc_id", "expected_grade", "top_grade"]
            )

    return run


def grade_documents(spark: SparkSession, docs: DataFrame, model: GradeModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id, expected_grade, top_grade`` (the probability of the highest grade) and ``kept`` for every row of ``docs``."""
    shared = spark.sparkContext.broadcast((model.weights, model.thresholds))
    rows = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))
    graded = rows.mapInArrow(_grade_task(shared), "doc_id bigint, expected_grade double, top_grade double")
    return graded.withColumn("kept", F.col("top_grade") >= keep_from)
