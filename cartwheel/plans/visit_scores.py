"""Scores visits by their chance to end in a purchase, learned from earlier visits.

A visit is one ``session_id``. It is judged only by what happened before its first
purchase, so that a score means the same while the visit still goes on.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas

STEPS = {"views": schemas.PAGE_VIEW, "cart_adds": schemas.ADD_TO_CART, "ad_clicks": schemas.AD_CLICK}


def describe_visits(events: DataFrame) -> DataFrame:
    """``session_id, started_at, ended_at, bought, features`` of every visit with a readable time."""
    known = events.where(F.col("session_id").isNotNull() & F.col("occurred_at").isNotNull())
    known = known.select("session_id", "event_type", "occurred_at")
    first_purchase = F.min(F.when(F.col("event_type") == schemas.PURCHASE, F.col("occurred_at")))
    visits = known.groupBy("session_id").agg(
        F.min("occurred_at").alias("started_at"), F.max("occurred_at").alias("ended_at"), first_purchase.alias("bought_at")
    )
    steps = known.where(F.col("event_type") != schemas.PURCHASE).join(visits.select("session_id", "bought_at"), "session_id")
    steps = steps.where(F.col("bought_at").isNull() | (F.col("occurred_at") < F.col("bought_at"))).groupBy("session_id")
    steps = steps.agg(*[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in STEPS.items()])
    described = visits.join(steps, "session_id", "left").na.fill(0, list(STEPS))
    features = [F.least(F.col(name), F.lit(1)).cast("double") for name in STEPS] + [F.log1p(name) for name in STEPS]
    return described.select(
        "session_id", "started_at", "ended_at", F.col("bought_at").isNotNull().alias("bought"), array_to_vector(F.array(*features)).alias("features")
    )


def fit_visits(visits: DataFrame, cut: datetime, path: str) -> bool:
    """Learn from the visits that ended before ``cut`` and store the model; False if there are none."""
    past = visits.where(F.col("ended_at") < F.lit(cut)).select("features", F.col("bought").cast("double").alias("label"))
    if past.isEmpty():
        return False
    # A slight penalty keeps the weights finite where one step decides every purchase.
    LogisticRegression(regParam=1e-4).fit(past).write().save(path)
    return True


def score_visits(visits: DataFrame, cut: datetime, path: str) -> DataFrame:
    """``session_id, bought, score`` of the visits that started at or after ``cut``, by the model stored at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(visits.where(F.col("started_at") >= F.lit(cut)))
    return scored.select("session_id", "bought", vector_to_array("probability")[1].alias("score"))
