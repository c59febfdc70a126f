"""Finds the shopper behind several user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.components import connect


def stitch_users(spark: SparkSession, events: DataFrame) -> DataFrame:
    """One row per user id: ``user_id, shopper_id, shopper_user_ids, shopper_sessions``.

    Ids that occur in one visit (``session_id``), directly or through other visits,
    are one shopper, named by the least of them. Events are reduced to one row per
    visit and id before any join, so a busy shopper weighs no more than their visits.
    """
    seen = events.where(F.col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    visits = seen.where(F.col("session_id").isNotNull())
    first = visits.groupBy("session_id").agg(F.min("user_id").alias("first_id"))
    links = visits.join(first, "session_id").where("user_id != first_id").select("user_id", "first_id").distinct()
    linked = connect(spark, links)

    def shopper(rows: DataFrame, name: str) -> DataFrame:
        found = rows.join(linked, F.col(name) == F.col("node"), "left")
        return found.select(name, F.coalesce("component", name).alias("shopper_id"))

    users = shopper(seen.select("user_id").distinct(), "user_id")
    ids = users.groupBy("shopper_id").agg(F.count("*").alias("shopper_user_ids"))
    sessions = shopper(first, "first_id").groupBy("shopper_id").agg(F.count("*").alias("shopper_sessions"))
    sizes = ids.join(sessions, "shopper_id", "left").na.fill(0, ["shopper_sessions"])
    return users.join(sizes, "shopper_id").select("user_id", "shopper_id", "shopper_user_ids", "shopper_sessions")
