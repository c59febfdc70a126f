"""How many shoppers an ad campaign reached over any range of days.

Daily counts of distinct users cannot be added up. So each day keeps a sketch of
its users per campaign, and the sketches of any days merge into an estimate for
the whole range. The events are read once, when their day is summarised.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^12 registers: a standard error of about 1.6%, and nearly exact counts below a few hundred.
SKETCH_SIZE = 12


def daily_reach(clicks: DataFrame) -> DataFrame:
    """``date_key, ad_source, campaign_id, clicks, users`` of staged ad clicks; ``users`` is a sketch."""
    groups = clicks.groupBy("date_key", "ad_source", "campaign_id")
    return groups.agg(F.count("*").alias("clicks"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def reach_between(daily: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clicks, active days and users reached per campaign from ``first_day`` to ``last_day``, both included."""
    days = daily.where(F.col("date_key").between(F.lit(first_day), F.lit(last_day)))
    return days.groupBy("ad_source", "campaign_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_reached"),
    )
