"""What shoppers do across events: visits, ordered purchase paths and products bought together.

All take staged events. Every hot group is reduced before it meets a single task:
a visit is built from half-hour pieces, of which a user has a bounded number a day,
and shoppers with very many products are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.money import from_units, to_units
from cartwheel.functions.timeparse import MICROS_PER_MINUTE

DEFAULT_GAP_MINUTES = 30
MICROS_PER_SECOND = 1_000_000

# Products of one shopper that a task pairs with the shopper's others.
PRODUCTS_PER_TASK = 1000

EVENT_COUNTS = {
    "page_views": schemas.PAGE_VIEW,
    "cart_adds": schemas.ADD_TO_CART,
    "purchases": schemas.PURCHASE,
    "ad_clicks": schemas.AD_CLICK,
}


def visit_pieces(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Events of a user within one stretch of ``gap_minutes`` on the clock, which always share a visit.

    Returns ``user_id, first_at, last_at`` in microseconds, the event counts and the
    exact ``revenue``. Events without a user or a time belong to no visit.
    """
    at = F.unix_micros("occurred_at")
    known = events.where(F.col("user_id").isNotNull() & F.col("occurred_at").isNotNull())
    stretch = F.floor(at / F.lit(gap_minutes * MICROS_PER_MINUTE)).alias("stretch")
    counts = [F.count_if(F.col("event_type") == kind).alias(name) for name, kind in EVENT_COUNTS.items()]
    paid = F.when(F.col("event_type") == schemas.PURCHASE, to_units(F.col("price")))
    pieces = known.groupBy("user_id", stretch).agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count("*").alias("events"), *counts, F.sum(paid).alias("revenue")
    )
    return pieces.drop("stretch")


def join_visits(pieces: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per visit: a longest run of a user's events with neighbours at most ``gap_minutes`` apart.

    ``pieces`` may come from any number of ``visit_pieces`` results over disjoint events.
    """
    stretch = F.floor(F.col("first_at") / F.lit(gap_minutes * MICROS_PER_MINUTE)).alias("stretch")
    sums = [F.sum(name).alias(name) for name in ("events", *EVENT_COUNTS, "revenue")]
    merged = pieces.groupBy("user_id", stretch).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *sums)
    in_order = Window.partitionBy("user_id").orderBy("first_at")
    pause = F.col("first_at") - F.lag("last_at").over(in_order)
    starts = F.when(pause <= gap_minutes * MICROS_PER_MINUTE, 0).otherwise(1)
    numbered = merged.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    visits = numbered.groupBy("user_id", "visit").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *sums)
    return visits.select(
        "user_id",
        F.timestamp_micros("first_at").alias("visit_start_at"),
        F.timestamp_micros("last_at").alias("visit_end_at"),
        "events",
        *EVENT_COUNTS,
        F.coalesce(from_units(F.col("revenue")), F.lit(0.0)).alias("revenue"),
    )


def _first_after(events: DataFrame, kind: str, steps: DataFrame, before: str, name: str) -> DataFrame:
    """``steps`` of those who took the next one, with the time of their first ``kind`` event not before ``before``."""
    later = events.where(F.col("event_type") == kind).select("user_id", "product_id", F.unix_micros("occurred_at").alias(name))
    reached = later.join(steps, ["user_id", "product_id"]).where(F.col(name) >= F.col(before))
    return reached.groupBy(*steps.columns).agg(F.min(name).alias(name))


def ordered_purchase_paths(events: DataFrame) -> DataFrame:
    """Per viewed product: who viewed it, then put it in the cart, then bought it, and the median time that took."""
    known = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("occurred_at").isNotNull())
    viewed = known.where(F.col("event_type") == schemas.PAGE_VIEW).groupBy("user_id", "product_id")
    viewed = viewed.agg(F.min(F.unix_micros("occurred_at")).alias("viewed_at"))
    carted = _first_after(known, schemas.ADD_TO_CART, viewed, "viewed_at", "carted_at")
    bought = _first_after(known, schemas.PURCHASE, carted, "carted_at", "bought_at")
    viewers = viewed.groupBy("product_id").agg(F.count("*").alias("viewers"))
    carters = carted.groupBy("product_id").agg(F.count("*").alias("carters"))
    medians = _median_times(bought.select("product_id", (F.col("bought_at") - F.col("viewed_at")).alias("micros")))
    paths = viewers.join(carters, "product_id", "left").join(medians, "product_id", "left")
    none = F.lit(0).cast("long")
    return paths.select(
        "product_id", "viewers", F.coalesce("carters", none).alias("carters"), F.coalesce("buyers", none).alias("buyers"), "median_seconds"
    )


def _median_times(times: DataFrame) -> DataFrame:
    """``product_id, buyers, median_seconds``, exact however many buyers a product has."""
    equal = times.groupBy("product_id", "micros").agg(F.count("*").alias("rows"))
    totals = times.groupBy("product_id").agg(F.count("*").alias("buyers"))
    running = F.sum("rows").over(Window.partitionBy("product_id").orderBy("micros"))
    ranked = equal.withColumn("up_to", running).join(totals, "product_id")

    def at_place(place: Column) -> Column:
        return F.min(F.when(F.col("up_to") >= place, F.col("micros")))

    low, high = at_place(F.floor((F.col("buyers") + 1) / 2)), at_place(F.floor((F.col("buyers") + 2) / 2))
    return ranked.groupBy("product_id", "buyers").agg(((low + high) / 2 / MICROS_PER_SECOND).alias("median_seconds"))


def products_bought_together(events: DataFrame, products_per_task: int = PRODUCTS_PER_TASK) -> DataFrame:
    """Pairs of products with at least one common buyer, and how much likelier they go together than by chance."""
    purchases = events.where((F.col("event_type") == schemas.PURCHASE) & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    bought = purchases.select("user_id", "product_id").distinct()
    baskets = bought.groupBy("user_id").agg(F.ceil(F.count("*") / products_per_task).alias("parts"))
    shares = bought.join(baskets, "user_id")
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).alias("part")
    left = shares.select("user_id", part, F.col("product_id").alias("product_a"))
    right = shares.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["user_id", "part"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("buyers_both"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    shoppers = baskets.agg(F.count("*").alias("shoppers"))
    counted = pairs.join(buyers.toDF("product_a", "buyers_a"), "product_a").join(buyers.toDF("product_b", "buyers_b"), "product_b")
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return counted.select(
        "product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", (F.col("buyers_both") * shoppers.scalar() / expected).alias("lift")
    )
