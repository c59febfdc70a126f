"""Mixing sources to target weights along a time-varying curriculum.

The mix takes a share of all words from each source. Targets follow the sources'
weights but stop at a number of passes over the source; what a source cannot
give is shared among the others by weight.

Each source also has a schedule: how its weight changes over the phases of the
training run. The schedule's integral says how much of the source is due by any
moment. A document's place in its source's random order is turned into a moment
by inverting that integral, and the mix is sorted by these moments.

Running sums use blocks of each source's order, so a source with a third of all
documents is spread over as many tasks as the rest. One row per source passes
through a single task to rank and fill the targets.

Texts are never cut: a pass over a document belongs to the mix if its middle
word comes before the target. A null text has no words, and nothing is taken from a
source without words; a null source is a source of its own, the last. Rows that
repeat an id and text are planned one by one; the mix then holds as many rows as
planned for all of them, with the other columns of one. An empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import merge_repeats, store, text_key, whole_text, word_count

BLOCKS = 4096


@dataclass(frozen=True)
class MixPlan:
    """Weights for the sources in code-point order, repeating; the mix's size as a share of all words;
    the most passes over a source; and per weight the source's relative demand in each phase of training."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    passes: int = 2
    phases: tuple[tuple[float, ...], ...] = ((3, 2, 1), (1, 1, 1), (1, 2, 3))
    seed: int = 11


def _cycled(values: tuple, rank: Column) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.pmod(rank, F.lit(len(values))).cast("int"))


def _targets(blocks: DataFrame, plan: MixPlan) -> DataFrame:
    """Per source: ``source, source_size, target`` and ``due_1 ..``, the share of the target due by each phase's end."""
    all_rows = Window.orderBy(F.asc_nulls_last("source"))
    sources = blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    rank = F.row_number().over(all_rows) - 1
    sources = sources.withColumn("rank", rank).withColumn("weight", _cycled(plan.weights, F.col("rank")))
    sources = sources.withColumn("most", (plan.passes * F.col("source_size")).cast("double"))
    # Sources run dry in the order of most / weight; the level is what each unit of weight gets once the driest are full.
    dry = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    full_before = F.sum("most").over(dry) - F.col("most")
    weight_left = F.sum("weight").over(dry.rowsBetween(0, Window.unboundedFollowing))
    budget = plan.share * F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("level", (budget - full_before) / weight_left)
    fits = F.col("level") * F.col("weight") <= F.col("most")
    fills = F.max(F.when(fits, F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("most"), F.coalesce(fills * F.col("weight"), F.col("most")))
    due = []
    for phase in range(1, len(plan.phases[0]) + 1):
        shares = tuple(sum(p[:phase]) / sum(p) for p in plan.phases)
        due.append(_cycled(shares, F.col("rank")).alias(f"due_{phase}"))
    return sources.select("source", "source_size", target.alias("target"), *due)


def _moment(done: Column, phases: int) -> Column:
    """The moment of training, from 0 to 1, by which the share ``done`` of a source's target is due."""
    moment, start = F.lit(0.0), F.lit(0.0)
    for phase in range(1, phases + 1):
        end = F.col(f"due_{phase}")
        inside = F.when(done >= end, 1.0).when(done <= start, 0.0).otherwise((done - start) / (end - start))
        moment, start = moment + inside / phases, end
    return moment


def plan_mix(spark: SparkSession, docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text, source``) with its part in the mix, sorted by its first moment.

    Returns ``doc_id, text_key, source, size, source_size, target, moments``: one
    moment of training for each pass over the document, none if it is left out.
    """
    text = F.col("text")
    sized = docs.select("doc_id", "source", whole_text().alias("text")).select(
        "doc_id", "source", text_key(text).alias("text_key"), word_count(text).alias("size")
    )
    draw = F.xxhash64("doc_id", "text_key", F.lit(plan.seed))
    sized = sized.withColumn("draw", draw).withColumn("block", F.pmod("draw", F.lit(BLOCKS)))
    sized = store(spark, sized, "document-sizes")

    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = F.sum("block_size").over(Window.partitionBy("source").orderBy("block")) - F.col("block_size")
    targets = _targets(blocks, plan).withColumnRenamed("source", "of_source")
    blocks = blocks.withColumn("before", before).join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    blocks = store(spark, blocks.drop("of_source"), "mix-blocks").withColumnsRenamed({"source": "of_source", "block": "of_block"})

    same_block = sized["source"].eqNullSafe(blocks["of_source"]) & (sized["block"] == blocks["of_block"])
    in_block = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(in_block) - F.col("size") / 2
    rows = sized.join(blocks, same_block).withColumn("middle", middle)
    moments = F.array(
        *[_moment(F.try_divide(F.col("middle") + k * F.col("source_size"), F.col("target")), len(plan.phases[0])) for k in range(plan.passes)]
    )
    taken = F.coalesce(F.ceil(F.try_divide(F.col("target") - F.col("middle"), F.col("source_size"))), F.lit(0))
    passes = F.greatest(F.lit(0), F.least(F.lit(plan.passes), taken)).cast("int")
    left_out = 2 + F.pmod("draw", F.lit(1 << 20)) / (1 << 20)  # after the mix, spread evenly
    return (
        rows.withColumn("moments", F.slice(moments, 1, passes))
        .withColumn("first", F.coalesce(F.get("moments", F.lit(0)), left_out))
        .orderBy("first")
        .select("doc_id", "text_key", "source", "size", "source_size", "target", "moments")
    )


def mix(spark: SparkSession, docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: a row of ``docs`` for each pass over it, all columns unchanged, in training order."""
    planned = store(spark, plan_mix(spark, docs, plan).select("doc_id", "text_key", "moments"), "mix-passes")
    repeated = planned.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    if not repeated.isEmpty():
        docs = merge_repeats(docs, store(spark, repeated, "repeated-rows"))
    passes = planned.select("doc_id", "text_key", F.explode("moments").alias("moment"))
    same_row = docs["doc_id"].eqNullSafe(passes["doc_id"]) & (text_key(whole_text(docs["text"])) == passes["text_key"])
    return docs.join(passes, same_row).orderBy(passes["moment"]).select(*[docs[c] for c in docs.columns])
