"""A signed list of a dataset's documents: one root digest, and a short proof for each document.

Every document is a leaf, the digest of its fields. The leaves of a source are in
order of their ids, and each run of 16 neighbours has one parent, the digest of
the run, and so on up to the source's own digest. The sources' digests make up
the root in the same way.

The manifest is stored by content: records that lead from a digest to the digests
below it. Requests for proofs start at the root and follow the digits of their
leaf's rank downwards. At each record they collect the children that they do not
take. Requests travel together until their digits part, so the root's record is
read once and not once per document. The segments collected on the way down, in
reverse order, are the proof: with them anyone can compute the root from the
document alone.

A null field counts as absent, which differs from an empty one. Documents without
an id come first in their source, and a null source is the first source. Repeated
rows are leaves of their own. An empty table has no root, and its result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.ranks import number_rows
from cartwheel.llm.text import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
_PATH = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (``source_no, rank`` and the documents' columns), ``sources`` (``source_no, size``) and, by
    height above the leaves, the ``records`` of the sources' trees and of the tree over the sources."""

    leaves: DataFrame
    sources: DataFrame
    records: list[DataFrame]
    top_records: list[DataFrame]
    top: DataFrame


def leaf_digest(*fields: Column) -> Column:
    """Digest of a document's fields, each with its length, so that no two documents are written alike."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _height(size: int) -> int:
    """Levels above ``size`` neighbours until one node is left."""
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height


def _raise_trees(spark: SparkSession, nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The records of each level above ``nodes`` (``tree, place, size, digest``), and the last node of every tree."""
    levels, tops = [], nodes.where("size = 1")
    for _ in range(height):
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("size") / RUN).alias("size"))
        runs = runs.agg(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))).alias("run"))
        children = F.transform("run", lambda node: node["digest"])
        nodes = runs.select("tree", "place", "size", children.alias("children"), F.sha2(F.array_join(children, ""), 256).alias("digest"))
        nodes = store(spark, nodes, "manifest-records")
        levels.append(nodes)
        tops = tops.union(nodes.where("size = 1").select("tree", "place", "size", "digest"))
    return levels, tops.select("tree", "digest")


def build_manifest(spark: SparkSession, docs: DataFrame, **carried: Column) -> Manifest:
    """The manifest of ``docs``; its leaves keep ``doc_id, source`` and the columns in ``carried``."""
    leaf = leaf_digest(*[F.col(name) for name in FIELDS])
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), *[column.alias(name) for name, column in carried.items()])
    leaves = store(spark, leaves, "manifest-leaves")
    sources = leaves.groupBy("source").agg(F.count("*").alias("size"))
    sources = store(spark, number_rows(spark, sources, [], [F.col("source")], "source_no"), "manifest-sources")
    ranked = number_rows(spark, leaves, ["source"], [F.col("doc_id"), F.col("leaf")])
    numbers = sources.select(F.col("source").alias("_source"), "source_no", "size")
    ranked = ranked.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = store(spark, ranked, "manifest-ranks")
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    nodes = ranked.select(F.col("source_no").alias("tree"), F.col("rank").alias("place"), "size", F.col("leaf").alias("digest"))
    records, subroots = _raise_trees(spark, nodes, _height(largest or 0))
    nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest")
    top_records, top = _raise_trees(spark, nodes, _height(count))
    return Manifest(ranked, sources.select("source_no", "size"), records, top_records, top)


def _segment(children: Column, digit: Column) -> Column:
    """The children beside the one at ``digit``."""
    before = F.array_join(F.slice(children, F.lit(1), digit), "")
    after = F.array_join(F.slice(children, digit + 2, F.lit(RUN)), "")
    return F.array(F.struct(before.alias("before"), after.alias("after")))


def _descend(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests for all nodes one level below those of ``requests`` (``digest, place, path`` and others)."""
    kept = [c for c in requests.columns if c not in ("digest", "place", "path")]
    by_digest = records.select("digest", "children").dropDuplicates(["digest"])
    below = requests.join(by_digest, "digest").select(*kept, "place", "path", "children", F.posexplode("children").alias("digit", "digest"))
    path = F.concat("path", _segment(F.col("children"), F.col("digit")))
    return below.select(*kept, (F.col("place") * RUN + F.col("digit")).alias("place"), "digest", path.alias("path"))


def prove(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with ``subroot, root`` and ``path``, the siblings on the way from leaf to root."""
    none = F.array().cast(_PATH)
    requests = manifest.top.select("digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("place"), none.alias("path"))
    for records in reversed(manifest.top_records):
        requests = _descend(requests, records)
    levels = F.lit(0)
    for height in range(len(manifest.records)):
        levels = levels + F.when(F.col("size") > RUN**height, 1).otherwise(0)
    trees = requests.withColumnRenamed("place", "source_no").join(manifest.sources, "source_no")
    trees = trees.select("source_no", "root", F.col("digest").alias("subroot"), levels.alias("height"), F.lit(0).cast("long").alias("place"), "digest", "path")
    requests = trees.where("1 = 0")
    for height in range(len(manifest.records), 1, -1):
        requests = _descend(requests.union(trees.where(F.col("height") == height)), manifest.records[height - 1])
    requests = requests.union(trees.where("height <= 1"))
    if manifest.records:
        last = manifest.records[0].select("digest", "children").dropDuplicates(["digest"])
        requests = requests.join(last, "digest", "left")
    else:
        requests = requests.withColumn("children", F.lit(None).cast("array<string>"))
    requests = requests.select("source_no", F.col("place").alias("run"), "subroot", "root", "path", "children")
    leaves = manifest.leaves.withColumn("run", F.floor(F.col("rank") / RUN)).join(requests, ["source_no", "run"])
    digit = (F.col("rank") % RUN).cast("int")
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat("path", _segment(F.col("children"), digit)))
    return leaves.select(*manifest.leaves.columns, "subroot", "root", F.reverse(path).alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings from leaf to root."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
