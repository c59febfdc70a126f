"""Column expressions and table helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). A null text
counts as empty everywhere.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import scratch_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, SPACES), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def store(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the session's shared folder and read them back.

    Later steps start from the files: they survive the loss of an executor, and
    the optimizer knows their size.
    """
    path = scratch_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells rows apart that repeat a document id with another text."""
    return F.xxhash64(text)


def drop_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that ``marks`` (``doc_id, text_key``) names.

    All columns pass through. Rows without an id are matched by their text alone.
    """
    same_id = docs["doc_id"].eqNullSafe(marks["doc_id"])
    same_text = text_key(whole_text(docs["text"])) == marks["text_key"]
    return docs.join(marks, same_id & same_text, "left_anti")


def merge_repeats(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with a single row for each id and text that ``repeated`` (``doc_id, text_key``) names.

    All columns pass through; where repeated rows differ in the others, those of one of them stay.
    """
    same_id = docs["doc_id"].eqNullSafe(repeated["doc_id"])
    same_text = text_key(whole_text(docs["text"])) == repeated["text_key"]
    rows = docs.join(repeated, same_id & same_text, "left_semi").select(F.struct(*docs.columns).alias("row"))
    single = rows.groupBy("row.doc_id", text_key(whole_text("row.text"))).agg(F.first("row").alias("row"))
    return drop_marked(docs, repeated).union(single.select("row.*"))
