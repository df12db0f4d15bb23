"""Exact deduplication of documents by their text without white space.

Texts are combined in three steps, each of which compares the whole normalised
text and not only its digest: every map task first combines its own rows (the
partial aggregate of the first grouping), then the rows meet in salted digest
groups, and last the few winners of the salts are combined.  A text that fills a
third of the table therefore reaches no task as more than a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import BLANK, read_table, text_or_empty

SALTS = 16


def exact_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document of
    the group that stays: most code points in the original text, then smallest
    id), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    NULL text counts as empty, and empty texts are equal to each other.  Of
    equally long texts, one with an id is preferred to one without.  Rows that
    repeat the id that stays are all marked as kept.  Other columns are ignored.
    An empty table gives an empty result.
    """
    text = text_or_empty()
    bare = F.regexp_replace(text, BLANK, "")
    rows = docs.select(
        "doc_id",
        bare.alias("bare"),
        F.length(text).alias("points"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).select("*", F.sha2("bare", 256).alias("text_sha256"))
    # Bitwise NOT turns the order of ids round, so the best row of a group is a plain maximum.
    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("not_id")))
    salted = (
        rows.groupBy("text_sha256", "salt", "bare").agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
    )
    groups = (
        salted.groupBy("text_sha256", "bare")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("group_size"))
        .select("text_sha256", F.xxhash64("bare").alias("second_hash"), F.bitwise_not("best.not_id").alias("keep_id"), "group_size")
    )
    members = rows.select("doc_id", "text_sha256", F.xxhash64("bare").alias("second_hash"))
    return members.join(groups, ["text_sha256", "second_hash"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`exact_groups` keeps."""
    keep = exact_groups(docs).where("kept").select(F.col("keep_id").alias("_keep_id")).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_keep_id")), "left_semi")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the documents of ``folder``."""
    return exact_groups(read_table(spark, folder, "documents"))
