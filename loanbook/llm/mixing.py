"""Mixing the sources of a corpus to target weights.

Every document gets a hash-random key.  Per source the keys are cut into ranges
whose word counts are summed in a distributed aggregate; prefix sums over the
ranges show in which range a source's budget ends, and only that range is sorted
and summed row by row.  The result is one cut point per source, so applying the
mix needs no shuffle of the texts.  Budgets above a source's size repeat it in
whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import WORD, kept, read_table, text_or_empty

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
#: Ranges per source; keys are uniform, so each holds about this fraction of the source.
RANGES = 4096
RANGE_BITS = 51
#: Up to so many sources, the plan goes to every task, and texts stay where they are; beyond, both are shuffled by source.
SMALL_PLAN = 50_000


def with_size_and_key(docs: DataFrame) -> DataFrame:
    """Adds ``size`` (words) and ``mix_key`` (63 random bits from id and text, the same in each run)."""
    return docs.select(
        "*",
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("mix_key"),
    )


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in code
    point order, NULL last, take ``weights`` in turn and share the total of all
    sizes.  No target exceeds ``most_epochs`` times its source; what is cut off
    goes to the others by weight.  Adds ``target``.

    The sources are ranked in one task: the table is an aggregate with one row
    per source name.
    """
    ranked = sizes.select(
        "source",
        "source_size",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("place"),
    ).select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1).alias("weight"),
        (F.col("source_size") * float(most_epochs)).alias("limit"),
    )
    # With sources in order of limit / weight, those at their limit come first.
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    marked = ranked.withColumn("full", level * F.col("weight") >= F.col("limit"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return marked.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * left / free).alias("target")
    )


def mixture_plan(sized: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source saying what the mix takes from it.

    ``sized`` has ``source``, ``size`` and ``mix_key``.  Besides ``source_size`` and
    ``target``: ``epochs`` whole passes, then once more every document with a key
    below ``cut_key`` and the first ``cut_words`` words of those at ``cut_key``.
    """
    in_range = F.shiftrightunsigned("mix_key", RANGE_BITS).alias("range")
    ranges = kept(sized.groupBy("source", in_range).agg(F.sum("size").alias("words")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    budget = F.round("target").cast("bigint")
    whole = F.greatest("source_size", F.lit(1))
    targets = targets.select("*", F.floor(budget / whole).cast("bigint").alias("epochs"), F.pmod(budget, whole).alias("rest"))

    by_range = Window.partitionBy("source").orderBy("range")
    starts = ranges.select("source", "range", "words", (F.sum("words").over(by_range) - F.col("words")).alias("start"))
    cut_ranges = (
        starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .where("start < rest AND rest <= start + words")
        .select("name", F.col("range").alias("cut_range"), "start", "rest")
    )
    by_key = Window.partitionBy("name").orderBy("mix_key")
    cuts = (
        sized.select("source", "size", "mix_key", in_range)
        .join(cut_ranges, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("cut_range")))
        .groupBy("name", "mix_key", "start", "rest")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("end", F.col("start") + F.sum("words").over(by_key))
        .where("end - words < rest AND rest <= end")
        # Equal rows share a key; they share what is left of the budget too.
        .select("name", F.col("mix_key").alias("cut_key"), F.floor((F.col("rest") - F.col("end") + F.col("words")) / F.col("rows")).cast("bigint").alias("cut_words"))
    )
    return kept(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
            F.col("source").alias("name"),
            "source_size",
            "target",
            "epochs",
            F.coalesce("cut_key", F.lit(0)).alias("cut_key"),
            F.coalesce("cut_words", F.lit(0)).alias("cut_words"),
        )
    )


def _last_words() -> Column:
    """Words taken beyond the whole epochs."""
    return (
        F.when(F.col("mix_key") < F.col("cut_key"), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.least("size", "cut_words"))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def mixture(docs: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``taken``.  A source's taken words equal its rounded target, but
    for less than a word per copy where equal rows meet the cut.

    NULL text has size 0.  NULL is a source of its own, after all others.  A
    source without words has target 0, as has every source if no text has any.
    An empty table gives an empty result.  Further columns are ignored.
    """
    sized = kept(with_size_and_key(docs.select("doc_id", "source", "text")).drop("text"))
    plan = mixture_plan(sized, weights, most_epochs)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + _last_words()).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes whole, once per epoch.  The one in which the budget ends is taken
    once more if that comes nearer to the budget than leaving it out.  Documents without
    words are in no mix.
    """
    sized = with_size_and_key(docs.select("doc_id", "source", "text")).drop("text")
    plan = mixture_plan(kept(sized), weights, most_epochs)
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)
    # The columns travel in one, where their names cannot clash with those of the plan.
    rows = with_size_and_key(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"))
    parts = rows.where("size > 0").join(plan, F.col("source").eqNullSafe(F.col("name")))
    copies = (F.col("epochs") + (2 * _last_words() >= F.col("size")).cast("int")).cast("int")
    return parts.select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document of ``folder`` when sources are mixed 5 : 2 : 1."""
    return mixture(read_table(spark, folder, "documents"))
