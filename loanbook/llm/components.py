"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.common import kept


def components(links: DataFrame) -> DataFrame:
    """Labels every node with the smallest node that it is connected to.

    ``links`` has ``a`` and ``b`` (bigint).  Returns ``node`` and ``label``, one row per
    node with a link to another.  Alternates two steps that keep the graph connected:
    larger neighbours, then smaller ones, are moved to the smallest neighbour, until
    every node hangs on its component's smallest.  Each round is stored in the shared
    checkpoint folder; a node's neighbours are only ever reduced to a minimum, not gathered.
    """
    stars = kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).where("node <> label").distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.min("label").alias("least"))
        larger = both.join(least, "node").where("label > node").select(F.col("label").alias("node"), F.least("least", "node").alias("label"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("label").alias("least"))
        joined = larger.join(lowest, "node")
        moved = joined.where("label <> least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        stars = kept(moved.unionByName(lowest.select("node", F.col("least").alias("label"))).distinct())
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
