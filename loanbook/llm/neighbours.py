"""Nearest neighbours by inner product with a forest of random-projection trees.

Each tree halves the vectors by random directions.  A query walks all trees at once
through one priority queue that always opens the branch whose dividing planes it is
least far beyond, until it has visited the calibrated number of leaves.  Spark brings
queries and vectors of a leaf together, where candidates are ranked by exact products.

Trees are grown, and the number of leaves is calibrated against brute force, on a
bounded sample; every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import kept, read_table

NEIGHBOURS = 20
#: Every how many-th id is a query.
QUERY_STEP = 20
TREES = 8
#: Vectors that the trees are grown on, at most about, and sampled queries that they are calibrated with.
SAMPLE = 20_000
SAMPLE_QUERIES = 300
#: Aimed-at vectors per leaf; and sampled vectors that a leaf needs, so that halves stay even.
LEAF_ROWS = 600
LEAST_SAMPLED = 8
#: Share of the true neighbours that calibration must reach.
RECALL = 0.95
#: Vectors of a leaf, and queries that visit it, that are searched in one group; larger leaves are divided evenly by both.
GROUP_ROWS = 50_000
#: Products computed at once.
BLOCK = 1 << 22


class Forest:
    """Random-projection trees over vectors with one more component, which makes all equally long.

    Among equally long vectors the nearest by angle has the largest inner product.
    """

    def __init__(self, sample: np.ndarray, longest: float, depth: int, trees: int = TREES, seed: int = 1):
        self.longest, self.trees = longest, trees
        self.directions: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.children: list[tuple[int, int]] = []  # of a leaf: (-1, its number)
        self.leaves = 0
        rng = np.random.default_rng(seed)
        self.roots = [self._grow(self.lifted(sample), depth, rng) for _ in range(trees)]
        self.directions, self.cuts = np.array(self.directions, np.float32), np.array(self.cuts, np.float32)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def _grow(self, sample: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        at = len(self.children)
        direction = rng.normal(size=sample.shape[1]).astype(np.float32)
        direction /= np.linalg.norm(direction)
        reach = sample @ direction
        cut = float(np.median(reach)) if len(reach) else 0.0
        low = reach <= cut
        self.directions.append(direction)
        self.cuts.append(cut)
        self.children.append((-1, self.leaves))
        if depth and low.any() and not low.all():
            left = self._grow(sample[low], depth - 1, rng)
            self.children[at] = (left, self._grow(sample[~low], depth - 1, rng))
        else:
            self.leaves += 1
        return at

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (row) in each tree (column)."""
        lifted, out = self.lifted(vectors), np.zeros((len(vectors), self.trees), np.int64)
        todo = [(root, tree, np.arange(len(vectors))) for tree, root in enumerate(self.roots)]
        while todo:
            node, tree, rows = todo.pop()
            left, right = self.children[node]
            if left < 0:
                out[rows, tree] = right
            elif len(rows):
                low = lifted[rows] @ self.directions[node] <= self.cuts[node]
                todo += [(left, tree, rows[low]), (right, tree, rows[~low])]
        return out

    def visits(self, queries: np.ndarray, most: int) -> Iterator[list[int]]:
        """For each query, the first ``most`` leaves that the shared priority queue opens."""
        unit = queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        beyond = unit.astype(np.float32) @ self.directions[:, :-1].T * np.float32(self.longest) - self.cuts
        for margins in beyond:
            margin, found = margins.tolist(), []
            queue = [(0.0, root) for root in self.roots]
            while queue and len(found) < most:
                far, node = heapq.heappop(queue)
                left, right = self.children[node]
                if left < 0:
                    found.append(right)
                else:
                    heapq.heappush(queue, (max(far, margin[node]), left))
                    heapq.heappush(queue, (max(far, -margin[node]), right))
            yield found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, summed in order of the components so that equal rows give equal results."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


def best_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the products and ids of its ``most`` best vectors, best first, ties by id."""
    out = []
    step = max(1, BLOCK // max(1, len(vectors)))
    for at in range(0, len(queries), step):
        rough = queries[at : at + step] @ vectors.T
        least = np.partition(rough, -most, axis=1)[:, -most] if len(vectors) > most else np.full(len(rough), -np.inf)
        slack = 1e-9 * (1 + np.abs(least))
        for query, products, limit in zip(queries[at : at + step], rough, least - slack):
            chosen = np.flatnonzero(products >= limit)
            exact = exact_products(np.broadcast_to(query, (len(chosen), len(query))), vectors[chosen])
            order = np.lexsort((ids[chosen], -exact))[:most]
            out.append((exact[order], ids[chosen[order]]))
    return out


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), float) if len(column) else np.zeros((0, 1))


def grow_forest(vectors: DataFrame, rows: int, most: int) -> tuple[Forest, int]:
    """A forest for ``vectors``, and how many leaves a query must visit to find ``RECALL`` of its neighbours in the sample."""
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))).first()[0]
    drawn = F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(1, rows)) * (1 << 30))
    sample = matrix(vectors.where(drawn).orderBy("vec_id").toPandas()["vector"]) if rows else np.zeros((0, 1))
    depth = max(0, int(np.log2(max(1, min(rows / LEAF_ROWS, len(sample) / LEAST_SAMPLED)))))
    forest = Forest(sample, longest or 0.0, depth)
    if len(sample) <= most:
        return forest, forest.leaves
    queries = np.random.default_rng(2).permutation(len(sample))[:SAMPLE_QUERIES]
    homes, places = forest.home_leaves(sample), []
    order = np.zeros(forest.leaves, np.int64)
    truth = best_products(sample[queries], sample, np.arange(len(sample)), most + 1)
    for leaves, (_, near) in zip(forest.visits(sample[queries], forest.leaves), truth):
        order[leaves] = np.arange(1, len(leaves) + 1)
        places.append(order[homes[near[1:]]].min(axis=1))
    return forest, int(np.quantile(np.concatenate(places), RECALL, method="higher"))


def nearest(vectors: DataFrame, queries: DataFrame, most: int = NEIGHBOURS) -> DataFrame:
    """The ``most`` nearest of ``vectors`` for each of ``queries``, by largest inner product in double precision.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id.  A query's own id is no neighbour of it.

    Vectors that are NULL, empty, zero, or hold a NULL or non-finite component take no
    part, nor do those with other than the most common number of components.  Rows
    repeated entirely count once.  Further columns are ignored; an empty table gives
    an empty result.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.select("vec_id", vector.alias("vector")).where("vec_id IS NOT NULL").where(good)

    everything = usable(vectors)
    # Of equal vectors only the smallest ids can be among the nearest; one more in case the query is one of them.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = everything.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= most + 1).select("vec_id", "vector").distinct()
    distinct = kept(distinct)
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    distinct = distinct.where(F.size("vector") == size)
    forest, visited = grow_forest(distinct, rows, most)
    parts = max(1, -(-rows * TREES // (max(1, forest.leaves) * GROUP_ROWS)))
    # Equal query vectors are searched once.
    asked = usable(queries).where(F.size("vector") == size).withColumnRenamed("vec_id", "query_id")
    searched = asked.groupBy("vector").agg(F.min("query_id").alias("query"))

    def count_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(forest.leaves, np.int64)
        for batch in batches:
            for leaves in forest.visits(matrix(batch["vector"]), visited):
                counts[leaves] += 1
        yield pd.DataFrame({"leaf": np.flatnonzero(counts), "visits": counts[counts > 0]})

    # Into how many groups the queries of each leaf are divided; each group gets the leaf's vectors.
    shares = np.ones(forest.leaves, np.int64)
    if queries.count() > GROUP_ROWS:
        counted = searched.select("vector").mapInPandas(count_visits, "leaf bigint, visits bigint").groupBy("leaf").agg(F.sum("visits").alias("visits"))
        for leaf, visits_of_leaf in counted.collect():
            shares[leaf] = -(-visits_of_leaf // GROUP_ROWS)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            homes, ids = forest.home_leaves(matrix(batch["vector"])), batch["vec_id"].to_numpy()
            for leaves in homes.T:
                for share in range(shares[leaves].max(initial=1)):
                    at = np.flatnonzero(shares[leaves] > share)
                    part = ids[at] % parts * shares[leaves[at]] + share
                    yield pd.DataFrame({"leaf": leaves[at], "part": part, "vec_id": ids[at], "vector": batch["vector"].to_numpy()[at]})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                leaves = list(forest.visits(matrix(some["vector"]), visited))
                rows = some.loc[some.index.repeat([len(x) for x in leaves])].assign(leaf=np.concatenate(leaves).astype(np.int64))
                # Ids may all be multiples of one number, so their hash divides them.
                of_leaf = shares[rows["leaf"]]
                share = (pd.util.hash_array(rows["query"].to_numpy()) >> np.uint64(1)).astype(np.int64) % of_leaf
                for part in range(parts):
                    yield rows.assign(part=part * of_leaf + share)[["leaf", "part", "query", "vector"]]

    def search(asked: pd.DataFrame, leaf: pd.DataFrame) -> pd.DataFrame:
        both = len(asked) and len(leaf)
        found = best_products(matrix(asked["vector"]), matrix(leaf["vector"]), leaf["vec_id"].to_numpy(), most + 1) if both else []
        scores, ids = (pd.Series([each[i] for each in found], dtype=object) for i in (0, 1))
        return pd.DataFrame({"query": asked["query"].iloc[: len(found)].reset_index(drop=True), "scores": scores, "ids": ids})

    indexed = distinct.mapInPandas(index, "leaf bigint, part bigint, vec_id bigint, vector array<double>")
    visits = searched.mapInPandas(visit, "leaf bigint, part bigint, query bigint, vector array<double>")
    found = visits.groupBy("leaf", "part").cogroup(indexed.groupBy("leaf", "part")).applyInPandas(
        search, "query bigint, scores array<double>, ids array<bigint>"
    )
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("far"), x["ids"].alias("vec_id")))
    # Each tree may have found a neighbour once, so the first of this many hold enough different ones.
    first = F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, (most + 1) * TREES)
    merged = found.groupBy("query").agg(F.slice(F.array_distinct(first), 1, most + 1).alias("near"))
    merged = merged.join(searched, "query").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, most)
    return (
        asked.distinct().join(merged, "vector")
        .select("query_id", F.posexplode(others).alias("place", "near"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings of ``folder`` for every twentieth of them."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
