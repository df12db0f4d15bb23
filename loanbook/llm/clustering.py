"""Centroid clustering of embeddings in whole numbers, so that reruns agree to the bit.

Between rounds each vector keeps the number of its second-nearest centroid and bounds on
its distances: at most ``near`` to its own centroid, at least ``far`` to any other.  As
long as the centroids have moved too little for the bounds to cross, the vector stays
without a look at any centroid.  Otherwise the search starts from the closer one of its
two centroids and goes through the others by their distance from that one, as far as the
two best distances found so far allow, which shrink during the search.  What the bounds
cannot rule out is compared by squared distances in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table
from loanbook.session import run_folder

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
#: Components may not reach this, so that squared distances and bounds stay exact enough.
LARGEST = 1 << 24
#: By so much are bounds widened to allow for rounding in floating point.
SLACK = 1e-6

STATE = "vec_id bigint, point array<int>, cluster int, second int, near double, far double, distance bigint"


# ---------------------------------------------------------------- one round in a task
class Centroids:
    """Centroids, how far they lie apart, and each one's others in order of that distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2).astype(float))
        self.order = np.argsort(apart, axis=1, kind="stable")
        # A copy of a centroid may come before itself.
        for own, others in enumerate(self.order):
            others[:] = [own, *others[others != own]]
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def distance(self, points: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        """Squared distance of each point to the centroid beside it."""
        return ((points - self.points[cluster]) ** 2).sum(axis=1)


def search(points: np.ndarray, start: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each point with squared distances, ties to the smaller number.

    ``start`` is a guess at the nearest.  A centroid further from it than the point's distance
    to it plus the second-best distance so far can't be among the two, nor can those after it.
    With one centroid there is no second: -1, at an endless distance.
    """
    best, best_d = start.copy(), centroids.distance(points, start)
    second, second_d = np.full_like(start, -1), np.full_like(best_d, np.iinfo(np.int64).max)
    reach = np.sqrt(best_d.astype(float))
    left = np.arange(len(points))
    for place in range(1, len(centroids.points)):
        ball = (reach[left] + np.sqrt(second_d[left].astype(float))) * (1 + SLACK) + SLACK
        left = left[centroids.apart[start[left], place] <= ball]
        if not len(left):
            break
        other = centroids.order[start[left], place]
        d = centroids.distance(points[left], other)
        first = (d < best_d[left]) | ((d == best_d[left]) & (other < best[left]))
        runner_up = ~first & ((d < second_d[left]) | ((d == second_d[left]) & (other < second[left])))
        won, placed = left[first], left[runner_up]
        second[won], second_d[won] = best[won], best_d[won]
        best[won], best_d[won] = other[first], d[first]
        second[placed], second_d[placed] = other[runner_up], d[runner_up]
    return best, second, best_d, second_d


def assign(points: np.ndarray, state: dict[str, np.ndarray] | None, moved: np.ndarray, centroids: Centroids) -> dict[str, np.ndarray]:
    """Each point's cluster after the centroids ``moved`` by so much since ``state``."""
    if state is None:
        search_in = np.arange(len(points))
        cluster, second = (np.zeros(len(points), np.int64) for _ in range(2))
        near, far = np.zeros(len(points)), np.zeros(len(points))
        start = cluster
    else:
        cluster, second = state["cluster"].astype(np.int64), state["second"].astype(np.int64)
        # Any other centroid has come closer by the longest way that one of them moved.
        others = np.array([np.delete(moved, k).max(initial=0) for k in range(len(moved))])
        near = (state["near"] + moved[cluster]) * (1 + SLACK) + SLACK
        far = (state["far"] - others[cluster]) * (1 - SLACK) - SLACK
        search_in = np.flatnonzero(near >= far)
        own = centroids.distance(points[search_in], cluster[search_in])
        near[search_in] = np.sqrt(own.astype(float))
        still = near[search_in] * (1 + SLACK) + SLACK >= far[search_in]
        search_in, own = search_in[still], own[still]
        rival = second[search_in]
        closer = (rival >= 0) & (centroids.distance(points[search_in], rival) < own)
        start = np.where(closer, rival, cluster[search_in])
    found = search(points[search_in], start, centroids)
    cluster[search_in], second[search_in] = found[:2]
    near[search_in], far[search_in] = np.sqrt(found[2].astype(float)), np.sqrt(found[3].astype(float))
    return {"cluster": cluster, "second": second, "near": near, "far": far}


def assigned(points: DataFrame, centroids: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``points`` with the cluster of each, and with the bounds that the next round starts from."""
    schema = ["vec_id", "point", "cluster", "second", "near", "far", "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Centroids(centroids)
        for batch in batches:
            vectors = batch["point"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            before = None if moved is None else {c: batch[c].to_numpy().copy() for c in ("cluster", "second", "near", "far")}
            now = assign(vectors, before, moved, ready)
            columns = [
                batch["vec_id"], batch["point"], pa.array(now["cluster"].astype(np.int32)), pa.array(now["second"].astype(np.int32)),
                pa.array(now["near"]), pa.array(now["far"]), pa.array(ready.distance(vectors, now["cluster"])),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema)

    return points.mapInArrow(run, STATE)


# ---------------------------------------------------------------- rounds
def whole_numbers(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``point``: ``floor(64 * x)`` of each component, for vectors of the right length with finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: _bounded(F.floor(x.cast("double") * SCALE)))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", scaled.alias("point"))


def _bounded(x: Column) -> Column:
    return F.when(F.abs(x) < LARGEST, x).otherwise(F.raise_error(F.lit("a component is too large to compare distances exactly"))).cast("int")


def cluster_vectors(
    vectors: DataFrame, folder: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Each vector's cluster after ``rounds`` of moving the centroids to the middle of their vectors.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors of another length, or with NULL or
    non-finite components, take no part; repeated rows each count.  The first centroids are
    the vectors with the smallest hashes of their ids, fewer if there are fewer vectors; a
    NULL id is hashed as an empty one.  Ties go to the centroid with the smaller number, and
    a centroid without vectors stays where it is.  An empty table gives no rows.  Components
    of 2**18 or more fail the job.

    Each round is written under ``folder`` and read again, so that the next one starts from
    stored bounds and depends on no executor that ran an earlier one.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    state = whole_numbers(vectors, dimensions)
    key = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = state.select("point", key.alias("key")).orderBy("key", "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(len(first), dimensions)
    totals = ", ".join(f"sum(point[{i}])" for i in range(dimensions))
    moved = None
    for number in range(rounds + 1):
        state = stored(assigned(state, centroids, moved), f"round-{number}")
        if number < rounds:
            middles = state.groupBy("cluster").agg(
                F.count(F.lit(1)).alias("n"), F.expr(f"array({totals})").alias("sums")
            )
            before, centroids = centroids, centroids.copy()
            for r in middles.collect():  # one row for each cluster
                centroids[r["cluster"]] = [total // r["n"] for total in r["sums"]]
            moved = np.sqrt(((centroids - before) ** 2).sum(axis=1).astype(float))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {r["cluster"]: r["cluster_inertia"] for r in sums}
    facts = spark.createDataFrame(
        [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in digests],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return state.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings of ``folder``."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return cluster_vectors(vectors, run_folder(spark, "clusters"))
