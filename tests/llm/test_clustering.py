import hashlib
import os
from math import floor, isfinite

import pytest

from loanbook.llm import clustering
from tests.conftest import data_root


def plain(rows: list[tuple], clusters: int = 16, rounds: int = 3, dimensions: int = 64) -> list[tuple]:
    """The same clusters with every vector compared with every centroid."""
    points = [
        (i, [floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and isfinite(x) for x in v)
    ]
    key = lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1])
    centroids = [v for _, v in sorted(points, key=key)[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for number in range(rounds + 1):
        found = [min((apart(v, c), k) for k, c in enumerate(centroids)) for _, v in points]
        if number < rounds:
            for k in range(len(centroids)):
                if own := [v for (_, v), (_, other) in zip(points, found) if other == k]:
                    centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    inertia = [sum(d for d, other in found if other == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, inertia[k], sum(inertia), digests[k]) for (i, _), (d, k) in zip(points, found)]


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equal_to_comparing_all(spark, name):
    folder = os.path.join(data_root(), name)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = clustering.embedding_clusters(spark, folder)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert ordered(found.collect()) == ordered(plain(rows))


@pytest.mark.parametrize("clusters", [1, 2, 5, 16])
def test_ties_and_odd_rows(spark, tmp_path, clusters):
    """Vectors made up for the test: on a small grid, so that most distances tie, with repeated and unusable ones."""
    grid = [(i, [float(i % 3), float(i // 3 % 3), -float(i % 2)]) for i in range(120)]
    odd = [(200, None), (201, []), (202, [1.0, None, 0.0]), (203, [float("nan"), 0.0, 0.0]), (204, [float("inf"), 0.0, 0.0]), (205, [1.0, 2.0]), (None, [5.0, 5.0, 5.0])]
    rows = grid + odd + grid[:20]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS cluster", "0.5 AS distance")
    for rounds in (0, 1, 6):
        found = clustering.cluster_vectors(vectors, str(tmp_path / f"run-{rounds}"), clusters, rounds, 3)
        assert ordered(found.collect()) == ordered(plain(rows, clusters, rounds, 3))


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(1, [0.5, 0.5]), (2, [3.0, 0.25])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert ordered(clustering.cluster_vectors(vectors, str(tmp_path / "few"), dimensions=2).collect()) == ordered(plain(rows, dimensions=2))
    assert clustering.cluster_vectors(vectors.where("false"), str(tmp_path / "none"), dimensions=2).collect() == []
