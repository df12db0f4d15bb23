"""Nearest neighbours against brute force."""

import numpy as np

from loanbook.llm import neighbours

KINDS = "vec_id bigint, embedding array<float>"


def test_recall_and_order(spark):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(30, 16))
    vectors = (middles[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]  # one common vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], KINDS).repartition(6)
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    products, exact = vectors.astype(float) @ vectors.T.astype(float), 0
    for q in range(0, 3000, 20):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in mine] == list(range(1, 21))
        assert [(-s, i) for _, i, s in mine] == sorted((-s, i) for _, i, s in mine)
        assert np.allclose([s for _, _, s in mine], products[q][[i for _, i, _ in mine]], rtol=1e-12)
        others = np.delete(np.arange(3000), q)
        best = others[np.lexsort((others, -products[q][others].round(9)))[:20]]
        exact += len(set(best.tolist()) & {i for _, i, _ in mine})
    assert exact / (150 * 20) >= 0.9


def test_calibration_reaches_its_recall(spark):
    vectors = np.random.default_rng(12).normal(size=(10_000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<double>")
    forest, visited = neighbours.grow_forest(table, len(vectors), 20)
    queries, homes = np.random.default_rng(2).permutation(len(vectors))[:300], forest.home_leaves(vectors)
    near = np.argsort(-(vectors[queries] @ vectors.T), axis=1)[:, :21]
    found = [np.isin(homes[ids[1:]], leaves).any(axis=1) for ids, leaves in zip(near, forest.visits(vectors[queries], visited))]
    assert np.mean(found) >= 0.95


def test_groups_are_bounded_in_queries_too(spark, monkeypatch):
    vectors = np.random.default_rng(13).normal(size=(1000, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], KINDS)
    queries = table.where("vec_id % 4 = 0")
    wanted = {tuple(r) for r in neighbours.nearest(table, queries).collect()}
    search = neighbours.best_products

    def bounded(asked, leaf, ids, most):
        assert len(asked) <= 130 or len(asked) == neighbours.SAMPLE_QUERIES
        return search(asked, leaf, ids, most)

    monkeypatch.setattr(neighbours, "best_products", bounded)
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 100)
    assert {tuple(r) for r in neighbours.nearest(table, queries).collect()} == wanted


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (20, [2.0, 1.0]), (1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [None, 1.0]), (7, []), (8, [-1.0, -0.0]), (40, None), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, KINDS)
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()}
    assert got == {(0, 1, 20, 2.0), (0, 2, 1, 1.0), (0, 3, 8, -1.0), (20, 1, 0, 2.0), (20, 2, 1, 2.0), (20, 3, 8, -2.0)}
