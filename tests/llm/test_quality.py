import os
import zlib
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import quality
from tests.conftest import data_root


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = quality.quality_scores(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = scores.collect()
    assert len(rows) == len({r["doc_id"] for r in rows}) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    known = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    found = Counter(known)
    assert found[0, 0] >= 0.95 * (found[0, 0] + found[0, 1])
    assert found[1, 1] >= 0.99 * (found[1, 0] + found[1, 1])


def test_ngrams_of_a_block():
    texts = ["one two two two!", None, "", "one", "-- one, two"]
    owner, slots, values = quality.hashed_ngrams(texts)
    alone = [quality.hashed_ngrams([t]) for t in texts]
    for i, (_, own, shares) in enumerate(alone):
        assert slots[owner == i].tolist() == own.tolist() and values[owner == i].tolist() == shares.tolist()
    # one, two, repeated, repeated, ! and the pairs between them, of which "repeated repeated" is one.
    assert sorted((values[owner == 0] ** 2 * 9).round(6)) == [1, 1, 1, 1, 1, 1, 1, 2]
    assert quality.hashed_ngrams(["two two"])[1].tolist() != quality.hashed_ngrams(["two one"])[1].tolist()


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: plain words are good, shouted ones are bad."""
    docs = [(i, "we went home and had tea" if i % 2 else "BUY NOW !! BUY NOW !!", "x", 1.0) for i in range(400)]
    odd = [(400, None, None, None), (401, "", "x", 0.0), (402, "tea " * 200_000, "x", 0.0), (None, "had tea", "x", 0.0), (1, "we went home and had tea", "y", 2.0)]
    labels = [(i, i % 2) for i in range(300)] + [(5, None), (None, 1), (9999, 0), (7, 3)]
    return (
        spark.createDataFrame(docs + odd, "doc_id bigint, text string, quality string, score double"),
        spark.createDataFrame(labels, "doc_id bigint, quality int").selectExpr("*", "'z' AS text"),
    )


def test_odd_rows(labelled):
    docs, labels = labelled
    weights = quality.fit_quality(docs, labels)
    assert np.array_equal(weights, quality.fit_quality(docs.repartition(5), labels.repartition(3)))
    scored = quality.with_quality(docs, weights)
    assert scored.columns == ["doc_id", "text", "quality", "score", "quality_score"]
    rows = scored.collect()
    assert len(rows) == 405 and all(0 <= r["quality_score"] <= 1 for r in rows)
    assert all((r["quality_score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in rows if r["doc_id"] is not None and r["doc_id"] < 400)
    assert len({r["quality_score"] for r in rows if not r["text"]}) == 1
    assert quality.with_quality(docs.where("false"), weights).collect() == []


def test_without_labels(labelled):
    docs, labels = labelled
    weights = quality.fit_quality(docs, labels.where("false"))
    assert {r["quality_score"] for r in quality.with_quality(docs, weights).collect()} == {0.5}
