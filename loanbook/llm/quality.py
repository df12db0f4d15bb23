"""Quality of documents by logistic regression over hashed word n-grams.

Words and runs of signs, alone and in pairs, are hashed into a fixed number of weights, so
the model has the same size for any vocabulary.  A word that repeats the one before it
counts as a mark of repetition, whatever the word.  The weights are learned document by
document with follow-the-regularised-leader updates, which leave rare and useless n-grams
at exactly zero, and a document's score is the sparse product of its n-grams with them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table

#: Labelled documents that the model is fitted on, at most about; the driver holds their hashed n-grams.
TRAINING_ROWS = 8_000
EPOCHS = 4
#: Weights for n-grams.  One more, the last, is added to every document's score.
SLOTS = 1 << 18
#: Step size, its damping, and the pull towards zero weights and small weights.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.2, 0.01
#: The chance of good quality from which a document counts as good.
GOOD_FROM = 0.3
#: One in so many documents is left out of training, to measure the scores on.
FOLDS = 5
#: Characters whose n-grams are formed at once, at about.
BLOCK_CHARS = 1 << 22
WORDS = re.compile(r"\w+|[^\w\s]+")
REPEATED = np.uint64(zlib.crc32(b" "))


# ---------------------------------------------------------------- n-grams
def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' n-grams as (text number, slot, value), by text.

    The values of a text are the square roots of its n-grams' shares, so their squares add up to 1.
    """
    words: list[str] = []
    lengths = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = WORDS.findall(text or "")
        lengths[i] = len(found)
        words += found
    coded = pa.array(words, pa.string()).dictionary_encode()
    ids = coded.indices.to_numpy()
    codes = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))[ids]
    owner = np.repeat(np.arange(len(texts)), lengths)
    joined = owner[1:] == owner[:-1]
    codes[1:][joined & (ids[1:] == ids[:-1])] = REPEATED
    pairs = ((codes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[1:])[joined]
    mixed = np.concatenate([codes, pairs]) * np.uint64(0xD6E8FEB86659FD93)
    slots = (mixed >> np.uint64(32)).astype(np.int64) % SLOTS
    keys, n = np.unique(np.concatenate([owner, owner[1:][joined]]) * SLOTS + slots, return_counts=True)
    owner, slots = np.divmod(keys, SLOTS)
    return owner, slots, np.sqrt(n / np.maximum(2 * lengths - 1, 1)[owner])


def blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, some millions of characters at a time."""
    block, held = [], 0
    for text in texts:
        block.append(text)
        held += len(text or "")
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


# ---------------------------------------------------------------- model
def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights learned from documents, each given as the slots and values of its n-grams."""
    pull, squares = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        rate = (BETA + np.sqrt(squares[at])) / ALPHA + L2
        return -np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - L1, 0) / rate

    rows = [(np.append(slots, SLOTS), np.append(values, 1.0)) for slots, values in rows]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            slots, values = rows[i]
            now = weights(slots)
            slope = (_chance(now @ values) - good[i]) * values
            pull[slots] += slope - (np.sqrt(squares[slots] + slope**2) - np.sqrt(squares[slots])) / ALPHA * now
            squares[slots] += slope**2
    return weights(slice(None)).astype(np.float32)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % FOLDS == 0


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted on an even sample of about ``most_rows`` of the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad; rows with anything else
    are left out).  Without labels every document gets an even chance.
    """
    valid = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = min(1.0, most_rows / max(1, valid.count()))
    drawn = valid.where(F.pmod(F.xxhash64(F.lit(12), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, quality, text in zip(batch["doc_id"], batch["quality"], batch["text"]):
                _, slots, values = hashed_ngrams([text])
                packed = slots.astype(np.int32).tobytes(), values.astype(np.float32).tobytes()
                yield pd.DataFrame({"doc_id": [doc_id], "quality": [quality], "slots": [packed[0]], "shares": [packed[1]]})

    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "quality", "text")
    rows = sample.mapInPandas(run, "doc_id bigint, quality int, slots binary, shares binary").toPandas()
    rows = rows.sort_values(["doc_id", "quality", "slots"])  # the order of learning, so that reruns agree
    known = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32)) for s, v in zip(rows["slots"], rows["shares"])]
    return fit_weights(known, rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score``, the chance from 0 to 1 that a document is good.

    All columns are kept.  NULL and empty texts get the score of a text without n-grams,
    equal texts score alike, and an empty table stays empty.
    """

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            sums = []
            for block in blocks(texts):
                owner, slots, values = hashed_ngrams(block)
                sums.append(np.bincount(owner, weights[slots] * values, minlength=len(block)))
            yield pd.Series(_chance(np.concatenate(sums) + weights[SLOTS]) if sums else np.zeros(0))

    return docs.withColumn("quality_score", score("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its score and verdict, by a model fitted on the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
