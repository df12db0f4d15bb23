"""Severity of toxic language by cumulative-link ordinal regression.

A document's features are the words, and beginnings of words, that labelled
documents show to be telling.  One weight per feature serves all grades; ordered
thresholds turn the weighted sum into the chance of reaching each grade:
``P(grade >= g) = sigmoid(x . w - threshold[g])``.  The expected severity is the
sum of these chances.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table, strings

#: Labelled documents that the model is fitted on, at most about; the driver holds their distinct features only.
TRAINING_ROWS = 12_000
#: Lengths of the beginnings of words used besides the whole words.
PREFIXES = (4, 5)
#: Features kept at most, and the labelled documents that must have one.
MOST_FEATURES = 500
LEAST_DOCUMENTS = 4
#: How many standard errors a feature's share among toxic documents must exceed that among others.
LEAST_SCORE = 5.0
#: Telling words per hundred from which toxic documents are of grade 2 and 3.
GRADE_CUTS = (1.0, 2.0)
WORDS = re.compile(r"[^\W\d_]+")


def features(word: str) -> set[str]:
    return {word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)}


@dataclass
class SeverityModel:
    """``weights`` by feature, rising ``thresholds`` by grade, and the chance of grade 1 from which a document is rejected."""

    weights: dict[str, float]
    thresholds: np.ndarray
    reject_from: float

    def chances(self, rates: list[dict[str, float]]) -> np.ndarray:
        """For each document, the chance of reaching each grade."""
        score = np.array([sum(self.weights[f] * np.log1p(n) for f, n in found.items()) for found in rates])
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None], -50, 50)))


def telling_rates(text: str | None, known: dict[str, set[str]], chosen: dict) -> dict[str, float]:
    """How often each chosen feature occurs per hundred words of a text.  ``known`` remembers words."""
    words = Counter(WORDS.findall((text or "").lower()))
    counts: Counter = Counter()
    for word, n in words.items():
        if (found := known.get(word)) is None:
            if len(known) > 300_000:
                known.clear()
            found = known[word] = {f for f in features(word) if f in chosen}
        for f in found:
            counts[f] += n
    per_hundred = 100 / max(1, words.total())
    return {f: n * per_hundred for f, n in counts.items()}


# ---------------------------------------------------------------- fitting
def choose_features(labelled: DataFrame) -> dict[str, float]:
    """The features whose share among toxic documents is significantly above that among others.

    ``labelled`` has ``text`` and ``toxic``.  The counts are made on the executors and
    reduced there to the features that pass.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(set().union(*map(features, set(WORDS.findall((text or "").lower())))))
            for toxic, found in counts.items():
                yield pd.DataFrame({"feature": strings(found), "toxic": toxic, "n": list(found.values())})

    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return {}
    counts = labelled.select("text", "toxic").mapInPandas(run, "feature string, toxic int, n bigint")
    shares = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"), F.sum("n").alias("all")
    )
    usual = F.col("all") / (bad + good)
    score = (F.col("bad") / bad - (F.col("all") - F.col("bad")) / good) / F.sqrt(usual * (1 - usual) * (1 / bad + 1 / good) + 1e-12)
    best = shares.where((F.col("all") >= LEAST_DOCUMENTS)).withColumn("score", score).where(F.col("score") > LEAST_SCORE)
    return {r["feature"]: r["score"] for r in best.orderBy(F.desc("score"), "feature").limit(MOST_FEATURES).collect()}


def fit_ordinal(x: np.ndarray, grades: np.ndarray, top: int, ridge: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights (none negative) and thresholds that make the graded rows likeliest, by gradient ascent (Adam)."""
    rng = np.arange(1, top + 1)
    # The first threshold and the logarithms of the gaps between them, so that they stay in order.
    params = np.concatenate([np.full(x.shape[1], 0.5), [1.0], np.zeros(top - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    reached = grades[:, None] >= rng
    balance = np.where(reached, 0.5 / np.maximum(reached.mean(axis=0), 1e-9), 0.5 / np.maximum(1 - reached.mean(axis=0), 1e-9))
    for step in range(1, steps + 1):
        weights, gaps = params[: x.shape[1]], np.exp(params[x.shape[1] + 1 :])
        thresholds = params[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        chance = 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - thresholds, -50, 50)))
        error = (reached - chance) * balance / len(x)
        by_threshold = -error.sum(axis=0)
        slope = np.concatenate([x.T @ error.sum(axis=1) - ridge * weights, [by_threshold.sum()], gaps * np.cumsum(by_threshold[:0:-1])[::-1]])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        params[: x.shape[1]] = np.maximum(params[: x.shape[1]], 0)
    gaps = np.exp(params[x.shape[1] + 1 :])
    return params[: x.shape[1]], params[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> SeverityModel:
    """A model from documents with a yes-or-no ``toxic`` label.

    Fitted on an even sample of about ``most_rows`` labelled documents.  Labels say only
    whether a text is toxic, so toxic ones are graded 1 to 3 by the share of their words
    that carries telling features (``GRADE_CUTS``).  The rejection limit lies midway
    between the clean and the toxic documents that a third of the sample, held out, has.

    Without both kinds of labels, the model finds every document clean.
    """
    valid = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, valid.count()))
    drawn = valid.where(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select(
        "doc_id", "text", "toxic", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_out")
    )
    chosen = choose_features(sample.where("NOT held_out"))
    if not chosen:
        return SeverityModel({}, np.full(3, 50.0), 0.5)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for batch in batches:
            found = [telling_rates(t, known, chosen) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"], "held_out": batch["held_out"],
                "names": [list(r) for r in found], "rates": [list(r.values()) for r in found],
            })

    rows = sample.mapInPandas(run, "toxic int, held_out boolean, names array<string>, rates array<double>").toPandas()
    place = {f: i for i, f in enumerate(chosen)}
    x = np.zeros((len(rows), len(place)), np.float32)
    for i, (names, rates) in enumerate(zip(rows["names"], rows["rates"])):
        x[i, [place[f] for f in names]] = np.log1p(np.asarray(rates, float))
    toxic, held_out = rows["toxic"].to_numpy(), rows["held_out"].to_numpy(bool)
    density = np.array([sum(n for f, n in zip(a, b) if not f.endswith("*")) for a, b in zip(rows["names"], rows["rates"])])
    grades = toxic * (1 + sum((density >= cut).astype(int) for cut in GRADE_CUTS))
    weights, thresholds = fit_ordinal(x[~held_out], grades[~held_out], 1 + len(GRADE_CUTS))
    model = SeverityModel({f: float(w) for f, w in zip(place, weights) if w > 1e-4}, thresholds, 0.5)
    return _with_limit(model, x[held_out] @ weights, toxic[held_out])


def _with_limit(model: SeverityModel, scores: np.ndarray, toxic: np.ndarray) -> SeverityModel:
    """Sets the limit that errs least on held-out documents, in the middle of all that do."""
    if 0 < toxic.sum() < len(toxic):
        cuts = np.unique(scores)
        cuts = (cuts[:-1] + cuts[1:]) / 2
        if len(cuts):
            wrong = np.array([((scores >= c) != toxic).sum() for c in cuts])
            best = cuts[wrong == wrong.min()]
            model.reject_from = float(1 / (1 + np.exp(model.thresholds[0] - (best[0] + best[-1]) / 2)))
    return model


# ---------------------------------------------------------------- scoring
def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 3), ``toxic_chance`` and ``rejected``.

    All columns are kept.  Texts that are NULL, empty or without letters score like
    clean ones; equal texts score alike; an empty table stays empty.
    """

    @F.pandas_udf("severity double, toxic_chance double, rejected boolean")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for texts in parts:
            chances = model.chances([telling_rates(t, known, model.weights) for t in texts]).reshape(len(texts), -1)
            first = chances[:, 0]
            yield pd.DataFrame({"severity": chances.sum(axis=1), "toxic_chance": first, "rejected": first >= model.reject_from})

    return docs.withColumn("_toxicity", score("text")).select(*docs.columns, "_toxicity.severity", "_toxicity.toxic_chance", "_toxicity.rejected")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, that a model fitted on ``labels`` does not reject."""
    columns = docs.columns
    return with_severity(docs, fit_severity(docs, labels)).where(~F.col("rejected")).select(*columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document of ``folder``, by a model fitted on its labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_severity(docs, fit_severity(docs, read_table(spark, folder, "labels"))).drop("text")
