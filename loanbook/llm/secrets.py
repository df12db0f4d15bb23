"""Secrets in texts: fixed patterns, and a convolutional network over every other candidate.

A candidate is an unbroken run of characters that credentials are made of.  The network
reads its characters and those around it.  It is trained on findings labelled by the
patterns in a bounded sample of the documents and on credentials made up in the formats
of common services.  Of the other candidates only those that are plainly words, numbers or
paths are shown to it as harmless, since any other may be a credential that no pattern
knows.  Held-out findings calibrate its scores and set the limits, one for short and one
for long candidates: the highest that still find the wanted share of them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import kept, read_table

#: Kinds of findings, in the order in which those that begin together are listed.
KINDS = ("assign", "access", "hex", "network")
KEYS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 8, 16, 32

#: Shortest candidate that the network reads, and the length from which one can be told to be a secret without a name before it.
LEAST_CANDIDATE, LONG = 8, 16
#: Characters of a candidate read at once (longer ones are read in overlapping pieces), and those read before and behind it.
PIECE, BEFORE, BEHIND = 64, 24, 8
#: Characters that a filter of the network spans.
WIDTH = 5
#: Documents that the network is trained on, at most about; and findings in them, as many long harmless candidates, and as many short ones.
TRAINING_DOCUMENTS = 5_000
TRAINING_FINDINGS = 4_000
#: Share of the held-out findings that the limit must keep.
LEAST_RECALL = 0.97
#: Pieces scored at once.
BLOCK = 4_096

CANDIDATE_CHARS = np.zeros(128, bool)
CANDIDATE_CHARS[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"]] = True


# ---------------------------------------------------------------- findings by pattern, and candidates
def pattern_findings(text: str) -> list[tuple[int, int, str]]:
    """Start, kind's place in ``KINDS`` and end of each finding."""
    found = []
    lower = text.encode("utf-8", "replace").lower()
    if any(k in lower for k in KEYS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found


def candidate_runs(text: str) -> list[tuple[int, int]]:
    """Unbroken runs of at least ``LEAST_CANDIDATE`` characters that credentials are made of."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inside = np.zeros(len(points) + 2, bool)
    inside[1:-1] = CANDIDATE_CHARS[np.minimum(points, 127)] & (points < 127)
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= LEAST_CANDIDATE].tolist()


def scan(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Findings by pattern, sorted, and the candidates that none of them touches."""
    text = text or ""
    runs = candidate_runs(text)
    found = pattern_findings(text)
    for a, b in runs:
        if b - a >= LEAST_HEX:
            found += [(a + m.start(), 2, a + m.end()) for m in HEX.finditer(text[a:b]) if len(m[0]) >= LEAST_HEX]
    found.sort()
    rest, at, reach = [], 0, 0
    for a, b in runs:
        while at < len(found) and found[at][0] < b:
            reach = max(reach, found[at][2])
            at += 1
        if reach <= a:
            rest.append((a, b))
    return found, rest


def plainly_harmless(value: str) -> bool:
    """Whether a candidate consists of words and numbers: letters and digits don't touch, and capitals begin words or fill them."""
    return not re.search(r"[A-Za-z][0-9]|[0-9][A-Za-z]", value) and 5 * len(re.findall(r"[a-z][A-Z]", value)) <= len(value)


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of each piece of a candidate with its surroundings; codes within the candidate are raised by 128."""
    out = []
    for at in range(start, max(start + 1, end - PIECE // 2), PIECE // 2):
        stop = min(end, at + PIECE)
        codes = np.zeros(BEFORE + PIECE + BEHIND, np.uint8)
        for text_at, part, place, raised in (
            (max(0, at - BEFORE), text[max(0, at - BEFORE) : at], BEFORE - min(at, BEFORE), 0),
            (at, text[at:stop], BEFORE, 128),
            (stop, text[stop : stop + BEHIND], BEFORE + stop - at, 0),
        ):
            raw = np.frombuffer(part.encode("ascii", "replace"), np.uint8)
            codes[place : place + len(raw)] = raw + raised
        out.append(codes)
    return out


def short_windows(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ``windows`` of candidates under ``LONG`` characters, one row each, with no more padding behind than a filter spans."""
    place = np.arange(BEFORE + LONG + BEHIND + WIDTH)
    padded = np.zeros(BEFORE + len(text) + len(place), np.uint8)
    padded[BEFORE : BEFORE + len(text)] = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    codes, behind = padded[starts[:, None] + place], BEFORE + (ends - starts)[:, None]
    codes[(place >= BEFORE) & (place < behind)] += 128
    codes[place >= behind + BEHIND] = 0
    return codes


# ---------------------------------------------------------------- the network
@dataclass
class CharacterNetwork:
    """Embedded characters, one convolution, the highest answer of each filter, and a weighted sum of those."""

    embedding: np.ndarray  # (256, size)
    filters: np.ndarray  # (width, size, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    #: The calibrated chance is sigmoid(slope * score + shift); a finding has at least ``limit``, or ``short_limit`` if under ``LONG`` characters.
    slope: float = 1.0
    shift: float = 0.0
    limit: float = 0.5
    short_limit: float = 0.5

    @classmethod
    def fresh(cls, rng: np.random.Generator, size: int = 8, width: int = WIDTH, filters: int = 24) -> CharacterNetwork:
        return cls(
            rng.normal(0, 0.5, (256, size)).astype(np.float32),
            rng.normal(0, (2 / (width * size)) ** 0.5, (width, size, filters)).astype(np.float32),
            np.zeros(filters, np.float32),
            rng.normal(0, filters**-0.5, filters).astype(np.float32),
            0.0,
        )

    def answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window and filter, the highest answer and where it is."""
        width, size, filters = self.filters.shape
        seen = np.lib.stride_tricks.sliding_window_view(self.embedding[codes], width, axis=1)  # (n, places, size, width)
        seen = seen.transpose(0, 1, 3, 2).reshape(len(codes), -1, width * size)
        all_answers = seen @ self.filters.reshape(-1, filters)
        return np.maximum(all_answers.max(axis=1) + self.bias, 0), all_answers.argmax(axis=1)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        parts = [self.answers(codes[i : i + BLOCK])[0] @ self.out for i in range(0, len(codes), BLOCK)]
        return np.concatenate([np.zeros(0, np.float32), *parts]) + self.out_bias

    def chances(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.scores(codes) + self.shift, -50, 50)))

    def train(self, codes: np.ndarray, secret: np.ndarray, rng: np.random.Generator, epochs: int = 8, batch: int = 128, rate: float = 4e-3) -> None:
        """Minimises the log loss by gradient descent (Adam)."""
        width = len(self.filters)
        weights = [self.embedding, self.filters, self.bias, self.out, np.array([self.out_bias], np.float32)]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), batch):
                x, y = codes[order[at : at + batch]], secret[order[at : at + batch]]
                high, place = self.answers(x)
                error = (1 / (1 + np.exp(-np.clip(high @ self.out + weights[4][0], -50, 50))) - y).astype(np.float32) / len(x)
                # Only the place of the highest answer passes an error on.
                back = error[:, None] * self.out * (high > 0)
                read = np.take_along_axis(x[:, None, :], place[:, :, None] + np.arange(width), axis=2)  # (n, filters, width)
                by_embedding = np.zeros_like(self.embedding)
                np.add.at(by_embedding, read, back[:, :, None, None] * self.filters.transpose(2, 0, 1))
                slopes = [
                    by_embedding,
                    np.einsum("nf,nfws->wsf", back, self.embedding[read], optimize=True),
                    back.sum(axis=0),
                    high.T @ error,
                    error.sum(keepdims=True),
                ]
                step += 1
                for w, slope, m, v in zip(weights, slopes, first, second):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.out_bias = float(weights[4][0])

    def calibrate(self, codes: np.ndarray, secret: np.ndarray, least_recall: float) -> None:
        """Fits the chances to held-out findings and sets the highest limits that keep ``least_recall`` of the secrets of either length."""
        score = self.scores(codes).astype(float)
        spread = score.std() + 1e-9
        x, params = np.stack([score / spread, np.ones_like(score)], axis=1), np.zeros(2)
        # Smoothed targets keep the slope finite where the scores separate both kinds.
        wanted = np.where(secret, (secret.sum() + 1) / (secret.sum() + 2), 1 / ((~secret).sum() + 2))
        for _ in range(50):  # Newton's method
            chance = 1 / (1 + np.exp(-np.clip(x @ params, -50, 50)))
            bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-6 * np.eye(2)
            params -= np.linalg.solve(bend, x.T @ (chance - wanted) + 1e-6 * params)
        self.slope, self.shift = float(params[0] / spread), float(params[1])
        chances, short = self.chances(codes), (codes >= 128).sum(axis=1) < LONG
        for name, known in (("limit", secret & ~short), ("short_limit", secret & short)):
            if known.any():
                setattr(self, name, float(np.quantile(chances[known], 1 - least_recall, method="lower")))


# ---------------------------------------------------------------- training
def made_up_findings(rng: np.random.Generator, n: int) -> list[tuple[str, bool]]:
    """Random strings in the formats of credentials, and harmless ones that look alike.  None is real."""

    def text(letters: str, length: int) -> str:
        return "".join(rng.choice(list(letters), length))

    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = lower + lower.upper() + digits
    syllables = ["ver", "con", "ta", "get", "data", "user", "re", "mi", "no", "le", "ing", "tion", "set", "al", "der", "max"]

    def word() -> str:
        return "".join(rng.choice(syllables, rng.integers(2, 5)))

    secret = [
        lambda: "ghp_" + text(mixed, 36),
        lambda: "xoxb-" + text(digits, 12) + "-" + text(mixed, 24),
        lambda: "sk_live_" + text(mixed, 24),
        lambda: "AIza" + text(mixed + "-_", 35),
        lambda: text(mixed + "+/", int(rng.integers(24, 80))),
        lambda: base64.b64encode(rng.bytes(int(rng.integers(16, 48)))).decode(),
        lambda: "eyJ" + text(mixed, 30) + "." + text(mixed, 60) + "." + text(mixed + "-_", 43),
        lambda: text(mixed, int(rng.integers(20, 44))),
    ]
    harmless = [
        lambda: "www." + word() + word() + ".com/" + word() + "/" + word(),
        lambda: "/".join(word() for _ in range(rng.integers(3, 7))) + ".html",
        lambda: word() + word() + word() + word(),
        lambda: (word() + word() + word() + word()).upper() + ".",
        lambda: word() + "." + text(digits, 2) + "@" + word() + "." + word() + ".com",
        lambda: word() + "".join(word().title() for _ in range(4)),
        lambda: word() + word() + text(digits, int(rng.integers(1, 4))) + word() + word(),
        lambda: "_".join(word() for _ in range(4)),
        lambda: "-".join(word() for _ in range(4)),
        lambda: f"20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}-{rng.integers(10, 24)}.{rng.integers(10, 60)}",
        lambda: text("-=_.", 1) * int(rng.integers(16, 80)),
        lambda: text(digits, int(rng.integers(16, 24))),
        lambda: ".".join(word() for _ in range(3)) + "." + text(digits, 4),
    ]
    made = [(secret if i % 2 else harmless)[rng.integers(0, len(secret if i % 2 else harmless))]() for i in range(n)]
    return [(m, bool(i % 2)) for i, m in enumerate(made)]


def made_up_passwords(rng: np.random.Generator, befores: list[str]) -> list[tuple[str, int, int, bool]]:
    """Short candidates as (text, start, end, secret), for each text of ``befores`` those that follow it.  None is real.

    Passwords stand behind a name that announces one.  The same strings behind other
    names, and words near such a name, are harmless.
    """
    telling = ["pwd", "pass", "auth", "pw", "passphrase", "passcode", "credential", "db_pass", "user_pwd", "login_pass", "basic_auth"]
    other = ["name", "user", "title", "city", "date", "file", "host", "type", "author", "class", "compass", "passage", "status", "path", "id", "page"]
    joints = ["=", " = ", ": ", ":", '="', "='", ' = "', '": "', "': '"]
    syllables = ["ver", "con", "ta", "get", "sun", "user", "re", "mi", "no", "le", "ing", "tion", "set", "al", "der", "max", "th", "ou", "es"]
    letters = list("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789")

    def word(least: int) -> str:
        made = ""
        while len(made) < least:
            made += rng.choice(syllables)
        return made

    def password() -> str:
        kind = rng.integers(0, 4)
        if kind < 2:
            return "".join(rng.choice(letters, rng.integers(8, 16)))
        return (word(6).title() if kind == 2 else word(5)) + str(rng.integers(100, 10_000))

    out = []
    for before in befores:
        kind = rng.integers(0, 4)
        secret = kind < 2
        name, joint = str(rng.choice(other if kind == 2 else telling)), str(rng.choice(joints))
        name = (name, name.upper(), name.title())[rng.integers(0, 3)]
        value = password() if kind < 3 else (word(8), word(8).upper())[rng.integers(0, 2)]
        begin = before + name + (" " if kind == 3 else joint)
        text = begin + value + joint.strip(" =:")[-1:] + " " + (word(8), word(8).upper())[rng.integers(0, 2)] + " " + word(3)
        out += [(text, a, b, bool(secret and a <= len(begin) < b)) for a, b in candidate_runs(text) if a >= len(before)]
    return out


def labelled_findings(docs: DataFrame, most_documents: int, most_findings: int) -> pd.DataFrame:
    """Text around findings by pattern and around plainly harmless candidates of an even sample of documents, with ``start``, ``end``, ``secret``.

    At most ``most_findings`` are drawn, and as many long and short harmless candidates each, so that however many there are of one kind,
    the others are not left out.
    """
    share = min(1.0, most_documents / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, rest = scan(text)
                for a, b, secret in [(a, b, True) for a, _, b in found] + [(a, b, False) for a, b in rest if plainly_harmless(text[a:b])]:
                    end, begin = min(b, a + 4 * PIECE), max(0, a - BEFORE)
                    rows.append((text[begin : end + BEHIND], a - begin, end - begin, secret))
            yield pd.DataFrame(rows, columns=["around", "start", "end", "secret"])

    rows = kept(drawn.select("text").mapInPandas(run, "around string, start int, end int, secret boolean").distinct())
    kinds = ("secret", f"NOT secret AND end - start >= {LONG}", f"NOT secret AND end - start < {LONG}")
    parts = [rows.where(kind).orderBy(F.xxhash64("around"), "start", "end").limit(most_findings).toPandas() for kind in kinds]
    return pd.concat(parts, ignore_index=True)


def train_network(
    docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_findings: int = TRAINING_FINDINGS, least_recall: float = LEAST_RECALL
) -> CharacterNetwork:
    """A network trained on ``most_findings`` findings and as many harmless candidates of about ``most_documents`` documents, and on made-up ones.

    A third of all findings is held out for calibration.  Pattern findings are shown
    without what precedes them half of the time if they are long, so that the network
    also learns what a credential itself looks like.
    """
    rng = np.random.default_rng(1)
    codes, secret = [], []
    found = labelled_findings(docs, most_documents, most_findings)
    for around, start, end, is_secret in found.itertuples(index=False):
        value = re.search(r"[A-Za-z0-9+/_.=-]+$", around[start:end])
        start = end - len(value[0]) if value else start
        if end - start >= LONG and rng.random() < 0.5:
            around, start, end = around[start:], 0, end - start
        codes.append(windows(around, start, end)[0])
        secret.append(is_secret)
    places = [row.around[: row.start] for row in found[~found["secret"]].itertuples()] or ["", "see ", "(", '"']
    for value, is_secret in made_up_findings(rng, most_findings):
        before = places[rng.integers(0, len(places))]
        codes.append(windows(before + value + " and", len(before), len(before) + len(value))[0])
        secret.append(is_secret)
    for text, start, end, is_secret in made_up_passwords(rng, [places[i] for i in rng.integers(0, len(places), most_findings)]):
        codes.append(windows(text, start, end)[0])
        secret.append(is_secret)
    x, y = np.array(codes), np.array(secret, bool)
    held_out = rng.random(len(x)) < 1 / 3
    network = CharacterNetwork.fresh(rng)
    network.train(x[~held_out], y[~held_out], rng)
    network.calibrate(x[held_out], y[held_out], least_recall)
    return network


# ---------------------------------------------------------------- scanning
def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """All secrets of each document: ``doc_id`` and ``findings``, an array of ``kind``, ``start`` and ``end``.

    Positions count code points, ``end`` is exclusive; findings are sorted by ``start``,
    then in the order of ``KINDS``.  NULL and empty texts have none.  Further columns are
    ignored, repeated rows are scanned each, and an empty table gives an empty result.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def run(texts: pd.Series) -> pd.Series:
        found, long, short = [], ([], []), ([], [])
        for i, text in enumerate(texts):
            sure, rest = scan(text)
            found.append(sure)
            for a, b in rest:
                if b - a >= LONG:
                    pieces = windows(text, a, b)
                    long[0].extend(pieces)
                    long[1].extend([(i, a, b)] * len(pieces))
            spans = np.array([(i, a, b) for a, b in rest if b - a < LONG])
            if len(spans):
                short[0].append(short_windows(text, spans[:, 1], spans[:, 2]))
                short[1].append(spans)
        chosen = set()
        parts = [(np.array(long[0]), np.array(long[1]), network.limit)]
        if short[0]:
            parts.append((*map(np.concatenate, short), network.short_limit))
        for codes, owners, limit in parts:
            if len(codes):
                chosen.update(map(tuple, owners[network.chances(codes) >= limit].tolist()))
        for i, a, b in chosen:
            found[i].append((a, 3, b))
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(each)] for each in found], dtype=object)

    return docs.select("doc_id", run("text").alias("findings"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the secrets in every document of ``folder``, and where they are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_network(docs))

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")

    def spans(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(spans(F.filter("findings", lambda f: f["kind"] != KINDS[3])), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
    )
