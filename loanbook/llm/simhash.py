"""SimHash fingerprints and near-duplicate groups by vantage-point trees.

Equal fingerprints are first reduced to one row.  A vantage-point tree grown on a
bounded sample then divides the fingerprints into shards by their Hamming distance
to the vantage points.  By the triangle inequality only fingerprints within the
linking distance of a boundary can have partners beyond it; these also visit the
shards on the other side.  Each shard is searched by a vantage-point tree of its
own; if it has many visitors, they come in groups, each to its own copy of the shard.  The search is exact: the sample decides how even the shards are, not what is
found.  Links become groups by connected components, again as Spark joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import kept, read_table
from loanbook.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Aimed-at fingerprints per shard, and most shards.
SHARD_ROWS = 5_000
MOST_SHARDS = 8_192
#: Fingerprints per shard that the shared tree is grown on; at most about a million are held by the driver, 8 MB.
SAMPLE_PER_SHARD = 128
#: Aimed-at visitors that a shard is searched with at once.
GROUP_VISITORS = 20_000
#: Pairs compared at once, and the size below which splitting further doesn't pay.
BLOCK_PAIRS = 1 << 20
SMALL = 256
#: Shingles whose bits are counted at once.
BLOCK_SHINGLES = 1 << 15


# ---------------------------------------------------------------- fingerprints
def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    span = min(shingle_words, len(words))
    begin, end = starts[: len(words) - span + 1].tolist(), (starts[span:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begin), BLOCK_SHINGLES):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(begin[at : at + BLOCK_SHINGLES], end[at:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(begin), bitorder="little")
    return int(bits.view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed ``bits`` column."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, bits bigint")


# ---------------------------------------------------------------- the tree that shards are cut by
class ShardTree:
    """Vantage points with the median distance of their part of the sample; leaves are shards."""

    def __init__(self, sample: np.ndarray, shards: int, seed: int = SEED):
        self.nodes: list[tuple] = []  # (vantage point, radius, inner node, outer node) or (shard,)
        self.shards = 0
        self.root = self._grow(sample, shards, np.random.default_rng(seed))

    def _grow(self, sample: np.ndarray, shards: int, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        split = spread_out(sample, rng) if shards > 1 and len(sample) > 1 else None
        if split is None:
            self.nodes[at] = (self.shards,)
            self.shards += 1
        else:
            point, radius, near = split
            inner = self._grow(sample[near], (shards + 1) // 2, rng)
            self.nodes[at] = (point, radius, inner, self._grow(sample[~near], shards // 2, rng))
        return at

    def place(self, bits: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, shards and whether at home there: each fingerprint's own shard, and those where it may have partners."""
        rows, shards, homes = [], [], []
        todo = [(self.root, np.arange(len(bits)), np.ones(len(bits), bool))]
        while todo:
            at, idx, home = todo.pop()
            if not len(idx):
                continue
            if len(self.nodes[at]) == 1:
                rows.append(idx)
                shards.append(np.full(len(idx), self.nodes[at][0]))
                homes.append(home)
                continue
            point, radius, inner, outer = self.nodes[at]
            far = np.bitwise_count(bits[idx] ^ point).astype(int)
            near = far <= radius
            # One of two partners visiting suffices: those at home inside go out, those outside stay.
            go_in = near | ~home & (far - reach <= radius)
            go_out = ~near | (far + reach > radius)
            todo.append((inner, idx[go_in], (home & near)[go_in]))
            todo.append((outer, idx[go_out], (home & ~near)[go_out]))
        empty = np.zeros(0, np.int64)
        return tuple(np.concatenate([empty, *x]) for x in (rows, shards, homes))


def spread_out(bits: np.ndarray, rng: np.random.Generator) -> tuple | None:
    """Of some vantage points, the one whose median distance has the fewest neighbours at the boundary.

    Returns it with the radius and which fingerprints lie within; None if no point divides them.
    """
    best = None
    for point in bits[rng.integers(0, len(bits), 5)]:
        far = np.bitwise_count(bits ^ point)
        counts = np.bincount(far, minlength=66)
        within = np.cumsum(counts)
        radius = int(np.abs(2 * within[:-1] - len(bits)).argmin())
        if 0 < within[radius] < len(bits):
            cost = counts[max(0, radius - 1) : radius + 3].sum() + abs(2 * within[radius] - len(bits))
            if best is None or cost < best[0]:
                best = (cost, point, radius, far <= radius)
    return best and best[1:]


# ---------------------------------------------------------------- search within a shard
class Links:
    """Groups of linked fingerprints, by the smallest index of each."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (shorter := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = shorter


def link_near(bits: np.ndarray, home: np.ndarray, reach: int, within: bool = True) -> np.ndarray:
    """For each fingerprint the smallest index it is linked to, directly or over others.

    Compares those at home in the shard with the visitors and, if ``within``, with each other.
    """
    found, rng = Links(len(bits)), np.random.default_rng(SEED)
    own, visit = np.flatnonzero(home), np.flatnonzero(~home)
    todo = [(own, own), (own, visit)] if within else [(own, visit)]
    while todo:
        a, b = todo.pop()
        if not len(a) or not len(b):
            continue
        same = a is b
        split = None if min(len(a), len(b)) <= SMALL else spread_out(bits[a], rng)
        if split is None:
            step = max(1, BLOCK_PAIRS // len(b))
            for at in range(0, len(a), step):
                x, y = np.nonzero(np.bitwise_count(bits[a[at : at + step], None] ^ bits[b][None]) <= reach)
                found.add(a[at + x], b[y])
            continue
        point, radius, _ = split
        far_a = np.bitwise_count(bits[a] ^ point).astype(int)
        far_b = far_a if same else np.bitwise_count(bits[b] ^ point).astype(int)
        in_a, in_b = far_a <= radius, far_b <= radius
        if same:
            inner, outer = a[in_a], a[~in_a]
            todo += [(inner, inner), (outer, outer)]
        else:
            todo += [(a[in_a], b[in_b]), (a[~in_a], b[~in_b])]
            todo.append((a[~in_a & (far_a <= radius + reach)], b[in_b & (far_b > radius - reach)]))
        todo.append((a[in_a & (far_a > radius - reach)], b[~in_b & (far_b <= radius + reach)]))
    return found.root


def near_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between different fingerprints that join up all within ``max_bits`` of each other.

    ``bits`` holds distinct fingerprints.  Returns ``a`` and ``b``.  Not every near pair is
    listed, but the links join exactly the same groups.
    """
    total = bits.count()
    shards = min(MOST_SHARDS, -(-total // SHARD_ROWS))
    share = min(1.0, SAMPLE_PER_SHARD * shards / max(total, 1))
    # Hashes of the fingerprints are uniform, so a threshold draws the same even sample in each run.
    drawn = F.pmod(F.xxhash64(F.lit(SEED), "bits"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = bits.where(drawn).toPandas()["bits"].to_numpy(np.int64)
    tree = ShardTree(np.sort(sample).view(np.uint64), shards)
    _, visited, homes = tree.place(sample.view(np.uint64), max_bits)
    visitors = np.bincount(visited[homes == 0], minlength=tree.shards) / share if len(sample) else np.zeros(tree.shards)
    groups = np.maximum(1, np.ceil(visitors / GROUP_VISITORS)).astype(np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["bits"].to_numpy(np.int64)
            rows, shards, homes = tree.place(own.view(np.uint64), max_bits)
            # Those at home go to every group of their shard, visitors to one.
            times = np.where(homes, groups[shards], 1)
            at = np.repeat(np.arange(len(rows)), times)
            copy = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            rows, shards, homes = rows[at], shards[at], homes[at].astype(bool)
            group = np.where(homes, copy, own[rows] % groups[shards])
            yield pd.DataFrame({"shard": shards, "group": group, "bits": own[rows], "home": homes})

    def search(part: pd.DataFrame) -> pd.DataFrame:
        own = part["bits"].to_numpy(np.int64)
        root = link_near(own.view(np.uint64), part["home"].to_numpy(bool), max_bits, within=part["group"].iloc[0] == 0)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": own[linked], "b": own[root[linked]]})

    placed = bits.select("bits").mapInPandas(place, "shard bigint, group bigint, bits bigint, home boolean")
    return placed.groupBy("shard", "group").applyInPandas(search, "a bigint, b bigint")


# ---------------------------------------------------------------- near duplicates
def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-equal documents that each document belongs to.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id that can be reached over links of at most
    ``max_bits`` differing bits, its own included.

    NULL, empty and blank texts have fingerprint zero and are linked like any other;
    texts of fewer words than a shingle are one shingle.  Further columns are ignored.
    An empty table gives an empty result.
    """
    marked = kept(with_fingerprints(docs, shingle_words))
    distinct = kept(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = components(near_links(distinct, max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(smallest, "label").select("bits", "component_id")
    return marked.join(ids, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id is the smallest of its group."""
    keep = near_duplicate_groups(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    keep = keep.select(F.col("doc_id").alias("_keep_id")).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col("_keep_id")), "left_semi")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``folder``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
