"""Exact and near duplicates against brute force over small tables."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from loanbook.llm import simhash
from loanbook.llm.components import components
from loanbook.llm.exact_dedup import drop_exact_copies, exact_groups

KINDS = "doc_id bigint, text string"


def test_exact_groups(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "a b", "ab", "a\x0bb ", "A b", "a b", "é\r\nü", "éü", "x" * 50_000, "x " * 50_000]
    rows = [(i, rng.choice(texts)) for i in range(400)]
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    wanted = set()
    for bare, members in groups.items():
        keep = min(members)[1]
        wanted |= {(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members}
    docs = spark.createDataFrame(rows, KINDS).repartition(7)
    assert {tuple(r) for r in exact_groups(docs).collect()} == wanted
    assert {r.doc_id for r in drop_exact_copies(docs).collect()} == {w[1] for w in wanted}


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked(nodes, near):
    """Smallest index reachable from each."""
    label = list(range(len(nodes)))
    for _ in nodes:
        for i in range(len(nodes)):
            for j in range(i):
                if near(nodes[i], nodes[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_groups(spark):
    rng = random.Random(2)
    words = ["the", "Ärger", "ÄRGER", "loan", "Loan", "paid", " x", "due"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 2, 3, 5, 60]))) for _ in range(60)] + [None, ""]
    texts += [t and t.replace(" ", "\t\n").upper() for t in texts[:20]]
    rows = list(enumerate(texts))
    prints = [brute_fingerprint(t) for t in texts]
    label = linked(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, KINDS)).collect()}
    assert got == {i: (f"{p:016x}", label[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("visitors", [20_000, 15])
def test_links_over_many_shards(spark, monkeypatch, visitors):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    monkeypatch.setattr(simhash, "SMALL", 8)
    monkeypatch.setattr(simhash, "GROUP_VISITORS", visitors)
    rng = np.random.default_rng(3)
    middles = rng.integers(0, 2**64, 40, np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k).astype(np.uint64)) for k in rng.integers(1, 4, 600)])
    bits = np.unique(np.concatenate([middles, middles[rng.integers(0, 40, 600)] ^ flips]))
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits bigint")
    label = {r.node: r.label for r in components(simhash.near_links(table)).collect()}
    near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 2
    group = np.arange(len(bits))
    while True:
        after = np.array([group[row].min() for row in near])
        if (after == group).all():
            break
        group = after
    signed = bits.view(np.int64).tolist()
    mine = [label.get(b, b) for b in signed]
    assert len(set(zip(mine, group.tolist()))) == len(set(mine)) == len(set(group.tolist()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
