"""Source mixing against a plain computation, and packing against the tokenizer and the rules of a sequence."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from loanbook.llm import mixing, packing

KINDS = "doc_id bigint, text string, source string"


def plain_targets(sizes):
    """Shares of 5, 2, 1, repeating; what exceeds three times a source goes to the others, until none is above."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        left, free = total - sum(full.values()), [n for n in names if n not in full]
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n: 3.0 * sizes[n] for n in free if share[n] > 3 * sizes[n]}
        if not over:
            return full | share
        full |= over


def test_mixture(spark):
    rng = random.Random(4)
    # Made-up words; source "b" holds most of them, "a" far too few for its weight.
    rows = [(i, " \t".join("w" * rng.randint(1, 9) for _ in range(rng.randint(0, 40))), rng.choice("bbbbbbbcdef")) for i in range(600)]
    rows += [(1000 + i, "one two", "a") for i in range(5)] + [(2000, None, None), (2001, "x y z", None)]
    docs = spark.createDataFrame(rows, KINDS).repartition(5)
    got = mixing.mixture(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    source = {i: s for i, _, s in rows}
    for i, text, s in rows:
        sizes[s] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - targets[source[r.doc_id]]) < 1e-6
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert {tuple(r) for r in mixing.mixture(docs.repartition(3)).collect()} == {tuple(r) for r in got}
    texts, copies, words = {i: text for i, text, _ in rows}, defaultdict(int), defaultdict(int)
    for r in mixing.mixed_documents(docs).collect():
        assert r.text == texts[r.doc_id]
        copies[r.doc_id] += 1
        words[r.source] += len(r.text.split())
    assert copies == {r.doc_id: n for r in got if r.size and (n := (2 * r.taken + r.size) // (2 * r.size))}
    assert all(abs(words[s] - targets[s]) <= 21 for s in targets)  # half of the longest document


def test_packing(spark):
    rng = random.Random(5)
    words = ["Loan", "ÉTÉ", "don't", "3.14", "日本", "naïve", "<|endoftext|>", "a_b", "İstanbul", "ﬁne", "end.\u00a0x", "ß", "e\u0301", "😀", "--", "'s", "it's,", "x\u200by"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 5, 50, 300, 700, 3000]))) for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], KINDS).repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    wanted, total = set(), 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            wanted.add((i, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    got = packing.packed_documents(docs).collect()
    assert {tuple(r)[:5] for r in got} == wanted and len(got) == len(wanted)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= total / 2048 * 1.1 + 1


def test_plain_words_need_only_the_vocabulary():
    path = packing.default_tokenizer()
    text = "Loan's don't, 3.14 naïve (ÉTÉ) a_b end. it's,5€ end"
    words = packing.WordTokenizer(path)
    words.tokenizer = None  # normalising and splitting once more would take most of the time
    ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert words.encode([text, "", text]) == [ids, b"", ids]


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(6)
    for _ in range(50):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 20), rng.integers(1, 30, 20))}
        used, seen = defaultdict(set), defaultdict(int)
        plan = packing.packing_plan(counts, 100).tolist()
        for row, after in zip(plan, plan[1:] + [[None] * 5]):
            length, first, sequence, each, offset = row
            last = after[1] if after[0] == length else counts[length]
            seen[length] += last - first
            for i in range(last - first):
                at = set(range(offset + i % each * length, offset + (i % each + 1) * length))
                assert max(at) < 100 and not at & used[sequence + i // each]
                used[sequence + i // each] |= at
        assert seen == counts
        assert all(len(x) == max(x) + 1 for x in used.values())


def test_mix_is_the_same_for_many_sources(spark, monkeypatch):
    rows = [(i, f"{'word ' * (i % 7)}{i}", f"s{i % 5}" if i % 6 else None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    few = sorted(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    monkeypatch.setattr(mixing, "SMALL_PLAN", 0)
    assert sorted(r["doc_id"] for r in mixing.mixed_documents(docs).collect()) == few
