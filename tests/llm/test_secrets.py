"""Secrets: patterns against plain regular expressions, the network on credentials that it has not seen.  All credentials are made up."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm import secrets

PIECES = ["password", "TOKEN", "api_key", "ſecret", "=", " : ", '"', "'", "AKIA", "ABCD1234EFGH", "deadbeef" * 4, "0123abcd", "é", "😀", "\n", "x.y/z", "secret = aaaaaaaa"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_patterns(text):
    found, rest = secrets.scan(text)
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    wanted = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    wanted += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    wanted += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    assert found == sorted(wanted)
    runs = [m.span() for m in re.finditer("[A-Za-z0-9+/_.=-]{8,}", text)]
    assert [tuple(span) for span in rest] == [(a, b) for a, b in runs if all(e <= a or s >= b for s, _, e in found)]


@pytest.fixture(scope="module")
def network(spark):
    made = secrets.made_up_findings(np.random.default_rng(5), 400)
    texts = [(i, f"see {value} and token = {'ab12' * 10}") for i, (value, secret) in enumerate(made) if not secret]
    return secrets.train_network(spark.createDataFrame(texts, "doc_id bigint, text string"))


def test_network_on_unseen_credentials(network):
    made = secrets.made_up_findings(np.random.default_rng(99), 1000)
    codes = np.array([secrets.windows(f"use {v} here", 4, 4 + len(v))[0] for v, _ in made])
    secret, found = np.array([s for _, s in made]), network.chances(codes) >= network.limit
    assert found[secret].mean() > 0.93
    assert found[~secret].mean() < 0.05


def test_short_passwords_behind_other_names(spark, network):
    # Made-up passwords.
    texts = ["the db pwd: hk3mWq82x is", "with pass = 'Rt7vLp2sQd' and", "use auth=Zr81kkPq0 here", "my pwd is in the notebook between mountains"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), network).collect()
    assert {texts[r.doc_id][f.start : f.end] for r in found for f in r.findings} == {"hk3mWq82x", "Rt7vLp2sQd", "auth=Zr81kkPq0"}


def test_short_windows_are_scored_like_long_ones(network):
    text = "hunter2x é😀 behind12 and some more words, lastword"
    spans = np.array(secrets.candidate_runs(text))
    short, long = secrets.short_windows(text, *spans.T), np.array([secrets.windows(text, a, b)[0] for a, b in spans])
    assert (long[:, : short.shape[1]] == short).all() and not long[:, short.shape[1] :].any()
    assert np.allclose(network.scores(short), network.scores(long), atol=1e-4)


def test_spans_of_a_document(spark, network):
    text = "é 😀 token = 'abcdefgh1234' then ghp_Zx81kQpL0aTt5RvBn37YcWm2HsKd94UeJf6G end"
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), network).first()["findings"]
    assert [(f.kind, text[f.start : f.end]) for f in found] == [
        ("assign", "token = 'abcdefgh1234"), ("network", "ghp_Zx81kQpL0aTt5RvBn37YcWm2HsKd94UeJf6G")
    ]


def test_findings_are_drawn_however_many_harmless_candidates_there_are(spark):
    texts = [(i, f"see www.example.com/page/{i} and token = 'ab12cd34{i}'") for i in range(100)]
    drawn = secrets.labelled_findings(spark.createDataFrame(texts, "doc_id bigint, text string"), 1000, 30)
    assert drawn["secret"].value_counts().to_dict() == {True: 30, False: 30}


def test_long_candidates_are_read_to_the_end():
    text = "a" * 1000 + "!"
    pieces = secrets.windows(text, 0, 1000)
    assert pieces[-1][secrets.BEFORE + secrets.PIECE - 1 - (len(pieces) * 32 + 32 - 1000)] == ord("a") + 128


@pytest.fixture(scope="module")
def taught(spark):
    """A corpus, made up for the test, in which most documents hold a bare token that no pattern knows."""
    rng = np.random.default_rng(11)
    words = ["mountain", "notebook", "GOVERNMENT", "understanding", "UNDCHPFCH", "www.example.com/about/people", "2024-05-17", "international"]
    docs = [
        (i, " ".join(rng.choice(words, 6)) + (f" ghp_{_token(rng)} " if i % 4 else " token = 'ab12cd34ef' ") + " ".join(rng.choice(words, 4)))
        for i in range(2000)
    ]
    return secrets.train_network(spark.createDataFrame(docs, "doc_id bigint, text string"))


def _token(rng) -> str:
    return "".join(rng.choice(list("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"), 36))


def test_common_tokens_are_not_learned_as_harmless(spark, taught):
    rng = np.random.default_rng(12)
    texts = [(i, f"mountain notebook ghp_{_token(rng)} understanding UNDCHPFCH GOVERNMENT") for i in range(500)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id bigint, text string"), taught).collect()
    spans = [texts[r.doc_id][1][f.start : f.end] for r in found for f in r.findings]
    assert sum(s.startswith("ghp_") for s in spans) > 450
    assert sum(not s.startswith("ghp_") for s in spans) <= 5


def test_counts_and_digest(spark, tmp_path):
    """Texts made up for the test, with findings of each kind, and none."""
    texts = ["x password: abcdefgh1 AKIA0123456789AB " + "0f" * 20, None, "", "é Token='12345678' secret = short", "AKIA" + "Z" * 12 + " " + "a" * 32]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    wanted = [((1, 1, 1), "assign:2:21,access:22:38,hex:39:79"), ((0, 0, 0), ""), ((0, 0, 0), ""), ((1, 0, 0), "assign:2:17"), ((0, 1, 1), "access:0:16,hex:17:49")]
    for r in secrets.secret_findings(spark, str(tmp_path)).collect():
        counts, spans = wanted[r["doc_id"]]
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == counts
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
