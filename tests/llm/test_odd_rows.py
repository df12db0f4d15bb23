"""Every corpus operator on empty tables, NULLs, repeated rows and columns with names that the operators use themselves."""

import pytest

import corpus_pipeline
from loanbook.llm import exact_dedup, html_text, licenses, mixing, neighbours, packing, secrets, simhash, toxicity, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, bits string, line string, shard string, label string, kept string"
LONG = "word " * 30_000


@pytest.fixture(scope="module")
def network(spark):
    return secrets.train_network(spark.createDataFrame([], DOCS))


@pytest.fixture(scope="module")
def operators(spark, network):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(spark.createDataFrame([], DOCS), labels)
    return {
        "secrets": lambda d: secrets.find_secrets(d, network),
        "exact": exact_dedup.exact_groups,
        "exact kept": exact_dedup.drop_exact_copies,
        "near": simhash.near_duplicate_groups,
        "near kept": simhash.drop_near_copies,
        "mixing": mixing.mixture,
        "mixed": mixing.mixed_documents,
        "packing": packing.packed_documents,
        "licenses": lambda d: licenses.license_matches(d, licenses.known_texts(spark)),
        "toxicity": lambda d: toxicity.with_severity(d, model),
        "toxicity kept": lambda d: toxicity.drop_toxic(d, labels),
    }


def rows(texts):
    return [(i, t, "en", s, 1, "a", "b", "c", "d", "e", "f") for i, t, s in texts]


def test_empty_tables_give_empty_results(spark, operators):
    docs = spark.createDataFrame([], DOCS)
    for name, run in operators.items():
        assert run(docs).count() == 0, name


def test_odd_rows_are_all_judged(spark, operators):
    odd = [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "x", "b"), (4, "x", "b"), (5, LONG, "b"), (None, "y z", None), (6, "   é 😀", "a")]
    docs = spark.createDataFrame(rows(odd), DOCS)
    for name in ("secrets", "exact", "near", "mixing", "toxicity"):
        got = operators[name](docs).select("doc_id").collect()
        assert sorted(str(r[0]) for r in got) == sorted(str(o[0]) for o in odd), name
    assert operators["licenses"](docs).count() == 0
    assert {r[0] for r in operators["packing"](docs).select("doc_id").collect()} == {o[0] for o in odd}
    for name in ("exact kept", "near kept", "mixed", "toxicity kept"):
        assert operators[name](docs).columns == docs.columns, name


def test_pages(spark):
    kinds = "page_id bigint, url string, html string, host string, path string, rule string, text string"
    assert html_text.with_article_text(spark.createDataFrame([], kinds), html_text.learn_scores(spark.createDataFrame([], kinds))).count() == 0
    assert url_filter.judged(spark.createDataFrame([], kinds)).count() == 0
    pages = spark.createDataFrame([(1, None, None, "h", "p", "r", "t"), (1, None, None, "h", "p", "r", "t"), (2, "", "", "h", "p", "r", "t"), (3, "no address", "<<<p>", "h", "p", "r", "t")], kinds)
    texts = html_text.with_article_text(pages, html_text.learn_scores(pages)).collect()
    assert [(r.page_id, r.n_chars >= 0) for r in texts] == [(1, True), (1, True), (2, True), (3, True)]
    assert {(r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages).collect()} == {("", "", None, "allow")}


def test_vectors(spark):
    kinds = "vec_id bigint, embedding array<float>, leaf int, part int"
    empty = spark.createDataFrame([], kinds)
    assert neighbours.nearest(empty, empty).count() == 0


def test_pipeline_on_odd_rows(spark):
    kinds = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([(1, None, "en", None, 0), (2, "a b", None, "s", 3), (2, "a b", None, "s", 3), (3, "c", "en", "t", 1)], kinds)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, "")
    assert {r[0] for r in docs.select("doc_id").collect()} == {2, 3}
    assert toxicity.drop_toxic(spark.createDataFrame([(1, "x")], "doc_id bigint, text string"), labels).count() == 1
