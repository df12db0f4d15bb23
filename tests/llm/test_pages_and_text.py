"""Page texts, web addresses, licences and toxicity on small made-up rows."""

import random
import re
import textwrap

import pytest

from loanbook.llm import html_text, licenses, toxicity, url_filter


def page(body):
    menu = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>About us</a></li></ul></nav>"
    return f"<html><head><title>T</title><style>p {{}}</style></head><body>{menu}{body}<footer>&copy; all of us</footer></body></html>"


@pytest.fixture(scope="module")
def scores(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["loan", "day", "paid", "late"]) for _ in range(30)) for _ in range(60)]
    rows = [(i, page(f"<div class='ad'>Buy now</div><article><h1>Head</h1><p>{t}</p><p>{t}<br>x</p></article>")) for i, t in enumerate(texts)]
    return html_text.learn_scores(spark.createDataFrame(rows, "page_id bigint, html string"))


def test_article_text(scores):
    long = "Many words are in this part of the page, so it is kept whole. " * 4
    for body, wanted in {
        f"<article><h1>A &amp; B</h1><p>{long}\n two&nbsp;<b>bold</b>&#33;</p><script>var x = '<p>no</p>';</script><p>c<br>d</article>":
            ["A & B", f"{long.strip()} two bold!", "c d"],
        f"<div class='cookie-notice'>We use cookies</div><div id=content><p>{long}</p><form>Sign <input> up</form><p>{long}</p></div>"
        "<div class=sidebar>Other news</div><section id='comments'><p>First!</p></section>": [long.strip(), long.strip()],
        "": [],
    }.items():
        assert html_text.article_text(page(body) if body else "", scores) == "\n".join(wanted)


def test_left_out_end_tags_and_wrappers_keep_the_article(scores):
    long = "Many words are in this part of the page, so it is kept whole. " * 4
    text, two = long.strip(), "\n".join([long.strip()] * 2)
    for html, wanted in {
        f"<html><head><meta charset=utf-8><title>T</title><body><article><p>{long}<p>{long}</article></body></html>": two,
        f"<title>T</title><head><link rel=x><p>{long}": text,
        f"<body><article><p>{long}<p class='notice'>Old page<p>{long}</article>": two,
        f"<body><article><ul><li>{long}<li class=ad>Buy<li>{long}</ul></article>": two,
        f"<body><table><tr><td class=ad>Buy<td>{long}<tr><td>{long}</table>": two,
        f"<body><article><p>{long}</p><svg class=icon /><p>{long}</p></article>": two,
    }.items():
        assert html_text.article_text(html, scores) == wanted, html
    for wrapper in ("div class='has-sidebar'", "div id=related-work", "section class='market-share'", "form action=/", "div class=widget", "div data-id=menu"):
        for body in (f"<article><p>{long}</p><p>{long}</p></article>", f"<div><p>{long}</p><p>{long}</p></div>"):
            html = page(f"<{wrapper}>{body}<div class=ad>Buy now</div></{wrapper.split()[0]}>")
            assert html_text.article_text(html, scores) == two, html
    comments = f"<section id=comments><article class=comment><p>{long * 9}</p></article></section>"
    assert html_text.article_text(page(f"<article><p>{long}</p></article>{comments}"), scores) == text


def test_addresses(spark):
    rng = random.Random(8)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "m.x.net", "net", "org", "b.org", "best-casino-bets.org", ""]
    paths = ["", "/", "/en/", "/en/1?a=/fr/", "/EN/1", "/es/x", "/fr/#/en/", "?q=1", "#/es/", "/fr"]
    urls = [rng.choice(["http://", "https://", "x://y://", "no"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(500)] + [None]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

    def wanted(url):
        rest = re.split("[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        return host, path, max(fits, key=len) if fits else None

    table = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    for r in url_filter.judged(table).collect():
        host, path, rule = wanted(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == (rules[rule] if rule else "block" if "casino" in host else "allow")


def test_unwanted_addresses(spark):
    fine = [
        "http://downloads-mirror.org/", "http://roads-authority.org/x", "https://race-tracks.org", "http://antispam.org/", "http://a.org/poker",
        "http://adoubleclick.net/", "http://a.org?u=http://ads.b.org/", "http://", "ads.b.org", "http://a.org/my-pagead/x",
    ]
    bad = [
        "http://ads.b.org", "http://x:pw@ADS.b.org:8080/", "http://doubleclick.net./", "http://a.b.doubleclick.net/x?y", "http://best-casino-bets.org",
        "http://a.org//pagead/x", "http://a.org/%70agead/x", "http://x.casinos.org/é", "http://%61ds.b.org/",
    ]
    table = spark.createDataFrame(list(enumerate(fine + bad)), "page_id bigint, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judged(table, rules={}).collect()}
    assert {url: verdicts[i] for i, url in enumerate(fine + bad)} == dict.fromkeys(fine, "allow") | dict.fromkeys(bad, "block")


def test_thousands_of_globs_in_one_automaton():
    rng = random.Random(9)
    parts = ["a", "b", "é", "-", ".", "/", "*", "**", "^", "ab"]
    globs = ["".join(rng.choices(parts, k=rng.randint(0, 7))) for _ in range(3000)]
    addresses = ["".join(rng.choices("abé-./_%", k=rng.randint(0, 12))) for _ in range(150)]
    meaning = {"**": "(?s:.*)", "*": "[^/]*", "^": "[^a-zA-Z0-9_%\x80-\U0010ffff]"}
    wanted = [re.compile("".join(meaning.get(t) or re.escape(t) for t in re.findall(r"\*\*|.", g))) for g in globs]
    found = url_filter.GlobSet(globs).match([a.encode() for a in addresses])
    assert found.tolist() == [[bool(w.fullmatch(a)) for w in wanted] for a in addresses]


def test_globs_over_several_words():
    rng = random.Random(9)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randint(1, 7))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 9))) for _ in range(300)]
    fits = url_filter.GlobSet(globs).match([t.encode() for t in texts])
    for j, glob in enumerate(globs):
        plain = re.sub(r"\*{2,}|\*", lambda m: ".*" if len(m[0]) > 1 else "[^/]*", glob)
        assert fits[:, j].tolist() == [bool(re.fullmatch(plain, t)) for t in texts], glob


def test_licences(spark):
    whole = licenses.WHOLE_LICENSES["MIT"].replace("license", "LICENCE").replace("\n", "\n\n  ").replace("year holder", "1999 Jo Doe")
    docs = [(1, whole), (2, "Text.\nReleased  under the M.I.T. license"), (3, "First\n\n* LICENSED under CC BY-NC 4.0 *\nlast"), (4, "under the MIT License"), (5, None)]
    found = licenses.license_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), licenses.known_texts(spark))
    assert {(r.doc_id, r.line, r.license) for r in found.collect()} == {(1, 0, "MIT"), (2, 2, "MIT"), (3, 3, "CC-BY-NC-4.0")}


def test_entire_licences_as_they_are_usually_filed(spark):
    texts = licenses.WHOLE_LICENSES
    terms = {name: texts[name].split("END OF TERMS")[0] for name in ("Apache-2.0", "GPL-2.0-only")}
    docs = [(name, text) for name, text in texts.items()]
    # Wrapped anew, lines begin with "copyright notice", "copyright license" or "COPYRIGHT HOLDERS".  Copyright statements keep their lines.
    for width in (40, 60, 72, 79):
        for name, text in texts.items():
            parts = text.split("\n\n")
            docs.append((name, "\n\n".join(p if re.search(r"Copyright [(\[]", p) else textwrap.fill(p, width) for p in parts)))
    docs += [
        ("Apache-2.0", terms["Apache-2.0"]),
        ("GPL-2.0-only", re.sub(r"51 Franklin.*USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA", terms["GPL-2.0-only"])),
        ("MIT", texts["MIT"].replace("MIT License", "The MIT License (MIT)").replace("(c) year holder", "2001 Jo Doe\nCopyright The Loan Authors")),
        ("BSD-3-Clause", texts["BSD-3-Clause"].replace("the copyright holder nor", "Loans Inc. nor").replace("BSD 3-Clause License", "")),
        (None, texts["MIT"].replace("The above copyright notice and this permission notice shall be included", "Nothing shall be included")),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id bigint, text string")
    found = licenses.license_matches(table, licenses.known_texts(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(docs) if name]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(10)
    usual, rude = [f"word{c}" for c in "abcdefghijklmnopqrst"], ["rudeone", "rudetwo", "rudesix"]

    def text(toxic):
        words = [rng.choice(usual) for _ in range(rng.randint(10, 80))]
        for _ in range(rng.randint(1, 6) * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(rude))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(800)], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    scored = {r.doc_id: r for r in toxicity.with_severity(docs, model).collect()}
    right = [scored[i].rejected == (i % 5 == 0) for i in range(800, 1200)]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.severity <= 3 for r in scored.values())
