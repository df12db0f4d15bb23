"""Which stretch of a page is its article, on pages made up for the test."""

import random
import time

import pytest

from loanbook.llm import html_text

LONG = "Many words are in this part of the page, so it is kept whole. " * 4
MENU = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>About us</a></li></ul></nav>"


@pytest.fixture(scope="module")
def scores():
    inside, outside = html_text.Counter(), html_text.Counter()
    for n in range(50):
        page = f"<html><body>{MENU}<div class=ad>Buy it now</div><article><h1>Head</h1><p>{'word ' * (20 + n)}<br>x</article><footer>All of us</footer></body></html>"
        for total, found in zip((inside, outside), html_text.count_tokens(page)):
            total.update(found)
    return html_text.Scores(inside, outside)


PAGES = [
    f"<header><h1>Daily Site</h1><p>News from here and there</p></header><p>{LONG}</p>",
    f"<header><h1>Daily Site</h1></header><article><p>{LONG}</p></article>",
    f"<div class='site-header'>Daily Site of all news</div><div><p>{LONG}</p></div>",
    f"<div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><div><p>{LONG}</p></div><div><a href=1>Imprint</a> <a href=1>Privacy</a></div>",
    f"<p>Welcome back visitor</p><article><p>{LONG}</p></article><p>Read more stories</p>",
    f"Welcome back visitor<article><p>{LONG}</p></article>Read more stories",
    f"<article><p>{LONG}</p><div class='advert-box'>Buy this</div><div class='site-notice'>Old page</div></article>",
]


@pytest.mark.parametrize("body", PAGES)
def test_article_only(scores, body):
    assert html_text.article_text(f"<html><body>{MENU}{body}</body></html>", scores) == LONG.strip()


def test_most_hold_without_any_names(scores, monkeypatch):
    monkeypatch.setattr(html_text, "ASIDE_NAMES", set())
    monkeypatch.setattr(html_text, "ASIDES", set())
    assert all(html_text.article_text(f"<html><body>{MENU}{body}</body></html>", scores) == LONG.strip() for body in PAGES[:6])


def test_short_article_beside_longer_text(scores):
    assert html_text.article_text("<div>More words than the article has, but outside of it.</div><article><p>Tiny.</p></article>", scores) == "Tiny."


def test_lists_and_links_within_the_article(scores):
    items = "".join(f"<li>Item {n} of a <a href=/x>list</a></li>" for n in range(9))
    text = html_text.article_text(f"<article><p>{LONG}</p><ul>{items}</ul><p>{LONG}</p></article>", scores)
    assert text.split("\n") == [LONG.strip(), *(f"Item {n} of a list" for n in range(9)), LONG.strip()]


def test_best_of_all_stretches(scores):
    draw = random.Random(4)
    for _ in range(200):
        parts = draw.choices(["<p>", "</p>", "<div>", "</div>", "<a>", "</a>", "one ", "one two three ", "<header>", "<li>", "<nav>x</nav>"], k=14)
        page = html_text.tokens("".join(parts))
        each = [0 if aside else scores.of(k) * (len(t.split()) if k in ("", "^") else 1) for k, t, aside in page]
        begin, end = scores.best_stretch(page)
        best = max((sum(each[i:j]) for i in range(len(each)) for j in range(i, len(each) + 1)), default=0)
        assert abs(sum(each[begin:end]) - best) < 1e-9


@pytest.mark.parametrize("part", ["<a ", "<div>", "<script ", '<a "', "<a b='\" ", "<ul><li>", "<!-- ", "<svg ", "<", "<p class='ad'>x"])
def test_long_malformed_pages(scores, part):
    start = time.time()
    html_text.article_text("<p><table><td>" + part * (1_000_000 // len(part)), scores)
    assert time.time() - start < 60
