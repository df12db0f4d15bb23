"""Main text of web pages as the best-scoring stretch of their tokens.

A page is a row of tokens: words score positive and tags negative.  The scores come
from pages whose article is marked up as such, which serve as labelled examples.
One pass finds the contiguous stretch with the highest sum.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table, strings

#: Pages that the scores are learned from, at most about.
TRAINING_PAGES = 1_000
#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "select", "button", "head"}
#: Elements, and whole names in class, id or role, that hold what is not the article even when inside of it.
ASIDES = {"nav", "footer", "aside", "form", "dialog", "menu"}
ASIDE_NAMES = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "promo", "promos",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "teaser", "teasers",
}
#: What such a name may be joined with and still says so: ``advert-box`` and ``site_notice``, but not ``market-share``.
PLACES = {
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "consent", "container", "global", "inner", "left", "links", "list", "main",
    "outer", "page", "panel", "posts", "right", "section", "signup", "site", "slot", "thread", "top", "unit", "widget", "wrap", "wrapper",
}
#: An element with at least this share of the article's words holds the article and is not set aside.
HOLDS_ARTICLE = 0.8
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements whose end tag may be left out: what begins now ends those of the first set, but none outside of the second.
_LISTED = BLOCKS - {"address", "div", "p"}
_CELLS, _ROWS = {"td", "th", "caption", "colgroup"}, {"tbody", "thead", "tfoot"}
IMPLIED_ENDS = {
    "li": ({"li"}, _LISTED - {"li"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LISTED - {"dd", "dt"})),
    **dict.fromkeys(("td", "th"), (_CELLS, {"table"})),
    "tr": (_CELLS | {"tr"}, {"table"}),
    **dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr"}, {"table"})),
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "caption", "td", "th", "tr"} - _ROWS
KEEPS_PARAGRAPH = {"table", "td", "th", "caption", "button", "object"}
#: What can stand in a head; anything else ends it.
IN_HEAD = {"base", "link", "meta", "noframes"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: A tag that is not closed ends before the next one, so no page is searched to its end from every tag.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^<>]*+(?<=/)>|<(script|style|template|noscript|title|textarea|svg|iframe)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>|[^<]+|<",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass(slots=True)
class Part:
    """An element that may be set aside or marks the article, and the tokens from ``begin`` to ``end`` (exclusive) that it holds."""

    name: str
    named: bool
    begin: int
    end: int = -1


def says_aside(name: str) -> bool:
    """Whether a class, id or role names something that is not the article."""
    words = re.split("[-_]+", name)
    return any(w in ASIDE_NAMES for w in words) and all(w in ASIDE_NAMES or w in PLACES for w in words if w)


def parts_set_aside(parts: list[Part], words: list[int], page_words: list[int]) -> tuple[list[Part], Part | None]:
    """The parts that hold something else than the article, and the one that is marked as the article.

    ``words`` counts each token's words outside of links, and ``page_words`` those that are
    not in navigation, footers and the like either.  The article is the innermost ``article``
    or ``main`` with most of the marked words; without one, it is all ``page_words``.
    """
    all_before, page_before = [0, *accumulate(words)], [0, *accumulate(page_words)]

    def size(part: Part, before: list[int]) -> int:
        return before[part.end] - before[part.begin]

    marks = [p for p in parts if p.name in ("article", "main") and not p.named]
    marks = [p for p in marks if size(p, page_before)] or [p for p in marks if size(p, all_before) > page_before[-1]]
    begin, end, before, article = 0, len(words), page_before, None
    if marks:
        most = max(size(p, all_before) for p in marks)
        article = min((p for p in marks if 2 * size(p, all_before) >= most), key=lambda p: size(p, all_before))
        begin, end, before = article.begin, article.end, all_before
    least = max(1, HOLDS_ARTICLE * (before[end] - before[begin]))
    return [
        p for p in parts
        if p.name in UNSEEN
        or p.name not in ("article", "main") and before[max(begin, min(end, p.end))] - before[min(end, max(begin, p.begin))] < least
    ], article


def tokens(html: str) -> list[tuple[str, str, bool]]:
    """The page as (kind, text, whether set aside): tags by name (``p``, ``/p``, ``br``), text with kind ``""``.

    Text outside of the part that a page marks as its article has the kind ``"^"``.

    Elements whose end tag is left out end where HTML says so.
    """
    out: list[tuple[str, str]] = []
    words: list[int] = []
    page_words: list[int] = []
    stack: list[tuple[str, Part | None]] = []
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack each name is open
    parts: list[Part] = []
    unseen = apart = 0
    linked = False

    def close(depth: int) -> None:
        nonlocal unseen, apart
        while len(stack) > depth:
            name, part = stack.pop()
            places[name].pop()
            unseen -= name in UNSEEN
            apart -= name in ASIDES and name != "form"
            if part:
                part.end = len(out)

    def end_implied(ended: set[str], bounds: set[str]) -> None:
        """Closes the outermost element of ``ended`` that lies within all others of ``bounds``."""
        if found := [places[n] for n in ended if places[n]]:
            bound = max((places[n][-1] for n in bounds if places[n]), default=-1)
            inner = [p[bisect(p, bound)] for p in found if p[-1] > bound]
            if inner:
                close(min(inner))

    def add(kind: str, text: str) -> None:
        n = len(text.split()) if text and not linked and not unseen else 0
        out.append((kind, text))
        words.append(n)
        page_words.append(0 if apart else n)

    for m in TOKEN.finditer(html):
        name = m[3]
        if name is None:
            raw = m[0]
            if raw[0] != "<" or raw == "<":
                if unseen and stack[-1][0] == "head" and not raw.isspace():
                    close(len(stack) - 1)
                add("", unescape(raw))
            continue
        name = name.lower()
        if name == "a" or name in BLOCKS:
            linked = name == "a" and not m[2]
        if m[2]:
            if places[name]:
                close(places[name][-1])
            add("/" + name, "")
            continue
        if unseen and name not in IN_HEAD:
            end_implied({"head"}, set())
        if name in IMPLIED_ENDS:
            end_implied(*IMPLIED_ENDS[name])
        if name in ENDS_PARAGRAPH:
            end_implied({"p"}, KEEPS_PARAGRAPH)
        if name not in EMPTY:
            named = bool(m[4]) and any(says_aside(n) for a in NAMES.findall(m[4]) for n in "".join(a).lower().split())
            part = None
            if name in ASIDES or name in UNSEEN or name in ("article", "main") or named and name not in ("html", "body"):
                part = Part(name, named, len(out))
                parts.append(part)
            places[name].append(len(stack))
            stack.append((name, part))
            unseen += name in UNSEEN
            apart += name in ASIDES and name != "form"
        add(name, "")
    close(0)
    changes = [0] * (len(out) + 1)
    aside, article = parts_set_aside(parts, words, page_words)
    for part in aside:
        changes[part.begin] += 1
        changes[part.end] -= 1
    first, last = (article.begin, article.end) if article else (0, len(out))
    return [
        (kind or ("" if first <= i < last else "^"), text, depth > 0) for i, ((kind, text), depth) in enumerate(zip(out, accumulate(changes)))
    ]


#: Labelled pages may never show a list or a link in an article, so no tag of those counts more than this against a stretch.
LIMITS = dict.fromkeys(("article", "aside", "body", "footer", "form", "header", "html", "main", "nav"), 16.0) | {"a": 2.0, "div": 3.0, "section": 3.0}
LIMIT = 1.0


class Scores:
    """Points of a word (``""``, and ``"^"`` outside of a marked article) and of each kind of tag."""

    def __init__(self, inside: Counter, outside: Counter):
        inside = inside + Counter({"^": inside[""]})
        kinds = set(inside) | set(outside)
        total_in, total_out = sum(inside.values()) + len(kinds), sum(outside.values()) + len(kinds)
        odds = {k: float(np.log((inside[k] + 1) / total_in) - np.log((outside[k] + 1) / total_out)) for k in kinds}
        # Words never count against a stretch and tags never for it.
        self.points = {k: max(-LIMITS.get(k.lstrip("/"), LIMIT), min(o, -0.01)) for k, o in odds.items() if k not in ("", "^")}
        self.points |= {"": max(odds.get("", 1.0), 1.0), "^": 0.01}

    def of(self, kind: str) -> float:
        """Tags that no labelled page has count in full if they divide a page, and a little if not."""
        return self.points.get(kind, -LIMITS.get(kind.lstrip("/"), 0.5))

    def best_stretch(self, page: list[tuple[str, str, bool]]) -> tuple[int, int]:
        """Begin and end (exclusive) of the contiguous tokens with the highest sum; what is set aside counts for nothing."""
        best, span, total, begin = 0.0, (0, 0), 0.0, 0
        for i, (kind, text, aside) in enumerate(page):
            if not aside:
                total += self.of(kind) * (len(text.split()) if kind in ("", "^") else 1)
            if total <= 0:
                total, begin = 0.0, i + 1
            elif total > best:
                best, span = total, (begin, i + 1)
        return span


def article_text(html: str | None, scores: Scores) -> str:
    """The blocks of the best stretch, one per line, without the parts of it that are set aside."""
    page = tokens(html or "")
    begin, end = scores.best_stretch(page)
    blocks, now = [], []
    for kind, text, aside in page[begin:end]:
        if kind.lstrip("/") in BLOCKS:
            blocks.append("".join(now))
            now = []
        elif kind == "br":
            now.append(" ")
        elif kind in ("", "^") and not aside:
            now.append(text)
    blocks.append("".join(now))
    return "\n".join(line for block in blocks if (line := " ".join(block.split())))


def count_tokens(html: str) -> tuple[Counter, Counter]:
    """Tokens within and outside the article of a page that marks one; both empty if it does not.

    Outside, menus, adverts and the like count as what they are made of, whatever their names.
    """
    page = tokens(html)
    kinds = [k for k, _, _ in page]
    inside, outside = Counter(), Counter()
    if "article" in kinds and "/article" in kinds:
        first, last = kinds.index("article"), len(kinds) - 1 - kinds[::-1].index("/article")
        for i, (kind, text, aside) in enumerate(page):
            within = first < i < last
            if not (within and aside):
                kind = kind.lstrip("^")
                (inside if within else outside)[kind] += 1 if kind else len(text.split())
    return inside, outside


def learn_scores(pages: DataFrame, most_pages: int = TRAINING_PAGES) -> Scores:
    """Scores from an even sample of about ``most_pages`` pages that mark their article."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"]:
                a, b = count_tokens(html)
                inside.update(a)
                outside.update(b)
        kinds = list(set(inside) | set(outside))
        yield pd.DataFrame({"kind": strings(kinds), "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})

    marked = pages.where("html IS NOT NULL").select("page_id", "html")
    share = min(1.0, most_pages / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64(F.lit(8), "page_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = drawn.select("html").mapInPandas(run, "kind string, inside bigint, outside bigint")
    known = counts.where(F.regexp_replace("kind", "^/", "").isin("", "br", "b", "i", "em", "strong", "span", "img", *LIMITS, *BLOCKS))
    rows = known.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()  # a row for each kind
    return Scores(Counter({r["kind"]: r["inside"] for r in rows}), Counter({r["kind"]: r["outside"] for r in rows}))


def with_article_text(pages: DataFrame, scores: Scores) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    NULL and empty pages, and pages without words, have an empty text.  Other columns are
    ignored; an empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return strings(article_text(h, scores) for h in html)

    return pages.select("page_id", "url", extract("html").alias("text")).select("*", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``folder``."""
    pages = read_table(spark, folder, "pages")
    return with_article_text(pages, learn_scores(pages))
