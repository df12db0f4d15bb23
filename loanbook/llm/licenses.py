"""Licence texts in documents, found by the digest of their canonical form.

Canonical texts are lower case, without punctuation, white space and lines that state a
copyright, and spell interchangeable words one way.  Entire texts name no holder.  The
digests of whole documents, and of single lines for notices, are joined with those of
known licences.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table

#: Words that licences use alike, and the spelling taken for each.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "owner": "holder",
    "owners": "holders",
    "https": "http",
    "whilst": "while",
}
WORDS = re.compile(r"[^\W_]+")
#: A line that states a copyright: with a sign, a year or a holder's name.  Licences also speak of copyright at the start of a line.
COPYRIGHT_LINE = re.compile(
    r"[^\w©(]*(?:©|\((?i:c)\)(?=.*\b(?:19|20)\d\d\b)|(?i:all rights reserved)\W*$"
    r"|(?i:copyright)[\s:]*(?:©|(?i:\(c\)|&copy;|[<\[{(]*(?:\d{4}|yyyy|year)\b))"
    r"|Copyright[\s:]+(?:by\s+)?[<\[{]*(?!(?:Act|Holder|Interest|Law|Licen[cs]e|Notice|Owner|Right|Statement|Treaty)s?\b)[^\W\d_a-z])"
)
#: Where entire licences name their holder, between these canonical words.
HOLDER_NAMES = re.compile(rb"(neitherthenameof|softwareisprovidedby|innoeventshall).{1,200}?(northenamesof|asis|beliable)", re.S)

#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the BSD 3-Clause License."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0."],
}
#: Entire licences by SPDX identifier.
WHOLE_LICENSES = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted(files("loanbook.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name) if file.name.endswith(".txt")
}
_FRANKLIN = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_ADDRESSES = [
    {},
    {_FRANKLIN: "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"},
    {_FRANKLIN: "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA"},
    {_FRANKLIN: "675 Mass Ave, Cambridge, MA 02139, USA"},
    {f"write to the Free Software Foundation, Inc., {_FRANKLIN}": "see <https://www.gnu.org/licenses/>", _FRANKLIN: "<https://fsf.org/>"},
    {f"write to the Free Software Foundation, Inc., {_FRANKLIN}": "see <https://www.gnu.org/licenses/>", _FRANKLIN: ""},
]


def _titles(title: str, *others: str) -> list[dict[str, str]]:
    return [{}, {title: ""}, *({title: other} for other in others)]


_UNNUMBERED = [{}, {"1. Redis": "Redis", "2. Redis": "Redis", "3. Neither": "Neither"}]
#: Other usual forms of entire licences: replacements made together, one choice of each list.
OTHER_FORMS = {
    "MIT": [_titles("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "License: MIT", "License")],
    "ISC": [_titles("ISC License", "The ISC License", "ISC License (ISC)", "License: ISC", "License"), [{}, {"and/or distribute": "and distribute"}]],
    "BSD-2-Clause": [
        _titles("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "The BSD License", "BSD License", "License"), _UNNUMBERED
    ],
    "BSD-3-Clause": [
        _titles("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "The BSD License", "BSD License", "License"),
        _UNNUMBERED,
    ],
    "GPL-2.0-only": [_ADDRESSES, [{}, {"GNU Lesser General Public License instead": "GNU Library General Public License instead"}]],
    "LGPL-2.1-only": [_ADDRESSES],
    "GPL-3.0-only": [[{}, {"licenses/why-not-lgpl": "philosophy/why-not-lgpl"}]],
    "MPL-2.0": [_titles("Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0")],
    "CC0-1.0": [_titles("Creative Commons Legal Code", "Creative Commons")],
}
#: Where the terms end; what follows on how to apply them is often left out, with or without this line.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Known texts are sent to every executor; more characters than this are an error.
MOST_KNOWN_CHARS = 50_000_000


def digests(text: str | None) -> list[tuple[int, bytes]]:
    """Digests of the canonical whole text (number 0) and of each of its lines (from 1); those without words have none."""
    lines = []
    for line in (text or "").split("\n"):
        words = [] if COPYRIGHT_LINE.match(line) else WORDS.findall(line.lower())
        lines.append("".join([EQUIVALENT.get(w, w) for w in words]).encode("utf-8", "surrogatepass"))
    parts = enumerate([HOLDER_NAMES.sub(rb"\1\2", b"".join(lines)), *lines])
    return [(i, hashlib.blake2b(part, digest_size=16).digest()) for i, part in parts if part]


def usual_forms(license: str, text: str) -> Iterator[str]:
    """An entire licence with each of its usual titles and addresses, and without its appendix."""
    for choice in product(*OTHER_FORMS.get(license, [])):
        form = text
        for old, new in (pair for replaced in choice for pair in replaced.items()):
            form = re.sub(r"\s+".join(map(re.escape, old.split())), new, form)
        yield form
        terms, end, _ = form.partition(END_OF_TERMS)
        if end:
            yield from (terms, terms + end)


def known_texts(spark: SparkSession) -> DataFrame:
    """The built-in texts as ``license`` and ``text``."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, form) for name, text in WHOLE_LICENSES.items() for form in usual_forms(name, text)]
    return spark.createDataFrame(rows, "license string, text string")


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known licence texts that make up a whole document or a whole line of one.

    ``known`` has ``license`` and ``text``.  Returns ``doc_id``, ``line`` (from 1; 0 if the
    entire document is the licence), ``license`` and ``digest``, one row per finding.  A
    document of one line is listed with line 0 and 1.  Repeated rows are matched each.
    NULL and empty texts match nothing, further columns are ignored, and an empty table
    gives an empty result.
    """
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    if chars > MOST_KNOWN_CHARS:
        raise ValueError(f"known licences have {chars} characters; at most {MOST_KNOWN_CHARS} can be sent to every executor")

    @F.pandas_udf("array<struct<line: int, digest: binary>>")
    def all_digests(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"line": i, "digest": d} for i, d in digests(t)] for t in texts], dtype=object)

    found = docs.select("doc_id", F.explode(all_digests("text")).alias("part")).select("doc_id", "part.line", "part.digest")
    whole = known.select("license", F.explode(all_digests("text")).alias("part")).where("part.line = 0").select("license", "part.digest").distinct()
    return found.join(F.broadcast(whole), "digest").select("doc_id", "line", "license", F.lower(F.hex("digest")).alias("digest"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the documents of ``folder``."""
    return license_matches(read_table(spark, folder, "documents"), known_texts(spark))
