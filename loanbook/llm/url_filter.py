"""Filtering web addresses with glob rules, all matched at once.

The rules are packed side by side into the bits of a few 64-bit words.  One pass
over a canonical address advances every rule by a shift and a mask per character
(Shift-And), for a whole batch of addresses at a time; wildcards are bits that stay
set.  The cost of an address is its length times the number of words, however many
rules are packed into them.

In a glob, ``*`` stands for any characters but ``/``, ``**`` for any at all and ``^`` for
one character that can't be part of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.common import read_table, strings

#: Verdict on a host and its subdomains for paths that start as given; the longest rule wins.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Globs of addresses that are blocked where no site rule fits.
UNWANTED_FILE = files("loanbook.llm").joinpath("unwanted_sites.txt")
#: Bytes of padded addresses, and of their automaton states, that are held at once.
BLOCK_BYTES = 1 << 22
#: What ``^`` stands for: every ASCII character but letters, digits, ``_`` and ``%``.
SEPARATORS = [b for b in range(128) if not re.match(r"[\w%]", chr(b))]


class GlobSet:
    """Globs over whole addresses, compiled into one automaton."""

    def __init__(self, globs: list[str]):
        states: list[tuple[list[int], str]] = []  # (bytes that it takes, wildcard standing before it or "")
        self.last, first = [], []
        for glob in globs:
            first.append(len(states))
            wild = ""
            for part in re.findall(r"\*\*|.", glob, re.DOTALL):
                if part[0] == "*":
                    wild = max(wild, part)
                    continue
                takes = [SEPARATORS] if part == "^" else [[b] for b in part.encode()]
                states += [(t, "" if i else wild) for i, t in enumerate(takes)]
                wild = ""
            states.append(([], wild))  # reached at the end of the glob
            self.last.append(len(states) - 1)
        words = -(-len(states) // 64)

        def mask(chosen: Iterable[int]) -> np.ndarray:
            bits = np.zeros(words, np.uint64)
            for i in chosen:
                bits[i // 64] |= np.uint64(1 << i % 64)
            return bits

        # Bit i set: everything before state i's character has been matched.
        self.start = mask(first)
        self.step = np.zeros((256, words), np.uint64)
        for i, (takes, _) in enumerate(states):
            self.step[takes, i // 64] |= np.uint64(1 << i % 64)
        anywhere, in_part = mask(i for i, s in enumerate(states) if s[1] == "**"), mask(i for i, s in enumerate(states) if s[1])
        self.stay = np.where((np.arange(256) == ord("/"))[:, None], anywhere, in_part)

    def match(self, addresses: list[bytes]) -> np.ndarray:
        """For each address (row) and glob (column), whether it fits."""
        out = np.zeros((len(addresses), len(self.last)), bool)
        lengths = np.array([len(a) for a in addresses], np.int64)
        order = np.argsort(lengths, kind="stable")[::-1]
        at = 0
        while at < len(order):
            rows = order[at : at + max(1, BLOCK_BYTES // max(self.start.nbytes, int(lengths[order[at]])))]
            out[rows] = self._run([addresses[i] for i in rows], lengths[rows])
            at += len(rows)
        return out

    def _run(self, addresses: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """As ``match``, for addresses sorted from longest to shortest."""
        width = int(lengths[0])
        text = np.frombuffer(b"".join(a.ljust(width, b"\0") for a in addresses), np.uint8).reshape(len(addresses), width)
        state = np.tile(self.start, (len(addresses), 1))
        live = np.searchsorted(-lengths, -np.arange(width), side="left")  # addresses longer than each position
        for i in range(width):
            c, now = text[: live[i], i], state[: live[i]]
            hit = now & self.step[c]
            moved = hit << np.uint64(1)
            moved[:, 1:] |= hit[:, :-1] >> np.uint64(63)
            state[: live[i]] = moved | now & self.stay[c]
        last = np.array(self.last, np.int64)
        return (state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def site_globs(rule: str) -> list[str]:
    """Globs for a rule's host and for its subdomains."""
    return [f"{rule}**", f"*.{rule}**"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of an address; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    bare = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.translate(F.regexp_extract(bare, r"(?s)^([^/]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(bare, r"(?s)^[^/]*(.*)$", 1)


def plain_address(host: str, path: str) -> str:
    """A dot, the host and the path, as one address is written in one way only.

    Leaves out user names, ports, closing dots, repeated slashes and percent codes, in lower case.
    """
    host = re.sub(r":\d*$", "", unquote(host).rpartition("@")[2]).strip(".")
    return f".{host}{re.sub('/+', '/', unquote(path)) or '/'}".lower()


def unwanted_globs() -> list[str]:
    """The globs of ``UNWANTED_FILE``: one a line, blank lines and those that start with ``#`` apart."""
    lines = (line.strip() for line in UNWANTED_FILE.read_text("utf-8").splitlines())
    return [line for line in lines if line and not line.startswith("#")]


def judged(pages: DataFrame, rules: dict[str, str] = SITE_RULES, unwanted: list[str] | None = None) -> DataFrame:
    """A verdict on the address of each page.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and
    ``verdict``.  The longest of ``rules`` that fits decides; where none does, ``rule`` is
    NULL and addresses are blocked if their plain form (``plain_address``) fits one of the
    globs ``unwanted``, by default those of ``UNWANTED_FILE``, and allowed if not.

    Addresses that are NULL or lack ``://`` have no host, so they are allowed.
    Further columns are ignored; an empty table gives an empty result.
    """
    names = sorted(rules, key=lambda rule: (-len(rule), rule))
    sites = GlobSet([glob for rule in names for glob in site_globs(rule)])
    blocked = GlobSet(unwanted_globs() if unwanted is None else unwanted)

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        fits = sites.match([a.encode("utf-8", "surrogatepass") for a in host + path]).reshape(len(host), len(names), 2).any(axis=2)
        chosen = [names[row.argmax()] if row.any() else None for row in fits]
        verdicts = [rules[rule] if rule else "allow" for rule in chosen]
        rest = [i for i, rule in enumerate(chosen) if not rule and host.iloc[i]]
        plain = [plain_address(host.iloc[i], path.iloc[i]).encode("utf-8", "surrogatepass") for i in rest]
        for i, bad in zip(rest, blocked.match(plain).any(axis=1)):
            verdicts[i] = "block" if bad else "allow"
        return pd.DataFrame({"rule": strings(chosen), "verdict": strings(verdicts)})

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", judge("host", "path")).select("page_id", "host", "path", "judged.rule", "judged.verdict")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of the pages of ``folder``."""
    return judged(read_table(spark, folder, "pages"))
