"""Set phrases: words that stand together far more often than each by itself.

Each task indexes its texts, a shard at a time, by an FM-index over word ids in both
reading directions.  Phrases grow from single words, alternately by the word before and
the word after, as intervals of the index; what extends them is read off the transformed
text inside the interval, with its count.  Shards hand on their counts in blocks of many
phrases, dealt by a hash of the phrase, so that summing them over all shards moves few rows.
Only phrases that are frequent overall are then compared with their parts.

Everything is counted per language.  A NULL language is ``und``, a NULL text is empty, and
equal rows are texts of their own; tables without any phrase give no rows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.common import kept, read_table

#: Characters that a shard holds, at about; a longer text is a shard of its own.
SHARD_CHARS = 1 << 23
#: Bytes that end a piece of text, all turned into line feeds.
ENDS = bytes(0x0A if chr(b) in ".,;:!?\x0b\x0c\r" else b for b in range(256))
#: Characters of the corpus whose phrases are summed in one group, at about.
GROUP_CHARS = 1 << 23
LONGEST = 3
LEAST_COUNT = 10
#: A phrase is no set phrase by itself if a longer one makes up this share of its occurrences.
COVERED_PCT = 50
MOST_PHRASES = 2000
#: In whole numbers, whose products pass 64 bits.
SCORE = "CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15)) * 1000000 DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))"


# ---------------------------------------------------------------- index of a shard
def word_ids(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of the texts as numbers, and the words by number.  0 stands before, between and after pieces."""
    data = "\n".join(texts).encode("utf-8", "replace").lower().translate(ENDS)
    words = [b".", *data.replace(b"\n", b" . ").split(), b"."]  # a full stop ends pieces, so no word is one
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


class TransformedText:
    """The Burrows-Wheeler transform of ``ids``, whose suffixes are sorted by their first ``depth`` words.

    That order keeps all suffixes with the same beginning of up to ``depth`` words together.
    """

    def __init__(self, ids: np.ndarray, size: int, depth: int):
        key = ids
        for ahead in range(1, depth):
            if int(key.max()) >= (1 << 62) // size:
                key = np.unique(key, return_inverse=True)[1]
            key = key * size + np.roll(ids, -ahead)
        #: The word before each suffix.
        self.before = np.roll(ids, 1)[np.argsort(key)]

    @cached_property
    def longer(self) -> np.ndarray:
        """For each suffix, where the one stands that begins with the word before it."""
        place = np.empty_like(self.before)
        place[np.argsort(self.before, kind="stable")] = np.arange(len(place))
        return place


def shard_phrases(ids: np.ndarray, size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: all phrases of it (a row of word numbers each) and their counts.

    A phrase is an interval of suffixes in either reading direction, and both intervals are
    kept in step: the one in which it is extended shrinks to the suffixes with the new word
    before them, the other to those after the ones with smaller words.
    """
    text = [TransformedText(ids, size, longest), TransformedText(ids[::-1], size, longest)]
    counts = np.bincount(ids, minlength=size)
    phrases, n = np.arange(1, size)[:, None], counts[1:]
    start = [np.cumsum(counts)[:-1]] * 2
    yield phrases, n
    for length in range(2, longest + 1):
        side = length % 2  # 0: extend by the word before, 1: by the word after
        offset = np.cumsum(n) - n
        place = np.arange(n.sum()) + np.repeat(start[side] - offset, n)
        owner = np.repeat(np.arange(len(n)), n)
        found, first, n = np.unique(owner * size + text[side].before[place], return_index=True, return_counts=True)
        owner, word = np.divmod(found, size)
        smaller = np.cumsum(n) - n - offset[owner]
        inside = word > 0
        owner, word, n = owner[inside], word[inside], n[inside]
        if length < longest:
            grown = text[side].longer[place[first[inside]]]
            other = start[1 - side][owner] + smaller[inside]
            start = [other, grown] if side else [grown, other]
        parts = [phrases[owner], word[:, None]]
        phrases = np.hstack(parts if side else parts[::-1])
        yield phrases, n


def shard_blocks(lang: str, texts: list[str], longest: int, groups: int) -> pa.RecordBatch:
    """The phrases of a shard with their counts, in one row for each group that has any."""
    ids, words = word_ids(texts)
    # A phrase must fall into the same group in every shard, so its hash is made of its words' own.
    hashes = np.fromiter((zlib.crc32(w) for w in words.to_pylist()), np.uint64, len(words))
    found, counts, group = [], [], []
    for phrases, n in shard_phrases(ids, len(words), longest):
        mixed = np.zeros(len(n), np.uint64)
        for column in phrases.T:
            mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        found.append(pc.binary_join_element_wise(*(words.take(pa.array(column)) for column in phrases.T), b" "))
        counts.append(n)
        group.append((mixed % np.uint64(groups)).astype(np.int64))
    group = np.concatenate(group)
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    ends = pa.array(np.append(first, len(order)).astype(np.int32))
    blocks = pa.ListArray.from_arrays(ends, pa.chunked_array(found, pa.binary()).combine_chunks().take(pa.array(order)))
    columns = {
        "lang": pa.array([lang] * len(present), pa.string()),
        "part": pa.array(present),
        "phrases": pc.binary_join(blocks, b"\n").cast(pa.string()),  # no phrase holds a line feed
        "counts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)[order])),
    }
    return pa.RecordBatch.from_pydict(columns)


# ---------------------------------------------------------------- counts over all shards
def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """The phrases of up to ``longest`` words that occur ``least`` times or more in their language.

    Columns: ``lang``, ``words`` (the phrase's length), ``phrase``, ``n``.  Rows without a
    phrase, with ``words`` 0, add up to the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_CHARS

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                shard[lang].append(text)
                held += len(text)
                if held >= SHARD_CHARS:
                    yield from (shard_blocks(*found, longest, groups) for found in shard.items())
                    shard, held = defaultdict(list), 0
        yield from (shard_blocks(*found, longest, groups) for found in shard.items())

    def total(blocks: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(blocks["phrases"], "\n"))
        sums = pa.table({"phrase": phrases, "n": pc.list_flatten(blocks["counts"])}).group_by("phrase").aggregate([("n", "sum")])
        words = pc.add(pc.count_substring(sums["phrase"], " "), 1)
        all_words = pc.sum(sums["n_sum"].filter(pc.equal(words, 1))).as_py() or 0
        often = pc.greater_equal(sums["n_sum"], least)
        phrase, n, words = (column.filter(often).to_pylist() for column in (sums["phrase"], sums["n_sum"], words))
        lang = blocks["lang"][0].as_py()
        columns = [[lang] * (len(n) + 1), [*words, 0], [*phrase, None], [*n, all_words]]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))], ["lang", "words", "phrase", "n"])

    blocks = texts.mapInArrow(index, "lang string, part bigint, phrases string, counts array<bigint>")
    return blocks.groupBy("lang", "part").applyInArrow(total, "lang string, words int, phrase string, n bigint")


# ---------------------------------------------------------------- set phrases
def set_phrases(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, covered_pct: int = COVERED_PCT, most: int = MOST_PHRASES
) -> DataFrame:
    """The ``most`` best-scoring phrases of each language, best first.

    ``docs`` has ``lang`` and ``text``.  A phrase of ``a`` occurrences, cut in two parts that
    occur ``l`` and ``r`` times, scores ``a * a / (l * r)`` in millionths, rounded down; of all
    cuts the one with the lowest score counts, of equal ones the first.  A phrase that mostly
    occurs inside a longer one (``covered_pct`` of its occurrences or more) is left out.
    Ties go to the more frequent phrase, then to the first by bytes.  ``n`` is the number of
    words of the language.
    """
    counts = kept(phrase_counts(docs, longest, least))
    found = counts.where("words > 0").select("lang", "phrase", "n")
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def joined(start: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("left"), joined(F.col("cut") + 1, size - F.col("cut")).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr(SCORE))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    inner = [
        F.when((size > length) & (size >= start + length - 1), joined(start, length))
        for length in range(2, longest) for start in range(1, longest - length + 2)
    ]
    if inner:
        covers = phrases.select("lang", "a", F.explode(F.array(*inner)).alias("phrase")).where("phrase IS NOT NULL")
        covers = covers.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        scored = scored.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_pct * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score"
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Set phrases of two and three words in each language of the documents of ``folder``."""
    return set_phrases(read_table(spark, folder, "documents").select("lang", "text"))


# Reference SQL (DuckDB) for the tests: every phrase written out and counted.
DOCUMENT_PHRASES_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
  FROM documents),
following AS (SELECT lang, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c FROM pieces),
f AS (
  SELECT lang, words, phrase, count(*) AS n
  FROM (SELECT lang, unnest([1, 2, 3]) AS words, unnest([a, a || ' ' || b, a || ' ' || b || ' ' || c]) AS phrase FROM following)
  WHERE phrase IS NOT NULL GROUP BY ALL),
candidates AS (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE words > 1 AND n >= 10),
parts AS (
  SELECT lang, phrase, n AS a, k, array_to_string(w[:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
  FROM (SELECT *, unnest([1, 2]) AS k FROM candidates) WHERE k < words),
cuts AS (
  SELECT p.lang, p.phrase, a, k, x.n AS l, y.n AS r, 1000000::HUGEINT * a * a // (x.n::HUGEINT * y.n) AS score
  FROM parts p JOIN f x ON x.lang = p.lang AND x.phrase = head JOIN f y ON y.lang = p.lang AND y.phrase = tail),
scored AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
covered AS (
  SELECT lang, phrase, max(n) AS longer
  FROM (SELECT lang, n, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase FROM candidates WHERE words = 3) GROUP BY ALL)
SELECT lang, row_number() OVER best AS rank, phrase, a, l, r, t.n, score::BIGINT AS score
FROM scored LEFT JOIN covered USING (lang, phrase) JOIN (SELECT lang, sum(n)::BIGINT AS n FROM f WHERE words = 1 GROUP BY lang) t USING (lang)
WHERE coalesce(100 * longer < 50 * a, true)
WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)
QUALIFY rank <= 2000"""
