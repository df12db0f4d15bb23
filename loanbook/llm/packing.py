"""Packing tokenised documents into training sequences of fixed length.

Documents are cut only where they exceed the sequence length.  How many sequences
are needed, and what goes where, depends only on how many pieces there are of each
length, so the plan is made on that histogram, which has at most one row per
length.  Pieces above a third of a sequence are matched at most two to a sequence,
longest with the longest that still fits; shorter ones then fill the tightest
remaining gaps.  Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from loanbook.llm.common import kept, read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a task remembers at most, before it begins anew, and characters encoded at once.
KNOWN_WORDS = 1_200_000
BLOCK_CHARS = 1 << 20
#: Ranges that the pieces of one length are numbered in.
RANGES = 1024
RANGE_BITS = 53


class WordTokenizer:
    """A tokenizer of the ``word_bpe`` kind that encodes recurring words once.

    It lower-cases, splits a text at white space and then into letters, digits and
    runs of signs, and encodes each part by itself.  So a text is a row of lookups,
    and only parts not met before go through the tokenizer, many at a time.  Words
    with characters beyond the Latin ones, which Unicode normalisation may change,
    go through it as they are.
    """

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\n")
    STOP = re.compile(rb"[.,](?<=[a-z][.,])(?!\S)")
    PLAIN = regex.compile(r"(?!.*<\|)[!-~\xA1-\u012F\u0131-\u017E\u2010-\u2027\u20AC]*+")
    #: Stands between words in a row of ids; no id has these bytes.
    BREAK = b"\xff" * 4

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Parts are normalised and split already, so they need no more than the vocabulary.
        self.part_tokenizer = Tokenizer(self.tokenizer.model)
        self.part_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    @classmethod
    def _words(cls, text: bytes) -> list[bytes]:
        """Parts between ASCII white space; plain words don't differ by case or by a full stop or comma behind them."""
        if b"<|" not in text:  # else it may name special tokens, which only count as written
            text = cls.STOP.sub(rb" \g<0>", text.lower())
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.words) > KNOWN_WORDS:
            self.words = {}
        split = [self._words(t.encode("utf-8", "replace")) for t in texts]
        found = [list(map(self.words.get, words)) for words in split]
        gaps = [[at for at, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        self._learn({words[at] for words, missing in zip(split, gaps) for at in missing})
        for words, row, missing in zip(split, found, gaps):
            for at in missing:
                row[at] = self.words[words[at]]
        return [b"".join(row) for row in found]

    def _learn(self, words: set[bytes]) -> None:
        single, mixed = [], []
        for raw in words:
            if raw.isalpha() and raw.islower():  # of bytes: ASCII letters only, so it is one part
                single.append(raw)
            elif self.PLAIN.fullmatch(word := raw.decode()):
                mixed.append(word)
            else:
                self.words[raw] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self._learn_parts(single)
        # A part has the same ids within a word as by itself.
        parts = [part.encode() for part in self.PARTS.findall("\n".join(mixed).lower())]
        self._learn_parts(list(set(parts) - self.words.keys() - {b"\n"}))
        ids = b"".join([self.BREAK if part == b"\n" else self.words[part] for part in parts])
        self.words.update(zip([word.encode() for word in mixed], ids.split(self.BREAK)))

    def _learn_parts(self, parts: list[bytes]) -> None:
        text = b" ".join(parts).decode()
        ids = np.array(self.part_tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        joined, stops = ids.tobytes(), (4 * (np.flatnonzero(self.ends[ids.astype(int)]) + 1)).tolist()
        self.words.update(zip(parts, (joined[a:b] for a, b in zip([0, *stops], stops)), strict=True))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each worker process, which goes from task to task, so that words are learned once and not in every task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, ending in ``end_id`` and cut into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit numbers).  NULL text counts as empty: its
    one piece is the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            texts, ids = batch["text"].fillna("").to_numpy(), batch["doc_id"].astype("Int64").to_numpy()
            block = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(block)) + 1):
                rows = []
                for doc_id, tokens in zip(ids[part], tokenizer.encode(texts[part].tolist())):
                    tokens += end
                    for piece, at in enumerate(range(0, len(tokens), 4 * size)):
                        cut = tokens[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(cut) // 4, cut))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


# ---------------------------------------------------------------- the plan
def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Returns rows of (length, first, sequence, each, offset), sorted: the pieces of
    ``length`` numbered from ``first`` on go to the sequences from ``sequence`` on,
    ``each`` of them side by side in every one, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    numbered: dict[int, int] = defaultdict(int)
    rows: list[tuple] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, number of sequences)
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, numbered[length], sequence, each, offset))
        numbered[length] += pieces

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > size)
    while large:
        longest = large[-1]
        fits = bisect_right(large, size - longest) - 1
        mate = large[fits] if fits >= 0 else 0
        if mate == longest and left[longest] == 1:
            mate = large[fits - 1] if fits > 0 else 0
        n = left[longest] if not mate else left[longest] // 2 if mate == longest else min(left[longest], left[mate])
        put(longest, n, sequences, 1, 0)
        left[longest] -= n
        if mate:
            put(mate, n, sequences, 1, longest)
            left[mate] -= n
        leave(size - longest - mate, sequences, n)
        sequences += n
        large = [length for length in large if left[length]] if not left[longest] or mate and not left[mate] else large

    for length in sorted((x for x in left if 3 * x <= size), reverse=True):
        while n := left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                needed = -(-n // (size // length))
                leave(size, sequences, needed)
                sequences += needed
                continue
            gap = open_gaps[at]
            first, room = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = min(gap // length, n)
            filled = min(room, n // each)
            put(length, filled * each, first, each, size - gap)
            left[length] -= filled * each
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, room - filled)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces``, which have ``doc_id``, ``piece`` and ``length`` up to ``size``.

    Pieces of a sequence lie side by side from offset 0.  Equal pieces are
    interchangeable.  Other columns are kept; an empty table stays empty.
    """
    columns = pieces.columns
    keyed = kept(pieces.withColumn("_key", F.shiftrightunsigned(F.xxhash64("doc_id", "piece"), 1)))
    keyed = keyed.withColumn("_range", F.shiftrightunsigned("_key", RANGE_BITS))
    ranges = kept(keyed.groupBy("length", "_range").agg(F.count(F.lit(1)).alias("n")))
    counts = {r["length"]: r["n"] for r in ranges.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `size` rows
    plan = packing_plan(counts, size)

    before = Window.partitionBy("length").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("length", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_range").orderBy("_key")
    numbered = keyed.join(starts, ["length", "_range"]).withColumn("_number", F.col("_before") + F.row_number().over(within) - 1)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # Of the rows for a length, the last that begins at or before the piece's number.
        wanted = np.rec.fromarrays([length.to_numpy(np.int64), number.to_numpy(np.int64)], names="a,b")
        begins = np.rec.fromarrays([plan[:, 0], plan[:, 1]], names="a,b")
        row = plan[np.searchsorted(begins, wanted, side="right") - 1]
        sequence, place = np.divmod(wanted["b"] - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + sequence, "offset": row[:, 4] + place * row[:, 0]})

    return numbered.withColumn("_place", place("length", "_number")).select(*columns, "_place.sequence_id", "_place.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where the pieces of each document lie in the training sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (a checksum of the
    piece's ids, by which written sequences can be verified), ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, from packed pieces that still have their ``ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"])
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
