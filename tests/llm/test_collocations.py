import os
import random
import re
from collections import Counter

import duckdb
import pytest

from loanbook.llm import collocations
from tests.conftest import data_root

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(docs: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {docs}")
    return sorted(con.execute(collocations.DOCUMENT_PHRASES_SQL).fetchall())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_of_documents(spark, name):
    folder = os.path.join(data_root(), name)
    found = collocations.document_phrases(spark, folder)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == expected(f"SELECT * FROM '{folder}/documents.parquet'")


def test_odd_rows(spark, tmp_path):
    """Texts made up for the test: no text, no language, signs only, repeated rows, a very long text, a piece end at every place."""
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t"), ("en", ".,;:!?\n"), (None, "Ä b. Ä b"), ("und", "ä B\tc")] * 12
    rows += [("en", "one two three four " * 40_000), ("en", "one\x0btwo"), ("xx", "a a a a a a a a a a a a")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS phrase", "2 AS words")
    docs.write.parquet(str(tmp_path / "docs"))
    assert sorted(map(tuple, collocations.set_phrases(docs).collect())) == expected(f"SELECT * FROM '{tmp_path}/docs/*.parquet'")
    assert collocations.set_phrases(docs.where("false")).collect() == []


@pytest.mark.parametrize("longest", [1, 2, 3, 5])
def test_index_counts_every_phrase(longest):
    draw = random.Random(longest)
    for _ in range(40):
        texts = [" ".join(draw.choices(["a", "b", "c", "a.", "B,", "d\n"], k=draw.randint(0, 30))) for _ in range(draw.randint(1, 5))]
        wanted = Counter()
        for text in texts:
            for piece in re.split("[.,;:!?\n]", text.lower()):
                words = piece.split()
                wanted.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        ids, words = collocations.word_ids(texts)
        words = [w.decode() for w in words.to_pylist()]
        found = Counter()
        for phrases, n in collocations.shard_phrases(ids, len(words), longest):
            found.update({tuple(words[w] for w in phrase): int(k) for phrase, k in zip(phrases, n)})
        assert found == wanted
