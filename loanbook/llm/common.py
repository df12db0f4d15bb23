"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import shared_folder

#: Runs of anything but ASCII white space: the words of a text.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor depend
    on the executors that did it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def strings(values: Iterable[str | None]) -> pd.Series:
    """A column of Python strings, as Spark's conversion to Arrow needs them."""
    return pd.Series(list(values), dtype=object)
