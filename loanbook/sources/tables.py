"""Raw table readers.

Columns are bound by name, never by position, and only the columns an analysis
needs are selected, so Parquet scans read just those columns and filters reach
the scan.  CSV input is read as text with a header and cast to the raw types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_LOANS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("disb_date", T.StringType()),
    T.StructField("tenure", T.StringType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_fee", T.DoubleType()),
])

RAW_REPAYMENTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("rep_month", T.IntegerType()),
    T.StructField("repayment_type", T.StringType()),
])

RAW_BATCHES = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType())]
    + list(RAW_REPAYMENTS.fields)
)

LOAN_ACCOUNTS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("disbursed_on", T.DateType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("principal_cents", T.LongType()),
    T.StructField("fee_cents", T.LongType()),
])

LOAN_PAYMENTS = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("paid_on", T.DateType()),
    T.StructField("amount_cents", T.LongType()),
])

TABLE_SCHEMAS = {
    "loans": RAW_LOANS, "repayments": RAW_REPAYMENTS, "repayment_batches": RAW_BATCHES,
    "loan_accounts": LOAN_ACCOUNTS, "loan_payments": LOAN_PAYMENTS,
}


#: Quotes within quoted text are doubled; line breaks in it, and white space, are text.  An empty field is NULL.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    pass


def bind_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns by name and cast them to the raw types."""
    have = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table}: missing columns {missing}; found {df.columns}")
    return df.select([F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table (``loans``, ``repayments`` or ``repayment_batches``) from ``path``."""
    schema = TABLE_SCHEMAS[name]
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).csv(path)
        df = df.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    else:
        df = spark.read.format(fmt).load(path)
    return bind_columns(df, schema, name)


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.<fmt>`` (``parquet`` or ``csv``)."""
    return read_table(spark, table_path(folder, name, fmt), name, fmt)


ROWS_PER_TASK = 500_000
#: Up to so many partitions, Spark writes the rows of a task straight to them; for more it collects and sorts them in memory.
STRAIGHT_PARTITIONS = 200


def deal_out(*tables: DataFrame, by: list[str], rows: int = ROWS_PER_TASK) -> list[DataFrame]:
    """``tables`` with equal values of ``by`` in the same one of so many partitions that each has about ``rows`` rows.

    For rows that hardly repeat: adding them up where they were read would keep nearly all
    rows of a task in its memory, and well-packed files hold very many rows for a task.
    Large tables are spread over a few partitions first, so that no task sorts all rows of such a file.
    """
    parts = -(-sum(t.count() for t in tables) // rows) or 1
    parts = max(parts, tables[0].sparkSession.sparkContext.defaultParallelism)
    if parts > STRAIGHT_PARTITIONS:
        tables = [t.withColumn("_row", F.xxhash64(*t.columns)).repartition(STRAIGHT_PARTITIONS, "_row").drop("_row") for t in tables]
    return [t.repartition(parts, *by) for t in tables]
