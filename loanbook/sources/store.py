"""Stored tables, by path or by name, CSV exports, and the report sink.

Writes replace earlier contents, or replace only the partitions they carry
(dynamic partition overwrite), so a rerun or a retried task never doubles
rows.  Nothing here deletes a folder it did not write itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import work_root
from loanbook.sources.tables import CSV_OPTIONS


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path``, replacing earlier contents."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Store ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table is stored at ``path`` whose first write was completed."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def load_tables(loans: DataFrame, repayments: DataFrame, target: str) -> dict[str, str]:
    """Store cleaned loans and repayments under ``target``, replacing earlier contents."""
    paths = {"loans": os.path.join(target, "loans"), "repayments": os.path.join(target, "repayments")}
    write_table(loans, paths["loans"])
    write_table(repayments, paths["repayments"])
    return paths


def scan_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a stored table by name."""
    return read_table(spark, os.path.join(target, name))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL as temporary views, replacing views of the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def named_table_path(spark: SparkSession, database: str, name: str) -> str:
    return f"{work_root(spark)}/databases/{database}/{name}"


def save_named_table(df: DataFrame, database: str, name: str) -> None:
    """Store ``df`` as table ``name`` of a database of the catalog, replacing earlier contents."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.mode("overwrite").option("path", named_table_path(spark, database, name)).saveAsTable(f"`{database}`.`{name}`")


def open_named_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table that :func:`save_named_table` has stored, in this session or an earlier one.

    A session whose catalog has forgotten it, as one without a metastore does when it ends,
    learns it again from the stored files.
    """
    if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{named_table_path(spark, database, name)}'")
    return spark.table(f"`{database}`.`{name}`")


def write_csv(df: DataFrame, path: str, rows: int = 1_000_000) -> None:
    """Store ``df`` as CSV files with a header line, NULL as an empty field, replacing earlier contents.

    Text may hold line breaks, so a file can only be read whole, by one task: none has more than ``rows`` rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows).csv(path)


REPORT_COLUMNS = ["section", "segment", "metric", "value"]


def write_report(metrics: DataFrame, path: str, report: str, mode: str = "append") -> None:
    """Write a metric table to the report at ``path``.

    ``append`` adds the metrics as report ``report`` and replaces only an earlier
    copy of that same report, so reruns do not double it; ``replace`` makes the
    metrics the whole report.
    """
    rows = metrics.select(*REPORT_COLUMNS).withColumn("report", F.lit(report))
    if mode == "replace":
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("report").parquet(path)
    elif mode == "append":
        write_partitions(rows, path, "report")
    else:
        raise ValueError(f"unknown report mode {mode!r}")


def read_report(spark: SparkSession, path: str, report: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if report is not None:
        df = df.where(F.col("report") == report)
    return df.select(*REPORT_COLUMNS)
