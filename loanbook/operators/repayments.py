"""Analyses of the repayments table alone: payment types and monthly collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.operators.cleaning import sql_half_away as _ha
from loanbook.operators.cleaning import sql_half_even as _he
from loanbook.operators.cleaning import with_cleaned as _w


def repayments_by_type(repayments: DataFrame) -> DataFrame:
    """Per payment type exactly as stored (NULL its own group): count, total and mean paid.

    Money is rounded half away from zero, as the SQL path does.
    """
    return repayments.groupBy("repayment_type").agg(
        F.count(F.lit(1)).alias("repayment_count"),
        X.round_half_away(F.sum("amount")).alias("total_repaid"),
        X.round_half_away(F.avg("amount")).alias("avg_repayment_amount"),
    )


def _month_keys(repayments: DataFrame) -> DataFrame:
    year, month = X.split_month_code(F.col("rep_month"))
    return repayments.select(year.alias("year"), month.alias("month"), "customer_id", "amount")


def monthly_collections(repayments: DataFrame) -> DataFrame:
    """Per booking month (``rep_month``, not the payment time): payers, payments, total."""
    return (
        _month_keys(repayments)
        .groupBy("year", "month")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count(F.lit(1)).alias("repayment_count"),
            X.round_half_away(F.sum("amount")).alias("total_repaid"),
        )
        .orderBy("year", "month")
    )


def approx_monthly_collections(repayments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`monthly_collections`, with payers per month estimated by HyperLogLog++.

    The sketch is merged map-side, so no per-customer state is shuffled.
    """
    return (
        _month_keys(repayments)
        .groupBy("year", "month")
        .agg(
            F.approx_count_distinct("customer_id", rsd).alias("unique_customers"),
            F.count(F.lit(1)).alias("repayment_count"),
            X.round_half_away(F.sum("amount")).alias("total_repaid"),
        )
        .orderBy("year", "month")
    )


def monthly_collections_from_partials(partials: DataFrame) -> DataFrame:
    """Monthly collections from rows pre-aggregated per (booking month, customer).

    ``partials`` has ``rep_month, customer_id, n, amount_sum`` with any number of
    rows per key (for example one per delivery file); the result equals
    :func:`monthly_collections` over the underlying repayment rows.
    """
    year, month = X.split_month_code(F.col("rep_month"))
    return (
        partials.groupBy(year.alias("year"), month.alias("month"))
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("n").cast("bigint").alias("repayment_count"),
            X.round_half_away(F.sum("amount_sum")).alias("total_repaid"),
        )
        .orderBy("year", "month")
    )


def repayment_mix(repayments: DataFrame) -> DataFrame:
    """Payments per type (exact text), with shares of all rows and of typed rows.

    The shares come from a window over the per-type counts (a handful of rows).
    """
    counts = repayments.groupBy("repayment_type").agg(F.count(F.lit(1)).alias("repayment_count"))
    everything = Window.partitionBy()
    total = F.sum("repayment_count").over(everything)
    typed = F.sum(F.when(F.col("repayment_type").isNotNull(), F.col("repayment_count"))).over(everything)
    out = counts.withColumns({
        "pct_of_all": X.round_half_even(X.percent(F.col("repayment_count"), total)),
        "pct_of_typed": X.round_half_even(X.percent(F.col("repayment_count"), typed)),
    }).where(F.col("repayment_type").isNotNull())
    rank = F.row_number().over(Window.orderBy(F.col("repayment_count").desc(), F.col("repayment_type")))
    return out.withColumn("rank", rank).orderBy("rank")


# Reference SQL (DuckDB) for the tests, over the raw tables.

REPAYMENTS_BY_TYPE_SQL = f"""
SELECT repayment_type, COUNT(*) AS repayment_count, {_ha('SUM(amount)')} AS total_repaid,
       {_ha('AVG(amount)')} AS avg_repayment_amount
FROM repayments GROUP BY repayment_type"""

MONTHLY_COLLECTIONS_SQL = f"""
SELECT substr(CAST(rep_month AS VARCHAR), 1, 4) AS year, substr(CAST(rep_month AS VARCHAR), 5, 2) AS month,
       COUNT(DISTINCT customer_id) AS unique_customers, COUNT(*) AS repayment_count,
       {_ha('SUM(amount)')} AS total_repaid
FROM repayments GROUP BY 1, 2"""

STREAM_MONTHLY_COLLECTIONS_SQL = f"""
WITH all_rows AS (
  SELECT customer_id, amount, rep_month FROM repayments
  UNION ALL SELECT customer_id, amount, rep_month FROM repayment_batches)
SELECT substr(CAST(rep_month AS VARCHAR), 1, 4) AS year, substr(CAST(rep_month AS VARCHAR), 5, 2) AS month,
       COUNT(DISTINCT customer_id) AS unique_customers, COUNT(*) AS repayment_count,
       {_ha('SUM(amount)')} AS total_repaid
FROM all_rows GROUP BY 1, 2"""

REPAYMENT_MIX_SQL = f"""
SELECT repayment_type, repayment_count,
       {_he('repayment_count * 100.0 / total')} AS pct_of_all,
       {_he('repayment_count * 100.0 / typed')} AS pct_of_typed,
       CAST(row_number() OVER (ORDER BY repayment_count DESC, repayment_type) AS INTEGER) AS rank
FROM (SELECT repayment_type, COUNT(*) AS repayment_count,
             SUM(COUNT(*)) OVER () AS total,
             SUM(COUNT(*)) FILTER (WHERE repayment_type IS NOT NULL) OVER () AS typed
      FROM repayments GROUP BY repayment_type)
WHERE repayment_type IS NOT NULL"""
