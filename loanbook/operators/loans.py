"""Analyses of the loans table alone: products, volumes, customers and exposure.

Every function takes loans as from ``clean_loans`` (copies included) and is one
or two hash aggregations with map-side partial aggregation; windows only run
over already aggregated, calendar- or product-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import bands as B
from loanbook.functions import expressions as X
from loanbook.operators.cleaning import sql_half_away as _ha
from loanbook.operators.cleaning import sql_half_even as _he
from loanbook.operators.cleaning import with_cleaned as _w
from loanbook.operators.grids import complete_bands, position

AS_OF = "2024-04-30"


def fee_structure(loans: DataFrame) -> DataFrame:
    """Per tenure: loan count, principal mean/min/max and the mean raw fee rate.

    Figures are rounded half away from zero, as the SQL path does.
    """
    rate = F.when(F.col("loan_amount") != 0, F.col("loan_fee") / F.col("loan_amount") * 100.0)
    return (
        loans.groupBy("tenure")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            X.round_half_away(F.avg("loan_amount")).alias("avg_loan_amount"),
            X.round_half_away(F.min("loan_amount")).alias("min_loan_amount"),
            X.round_half_away(F.max("loan_amount")).alias("max_loan_amount"),
            X.round_half_away(F.avg(rate)).alias("effective_interest_rate"),
        )
        .orderBy("tenure")
    )


def daily_volume(loans: DataFrame) -> DataFrame:
    """Per disbursement day with loans: count, principal and fees (half away from zero)."""
    return (
        loans.groupBy(F.col("disb_date").alias("disbursement_date"))
        .agg(
            F.count(F.lit(1)).alias("num_loans"),
            X.round_half_away(F.sum("loan_amount")).alias("total_loan_volume"),
            X.round_half_away(F.sum("loan_fee")).alias("total_fee_revenue"),
        )
        .orderBy("disbursement_date")
    )


def loans_per_customer(loans: DataFrame, drop_null: bool = False) -> DataFrame:
    df = loans.where(F.col("customer_id").isNotNull()) if drop_null else loans
    return df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("loan_count"))


def borrowing_frequency(loans: DataFrame) -> DataFrame:
    """How many customers hold one loan, two loans, and so on.

    Loans without a customer form one group of their own.
    """
    return (
        loans_per_customer(loans)
        .groupBy(F.col("loan_count").alias("loans_per_customer"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy("loans_per_customer")
    )


def tenure_profile(loans: DataFrame) -> DataFrame:
    """Per tenure: principal and fee statistics and the mean per-loan fee rate (half to even)."""
    r = X.round_half_even
    return (
        loans.groupBy("tenure")
        .agg(
            F.count("loan_amount").alias("loan_count"),
            r(F.coalesce(F.sum("loan_amount"), F.lit(0.0))).alias("total_amount"),
            r(F.avg("loan_amount")).alias("avg_amount"),
            r(F.min("loan_amount")).alias("min_amount"),
            r(F.max("loan_amount")).alias("max_amount"),
            r(F.coalesce(F.sum("loan_fee"), F.lit(0.0))).alias("total_fee"),
            r(F.avg("loan_fee")).alias("avg_fee"),
            r(F.avg("effective_rate")).alias("avg_effective_rate"),
        )
        .orderBy("tenure")
    )


def amount_distribution(loans: DataFrame) -> DataFrame:
    """Loans per tenure and principal bracket; empty brackets of a seen tenure are 0."""
    bracketed = loans.select("tenure", B.band(F.col("loan_amount"), B.BRACKET).alias("amount_bracket"))
    agg = (
        bracketed.where(F.col("amount_bracket").isNotNull())
        .groupBy("tenure", "amount_bracket")
        .agg(F.count(F.lit(1)).alias("loan_count"))
    )
    out = complete_bands(agg, "amount_bracket", B.BRACKET, keys=["tenure"], zero_cols=["loan_count"])
    return out.orderBy("tenure", B.band_order(F.col("amount_bracket"), B.BRACKET))


def monthly_originations(loans: DataFrame) -> DataFrame:
    """Per disbursement month: loans, principal, fees and the month's position."""
    r = X.round_half_even
    agg = loans.groupBy(F.trunc("disb_date", "month").alias("month")).agg(
        F.count("loan_amount").alias("loan_count"),
        r(F.coalesce(F.sum("loan_amount"), F.lit(0.0))).alias("total_amount"),
        r(F.coalesce(F.sum("loan_fee"), F.lit(0.0))).alias("total_fee"),
    )
    return agg.withColumn("month_index", position([F.col("month")], zero_based=True)).orderBy("month")


def customer_behaviour(loans: DataFrame) -> DataFrame:
    """One row: borrowers, borrowers with several loans, most loans of one borrower."""
    per = loans_per_customer(loans, drop_null=True)
    return per.agg(
        F.count(F.lit(1)).alias("unique_customers"),
        F.count_if(F.col("loan_count") > 1).alias("customers_with_multiple_loans"),
        F.max("loan_count").alias("max_loans_per_customer"),
    )


def repeat_customers(loans: DataFrame, more_than: int = 1) -> DataFrame:
    """Borrowers with more than ``more_than`` loan rows, with their count."""
    return loans_per_customer(loans, drop_null=True).where(F.col("loan_count") > more_than)


def active_loans(loans: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Loans due strictly after ``as_of``; repayments play no part."""
    return loans.where(F.col("due_date") > F.lit(as_of).cast("date"))


def credit_exposure(loans: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per tenure: number, principal and fees of loans active at ``as_of``."""
    r = X.round_half_even
    return (
        active_loans(loans, as_of)
        .groupBy("tenure")
        .agg(
            F.count("loan_amount").alias("loan_count"),
            r(F.coalesce(F.sum("loan_amount"), F.lit(0.0))).alias("total_amount"),
            r(F.coalesce(F.sum("loan_fee"), F.lit(0.0))).alias("total_fee"),
        )
        .orderBy("tenure")
    )


def tenure_monthly_exposure(loans: DataFrame) -> DataFrame:
    """Per tenure and month-end, the loans running at that date: disbursed on or before it, due after it.

    Each loan is expanded into the month-ends it spans (from the end of its
    disbursement month to the last month-end before its due date) with a
    ``sequence`` over month starts, then counted per (tenure, month-end) with a
    partial aggregation.  The expansion per loan is bounded by its tenure in
    months, so this is a range join without pairing loans with a calendar.
    Only month-ends with at least one running loan appear.  Columns:
    ``tenure``, ``month_end``, ``running_loans``, ``total_principal`` and
    ``total_fees`` (sums skip NULLs; NULL when all are NULL).
    """
    first = F.trunc(F.col("disb_date"), "month")
    last = F.add_months(F.trunc(F.col("due_date"), "month"), -1)
    months = F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return (
        loans.select("tenure", "loan_amount", "loan_fee", F.explode(months).alias("month_start"))
        .groupBy("tenure", F.last_day("month_start").alias("month_end"))
        .agg(
            F.count(F.lit(1)).alias("running_loans"),
            F.sum("loan_amount").alias("total_principal"),
            F.sum("loan_fee").alias("total_fees"),
        )
        .orderBy("tenure", "month_end")
    )


def available_tenures(loans: DataFrame) -> DataFrame:
    """Distinct tenures, ascending, with their 1-based position."""
    return (
        loans.select("tenure").distinct()
        .withColumn("position", position([F.col("tenure")]))
        .orderBy("tenure")
    )


def daily_revenue(loans: DataFrame, rows: int = 30) -> DataFrame:
    """Fees per disbursement day and their trailing mean over ``rows`` observed days.

    The frame counts rows (observed days), not calendar days, and the mean is
    NULL until the frame is full.  The window runs over the daily series, one
    row per observed day, never over loan rows.
    """
    from pyspark.sql import Window

    daily = loans.groupBy("disb_date").agg(F.coalesce(F.sum("loan_fee"), F.lit(0.0)).alias("daily_fee"))
    w = Window.orderBy("disb_date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn(
        "moving_avg_revenue", F.when(F.count(F.lit(1)).over(w) == rows, F.avg("daily_fee").over(w))
    ).orderBy("disb_date")


def revenue_forecast(
    loans: DataFrame, rows: int = 30, tail: int = 30, month_days: int = 30, months: int = 3
) -> DataFrame:
    """One row: forecast daily, monthly and ``months``-month fee revenue.

    Daily is the mean of the non-NULL moving averages among the last ``tail``
    observed days; rounding (half to even) happens last, from unrounded values.
    """
    latest = daily_revenue(loans, rows).orderBy(F.col("disb_date").desc()).limit(tail)
    daily = F.avg("moving_avg_revenue")
    return latest.agg(
        X.round_half_even(daily).alias("forecast_daily_revenue"),
        X.round_half_even(daily * float(month_days)).alias("forecast_monthly_revenue"),
        X.round_half_even(daily * float(month_days) * float(months)).alias(f"forecast_{months}month_revenue"),
    )


# Reference SQL (DuckDB) for the tests, over the raw tables.

FEE_STRUCTURE_SQL = _w(f"""
SELECT tenure, COUNT(*) AS loan_count,
       {_ha('AVG(loan_amount)')} AS avg_loan_amount,
       {_ha('MIN(loan_amount)')} AS min_loan_amount,
       {_ha('MAX(loan_amount)')} AS max_loan_amount,
       {_ha('AVG(loan_fee / NULLIF(loan_amount, 0) * 100)')} AS effective_interest_rate
FROM clean_loans GROUP BY tenure""")

DAILY_VOLUME_SQL = _w(f"""
SELECT disb_date AS disbursement_date, COUNT(*) AS num_loans,
       {_ha('SUM(loan_amount)')} AS total_loan_volume, {_ha('SUM(loan_fee)')} AS total_fee_revenue
FROM clean_loans GROUP BY disb_date""")

BORROWING_FREQUENCY_SQL = _w("""
SELECT loans_per_customer, COUNT(*) AS customer_count
FROM (SELECT customer_id, COUNT(*) AS loans_per_customer FROM clean_loans GROUP BY customer_id)
GROUP BY loans_per_customer""")

TENURE_PROFILE_SQL = _w(f"""
SELECT tenure, COUNT(loan_amount) AS loan_count,
       {_he('coalesce(SUM(loan_amount), 0)')} AS total_amount, {_he('AVG(loan_amount)')} AS avg_amount,
       {_he('MIN(loan_amount)')} AS min_amount, {_he('MAX(loan_amount)')} AS max_amount,
       {_he('coalesce(SUM(loan_fee), 0)')} AS total_fee, {_he('AVG(loan_fee)')} AS avg_fee,
       {_he('AVG(effective_rate)')} AS avg_effective_rate
FROM clean_loans GROUP BY tenure""")

AMOUNT_DISTRIBUTION_SQL = _w("""
, b AS (
  SELECT tenure, CASE WHEN loan_amount > 0 AND loan_amount <= 500 THEN '(0, 500]'
                      WHEN loan_amount > 500 AND loan_amount <= 1000 THEN '(500, 1000]'
                      WHEN loan_amount > 1000 AND loan_amount <= 2000 THEN '(1000, 2000]'
                      WHEN loan_amount > 2000 AND loan_amount <= 3000 THEN '(2000, 3000]'
                      WHEN loan_amount > 3000 AND loan_amount <= 3500 THEN '(3000, 3500]' END AS amount_bracket
  FROM clean_loans
), brackets(amount_bracket) AS (VALUES ('(0, 500]'), ('(500, 1000]'), ('(1000, 2000]'), ('(2000, 3000]'), ('(3000, 3500]'))
SELECT t.tenure, k.amount_bracket, COUNT(b.tenure) AS loan_count
FROM (SELECT DISTINCT tenure FROM b WHERE amount_bracket IS NOT NULL) t CROSS JOIN brackets k
LEFT JOIN b ON b.tenure = t.tenure AND b.amount_bracket = k.amount_bracket
GROUP BY t.tenure, k.amount_bracket""").replace("\n\n, b AS", ", b AS")

MONTHLY_ORIGINATIONS_SQL = _w(f"""
SELECT month, loan_count, total_amount, total_fee,
       CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS month_index
FROM (SELECT CAST(date_trunc('month', disb_date) AS DATE) AS month, COUNT(loan_amount) AS loan_count,
             {_he('coalesce(SUM(loan_amount), 0)')} AS total_amount, {_he('coalesce(SUM(loan_fee), 0)')} AS total_fee
      FROM clean_loans GROUP BY 1)""")

CUSTOMER_BEHAVIOUR_SQL = _w("""
SELECT COUNT(*) AS unique_customers, COUNT(*) FILTER (WHERE n > 1) AS customers_with_multiple_loans,
       MAX(n) AS max_loans_per_customer
FROM (SELECT customer_id, COUNT(*) AS n FROM clean_loans WHERE customer_id IS NOT NULL GROUP BY customer_id)""")

REPEAT_CUSTOMERS_SQL = _w("""
SELECT customer_id, COUNT(*) AS loan_count FROM clean_loans WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING COUNT(*) > 1""")

ACTIVE_LOANS_SQL = _w("SELECT * FROM clean_loans WHERE due_date > DATE '2024-04-30'")

CREDIT_EXPOSURE_SQL = _w(f"""
SELECT tenure, COUNT(loan_amount) AS loan_count, {_he('coalesce(SUM(loan_amount), 0)')} AS total_amount,
       {_he('coalesce(SUM(loan_fee), 0)')} AS total_fee
FROM clean_loans WHERE due_date > DATE '2024-04-30' GROUP BY tenure""")

TENURE_MONTHLY_EXPOSURE_SQL = _w(""",
ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end
         FROM range((SELECT date_trunc('month', MIN(disb_date)) FROM clean_loans),
                    (SELECT MAX(due_date) FROM clean_loans) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))
SELECT l.tenure, e.month_end, COUNT(*) AS running_loans,
       SUM(l.loan_amount) AS total_principal, SUM(l.loan_fee) AS total_fees
FROM clean_loans l JOIN ends e ON l.disb_date <= e.month_end AND l.due_date > e.month_end
GROUP BY l.tenure, e.month_end""")

AVAILABLE_TENURES_SQL = _w("""
SELECT tenure, CAST(row_number() OVER (ORDER BY tenure) AS INTEGER) AS position
FROM (SELECT DISTINCT tenure FROM clean_loans)""")

DAILY_REVENUE_SQL = _w("""
SELECT disb_date, daily_fee,
       CASE WHEN COUNT(*) OVER w = 30 THEN AVG(daily_fee) OVER w END AS moving_avg_revenue
FROM (SELECT disb_date, coalesce(SUM(loan_fee), 0) AS daily_fee FROM clean_loans GROUP BY disb_date)
WINDOW w AS (ORDER BY disb_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)""")

REVENUE_FORECAST_SQL = _w(f"""
, daily AS (
  SELECT disb_date,
         CASE WHEN COUNT(*) OVER w = 30 THEN AVG(daily_fee) OVER w END AS moving_avg_revenue
  FROM (SELECT disb_date, coalesce(SUM(loan_fee), 0) AS daily_fee FROM clean_loans GROUP BY disb_date)
  WINDOW w AS (ORDER BY disb_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), f AS (SELECT AVG(moving_avg_revenue) AS d FROM (SELECT * FROM daily ORDER BY disb_date DESC LIMIT 30))
SELECT {_he('d')} AS forecast_daily_revenue, {_he('d * 30')} AS forecast_monthly_revenue,
       {_he('d * 30 * 3')} AS forecast_3month_revenue FROM f""").replace("\n\n, daily AS", ", daily AS")
