"""Cleaning jobs: type raw loans and repayments.

All of them are narrow projections (no shuffle) fused into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import expressions as X

LOAN_COLUMNS = ["customer_id", "disb_date", "tenure", "loan_amount", "loan_fee", "due_date", "effective_rate"]


def clean_loans(raw: DataFrame, derive: bool = True) -> DataFrame:
    """Type raw loans; fail the job on a disbursement date or tenure that does not parse.

    With ``derive`` the due date (disbursement date plus tenure days) and the fee
    rate (fee as a percentage of principal, rounded to 2 places half to even;
    NULL for a missing value or zero principal) are added.  Every input row is
    kept, copies included.
    """
    parsed = raw.withColumn("_disb_date", F.try_to_date(F.col("disb_date"), X.DATE_FORMAT))
    typed = parsed.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        X.loan_date(F.col("disb_date"), parsed=F.col("_disb_date")).alias("disb_date"),
        X.tenure_days(F.col("tenure")).alias("tenure"),
        F.col("loan_amount").cast("double").alias("loan_amount"),
        F.col("loan_fee").cast("double").alias("loan_fee"),
    )
    if not derive:
        return typed
    return typed.withColumns({
        "due_date": F.date_add("disb_date", F.col("tenure")),
        "effective_rate": X.round_half_even(X.percent(F.col("loan_fee"), F.col("loan_amount"))),
    })


def clean_repayments(raw: DataFrame) -> DataFrame:
    """Type raw repayments as the analysis does.

    Payment times are read with the analysis reader of
    :func:`~loanbook.functions.expressions.with_payment_time` (unreadable ones
    become NULL and the row stays); the booking month becomes the first day of
    that month and an invalid one fails the job.  Other columns pass through
    unchanged.
    """
    timed = X.with_payment_time(raw, "date_time", "_payment_time", "analysis")
    return timed.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("_payment_time").alias("date_time"),
        F.col("amount").cast("double").alias("amount"),
        X.month_from_code(F.col("rep_month")).alias("rep_month"),
        F.col("repayment_type"),
    )


def clean_repayments_loader(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw repayments as the loader does before storing them.

    Payment times are read with the loader reader of
    :func:`~loanbook.functions.expressions.with_payment_time`; the booking month
    stays the integer ``YYYYMM``.  ``keep`` names extra leading columns to carry
    through (such as ``batch_id``).
    """
    timed = X.with_payment_time(raw, "date_time", "_payment_time", "loader")
    return timed.select(
        *[F.col(c) for c in keep],
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("_payment_time").alias("date_time"),
        F.col("amount").cast("double").alias("amount"),
        F.col("rep_month").cast("int").alias("rep_month"),
        F.col("repayment_type"),
    )


def unparsed_repayment_times(raw: DataFrame) -> DataFrame:
    """Quarantine view: raw repayment rows whose payment time the analysis cannot read.

    Rows are returned unchanged (the raw text as ``raw_date_time``), copies
    included; their number equals the NULL times of :func:`clean_repayments`.
    """
    timed = X.with_payment_time(raw, "date_time", "_payment_time", "analysis")
    return timed.where(F.col("_payment_time").isNull()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("date_time").cast("string").alias("raw_date_time"),
        F.col("amount").cast("double").alias("amount"),
        F.col("rep_month").cast("int").alias("rep_month"),
        F.col("repayment_type"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views ``loans`` and
# ``repayments``; used by the tests to check the jobs.  ``with_cleaned`` puts the
# cleaned tables and the plain (fanned-out) pair table in front of a query.
CLEANED_TABLES_SQL = r"""
clean_loans AS (
  SELECT customer_id,
         CAST(strptime(disb_date, '%d-%b-%y') AS DATE) AS disb_date,
         CAST(regexp_extract(tenure, '^(\d+) days$', 1) AS INTEGER) AS tenure,
         loan_amount, loan_fee,
         CAST(strptime(disb_date, '%d-%b-%y') AS DATE)
           + CAST(regexp_extract(tenure, '^(\d+) days$', 1) AS INTEGER) AS due_date,
         round_even(loan_fee / NULLIF(loan_amount, 0) * 100 * 100, 0) / 100 AS effective_rate
  FROM loans
),
clean_repayments AS (
  SELECT customer_id,
         coalesce(
           try_strptime(CASE WHEN contains(date_time, '.000000000')
                             THEN replace(replace(date_time, '.000000000', ''), '.', ':')
                             ELSE date_time END, '%d-%b-%y %I:%M:%S %p'),
           try_strptime(CASE WHEN contains(date_time, '.000000000')
                             THEN replace(replace(date_time, '.000000000', ''), '.', ':')
                             ELSE date_time END, '%d-%b-%y')) AS date_time,
         amount,
         CAST(strptime(CAST(rep_month AS VARCHAR), '%Y%m') AS DATE) AS rep_month,
         repayment_type
  FROM repayments
),
loader_repayments AS (
  SELECT customer_id,
         coalesce(try_strptime(date_time, '%d-%b-%y %I.%M.%S.%n %p'), try_strptime(date_time, '%d-%b-%y')) AS date_time,
         amount, rep_month, repayment_type
  FROM repayments
),
pairs AS (
  SELECT l.customer_id, l.disb_date, l.tenure, l.loan_amount, l.loan_fee, l.due_date,
         r.date_time, r.amount, r.rep_month, r.repayment_type,
         CAST(CAST(r.date_time AS DATE) - l.disb_date AS INTEGER) AS days_to_repay,
         CAST(CAST(r.date_time AS DATE) - l.due_date AS INTEGER) AS days_to_due,
         CASE WHEN l.loan_amount > 0 AND l.loan_amount <= 500 THEN 'Small'
              WHEN l.loan_amount > 500 AND l.loan_amount <= 1000 THEN 'Medium'
              WHEN l.loan_amount > 1000 AND l.loan_amount <= 2000 THEN 'Large'
              WHEN l.loan_amount > 2000 AND l.loan_amount <= 3500 THEN 'Extra Large' END AS loan_size_category,
         CASE WHEN CAST(r.date_time AS DATE) - l.due_date <= -7 THEN 'Very Early (>7 days)'
              WHEN CAST(r.date_time AS DATE) - l.due_date <= -1 THEN 'Early (1-7 days)'
              WHEN CAST(r.date_time AS DATE) - l.due_date = 0 THEN 'On Time'
              WHEN CAST(r.date_time AS DATE) - l.due_date = 1 THEN 'Late (1 day)'
              WHEN CAST(r.date_time AS DATE) - l.due_date <= 7 THEN 'Late (2-7 days)'
              WHEN CAST(r.date_time AS DATE) - l.due_date > 7 THEN 'Very Late (>7 days)' END AS payment_category
  FROM clean_loans l LEFT JOIN clean_repayments r ON l.customer_id = r.customer_id
),
sized AS (
  SELECT *,
         CASE WHEN loan_size_category = 'Small' THEN 1 WHEN loan_size_category = 'Medium' THEN 2
              WHEN loan_size_category = 'Large' THEN 3 WHEN loan_size_category = 'Extra Large' THEN 4 END AS size_order
  FROM pairs
),
size_bands(loan_size_category, size_order) AS (
  VALUES ('Small', 1), ('Medium', 2), ('Large', 3), ('Extra Large', 4)
)
"""


def with_cleaned(body: str) -> str:
    """Prefix a DuckDB query with the cleaned tables and pairs as common table expressions."""
    return "WITH " + CLEANED_TABLES_SQL + "\n" + body


CLEAN_LOANS_SQL = with_cleaned("SELECT * FROM clean_loans")
CLEAN_REPAYMENTS_SQL = with_cleaned("SELECT * FROM clean_repayments")
CLEAN_REPAYMENTS_LOADER_SQL = with_cleaned("SELECT * FROM loader_repayments")
UNPARSED_REPAYMENT_TIMES_SQL = with_cleaned(
    "SELECT r.customer_id, r.date_time AS raw_date_time, r.amount, r.rep_month, r.repayment_type "
    "FROM repayments r WHERE coalesce("
    "try_strptime(CASE WHEN contains(r.date_time, '.000000000') "
    "THEN replace(replace(r.date_time, '.000000000', ''), '.', ':') ELSE r.date_time END, '%d-%b-%y %I:%M:%S %p'), "
    "try_strptime(CASE WHEN contains(r.date_time, '.000000000') "
    "THEN replace(replace(r.date_time, '.000000000', ''), '.', ':') ELSE r.date_time END, '%d-%b-%y')) IS NULL"
)


def sql_half_even(x: str) -> str:
    """DuckDB text rounding ``x`` to 2 places, ties to even on the scaled value."""
    return f"(round_even(CAST({x} AS DOUBLE) * 100, 0) / 100)"


def sql_half_away(x: str) -> str:
    """DuckDB text rounding ``x`` to 2 places, ties away from zero."""
    return f"(sign(CAST({x} AS DOUBLE)) * floor(abs(CAST({x} AS DOUBLE)) * 100 + 0.5) / 100)"
