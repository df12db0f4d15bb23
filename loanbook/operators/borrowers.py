"""Borrower-level view: what each borrower took and what they paid back.

Loans and repayments are reduced per customer separately (partial aggregation
on the map side, so a pooled account that holds a third of all rows becomes a
single row per task before the shuffle) and then joined on ``customer_id``.
Both sides arrive hash-partitioned on that key, so the join adds no shuffle of
its own, and each side contributes exactly one row per customer: no pairs are
formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.operators.cleaning import with_cleaned

AUTOMATIC = "Automatic"


def customer_repayment_profile(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per borrower (a non-NULL customer with at least one loan): loans, payments and repaid share.

    ``loans`` as from ``clean_loans``, ``repayments`` as from
    ``clean_repayments``.  Columns: ``customer_id``, ``loans``,
    ``total_principal``, ``total_fees``, ``payments`` (repayment rows, 0 when
    none), ``total_repaid`` (0 when none), ``automatic_share`` (share of payment
    rows of the exact type ``Automatic``; NULL without payments) and
    ``repaid_ratio`` (total repaid over principal plus fees; NULL when that is
    zero or unknown).  Sums skip NULL amounts.
    """
    taken = (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("loan_amount").alias("total_principal"),
            F.sum("loan_fee").alias("total_fees"),
        )
    )
    paid = (
        repayments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("repaid"),
            F.count(F.when(X.is_exactly(F.col("repayment_type"), AUTOMATIC), F.lit(1))).alias("automatic"),
        )
    )
    joined = taken.join(paid, "customer_id", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    repaid = F.coalesce(F.col("repaid"), F.lit(0.0))
    owed = F.col("total_principal") + F.col("total_fees")
    return joined.select(
        "customer_id",
        "loans",
        "total_principal",
        "total_fees",
        payments.alias("payments"),
        repaid.alias("total_repaid"),
        X.ratio(F.col("automatic"), F.col("payments")).alias("automatic_share"),
        X.ratio(repaid, owed).alias("repaid_ratio"),
    )


def borrowing_chains(loans: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Each unbroken run of a borrower's loans: how long it lasted and what it cost.

    ``loans`` as from ``clean_loans``.  A loan goes on with a run if it is taken at most
    ``max_gap_days`` after the latest due date of the loans before it.  A loan without a
    customer is a run of its own.  Loans are first reduced to one row per customer and day,
    so the windows see no more rows than there are days.
    """
    def facts(since, until, n, amount, fee):
        return [
            since.alias("first_disb_date"), until.alias("last_due_date"), F.datediff(until, since).alias("days"), n.alias("loan_count"),
            F.coalesce(amount, F.lit(0)).cast("double").alias("total_amount"), F.coalesce(fee, F.lit(0)).cast("double").alias("total_fee"),
        ]

    amount, fee = X.money(F.col("loan_amount")), X.money(F.col("loan_fee"))
    days = loans.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "disb_date").agg(
        F.max("due_date").alias("due"), F.count(F.lit(1)).alias("n"), F.sum(amount).alias("amount"), F.sum(fee).alias("fee")
    )
    by_day = Window.partitionBy("customer_id").orderBy("disb_date")
    latest_due = F.max("due").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("starts", F.coalesce(F.datediff("disb_date", latest_due) > max_gap_days, F.lit(True)).cast("int"))
    chains = starts.withColumn("chain", F.sum("starts").over(by_day)).groupBy("customer_id", "chain")
    found = chains.agg(*facts(F.min("disb_date"), F.max("due"), F.sum("n"), F.sum("amount"), F.sum("fee"))).drop("chain")
    nobody = loans.where(F.col("customer_id").isNull())
    return found.unionByName(nobody.select("customer_id", *facts(F.col("disb_date"), F.col("due_date"), F.lit(1).cast("bigint"), amount, fee)))


# Reference SQL (DuckDB) for the tests, over the raw tables.
CUSTOMER_REPAYMENT_PROFILE_SQL = with_cleaned("""
SELECT l.customer_id, l.loans, l.total_principal, l.total_fees,
       coalesce(r.payments, 0) AS payments, coalesce(r.repaid, 0.0) AS total_repaid,
       CAST(r.automatic AS DOUBLE) / NULLIF(r.payments, 0) AS automatic_share,
       coalesce(r.repaid, 0.0) / NULLIF(l.total_principal + l.total_fees, 0) AS repaid_ratio
FROM (SELECT customer_id, COUNT(*) AS loans, SUM(loan_amount) AS total_principal, SUM(loan_fee) AS total_fees
      FROM clean_loans WHERE customer_id IS NOT NULL GROUP BY customer_id) l
LEFT JOIN (SELECT customer_id, COUNT(*) AS payments, SUM(amount) AS repaid,
                  COUNT(*) FILTER (WHERE repayment_type = 'Automatic') AS automatic
           FROM clean_repayments WHERE customer_id IS NOT NULL GROUP BY customer_id) r
  ON r.customer_id = l.customer_id""")


# A loan starts a chain if none of the customer's earlier loans reaches up to it.
BORROWING_CHAINS_SQL = with_cleaned("""
, starts AS (
  SELECT DISTINCT customer_id, disb_date FROM clean_loans l
  WHERE NOT EXISTS (SELECT 1 FROM clean_loans x WHERE x.customer_id = l.customer_id AND x.disb_date < l.disb_date AND l.disb_date - x.due_date <= 7)),
placed AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN row_number() OVER () END AS own,
         (SELECT max(disb_date) FROM starts s WHERE s.customer_id = l.customer_id AND s.disb_date <= l.disb_date) AS chain
  FROM clean_loans l)
SELECT customer_id, min(disb_date) AS first_disb_date, max(due_date) AS last_due_date, (max(due_date) - min(disb_date))::INTEGER AS days,
       count(*) AS loan_count, round(coalesce(sum(loan_amount), 0), 2) AS total_amount, round(coalesce(sum(loan_fee), 0), 2) AS total_fee
FROM placed GROUP BY customer_id, own, chain""")
