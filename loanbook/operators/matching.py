"""Matching the exported tables with the lender's ledger, row by row.

Equal rows are numbered on either side, and the first goes with the first, the second with
the second, so that copies are matched one to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.operators.cleaning import with_cleaned

TERMS = ["customer_id", "disb_date", "due_date", "principal_cents", "fee_cents"]


def loan_account_match(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every exported loan with its ledger account, and the loans and accounts left over.

    ``loans`` as from ``clean_loans``.  A loan and an account are equal if customer (none
    included), both days, principal and fee are; a missing amount equals nothing.  The k-th
    of equal loans goes with the account of the k-th smallest id.
    """
    cents = [(X.money(F.col(c)) * 100).cast("bigint").alias(name) for c, name in (("loan_amount", "principal_cents"), ("loan_fee", "fee_cents"))]
    exported = loans.select("customer_id", "disb_date", "due_date", *cents, F.lit(None).cast("bigint").alias("loan_id"))
    booked = accounts.select(
        "customer_id", F.col("disbursed_on").alias("disb_date"), F.col("due_on").alias("due_date"), "principal_cents", "fee_cents", "loan_id"
    )
    complete = F.col("principal_cents").isNotNull() & F.col("fee_cents").isNotNull()
    rows = exported.where(complete).withColumn("exported", F.lit(True)).unionByName(booked.withColumn("exported", F.lit(False)))
    copy = F.row_number().over(Window.partitionBy(*TERMS, "exported").orderBy("loan_id"))
    matched = rows.withColumn("copy", copy).groupBy(*TERMS, "copy").agg(
        F.max("loan_id").alias("loan_id"), F.bool_or("exported").alias("loan"), F.bool_or(~F.col("exported")).alias("account")
    )
    outcome = F.when(F.col("loan") & F.col("account"), "matched").when(F.col("loan"), "loan only").otherwise("account only")
    found = matched.select(*TERMS, "loan_id", outcome.alias("outcome")).unionByName(exported.where(~complete).withColumn("outcome", F.lit("loan only")))
    return found.select(
        "customer_id", "disb_date", F.datediff("due_date", "disb_date").alias("tenure"), "principal_cents", "fee_cents", "loan_id", "outcome"
    )


# Reference SQL (DuckDB) for the tests: a full join of the numbered rows.
LOAN_ACCOUNT_MATCH_SQL = with_cleaned("""
, l AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, disb_date, due_date, p, f) AS k
  FROM (SELECT customer_id, disb_date, due_date, round(loan_amount * 100)::BIGINT AS p, round(loan_fee * 100)::BIGINT AS f FROM clean_loans)),
a AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, disbursed_on, due_on, principal_cents, fee_cents ORDER BY loan_id) AS k
  FROM loan_accounts)
SELECT coalesce(l.customer_id, a.customer_id) AS customer_id, coalesce(disb_date, disbursed_on) AS disb_date,
       (coalesce(due_date, due_on) - coalesce(disb_date, disbursed_on))::INTEGER AS tenure,
       coalesce(p, principal_cents) AS principal_cents, coalesce(f, fee_cents) AS fee_cents, loan_id,
       CASE WHEN loan_id IS NULL THEN 'loan only' WHEN l.k IS NULL THEN 'account only' ELSE 'matched' END AS outcome
FROM l FULL JOIN a ON coalesce(l.customer_id, -1) = coalesce(a.customer_id, -1) AND disb_date = disbursed_on AND due_date = due_on
  AND p = principal_cents AND f = fee_cents AND l.k = a.k""")
