"""Outstanding-risk figures: each customer's repaid total set against each loan.

Both sides are reduced before the join: loans to one row per loan key with its
copy count ``k``, repayments to one row per customer.  The join is then
one-to-at-most-one, so a hot customer cannot skew it, and the result equals
summing over the fanned-out pairs (each copy of a key sees the full total).

Money is summed and compared in decimals, so a loan paid to the cent is settled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.operators.cleaning import sql_half_away, with_cleaned

LOAN_KEY = ["customer_id", "loan_amount", "loan_fee", "disb_date"]


def loan_balances(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per distinct (customer, principal, fee, date): ``k`` x the customer's repaid total.

    NULLs in the key form their own values; a key without a customer, or whose
    customer never paid, has 0.
    """
    keys = loans.groupBy(*LOAN_KEY).agg(F.count(F.lit(1)).alias("k"))
    paid = (
        repayments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(X.money(F.col("amount"))).alias("paid"))
    )
    out = keys.join(paid, "customer_id", "left")
    return out.select(
        *LOAN_KEY, (F.col("k") * F.coalesce(F.col("paid"), F.lit(0))).cast("double").alias("total_repaid")
    )


def underpaid_balances(balances: DataFrame) -> DataFrame:
    """Keys whose repaid total is below principal plus fee, with principal minus repaid."""
    amount, fee, repaid = (X.money(F.col(c)) for c in ("loan_amount", "loan_fee", "total_repaid"))
    return balances.where(repaid < amount + fee).withColumn("outstanding", (amount - repaid).cast("double"))


def outstanding_summary(underpaid: DataFrame) -> DataFrame:
    """One row: underpaid keys, total and mean outstanding (half away from zero)."""
    return underpaid.agg(
        F.count(F.lit(1)).alias("outstanding_loans"),
        X.round_half_away(F.sum("outstanding")).alias("total_outstanding_amount"),
        X.round_half_away(F.avg("outstanding")).alias("avg_outstanding_per_loan"),
    )


def oldest_first_set_off(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """What each loan gets when a customer's repayments pay off their loans one after another, oldest first.

    ``loans`` as from ``clean_loans``; copies are separate loans.  Of loans of one day, those
    with the shorter tenure, then the smaller principal and fee come first, NULLs before all.
    A loan is covered by the part of the customer's fund that lies between what the loans
    before it owe and what they owe together with it.  Missing amounts count as 0, and so do
    a negative debt and a negative fund.  Loans without a customer get nothing.

    What earlier days owe is summed from one row per customer and day, so a customer with
    very many loans is dealt out by day.
    """
    zero = F.lit(0).cast("decimal(18,2)")

    def amount(c: str):
        return F.coalesce(X.money(F.col(c)), zero)

    columns = ["customer_id", "disb_date", "tenure", "loan_amount", "loan_fee"]
    debts = loans.select(*columns, F.greatest(amount("loan_amount") + amount("loan_fee"), zero).alias("owed"))
    known = debts.where(F.col("customer_id").isNotNull())
    funds = repayments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.sum(X.money(F.col("amount"))).alias("fund"))
    earlier = Window.partitionBy("customer_id").orderBy("disb_date").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy("customer_id", "disb_date").agg(F.sum("owed").alias("day_owed"))
    days = days.withColumn("earlier", F.coalesce(F.sum("day_owed").over(earlier), zero)).join(funds, "customer_id", "left")
    left = days.select("customer_id", "disb_date", (F.coalesce("fund", zero) - F.col("earlier")).alias("left"))
    so_far = Window.partitionBy("customer_id", "disb_date").orderBy("tenure", "loan_amount", "loan_fee").rowsBetween(Window.unboundedPreceding, 0)
    placed = known.withColumn("with_own", F.sum("owed").over(so_far)).join(left, ["customer_id", "disb_date"])
    rest = F.col("left") - F.col("with_own") + F.col("owed")
    covered = placed.select(*columns, "owed", F.greatest(F.least("owed", rest), zero).alias("covered")).unionByName(
        debts.where(F.col("customer_id").isNull()).withColumn("covered", zero)
    )
    return covered.select(
        *columns, F.col("owed").cast("double").alias("owed"), F.col("covered").cast("double").alias("covered"),
        (F.col("owed") - F.col("covered")).cast("double").alias("outstanding"),
    )


# Reference SQL (DuckDB) for the tests: each loan looks up what its customer has paid.
_BALANCES_SQL = """
, balances AS (
  SELECT k.* EXCLUDE (n), (n * coalesce((SELECT sum(p.amount::DECIMAL(18, 2)) FROM repayments p WHERE p.customer_id = k.customer_id), 0))::DOUBLE AS total_repaid
  FROM (SELECT customer_id, loan_amount, loan_fee, disb_date, count(*) AS n FROM clean_loans GROUP BY ALL) k),
underpaid AS (
  SELECT *, loan_amount - total_repaid AS outstanding FROM balances
  WHERE total_repaid::DECIMAL(18, 2) < loan_amount::DECIMAL(18, 2) + loan_fee::DECIMAL(18, 2))
"""
LOAN_BALANCES_SQL = with_cleaned(_BALANCES_SQL + "SELECT * FROM balances")
UNDERPAID_BALANCES_SQL = with_cleaned(_BALANCES_SQL + "SELECT * FROM underpaid")
OUTSTANDING_SUMMARY_SQL = with_cleaned(
    f"""{_BALANCES_SQL}
SELECT count(*) AS outstanding_loans, {sql_half_away('sum(outstanding)')} AS total_outstanding_amount,
       {sql_half_away('avg(outstanding)')} AS avg_outstanding_per_loan
FROM underpaid"""
)

# One row per loan: what all loans before it owe is added up from the loans themselves.
OLDEST_FIRST_SET_OFF_SQL = with_cleaned("""
, debts AS (
  SELECT customer_id, disb_date, tenure, loan_amount, loan_fee,
         greatest(0, coalesce(loan_amount, 0)::DECIMAL(18, 2) + coalesce(loan_fee, 0)::DECIMAL(18, 2)) AS owed,
         row_number() OVER (ORDER BY disb_date, tenure, loan_amount NULLS FIRST, loan_fee NULLS FIRST) AS place
  FROM clean_loans),
running AS (SELECT *, sum(owed) OVER (PARTITION BY customer_id ORDER BY place) - owed AS before FROM debts),
funds AS (SELECT customer_id, sum(amount::DECIMAL(18, 2)) AS fund FROM repayments GROUP BY customer_id),
covered AS (SELECT r.*, greatest(0, least(owed, coalesce(fund, 0) - before)) AS covered FROM running r LEFT JOIN funds f ON f.customer_id = r.customer_id)
SELECT customer_id, disb_date, tenure, loan_amount, loan_fee, owed::DOUBLE AS owed, covered::DOUBLE AS covered,
       (owed - covered)::DOUBLE AS outstanding
FROM covered""")
