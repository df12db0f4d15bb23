"""Loan-level figures from the lender's ledger, whose payments name the loan they pay.

Payments are summed per loan and day, or month, before anything else, so a loan with
very many entries reaches later steps as one row per day at most.  Payments that name
no loan, or one that is not in the ledger, belong to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X


def loan_set_off(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Each loan against its payments: what was owed and paid, the balance, and the day from which it stayed settled.

    ``settled_on`` is the first day at whose end, and at the end of every later one, the
    total paid covers what is owed; a payment taken back later settles nothing.
    """
    days = payments.where(F.col("loan_id").isNotNull()).groupBy("loan_id", "paid_on").agg(F.sum("amount_cents").alias("cents"))
    by_day = Window.partitionBy("loan_id").orderBy("paid_on")
    totals = days.withColumn("total", F.sum("cents").over(by_day))
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    totals = totals.withColumn("least_from_here", F.min("total").over(onward))
    owed = F.col("principal_cents") + F.col("fee_cents")
    loans = accounts.select("loan_id", "customer_id", "due_on", owed.alias("owed_cents")).join(totals, "loan_id", "left")
    settled = F.when(F.col("least_from_here") >= F.col("owed_cents"), F.col("paid_on"))
    return (
        loans.groupBy("loan_id", "customer_id", "due_on", "owed_cents")
        .agg(F.coalesce(F.sum("cents"), F.lit(0)).alias("paid_cents"), F.min(settled).alias("settled_on"))
        .select(
            "loan_id", "customer_id", "due_on", "owed_cents", "paid_cents",
            (F.col("owed_cents") - F.col("paid_cents")).alias("balance_cents"),
            "settled_on", F.datediff("settled_on", "due_on").alias("days_from_due"),
        )
    )


def collection_curves(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month of disbursement, what had been collected by the end of each month since, up to that of the latest payment."""
    cohort = F.trunc("disbursed_on", "month").alias("cohort_month")
    loans = accounts.select("loan_id", cohort, (F.col("principal_cents") + F.col("fee_cents")).alias("owed"))
    months = payments.groupBy("loan_id", F.trunc("paid_on", "month").alias("month")).agg(F.sum("amount_cents").alias("cents"))
    latest = months.agg(F.max("month").alias("latest"))

    def since(month):
        return F.greatest(F.months_between(month, "cohort_month").cast("int"), F.lit(0))

    paid = months.join(loans, "loan_id").groupBy("cohort_month", since("month").alias("months_since")).agg(F.sum("cents").alias("cents"))
    cohorts = loans.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("loan_count"), F.sum("owed").alias("owed_cents"))
    # One row with the latest month, for a few cohorts.
    grid = cohorts.withColumn("latest", latest.scalar()).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), F.coalesce(since("latest"), F.lit(0)))).alias("months_since"), "loan_count", "owed_cents"
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    collected = F.coalesce(F.sum("cents").over(so_far), F.lit(0))
    return grid.join(paid, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "loan_count", "owed_cents", collected.alias("collected_cents"),
        X.percent(collected, F.col("owed_cents")).alias("collected_pct"),
    )


def settlement_curve(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per tenure, the share of loans still unsettled after each day on which some settle (Kaplan-Meier estimate).

    A loan that is still open counts as at risk up to the day of the latest payment of all.
    Loans are counted per tenure and day first, so the running figures are over days.
    """
    settled = loan_set_off(accounts, payments).select("loan_id", "settled_on").join(
        accounts.where(F.col("principal_cents") + F.col("fee_cents") > 0).select("loan_id", "disbursed_on", "due_on"), "loan_id"
    )
    # One row with the day of the latest payment.
    seen_until = payments.agg(F.max("paid_on")).scalar()
    days = settled.groupBy(
        F.datediff("due_on", "disbursed_on").alias("tenure"),
        F.datediff(F.coalesce("settled_on", seen_until), F.col("disbursed_on")).alias("day"),
    ).agg(F.count("settled_on").alias("settled_count"), F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("tenure").orderBy("day")
    onward = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("at_risk", F.sum("n").over(onward)).where("settled_count > 0")
    stay_open = 1 - F.col("settled_count") / F.col("at_risk")
    return at_risk.select("tenure", "day", "at_risk", "settled_count", F.product(stay_open).over(by_day).alias("open_share"))


def bounced_payments(payments: DataFrame) -> DataFrame:
    """Each entry that takes money back with the payment behind it: the latest of the same loan and amount still free.

    Payments and entries of one loan and amount are like opening and closing brackets.  The
    depth after a payment, and before an entry, tells which belong together: an entry takes
    the payment of its depth that comes right before it, if there is one.
    """
    known = payments.where("loan_id IS NOT NULL AND amount_cents <> 0").select(
        "loan_id", "amount_cents", "paid_on", (F.col("amount_cents") < 0).alias("back"), F.abs("amount_cents").alias("size")
    )
    in_order = Window.partitionBy("loan_id", "size").orderBy("paid_on", "back")
    depth = F.sum(F.when(F.col("back"), -1).otherwise(1)).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = known.withColumns({"place": F.row_number().over(in_order), "depth": depth + F.col("back").cast("int")})
    same = Window.partitionBy("loan_id", "size", "depth").orderBy("place")
    behind = F.when(~F.lag("back").over(same), F.lag("paid_on").over(same))
    found = placed.withColumn("behind", behind).where("back").select("loan_id", "amount_cents", F.col("paid_on").alias("taken_back_on"), "behind")
    nameless = payments.where("loan_id IS NULL AND amount_cents < 0").select(
        "loan_id", "amount_cents", F.col("paid_on").alias("taken_back_on"), F.lit(None).cast("date").alias("behind")
    )
    return found.unionByName(nameless).select(
        "loan_id", "amount_cents", "taken_back_on", F.col("behind").alias("paid_on"), F.datediff("taken_back_on", "behind").alias("days_held")
    )


OUTCOMES = ["booked", "no loan id", "unknown loan id"]


def payments_without_loan(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """The payments that name no loan, or one that is not in the ledger, as they are."""
    unknown = payments.where("loan_id IS NOT NULL").join(accounts.select("loan_id"), "loan_id", "left_anti")
    return payments.where("loan_id IS NULL").unionByName(unknown)


def payment_outcomes(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Number and amount of the payments that are booked to a loan, name none, or name an unknown one; always three rows."""
    sums = payments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents"))
    marked = sums.join(accounts.select("loan_id", F.lit(True).alias("known")), "loan_id", "left")
    outcome = F.when(F.col("known"), OUTCOMES[0]).when(F.col("loan_id").isNull(), OUTCOMES[1]).otherwise(OUTCOMES[2])
    counted = [F.coalesce(F.sum(F.when(outcome == o, F.col(c))), F.lit(0)) for o in OUTCOMES for c in ("n", "cents")]
    rows = [F.struct(F.lit(o).alias("outcome"), counted[2 * i].alias("payment_count"), counted[2 * i + 1].alias("amount_cents")) for i, o in enumerate(OUTCOMES)]
    return marked.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


# Reference SQL (DuckDB) for the tests, over the raw tables.
LOAN_SET_OFF_SQL = """
WITH ends AS (
  SELECT a.loan_id, d.paid_on, (SELECT sum(amount_cents) FROM loan_payments p WHERE p.loan_id = a.loan_id AND p.paid_on <= d.paid_on)
           >= a.principal_cents + a.fee_cents AS covered
  FROM loan_accounts a JOIN (SELECT DISTINCT loan_id, paid_on FROM loan_payments) d USING (loan_id)),
settled AS (
  SELECT loan_id, min(paid_on) AS settled_on FROM ends e
  WHERE paid_on > coalesce((SELECT max(paid_on) FROM ends x WHERE x.loan_id = e.loan_id AND NOT covered), DATE '1900-01-01') GROUP BY loan_id),
paid AS (SELECT loan_id, sum(amount_cents) AS cents FROM loan_payments GROUP BY loan_id)
SELECT loan_id, customer_id, due_on, principal_cents + fee_cents AS owed_cents, coalesce(cents, 0) AS paid_cents,
       principal_cents + fee_cents - coalesce(cents, 0) AS balance_cents, settled_on, settled_on - due_on AS days_from_due
FROM loan_accounts LEFT JOIN paid USING (loan_id) LEFT JOIN settled USING (loan_id)"""

COLLECTION_CURVES_SQL = """
WITH loans AS (SELECT *, date_trunc('month', disbursed_on)::DATE AS cohort_month FROM loan_accounts),
cohorts AS (SELECT cohort_month, count(*) AS loan_count, sum(principal_cents + fee_cents) AS owed_cents FROM loans GROUP BY 1),
grid AS (
  SELECT *, unnest(range(0, greatest(0, coalesce(date_diff('month', cohort_month, (SELECT max(paid_on) FROM loan_payments)), 0)) + 1)) AS months_since
  FROM cohorts),
sums AS (
  SELECT g.cohort_month, g.months_since, g.loan_count, g.owed_cents, coalesce((
    SELECT sum(amount_cents) FROM loan_payments p JOIN loans l USING (loan_id)
    WHERE l.cohort_month = g.cohort_month AND p.paid_on < g.cohort_month + to_months(CAST(g.months_since + 1 AS INTEGER))), 0) AS collected_cents
  FROM grid g)
SELECT *, collected_cents / nullif(owed_cents, 0) * 100 AS collected_pct FROM sums"""


SETTLEMENT_CURVE_SQL = f"""
WITH set_off AS ({LOAN_SET_OFF_SQL}),
loans AS (
  SELECT a.due_on - disbursed_on AS tenure, settled_on IS NOT NULL AS settled,
         coalesce(settled_on, (SELECT max(paid_on) FROM loan_payments)) - disbursed_on AS day
  FROM loan_accounts a JOIN set_off USING (loan_id) WHERE owed_cents > 0),
steps AS (
  SELECT tenure, day, (SELECT count(*) FROM loans x WHERE x.tenure = l.tenure AND x.day >= l.day) AS at_risk, count(*) AS settled_count
  FROM loans l WHERE settled GROUP BY tenure, day)
SELECT *, (SELECT product(1 - x.settled_count / x.at_risk) FROM steps x WHERE x.tenure = s.tenure AND x.day <= s.day) AS open_share FROM steps s"""

PAYMENT_OUTCOMES_SQL = """
WITH marked AS (
  SELECT amount_cents, CASE WHEN loan_id IS NULL THEN 'no loan id' WHEN loan_id IN (SELECT loan_id FROM loan_accounts) THEN 'booked' ELSE 'unknown loan id' END AS outcome
  FROM loan_payments)
SELECT o.outcome, count(amount_cents) AS payment_count, coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents
FROM (VALUES ('booked'), ('no loan id'), ('unknown loan id')) AS o(outcome) LEFT JOIN marked USING (outcome) GROUP BY o.outcome"""
