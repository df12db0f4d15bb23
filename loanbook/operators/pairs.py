"""Loan-repayment pairs: every loan with every repayment of its customer.

The only link between loans and repayments is ``customer_id``, so a loan pairs
with all of its customer's payments (a many-to-many join).  Two forms exist:

* :func:`pair_by_customer` materialises one row per pair.  It is an inner
  equi-join plus the unmatched loans (a left anti join), so that the repayments
  of a busy customer can be dealt out to several tasks, each with all the loans.
* :func:`weighted_pairs` is what the aggregate analyses use.  Repayments are
  first reduced per (customer, payment day, type) with a map-side partial
  aggregate, and each joined row carries the number ``w`` of pairs it stands
  for.  A pooled account with a tenth of all payments collapses to a few
  hundred rows before the shuffle, and the join output per loan is bounded by
  its customer's distinct payment days rather than payments.

Both merge two shuffled sides, however small one is: a join that broadcasts a side forms
all pairs in the few tasks that read the other one.  Loans without a customer pair with
nothing, so they bypass the join, where they would all meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import bands as B
from loanbook.functions import expressions as X
from loanbook.operators.cleaning import with_cleaned

PAIR_COLUMNS = [
    "customer_id", "disb_date", "tenure", "loan_amount", "loan_fee", "due_date",
    "date_time", "amount", "rep_month", "repayment_type",
    "days_to_repay", "days_to_due", "loan_size_category", "payment_category",
]

_LOAN_KEYS = ["customer_id", "disb_date", "tenure", "loan_amount", "loan_fee", "due_date"]


#: A customer with more pairs is dealt out to several tasks.
PAIRS_PER_PART = 5_000_000


def busy_customers(loans: DataFrame, repayments: DataFrame, pairs: int = PAIRS_PER_PART) -> DataFrame:
    """Customers with more than ``pairs`` pairs, and in how many ``parts`` of about that size their pairs fall."""
    lent, paid = (t.groupBy("customer_id").agg(F.count(F.lit(1)).alias(n)) for t, n in ((loans, "lent"), (repayments, "paid")))
    parts = F.ceil(F.col("lent").cast("double") * F.col("paid") / pairs)
    return lent.join(paid, "customer_id").select("customer_id", parts.alias("parts")).where(F.col("parts") > 1)


def deal_out_pairs(loans: DataFrame, repayments: DataFrame, pairs: int = PAIRS_PER_PART) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``part``, dealt out by customer and part; rows that pair have both in common.

    Pairs are many more than the rows they come from.  Tasks sized by what they read, as adaptive
    execution would make them, are too few and too uneven for that, so their number is fixed here.
    """
    busy = F.broadcast(busy_customers(loans, repayments, pairs))
    part = F.when(F.col("parts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*repayments.columns), F.col("parts")))
    repayments = repayments.join(busy, "customer_id", "left").withColumn("part", part).drop("parts")
    every = F.sequence(F.lit(0).cast("bigint"), F.coalesce("parts", F.lit(1)) - 1)
    loans = loans.join(busy, "customer_id", "left").withColumn("part", F.explode(every)).drop("parts")
    spark = loans.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return loans.repartition(tasks, "customer_id", "part"), repayments.repartition(tasks, "customer_id", "part")


def pair_by_customer(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """One row per loan and repayment of an equal, non-NULL customer.

    A loan with no such repayment (a NULL customer included) gives one row with
    NULL repayment columns; repayments of customers without loans drop out.
    """
    rep = repayments.where(F.col("customer_id").isNotNull())
    lent, paid = deal_out_pairs(loans.where(F.col("customer_id").isNotNull()), rep)
    matched = lent.join(paid.hint("merge"), ["customer_id", "part"], "inner").drop("part")
    paying = rep.select("customer_id").distinct()
    unmatched = loans.where(F.col("customer_id").isNotNull()).join(paying, "customer_id", "left_anti")
    unmatched = unmatched.unionByName(loans.where(F.col("customer_id").isNull()))
    return matched.unionByName(unmatched, allowMissingColumns=True)


def with_day_offsets(pairs: DataFrame) -> DataFrame:
    """Whole calendar days from disbursement and from the due date to ``pay_date``.

    Negative means before; NULL when the payment time is NULL.
    """
    day = F.col("pay_date")
    return pairs.withColumns({
        "days_to_repay": F.datediff(day, F.col("disb_date")),
        "days_to_due": F.datediff(day, F.col("due_date")),
    })


def with_bands(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({
        "loan_size_category": B.band(F.col("loan_amount"), B.SIZE),
        "payment_category": B.band(F.col("days_to_due"), B.TIMING),
    })


def loan_pairs(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """The pair table behind every pair analysis, one row per pair.

    ``loans`` as from ``clean_loans``, ``repayments`` as from ``clean_repayments``.
    Adds ``days_to_repay``, ``days_to_due``, the ``SIZE`` band of the principal
    and the ``TIMING`` band of ``days_to_due``.
    """
    # What depends on one side only is worked out before the join, not for each pair.
    pairs = pair_by_customer(loans.select(*_LOAN_KEYS), repayments.withColumn("pay_date", F.to_date("date_time")))
    return with_bands(with_day_offsets(pairs)).select(*PAIR_COLUMNS)


def repayment_days(repayments: DataFrame) -> DataFrame:
    """Repayments reduced per (customer, payment day, type).

    ``n`` is the number of repayment rows, ``amount_sum`` the sum of their
    non-NULL amounts.  Rows without a customer can pair with nothing and are
    dropped before the shuffle.
    """
    return (
        repayments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("date_time").alias("pay_date"), "repayment_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"))
    )


def weighted_pairs(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Pairs grouped by loan and (payment day, type), with ``w`` pairs per row.

    Columns: the loan columns, ``pay_date``, ``repayment_type``, ``w``,
    ``amount_sum`` (the repaid amount of one copy of the row, NULL if none),
    ``days_to_repay``, ``days_to_due``, ``loan_size_category`` and
    ``payment_category``.  A loan without repayments has ``w = 1`` and NULL
    payment columns, exactly like its single pair.
    """
    days, loans = repayment_days(repayments), loans.select(*_LOAN_KEYS)
    joined = loans.where(F.col("customer_id").isNotNull()).join(days.hint("merge"), "customer_id", "left")
    joined = joined.unionByName(loans.where(F.col("customer_id").isNull()), allowMissingColumns=True)
    joined = joined.withColumns({
        "w": F.coalesce(F.col("n"), F.lit(1)).cast("bigint"),
        "days_to_repay": F.datediff(F.col("pay_date"), F.col("disb_date")),
        "days_to_due": F.datediff(F.col("pay_date"), F.col("due_date")),
    }).drop("n")
    return with_bands(joined)


#: What the analyses over all customers tell pairs apart by.
TERMS = ["tenure", "loan_amount", "loan_fee", "repayment_type", "days_to_repay", "days_to_due"]


def pair_totals(weighted: DataFrame) -> DataFrame:
    """Weighted pairs added up over customers and days: one row for each combination of ``TERMS``.

    Products, principals and day counts recur, so this is far smaller than the pairs, and
    analyses that don't ask for the customer find the same in it.
    """
    return with_bands(weighted.groupBy(*TERMS).agg(F.sum("w").alias("w"), F.sum("amount_sum").alias("amount_sum")))


def with_apr(pairs: DataFrame, year_days: int = 365) -> DataFrame:
    """Days actually held, effective annual rate and daily fee per pair.

    ``actual_days = tenure + days_to_due``; ``effective_apr = fee / principal x
    year_days / actual_days x 100``, NULL when undefined (no days, zero days,
    zero or missing principal, missing fee); ``daily_fee = fee / tenure``.
    """
    actual = F.col("tenure") + F.col("days_to_due")
    rate = F.try_divide(F.col("loan_fee"), F.col("loan_amount"))
    apr = F.try_divide(rate * float(year_days), actual.cast("double")) * 100.0
    return pairs.withColumns({
        "actual_days": actual,
        "effective_apr": F.when((actual != 0) & (F.col("loan_amount") != 0), apr),
        "daily_fee": F.try_divide(F.col("loan_fee"), F.col("tenure").cast("double")),
    })


def pair_apr(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per pair: the revenue inputs ``actual_days``, ``effective_apr`` and ``daily_fee``."""
    pairs = pair_by_customer(
        loans.select(*_LOAN_KEYS), repayments.select("customer_id", F.to_date("date_time").alias("pay_date"), "repayment_type")
    )
    out = with_apr(with_day_offsets(pairs))
    return out.select(
        "customer_id", "disb_date", "tenure", "loan_amount", "loan_fee", "repayment_type",
        "days_to_due", "actual_days", "effective_apr", "daily_fee",
    )


def pairs_in_day_range(pairs: DataFrame, low: int | None = None, high: int | None = None) -> DataFrame:
    """Pairs with a non-NULL ``days_to_due`` in the half-open range ``[low, high)``."""
    cond = X.present(F.col("days_to_due"))
    if low is not None:
        cond = cond & X.holds(F.col("days_to_due") >= F.lit(low))
    if high is not None:
        cond = cond & X.holds(F.col("days_to_due") < F.lit(high))
    return pairs.where(cond)


def manual_early_pairs(apr_pairs: DataFrame, kind: str = "Manual") -> DataFrame:
    """Early pairs of one payment type with days early and the fee given up.

    ``apr_pairs`` as from :func:`pair_apr`.  The type is matched exactly.
    """
    early = apr_pairs.where((F.col("repayment_type") == F.lit(kind)) & X.holds(F.col("days_to_due") < 0))
    return early.select(
        "customer_id", "disb_date", "tenure", "loan_amount", "loan_fee", "repayment_type",
        (-F.col("days_to_due")).alias("days_early"),
        "daily_fee",
        ((-F.col("days_to_due")) * F.col("daily_fee")).alias("forgone_fee"),
    )


# Reference SQL (DuckDB) for the tests, over the raw tables.
LOAN_PAIRS_SQL = with_cleaned("SELECT * FROM pairs")

PAIR_APR_SQL = with_cleaned("""
SELECT customer_id, disb_date, tenure, loan_amount, loan_fee, repayment_type, days_to_due,
       tenure + days_to_due AS actual_days,
       CASE WHEN tenure + days_to_due <> 0 AND loan_amount <> 0
            THEN loan_fee / loan_amount * 365 / (tenure + days_to_due) * 100 END AS effective_apr,
       loan_fee / tenure AS daily_fee
FROM pairs""")

PAIRS_IN_DAY_RANGE_SQL = with_cleaned("SELECT * FROM pairs WHERE days_to_due IS NOT NULL")

MANUAL_EARLY_PAIRS_SQL = with_cleaned("""
SELECT customer_id, disb_date, tenure, loan_amount, loan_fee, repayment_type, -days_to_due AS days_early,
       loan_fee / tenure AS daily_fee, -days_to_due * (loan_fee / tenure) AS forgone_fee
FROM pairs WHERE repayment_type = 'Manual' AND days_to_due < 0""")
