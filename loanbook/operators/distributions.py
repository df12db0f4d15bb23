"""Distribution tables: equal-width histograms and scatter densities over pairs.

A histogram first counts pairs per distinct value (a partial aggregation, so a
task shuffles one row per value it saw).  The bounds are two scalar subqueries
(``min``/``max``) over those counts, and bins are assigned with the exact edge
formula; both read the same shuffle, so the input is evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import aggregates as A
from loanbook.functions import expressions as X
from loanbook.operators.cleaning import with_cleaned
from loanbook.operators.pairs import with_apr


def _edge(lo: Column, hi: Column, k: Column, bins: int) -> Column:
    return lo + k.cast("double") * (hi - lo) / float(bins)


def histogram(values: DataFrame, value: Column, weight: Column, bins: int) -> DataFrame:
    """Equal-width histogram of the non-NULL ``value`` with ``weight`` rows per input row.

    ``lo``/``hi`` are the least and greatest value (``value -/+ 0.5`` when equal;
    0 and 1 without values).  Edge k is ``lo + k * (hi - lo) / bins``; bin i holds
    ``edge(i-1) <= v < edge(i)``, the last bin also ``v = hi``.  Always ``bins``
    rows; empty bins count 0.
    """
    vals = values.select(value.cast("double").alias("v"), weight.cast("bigint").alias("n")).where(
        X.present(F.col("v"), float("-inf"))
    )
    # Counts per distinct value feed both the bounds and the bins, so the
    # input (a pair join) is evaluated once and its shuffle is reused.
    # The test on the counts makes both need the same columns; without it they would not share one shuffle.
    by_value = vals.groupBy("v").agg(F.sum("n").alias("n")).where(F.col("n") > 0)
    stats = by_value.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.select(
        F.when(F.col("lo").isNull(), F.lit(0.0))
        .when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5)
        .otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi").isNull(), F.lit(1.0))
        .when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5)
        .otherwise(F.col("hi")).alias("hi"),
    )
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()

    v = F.col("v")
    guess = F.floor((v - lo) / (hi - lo) * float(bins)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    exact = (
        F.when(v < _edge(lo, hi, guess - 1, bins), guess - 1)
        .when((guess < bins) & (v >= _edge(lo, hi, guess, bins)), guess + 1)
        .otherwise(guess)
    )
    counts = by_value.groupBy(exact.alias("bin")).agg(F.sum("n").alias("pair_count"))
    spark = values.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        _edge(lo, hi, F.col("bin") - 1, bins).alias("lower"),
        _edge(lo, hi, F.col("bin"), bins).alias("upper"),
    )
    out = frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint").alias("pair_count")
    )
    return out.orderBy("bin")


def days_to_repay_histogram(wp: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of days from disbursement to payment over all dated pairs."""
    return histogram(wp, F.col("days_to_repay"), F.col(A.W), bins)


def early_days_histogram(
    wp: DataFrame, tenure: int = 30, low: float = -60, high: float = 0, bins: int = 30
) -> DataFrame:
    """Histogram of how early one product's early payments came, clipped to ``[low, high]``."""
    df = wp.where((F.col("tenure") == tenure) & X.holds(F.col("days_to_due") < 0))
    return histogram(df, X.clip(F.col("days_to_due"), low, high), F.col(A.W), bins)


def apr_histogram(wp: DataFrame, low: float = 0, high: float = 200, bins: int = 50) -> DataFrame:
    """Histogram of the effective annual rate clipped to ``[low, high]``.

    A same-day payment of a loan with positive fee and principal has an
    unbounded rate and counts as ``high``; other undefined rates are left out.
    """
    df = with_apr(wp)
    unbounded = (F.col("actual_days") == 0) & (F.col("loan_fee") > 0) & (F.col("loan_amount") > 0)
    value = F.when(unbounded, F.lit(float(high))).otherwise(X.clip(F.col("effective_apr"), low, high))
    return histogram(df, value, F.col(A.W), bins)


def amount_timing_density(wp: DataFrame) -> DataFrame:
    """Pairs per principal, days relative to due and automatic flag (dated pairs only)."""
    return (
        wp.where(X.present(F.col("days_to_due")))
        .groupBy(
            "loan_amount", "days_to_due",
            X.is_exactly(F.col("repayment_type"), "Automatic").alias("is_automatic"),
        )
        .agg(A.wcount().alias("pair_count"))
    )


def early_amount_density(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """For one product, early pairs per principal and days before due."""
    return (
        wp.where((F.col("tenure") == tenure) & X.holds(F.col("days_to_due") < 0))
        .groupBy("loan_amount", "days_to_due")
        .agg(A.wcount().alias("pair_count"))
    )


def timing_fee_density(wp: DataFrame) -> DataFrame:
    """Pairs per days relative to due and loan fee (dated pairs only)."""
    return (
        wp.where(X.present(F.col("days_to_due")))
        .groupBy("days_to_due", "loan_fee")
        .agg(A.wcount().alias("pair_count"))
    )


# Quantiles of days to repayment: fraction (numerator, denominator) and output column.
LAG_QUANTILES = [
    ((1, 4), "q1_days_to_repay"),
    ((1, 2), "median_days_to_repay"),
    ((3, 4), "q3_days_to_repay"),
    ((9, 10), "p90_days_to_repay"),
]


def repayment_lag_quantiles(wp: DataFrame) -> DataFrame:
    """Per tenure, exact quantiles of days from disbursement to payment over all dated pairs.

    A quantile p is the least value whose share of pairs at or below it is at
    least p (``PERCENTILE_DISC``).  Pairs are first counted per (tenure, day
    value) with a partial aggregation; the running counts then come from a
    window per tenure.  A tenure's window holds one row per distinct day value,
    which the calendar span of the data bounds, not the number of pairs, so no
    task ever holds a tenure's pairs.  The comparison ``cum * den >= total *
    num`` is exact integer arithmetic.
    """
    days = F.col("days_to_repay")
    counts = (
        wp.where(X.present(days))
        .groupBy("tenure", days.alias("d"))
        .agg(A.wcount().alias("n"))
    )
    by_tenure = Window.partitionBy("tenure")
    running = by_tenure.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({
        "cum": F.sum("n").over(running),
        "total": F.sum("n").over(by_tenure),
    })
    quantiles = [
        F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col("d"))).alias(name)
        for (num, den), name in LAG_QUANTILES
    ]
    return (
        counts.groupBy("tenure")
        .agg(
            F.sum("n").alias("dated_pairs"),
            F.min("d").alias("min_days_to_repay"),
            *quantiles,
            F.max("d").alias("max_days_to_repay"),
        )
        .orderBy("tenure")
    )


# Reference SQL (DuckDB) for the tests: histograms by testing every value
# against every bin's edges, over the plain pair table.
def _histogram_sql(values: str, bins: int) -> str:
    return with_cleaned(f""",
v AS ({values}),
s AS (SELECT CASE WHEN min(v) IS NULL THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN max(v) IS NULL THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + CAST(i - 1 AS DOUBLE) * (hi - lo) / {bins} AS lower,
             lo + CAST(i AS DOUBLE) * (hi - lo) / {bins} AS upper
      FROM s, range(1, {bins + 1}) t(i))
SELECT b.bin, b.lower, b.upper, COUNT(v.v) AS pair_count
FROM b LEFT JOIN v ON v.v >= b.lower AND (v.v < b.upper OR b.bin = {bins})
GROUP BY b.bin, b.lower, b.upper""")


DAYS_TO_REPAY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(days_to_repay AS DOUBLE) AS v FROM pairs WHERE days_to_repay IS NOT NULL", 30
)

EARLY_DAYS_HISTOGRAM_SQL = _histogram_sql(
    "SELECT CAST(greatest(days_to_due, -60) AS DOUBLE) AS v FROM pairs WHERE tenure = 30 AND days_to_due < 0", 30
)

APR_HISTOGRAM_SQL = _histogram_sql(
    """SELECT CASE WHEN tenure + days_to_due = 0 AND loan_fee > 0 AND loan_amount > 0 THEN 200.0
                 ELSE least(greatest(loan_fee / loan_amount * 365 / (tenure + days_to_due) * 100, 0.0), 200.0) END AS v
       FROM pairs
       WHERE (tenure + days_to_due = 0 AND loan_fee > 0 AND loan_amount > 0)
          OR (tenure + days_to_due <> 0 AND loan_amount <> 0 AND loan_fee IS NOT NULL)""",
    50,
)

AMOUNT_TIMING_DENSITY_SQL = with_cleaned("""
SELECT loan_amount, days_to_due, coalesce(repayment_type = 'Automatic', false) AS is_automatic, COUNT(*) AS pair_count
FROM pairs WHERE days_to_due IS NOT NULL GROUP BY 1, 2, 3""")

EARLY_AMOUNT_DENSITY_SQL = with_cleaned("""
SELECT loan_amount, days_to_due, COUNT(*) AS pair_count
FROM pairs WHERE tenure = 30 AND days_to_due < 0 GROUP BY 1, 2""")

TIMING_FEE_DENSITY_SQL = with_cleaned("""
SELECT days_to_due, loan_fee, COUNT(*) AS pair_count FROM pairs WHERE days_to_due IS NOT NULL GROUP BY 1, 2""")

REPAYMENT_LAG_QUANTILES_SQL = with_cleaned(""",
c AS (SELECT tenure, days_to_repay AS d,
             cume_dist() OVER (PARTITION BY tenure ORDER BY days_to_repay) AS share
      FROM pairs WHERE days_to_repay IS NOT NULL)
SELECT tenure, COUNT(*) AS dated_pairs, MIN(d) AS min_days_to_repay,
       MIN(d) FILTER (WHERE share >= 0.25) AS q1_days_to_repay,
       MIN(d) FILTER (WHERE share >= 0.5) AS median_days_to_repay,
       MIN(d) FILTER (WHERE share >= 0.75) AS q3_days_to_repay,
       MIN(d) FILTER (WHERE share >= 0.9) AS p90_days_to_repay,
       MAX(d) AS max_days_to_repay
FROM c GROUP BY tenure""")
