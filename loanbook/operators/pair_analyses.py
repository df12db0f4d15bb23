"""Analyses over loan-repayment pairs.

Every function takes *weighted pairs* (see
:func:`loanbook.operators.pairs.weighted_pairs`), where a row stands for ``w``
identical pairs, and returns exactly what the same analysis over the plain
pair rows would return.  Each is a single hash aggregation (partial on the map
side) plus, where empty bands must show, an ``explode`` of the band list joined
to the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import aggregates as A
from loanbook.functions import bands as B
from loanbook.functions import expressions as X
from loanbook.operators.cleaning import sql_half_even as _he
from loanbook.operators.cleaning import with_cleaned as _w
from loanbook.operators.grids import complete_bands
from loanbook.operators.pairs import with_apr

R = X.round_half_even
AUTOMATIC = "Automatic"



def _days_due():
    return F.col("days_to_due")


def _days_repay():
    return F.col("days_to_repay")


def _amount():
    return F.col("loan_amount")


def _fee():
    return F.col("loan_fee")


def _early():
    """Paid before the due date; NULL (no payment time) is not early."""
    return X.holds(F.col("days_to_due") < 0)


def _auto():
    return X.is_exactly(F.col("repayment_type"), AUTOMATIC)


def _sized():
    return F.col("loan_size_category").isNotNull()


def _by_band(df: DataFrame, band_col: str, scheme: B.Scheme, aggs: list, zero_cols=(), keys=()) -> DataFrame:
    agg = df.groupBy(*keys, band_col).agg(*aggs)
    out = complete_bands(agg, band_col, scheme, keys=keys, zero_cols=zero_cols)
    return out.orderBy(*keys, B.band_order(F.col(band_col), scheme))


def repayment_timing(wp: DataFrame) -> DataFrame:
    """Per tenure: mean, sample deviation, min and max of days from disbursement to payment."""
    return (
        wp.groupBy("tenure")
        .agg(
            R(A.wmean(_days_repay(), integral=True)).alias("avg_days_to_repay"),
            R(A.wstd(_days_repay())).alias("std_days_to_repay"),
            F.min(_days_repay()).alias("min_days_to_repay"),
            F.max(_days_repay()).alias("max_days_to_repay"),
        )
        .orderBy("tenure")
    )


def repayment_by_size(wp: DataFrame) -> DataFrame:
    """Per size band (all four): mean days to repay, dated pairs, repaid amount over pairs."""
    return _by_band(
        wp.where(_sized()), "loan_size_category", B.SIZE,
        [
            R(A.wmean(_days_repay(), integral=True)).alias("avg_days_to_repay"),
            A.wcount_nonnull(_days_repay()).alias("dated_pairs"),
            R(F.coalesce(F.sum("amount_sum"), F.lit(0.0))).alias("total_amount_repaid"),
        ],
        zero_cols=["dated_pairs", "total_amount_repaid"],
    )


def early_by_tenure(wp: DataFrame) -> DataFrame:
    """Per tenure with early pairs (paid before the due date): count, days and principal."""
    return (
        wp.where(_early())
        .groupBy("tenure")
        .agg(
            A.wcount().alias("early_pairs"),
            R(A.wmean(_days_due(), integral=True)).alias("avg_days_to_due"),
            F.min(_days_due()).alias("min_days_to_due"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(F.coalesce(A.wsum(_amount()), F.lit(0.0))).alias("total_loan_amount"),
        )
        .orderBy("tenure")
    )


def timing_distribution(wp: DataFrame) -> DataFrame:
    """Pairs per timing band (all six, in band order) and their share of *all* pairs."""
    labels = B.TIMING.labels
    counts = wp.agg(
        A.wcount().alias("total"),
        F.array(*[A.wcount(X.is_exactly(F.col("payment_category"), label)) for label in labels]).alias("counts"),
    )
    rows = counts.select("total", F.posexplode("counts").alias("place", "pair_count"))
    return rows.select(
        B.band_labels(B.TIMING)[F.col("place")].alias("payment_category"),
        (F.col("place") + 1).alias("band_order"),
        "pair_count",
        R(X.percent(F.col("pair_count"), F.col("total"))).alias("pct_of_all_pairs"),
    ).orderBy("band_order")


def early_patterns(wp: DataFrame) -> DataFrame:
    """Early pairs by tenure and size band; every such tenure gets all four bands."""
    return _by_band(
        wp.where(_early() & _sized()), "loan_size_category", B.SIZE,
        [
            A.wcount().alias("early_pairs"),
            R(A.wmean(_days_due(), integral=True)).alias("avg_days_to_due"),
            F.min(_days_due()).alias("min_days_to_due"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(A.wshare(_auto()) * 100.0).alias("auto_pct"),
        ],
        zero_cols=["early_pairs"], keys=["tenure"],
    )


def size_payment_profile(wp: DataFrame) -> DataFrame:
    """Per size band (all four): pairs, principal, days relative to due, automatic share."""
    return _by_band(
        wp.where(_sized()), "loan_size_category", B.SIZE,
        [
            A.wcount().alias("pair_count"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(F.coalesce(A.wsum(_amount()), F.lit(0.0))).alias("total_loan_amount"),
            R(A.wmean(_days_due(), integral=True)).alias("avg_days_to_due"),
            R(A.wstd(_days_due())).alias("std_days_to_due"),
            R(A.wshare(_auto()) * 100.0).alias("auto_pct"),
        ],
        zero_cols=["pair_count", "total_loan_amount"],
    )


def size_by_payment_type(wp: DataFrame) -> DataFrame:
    """Per size band and payment type (all bands x every type seen): pairs, principal, days."""
    out = _by_band(
        wp.where(_sized() & F.col("repayment_type").isNotNull()), "loan_size_category", B.SIZE,
        [
            A.wcount().alias("pair_count"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(A.wmean(_days_due(), integral=True)).alias("avg_days_to_due"),
        ],
        zero_cols=["pair_count"], keys=["repayment_type"],
    )
    return out.select("loan_size_category", "repayment_type", "pair_count", "avg_loan_amount", "avg_days_to_due")


def early_share_by_size(wp: DataFrame) -> DataFrame:
    """Per size band (all four): share of pairs paid early, ranked from the lowest share."""
    out = _by_band(
        wp.where(_sized()), "loan_size_category", B.SIZE, [R(A.wshare(_early()) * 100.0).alias("early_pct")]
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("early_pct").asc_nulls_last(), B.band_order(F.col("loan_size_category"), B.SIZE))
    )
    return out.withColumn("rank", rank).orderBy("rank")


def days_to_due_matrix(size_by_type: DataFrame) -> DataFrame:
    """Mean days relative to due, size band by payment type, wide (four rows).

    ``size_by_type`` as from :func:`size_by_payment_type`.
    """
    def cell(kind: str):
        return F.max(F.when(F.col("repayment_type") == kind, F.col("avg_days_to_due")))

    agg = size_by_type.groupBy("loan_size_category").agg(
        cell("Automatic").alias("automatic_avg_days_to_due"), cell("Manual").alias("manual_avg_days_to_due")
    )
    return complete_bands(agg, "loan_size_category", B.SIZE).orderBy(
        B.band_order(F.col("loan_size_category"), B.SIZE)
    )


def payment_mix_by_size(wp: DataFrame) -> DataFrame:
    """Per size band with typed pairs: fractions of typed pairs paid automatically and manually."""
    typed = F.col("repayment_type").isNotNull()

    def share(kind: str):
        n = A.wcount(X.is_exactly(F.col("repayment_type"), kind))
        return F.when(n > 0, n / A.wcount(typed))

    return (
        wp.where(_sized() & typed)
        .groupBy("loan_size_category")
        .agg(share("Automatic").alias("automatic_share"), share("Manual").alias("manual_share"))
        .orderBy(B.band_order(F.col("loan_size_category"), B.SIZE))
    )


def product_amount_ranges(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """For one product, pairs by principal range (all four): count, principal, days, automatic fraction."""
    df = wp.where(F.col("tenure") == tenure).withColumn("amount_range", B.band(_amount(), B.RANGE))
    return _by_band(
        df.where(F.col("amount_range").isNotNull()), "amount_range", B.RANGE,
        [
            A.wcount().alias("pair_count"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(A.wmean(_days_due(), integral=True)).alias("avg_days_to_due"),
            R(A.wstd(_days_due())).alias("std_days_to_due"),
            R(A.wshare(_auto())).alias("auto_fraction"),
        ],
        zero_cols=["pair_count"],
    )


def product_earliness(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """For one product, early pairs in the three earliness bands: count, principal, automatic %."""
    df = wp.where((F.col("tenure") == tenure) & _early()).withColumn("earliness", B.band(_days_due(), B.EARLINESS))
    return _by_band(
        df, "earliness", B.EARLINESS,
        [
            A.wcount().alias("pair_count"),
            R(A.wmean(_amount())).alias("avg_loan_amount"),
            R(A.wshare(_auto()) * 100.0).alias("auto_pct"),
        ],
        zero_cols=["pair_count"],
    )


def product_repeat_borrowers(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """For one product: customers, those in more than one *pair*, their share and mean pairs."""
    per = (
        wp.where((F.col("tenure") == tenure) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(A.wcount().alias("pairs"))
    )
    repeat = F.col("pairs") > 1
    return per.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(repeat).alias("repeat_customers"),
        R(X.percent(F.count_if(repeat), F.count(F.lit(1)))).alias("repeat_pct"),
        R(F.avg(F.when(repeat, F.col("pairs")))).alias("avg_pairs_per_repeat_customer"),
    )


def product_key_findings(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """For one product, one row: early share, mean days early, automatic share."""
    return wp.where(F.col("tenure") == tenure).agg(
        R(A.wshare(_early()) * 100.0).alias("early_pct"),
        R(A.wmean(F.abs(_days_due()), _early(), integral=True)).alias("avg_days_early"),
        R(A.wshare(_auto()) * 100.0).alias("auto_pct"),
    )


def early_payment_summary(wp: DataFrame) -> DataFrame:
    """One row: early pairs, their share of all pairs, and their principal and fees."""
    return wp.agg(
        A.wcount(_early()).alias("early_pairs"),
        R(A.wshare(_early()) * 100.0).alias("early_pct"),
        R(F.coalesce(A.wsum(_amount(), _early()), F.lit(0.0))).alias("early_loan_amount"),
        R(F.coalesce(A.wsum(_fee(), _early()), F.lit(0.0))).alias("early_loan_fee"),
    )


def revenue_by_payment_type(wp: DataFrame) -> DataFrame:
    """Per payment type: pairs, principal, fees, mean effective APR and mean days held."""
    df = with_apr(wp.where(F.col("repayment_type").isNotNull()))
    return (
        df.groupBy("repayment_type")
        .agg(
            A.wcount_nonnull(_amount()).alias("pair_count"),
            R(F.coalesce(A.wsum(_amount()), F.lit(0.0))).alias("total_loan_amount"),
            R(F.coalesce(A.wsum(_fee()), F.lit(0.0))).alias("total_fee"),
            R(A.wmean(F.col("effective_apr"))).alias("avg_effective_apr"),
            R(A.wmean(F.col("actual_days"), integral=True)).alias("avg_actual_days"),
            A.wcount(F.col("actual_days") == 0).alias("zero_day_pairs"),
        )
        .orderBy("repayment_type")
    )


def manual_payment_profile(wp: DataFrame, kind: str = "Manual") -> DataFrame:
    """One row for one payment type (exact match): pairs, early pairs, early share, days early."""
    df = wp.where(F.col("repayment_type") == F.lit(kind))
    return df.agg(
        A.wcount().alias("type_pairs"),
        A.wcount(_early()).alias("early_pairs"),
        R(A.wshare(_early()) * 100.0).alias("early_pct"),
        R(A.wmean(F.abs(_days_due()), _early(), integral=True)).alias("avg_days_early"),
    )


def forgone_revenue(wp: DataFrame, kind: str = "Manual") -> DataFrame:
    """One row: fee income given up by early payments of one type, at the daily fee rate."""
    df = wp.where((F.col("repayment_type") == F.lit(kind)) & _early())
    daily_fee = F.try_divide(_fee(), F.col("tenure").cast("double"))
    return df.agg(R(F.coalesce(A.wsum(F.abs(_days_due()) * daily_fee), F.lit(0.0))).alias("forgone_revenue"))


def expected_vs_actual_days(wp: DataFrame) -> DataFrame:
    """One row: mean contracted tenure over all pairs, mean days held over dated pairs."""
    return wp.agg(
        R(A.wmean(F.col("tenure"), integral=True)).alias("avg_tenure"),
        R(A.wmean(F.col("tenure") + _days_due(), integral=True)).alias("avg_actual_days"),
    )


# Reference SQL (DuckDB) for the tests: the same analyses over the plain,
# fanned-out pair table (no weighting), from the raw tables.
def _share(cond: str, rows: str = "*") -> str:
    return f"CAST(COUNT({rows}) FILTER (WHERE {cond}) AS DOUBLE) / NULLIF(COUNT({rows}), 0)"


_AUTO_SQL = "repayment_type = 'Automatic'"

REPAYMENT_TIMING_SQL = _w(f"""
SELECT tenure, {_he('AVG(days_to_repay)')} AS avg_days_to_repay, {_he('stddev_samp(days_to_repay)')} AS std_days_to_repay,
       MIN(days_to_repay) AS min_days_to_repay, MAX(days_to_repay) AS max_days_to_repay
FROM pairs GROUP BY tenure""")

REPAYMENT_BY_SIZE_SQL = _w(f"""
SELECT b.loan_size_category, {_he('AVG(p.days_to_repay)')} AS avg_days_to_repay,
       COUNT(p.days_to_repay) AS dated_pairs, {_he('coalesce(SUM(p.amount), 0)')} AS total_amount_repaid
FROM size_bands b LEFT JOIN pairs p ON p.loan_size_category = b.loan_size_category
GROUP BY b.loan_size_category""")

EARLY_BY_TENURE_SQL = _w(f"""
SELECT tenure, COUNT(*) AS early_pairs, {_he('AVG(days_to_due)')} AS avg_days_to_due,
       MIN(days_to_due) AS min_days_to_due, {_he('AVG(loan_amount)')} AS avg_loan_amount,
       {_he('coalesce(SUM(loan_amount), 0)')} AS total_loan_amount
FROM pairs WHERE days_to_due < 0 GROUP BY tenure""")

TIMING_DISTRIBUTION_SQL = _w(f""",
bands(payment_category, band_order) AS (VALUES ('Very Early (>7 days)', 1), ('Early (1-7 days)', 2), ('On Time', 3),
  ('Late (1 day)', 4), ('Late (2-7 days)', 5), ('Very Late (>7 days)', 6))
SELECT b.payment_category, b.band_order, COUNT(p.payment_category) AS pair_count,
       {_he('CAST(COUNT(p.payment_category) AS DOUBLE) / (SELECT COUNT(*) FROM pairs) * 100')} AS pct_of_all_pairs
FROM bands b LEFT JOIN pairs p ON p.payment_category = b.payment_category
GROUP BY b.payment_category, b.band_order""")

EARLY_PATTERNS_SQL = _w(f""",
e AS (SELECT * FROM pairs WHERE days_to_due < 0 AND loan_size_category IS NOT NULL)
SELECT t.tenure, b.loan_size_category, COUNT(e.tenure) AS early_pairs, {_he('AVG(e.days_to_due)')} AS avg_days_to_due,
       MIN(e.days_to_due) AS min_days_to_due, {_he('AVG(e.loan_amount)')} AS avg_loan_amount,
       {_he(_share("e." + _AUTO_SQL, "e.tenure") + " * 100")} AS auto_pct
FROM (SELECT DISTINCT tenure FROM e) t CROSS JOIN size_bands b
LEFT JOIN e ON e.tenure = t.tenure AND e.loan_size_category = b.loan_size_category
GROUP BY t.tenure, b.loan_size_category""")

SIZE_PAYMENT_PROFILE_SQL = _w(f"""
SELECT b.loan_size_category, COUNT(p.tenure) AS pair_count, {_he('AVG(p.loan_amount)')} AS avg_loan_amount,
       {_he('coalesce(SUM(p.loan_amount), 0)')} AS total_loan_amount, {_he('AVG(p.days_to_due)')} AS avg_days_to_due,
       {_he('stddev_samp(p.days_to_due)')} AS std_days_to_due,
       {_he(_share("p." + _AUTO_SQL, "p.tenure") + " * 100")} AS auto_pct
FROM size_bands b LEFT JOIN pairs p ON p.loan_size_category = b.loan_size_category
GROUP BY b.loan_size_category""")

SIZE_BY_PAYMENT_TYPE_SQL = _w(f""",
t AS (SELECT * FROM pairs WHERE loan_size_category IS NOT NULL AND repayment_type IS NOT NULL)
SELECT b.loan_size_category, k.repayment_type, COUNT(t.tenure) AS pair_count,
       {_he('AVG(t.loan_amount)')} AS avg_loan_amount, {_he('AVG(t.days_to_due)')} AS avg_days_to_due
FROM size_bands b CROSS JOIN (SELECT DISTINCT repayment_type FROM t) k
LEFT JOIN t ON t.loan_size_category = b.loan_size_category AND t.repayment_type = k.repayment_type
GROUP BY b.loan_size_category, k.repayment_type""")

EARLY_SHARE_BY_SIZE_SQL = _w(f""",
s AS (
  SELECT b.loan_size_category, b.size_order, {_he(_share("p.days_to_due < 0", "p.tenure") + " * 100")} AS early_pct
  FROM size_bands b LEFT JOIN pairs p ON p.loan_size_category = b.loan_size_category
  GROUP BY b.loan_size_category, b.size_order)
SELECT loan_size_category, early_pct,
       CAST(row_number() OVER (ORDER BY early_pct ASC NULLS LAST, size_order) AS INTEGER) AS rank
FROM s""")

DAYS_TO_DUE_MATRIX_SQL = _w(f""",
t AS (SELECT * FROM pairs WHERE loan_size_category IS NOT NULL AND repayment_type IS NOT NULL)
SELECT b.loan_size_category,
       {_he("AVG(t.days_to_due) FILTER (WHERE t.repayment_type = 'Automatic')")} AS automatic_avg_days_to_due,
       {_he("AVG(t.days_to_due) FILTER (WHERE t.repayment_type = 'Manual')")} AS manual_avg_days_to_due
FROM size_bands b LEFT JOIN t ON t.loan_size_category = b.loan_size_category
GROUP BY b.loan_size_category""")

PAYMENT_MIX_BY_SIZE_SQL = _w("""
SELECT loan_size_category,
       CASE WHEN COUNT(*) FILTER (WHERE repayment_type = 'Automatic') > 0
            THEN CAST(COUNT(*) FILTER (WHERE repayment_type = 'Automatic') AS DOUBLE) / COUNT(*) END AS automatic_share,
       CASE WHEN COUNT(*) FILTER (WHERE repayment_type = 'Manual') > 0
            THEN CAST(COUNT(*) FILTER (WHERE repayment_type = 'Manual') AS DOUBLE) / COUNT(*) END AS manual_share
FROM pairs WHERE loan_size_category IS NOT NULL AND repayment_type IS NOT NULL
GROUP BY loan_size_category""")

PRODUCT_AMOUNT_RANGES_SQL = _w(f""",
ranges(amount_range, lo, hi) AS (VALUES ('Small (<= 500)', 0, 500), ('Medium (501-1500)', 500, 1500),
  ('Large (1501-2500)', 1500, 2500), ('Extra Large (2501+)', 2500, 3500)),
p30 AS (SELECT * FROM pairs WHERE tenure = 30)
SELECT k.amount_range, COUNT(p.tenure) AS pair_count, {_he('AVG(p.loan_amount)')} AS avg_loan_amount,
       {_he('AVG(p.days_to_due)')} AS avg_days_to_due, {_he('stddev_samp(p.days_to_due)')} AS std_days_to_due,
       {_he(_share("p." + _AUTO_SQL, "p.tenure"))} AS auto_fraction
FROM ranges k LEFT JOIN p30 p ON p.loan_amount > k.lo AND p.loan_amount <= k.hi
GROUP BY k.amount_range""")

PRODUCT_EARLINESS_SQL = _w(f""",
bands(earliness, lo, hi) AS (VALUES ('Very Early (>2 weeks)', -100000, -15), ('Somewhat Early (1-2 weeks)', -14, -8),
  ('Slightly Early (<1 week)', -7, -1)),
e AS (SELECT * FROM pairs WHERE tenure = 30 AND days_to_due < 0)
SELECT b.earliness, COUNT(e.tenure) AS pair_count, {_he('AVG(e.loan_amount)')} AS avg_loan_amount,
       {_he(_share("e." + _AUTO_SQL, "e.tenure") + " * 100")} AS auto_pct
FROM bands b LEFT JOIN e ON e.days_to_due BETWEEN b.lo AND b.hi
GROUP BY b.earliness""")

PRODUCT_REPEAT_BORROWERS_SQL = _w(f"""
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE n > 1) AS repeat_customers,
       {_he('CAST(COUNT(*) FILTER (WHERE n > 1) AS DOUBLE) / NULLIF(COUNT(*), 0) * 100')} AS repeat_pct,
       {_he('AVG(n) FILTER (WHERE n > 1)')} AS avg_pairs_per_repeat_customer
FROM (SELECT customer_id, COUNT(*) AS n FROM pairs WHERE tenure = 30 AND customer_id IS NOT NULL GROUP BY customer_id)""")

PRODUCT_KEY_FINDINGS_SQL = _w(f"""
SELECT {_he(_share("days_to_due < 0") + " * 100")} AS early_pct,
       {_he('AVG(abs(days_to_due)) FILTER (WHERE days_to_due < 0)')} AS avg_days_early,
       {_he(_share(_AUTO_SQL) + " * 100")} AS auto_pct
FROM pairs WHERE tenure = 30""")

EARLY_PAYMENT_SUMMARY_SQL = _w(f"""
SELECT COUNT(*) FILTER (WHERE days_to_due < 0) AS early_pairs,
       {_he(_share("days_to_due < 0") + " * 100")} AS early_pct,
       {_he('coalesce(SUM(loan_amount) FILTER (WHERE days_to_due < 0), 0)')} AS early_loan_amount,
       {_he('coalesce(SUM(loan_fee) FILTER (WHERE days_to_due < 0), 0)')} AS early_loan_fee
FROM pairs""")

REVENUE_BY_PAYMENT_TYPE_SQL = _w(f""",
a AS (SELECT *, tenure + days_to_due AS actual_days,
             CASE WHEN tenure + days_to_due <> 0 AND loan_amount <> 0
                  THEN loan_fee / loan_amount * 365 / (tenure + days_to_due) * 100 END AS effective_apr
      FROM pairs WHERE repayment_type IS NOT NULL)
SELECT repayment_type, COUNT(loan_amount) AS pair_count, {_he('coalesce(SUM(loan_amount), 0)')} AS total_loan_amount,
       {_he('coalesce(SUM(loan_fee), 0)')} AS total_fee, {_he('AVG(effective_apr)')} AS avg_effective_apr,
       {_he('AVG(actual_days)')} AS avg_actual_days, COUNT(*) FILTER (WHERE actual_days = 0) AS zero_day_pairs
FROM a GROUP BY repayment_type""")

MANUAL_PAYMENT_PROFILE_SQL = _w(f"""
SELECT COUNT(*) AS type_pairs, COUNT(*) FILTER (WHERE days_to_due < 0) AS early_pairs,
       {_he(_share("days_to_due < 0") + " * 100")} AS early_pct,
       {_he('AVG(abs(days_to_due)) FILTER (WHERE days_to_due < 0)')} AS avg_days_early
FROM pairs WHERE repayment_type = 'Manual'""")

FORGONE_REVENUE_SQL = _w(f"""
SELECT {_he('coalesce(SUM(abs(days_to_due) * (loan_fee / tenure)), 0)')} AS forgone_revenue
FROM pairs WHERE repayment_type = 'Manual' AND days_to_due < 0""")

EXPECTED_VS_ACTUAL_DAYS_SQL = _w(f"""
SELECT {_he('AVG(tenure)')} AS avg_tenure, {_he('AVG(tenure + days_to_due)')} AS avg_actual_days FROM pairs""")
