"""Report sections as metric tables: ``section, segment, metric, value``.

Each section takes the rows of the analyses it reports and unpivots chosen
columns with ``explode`` of an array of structs, so a report is a projection
of small analysis results, never a second pass over the data.  Values keep the
rounding of their analysis; a NULL value stays a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators import loans as L
from loanbook.operators import pair_analyses as PA
from loanbook.operators import repayments as RP


def metrics(df: DataFrame, section: str, values: dict[str, Column] | list[str], segment: Column | None = None) -> DataFrame:
    """Unpivot ``values`` (metric name -> column) of every row of ``df`` into metric rows."""
    if isinstance(values, list):
        values = {name: F.col(name) for name in values}
    cells = F.array(*[
        F.struct(F.lit(name).alias("metric"), col.cast("double").alias("value")) for name, col in values.items()
    ])
    seg = (segment.cast("string") if segment is not None else F.lit(None).cast("string")).alias("segment")
    return df.select(F.lit(section).alias("section"), seg, F.explode(cells).alias("cell")).select(
        "section", "segment", "cell.metric", "cell.value"
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def portfolio_report(loans: DataFrame, repayments_raw: DataFrame, wp: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Product features, repayment patterns, portfolio totals, risk and forecast."""
    behaviour = L.customer_behaviour(loans)
    active = L.active_loans(loans, as_of)
    return union_all([
        metrics(
            loans.agg(
                F.min("loan_amount").alias("min_loan_amount"),
                F.max("loan_amount").alias("max_loan_amount"),
                F.avg("loan_amount").alias("avg_loan_amount"),
            ),
            "product", ["min_loan_amount", "max_loan_amount", "avg_loan_amount"],
        ),
        metrics(L.tenure_profile(loans), "product", ["avg_effective_rate"], F.col("tenure")),
        metrics(RP.repayment_mix(repayments_raw), "repayment", ["repayment_count", "pct_of_all"], F.col("repayment_type")),
        metrics(PA.repayment_timing(wp), "repayment", ["avg_days_to_repay"], F.col("tenure")),
        metrics(
            loans.agg(
                F.sum("loan_amount").alias("total_loan_amount"),
                F.sum("loan_fee").alias("total_fee"),
                F.count(F.lit(1)).alias("loan_count"),
            ),
            "portfolio", ["total_loan_amount", "total_fee", "loan_count"],
        ),
        metrics(
            behaviour, "portfolio",
            {"unique_customers": F.col("unique_customers"), "repeat_customers": F.col("customers_with_multiple_loans")},
        ),
        metrics(
            active.agg(F.sum("loan_amount").alias("active_amount"), F.count(F.lit(1)).alias("active_count")),
            "risk", ["active_amount", "active_count"],
        ),
        metrics(PA.repayment_by_size(wp), "risk", ["avg_days_to_repay"], F.col("loan_size_category")),
        metrics(
            L.revenue_forecast(loans), "forecast",
            {"monthly": F.col("forecast_monthly_revenue"), "three_month": F.col("forecast_3month_revenue")},
        ),
    ])


def early_payment_report(wp: DataFrame) -> DataFrame:
    """Early totals, timing bands and early patterns (days as positive numbers)."""
    return union_all([
        metrics(PA.early_payment_summary(wp), "summary", ["early_pairs", "early_pct"]),
        metrics(PA.timing_distribution(wp), "timing", ["pair_count", "pct_of_all_pairs"], F.col("payment_category")),
        metrics(
            PA.early_patterns(wp), "early_patterns",
            {
                "early_pairs": F.col("early_pairs"),
                "avg_days_early": -F.col("avg_days_to_due"),
                "earliest_days": -F.col("min_days_to_due"),
                "avg_loan_amount": F.col("avg_loan_amount"),
                "auto_pct": F.col("auto_pct"),
            },
            F.concat_ws(" | ", F.col("tenure").cast("string"), F.col("loan_size_category")),
        ),
    ])


def size_pattern_report(wp: DataFrame) -> DataFrame:
    """Statistics by size band, and by size band and payment type."""
    return union_all([
        metrics(
            PA.size_payment_profile(wp), "by_size",
            ["pair_count", "avg_loan_amount", "total_loan_amount", "avg_days_to_due", "std_days_to_due", "auto_pct"],
            F.col("loan_size_category"),
        ),
        metrics(
            PA.size_by_payment_type(wp), "by_size_and_type", ["pair_count", "avg_loan_amount", "avg_days_to_due"],
            F.concat_ws(" - ", F.col("loan_size_category"), F.col("repayment_type")),
        ),
    ])


def product_report(wp: DataFrame, tenure: int = 30) -> DataFrame:
    """One product: key findings, earliness bands and principal ranges."""
    return union_all([
        metrics(PA.product_key_findings(wp, tenure), "key_findings", ["early_pct", "avg_days_early", "auto_pct"]),
        metrics(
            PA.product_earliness(wp, tenure), "earliness", ["pair_count", "avg_loan_amount", "auto_pct"],
            F.col("earliness"),
        ),
        metrics(
            PA.product_amount_ranges(wp, tenure), "amount_ranges",
            {
                "pair_count": F.col("pair_count"),
                "avg_loan_amount": F.col("avg_loan_amount"),
                "avg_days_to_due": F.col("avg_days_to_due"),
                "std_days_to_due": F.col("std_days_to_due"),
                "auto_pct": F.col("auto_fraction") * 100.0,
            },
            F.col("amount_range"),
        ),
    ])


def revenue_report(wp: DataFrame, kind: str = "Manual") -> DataFrame:
    """Early volume and fees, forgone fees, per-type performance, one type's early payments."""
    return union_all([
        metrics(PA.early_payment_summary(wp), "revenue_impact", ["early_loan_amount", "early_loan_fee"]),
        metrics(PA.forgone_revenue(wp, kind), "revenue_impact", ["forgone_revenue"]),
        metrics(
            PA.revenue_by_payment_type(wp), "payment_types",
            ["pair_count", "total_loan_amount", "total_fee", "avg_actual_days", "avg_effective_apr"],
            F.col("repayment_type"),
        ),
        metrics(PA.manual_payment_profile(wp, kind), "manual_payments", ["early_pct", "avg_days_early"]),
    ])
