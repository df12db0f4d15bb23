"""Runs that store tables and write reports, on a few made-up loans with figures worked out by hand."""

import os
from collections import Counter

import pytest

from loanbook import jobs
from loanbook.plans import runs
from tests.conftest import data_root

LOANS = [  # two copies of one loan, one loan without a borrower, one never paid
    (1, "01-Jan-24", "7 days", 100.0, 10.0),
    (1, "01-Jan-24", "7 days", 100.0, 10.0),
    (2, "2-JAN-24", "30 days", 1000.0, 150.0),
    (None, "03-Jan-24", "14 days", 50.0, None),
    (3, "03-Jan-24", "14 days", 600.0, 72.0),
]
REPAYMENTS = [
    (1, "08-JAN-24", 60.0, 202401, "Automatic"),  # on the due date at midnight
    (1, "07-JAN-24 01.02.03.000000000 PM", 20.0, 202401, "Manual"),
    (2, "not a date", 1150.0, 202402, "Manual"),
    (None, "05-JAN-24", 5.0, 202401, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    kinds = "customer_id bigint, disb_date string, tenure string, loan_amount double, loan_fee double"
    spark.createDataFrame(LOANS, kinds).write.parquet(str(tmp_path / "loans.parquet"))
    kinds = "customer_id bigint, date_time string, amount double, rep_month int, repayment_type string"
    spark.createDataFrame(REPAYMENTS, kinds).write.parquet(str(tmp_path / "repayments.parquet"))
    return str(tmp_path)


def by_metric(df, first="section"):
    return {(r[first], r.segment, r.metric): r.value for r in df.collect()}


def test_load_tables(spark, folder):
    first = runs.load_tables(spark, folder)
    second = runs.load_tables(spark, folder)
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in second.collect()} == {("loans", 5, 0), ("repayments", 4, 1)}


def test_sql_run_over_two_folders(spark, folder):
    other = runs.sql_analysis(spark, os.path.join(data_root(), "sf0.001"))
    got = by_metric(runs.sql_analysis(spark, folder), "query")
    # Pairs: 2 x 2 of borrower 1, 1 of borrower 2, and two loans without payments.
    assert {k[1]: v for k, v in got.items() if k[0] == "loan_performance"} == {"Early": 2.0, "On Time": 2.0, "Late": 3.0}
    assert got["borrowing_frequency", "2", "customer_count"] == 1.0
    assert got["borrowing_frequency", "1", "customer_count"] == 3.0
    # Both copies count 160 paid; the loans of nobody and of borrower 3 are open, the former without a fee to compare.
    assert got["outstanding_summary", None, "outstanding_loans"] == 1.0
    assert got["outstanding_summary", None, "total_outstanding_amount"] == 600.0
    pairs = jobs.loan_performance(spark, os.path.join(data_root(), "sf0.001")).count()
    assert sum(v for k, v in by_metric(other, "query").items() if k[0] == "loan_performance") == pairs


def test_reports_share_one_folder(spark, folder):
    early = by_metric(runs.early_payment_report_job(spark, folder))
    assert early["summary", None, "early_pairs"] == 2.0
    assert early["timing", "On Time", "pair_count"] == 2.0
    sizes = by_metric(runs.size_pattern_report_job(spark, folder))
    product = by_metric(runs.product_report_job(spark, folder, tenure=7))
    revenue = by_metric(runs.revenue_report_job(spark, folder))
    assert sizes and product["key_findings", None, "early_pct"] == 50.0
    assert revenue["revenue_impact", None, "early_loan_amount"] == 200.0
    path = runs._report_path(spark, folder)
    assert len(Counter(r.report for r in spark.read.parquet(path).collect())) == 4
    whole = by_metric(runs.portfolio_report_job(spark, folder, as_of="2024-01-16"))
    assert whole["portfolio", None, "loan_count"] == 5.0
    assert whole["portfolio", None, "total_loan_amount"] == 1850.0
    assert whole["risk", None, "active_count"] == 3.0
    assert {r.report for r in spark.read.parquet(path).collect()} == {"portfolio"}


def test_whole_run(spark, folder):
    got = by_metric(runs.portfolio_analysis(spark, folder))
    assert got == by_metric(runs.portfolio_report_job(spark, folder))


def test_timing_shares_without_dated_pairs(spark, folder):
    from pyspark.sql import functions as F

    from loanbook.operators import pair_analyses, pairs

    undated = jobs.repayments(spark, folder).withColumn("date_time", F.lit(None).cast("timestamp_ntz"))
    rows = pair_analyses.timing_distribution(pairs.weighted_pairs(jobs.loans(spark, folder), undated)).collect()
    assert [(r.band_order, r.pair_count, r.pct_of_all_pairs) for r in rows] == [(i, 0, 0.0) for i in range(1, 7)]


def test_estimated_collections(spark):
    folder = os.path.join(data_root(), "sf0.01")
    exact = {(r.year, r.month): r for r in jobs.monthly_collections(spark, folder).collect()}
    rough = {(r.year, r.month): r for r in jobs.approx_monthly_collections(spark, folder).collect()}
    assert exact.keys() == rough.keys()
    for k, r in rough.items():
        assert abs(r.unique_customers - exact[k].unique_customers) <= 0.05 * exact[k].unique_customers


def test_histogram_parameters(spark, folder):
    bins = jobs.early_days_histogram(spark, folder, tenure=7, low=-2, high=0, bins=4).collect()
    assert [r.pair_count for r in bins] == [0, 0, 2, 0]  # one value: edges half a day to each side


@pytest.mark.parametrize("job", [jobs.days_to_repay_histogram, jobs.early_patterns, jobs.size_by_payment_type])
def test_pairs_are_joined_once(spark, folder, job):
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    assert plan.count("SortMergeJoin [customer_id") + plan.count("ShuffledHashJoin [customer_id") <= 2  # paid and unpaid loans
