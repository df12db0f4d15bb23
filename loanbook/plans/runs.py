"""Multi-table runs: the loader, the SQL run and the whole portfolio analysis.

Each run takes ``(spark, folder)`` with the raw tables in ``folder`` and writes
under a stable per-run folder below :func:`loanbook.session.work_root`, so a
rerun replaces its own output.  Intermediate tables (cleaned inputs, weighted
pairs) are written once and read back, which cuts lineage and lets every later
analysis restart from stored files after an executor loss.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.operators import arrears as ARR
from loanbook.operators import cleaning as C
from loanbook.operators import distributions as D
from loanbook.operators import ledger as LED
from loanbook.operators import loans as L
from loanbook.operators import pair_analyses as PA
from loanbook.operators import pairs as P
from loanbook.operators import performance as PERF
from loanbook.operators import repayments as RP
from loanbook.plans import reports as REP
from loanbook.session import job_folder, run_folder
from loanbook.sources import store
from loanbook.sources.tables import read_raw

SQL_FILE = os.path.join(os.path.dirname(__file__), "sql_run.sql")
VIEW_FILE = os.path.join(os.path.dirname(__file__), "performance_view.sql")


# ---------------------------------------------------------------- loader
def store_tables(spark: SparkSession, raw_loans: DataFrame, raw_repayments: DataFrame, target: str) -> DataFrame:
    """Type both raw tables and store them under ``target``, replacing earlier contents.

    Loans are typed as by ``clean_loans`` without the derived columns (a bad
    date or tenure fails the job); repayments as by ``clean_repayments_loader``.
    Returns, per stored table, its row count and NULL date or time count, read
    back from what was stored.
    """
    paths = store.load_tables(
        C.clean_loans(raw_loans, derive=False), C.clean_repayments_loader(raw_repayments), target
    )
    loans = store.read_table(spark, paths["loans"])
    reps = store.read_table(spark, paths["repayments"])
    summary = loans.agg(
        F.lit("loans").alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("disb_date").isNull()).alias("null_time_count"),
    ).unionByName(
        reps.agg(
            F.lit("repayments").alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("date_time").isNull()).alias("null_time_count"),
        )
    )
    # Two rows; made a table of their own, so a later run may replace the stored ones.
    return spark.createDataFrame(summary.collect(), summary.schema)


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loader job over the raw tables of ``folder``."""
    target = job_folder(spark, "stored_tables", folder)
    return store_tables(spark, jobs.raw_loans(spark, folder), jobs.raw_repayments(spark, folder), target)


DATABASE = "loanbook"


def open_performance_view(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The lasting performance view over the named tables, created where there is none yet."""
    for name in ("loans", "repayments"):
        store.open_named_table(spark, database, name)
    with open(VIEW_FILE, encoding="utf-8") as fh:
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.{PERF.VIEW_NAME} AS {fh.read().replace('{database}', f'`{database}`')}")
    return spark.table(f"`{database}`.{PERF.VIEW_NAME}")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, filled ones, and distinct values."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(c).alias("filled_count"), F.count_distinct(F.col(c)).alias("distinct_count"))
        for c in table.columns
    ]
    return table.agg(F.array(*cells).alias("cells")).select(F.lit(name).alias("table_name"), F.inline("cells"))


def load_csv_exports(spark: SparkSession, exports: str, database: str = DATABASE) -> DataFrame:
    """Load ``loans.csv`` and ``repayments.csv`` of the folder ``exports`` into named tables, and profile them.

    Columns are found by name, in any order.  Values are typed as by :func:`store_tables`; a
    loan date or tenure that does not parse fails the load before anything is replaced.  The
    tables and the performance view over them stay for later sessions; an existing view is kept.
    """
    typed = {
        "loans": C.clean_loans(read_raw(spark, exports, "loans", "csv"), derive=False),
        "repayments": C.clean_repayments_loader(read_raw(spark, exports, "repayments", "csv")),
    }
    typed["loans"].write.format("noop").mode("overwrite").save()
    for name, table in typed.items():
        store.save_named_table(table, database, name)
    open_performance_view(spark, database)
    profile = REP.union_all([column_profile(store.open_named_table(spark, database, name), name) for name in typed])
    # A few rows; made a table of their own, so a later run may replace the stored ones.
    return spark.createDataFrame(profile.collect(), profile.schema)


# ---------------------------------------------------------------- SQL run
def sql_statements() -> list[tuple[str, str]]:
    """The SQL run's statements as (name, text), read from ``sql_run.sql``."""
    with open(SQL_FILE, encoding="utf-8") as fh:
        text = fh.read()
    out = []
    for chunk in text.split("-- next"):
        lines = [ln for ln in chunk.strip().splitlines()]
        names = [ln[3:].strip() for ln in lines if ln.startswith("-- ") and " " not in ln[3:].strip()]
        body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
        if body:
            out.append((names[-1], body))
    return out


def sql_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL run: store both tables, run the six summary queries and the view.

    Returns one metric table of every query's results: ``query``, ``segment``
    (the group key as text, NULL for one-row queries), ``metric``, ``value``,
    plus the performance view's pair count and pairs per status.
    """
    target = run_folder(spark, "sql_analysis")
    store_tables(spark, jobs.raw_loans(spark, folder), jobs.raw_repayments(spark, folder), target)
    loans = store.scan_table(spark, target, "loans")
    reps = store.scan_table(spark, target, "repayments")
    store.register_views(spark, {"loans": loans, "repayments": reps})
    PERF.register_performance_view(PERF.loan_performance(loans, reps))
    keys = {
        "fee_structure": ["tenure"],
        "daily_volume": ["disbursement_date"],
        "borrowing_frequency": ["loans_per_customer"],
        "repayments_by_type": ["repayment_type"],
        "monthly_collections": ["year", "month"],
        "outstanding_summary": [],
    }
    parts = []
    for name, text in sql_statements():
        df = spark.sql(text)
        key_cols = keys[name]
        segment = F.concat_ws("-", *[F.col(k).cast("string") for k in key_cols]) if key_cols else None
        values = [c for c in df.columns if c not in key_cols]
        parts.append(REP.metrics(df, name, values, segment).withColumnRenamed("section", "query"))
    status = PERF.status_counts(loans, reps)
    parts.append(REP.metrics(status, "loan_performance", ["pairs"], F.col("payment_status")).withColumnRenamed("section", "query"))
    return REP.union_all(parts)


# ---------------------------------------------------------------- whole run
LOAN_TABLES = {
    "tenure_profile": lambda l, r, wp: L.tenure_profile(l),
    "amount_distribution": lambda l, r, wp: L.amount_distribution(l),
    "repayment_mix": lambda l, r, wp: RP.repayment_mix(r),
    "monthly_originations": lambda l, r, wp: L.monthly_originations(l),
    "customer_behaviour": lambda l, r, wp: L.customer_behaviour(l),
    "repeat_customers": lambda l, r, wp: L.repeat_customers(l),
    "active_loans": lambda l, r, wp: L.active_loans(l),
    "credit_exposure": lambda l, r, wp: L.credit_exposure(l),
    "daily_revenue": lambda l, r, wp: L.daily_revenue(l),
    "revenue_forecast": lambda l, r, wp: L.revenue_forecast(l),
}

PAIR_TABLES = {
    "repayment_timing": PA.repayment_timing,
    "repayment_by_size": PA.repayment_by_size,
    "early_by_tenure": PA.early_by_tenure,
    "timing_distribution": PA.timing_distribution,
    "early_patterns": PA.early_patterns,
    "size_payment_profile": PA.size_payment_profile,
    "size_by_payment_type": PA.size_by_payment_type,
    "early_share_by_size": PA.early_share_by_size,
    "days_to_due_matrix": lambda wp: PA.days_to_due_matrix(PA.size_by_payment_type(wp)),
    "payment_mix_by_size": PA.payment_mix_by_size,
    "product_amount_ranges": PA.product_amount_ranges,
    "product_earliness": PA.product_earliness,
    "product_repeat_borrowers": PA.product_repeat_borrowers,
    "product_key_findings": PA.product_key_findings,
    "early_payment_summary": PA.early_payment_summary,
    "revenue_by_payment_type": PA.revenue_by_payment_type,
    "manual_payment_profile": PA.manual_payment_profile,
    "forgone_revenue": PA.forgone_revenue,
    "expected_vs_actual_days": PA.expected_vs_actual_days,
}

#: Pair tables that count customers.
CUSTOMER_TABLES = {"product_repeat_borrowers"}

DISTRIBUTION_TABLES = {
    "days_to_repay_histogram": D.days_to_repay_histogram,
    "early_days_histogram": D.early_days_histogram,
    "apr_histogram": D.apr_histogram,
    "amount_timing_density": D.amount_timing_density,
    "early_amount_density": D.early_amount_density,
    "timing_fee_density": D.timing_fee_density,
}

SECTION_REPORTS = {
    "early_payment": REP.early_payment_report,
    "size_pattern": REP.size_pattern_report,
    "product": REP.product_report,
    "revenue": REP.revenue_report,
}


def run_portfolio(
    spark: SparkSession, raw_loans: DataFrame, raw_repayments: DataFrame, out: str, as_of: str = L.AS_OF
) -> DataFrame:
    """The whole analysis run, writing every table under ``out``.

    Cleans both inputs (a bad loan date, tenure or booking month fails the run)
    and stores them, forms the weighted pairs once and stores them and their totals, writes every
    loan, pair and distribution table, appends the four section reports and
    finally writes the portfolio report, replacing the report.  Returns the
    finished report.
    """
    tables = os.path.join(out, "tables")
    report_path = os.path.join(out, "report")
    store.write_table(C.clean_loans(raw_loans), os.path.join(out, "clean", "loans"))
    store.write_table(C.clean_repayments(raw_repayments), os.path.join(out, "clean", "repayments"))
    loans = store.read_table(spark, os.path.join(out, "clean", "loans"))
    reps = store.read_table(spark, os.path.join(out, "clean", "repayments"))
    pairs_path, totals_path = (os.path.join(out, "clean", name) for name in ("weighted_pairs", "pair_totals"))
    store.write_table(P.weighted_pairs(loans, reps).select("customer_id", *P.TERMS, "w", "amount_sum"), pairs_path)
    by_customer = store.read_table(spark, pairs_path)
    store.write_table(P.pair_totals(by_customer), totals_path)
    wp = store.read_table(spark, totals_path)

    for name, build in LOAN_TABLES.items():
        store.write_table(build(loans, raw_repayments, wp), os.path.join(tables, name))
    for name, build in {**PAIR_TABLES, **DISTRIBUTION_TABLES}.items():
        store.write_table(build(by_customer if name in CUSTOMER_TABLES else wp), os.path.join(tables, name))
    for report, build in SECTION_REPORTS.items():
        store.write_report(build(wp), report_path, report, mode="append")
    store.write_report(REP.portfolio_report(loans, raw_repayments, wp, as_of), report_path, "portfolio", mode="replace")
    return store.read_report(spark, report_path)


def portfolio_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Whole analysis run over the raw tables of ``folder``."""
    out = job_folder(spark, "portfolio_analysis", folder)
    return run_portfolio(spark, jobs.raw_loans(spark, folder), jobs.raw_repayments(spark, folder), out)


# ---------------------------------------------------------------- ledger run
def run_ledger(spark: SparkSession, accounts: DataFrame, payments: DataFrame, out: str) -> DataFrame:
    """The loan-level run: book every payment to its loan and write the loan-level tables under ``out``.

    Writes ``loan_set_off``, ``arrears_by_month_end``, ``collection_curves``, and the payments
    without a known loan as ``quarantine``, each replacing an earlier one.  Returns the
    number and amount of payments per outcome (``control_totals``).  The run fails if those
    totals differ from what was written, so no money goes missing unseen.
    """
    tables = {
        "loan_set_off": LED.loan_set_off(accounts, payments),
        "arrears_by_month_end": ARR.arrears_by_month_end(accounts, payments),
        "collection_curves": LED.collection_curves(accounts, payments),
        "quarantine": LED.payments_without_loan(accounts, payments),
        "control_totals": LED.payment_outcomes(accounts, payments),
    }
    for name, table in tables.items():
        store.write_table(table, os.path.join(out, name))
    written = {name: store.read_table(spark, os.path.join(out, name)) for name in tables}
    totals = {r["outcome"]: r["amount_cents"] for r in written["control_totals"].collect()}
    booked = written["loan_set_off"].agg(F.sum("paid_cents")).first()[0] or 0
    set_aside = written["quarantine"].agg(F.sum("amount_cents")).first()[0] or 0
    if (booked, booked + set_aside) != (totals["booked"], sum(totals.values())):
        raise RuntimeError(f"payments of {booked} cents booked and {set_aside} set aside don't add up to {totals}")
    return written["control_totals"]


def ledger_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-level run over the ledger tables of ``folder``."""
    out = job_folder(spark, "ledger_analysis", folder)
    return run_ledger(spark, read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"), out)


# ---------------------------------------------------------------- report jobs
def _report_path(spark: SparkSession, folder: str) -> str:
    """The report on ``folder``, which all report jobs write to."""
    return os.path.join(job_folder(spark, "report", folder), "report")


def _section_job(spark: SparkSession, folder: str, report: str, metrics: DataFrame) -> DataFrame:
    store.write_report(metrics, _report_path(spark, folder), report, mode="append")
    return store.read_report(spark, _report_path(spark, folder), report)


def portfolio_report_job(spark: SparkSession, folder: str, as_of: str = L.AS_OF) -> DataFrame:
    """Portfolio report over ``folder``, which replaces the report with all its sections."""
    metrics = REP.portfolio_report(jobs.loans(spark, folder), jobs.raw_repayments(spark, folder), jobs.weighted(spark, folder), as_of)
    store.write_report(metrics, _report_path(spark, folder), "portfolio", mode="replace")
    return store.read_report(spark, _report_path(spark, folder))


def early_payment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _section_job(spark, folder, "early_payment", REP.early_payment_report(jobs.weighted(spark, folder)))


def size_pattern_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return _section_job(spark, folder, "size_pattern", REP.size_pattern_report(jobs.weighted(spark, folder)))


def product_report_job(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return _section_job(spark, folder, "product", REP.product_report(jobs.weighted(spark, folder), tenure))


def revenue_report_job(spark: SparkSession, folder: str, kind: str = "Manual") -> DataFrame:
    return _section_job(spark, folder, "revenue", REP.revenue_report(jobs.weighted(spark, folder), kind))
