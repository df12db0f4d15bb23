"""Jobs: each analysis run against the raw tables of one folder.

Every function takes ``(spark, folder)``, where ``folder`` holds
``loans.parquet``, ``repayments.parquet`` and ``repayment_batches.parquet``,
and returns a lazy DataFrame.  Parameters keep their documented defaults.
Jobs that write tables (loader, whole runs, incremental and streaming loads)
live in :mod:`loanbook.plans` and :mod:`loanbook.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import arrears as ARR
from loanbook.operators import balances as BAL
from loanbook.operators import borrowers as BOR
from loanbook.operators import cleaning as C
from loanbook.operators import deliveries as DEL
from loanbook.operators import distributions as D
from loanbook.operators import ledger as LED
from loanbook.operators import loans as L
from loanbook.operators import matching as M
from loanbook.operators import pair_analyses as PA
from loanbook.operators import pairs as P
from loanbook.operators import performance as PERF
from loanbook.operators import repayments as RP
from loanbook.session import job_folder
from loanbook.sources import store
from loanbook.sources.tables import read_raw


def raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "loans")


def raw_repayments(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "repayments")


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_loans(raw_loans(spark, folder))


def repayments(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_repayments(raw_repayments(spark, folder))


def weighted(spark: SparkSession, folder: str) -> DataFrame:
    return P.weighted_pairs(loans(spark, folder), repayments(spark, folder))


# Cleaning and validation
def clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    return loans(spark, folder)


def clean_repayments(spark: SparkSession, folder: str) -> DataFrame:
    return repayments(spark, folder)


def clean_repayments_loader(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_repayments_loader(raw_repayments(spark, folder))


def unparsed_repayment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the rows with unreadable payment times to a quarantine table, replacing an earlier one, and returns it."""
    path = f"{job_folder(spark, 'unparsed_repayment_times', folder)}/quarantine"
    store.write_table(C.unparsed_repayment_times(raw_repayments(spark, folder)), path)
    return store.read_table(spark, path)


# Pairs
def loan_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return P.loan_pairs(loans(spark, folder), repayments(spark, folder))


def pair_apr(spark: SparkSession, folder: str) -> DataFrame:
    return P.pair_apr(loans(spark, folder), repayments(spark, folder))


def pairs_in_day_range(spark: SparkSession, folder: str, low: int | None = None, high: int | None = None) -> DataFrame:
    return P.pairs_in_day_range(loan_pairs(spark, folder), low, high)


def manual_early_pairs(spark: SparkSession, folder: str, kind: str = "Manual") -> DataFrame:
    return P.manual_early_pairs(pair_apr(spark, folder), kind)


# SQL-path analyses
def fee_structure(spark: SparkSession, folder: str) -> DataFrame:
    return L.fee_structure(loans(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_volume(loans(spark, folder))


def borrowing_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return L.borrowing_frequency(loans(spark, folder))


def repayments_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return RP.repayments_by_type(raw_repayments(spark, folder))


def monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    return RP.monthly_collections(raw_repayments(spark, folder))


def approx_monthly_collections(spark: SparkSession, folder: str) -> DataFrame:
    return RP.approx_monthly_collections(raw_repayments(spark, folder))


def loan_balances(spark: SparkSession, folder: str) -> DataFrame:
    return BAL.loan_balances(loans(spark, folder), raw_repayments(spark, folder))


def underpaid_balances(spark: SparkSession, folder: str) -> DataFrame:
    return BAL.underpaid_balances(loan_balances(spark, folder))


def outstanding_summary(spark: SparkSession, folder: str) -> DataFrame:
    return BAL.outstanding_summary(underpaid_balances(spark, folder))


def oldest_first_set_off(spark: SparkSession, folder: str) -> DataFrame:
    return BAL.oldest_first_set_off(loans(spark, folder), raw_repayments(spark, folder))


def loan_performance(spark: SparkSession, folder: str) -> DataFrame:
    perf = PERF.loan_performance(loans(spark, folder), clean_repayments_loader(spark, folder))
    PERF.register_performance_view(perf)
    return perf


# Loan analyses
def tenure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.tenure_profile(loans(spark, folder))


def amount_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return L.amount_distribution(loans(spark, folder))


def repayment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return RP.repayment_mix(raw_repayments(spark, folder))


def monthly_originations(spark: SparkSession, folder: str) -> DataFrame:
    return L.monthly_originations(loans(spark, folder))


def customer_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return L.customer_behaviour(loans(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    return L.repeat_customers(loans(spark, folder))


def active_loans(spark: SparkSession, folder: str, as_of: str = L.AS_OF) -> DataFrame:
    return L.active_loans(loans(spark, folder), as_of)


def credit_exposure(spark: SparkSession, folder: str, as_of: str = L.AS_OF) -> DataFrame:
    return L.credit_exposure(loans(spark, folder), as_of)


def available_tenures(spark: SparkSession, folder: str) -> DataFrame:
    return L.available_tenures(loans(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_revenue(loans(spark, folder))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return L.revenue_forecast(loans(spark, folder))


# Pair analyses
def repayment_timing(spark: SparkSession, folder: str) -> DataFrame:
    return PA.repayment_timing(weighted(spark, folder))


def repayment_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return PA.repayment_by_size(weighted(spark, folder))


def early_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return PA.early_by_tenure(weighted(spark, folder))


def timing_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return PA.timing_distribution(weighted(spark, folder))


def early_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return PA.early_patterns(weighted(spark, folder))


def size_payment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PA.size_payment_profile(weighted(spark, folder))


def size_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return PA.size_by_payment_type(weighted(spark, folder))


def early_share_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return PA.early_share_by_size(weighted(spark, folder))


def days_to_due_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return PA.days_to_due_matrix(size_by_payment_type(spark, folder))


def payment_mix_by_size(spark: SparkSession, folder: str) -> DataFrame:
    return PA.payment_mix_by_size(weighted(spark, folder))


def product_amount_ranges(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return PA.product_amount_ranges(weighted(spark, folder), tenure)


def product_earliness(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return PA.product_earliness(weighted(spark, folder), tenure)


def product_repeat_borrowers(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return PA.product_repeat_borrowers(weighted(spark, folder), tenure)


def product_key_findings(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return PA.product_key_findings(weighted(spark, folder), tenure)


def early_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PA.early_payment_summary(weighted(spark, folder))


def revenue_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return PA.revenue_by_payment_type(weighted(spark, folder))


def manual_payment_profile(spark: SparkSession, folder: str, kind: str = "Manual") -> DataFrame:
    return PA.manual_payment_profile(weighted(spark, folder), kind)


def forgone_revenue(spark: SparkSession, folder: str, kind: str = "Manual") -> DataFrame:
    return PA.forgone_revenue(weighted(spark, folder), kind)


def expected_vs_actual_days(spark: SparkSession, folder: str) -> DataFrame:
    return PA.expected_vs_actual_days(weighted(spark, folder))


# Distribution tables
def days_to_repay_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    return D.days_to_repay_histogram(weighted(spark, folder), bins)


def early_days_histogram(
    spark: SparkSession, folder: str, tenure: int = 30, low: float = -60, high: float = 0, bins: int = 30
) -> DataFrame:
    return D.early_days_histogram(weighted(spark, folder), tenure, low, high, bins)


def tenure_monthly_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return L.tenure_monthly_exposure(loans(spark, folder))


def repayment_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.repayment_lag_quantiles(weighted(spark, folder))


def borrowing_chains(spark: SparkSession, folder: str, max_gap_days: int = 7) -> DataFrame:
    return BOR.borrowing_chains(loans(spark, folder), max_gap_days)


def customer_repayment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return BOR.customer_repayment_profile(loans(spark, folder), repayments(spark, folder))


def apr_histogram(spark: SparkSession, folder: str, low: float = 0, high: float = 200, bins: int = 50) -> DataFrame:
    return D.apr_histogram(weighted(spark, folder), low, high, bins)


def amount_timing_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.amount_timing_density(weighted(spark, folder))


def early_amount_density(spark: SparkSession, folder: str, tenure: int = 30) -> DataFrame:
    return D.early_amount_density(weighted(spark, folder), tenure)


def timing_fee_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.timing_fee_density(weighted(spark, folder))


# The ledger, and delivery files
def loan_set_off(spark: SparkSession, folder: str) -> DataFrame:
    return LED.loan_set_off(read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"))


def collection_curves(spark: SparkSession, folder: str) -> DataFrame:
    return LED.collection_curves(read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"))


def arrears_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    return ARR.arrears_by_month_end(read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"))


def arrears_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ARR.arrears_roll_rates(read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"))


def settlement_curve(spark: SparkSession, folder: str) -> DataFrame:
    return LED.settlement_curve(read_raw(spark, folder, "loan_accounts"), read_raw(spark, folder, "loan_payments"))


def bounced_payments(spark: SparkSession, folder: str) -> DataFrame:
    return LED.bounced_payments(read_raw(spark, folder, "loan_payments"))


def loan_account_match(spark: SparkSession, folder: str) -> DataFrame:
    return M.loan_account_match(loans(spark, folder), read_raw(spark, folder, "loan_accounts"))


def collections_development(spark: SparkSession, folder: str) -> DataFrame:
    return DEL.collections_development(raw_repayments(spark, folder), read_raw(spark, folder, "repayment_batches"))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return DEL.delivery_reconciliation(raw_repayments(spark, folder), read_raw(spark, folder, "repayment_batches"))


def consolidated_repayments(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole repayment history, each payment once, replacing an earlier one, and returns it."""
    path = f"{job_folder(spark, 'consolidated_repayments', folder)}/history"
    store.write_table(DEL.consolidated_repayments(raw_repayments(spark, folder), read_raw(spark, folder, "repayment_batches")), path)
    return store.read_table(spark, path)
