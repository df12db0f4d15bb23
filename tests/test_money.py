"""Set-off, arrears and bounced payments on a few loans made up for the test, with figures worked out by hand."""

import datetime as dt
import os
import random

import pytest

from loanbook import jobs
from loanbook.operators import arrears, balances, ledger, pairs
from loanbook.operators.cleaning import clean_loans
from tests.conftest import data_root

LOAN = "customer_id bigint, disb_date string, tenure string, loan_amount double, loan_fee double"
PAID = "customer_id bigint, amount double"


def test_paid_to_the_cent(spark):
    """Seven instalments of 100.80 make 705.5999... as floating-point numbers."""
    loans = clean_loans(spark.createDataFrame([(1, "01-Jan-24", "7 days", 630.0, 75.6), (2, "01-Jan-24", "7 days", 630.0, 75.61)], LOAN))
    paid = spark.createDataFrame([(c, 100.8) for c in (1, 2) for _ in range(7)], PAID)
    open_loans = balances.underpaid_balances(balances.loan_balances(loans, paid))
    assert [(r["customer_id"], r["total_repaid"]) for r in open_loans.collect()] == [(2, 705.6)]
    assert tuple(balances.outstanding_summary(open_loans).first()) == (1, -75.6, -75.6)


def test_oldest_loan_is_paid_first(spark):
    rows = [
        (1, "02-Jan-24", "7 days", 50.0, 5.0), (1, "01-Jan-24", "30 days", 100.0, 15.0), (1, "02-Jan-24", "7 days", 50.0, 5.0),
        (1, "03-Jan-24", "7 days", 10.0, None), (2, "01-Jan-24", "7 days", None, 3.0), (3, "01-Jan-24", "7 days", 10.0, 1.0), (None, "01-Jan-24", "7 days", 10.0, 1.0),
    ]
    paid = spark.createDataFrame([(1, 200.1), (1, -0.1), (1, None), (2, 99.0), (3, -5.0), (None, 50.0)], PAID)
    found = balances.oldest_first_set_off(clean_loans(spark.createDataFrame(rows, LOAN)), paid).collect()
    assert sorted((r["customer_id"] or 0, r["disb_date"].day, r["owed"], r["covered"], r["outstanding"]) for r in found) == [
        (0, 1, 11.0, 0.0, 11.0), (1, 1, 115.0, 115.0, 0.0), (1, 2, 55.0, 30.0, 25.0), (1, 2, 55.0, 55.0, 0.0), (1, 3, 10.0, 0.0, 10.0),
        (2, 1, 3.0, 3.0, 0.0), (3, 1, 11.0, 0.0, 11.0),
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cover_adds_up_per_customer(spark, name):
    folder = os.path.join(data_root(), name)
    sums: dict = {}
    for r in jobs.oldest_first_set_off(spark, folder).where("customer_id IS NOT NULL").collect():
        owed, covered = sums.get(r["customer_id"], (0, 0))
        sums[r["customer_id"]] = owed + round(r["owed"] * 100), covered + round(r["covered"] * 100)
    funds: dict = {}
    for r in jobs.raw_repayments(spark, folder).where("customer_id IS NOT NULL AND amount IS NOT NULL").collect():
        funds[r["customer_id"]] = funds.get(r["customer_id"], 0) + round(r["amount"] * 100)
    assert all(covered == min(max(funds.get(c, 0), 0), owed) for c, (owed, covered) in sums.items())


ACCOUNT = "loan_id bigint, disbursed_on date, due_on date, principal_cents bigint, fee_cents bigint"
ENTRY = "loan_id bigint, paid_on date, amount_cents bigint"


def test_arrears_of_one_loan(spark):
    day = dt.date
    accounts = spark.createDataFrame([(1, day(2024, 1, 10), day(2024, 1, 31), 900, 100)], ACCOUNT)
    payments = spark.createDataFrame([(1, day(2024, 3, 31), 400), (1, day(2024, 4, 1), 600), (1, day(2024, 5, 5), -600), (None, day(2024, 6, 1), 1)], ENTRY)
    held = [tuple(r) for r in arrears.arrears_by_month_end(accounts, payments).where("loan_count > 0").orderBy("month_end").collect()]
    assert held == [
        (day(2024, 1, 31), "Not overdue", 1, 1000, 100.0), (day(2024, 2, 29), "1-30", 1, 1000, 100.0), (day(2024, 3, 31), "31-60", 1, 600, 100.0),
        (day(2024, 5, 31), "Over 90", 1, 600, 100.0), (day(2024, 6, 30), "Over 90", 1, 600, 100.0),
    ]
    moves = [(r["from_band"], r["to_band"], r["start_cents"], r["end_cents"]) for r in arrears.arrears_roll_rates(accounts, payments).where("loan_count > 0").orderBy("month_end").collect()]
    assert moves == [
        ("Not overdue", "1-30", 1000, 1000), ("1-30", "31-60", 1000, 600), ("31-60", "Paid", 600, 0), ("Paid", "Over 90", 0, 600), ("Over 90", "Over 90", 600, 600),
    ]


def bounced(rows: list[tuple]) -> list[tuple]:
    """Each entry in turn looks through all payments for the latest that is still free."""
    free = [r for r in rows if r[0] is not None and r[2] > 0]
    found = []
    for loan, day, cents in sorted((r for r in rows if r[2] < 0), key=lambda r: r[1]):
        fits = [r for r in free if r[0] == loan and r[2] == -cents and r[1] <= day]
        best = max(fits, key=lambda r: r[1], default=None)
        if best:
            free.remove(best)
        found.append((loan, cents, day, best and best[1], best and (day - best[1]).days))
    return sorted(found, key=repr)


def test_bounced_payments(spark):
    draw = random.Random(3)
    first = dt.date(2024, 5, 1)
    rows = [(draw.choice([1, 2, None]), first + dt.timedelta(draw.randrange(12)), draw.choice([5, 7]) * draw.choice([1, 1, -1])) for _ in range(300)] + [(1, first, 0)]
    assert sorted(map(tuple, ledger.bounced_payments(spark.createDataFrame(rows, ENTRY)).collect()), key=repr) == bounced(rows)
    for name in ("sf0.001", "odd"):
        table = spark.read.parquet(os.path.join(data_root(), name, "loan_payments.parquet")).select("loan_id", "paid_on", "amount_cents")
        backs = {(r[0], -r[2]) for r in table.where("amount_cents < 0").collect()}
        rows = [tuple(r) for r in table.collect() if r[2] < 0 or (r[0], r[2]) in backs]
        assert sorted(map(tuple, ledger.bounced_payments(table).collect()), key=repr) == bounced(rows)


@pytest.mark.parametrize("low, high", [(None, None), (-5, None), (None, 3), (-5, 3), (3, 3)])
def test_pairs_in_day_range(spark, low, high):
    days = [-6, -5, 0, 2, 3, 4, None]
    found = pairs.pairs_in_day_range(spark.createDataFrame([(d,) for d in days], "days_to_due int"), low, high).collect()
    assert [r[0] for r in found] == [d for d in days if d is not None and (low is None or d >= low) and (high is None or d < high)]
