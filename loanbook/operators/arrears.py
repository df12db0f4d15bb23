"""Arrears of the loan ledger over time: balances at month-ends, by how long they are overdue.

A loan's balance only changes in months with payments, and its band only when a limit of
days overdue is passed.  So a loan is a few stretches of months with one balance and band,
not a row per month-end.  Each stretch adds to the totals where it begins and takes away
where it ends, and running sums over the months carry the totals forward.

Months are numbered, 12 to a year.  Payments without a known loan reduce no balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.sources.tables import deal_out

#: Bands in order, with the days overdue that must be exceeded for each but the first.
BANDS = ["Not overdue", "1-30", "31-60", "61-90", "Over 90"]
MORE_THAN = [0, 30, 60, 90]
PAID = "Paid"


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def stretches(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """``loan_id``, ``band``, ``cents`` and the months ``first`` up to, not including, ``until`` at whose ends they hold.

    The last stretch of a loan has no ``until``.  A balance of 0 or less is in band ``Paid`` with 0 cents.
    """
    # All that follows is per loan, so rows move once.
    accounts, payments = deal_out(accounts, payments.where("loan_id IS NOT NULL"), by=["loan_id"])
    opened = _month(F.col("disbursed_on"))
    loans = accounts.select("loan_id", "due_on", opened.alias("opened"), (F.col("principal_cents") + F.col("fee_cents")).alias("owed"))
    paid = payments.groupBy("loan_id", _month(F.col("paid_on")).alias("month")).agg(F.sum("amount_cents").alias("cents"))
    # Payments from before the loan's first month-end count at it.
    changes = loans.join(paid, "loan_id").select("loan_id", "due_on", F.greatest("month", "opened").alias("first"), (-F.col("cents")).alias("change"))
    changes = changes.unionByName(loans.select("loan_id", "due_on", F.col("opened").alias("first"), F.col("owed").alias("change")))
    changes = changes.groupBy("loan_id", "due_on", "first").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("loan_id").orderBy("first")
    balances = changes.select(
        "loan_id", "due_on", "first", F.lead("first").over(by_month).alias("until"), F.sum("change").over(by_month).alias("cents")
    )
    # The first month-end that lies more than so many days after the due day is that of the day after them.
    starts = [None, *(_month(F.date_add("due_on", days + 1)) for days in MORE_THAN), None]
    parts = [
        F.struct(
            F.lit(band).alias("band"), (F.greatest("first", start) if start is not None else F.col("first")).alias("first"),
            (F.least("until", end) if end is not None else F.col("until")).alias("until"), F.col("cents").alias("cents"),
        )
        for band, start, end in zip(BANDS, starts, starts[1:])
    ]
    settled = F.struct(F.lit(PAID).alias("band"), F.col("first").alias("first"), F.col("until").alias("until"), F.lit(0).cast("bigint").alias("cents"))
    found = F.when(F.col("cents") > 0, F.array(*parts)).otherwise(F.array(settled))
    return balances.select("loan_id", F.explode(found).alias("s")).select("loan_id", "s.*").where("until IS NULL OR first < until")


def _months(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """One row with the first and the last month that have a month-end."""
    days = accounts.select("disbursed_on", F.col("disbursed_on").alias("day")).unionByName(
        payments.select(F.lit(None).cast("date").alias("disbursed_on"), F.col("paid_on").alias("day"))
    )
    return days.agg(_month(F.min("disbursed_on")).alias("earliest"), _month(F.max("day")).alias("latest"))


def _carried(changes: DataFrame, keys: dict[str, list[str]], sums: list[str], months: DataFrame, skip: int = 0) -> DataFrame:
    """Running sums of ``changes`` for every month (after the first ``skip``) and every combination of ``keys``."""
    grid = months.where(F.col("earliest") + skip <= F.col("latest")).select(F.explode(F.sequence(F.col("earliest") + skip, F.col("latest"))).alias("month"))
    for key, values in keys.items():
        grid = grid.withColumn(key, F.explode(F.array(*map(F.lit, values))))
    so_far = Window.partitionBy(*keys).orderBy("month")
    totals = changes.groupBy("month", *keys).agg(*(F.sum(c).alias(c) for c in sums))
    return grid.join(totals, ["month", *keys], "left").withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in sums})


def _from_to(start: Column, end: Column, amounts: dict[str, Column]) -> Column:
    """Amounts added at month ``start`` and taken away at ``end``, if there is one."""
    def change(month: Column, sign: int) -> Column:
        return F.struct(month.alias("month"), *((a * sign).alias(c) for c, a in amounts.items()))

    return F.array(change(start, 1), change(end, -1))


def arrears_by_month_end(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month-end and band: unpaid loans, their balance, and its share of the month-end's total."""
    unpaid = stretches(accounts, payments).where(F.col("band") != PAID)
    changes = unpaid.select("band", F.explode(_from_to(F.col("first"), F.col("until"), {"loans": F.lit(1), "cents": F.col("cents")})).alias("c"))
    totals = _carried(changes.select("band", "c.*").where("month IS NOT NULL"), {"band": BANDS}, ["loans", "cents"], _months(accounts, payments))
    whole = F.sum("cents").over(Window.partitionBy("month"))
    return totals.select(
        _month_end(F.col("month")).alias("month_end"), F.col("band").alias("arrears_band"), F.col("loans").alias("loan_count"),
        F.col("cents").alias("balance_cents"), X.percent(F.col("cents"), whole).alias("pct_of_balance"),
    )


def arrears_roll_rates(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month-end and pair of bands: the loans that were in the one a month before and are in the other now.

    Loans stay in a band from the second month-end of a stretch on, and change it, or their
    balance, where the next stretch begins.
    """
    by_month = Window.partitionBy("loan_id").orderBy("first")
    following = {f"next_{c}": F.lead(c).over(by_month) for c in ("band", "cents")}
    found = stretches(accounts, payments).withColumns(following)
    stay = found.select(
        F.col("band").alias("from_band"), F.col("band").alias("to_band"),
        F.explode(_from_to(F.col("first") + 1, F.col("until"), {"loans": F.lit(1), "start": F.col("cents"), "end": F.col("cents")})).alias("c"),
    )
    move = found.where("until IS NOT NULL").select(
        F.col("band").alias("from_band"), F.col("next_band").alias("to_band"),
        F.explode(_from_to(F.col("until"), F.col("until") + 1, {"loans": F.lit(1), "start": F.col("cents"), "end": F.col("next_cents")})).alias("c"),
    )
    changes = stay.unionByName(move).select("from_band", "to_band", "c.*").where("month IS NOT NULL")
    bands = [*BANDS, PAID]
    totals = _carried(changes, {"from_band": bands, "to_band": bands}, ["loans", "start", "end"], _months(accounts, payments), skip=1)
    before = F.sum("loans").over(Window.partitionBy("month", "from_band"))
    return totals.select(
        _month_end(F.col("month")).alias("month_end"), "from_band", "to_band", F.col("loans").alias("loan_count"),
        X.percent(F.col("loans"), before).alias("loan_pct"), F.col("start").alias("start_cents"), F.col("end").alias("end_cents"),
    )


# Reference SQL (DuckDB) for the tests: each loan's payments added up anew at every month-end.
_MONTH_ENDS_SQL = """
WITH month_ends AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(disbursed_on)), greatest(max(disbursed_on), (SELECT max(paid_on) FROM loan_payments)), INTERVAL 1 MONTH))::DATE) AS month_end
  FROM loan_accounts),
balances AS (
  SELECT m.month_end, a.loan_id, m.month_end - a.due_on AS overdue, a.principal_cents + a.fee_cents - coalesce(sum(p.amount_cents), 0) AS cents
  FROM month_ends m JOIN loan_accounts a ON a.disbursed_on <= m.month_end
  LEFT JOIN loan_payments p ON p.loan_id = a.loan_id AND p.paid_on <= m.month_end
  GROUP BY m.month_end, a.loan_id, a.due_on, a.principal_cents, a.fee_cents),
banded AS (
  SELECT month_end, loan_id, greatest(cents, 0) AS cents, CASE WHEN cents <= 0 THEN 'Paid' WHEN overdue <= 0 THEN 'Not overdue' WHEN overdue <= 30 THEN '1-30'
    WHEN overdue <= 60 THEN '31-60' WHEN overdue <= 90 THEN '61-90' ELSE 'Over 90' END AS band
  FROM balances),
bands AS (SELECT unnest(['Not overdue', '1-30', '31-60', '61-90', 'Over 90', 'Paid']) AS band)
"""
ARREARS_BY_MONTH_END_SQL = _MONTH_ENDS_SQL + """
SELECT m.month_end, b.band AS arrears_band, count(loan_id) AS loan_count, coalesce(sum(cents), 0)::BIGINT AS balance_cents,
       coalesce(sum(cents), 0) / nullif(sum(sum(cents)) OVER (PARTITION BY m.month_end), 0) * 100 AS pct_of_balance
FROM month_ends m CROSS JOIN bands b LEFT JOIN banded x ON x.month_end = m.month_end AND x.band = b.band
WHERE b.band <> 'Paid' GROUP BY m.month_end, b.band"""
ARREARS_ROLL_RATES_SQL = _MONTH_ENDS_SQL + """
, moves AS (
  SELECT y.month_end, x.band AS from_band, y.band AS to_band, count(*) AS n, sum(x.cents) AS s, sum(y.cents) AS e
  FROM banded x JOIN banded y ON y.loan_id = x.loan_id AND y.month_end = last_day(x.month_end + 1) GROUP BY ALL)
SELECT m.month_end, f.band AS from_band, t.band AS to_band, coalesce(n, 0) AS loan_count,
       coalesce(n, 0) / nullif(sum(n) OVER (PARTITION BY m.month_end, f.band), 0) * 100 AS loan_pct,
       coalesce(s, 0)::BIGINT AS start_cents, coalesce(e, 0)::BIGINT AS end_cents
FROM month_ends m CROSS JOIN bands f CROSS JOIN bands t
LEFT JOIN moves v ON v.month_end = m.month_end AND v.from_band = f.band AND v.to_band = t.band
WHERE m.month_end > (SELECT min(month_end) FROM month_ends)"""
