"""What pairs cost: one side's work is done before loans meet repayments, pairs are formed in many tasks, and usual times are read without a parser."""

import pytest
from pyspark.sql import functions as F

from loanbook.functions import expressions as X
from loanbook.operators import cleaning, pairs

LOANS = "customer_id bigint, disb_date string, tenure string, loan_amount double, loan_fee double"
REPAYMENTS = "customer_id bigint, date_time string, amount double, rep_month int, repayment_type string"


@pytest.mark.parametrize("build, clean, slow", [
    (pairs.loan_pairs, cleaning.clean_repayments, ["cast(date_time"]),
    (pairs.pair_apr, cleaning.clean_repayments, ["cast(date_time"]),
])
def test_dates_are_worked_out_before_the_join(spark, build, clean, slow):
    frame = build(cleaning.clean_loans(spark.createDataFrame([], LOANS)), clean(spark.createDataFrame([], REPAYMENTS)))
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Join Inner")]
    assert not [x for x in slow if x in above]


def test_usual_times_equal_parsed_ones(spark):
    months = [X.MONTHS[i : i + 3] for i in range(0, 36, 3)]
    days = [f"{d}-{m}-{y}" for m in [*months, "Sep", "feb"] for d in ("01", "29", "31") for y in ("00", "23", "24", "68", "69", "99")]
    clocks = ["", *(f" {h}:{s}:59 {half}" for h in ("00", "01", "11", "12", "13") for s in ("00", "60") for half in ("AM", "PM", "pm"))]
    odd = ["1-JAN-24", "01-JAN-24 ", "01-JAN-24\n", " 01-JAN-24", "01-JAX-24", "01-ANF-24", "01-JAN-2024", "N/A", ""]
    rows = spark.createDataFrame([(d + c,) for d in days for c in clocks] + [(x,) for x in odd] + [(None,)], "text string")
    parsed = F.coalesce(
        X._try_parse_ntz(F.col("text"), X.ANALYSIS_TIME_FORMAT, ":"), F.when(~F.col("text").contains(" "), X._try_parse_ntz(F.col("text"), X.DATE_FORMAT, "-"))
    )
    slow = rows.select("text", X._unshift_century(parsed, is_date=False).alias("time"))
    fast = X.with_payment_time(rows, "text", "time").select("text", "time")
    assert fast.exceptAll(slow).collect() == []
    dotted = F.when(F.col("text").contains(":"), F.regexp_replace(F.translate("text", ":", "."), " ([APap][Mm])$", ".000000000 $1")).otherwise(F.col("text"))
    assert X.with_payment_time(rows.withColumn("dots", dotted), "dots", "time", "loader").select("text", "time").exceptAll(slow).collect() == []


def test_booking_months(spark):
    codes = spark.createDataFrame([(c,) for c in (202401, 999912, 100001, 202400, 202413, 20241, 2024010, -202401, 0, None)], "code int")
    got = codes.select(X.month_from_code(F.col("code"), strict=False).alias("m"), F.try_to_date(F.col("code").cast("string"), "yyyyMM").alias("p"))
    assert got.where(~F.col("m").eqNullSafe(F.col("p"))).count() == 0


def _lent_and_paid(spark):
    """50 customers with 2 loans and 4 payments each, and one with 3 loans and 60 payments, some of them alike."""
    lent = spark.sql("SELECT id % 50 AS customer_id, '02-JAN-24' AS disb_date, '14 days' AS tenure, 100.0D + id AS loan_amount, 9.0D AS loan_fee FROM range(100)")
    paid = spark.sql("SELECT id % 50 AS customer_id, '05-JAN-24' AS date_time, 10.0D + id AS amount, 202401 AS rep_month, 'Manual' AS repayment_type FROM range(200)")
    lent = lent.union(spark.sql("SELECT 999L, '03-JAN-24', '14 days', 5.0D, 1.0D FROM range(3)"))
    paid = paid.union(spark.sql("SELECT 999L, date_format(date_add(DATE'2024-01-05', CAST(id % 40 AS INT)), 'dd-MMM-yy'), 1.0D * (id % 40), 202401, 'Manual' FROM range(60)"))
    return cleaning.clean_loans(lent), cleaning.clean_repayments(paid)


@pytest.mark.parametrize("build", [lambda *tables: pairs.pairs_in_day_range(pairs.loan_pairs(*tables)), pairs.loan_pairs, pairs.pair_apr])
def test_pairs_are_formed_in_many_tasks(spark, build):
    lent, paid = _lent_and_paid(spark)
    sizes = build(lent, paid).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 50 * 2 * 4 + 3 * 60
    assert len(sizes) > 2


def test_busy_customers_are_dealt_out_without_losing_pairs(spark):
    lent, paid = _lent_and_paid(spark)
    assert [tuple(r) for r in pairs.busy_customers(lent, paid, 20).collect()] == [(999, 9)]
    some, others = pairs.deal_out_pairs(lent, paid, 20)
    assert others.where("customer_id = 999").select("part").distinct().count() > 4
    dealt = some.join(others, ["customer_id", "part"]).drop("part")
    plain = lent.join(paid, "customer_id")
    assert dealt.count() == plain.count() == 580
    assert dealt.exceptAll(plain).count() == 0
