"""Tasks keep to a bounded number of rows, however many a packed file holds."""

import pytest

from loanbook.operators import arrears
from loanbook.sources import store
from loanbook.sources.tables import LOAN_ACCOUNTS, LOAN_PAYMENTS, deal_out


def test_partitions_grow_with_rows(spark):
    assert deal_out(spark.range(1000), by=["id"], rows=10)[0].rdd.getNumPartitions() == 100


def test_many_partitions_are_filled_in_two_steps(spark):
    dealt = deal_out(spark.range(1000), by=["id"], rows=4)[0]
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "(_row" in plan and plan.count("REPARTITION_BY_NUM") == 2
    assert dealt.rdd.getNumPartitions() == 250 and sorted(r.id for r in dealt.collect()) == list(range(1000))


@pytest.mark.parametrize("build, kinds, first_sum", [
    (arrears.stretches, (LOAN_ACCOUNTS, LOAN_PAYMENTS), "partial_sum(amount_cents"),
])
def test_rows_are_dealt_out_before_they_are_added_up(spark, build, kinds, first_sum):
    plan = build(*(spark.createDataFrame([], k) for k in kinds))._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_NUM" in plan[plan.index(first_sum):]


def test_csv_files_are_small(spark, tmp_path):
    store.write_csv(spark.range(95).coalesce(1), str(tmp_path / "x.csv"), rows=10)
    assert len(list((tmp_path / "x.csv").glob("part-*.csv"))) == 10
