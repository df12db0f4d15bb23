"""Loading CSV exports into named tables, with files written by hand for the test."""

import os
import subprocess
import sys

import pytest

from loanbook import jobs
from loanbook.plans import runs
from loanbook.sources import store
from loanbook.sources.tables import read_raw
from tests.conftest import data_root

LOANS = """tenure,loan_fee,customer_id,extra,disb_date,loan_amount
7 days,10.5,1,"a, b",01-Jan-24,100.0
7 days,10.5,1,,01-Jan-24,100.0
30 days,0.0,,x,2-JAN-24,-0.0
30 days,,3,x,2-JAN-24,0.0
"""
REPAYMENTS = """repayment_type,amount,rep_month,date_time,customer_id
Manual,5.25,202401,05-JAN-24 01.02.03.000000000 PM,1
" Manual",5.25,202401,05-JAN-24,1
"one, ""two""
three",,202402,not a date,
"",1.0,202402,,1
"""


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "loans.csv").write_text(LOANS)
    (tmp_path / "repayments.csv").write_text(REPAYMENTS)
    return str(tmp_path)


def test_load_twice(spark, exports):
    for _ in range(2):
        rows = {tuple(r) for r in runs.load_csv_exports(spark, exports, "hand_made").collect()}
        assert rows == {
            ("loans", "customer_id", 4, 3, 2), ("loans", "disb_date", 4, 4, 2), ("loans", "tenure", 4, 4, 2),
            ("loans", "loan_amount", 4, 4, 2), ("loans", "loan_fee", 4, 3, 2),
            ("repayments", "customer_id", 4, 3, 1), ("repayments", "date_time", 4, 2, 2), ("repayments", "amount", 4, 3, 2),
            ("repayments", "rep_month", 4, 4, 2), ("repayments", "repayment_type", 4, 3, 3),
        }
    kinds = {r[0] for r in spark.table("hand_made.repayments").select("repayment_type").collect()}
    assert kinds == {"Manual", " Manual", 'one, "two"\nthree', None}


def test_bad_loan_changes_nothing(spark, exports):
    runs.load_csv_exports(spark, exports, "kept")
    with open(f"{exports}/loans.csv", "a") as fh:
        fh.write("soon,1.0,9,x,01-Jan-24,5.0\n")
    with pytest.raises(Exception, match="unparseable tenure"):
        runs.load_csv_exports(spark, exports, "kept")
    assert spark.table("kept.loans").count() == spark.table("kept.repayments").count() == 4


def test_view_lasts_and_is_kept(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    for name in ("loans", "repayments"):
        store.write_csv(read_raw(spark, folder, name), f"{tmp_path}/{name}.csv")
    runs.load_csv_exports(spark, str(tmp_path), "whole")
    later = spark.newSession()
    view = later.table("whole.loan_performance_view")
    wanted = jobs.loan_performance(spark, folder)
    assert view.dtypes == wanted.dtypes
    assert view.selectExpr("count(1)", "sum(cast(xxhash64(*) as decimal(38,0)))").first() == wanted.selectExpr("count(1)", "sum(cast(xxhash64(*) as decimal(38,0)))").first()
    spark.sql("CREATE OR REPLACE VIEW whole.loan_performance_view AS SELECT 1 AS own")
    runs.load_csv_exports(spark, str(tmp_path), "whole")
    assert spark.table("whole.loan_performance_view").columns == ["own"]


def test_another_process_opens_the_tables(tmp_path, exports):
    """Two sessions of their own, one after the other, that share nothing but the work folder."""
    code = """
import sys
from loanbook.plans import runs
from loanbook.session import build_session
spark = build_session("local[2]", 2, {"spark.checkpoint.dir": sys.argv[1], "spark.sql.warehouse.dir": sys.argv[1] + "/warehouse"})
if sys.argv[3] == "load":
    runs.load_csv_exports(spark, sys.argv[2])
print("pairs", runs.open_performance_view(spark).count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for step in ("load", "open", "load"):
        done = subprocess.run(
            [sys.executable, "-c", code, str(tmp_path / "shared"), exports, step], cwd=root, capture_output=True, text=True, timeout=300
        )
        assert "pairs 8" in done.stdout, done.stderr[-2000:]
