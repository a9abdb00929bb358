"""Reports return the same rows when lists are too long for the driver and sides too large to broadcast."""

from __future__ import annotations

import pytest

from tallylake.operators import landings
from tallylake.operators.joins import join_small
from tallylake.plans import loan_reports as lr
from tallylake.plans import tracker_runs as tr
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (tr.loan_clean_book, tr.LOAN_CLEAN_BOOK_SQL),
    (lr.loan_book_rollforward, lr.LOAN_BOOK_ROLLFORWARD_SQL),
    (lr.loan_category_day_change, lr.LOAN_CATEGORY_DAY_CHANGE_SQL),
    (lr.loan_snapshot_diff, lr.LOAN_SNAPSHOT_DIFF_SQL),
    (lr.loan_status_history, lr.LOAN_STATUS_HISTORY_SQL),
    (lr.loan_vintage_cohort, lr.LOAN_VINTAGE_COHORT_SQL),
    (lr.loan_extract_quarantine, lr.LOAN_EXTRACT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_large_inputs_take_the_other_plan_to_the_same_rows(spark, tables_odd, monkeypatch, run, sql):
    monkeypatch.setattr(landings, "MAX_LISTED", 0)
    monkeypatch.setattr(join_small, "__defaults__", ("inner", 0))
    assert_same_rows(spark_rows(run(spark, tables_odd)), duck_rows(tables_odd, sql))
