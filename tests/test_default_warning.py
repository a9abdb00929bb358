"""Which loans are scored for default, from what, and how well they are ranked."""

from __future__ import annotations

import datetime as dt

from tallylake.operators import default_warning as dw
from tallylake.operators.forecast import last_known_date
from tallylake.plans import model_runs as mr
from tallylake.sources import tables as tb

SCHEMA = "loan_id string, run_date string, loan_status string, amount string, balance string, landed_at timestamp_ntz"


def book(spark, *rows):
    """Snapshots from (loan, run date, status)."""
    return spark.createDataFrame([(*r, "100.00", "50.00", dt.datetime(2024, 5, 1)) for r in rows], SCHEMA)


def test_only_open_loans_are_scored_and_later_rows_change_nothing(spark):
    known = [
        ("ok", "2024-01-01", "CURRENT"), ("ok", "2024-01-02", None),
        ("late", "2024-01-01", "LATE"), ("late", "2024-01-02", "LATE"),
        ("gone", "2024-01-01", "CURRENT"),
        ("lost", "2024-01-01", "DEFAULTED"), ("lost", "2024-01-02", "CURRENT"),
        (None, "2024-01-02", "LATE"),
    ]
    later = [("ok", "2024-01-20", "DEFAULTED"), ("new", "2024-02-01", "LATE")]
    snapshots = book(spark, *known, *later)
    assert last_known_date(snapshots, dw.DAYS_AHEAD) == "2024-01-02"
    warnings = dw.warn_of_defaults(snapshots, "2024-01-02")
    assert {tuple(r) for r in warnings.collect()} == {("ok", "2024-01-02", 0.0), ("late", "2024-01-02", 1.0)}
    assert dw.ranking_quality(warnings, snapshots, "2024-01-02") == (0.0, 1)


def test_late_loans_are_learnt_to_default(spark):
    loans = [(f"{s}{i}", s) for s in ("LATE", "CURRENT") for i in range(20)]
    rows = [(name, day, status) for name, status in loans for day in ("2024-01-01", "2024-02-15")]
    rows += [(f"LATE{i}", "2024-01-20", "DEFAULTED") for i in range(10)] + [("LATE_now", "2024-02-15", "LATE")]
    scores = {r.loan_id: r.default_probability for r in dw.warn_of_defaults(book(spark, *rows), "2024-02-15").collect()}
    assert len(scores) == 31
    assert scores["LATE_now"] > 0.3 > 0.1 > scores["CURRENT0"]


def test_defaults_of_the_given_book_are_ranked_first(spark, tables_large):
    snapshots = tb.loan_snapshots(spark, tables_large)
    as_of = last_known_date(snapshots, dw.DAYS_AHEAD)
    warnings = mr.loan_default_warning(spark, tables_large)
    assert warnings.count() == warnings.select("loan_id").distinct().count()
    quality, defaults = dw.ranking_quality(warnings, snapshots, as_of)
    assert defaults >= 20
    assert quality >= 0.8
