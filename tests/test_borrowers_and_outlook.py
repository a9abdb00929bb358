"""Borrowers over periods, the lifetime chance of default, and exact totals.  All loans are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.operators import active_borrowers as ab
from tallylake.operators.landings import current_rows
from tallylake.operators.lifetime_default import default_outlook, lifetime_default
from tallylake.operators.loan_book import book_by_category
from tallylake.plans import tracker_jobs as tj
from tallylake.plans.tracker_runs import loan_active_borrowers
from tallylake.sources import lake as lk
from tallylake.sources import tables as tb

BOOK = "loan_id string, customer_id string, loan_category string, amount string, balance string, loan_status string, run_date string, landed_at timestamp_ntz"


def loan(spark, *rows):
    made = [(i, c, cat, a, b, s, d, dt.datetime.fromisoformat(d) + dt.timedelta(hours=h)) for i, c, cat, a, b, s, d, h in rows]
    return spark.createDataFrame(made, BOOK)


def test_borrowers_of_default_periods_are_within_five_percent(spark, tables_odd):
    got = {tuple(r)[:3]: r[3] for r in loan_active_borrowers(spark, tables_odd).collect()}
    rows = current_rows(tb.loan_snapshots(spark, tables_odd)).select("run_date", "loan_category", "customer_id").distinct().collect()
    expected = {}
    for last in {r.run_date for r in rows}:
        first = (dt.date.fromisoformat(last) - dt.timedelta(days=29)).isoformat()
        for r in rows:
            if first <= r.run_date <= last:
                expected.setdefault((first, last, r.loan_category), set()).add(r.customer_id)
    assert set(got) == set(expected)
    for key, borrowers in expected.items():
        exact = len(borrowers - {None})
        assert abs(got[key] - exact) <= 0.05 * exact, key


def test_a_later_landing_replaces_only_its_dates_summaries(spark, scratch_dir):
    rows = [(str(i), f"C{i}", "HOME", None, None, "CURRENT", f"2024-01-0{1 + i % 2}", 1) for i in range(10)]
    tj.summarize_borrowers(spark, loan(spark, *rows, ("x", None, None, None, None, None, "2024-01-02", 1)), scratch_dir)
    assert tj.summarize_borrowers(spark, loan(spark, ("1", "C1", "HOME", None, None, None, "2024-01-02", 9)), scratch_dir) == ["2024-01-02"]
    summaries = lk.read_stage(spark, scratch_dir, ab.SUMMARY_SCHEMA)
    periods = [("2024-01-01", "2024-01-01"), ("2024-01-01", "2024-02-29"), ("2023-12-30", "2023-12-31"), ("2024-01-01", "2024-01-01")]
    got = sorted(tuple(r) for r in ab.borrowers_in_periods(summaries, periods).collect())
    assert got == [("2024-01-01", "2024-01-01", "HOME", 5), ("2024-01-01", "2024-02-29", "HOME", 6)]


def test_outlook_of_a_chain_solved_by_hand():
    """CURRENT: 8 stay, 2 become late. LATE: 5 recover, 3 default, 2 close."""
    moves = {("CURRENT", "CURRENT"): 8, ("CURRENT", "LATE"): 2, ("LATE", "CURRENT"): 5, ("LATE", "DEFAULTED"): 3, ("LATE", "CLOSED"): 2,
             ("DEFAULTED", "CURRENT"): 9, ("FROZEN", "FROZEN"): 4, ("NEW", "FROZEN"): 1}
    got = default_outlook(moves)
    # From LATE half of the loans come back through CURRENT, which always leads to LATE again after 5 steps on average.
    assert got["LATE"] == pytest.approx((0.6, 7.0))
    assert got["CURRENT"] == pytest.approx((0.6, 12.0))
    assert got["DEFAULTED"] == (1.0, 0.0)
    assert got["CLOSED"] == got["FROZEN"] == got["NEW"] == (0.0, None)
    assert default_outlook({}) == {"DEFAULTED": (1.0, 0.0)}


def test_balance_at_stake(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-05"]
    rows = []
    for i, path in enumerate(["CCL", "CLD", "CLC", "CCC"]):
        names = {"C": "CURRENT", "L": "LATE", "D": "DEFAULTED"}
        rows += [(f"L{i}", "C", "HOME", None, "100.50", names[s], d, 1) for s, d in zip(path, days, strict=True)]
    rows += [rows[2], ("N", "C", None, None, "n/a", None, days[2], 1), ("Z", "C", "CAR", None, "7", "ODD", days[2], 1)]
    got = {(r.loan_category, r.loan_status): tuple(r)[2:] for r in lifetime_default(loan(spark, *rows)).collect()}
    # Moves: CURRENT to CURRENT 3 (two on the first day), to LATE 3; LATE to DEFAULTED 1, to CURRENT 1.
    assert set(got) == {("HOME", "LATE"), ("HOME", "DEFAULTED"), ("HOME", "CURRENT"), (None, None), ("CAR", "ODD")}
    assert got["HOME", "DEFAULTED"] == (Decimal("100.50"), 1.0, 0.0, 100.5)
    assert got["HOME", "CURRENT"][:2] == (Decimal("201.00"), pytest.approx(1.0))
    assert got["HOME", "LATE"][0] == Decimal("100.50")
    assert got[None, None] == (None, None, None, None)
    assert got["CAR", "ODD"] == (Decimal("7.00"), 0.0, None, 0.0)


def test_totals_are_rounded_once_and_hold_long_amounts(spark):
    rows = [(str(i), "C", "HOME", "0.004", "1234567890123456789.25" if i else "0.005", "CURRENT", "2024-01-01", 1) for i in range(3)]
    got = book_by_category(loan(spark, *rows)).first()
    assert got.amount_total == Decimal("0.01")
    assert got.balance_total == Decimal("2469135780246913578.51")
    assert [f.dataType.simpleString() for f in book_by_category(loan(spark, *rows)).schema.fields if "total" in f.name] == ["decimal(22,2)"] * 2
    with pytest.raises(Exception, match="does not fit"):
        book_by_category(loan(spark, ("1", "C", "HOME", "9" * 21, None, None, "2024-01-01", 1))).collect()


def test_outlook_of_an_empty_book(spark):
    assert lifetime_default(loan(spark, ("1", "C", "A", "1", "1", "X", "2024-01-01", 1)).where(F.lit(False))).count() == 0
