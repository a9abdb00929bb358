"""Typed loan rows and the monthly balance movements, against rows worked out by hand.

The loans written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallylake.operators import clean_book as cb
from tallylake.plans import cli
from tallylake.plans import tracker_jobs as tj
from tallylake.sources import lake as lk
from tallylake.sources.tables import LOAN_EXTRACT_COLUMNS
from tests.oracle import explain_text

LANDED = ", ".join(f"{c} string" for c in (*LOAN_EXTRACT_COLUMNS, "run_date")) + ", landed_at timestamp_ntz"


def loan(loan_id="L1", run_date="2024-01-01", landed=1, **fields):
    row = dict.fromkeys(LOAN_EXTRACT_COLUMNS) | {"loan_id": loan_id, "loan_category": "HOME"} | fields
    return (*row.values(), run_date, dt.datetime(2024, 3, 1, landed))


def clean(spark, **fields):
    (row,) = cb.clean_rows(spark.createDataFrame([loan(**fields)], LANDED)).collect()
    return row


def test_numbers_are_read_with_separators_and_rounded_away_from_zero(spark):
    row = clean(spark, amount=" 1,234.005 ", balance="-0.005", interest_rate="3.14155", term_months=" -012 ")
    assert (row["amount"], row["balance"], row["interest_rate"]) == (Decimal("1234.01"), Decimal("-0.01"), Decimal("3.1416"))
    assert row["term_months"] == -12
    # Very long fractions and leading zeros are still numbers.
    row = clean(spark, amount="0.00" + "4" * 60, balance="0" * 50 + "7", interest_rate="99999.99994")
    assert (row["amount"], row["balance"], row["interest_rate"]) == (Decimal("0.00"), Decimal("7.00"), Decimal("99999.9999"))


def test_unreadable_and_too_large_fields_give_null_but_keep_the_row(spark):
    row = clean(spark, amount="12,34", balance="9" * 21, interest_rate="99999.99995", term_months="+3", opened_on="31/02/2024")
    assert [row[c] for c in ("amount", "balance", "interest_rate", "term_months", "opened_on")] == [None] * 5
    assert row["loan_id"] == "L1"
    row = clean(spark, amount="1e3", balance=".5", interest_rate="5.", term_months="99999999999", opened_on=" 05/02/2024 ")
    assert [row[c] for c in ("amount", "balance", "interest_rate", "term_months")] == [None] * 4
    assert row["opened_on"] == dt.date(2024, 2, 5)


def test_categories_fold_and_only_exact_repeats_collapse(spark):
    rows = [loan(loan_category=" équipement"), loan(loan_category=" équipement"), loan(loan_category="ÉQUIPEMENT"), loan(loan_category=None)]
    cleaned = cb.clean_rows(spark.createDataFrame(rows, LANDED))
    assert sorted(str(r["loan_category"]) for r in cleaned.collect()) == ["None", "ÉQUIPEMENT", "ÉQUIPEMENT"]


def test_a_later_landing_replaces_its_run_date_only(spark, scratch_dir):
    lake = lk.Lake(scratch_dir)
    stage = lake.stage(tj.CLEAN_BOOK)
    tj.publish_clean_book(spark.createDataFrame([loan("A"), loan("B"), loan("C", "2024-01-02")], LANDED), stage)
    tj.publish_clean_book(spark.createDataFrame([loan("D")], LANDED), stage)
    table = spark.table(tj.serve_clean_book(spark, lake, "clean_book_case"))
    assert sorted((r["run_date"], r["loan_id"]) for r in table.collect()) == [("2024-01-01", "D"), ("2024-01-02", "C")]
    assert table.schema == spark.createDataFrame([], cb.CLEAN_BOOK_COLUMNS).schema


def test_repeats_and_dates_are_brought_together_by_one_shuffle(spark):
    rows = [loan(str(i % 50), f"2024-01-0{1 + i % 3}") for i in range(300)]
    found = cb.distinct_by_date(spark.createDataFrame(rows, LANDED))
    assert explain_text(found, "simple").count("Exchange") == 1
    assert sorted((r["loan_id"], r["run_date"]) for r in found.collect()) == sorted({(r[0], r[-2]) for r in rows})
    plan = explain_text(cb.clean_rows(spark.createDataFrame(rows, LANDED)), "simple")
    assert plan.count("Exchange rangepartitioning(run_date") == 1 and "Exchange hashpartitioning" not in plan


def test_the_command_line_types_the_raw_zone(spark, scratch_dir):
    raw = lk.Lake(scratch_dir).raw(tj.TRACKER)
    for date, amount in (("2024-01-01", "1,000.00"), ("2024-01-02", "n/a")):
        lk.land_extract(spark.createDataFrame([loan(amount=amount)], LANDED).drop("run_date"), raw, date)
    cli.main(["clean-book", "--lake", scratch_dir, "--namespace", "typed_case"])
    cli.main(["clean-book", "--lake", scratch_dir, "--namespace", "typed_case", "--run-date", "2024-01-02"])
    rows = spark.table("typed_case.loan_book").orderBy("run_date").collect()
    assert [(r["run_date"], r["amount"]) for r in rows] == [("2024-01-01", Decimal("1000.00")), ("2024-01-02", None)]


def test_movements_explain_the_change_of_balance(spark):
    rows = [
        loan("STAYS", "2024-01-05", balance="100.00"),
        loan("GOES", "2024-01-05", balance="10.00"),
        loan("MOVES", "2024-01-05", balance="7.00"),
        loan("ANY", "2024-01-20", balance="999.00"),  # not a boundary date
        loan("STAYS", "2024-01-31", balance="90.00"),
        loan("STAYS", "2024-01-31", balance="90.00"),  # an exact repeat
        loan("MOVES", "2024-01-31", balance="6.00", loan_category="car "),
        loan("NEW", "2024-01-31", balance="3.00"),
        loan("NEW", "2024-01-31", balance="n/a"),
        loan(None, "2024-01-31", balance="50.00"),
        loan("STAYS", "2024-02-28", balance="1.00"),  # an earlier landing of the date
        loan("STAYS", "2024-02-28", landed=2, balance="80.00"),
    ]
    found = cb.balance_rollforward(spark.createDataFrame(rows, LANDED)).orderBy("month", "loan_category").collect()
    assert [(r[0], r[1], *map(float, r[2:])) for r in found] == [
        # month, category, opening, added, removed, changed, reclassified, closing
        ("2024-01", "CAR", 0, 0, 0, 0, 6, 6),
        ("2024-01", "HOME", 117, 3, -10, -10, -7, 93),
        ("2024-02", "CAR", 6, 0, -6, 0, 0, 0),
        ("2024-02", "HOME", 93, 0, -3, -10, 0, 80),
    ]


def test_movements_add_up_to_the_cent_when_balances_hold_fractions_of_cents(spark):
    rows = [loan("A", balance="0.004"), loan("B", balance="0.004")]
    rows += [loan(i, "2024-01-31", balance="0.004") for i in ("A", "C", "D", "E")]
    (r,) = cb.balance_rollforward(spark.createDataFrame(rows, LANDED)).collect()
    assert (r["opening"], r["closing"]) == (Decimal("0.01"), Decimal("0.02"))
    assert r["opening"] + sum(r[m] for m in cb.MOVEMENTS) == r["closing"]


def test_empty_tables_give_no_movements(spark):
    assert cb.balance_rollforward(spark.createDataFrame([], LANDED)).collect() == []
    assert cb.clean_rows(spark.createDataFrame([], LANDED)).collect() == []
