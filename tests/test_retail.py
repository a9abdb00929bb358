"""Purchase typing, the customer metric and its table loads on hand-made rows.

All invoices, customers, prices and reviews here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallylake.functions import schemas as sc
from tallylake.operators import purchases as pu
from tallylake.operators import reviews as rv
from tallylake.plans import retail_lake as rl
from tallylake.sources import catalog as cat

RAW = "InvoiceNo string, StockCode string, detail string, Quantity string, InvoiceDate string, UnitPrice string, customerid string, Country string, insert_date date"
REVIEWS = "cid string, positive_review boolean, insert_date string, review_id bigint, review_text string"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def purchase(invoice="536365", qty="1", price="1.000", customer="1", date=D1, when="2024-01-01 10:00:00", stock="85123A", country="France", detail="MUG"):
    return (invoice, stock, detail, qty, when, price, customer, country, date)


def test_typing_reads_declared_types_and_nulls_what_does_not_fit(spark):
    rows = [
        purchase(qty=" 3", price="2.550", customer="00017"),
        purchase(qty="x", price="100000.000", when="bad", customer="abc"),
        purchase(invoice="C5363650001234", qty="-2", when="01/31/2024 09:05", country="United Kingdom of GB+NI"),
        purchase(qty=None, price=None, customer=None, when=None),
    ]
    typed = sc.typed_purchase_lines(spark.createDataFrame(rows, RAW)).collect()
    first, bad, ret, empty = typed
    assert (first["Quantity"], first["UnitPrice"], first["customerid"]) == (3, Decimal("2.550"), 17)
    assert (bad["Quantity"], bad["UnitPrice"], bad["InvoiceDate"], bad["customerid"]) == (None, None, None, None)
    assert ret["InvoiceNo"] == "C536365000" and ret["Country"] == "United Kingdom of GB"
    assert ret["InvoiceDate"] == dt.datetime(2024, 1, 31, 9, 5) and ret["Quantity"] == -2
    assert all(empty[c] is None for c in ("Quantity", "UnitPrice", "customerid", "InvoiceDate"))


def test_field_failures_report_each_bad_field_and_strict_mode_raises(spark):
    rows = [purchase(qty="x", price="100000.000", when="bad"), purchase(invoice="53636500000001"), purchase()]
    raw = spark.createDataFrame(rows, RAW)
    failures = sorted((r["column"], r["raw_value"]) for r in sc.purchase_field_failures(raw).collect())
    assert failures == [
        ("InvoiceDate", "bad"),
        ("InvoiceNo", "53636500000001"),
        ("Quantity", "x"),
        ("UnitPrice", "100000.000"),
    ]
    with pytest.raises(sc.ConformanceError):
        sc.strict_typed_purchase_lines(raw)
    assert sc.strict_typed_purchase_lines(spark.createDataFrame([purchase()], RAW)).count() == 1


def edge_case_inputs(spark):
    """A return, an anonymous purchase, a NULL verdict, a buyer with no reviews,
    a reviewer with no purchases and a non-numeric reviewer id (all made up)."""
    purchases = spark.createDataFrame(
        [
            purchase(customer="1", qty="2", price="2.550", date=D1),
            purchase(customer="1", qty="-1", price="2.550", date=D1),
            purchase(customer="1", qty="3", price="1.000", date=D2),
            purchase(customer="2", qty="1", price="9.999", date=D1),
            purchase(customer=None, qty="5", price="1.000", date=D1),
        ],
        RAW,
    )
    reviews = spark.createDataFrame(
        [
            ("1", True, "2024-01-01", 1, "great"),
            ("1", False, "2024-01-01", 2, "bad"),
            (" 01", None, "2024-01-01", 3, "meh"),
            ("3", True, "2024-01-01", 4, "fine"),
            ("abc", True, "2024-01-01", 5, "ok"),
            ("1", True, "2024/01/01", 6, "wrong date format"),
        ],
        REVIEWS,
    )
    return purchases, reviews


EXPECTED_METRIC = [
    (1, Decimal("2.55000"), 1, 3, D1),
    (1, Decimal("3.00000"), 0, 0, D2),
    (2, Decimal("9.99900"), 0, 0, D1),
]


def metric_rows(df):
    return sorted(
        (r["customerid"], r["amount_spent"], r["review_score"], r["review_count"], r["insert_date"]) for r in df.collect()
    )


def test_behavior_metric_aggregates_each_side_before_joining(spark):
    purchases, reviews = edge_case_inputs(spark)
    assert metric_rows(rv.behavior_metric(purchases, reviews)) == EXPECTED_METRIC


def test_metric_table_loads_replace_dates_and_clear_empty_ones(spark, scratch_dir):
    purchases, reviews = edge_case_inputs(spark)
    cat.create_namespace(spark, "metric_load_case")
    name = "metric_load_case.user_behavior_metric"
    cat.drop_table(spark, name)
    rl.create_metric_table(spark, name)
    metric = rv.behavior_metric(purchases, reviews)
    for d in ["2024-01-02", "2024-01-01", "2024-01-02"]:
        rl.load_metric_date(spark, name, metric, d)
    assert metric_rows(spark.table(name)) == EXPECTED_METRIC
    rl.load_metric_dates(spark, name, metric, ["2024-01-01", "2024-01-02"])
    assert metric_rows(spark.table(name)) == EXPECTED_METRIC
    rl.load_metric_dates(spark, name, metric.where(F.lit(False)), ["2024-01-02"])
    assert metric_rows(spark.table(name)) == EXPECTED_METRIC[0:1] + EXPECTED_METRIC[2:]


def test_metric_catch_up_loads_only_due_dates_and_then_nothing(spark, scratch_dir):
    purchases, reviews = edge_case_inputs(spark)
    cat.create_namespace(spark, "metric_catch_up_case")
    name = "metric_catch_up_case.user_behavior_metric"
    cat.drop_table(spark, name)
    ledger = os.path.join(scratch_dir, "ledger")
    older = purchases.where(F.col("insert_date") == F.lit(D1)).where(F.col("Quantity") != "-1")
    rl.load_metric_with_ledger(spark, name, older, reviews, ledger, ["2024-01-01"])
    assert rl.due_metric_dates(spark, purchases, reviews, ledger) == ["2024-01-01", "2024-01-02"]
    assert rl.catch_up_metric(spark, name, purchases, reviews, ledger) == ["2024-01-01", "2024-01-02"]
    assert metric_rows(spark.table(name)) == EXPECTED_METRIC
    assert rl.catch_up_metric(spark, name, purchases, reviews, ledger) == []


def test_invoice_totals_and_returns(spark):
    rows = [
        purchase(invoice="A1", qty="2", price="1.500", customer="7"),
        purchase(invoice="A1", qty="1", price=None, customer="5"),
        purchase(invoice="C9", qty="-1", price="1.500", customer="7"),
    ]
    raw = spark.createDataFrame(rows, RAW)
    totals = {r["InvoiceNo"]: r for r in pu.invoice_totals(raw).collect()}
    assert totals["A1"]["lines"] == 2 and totals["A1"]["total"] == Decimal("3.00000")
    assert totals["A1"]["customerid"] == 5 and totals["A1"]["is_return"] is False
    assert totals["C9"]["is_return"] is True
    ret = pu.returns_by_customer(raw).collect()
    assert [(r["customerid"], r["sold_value"], r["returned_value"], r["returned_lines"], r["return_rate"]) for r in ret] == [
        (7, Decimal("3.00000"), Decimal("1.50000"), 1, 0.5)
    ]


def test_review_duplicates_tell_identical_copies_from_conflicting_ones(spark):
    rows = [
        ("1", True, "2024-01-01", 10, "x"),
        ("1", True, "2024-01-01", 10, "x"),
        ("2", None, "2024-01-01", 11, "y"),
        ("2", False, "2024-01-01", 11, "y"),
        ("3", True, "2024-01-01", 12, "z"),
    ]
    dups = sorted(tuple(r) for r in rv.duplicate_reviews(spark.createDataFrame(rows, REVIEWS)).collect())
    assert dups == [(10, 2, True), (11, 2, False)]
