"""Totals that don't fit their type, groups without a key, and small basket tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tallylake.functions.parse import invoice_timestamp, plain_decimal
from tallylake.operators import purchases as pu
from tallylake.operators.baskets import frequently_bought_together
from tallylake.plans.retail_lake import input_fingerprints

SCHEMA = (
    "InvoiceNo string, StockCode string, detail string, Quantity string, InvoiceDate string, "
    "UnitPrice string, customerid string, Country string, insert_date date"
)


def lines(spark, *rows):
    """Purchase lines from (invoice, stock code, detail, quantity, price)."""
    day = dt.date(2024, 1, 2)
    return spark.createDataFrame(
        [(i, s, d, q, "2024-01-02 08:00:00", p, "7", "France", day) for i, s, d, q, p in rows], SCHEMA
    )


def test_a_total_too_large_for_its_type_is_an_error(spark):
    huge = lines(spark, *[("1", "big", "x", "2000000000", "99999.999")] * 3, ("1", "small", "x", "1", "1.000"))
    with pytest.raises(PySparkException, match="does not fit"):
        pu.top_products_by_revenue(huge).collect()


def test_an_amount_too_large_for_its_type_is_an_error(spark):
    df = spark.createDataFrame([("9" * 25,)], "v string")
    with pytest.raises(PySparkException, match="does not fit"):
        df.select(plain_decimal("v")).collect()
    assert spark.createDataFrame([("n/a",)], "v string").select(plain_decimal("v")).first()[0] is None


def test_lines_without_a_key_form_a_group(spark):
    raw = lines(spark, (None, None, "a", "2", "1.000"), (None, None, "b", "1", "3.000"), ("C1", "s", "a", "-1", "4.000"))
    invoices = {r.InvoiceNo: (r.lines, float(r.total), r.is_return) for r in pu.invoice_totals(raw).collect()}
    assert invoices == {None: (2, 5.0, None), "C1": (1, -4.0, True)}
    assert [(r.StockCode, float(r.revenue), r["rank"]) for r in pu.top_products_by_revenue(raw).collect()] == [(None, 5.0, 1), ("s", -4.0, 2)]
    assert sorted(r.detail for r in pu.product_description_conflicts(raw).collect()) == ["a", "b"]


def test_pairs_in_few_baskets(spark):
    raw = lines(spark, *[(i, s, "x", "1", "1.000") for i in ("1", "2", "C3") for s in ("a", "b", "a", None)])
    assert frequently_bought_together(raw).count() == 0
    assert [tuple(r) for r in frequently_bought_together(raw, 2).collect()] == [("a", "b", 2)]


def test_a_value_moved_to_another_column_changes_the_fingerprint(spark):
    reviews = spark.createDataFrame([], "cid string, positive_review boolean, insert_date string")
    one, other = lines(spark, ("5", None, "x", "1", "1.000")), lines(spark, (None, "5", "x", "1", "1.000"))
    assert input_fingerprints(one, reviews).first() != input_fingerprints(other, reviews).first()


@pytest.mark.parametrize("text", ["2024-01-02 10:00:60", "1/2/2024 10:00", "01/02/2024 7:00"])
def test_times_out_of_form_are_not_read(spark, text):
    assert spark.createDataFrame([(text,)], "v string").select(invoice_timestamp("v")).first()[0] is None
