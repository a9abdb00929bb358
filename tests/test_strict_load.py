"""Strict loading of purchase lines: a date with a failing field leaves nothing behind.

The purchase lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tallylake.functions import schemas as sc
from tallylake.plans import retail_lake as rl
from tallylake.sources import catalog as cat


def test_a_refused_date_raises_and_writes_nothing(spark):
    good, bad = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    line = lambda invoice, quantity, day: (invoice, "A", "X", quantity, "2024-01-01 10:00:00", "1.000", "7", "FR", day)
    lines = spark.createDataFrame(
        [line("1", "2", good), line("1", "2", good), line("3", "x", bad), line("2", "y", bad), line("1", "1", bad)],
        sc.PURCHASE_RAW_COLUMNS_DDL,
    )
    cat.create_namespace(spark, "strict_case")
    with pytest.raises(sc.ConformanceError, match="2024-01-02.*Quantity.*y"):
        rl.load_purchase_date(spark, "strict_case.one", lines, "2024-01-02")
    assert spark.table("strict_case.one").count() == 0
    rl.load_purchase_date(spark, "strict_case.one", lines, "2024-01-01")
    refused = rl.load_conforming_purchases(spark, "strict_case.all", lines).collect()
    assert [(r.insert_date, r.InvoiceNo, r.column, r.raw_value) for r in refused] == [(bad, "2", "Quantity", "y")]
    assert spark.table("strict_case.all").count() == spark.table("strict_case.one").count() == 2
