"""Text parsing rules, label folding, and importing the package without a session.

The text values parsed here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import importlib
import pkgutil

import pytest

import tallylake
from tallylake.functions import parse as p


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(tallylake.__path__, "tallylake.")]
    assert len(names) > 15
    for name in names:
        importlib.import_module(name)


@pytest.mark.parametrize(
    "text, ok",
    [("12", True), ("-12.50", True), ("0.5", True), ("1,234.00", False), ("n/a", False), (" 12", False),
     ("12.", False), (".5", False), ("+1", False), ("12\n", False), (None, False)],
)
def test_plain_decimal_rule(spark, text, ok):
    row = spark.createDataFrame([(text,)], "v string").select(p.is_plain_decimal("v").alias("ok")).first()
    assert row["ok"] is ok


def test_dates_and_times_parse_only_their_formats(spark):
    df = spark.createDataFrame(
        [("2024-01-31", "31/01/2024", "2024-01-31 23:59:58", "01/31/2024 07:05"),
         ("2024-02-30", "30/02/2024", "2024-13-01 00:00:00", "bad")],
        "iso string, dmy string, ts string, us string",
    )
    good, bad = df.select(
        p.iso_date("iso").alias("a"), p.day_first_date("dmy").alias("b"),
        p.invoice_timestamp("ts").alias("c"), p.invoice_timestamp("us").alias("d"),
    ).collect()
    assert tuple(good) == (dt.date(2024, 1, 31), dt.date(2024, 1, 31), dt.datetime(2024, 1, 31, 23, 59, 58), dt.datetime(2024, 1, 31, 7, 5))
    assert tuple(bad) == (None, None, None, None)


def test_label_folding_laws(spark):
    values = ["home", " HOME", "HOME ", "ÉQUIPEMENT", "ÉQUIPEMENT", "NULL", None]
    folded = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(p.normalize_label("v")).collect()]
    assert folded[:3] == ["HOME", "HOME", "HOME"]
    assert folded[3] == folded[4] == "ÉQUIPEMENT"
    assert folded[5] == "NULL" and folded[6] is None
    assert all(p.normalize_label_text(f) == f for f in folded if f is not None)


def test_trimmed_integer_and_decimal(spark):
    row = spark.createDataFrame([(" 007 ", "99999.999", "100000.000", "x")], "a string, b string, c string, d string").select(
        p.trimmed_integer("a"), p.trimmed_decimal("b", 8, 3), p.trimmed_decimal("c", 8, 3), p.trimmed_integer("d")
    ).first()
    assert row[0] == 7 and str(row[1]) == "99999.999" and row[2] is None and row[3] is None
