"""Recommendations: complete lists, companions found, and quality against the most bought products."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallylake.operators import recommend as rc
from tallylake.plans.model_runs import product_recommendations
from tallylake.sources import tables as tb

LINES = "customerid string, StockCode string, Quantity string, insert_date date"


def test_lists_are_complete_and_companions_come_first(spark):
    """Made-up customers: lamps are bought with bulbs, everybody buys bags."""
    rows, day = [], dt.date(2024, 1, 1)
    for c in range(300):
        mine = ["BAG"] if c % 9 else ["BAG", "CUP"]
        mine += ["LAMP", "BULB"] if c % 10 == 0 else []
        rows += [(f" {c}", s, "1", day + dt.timedelta(c % 5)) for s in mine]
    rows += [("900", "LAMP", "1", day), ("901", "BAG", "-1", day), (None, "PEN", "1", day), ("902", None, "1", day), ("903", "PEN", "2", day)]
    got = defaultdict(list)
    for r in rc.recommend_products(spark.createDataFrame(rows, LINES), count=3).orderBy("customerid", "rank").collect():
        assert r.rank == len(got[r.customerid]) + 1
        got[r.customerid].append(r.StockCode)
    assert set(got) == {*range(300), 900, 903}
    assert got[903] == ["BAG", "CUP", "LAMP"]
    assert got[900][:2] == ["BAG", "BULB"]
    assert got[0] == ["PEN"]
    assert all(len(v) == 3 for c, v in got.items() if c % 10 and c % 9)
    assert rc.recommend_products(spark.createDataFrame([], LINES)).count() == 0


def test_customers_with_most_products_get_full_lists(spark):
    rows = [("1", f"P{i:03}", "1", dt.date(2024, 1, 1)) for i in range(95)] + [("2", f"P{i:03}", "1", dt.date(2024, 1, 1)) for i in range(100)]
    got = defaultdict(set)
    for r in rc.recommend_products(spark.createDataFrame(rows, LINES)).collect():
        got[r.customerid].add(r.StockCode)
    assert got == {1: {f"P{i:03}" for i in range(95, 100)}}


def test_quality_and_rows_on_large_tables(spark, tables_large):
    """The share of customers who buy a recommended product is at least 0.9 times that of the most bought ones."""
    lines = tb.purchase_lines(spark, tables_large)
    until = rc.last_known_load(lines)
    pairs = lambda rows: {tuple(r) for r in rc.product_visits(rows).select("customerid", "StockCode").distinct().collect()}
    known = pairs(lines.where(F.col("insert_date") <= F.lit(until)))
    new = pairs(lines.where(F.col("insert_date") > F.lit(until))) - known
    buyers, held, later = defaultdict(int), defaultdict(set), defaultdict(set)
    for c, s in known:
        buyers[s] += 1
        held[c].add(s)
    for c, s in new:
        if c in held:
            later[c].add(s)
    assert len(later) >= 100
    popular = sorted(buyers, key=lambda s: (-buyers[s], s))
    recommended = defaultdict(dict)
    for r in product_recommendations(spark, tables_large).collect():
        recommended[r.customerid][r.rank] = r.StockCode
    for c, mine in held.items():
        assert sorted(recommended[c]) == list(range(1, min(10, len(buyers) - len(mine)) + 1))
        codes = set(recommended[c].values())
        assert len(codes) == len(recommended[c]) and not codes & mine and codes <= set(buyers)
    plain = {c: {*[s for s in popular if s not in held[c]][:10]} for c in later}
    share = lambda lists: sum(bool(set(lists[c]) & later[c]) for c in later) / len(later)
    reached = share({c: recommended[c].values() for c in later})
    assert reached >= 0.9 * share(plain)
    assert reached == pytest.approx(rc.recommendation_quality(
        spark.createDataFrame([(c, s) for c, r in recommended.items() for s in r.values()], "customerid int, StockCode string"),
        rc.product_visits(lines.where(F.col("insert_date") <= F.lit(until))), rc.product_visits(lines.where(F.col("insert_date") > F.lit(until))),
    )[0])
