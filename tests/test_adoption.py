"""Orders of first purchases against a count of every order."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallylake.operators.adoption import adoption_paths, first_purchases
from tallylake.plans.model_runs import product_adoption_paths
from tallylake.sources import tables as tb


def longer_paths(histories: dict[int, dict[str, dt.date]], least: int) -> dict[tuple, int]:
    """Frequent paths, each tried with every further product at its end."""
    found: dict[tuple, int] = {}
    level = {(): list(histories)}
    while level:
        following = defaultdict(list)
        for path, customers in level.items():
            for c in customers:
                day = histories[c][path[-1]] if path else dt.date.min
                for product, taken in histories[c].items():
                    if taken > day:
                        following[(*path, product)].append(c)
        level = {p: c for p, c in following.items() if len(c) >= least}
        found |= {p: len(c) for p, c in level.items()}
    return found


@pytest.mark.parametrize("support", [0.2, 0.35])
def test_paths_equal_brute_force(spark, tables_odd, support):
    histories = defaultdict(dict)
    for r in first_purchases(tb.purchase_lines(spark, tables_odd)).collect():
        histories[r.customerid][r.StockCode] = r.day
    least = -(-int(support * 100) * len(histories) // 100)
    got = {tuple(r.products): r.customers for r in product_adoption_paths(spark, tables_odd, support).collect()}
    assert got == longer_paths(histories, least)
    for path in got:
        assert all(got[shorter] >= got[path] for shorter in combinations(path, len(path) - 1) if shorter)


def test_made_up_customers(spark):
    """Later and repeated purchases, returns and unreadable lines change nothing."""
    lines = [
        ("1", "A", "1", "2024-01-01 10:00:00"), ("1", "B", "1", "01/02/2024 10:00"), ("1", "A", "5", "2024-01-03 10:00:00"),
        ("2", "A", "1", "2024-01-01 10:00:00"), ("2", "B", "1", "2024-01-01 12:00:00"), ("2", "C", "-1", "2024-01-01 10:00:00"),
        ("x", "C", "1", "2024-01-01 10:00:00"), ("1", None, "1", "2024-01-01 10:00:00"), ("1", "C", "1", "bad"),
    ]
    raw = spark.createDataFrame(lines, "customerid string, StockCode string, Quantity string, InvoiceDate string")
    got = Counter({tuple(r.products): r.customers for r in adoption_paths(raw, 0.5).collect()})
    assert got == {("A",): 2, ("B",): 2, ("A", "B"): 1}
    assert adoption_paths(raw.limit(0)).count() == 0
