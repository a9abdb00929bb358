"""Shopping visits kept by a stream, against a plain grouping by gaps.  All purchases are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from tallylake.plans.retail_lake import land_purchases
from tallylake.streaming.customer_visits import CUSTOMER_VISITS_SQL, read_customer_visits, stream_customer_visits, visits
from tallylake.sources import tables as tb
from tests.oracle import assert_same_rows, duck_rows, spark_rows

LINES = "InvoiceNo string, StockCode string, detail string, Quantity string, InvoiceDate string, UnitPrice string, customerid string, Country string, insert_date date"


def by_gaps(rows: list[tuple], gap: int = 30) -> set[tuple]:
    per_customer = defaultdict(list)
    for invoice, _, _, quantity, time, price, customer, *_ in rows:
        if customer and time != "bad":
            value = int(quantity) * Decimal(price) if quantity and price else None
            per_customer[int(customer)].append((dt.datetime.fromisoformat(time), invoice, value))
    found = set()
    for customer, lines in per_customer.items():
        lines.sort(key=lambda x: x[0])
        groups = [[lines[0]]]
        for line in lines[1:]:
            if line[0] - groups[-1][-1][0] > dt.timedelta(minutes=gap):
                groups.append([])
            groups[-1].append(line)
        for g in groups:
            values = [v for *_, v in g if v is not None]
            found.add((customer, g[0][0], g[-1][0], len(g), len({i for _, i, _ in g} - {None}), sum(values) if values else None))
    return found


def purchases(seed: int, count: int = 300) -> list[tuple]:
    rng, start, rows = random.Random(seed), dt.datetime(2024, 1, 1), []
    for i in range(count):
        time = start + dt.timedelta(minutes=10 * rng.randrange(900))
        rows.append((
            rng.choice([None, f"{i // 3}", "an invoice number that is long"]), "S", None, rng.choice(["2", "-1", None]),
            rng.choice([str(time), str(time), str(time), "bad"]), rng.choice(["1.500", None]), rng.choice(["1", " 2", "3", None]), None,
            dt.date(2024, 1, 1 + rng.randrange(9)),
        ))
    return [*rows, *rows[:20]]


def test_late_lines_join_visits_in_any_order(spark, scratch_dir):
    """Load dates arrive forwards, then backwards, with a restart after each wave."""
    rows = purchases(1)
    expected = by_gaps(rows)
    days = sorted({r[-1] for r in rows})
    for name, order in (("forwards", days), ("backwards", days[::-1])):
        stage, out, checkpoint = (f"{scratch_dir}/{name}/{x}" for x in ("stage", "out", "checkpoint"))
        for wave in (order[:4], order[4:7], order[7:]):
            land_purchases(spark.createDataFrame([r for r in rows if r[-1] in wave], LINES), stage)
            stream_customer_visits(spark, stage, out, checkpoint)
        stream_customer_visits(spark, stage, out, checkpoint)  # nothing new
        got = read_customer_visits(spark, out).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_other_gaps_and_no_lines(spark, scratch_dir):
    rows = purchases(2)
    assert {tuple(r) for r in visits(spark.createDataFrame(rows, LINES), "2 hours").collect()} == by_gaps(rows, 120)
    assert read_customer_visits(spark, f"{scratch_dir}/none").count() == 0


def test_visits_of_a_batch_match_sql(spark, tables_odd):
    assert_same_rows(spark_rows(visits(tb.purchase_lines(spark, tables_odd))), duck_rows(tables_odd, CUSTOMER_VISITS_SQL))
