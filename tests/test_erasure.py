"""Erasing the ids of inactive customers.  All customers and lines are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tallylake.plans import retail_lake as rl

LINES = "InvoiceNo string, StockCode string, detail string, Quantity string, InvoiceDate string, UnitPrice string, customerid string, Country string, insert_date date"
REVIEWS = "cid string, positive_review boolean, insert_date string, review_id bigint, review_text string"


def line(customer: str | None, day: dt.date, detail: str = "LAMP, \"RED\"\nLARGE ") -> tuple:
    return ("10001", "12345A", detail, " 2", "2024-01-01 10:00:00", "1.500", customer, "France ", day)


def files(root: str) -> dict[str, bytes]:
    return {str(p.relative_to(root)): p.read_bytes() for p in sorted(Path(root).rglob("*")) if p.is_file() and not p.name.startswith(("_", "."))}


def test_only_inactive_customers_lose_their_ids(spark, scratch_dir):
    old, edge, last = dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 31)
    rows = [
        line("70001", old), line(" 70001", old), line("070001", old, ""), line("70001x", old), line(None, old),
        line("80001", old), line("80001", last), line("90001", edge), line("70002", dt.date(2024, 1, 30)), line("80001", dt.date(2024, 2, 2)),
    ]
    reviews = [("70001", True, "2024-01-01", 1, "good"), (" 0070002", None, "20240101", 2, ""), ("80001", False, "x", 3, None), ("guest_70001", True, "x", 4, "t"), (None, True, "x", 5, "t")]
    purchase_root, review_root = f"{scratch_dir}/purchases", f"{scratch_dir}/reviews"
    rl.land_purchases(spark.createDataFrame(rows, LINES), purchase_root)
    rl.land_reviews(spark.createDataFrame(reviews, REVIEWS), review_root)
    before = files(purchase_root)
    assert rl.erase_inactive_customers(spark, purchase_root, review_root, 60) == ["2024-01-01", "2024-01-30"]
    after = files(purchase_root)
    untouched = [f for f in before if "2024-01-01" not in f and "2024-01-30" not in f]
    assert len(untouched) == 3
    assert {f: after[f] for f in untouched} == {f: before[f] for f in untouched}
    assert not any(gone in data.replace(b"70001x", b"") for data in after.values() for gone in (b"70001", b"70002"))

    kept = {(c, d): c if c in ("70001x", "80001", "90001") else None for *_, c, _, d in rows}
    expected = sorted([(*r[:6], kept[r[6], r[8]], *r[7:]) for r in rows], key=repr)
    assert sorted((tuple(r) for r in rl.read_purchase_stage(spark, purchase_root).collect()), key=repr) == expected
    cleared = {r.review_id: r.cid for r in spark.read.parquet(review_root).collect()}
    assert cleared == {1: None, 2: None, 3: "80001", 4: "guest_70001", 5: None}

    reviews_now = files(review_root)
    assert rl.erase_inactive_customers(spark, purchase_root, review_root, 60) == []
    assert (files(purchase_root), files(review_root)) == (after, reviews_now)


def test_nothing_to_erase_in_empty_areas(spark, scratch_dir):
    purchase_root, review_root = f"{scratch_dir}/purchases", f"{scratch_dir}/reviews"
    one = spark.createDataFrame([line("1", dt.date(2024, 1, 1))], LINES)
    rl.land_purchases(one.withColumn("customerid", F.lit(None).cast("string")), purchase_root)
    rl.land_reviews(spark.createDataFrame([], REVIEWS), review_root)
    assert rl.erase_inactive_customers(spark, purchase_root, review_root) == []
