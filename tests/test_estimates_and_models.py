"""Approximate reports within their error bounds, basket mining against brute
force, and the review classifier's held-out accuracy."""

from __future__ import annotations

import itertools
from collections import Counter
from fractions import Fraction

import pytest

from tallylake.operators import baskets as bk
from tallylake.plans import loan_reports as lr
from tallylake.plans import model_runs as mr
from tallylake.plans import retail_reports as rr
from tallylake.sources import tables as tb
from tests.oracle import duck, duck_rows


def test_distinct_borrower_estimates_within_five_percent(spark, tables_odd):
    exact = {r[0]: r[1] for r in duck_rows(tables_odd, lr.LOAN_DISTINCT_BORROWERS_EXACT_SQL)}
    estimates = {r["loan_category"]: r["borrowers_estimate"] for r in lr.loan_distinct_borrowers_approx(spark, tables_odd).collect()}
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n, key


def test_distinct_customer_estimates_within_five_percent(spark, tables_odd):
    exact = {r[0]: r[1] for r in duck_rows(tables_odd, rr.PURCHASE_DISTINCT_CUSTOMERS_EXACT_SQL)}
    estimates = {r["Country"]: r["customers_estimate"] for r in rr.purchase_distinct_customers_approx(spark, tables_odd).collect()}
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.05 * n, key


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    n = len(values)
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    return below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_amount_quantiles_have_bounded_rank_error(spark, tables_odd):
    con = duck(tables_odd)
    groups: dict[tuple, list[float]] = {}
    sql = f"""
    WITH {lr.CURRENT_ROWS_SQL}
    SELECT run_date, loan_category, CAST(amount AS DOUBLE) FROM current_rows
    WHERE regexp_full_match(amount, {lr.PLAIN_DECIMAL_RE})"""
    for d, c, v in con.execute(sql).fetchall():
        groups.setdefault((d, c), []).append(v)
    result = lr.loan_amount_quantiles_approx(spark, tables_odd).collect()
    assert {(r["run_date"], r["loan_category"]) for r in result} == set(groups)
    for r in result:
        values = groups[(r["run_date"], r["loan_category"])]
        assert r["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q), (r, col)


def test_line_value_quantiles_have_bounded_rank_error(spark, tables_odd):
    con = duck(tables_odd)
    groups: dict = {}
    sql = f"WITH {rr.TYPED_PURCHASES_SQL} SELECT insert_date, CAST(Quantity * UnitPrice AS DOUBLE) FROM typed WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL"
    for d, v in con.execute(sql).fetchall():
        groups.setdefault(d, []).append(v)
    result = rr.line_value_quantiles_approx(spark, tables_odd).collect()
    assert {r["insert_date"] for r in result} == set(groups)
    for r in result:
        values = groups[r["insert_date"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p95"], 0.95)


def brute_force_baskets(tables_dir: str) -> list[frozenset]:
    con = duck(tables_dir)
    rows = con.execute(
        "SELECT InvoiceNo, list(DISTINCT StockCode) FILTER (WHERE StockCode IS NOT NULL) FROM purchase_lines "
        "WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') GROUP BY InvoiceNo"
    ).fetchall()
    return [frozenset(items or []) for _, items in rows]


def brute_force_itemsets(baskets: list[frozenset], min_count: int) -> dict[frozenset, int]:
    """Level-wise (Apriori) counting, exact, for small test data."""
    counts = Counter(item for b in baskets for item in b)
    frequent = {frozenset([i]): n for i, n in counts.items() if n >= min_count}
    result = dict(frequent)
    size = 1
    while frequent:
        size += 1
        items = sorted({i for s in frequent for i in s})
        candidates = [
            frozenset(c) for c in itertools.combinations(items, size)
            if all(frozenset(sub) in frequent for sub in itertools.combinations(c, size - 1))
        ]
        frequent = {}
        for c in candidates:
            n = sum(1 for b in baskets if c <= b)
            if n >= min_count:
                frequent[c] = n
        result.update(frequent)
    return result


def test_frequent_itemsets_equal_brute_force(spark, tables_odd):
    baskets = brute_force_baskets(tables_odd)
    min_count = bk.min_basket_count(0.01, len(baskets))
    expected = brute_force_itemsets(baskets, min_count)
    got = {frozenset(r["items"]): r["freq"] for r in mr.frequent_itemsets(spark, tables_odd).collect()}
    assert got == expected
    for r in mr.frequent_itemsets(spark, tables_odd).collect():
        assert list(r["items"]) == sorted(r["items"])


def test_association_rules_equal_brute_force(spark, tables_odd):
    baskets = brute_force_baskets(tables_odd)
    b = len(baskets)
    freq = brute_force_itemsets(baskets, bk.min_basket_count(0.01, b))
    expected = {}
    for s, n in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = s - {y}
            conf = n / freq[ante]
            if conf >= 0.3:
                expected[(tuple(sorted(ante)), y)] = (conf, conf / (freq[frozenset([y])] / b), n / b)
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"], r["support"])
        for r in mr.association_rules(spark, tables_odd).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_exact_support_threshold():
    assert bk.min_basket_count(0.01, 3000) == 30
    assert bk.min_basket_count(0.01, 3001) == 31
    assert bk.min_basket_count(Fraction(1, 3), 9) == 3


def test_sentiment_classifier_holds_out_labels_and_scores_every_review(spark, tables_small):
    from tallylake.operators import sentiment as st

    reviews = tb.movie_reviews(spark, tables_small)
    result = st.classify_reviews(reviews)
    ids = [r["review_id"] for r in result.predictions.collect()]
    assert len(ids) == len(set(ids)) == reviews.select("review_id").distinct().count()
    probabilities = [r["probability"] for r in result.predictions.collect()]
    assert all(0.0 <= p <= 1.0 for p in probabilities)
    if result.held_out_reviews >= 500:
        assert result.held_out_accuracy >= 0.75


def test_customer_segments_score_every_customer_once(spark, tables_odd):
    from tallylake.operators import purchases as pu

    segments = rr.customer_segments(spark, tables_odd).collect()
    rfm = {r["customerid"] for r in rr.customer_rfm(spark, tables_odd).collect()}
    assert sorted(r["customerid"] for r in segments) == sorted(rfm)
    names = {name for name, _ in pu.SEGMENT_RULES} | {"others"}
    for r in segments:
        assert r["segment"] in names
        assert all(1 <= r[c] <= 5 for c in ("r_score", "f_score", "m_score"))


def test_sentiment_classifier_reaches_the_accuracy_bound_with_enough_held_out_reviews(spark, tables_large):
    from tallylake.operators import sentiment as st

    result = st.classify_reviews(tb.movie_reviews(spark, tables_large))
    assert result.held_out_reviews >= 500
    assert result.held_out_accuracy >= 0.75


def test_segment_sentiment_accounts_for_every_customer_and_review(spark, tables_odd):
    per_segment = rr.review_sentiment_by_customer_segment(spark, tables_odd).collect()
    per_customer = rr.customer_spend_vs_sentiment(spark, tables_odd).collect()
    assert sum(r["customers"] for r in per_segment) == len(per_customer)
    assert sum(r["reviews"] for r in per_segment) == sum(r["reviews"] for r in per_customer)
    assert sum(r["positive"] for r in per_segment) == sum(r["positive"] for r in per_customer)
    assert sum(r["reviewers"] for r in per_segment) == sum(1 for r in per_customer if r["reviews"] > 0)
