"""Every report that is also stated in SQL returns the same rows as that SQL.

The SQL runs in DuckDB over the same input tables; the comparison is a
multiset comparison (order is checked separately where it matters).  The
``odd`` tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tallylake.plans import loan_reports as lr
from tallylake.plans import model_runs as mr
from tallylake.plans import retail_reports as rr
from tallylake.plans import retail_runs as rn
from tallylake.plans import tracker_runs as tr
from tests.oracle import assert_same_rows, duck_rows, spark_rows

CASES = [
    (tr.daily_loan_tracker, tr.DAILY_LOAN_TRACKER_SQL),
    (tr.loan_extract_scan, tr.LOAN_EXTRACT_SCAN_SQL),
    (tr.loan_raw_landing, tr.LOAN_RAW_LANDING_SQL),
    (tr.loan_stage_publish, tr.LOAN_STAGE_PUBLISH_SQL),
    (tr.loan_backfill, tr.LOAN_BACKFILL_SQL),
    (tr.loan_catch_up, tr.LOAN_CATCH_UP_SQL),
    (tr.loan_backfill_restart, tr.LOAN_BACKFILL_RESTART_SQL),
    (tr.loan_tracker_table, tr.LOAN_TRACKER_TABLE_SQL),
    (tr.category_history, tr.CATEGORY_HISTORY_SQL),
    (tr.loan_raw_zone_catch_up, tr.LOAN_RAW_ZONE_CATCH_UP_SQL),
    (tr.landing_reruns, tr.LANDING_RERUNS_SQL),
    (tr.loan_clean_book, tr.LOAN_CLEAN_BOOK_SQL),
    (lr.loan_book_rollforward, lr.LOAN_BOOK_ROLLFORWARD_SQL),
    (lr.loan_tracker_normalized, lr.LOAN_TRACKER_NORMALIZED_SQL),
    (lr.loan_category_variants, lr.LOAN_CATEGORY_VARIANTS_SQL),
    (lr.loan_category_share, lr.LOAN_CATEGORY_SHARE_SQL),
    (lr.loan_category_day_change, lr.LOAN_CATEGORY_DAY_CHANGE_SQL),
    (lr.loan_interest_accrual, lr.LOAN_INTEREST_ACCRUAL_SQL),
    (lr.loan_category_rolling_7d, lr.LOAN_CATEGORY_ROLLING_7D_SQL),
    (lr.loan_category_weekly, lr.LOAN_CATEGORY_WEEKLY_SQL),
    (lr.loan_category_missing_days, lr.LOAN_CATEGORY_MISSING_DAYS_SQL),
    (lr.loan_unknown_categories, lr.LOAN_UNKNOWN_CATEGORIES_SQL),
    (lr.loan_book_by_category, lr.LOAN_BOOK_BY_CATEGORY_SQL),
    (lr.loan_branch_category_rollup, lr.LOAN_BRANCH_CATEGORY_ROLLUP_SQL),
    (lr.top_customers_by_exposure, lr.TOP_CUSTOMERS_BY_EXPOSURE_SQL),
    (lr.loan_distinct_borrowers, lr.LOAN_DISTINCT_BORROWERS_SQL),
    (lr.loan_default_rate, lr.LOAN_DEFAULT_RATE_SQL),
    (lr.loan_landing_audit, lr.LOAN_LANDING_AUDIT_SQL),
    (lr.loan_duplicate_rows, lr.LOAN_DUPLICATE_ROWS_SQL),
    (lr.loan_extract_dedup, lr.LOAN_EXTRACT_DEDUP_SQL),
    (lr.loan_extract_quarantine, lr.LOAN_EXTRACT_QUARANTINE_SQL),
    (lr.published_counts_reconciliation, lr.PUBLISHED_COUNTS_RECONCILIATION_SQL),
    (lr.loan_current_state, lr.LOAN_CURRENT_STATE_SQL),
    (lr.loan_snapshot_diff, lr.LOAN_SNAPSHOT_DIFF_SQL),
    (lr.loan_status_history, lr.LOAN_STATUS_HISTORY_SQL),
    (lr.loan_status_transitions, lr.LOAN_STATUS_TRANSITIONS_SQL),
    (lr.loan_vintage_cohort, lr.LOAN_VINTAGE_COHORT_SQL),
    (lr.loan_category_count_anomalies, lr.LOAN_CATEGORY_COUNT_ANOMALIES_SQL),
    (lr.loan_portfolio_balance_trend, lr.LOAN_PORTFOLIO_BALANCE_TREND_SQL),
    (lr.loan_status_transition_rates, lr.LOAN_STATUS_TRANSITION_RATES_SQL),
    (rr.customer_daily_spend, rr.CUSTOMER_DAILY_SPEND_SQL),
    (rr.customer_behavior_metric, rr.CUSTOMER_BEHAVIOR_METRIC_SQL),
    (rr.review_customer_score, rr.REVIEW_CUSTOMER_SCORE_SQL),
    (rr.review_daily_sentiment, rr.REVIEW_DAILY_SENTIMENT_SQL),
    (rr.review_cid_reconciliation, rr.REVIEW_CID_RECONCILIATION_SQL),
    (rr.review_duplicates, rr.REVIEW_DUPLICATES_SQL),
    (rr.customer_spend_vs_sentiment, rr.CUSTOMER_SPEND_VS_SENTIMENT_SQL),
    (rr.invoice_totals, rr.INVOICE_TOTALS_SQL),
    (rr.purchase_returns_by_customer, rr.PURCHASE_RETURNS_BY_CUSTOMER_SQL),
    (rr.purchase_returns_matched, rr.PURCHASE_RETURNS_MATCHED_SQL),
    (rr.sales_by_country_day, rr.SALES_BY_COUNTRY_DAY_SQL),
    (rr.top_products_by_revenue, rr.TOP_PRODUCTS_BY_REVENUE_SQL),
    (rr.product_description_conflicts, rr.PRODUCT_DESCRIPTION_CONFLICTS_SQL),
    (rr.purchase_duplicate_lines, rr.PURCHASE_DUPLICATE_LINES_SQL),
    (rr.purchase_resent_lines, rr.PURCHASE_RESENT_LINES_SQL),
    (rr.purchase_late_lines, rr.PURCHASE_LATE_LINES_SQL),
    (rr.customer_rfm, rr.CUSTOMER_RFM_SQL),
    (rr.customer_monthly_cohorts, rr.CUSTOMER_MONTHLY_COHORTS_SQL),
    (rr.daily_kpi_summary, rr.DAILY_KPI_SUMMARY_SQL),
    (rn.purchase_stage_landing, rn.PURCHASE_STAGE_LANDING_SQL),
    (rn.purchase_staging_table, rn.PURCHASE_STAGING_TABLE_SQL),
    (rn.purchase_partition_read, rn.PURCHASE_PARTITION_READ_SQL),
    (rn.purchase_conform_quarantine, rn.PURCHASE_CONFORM_QUARANTINE_SQL),
    (rn.purchase_strict_load, rn.PURCHASE_STRICT_LOAD_SQL),
    (rn.review_stage_landing, rn.REVIEW_STAGE_LANDING_SQL),
    (rn.review_staging_table, rn.REVIEW_STAGING_TABLE_SQL),
    (rn.inactive_customer_erasure, rn.INACTIVE_CUSTOMER_ERASURE_SQL),
    (rn.behavior_metric_load, rn.BEHAVIOR_METRIC_LOAD_SQL),
    (mr.frequently_bought_together, mr.FREQUENTLY_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, tables_odd, run, sql):
    assert_same_rows(spark_rows(run(spark, tables_odd)), duck_rows(tables_odd, sql))


@pytest.mark.parametrize(
    "run, sql",
    [(tr.daily_loan_tracker, tr.DAILY_LOAN_TRACKER_SQL), (rr.customer_behavior_metric, rr.CUSTOMER_BEHAVIOR_METRIC_SQL)],
    ids=["daily_loan_tracker", "customer_behavior_metric"],
)
def test_matches_sql_on_small_tables(spark, tables_small, run, sql):
    assert_same_rows(spark_rows(run(spark, tables_small)), duck_rows(tables_small, sql))


def test_flagship_rows_come_in_category_order(spark, tables_odd):
    rows = tr.daily_loan_tracker(spark, tables_odd).collect()
    keys = [r["loan_category"] for r in rows]
    assert keys[0] is None
    assert keys[1:] == sorted(keys[1:], key=lambda s: s.encode("utf-8"))


def test_category_history_order(spark, tables_odd):
    rows = [(r["insert_date"], r["loan_category"]) for r in tr.category_history(spark, tables_odd).collect()]
    key = [(d, (c is not None, (c or "").encode("utf-8"))) for d, c in rows]
    assert key == sorted(key)
