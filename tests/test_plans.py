"""Physical plans: pruning reaches the scans and Python stays off the hot path."""

from __future__ import annotations

import re

import pytest

from tallylake.plans import loan_reports as lr
from tallylake.plans import retail_reports as rr
from tallylake.plans import retail_runs as rn
from tests.oracle import explain_text

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_dated_purchase_read_prunes_partitions(spark, tables_small):
    plan = explain_text(rn.purchase_partition_read(spark, tables_small))
    assert re.search(r"PartitionFilters: \[isnotnull\(insert_date#\d+\), \(insert_date#\d+ = \d{4}-\d{2}-\d{2}\)\]", plan)


def test_exposure_report_pushes_the_date_filter_to_the_scan(spark, tables_small):
    plan = explain_text(lr.top_customers_by_exposure(spark, tables_small))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in plan
    assert "TakeOrderedAndProject" in plan


def test_loan_book_reads_only_the_columns_it_needs(spark, tables_small):
    plan = explain_text(lr.loan_book_by_category(spark, tables_small))
    assert "ReadSchema: struct<loan_category:string,amount:string,balance:string,run_date:string,landed_at:timestamp_ntz>" in plan


@pytest.mark.parametrize(
    "run",
    [
        lr.loan_category_share,
        lr.loan_snapshot_diff,
        lr.loan_status_history,
        lr.loan_default_rate,
        rr.customer_behavior_metric,
        rr.invoice_totals,
        rr.daily_kpi_summary,
    ],
    ids=lambda f: f.__name__,
)
def test_reports_run_without_python_evaluation(spark, tables_small, run):
    plan = explain_text(run(spark, tables_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_label_folding_runs_in_python_only_after_aggregation(spark, tables_small):
    plan = explain_text(lr.loan_tracker_normalized(spark, tables_small), "simple")
    python_at = plan.index("ArrowEvalPython")
    assert "functions=[count(1)]" in plan[python_at:]
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("run", [lr.loan_status_transitions, lr.loan_status_transition_rates], ids=lambda f: f.__name__)
def test_loan_histories_are_grouped_by_hash_and_not_joined_with_themselves(spark, tables_small, run):
    plan = explain_text(run(spark, tables_small), "simple")
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan
