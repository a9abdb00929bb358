"""Properties of the tracker that must hold for any extract.

The generated extracts are made up for the tests: categories mix case,
surrounding blanks, commas, quotes, line breaks, non-Latin text, the text
'NULL' and real NULLs.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.operators.tracker import current_daily_counts
from tallylake.plans import tracker_jobs as tj
from tallylake.sources import lake as lk
from tallylake.sources import tables as tb
from tallylake.sources.lake import Lake

CATEGORIES = st.one_of(
    st.none(),
    st.sampled_from(["HOME", "home", " HOME", "HOME ", "CAR, USED", 'say "hi"', "two\nlines", "NULL", "ÉQUIPEMENT", "É" + "QUIPEMENT"]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=12),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CATEGORIES, min_size=1, max_size=40))
def test_daily_counts_equal_a_plain_count_of_the_landed_rows(spark, scratch_dir, categories):
    lake = Lake(os.path.join(scratch_dir, uuid.uuid4().hex))
    rows = [(f"L{i}", c) for i, c in enumerate(categories)]
    extract = spark.createDataFrame(rows, "loan_id string, loan_category string")
    lk.land_extract(extract, lake.raw(tj.TRACKER), "2024-05-01")
    published = tj.daily_tracker(spark, lake.raw(tj.TRACKER), lake.stage(tj.TRACKER), "2024-05-01")
    got = {r["loan_category"]: r["count"] for r in published.collect()}
    assert got == dict(Counter(categories))
    assert sum(got.values()) == len(categories)


def test_daily_counts_add_up_to_the_current_landing_rows(spark, tables_odd):
    snapshots = tb.loan_snapshots(spark, tables_odd)
    sums = {r["insert_date"]: r["total"] for r in current_daily_counts(snapshots).groupBy("insert_date").agg(F.sum("count").alias("total")).collect()}
    latest = snapshots.groupBy("run_date").agg(F.max("landed_at").alias("landed_at"))
    rows = {r["run_date"]: r["n"] for r in snapshots.join(latest, ["run_date", "landed_at"]).groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sums == rows


def test_publishing_twice_equals_publishing_once(spark, scratch_dir, tables_small):
    snapshots = tb.loan_snapshots(spark, tables_small)
    once, twice = Lake(os.path.join(scratch_dir, "once")), Lake(os.path.join(scratch_dir, "twice"))
    tj.backfill(spark, snapshots, once.stage(tj.TRACKER), once.ledger(tj.TRACKER))
    for _ in range(2):
        tj.backfill(spark, snapshots, twice.stage(tj.TRACKER), twice.ledger(tj.TRACKER))

    def rows(lake):
        return sorted(tuple(r) for r in lk.read_stage(spark, lake.stage(tj.TRACKER)).na.fill("~").collect())

    assert rows(once) == rows(twice)
