"""Streaming jobs fed with files that arrive over time, late and re-landed ones included.

The extracts, purchase lines and reviews written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallylake.plans import retail_lake as rl
from tallylake.sources import lake as lk
from tallylake.sources.lake import Lake
from tallylake.streaming import partition_refresh as pr
from tallylake.streaming import review_sentiment as rs

EXTRACT = "loan_id string, loan_category string, landed_at string"


def land(spark, raw, run_date, rows, landed_at):
    df = spark.createDataFrame([(i, c, landed_at) for i, c in rows], EXTRACT)
    lk.land_extract(df, raw, run_date)


def counts(spark, stage):
    return sorted((r["loan_category"] or "~", r["count"], r["insert_date"]) for r in lk.read_stage(spark, stage).collect())


def test_loan_counts_follow_landings_and_relandings(spark, scratch_dir):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    land(spark, raw, "2024-01-01", [("1", "HOME"), ("2", "WRONG")], "2024-01-02 00:10:00")
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    assert counts(spark, stage) == [("HOME", 1, "2024-01-01"), ("WRONG", 1, "2024-01-01")]
    # A later date lands, then the first date is landed again (a correction).
    land(spark, raw, "2024-01-02", [("1", "HOME"), ("3", None)], "2024-01-03 00:10:00")
    land(spark, raw, "2024-01-01", [("1", "HOME"), ("2", "CAR")], "2024-01-03 09:00:00")
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    expected = [("CAR", 1, "2024-01-01"), ("HOME", 1, "2024-01-01"), ("HOME", 1, "2024-01-02"), ("~", 1, "2024-01-02")]
    assert counts(spark, stage) == expected
    # A restart with nothing new changes nothing.
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    assert counts(spark, stage) == expected


def test_daily_spend_replaces_a_reloaded_date(spark, scratch_dir):
    stage, out = os.path.join(scratch_dir, "purchases"), os.path.join(scratch_dir, "spend")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    cols = "InvoiceNo string, StockCode string, detail string, Quantity string, InvoiceDate string, UnitPrice string, customerid string, Country string, insert_date date"
    day = dt.date(2024, 1, 1)
    first = spark.createDataFrame([("1", "A", "X", "2", "2024-01-01 10:00:00", "1.000", "7", "FR", day)], cols)
    rl.land_purchases(first, stage)
    pr.stream_daily_spend(spark, stage, out, checkpoint)
    reload = spark.createDataFrame([("1", "A", "X", "5", "2024-01-01 10:00:00", "1.000", "7", "FR", day)], cols)
    rl.land_purchases(reload, stage)
    pr.stream_daily_spend(spark, stage, out, checkpoint)
    rows = [(r["customerid"], str(r["amount_spent"]), r["lines"]) for r in pr.read_daily_spend(spark, out).collect()]
    assert rows == [(7, "5.00000", 1)]


def test_review_sentiment_counts_every_file_once_across_restarts(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "reviews"), os.path.join(scratch_dir, "sentiment")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    schema = rs.REVIEW_SCHEMA
    spark.createDataFrame([("1", True, "2024-01-01", 1, "a"), ("2", None, "2024-01-01", 2, "b")], schema).write.mode(
        "append"
    ).parquet(landing)
    rs.stream_review_sentiment(spark, landing, out, checkpoint)
    spark.createDataFrame([("3", False, "2024-01-01", 3, "c"), ("1", True, "2024/01/02", 4, "d")], schema).write.mode(
        "append"
    ).parquet(landing)
    rs.stream_review_sentiment(spark, landing, out, checkpoint)
    rs.stream_review_sentiment(spark, landing, out, checkpoint)
    rows = sorted(tuple(r) for r in rs.read_review_sentiment(spark, out).orderBy("insert_date").collect())
    assert rows == [("2024-01-01", 3, 1, 1, 1, 0.5), ("2024/01/02", 1, 1, 0, 0, 1.0)]


def test_each_landed_file_is_counted_once_and_header_only_landings_publish_empty(spark, scratch_dir):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    land(spark, raw, "2024-01-01", [("1", "HOME")], "2024-01-02 00:10:00")
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    land(spark, raw, "2024-01-02", [("1", "HOME"), ("2", "CAR")], "2024-01-03 00:10:00")
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    stored = spark.read.parquet(checkpoint + "-file-counts")
    per_file = stored.groupBy("file").agg(F.countDistinct("batch_id").alias("batches")).collect()
    with_rows = lk.read_raw_zone(spark, raw).select(pr.file_key(F.col("_metadata.file_path"))).distinct().count()
    assert len(per_file) == with_rows and all(r["batches"] == 1 for r in per_file)
    # The first date is landed again with a header only: it is published empty.
    spark.createDataFrame([], EXTRACT).coalesce(1).write.mode("overwrite").options(**lk.CSV_WRITE_OPTIONS).csv(
        lk.date_folder(raw, "run_date", "2024-01-01")
    )
    pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
    assert counts(spark, stage) == [("CAR", 1, "2024-01-02"), ("HOME", 1, "2024-01-02")]


def test_a_landing_split_over_micro_batches_is_published_once_it_is_complete(spark, scratch_dir, monkeypatch):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    rows = spark.createDataFrame([(str(i), "HOME", "") for i in range(4)], EXTRACT).coalesce(1)
    lk.land_extract(rows, raw, "2024-01-01", max_rows_per_file=2)
    published = []
    publish = lk.publish_partitions

    def watched(df, root, *rest):
        if root == stage:
            published.append(df.collect())
        publish(df, root, *rest)

    monkeypatch.setattr(lk, "publish_partitions", watched)
    pr.stream_loan_tracker(spark, raw, stage, ledger, os.path.join(scratch_dir, "checkpoint"), max_files_per_batch=1)
    assert [[r["count"] for r in part] for part in published] == [[4]]
    assert counts(spark, stage) == [("HOME", 4, "2024-01-01")]


def test_the_count_store_holds_current_files_only(spark, scratch_dir):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    sizes = []
    for n in range(1, 4):
        land(spark, raw, "2024-01-01", [(str(i), "HOME") for i in range(n)], "")
        if n == 1:
            land(spark, raw, "2024-01-02", [("1", "CAR")], "")
        pr.stream_loan_tracker(spark, raw, stage, ledger, checkpoint)
        assert counts(spark, stage) == [("CAR", 1, "2024-01-02"), ("HOME", n, "2024-01-01")]
        stored = {r["file"] for r in spark.read.parquet(checkpoint + "-file-counts-files").collect()}
        assert stored == set(pr.current_file_keys(spark, raw, ["2024-01-01", "2024-01-02"]))
        sizes.append(spark.read.parquet(checkpoint + "-file-counts").agg(F.sum("count")).first()[0])
    assert sizes == [2, 3, 4]


def test_a_replayed_micro_batch_changes_no_count(spark, scratch_dir):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    land(spark, raw, "2024-01-01", [("1", "HOME"), ("2", "CAR")], "")
    files = [f"{raw}/{key}" for key in pr.current_file_keys(spark, raw, ["2024-01-01"])]
    for batch in (0, 0, 1):
        pr.replace_counts(spark, raw, files, f"{scratch_dir}/counts", ["2024-01-01"], batch)
        pr.publish_current_counts(spark, raw, f"{scratch_dir}/counts", stage, ledger, ["2024-01-01"])
        assert counts(spark, stage) == [("CAR", 1, "2024-01-01"), ("HOME", 1, "2024-01-01")]


def test_files_with_another_column_order_are_counted_by_their_own_header(spark, scratch_dir):
    lake = Lake(scratch_dir)
    raw, stage, ledger = lake.raw("loan_tracker"), lake.stage("loan_tracker"), lake.ledger("loan_tracker")
    land(spark, raw, "2024-01-01", [("1", "HOME")], "")
    lk.land_extract(spark.createDataFrame([("CAR", "2")], "loan_category string, loan_id string"), raw, "2024-01-02")
    pr.stream_loan_tracker(spark, raw, stage, ledger, os.path.join(scratch_dir, "checkpoint"))
    assert counts(spark, stage) == [("CAR", 1, "2024-01-02"), ("HOME", 1, "2024-01-01")]
