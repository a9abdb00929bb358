"""Many run dates landed in one pass.  The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallylake.sources import lake as lk

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("open_dates", [2, 400])
def test_mixed_dates_land_whole_however_many_files_may_be_open(spark, scratch_dir, monkeypatch, open_dates):
    monkeypatch.setattr(lk, "MAX_OPEN_DATES", open_dates)
    rows = [(str(i), f"2024-01-0{1 + i % 7}") for i in range(100)]
    lk.land_extracts(spark.createDataFrame(rows, "loan_id string, run_date string").coalesce(1), scratch_dir, max_rows_per_file=5)
    found = lk.read_raw_zone(spark, scratch_dir).select("loan_id", "run_date").collect()
    assert sorted(map(tuple, found)) == sorted(rows)


def test_rows_are_written_as_they_come_and_the_session_keeps_its_setting(spark, scratch_dir):
    before = spark.conf.get(OPEN_FILES)
    allowed = F.udf(lambda _: TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters"))
    lk.land_extracts(spark.range(3).select(allowed("id").alias("allowed"), F.lit("2024-01-01").alias("run_date")), scratch_dir)
    assert {r["allowed"] for r in lk.read_raw_zone(spark, scratch_dir).collect()} == {str(lk.MAX_OPEN_DATES)}
    assert spark.conf.get(OPEN_FILES) == before
