"""Counting a lake of bare date folders where it lies, and publishing whole dates by moving partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallylake.plans import tracker_jobs as tj
from tallylake.sources import catalog as cat
from tallylake.sources import lake as lk

COUNTS = "loan_category string, count bigint, insert_date string"


def write_extract(root: str, date: str, rows: list[str], header: str = "loan_id,loan_category") -> None:
    os.makedirs(f"{root}/{date}")
    with open(f"{root}/{date}/loan.csv", "w", encoding="utf-8") as out:
        out.write("\n".join([header, *rows]) + "\n")


@pytest.fixture
def old_lake(spark, scratch_dir):
    """Three extracts, one of them without rows, and published counts of two dates."""
    raw, out = f"{scratch_dir}/in/raw", f"{scratch_dir}/elsewhere/counts"
    write_extract(raw, "2024-01-01", ["1,HOME", "2,HOME", "3,", '4," home"', '5,"NULL"', '6,"CAR, USED"'])
    write_extract(raw, "2024-01-02", ["1,HOME"])
    write_extract(raw, "2024-01-03", [])
    kept = [("HOME", 5, "2023-12-31"), ("HOME", 7, "2023-12-31")]
    stale = [("OLD", 1, "2024-01-01"), ("OLD", 2, "2024-01-03")]
    for row in [*kept, *stale]:
        spark.createDataFrame([row], COUNTS).write.mode("append").parquet(f"{out}/{row[2]}")
    cat.create_namespace(spark, "old_lake", location=f"{scratch_dir}/catalog")
    return raw, out


def served(spark, table: str = "old_lake.tracker") -> list[tuple]:
    return sorted((tuple(r) for r in cat.run_sql(spark, f"SELECT loan_category, count, insert_date FROM {table}").collect()), key=repr)


FIRST = [(None, 1, "2024-01-01"), (" home", 1, "2024-01-01"), ("CAR, USED", 1, "2024-01-01"), ("HOME", 2, "2024-01-01"), ("NULL", 1, "2024-01-01")]
KEPT = [("HOME", 5, "2023-12-31"), ("HOME", 7, "2023-12-31")]


def test_every_raw_date_is_replaced_and_others_stay(spark, old_lake):
    assert tj.publish_date_folders(spark, *old_lake, "old_lake.tracker") == ["2024-01-01", "2024-01-02", "2024-01-03"]
    expected = sorted([*FIRST, *KEPT, ("HOME", 1, "2024-01-02")], key=repr)
    assert served(spark) == expected
    tj.publish_date_folders(spark, *old_lake, "old_lake.tracker")
    assert served(spark) == expected
    assert {f for f in os.listdir(old_lake[1]) if "_SUCCESS" not in f} == {"2023-12-31", "2024-01-01", "2024-01-02", "2024-01-03"}


def test_one_run_date_only(spark, old_lake):
    assert tj.publish_date_folders(spark, *old_lake, "old_lake.tracker", "2024-01-01") == ["2024-01-01"]
    assert served(spark) == sorted([*FIRST, *KEPT, ("OLD", 2, "2024-01-03")], key=repr)
    with pytest.raises(lk.RunDateError):
        tj.publish_date_folders(spark, *old_lake, "old_lake.tracker", "2024-1-1")


def test_extract_without_categories_is_refused_before_writing(spark, old_lake, scratch_dir):
    write_extract(f"{scratch_dir}/bad", "2024-01-01", ["1"], header="loan_id")
    with pytest.raises(lk.ExtractError):
        tj.publish_date_folders(spark, f"{scratch_dir}/bad", old_lake[1], "old_lake.tracker")
    kept = spark.read.option("recursiveFileLookup", "true").parquet(old_lake[1]).collect()
    assert ("OLD", 1, "2024-01-01") in {tuple(r) for r in kept}


def test_jobs_do_not_grow_with_dates(spark, scratch_dir):
    cat.create_namespace(spark, "many_dates", location=f"{scratch_dir}/catalog")
    jobs = []
    for days in (2, 20):
        for day in range(1, days + 1):
            write_extract(f"{scratch_dir}/{days}/raw", f"2024-01-{day:02}", ["1,HOME"])
        spark.sparkContext.setJobGroup(f"days-{days}", "count date folders")
        tj.publish_date_folders(spark, f"{scratch_dir}/{days}/raw", f"{scratch_dir}/{days}/out", "many_dates.tracker")
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"days-{days}")))
        assert spark.table("many_dates.tracker").count() == days
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


@pytest.fixture
def versions(spark, scratch_dir):
    """A table with two published dates."""
    cat.create_namespace(spark, "versions", location=f"{scratch_dir}/catalog")
    table = "versions.tracker"
    cat.define_date_folders_table(spark, table, COUNTS, f"{scratch_dir}/stage", [])
    rows = spark.createDataFrame([("A", 1, "2024-01-01"), ("B", 2, "2024-01-01"), ("A", 3, "2024-01-02")], COUNTS)
    tj.publish_version(spark, table, rows, ["2024-01-01", "2024-01-02"], f"{scratch_dir}/stage/version=0")
    return table


OLD = [("A", 1, "2024-01-01"), ("A", 3, "2024-01-02"), ("B", 2, "2024-01-01")]


def test_readers_see_whole_dates_during_a_publish(spark, versions, scratch_dir, monkeypatch):
    seen, move = [], cat.move_partition

    def watched(*args):
        seen.append(served(spark, versions))
        move(*args)
        seen.append(served(spark, versions))

    monkeypatch.setattr(cat, "move_partition", watched)
    rows = spark.createDataFrame([("C", 9, "2024-01-01"), ("D", 8, "2024-01-01")], COUNTS)
    tj.publish_version(spark, versions, rows, ["2024-01-01", "2024-01-02"], f"{scratch_dir}/stage/version=1")
    half = [("A", 3, "2024-01-02"), ("C", 9, "2024-01-01"), ("D", 8, "2024-01-01")]
    assert seen == [OLD, half, half, half[1:]]
    assert served(spark, versions) == half[1:]


def test_stopped_publish_leaves_old_rows(spark, versions, scratch_dir):
    rows = spark.createDataFrame([("C", 9, "2024-01-01")], COUNTS).withColumn("count", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        tj.publish_version(spark, versions, rows, ["2024-01-01"], f"{scratch_dir}/stage/version=1")
    assert served(spark, versions) == OLD
