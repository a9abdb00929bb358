"""The daily tracker and its many-day jobs on small hand-made extracts.

Every extract, loan id and category in this file is made up for the tests.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallylake.operators.tracker import category_count
from tallylake.plans import tracker_jobs as tj
from tallylake.plans import tracker_runs as tr
from tallylake.sources import lake as lk
from tallylake.sources import tables as tb
from tallylake.sources.lake import ExtractError, Lake, RunDateError
from tests.oracle import explain_text

# A made-up extract with the dirty cases the tracker must count exactly.
DIRTY_EXTRACT = (
    "loan_id,loan_category,amount\n"
    "1,HOME,10\n"
    "2,home,20\n"
    "3, HOME,30\n"
    "4,,40\n"
    '5,"",50\n'
    '6,"CAR, USED",60\n'
    "7\n"
    "\n"
    "8,HOME,80,extra\n"
    "9,NULL,90\n"
    "1,HOME,10\n"
)


def write_extract(lake: Lake, run_date: str, text: str, name: str = "loan.csv") -> None:
    folder = Path(lk.date_folder(lake.raw(tj.TRACKER), "run_date", run_date))
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def run_day(spark, lake: Lake, run_date: str):
    return tj.daily_tracker(spark, lake.raw(tj.TRACKER), lake.stage(tj.TRACKER), run_date, lake.ledger(tj.TRACKER))


def stage_files(lake: Lake, run_date: str) -> dict[str, bytes]:
    folder = Path(lk.date_folder(lake.stage(tj.TRACKER), "insert_date", run_date))
    return {p.name: p.read_bytes() for p in sorted(folder.iterdir())}


def test_dirty_extract_is_counted_exactly_and_in_code_point_order(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-02", DIRTY_EXTRACT)
    rows = [(r["loan_category"], r["count"], r["insert_date"]) for r in run_day(spark, lake, "2024-01-02").collect()]
    assert rows == [
        (None, 2, "2024-01-02"),
        ("", 1, "2024-01-02"),
        (" HOME", 1, "2024-01-02"),
        ("CAR, USED", 1, "2024-01-02"),
        ("HOME", 3, "2024-01-02"),
        ("NULL", 1, "2024-01-02"),
        ("home", 1, "2024-01-02"),
    ]
    assert sum(r[1] for r in rows) == 10


def test_header_only_extract_publishes_an_empty_date(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-03", "loan_id,loan_category\n")
    assert run_day(spark, lake, "2024-01-03").count() == 0
    published = lk.committed_dates(spark, lake.ledger(tj.TRACKER)).collect()
    assert [r[0] for r in published] == ["2024-01-03"]


def test_zero_byte_extract_is_a_clear_error(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-04", "")
    with pytest.raises(ExtractError, match="zero-byte"):
        run_day(spark, lake, "2024-01-04")


def test_extract_without_category_column_is_a_clear_error(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-05", "loan_id,amount\n1,10\n")
    with pytest.raises(ExtractError, match="loan_category"):
        run_day(spark, lake, "2024-01-05")


def test_files_with_swapped_headers_fail_instead_of_binding_by_position(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-06", "loan_id,loan_category\n1,HOME\n", "a.csv")
    write_extract(lake, "2024-01-06", "loan_category,loan_id\nCAR,2\n", "b.csv")
    with pytest.raises(Exception, match="(?i)header|schema"):
        run_day(spark, lake, "2024-01-06").collect()


@pytest.mark.parametrize("bad", [None, "", "2024-1-7", "2024-02-30", "07/01/2024", "yesterday"])
def test_malformed_run_date_is_rejected_before_any_write(spark, scratch_dir, bad):
    lake = Lake(scratch_dir)
    with pytest.raises(RunDateError):
        run_day(spark, lake, bad)
    assert not os.path.exists(lake.stage(tj.TRACKER))


def test_republishing_a_date_replaces_it_and_leaves_other_dates_byte_for_byte(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-01", "loan_id,loan_category\n1,HOME\n2,CAR\n")
    write_extract(lake, "2024-01-02", "loan_id,loan_category\n1,HOME\n")
    run_day(spark, lake, "2024-01-01")
    run_day(spark, lake, "2024-01-02")
    day_one = stage_files(lake, "2024-01-01")
    write_extract(lake, "2024-01-02", "loan_id,loan_category\n1,GOLD\n2,GOLD\n")
    again = run_day(spark, lake, "2024-01-02")
    assert [(r["loan_category"], r["count"]) for r in again.collect()] == [("GOLD", 2)]
    assert stage_files(lake, "2024-01-01") == day_one
    write_extract(lake, "2024-01-02", "loan_id,loan_category\n")
    run_day(spark, lake, "2024-01-02")
    history = lk.read_stage(spark, lake.stage(tj.TRACKER))
    assert sorted((r["loan_category"], r["count"], r["insert_date"]) for r in history.collect()) == [
        ("CAR", 1, "2024-01-01"),
        ("HOME", 1, "2024-01-01"),
    ]


def made_up_snapshots(spark):
    """Made-up rows: three run dates; 2024-01-02 landed twice, the later landing replacing the first."""
    rows = [
        ("L1", "HOME", "2024-01-01", "2024-01-02 01:00:00"),
        ("L2", "CAR", "2024-01-01", "2024-01-02 01:00:00"),
        ("L1", "HOME", "2024-01-02", "2024-01-03 01:00:00"),
        ("L1", "WRONG", "2024-01-02", "2024-01-03 00:30:00"),
        ("L3", None, "2024-01-03", "2024-01-05 09:00:00"),
        ("L3", None, "2024-01-03", "2024-01-05 09:00:00"),
    ]
    df = spark.createDataFrame(rows, "loan_id string, loan_category string, run_date string, landed_at string")
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def history_rows(df):
    return sorted(((r["loan_category"] or "~"), r["count"], r["insert_date"]) for r in df.collect())


def test_backfill_equals_the_union_of_daily_runs(spark, scratch_dir):
    snapshots = made_up_snapshots(spark)
    one_pass = Lake(os.path.join(scratch_dir, "one"))
    tj.backfill(spark, snapshots, one_pass.stage(tj.TRACKER), one_pass.ledger(tj.TRACKER))
    daily = Lake(os.path.join(scratch_dir, "daily"))
    for d in ["2024-01-01", "2024-01-02", "2024-01-03"]:
        assert tj.land_current_extract(snapshots, daily, d)
        run_day(spark, daily, d)
    expected = [("CAR", 1, "2024-01-01"), ("HOME", 1, "2024-01-01"), ("HOME", 1, "2024-01-02"), ("~", 2, "2024-01-03")]
    assert history_rows(lk.read_stage(spark, one_pass.stage(tj.TRACKER))) == expected
    assert history_rows(lk.read_stage(spark, daily.stage(tj.TRACKER))) == expected


def test_backfill_range_leaves_other_dates_alone(spark, scratch_dir):
    snapshots = made_up_snapshots(spark)
    lake = Lake(scratch_dir)
    tj.backfill(spark, snapshots, lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER))
    before = stage_files(lake, "2024-01-01")
    dates = tj.backfill(spark, snapshots, lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER), "2024-01-02", "2024-01-03")
    assert dates == ["2024-01-02", "2024-01-03"]
    assert stage_files(lake, "2024-01-01") == before


def test_catch_up_fills_only_the_gap_and_a_second_run_writes_nothing(spark, scratch_dir):
    snapshots = made_up_snapshots(spark)
    lake = Lake(scratch_dir)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    # A made-up stale history: 2024-01-01 and 2024-01-03 were published before.
    stale = spark.createDataFrame(
        [("HOME", 99, "2024-01-01"), ("HOME", 5, "2024-01-03")], "loan_category string, count bigint, insert_date string"
    )
    tj.seed_stage(spark, stale, stage, ledger)
    assert tj.catch_up(spark, snapshots, stage, ledger) == ["2024-01-02"]
    assert tj.catch_up(spark, snapshots, stage, ledger) == []
    assert history_rows(lk.read_stage(spark, stage)) == [
        ("HOME", 1, "2024-01-02"),
        ("HOME", 5, "2024-01-03"),
        ("HOME", 99, "2024-01-01"),
    ]


class Stop(Exception):
    pass


def test_refresh_stopped_after_any_date_and_restarted_ends_in_the_same_history(spark, scratch_dir):
    snapshots = made_up_snapshots(spark)
    clean = Lake(os.path.join(scratch_dir, "clean"))
    tj.refresh_history(spark, snapshots, clean.stage(tj.TRACKER), clean.ledger(tj.TRACKER))
    expected = history_rows(lk.read_stage(spark, clean.stage(tj.TRACKER)))
    for stop_after in (1, 2):
        lake = Lake(os.path.join(scratch_dir, f"stopped-{stop_after}"))
        done: list[str] = []

        def stop(group, limit=stop_after):
            done.extend(group)
            if len(done) >= limit:
                raise Stop()

        with pytest.raises(Stop):
            tj.refresh_history(spark, snapshots, lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER), dates_per_commit=1, on_commit=stop)
        rest = tj.refresh_history(spark, snapshots, lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER), dates_per_commit=1)
        assert len(rest) == 3 - stop_after
        assert history_rows(lk.read_stage(spark, lake.stage(tj.TRACKER))) == expected


def test_landing_round_trip_keeps_blanks_quotes_commas_and_line_breaks(spark, scratch_dir):
    # Made-up values with every character class that CSV must carry through.
    rows = [
        ("L1", " HOME ", "1,234.00", 'said "hi", then left\nnext line'),
        ("L2", "ÉQUIPEMENT", None, "顧客 — ü"),
        ("L3", "NULL", "12.50", None),
        ("L4", "", " ", ""),
    ]
    df = spark.createDataFrame(rows, "loan_id string, loan_category string, amount string, notes string")
    raw = os.path.join(scratch_dir, "raw")
    lk.land_extract(df, raw, "2024-02-01")
    back = lk.scan_extract(spark, lk.date_folder(raw, "run_date", "2024-02-01"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_tracker_table_sees_new_dates_and_survives_drop(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-01", "loan_id,loan_category\n1,HOME\n")
    run_day(spark, lake, "2024-01-01")
    name = tr.serve_tracker_table(spark, lake, "tracker_table_case")
    assert spark.table(name).count() == 1
    write_extract(lake, "2024-01-02", "loan_id,loan_category\n1,HOME\n2,CAR\n")
    run_day(spark, lake, "2024-01-02")
    tr.serve_tracker_table(spark, lake, "tracker_table_case")
    assert spark.table(name).count() == 3
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE insert_date = '2024-01-02'").first()[0] == 2


def test_daily_tracker_plan_reads_one_column_without_python(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-01", "loan_id,loan_category,amount\n1,HOME,1\n")
    extract = lk.scan_extract(spark, lk.date_folder(lake.raw(tj.TRACKER), "run_date", "2024-01-01"))
    plan = explain_text(category_count(extract))
    assert "ReadSchema: struct<loan_category:string>" in plan
    assert "Python" not in plan


def test_tables_folder_layout(tables_small):
    assert tb.table_path(tables_small, "loan_snapshots").endswith("sf0.001/loan_snapshots.parquet")


def test_raw_zone_catch_up_and_command_line(spark, scratch_dir):
    from tallylake.plans import cli

    lake = Lake(scratch_dir)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    write_extract(lake, "2024-01-01", "loan_id,loan_category\n1,HOME\n")
    write_extract(lake, "2024-01-02", "loan_id,loan_category\n1,HOME\n2,CAR\n")
    assert tj.catch_up_from_raw(spark, lake.raw(tj.TRACKER), stage, ledger) == ["2024-01-01", "2024-01-02"]
    assert tj.catch_up_from_raw(spark, lake.raw(tj.TRACKER), stage, ledger) == []
    incoming = os.path.join(scratch_dir, "incoming.csv")
    with open(incoming, "w", encoding="utf-8") as f:
        f.write("loan_id,loan_category\n1,GOLD\n")
    cli.main(["land", "--lake", scratch_dir, "--extract", incoming, "--run-date", "2024-01-03"])
    cli.main(["catch-up", "--lake", scratch_dir])
    cli.main(["daily", "--lake", scratch_dir, "--run-date", "2024-01-01"])
    assert history_rows(lk.read_stage(spark, stage)) == [
        ("CAR", 1, "2024-01-02"),
        ("GOLD", 1, "2024-01-03"),
        ("HOME", 1, "2024-01-01"),
        ("HOME", 1, "2024-01-02"),
    ]
    with pytest.raises(RunDateError):
        cli.main(["daily", "--lake", scratch_dir, "--run-date", "2024-13-01"])


def test_bare_date_folders_are_read_with_their_dates(spark, scratch_dir):
    from tallylake.operators.tracker import daily_counts
    from tallylake.sources import catalog as cat

    root = Path(scratch_dir) / "raw"
    for day, body in [("2024-01-01", "loan_id,loan_category\n1,HOME\n2,HOME\n"), ("2024-01-02", "loan_id,loan_category\n1,CAR\n")]:
        (root / day).mkdir(parents=True)
        (root / day / "loan.csv").write_text(body, encoding="utf-8")
    rows = lk.read_bare_dated_csv(spark, str(root))
    counts = sorted((r["loan_category"], r["count"], r["insert_date"]) for r in daily_counts(rows).collect())
    assert counts == [("CAR", 1, "2024-01-02"), ("HOME", 2, "2024-01-01")]
    stage = Path(scratch_dir) / "stage"
    for day in ("2024-01-01", "2024-01-02"):
        lk.write_parquet(daily_counts(rows).where(F.col("insert_date") == day), str(stage / day))
    cat.create_namespace(spark, "bare_case")
    cat.define_bare_dated_parquet_table(spark, "bare_case.loan_tracker", "loan_category STRING, count BIGINT, insert_date STRING", str(stage))
    got = sorted(tuple(r) for r in cat.run_sql(spark, "SELECT * FROM bare_case.loan_tracker WHERE count > :n", {"n": 0}).collect())
    assert got == [("CAR", 1, "2024-01-02"), ("HOME", 2, "2024-01-01")]


def test_quarantine_and_passing_rows_split_every_landed_row(spark, tables_odd):
    from tallylake.operators import loan_book as lb

    snapshots, codes = tb.loan_snapshots(spark, tables_odd), tb.loan_category_codes(spark, tables_odd)
    failing = lb.quarantine_checks(snapshots, codes).where(F.size("reasons") > 0).count()
    passing = lb.extract_passing(snapshots, codes)
    assert passing.count() + failing == snapshots.count()
    assert passing.columns == snapshots.columns
    assert passing.where(F.col("loan_id").isNull()).count() == 0


def test_publishing_many_dates_clears_a_listed_date_without_rows(spark, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    schema = "loan_category string, count bigint, insert_date string"
    old = spark.createDataFrame([("HOME", 5, "2024-01-01"), ("CAR", 7, "2024-01-02"), ("GOLD", 1, "2024-01-03")], schema)
    lk.publish_partitions(old, stage, ["2024-01-01", "2024-01-02", "2024-01-03"])
    new = spark.createDataFrame([("HOME", 6, "2024-01-01")], schema)
    lk.publish_partitions(new, stage, ["2024-01-01", "2024-01-02"])
    assert history_rows(lk.read_stage(spark, stage)) == [("GOLD", 1, "2024-01-03"), ("HOME", 6, "2024-01-01")]


def test_raw_zone_backfill_publishes_a_header_only_date_as_empty(spark, scratch_dir):
    lake = Lake(scratch_dir)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    write_extract(lake, "2024-02-01", "loan_id,loan_category\n1,HOME\n")
    write_extract(lake, "2024-02-02", "loan_id,loan_category\n")
    assert tj.raw_landed_dates(spark, lake.raw(tj.TRACKER)) == ["2024-02-01", "2024-02-02"]
    assert tj.backfill_from_raw(spark, lake.raw(tj.TRACKER), stage, ledger) == ["2024-02-01", "2024-02-02"]
    assert history_rows(lk.read_stage(spark, stage)) == [("HOME", 1, "2024-02-01")]
    assert os.path.isdir(lk.date_folder(stage, "insert_date", "2024-02-02"))
    assert tj.catch_up_from_raw(spark, lake.raw(tj.TRACKER), stage, ledger) == []


def test_command_line_backfill_and_serve(spark, scratch_dir):
    from tallylake.plans import cli

    lake = Lake(scratch_dir)
    write_extract(lake, "2024-03-01", "loan_id,loan_category\n1,HOME\n2,HOME\n")
    write_extract(lake, "2024-03-02", "loan_id,loan_category\n1,CAR\n")
    cli.main(["backfill", "--lake", scratch_dir, "--first", "2024-03-02", "--last", "2024-03-02"])
    assert history_rows(lk.read_stage(spark, lake.stage(tj.TRACKER))) == [("CAR", 1, "2024-03-02")]
    cli.main(["backfill", "--lake", scratch_dir])
    cli.main(["serve", "--lake", scratch_dir, "--namespace", "cli_case"])
    rows = sorted(tuple(r) for r in spark.table("cli_case.loan_tracker").collect())
    assert rows == [("CAR", 1, "2024-03-02"), ("HOME", 2, "2024-03-01")]


def test_raw_zone_backfill_reads_days_with_drifted_headers_by_name(spark, scratch_dir):
    lake = Lake(scratch_dir)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    write_extract(lake, "2024-04-01", "loan_id,loan_category,amount\n1,HOME,10\n2,CAR,20\n")
    write_extract(lake, "2024-04-02", "amount,loan_category,loan_id\n10,GOLD,1\n20,GOLD,2\n30,HOME,3\n")
    tj.backfill_from_raw(spark, lake.raw(tj.TRACKER), stage, ledger)
    assert history_rows(lk.read_stage(spark, stage)) == [
        ("CAR", 1, "2024-04-01"),
        ("GOLD", 2, "2024-04-02"),
        ("HOME", 1, "2024-04-01"),
        ("HOME", 1, "2024-04-02"),
    ]


def test_raw_dates_and_file_scans_name_the_missing_column(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-05-01", "loan_id,amount\n1,10\n")
    with pytest.raises(ExtractError, match="loan_category"):
        lk.read_raw_dates(spark, lake.raw(tj.TRACKER), ["2024-05-01"])
    path = str(Path(lk.date_folder(lake.raw(tj.TRACKER), "run_date", "2024-05-01")) / "loan.csv")
    with pytest.raises(ExtractError, match="loan_category"):
        lk.scan_extract_files(spark, [path], lake.raw(tj.TRACKER))


def test_raw_dates_of_an_empty_date_list_is_an_empty_table(spark, scratch_dir):
    df = lk.read_raw_dates(spark, Lake(scratch_dir).raw(tj.TRACKER), [])
    assert df.count() == 0 and "loan_category" in df.columns and "run_date" in df.columns


def test_a_zero_byte_file_beside_others_is_a_clear_error(spark, scratch_dir):
    lake = Lake(scratch_dir)
    write_extract(lake, "2024-01-04", "loan_id,loan_category\n1,HOME\n", "a.csv")
    write_extract(lake, "2024-01-04", "", "b.csv")
    with pytest.raises(ExtractError, match="zero-byte"):
        run_day(spark, lake, "2024-01-04")


def test_refresh_publishes_a_date_again_after_it_landed_again(spark, scratch_dir):
    lake, snapshots = Lake(scratch_dir), made_up_snapshots(spark)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    tj.refresh_history(spark, snapshots, stage, ledger)
    again = snapshots.where("run_date = '2024-01-01'").limit(1).withColumns(
        {"landed_at": F.lit("2024-01-09 01:00:00").cast("timestamp_ntz"), "loan_category": F.lit("GOLD")}
    )
    assert tj.refresh_history(spark, snapshots.unionByName(again), stage, ledger) == ["2024-01-01"]
    assert tj.refresh_history(spark, snapshots.unionByName(again), stage, ledger) == []
    assert history_rows(lk.read_stage(spark, stage)) == [("GOLD", 1, "2024-01-01"), ("HOME", 1, "2024-01-02"), ("~", 2, "2024-01-03")]


def test_a_large_one_file_extract_lands_as_several_files(spark, scratch_dir):
    rows = spark.range(10).selectExpr("string(id) AS loan_id", "'HOME' AS loan_category").coalesce(1)
    lk.land_extract(rows, scratch_dir, "2024-01-01", max_rows_per_file=4)
    folder = lk.date_folder(scratch_dir, "run_date", "2024-01-01")
    assert len(list(Path(folder).glob("*.csv"))) == 3 and lk.scan_extract(spark, folder).count() == 10


def test_command_line_counts_bare_date_folders_anywhere(spark, scratch_dir):
    from tallylake.plans import cli

    source, out = Path(scratch_dir) / "old/raw", Path(scratch_dir) / "elsewhere"
    for day, text in (("2024-01-01", "loan_id,loan_category\n1,HOME\n2,HOME\n"), ("2024-01-02", "loan_category,loan_id\nCAR,1\n")):
        (source / day).mkdir(parents=True)
        (source / day / "loan.csv").write_text(text, encoding="utf-8")
    cli.main(["count-folders", "--input", str(source), "--output", str(out), "--run-date", "2024-01-02"])
    assert [p.name for p in out.iterdir()] == ["2024-01-02"]
    cli.main(["count-folders", "--input", str(source), "--output", str(out)])
    counts = spark.read.option("recursiveFileLookup", "true").parquet(str(out))
    assert history_rows(counts) == [("CAR", 1, "2024-01-02"), ("HOME", 2, "2024-01-01")]
