"""One large CSV file read by many tasks.  The loans and their notes are made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tallylake.sources import lake as lk
from tallylake.sources.archive import import_archive, read_large_csv, split_openers

COLUMNS = ["loan_id", "notes", "run_date"]
NOTES = ["plain", 'said "yes"', "line\nbreak", "\n\n", '"', '",\n"', " blanks ", "", None, "NULL", "back\\slash\\", "a,b", "É É", "\r\n in it", "x\n" * 40, "'"]


def as_csv(rows: list[tuple]) -> str:
    """Quotes only where needed; NULL is an empty field and empty text a pair of quotes."""
    def field(value: str | None) -> str:
        if value is None:
            return ""
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL if value == "" or "\r" in value else csv.QUOTE_MINIMAL, lineterminator="").writerow([value])
        return out.getvalue()

    return "".join(",".join(map(field, row)) + "\n" for row in [tuple(COLUMNS), *rows])


@pytest.fixture
def rows():
    rng = random.Random(3)
    return [(str(i), rng.choice(NOTES), f"2024-01-0{1 + i % 3}") for i in range(400)]


@pytest.mark.parametrize("split_bytes", ["61", "300", "5000", "128m"])
def test_records_are_whole_wherever_the_file_is_divided(spark, scratch_dir, rows, split_bytes):
    path = f"{scratch_dir}/archive.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(as_csv(rows))
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = read_large_csv(spark, path)
        assert got.columns == COLUMNS
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_import_replaces_only_the_archives_dates(spark, scratch_dir, rows):
    raw = f"{scratch_dir}/raw"
    older = spark.createDataFrame([("old", "x", "2024-01-01"), ("kept", "y", "2023-12-31")], "loan_id string, notes string, run_date string")
    lk.land_extracts(older, raw)
    with open(f"{scratch_dir}/archive.csv", "w", encoding="utf-8", newline="") as out:
        out.write(as_csv(rows))
    for _ in range(2):
        import_archive(spark, f"{scratch_dir}/archive.csv", raw)
        got = sorted(map(tuple, lk.read_raw_zone(spark, raw).select(COLUMNS).collect()), key=repr)
        assert got == sorted([*rows, ("kept", "y", "2023-12-31")], key=repr)


def test_archive_without_dates_or_rows(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8") as out:
        out.write("loan_id,notes\n")
    assert read_large_csv(spark, f"{scratch_dir}/a.csv").count() == 0
    with pytest.raises(lk.ExtractError):
        import_archive(spark, f"{scratch_dir}/a.csv", f"{scratch_dir}/raw")


def test_where_open_records_began():
    """A record from split 0 to 2, one from 2 to 3, and none open at 4."""
    assert split_openers([(0, 1, False), (1, 0, False), (2, 0, True), (3, 1, False), (4, 0, False)]) == {1: 0, 2: 0, 3: 2}
