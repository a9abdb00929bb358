"""The loan forecast against lines worked out by hand, and its error on the given tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tallylake.operators import forecast as fc
from tallylake.plans import model_runs as mr
from tallylake.sources import tables as tb

SCHEMA = "loan_category string, run_date string, landed_at timestamp_ntz"


def landed(counts: dict[str, dict[str | None, int]]) -> list[tuple]:
    return [(c, day, dt.datetime(2024, 2, 1)) for day, per in counts.items() for c, n in per.items() for _ in range(n)]


def test_a_line_is_carried_on(spark):
    rows = landed(
        {
            "2024-01-01": {"HOME": 2, None: 3, "gone": 4},
            "2024-01-02": {"HOME": 4, None: 3},
            "2024-01-04": {"HOME": 8, None: 3},
            "2024-01-05": {"HOME": 50, "later": 1},
        }
    )
    replaced = [("HOME", "2024-01-02", dt.datetime(2024, 1, 3))] * 9
    snapshots = spark.createDataFrame(rows + replaced, SCHEMA)
    found = {(r[0], r[1]): r[2] for r in fc.forecast_category_counts(snapshots, "2024-01-04", days=2).collect()}
    assert found.keys() == {(c, d) for c in ("HOME", None, "gone") for d in ("2024-01-05", "2024-01-06")}
    assert [found["HOME", d] for d in ("2024-01-05", "2024-01-06")] == pytest.approx([10, 12])
    assert found[None, "2024-01-06"] == pytest.approx(3)
    assert found["gone", "2024-01-06"] == 0


def test_one_known_date_is_repeated_and_none_gives_no_forecast(spark):
    snapshots = spark.createDataFrame(landed({"2024-01-01": {"HOME": 2}, "2024-01-15": {"HOME": 5}}), SCHEMA)
    assert fc.last_known_date(snapshots, 14) == "2024-01-01"
    assert fc.last_known_date(snapshots, 15) is None
    assert fc.last_known_date(snapshots.limit(0), 14) is None
    forecast = fc.forecast_category_counts(snapshots, "2024-01-01")
    assert {r.forecast for r in forecast.collect()} == {2.0}
    assert fc.forecast_error(forecast, snapshots, "2024-01-01") == (3.0, 3.0)


def test_the_forecast_beats_repeating_the_last_counts(spark, tables_large):
    snapshots = tb.loan_snapshots(spark, tables_large)
    known_until = fc.last_known_date(snapshots, 14)
    forecast = mr.loan_category_forecast(spark, tables_large)
    error, repeated = fc.forecast_error(forecast, snapshots, known_until)
    assert error <= 0.8 * repeated
