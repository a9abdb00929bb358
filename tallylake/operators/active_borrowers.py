"""Distinct borrowers over any period, from one small summary per run date and category.

Distinct counts of single days can't be added up, because a borrower counts once
however many days they appear on.  HyperLogLog sketches can be merged: one is stored
per run date and category, and a period's estimate comes from the union of its
days' sketches.  Loans are read once, when their extract lands.

Small sets are counted exactly; the relative standard error of large ones is about
0.8% with sketches of 2^14 buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14
SUMMARY_SCHEMA = "loan_category string, borrowers binary, run_date string"


def borrower_summaries(rows: DataFrame) -> DataFrame:
    """One sketch of the distinct borrowers per run date and category.

    A category whose loans all lack a borrower has an empty sketch."""
    sketch = F.hll_sketch_agg(F.col("customer_id"), SKETCH_BITS)
    return rows.groupBy("loan_category", "run_date").agg(sketch.alias("borrowers")).select("loan_category", "borrowers", "run_date")


def days_back(dates: Iterable[str], days: int = 30) -> list[tuple[str, str]]:
    """For every date the period of ``days`` calendar days that ends on it."""
    first = lambda d: (dt.date.fromisoformat(d) - dt.timedelta(days=days - 1)).isoformat()
    return [(first(d), d) for d in sorted(dates)]


def borrowers_in_periods(summaries: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """Estimated distinct borrowers per period and category with rows in the period.

    Periods are pairs of first and last date, both inclusive.  A period given twice counts once."""
    listed = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_date string, last_date string")
    day = F.explode(F.sequence(F.col("first_date").cast("date"), F.col("last_date").cast("date")))
    days = listed.where("first_date <= last_date").select("first_date", "last_date", day.alias("day"))
    dated = days.select("first_date", "last_date", F.date_format("day", "yyyy-MM-dd").alias("run_date"))
    return (
        summaries.join(dated, "run_date")
        .groupBy("first_date", "last_date", "loan_category")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers_estimate"))
    )
