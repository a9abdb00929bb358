"""Daily loan counts per category, forecast from a straight line through recent days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.landings import current_rows

# Landed dates that the line is fitted to: four weeks even out noisy days.
FITTED_DATES = 28


def last_known_date(snapshots: DataFrame, days: int) -> str | None:
    """The greatest landed run date at least ``days`` before the last one."""
    last = snapshots.agg(F.max("run_date")).first()[0]
    if last is None:
        return None
    bound = (dt.date.fromisoformat(last) - dt.timedelta(days=days)).isoformat()
    return snapshots.where(F.col("run_date") <= bound).agg(F.max("run_date")).first()[0]


def forecast_category_counts(snapshots: DataFrame, known_until: str, days: int = 14) -> DataFrame:
    """``loan_category``, ``run_date``, ``forecast`` for each of the ``days`` after ``known_until``.

    Only run dates up to ``known_until`` are read.  A category without rows on a
    landed date counts 0 there.  Since such zeros add nothing to the sums of a
    least-squares line, one aggregate over the rows fits all categories."""
    known = snapshots.where(F.col("run_date") <= known_until)
    end = dt.date.fromisoformat(known_until)
    fitted = [r[0] for r in known.select("run_date").distinct().orderBy(F.desc("run_date")).limit(FITTED_DATES).collect()]
    places = [(dt.date.fromisoformat(d) - end).days for d in fitted]
    n, sum_x = len(places), sum(places)
    spread = n * sum(x * x for x in places) - sum_x**2

    place = F.when(F.col("run_date") >= min(fitted, default=known_until), F.datediff(F.col("run_date").cast("date"), F.lit(end)))
    sums = current_rows(known).groupBy("loan_category").agg(
        F.count(place).alias("sum_y"), F.coalesce(F.sum(place), F.lit(0)).alias("sum_xy")
    )
    slope = (n * F.col("sum_xy") - sum_x * F.col("sum_y")) / F.lit(spread) if spread else F.lit(0.0)
    lines = sums.withColumn("slope", slope).withColumn("level", (F.col("sum_y") - F.col("slope") * sum_x) / F.lit(max(n, 1)))
    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    return ahead.select(
        "loan_category",
        F.date_add(F.lit(end), F.col("ahead")).cast("string").alias("run_date"),
        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * F.col("ahead")).alias("forecast"),
    )


def forecast_error(forecast: DataFrame, snapshots: DataFrame, known_until: str) -> tuple[float, float]:
    """Sum of absolute errors on the dates landed since, of the forecast and of repeating the last known counts."""
    counts = current_rows(snapshots.where(F.col("run_date") >= known_until)).groupBy("loan_category", "run_date").agg(
        F.count(F.lit(1)).alias("rows")
    )
    landed = snapshots.where(F.col("run_date") > known_until).select("run_date").distinct()
    last = counts.where(F.col("run_date") == known_until).select(F.col("loan_category").alias("last_category"), F.col("rows").alias("last"))
    actual = counts.select(F.col("loan_category").alias("category"), F.col("run_date").alias("date"), "rows")
    compared = (
        forecast.join(landed, "run_date", "left_semi")
        .join(actual, F.col("loan_category").eqNullSafe(F.col("category")) & (F.col("run_date") == F.col("date")), "left")
        .join(last, F.col("loan_category").eqNullSafe(F.col("last_category")), "left")
        .fillna(0, ["rows", "last"])
    )
    row = compared.agg(F.sum(F.abs(F.col("forecast") - F.col("rows"))), F.sum(F.abs(F.col("last") - F.col("rows")))).first()
    return float(row[0] or 0), float(row[1] or 0)
