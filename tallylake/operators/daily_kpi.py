"""One combined row per calendar day: loan book, purchase revenue and reviews.

The caller names the first and the last day.  Each source is aggregated to one row per day before the day rows are
joined onto the calendar, so every join is between small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import iso_date
from tallylake.functions.schemas import line_value, money, typed_purchase_lines
from tallylake.operators.landings import current_rows


def daily_kpi_summary(
    snapshots: DataFrame, purchases: DataFrame, reviews: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """One row per day from ``first_day`` to ``last_day``, both YYYY-MM-DD and included."""
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    calendar = snapshots.sparkSession.range(1).select(F.explode(days).alias("date"))
    loans = current_rows(snapshots).groupBy(iso_date("run_date").alias("date")).agg(
        F.count(F.lit(1)).alias("loan_rows")
    )
    sales = (
        typed_purchase_lines(purchases)
        .groupBy(F.col("insert_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("purchase_lines"), money(F.sum(line_value())).alias("revenue"))
    )
    opinions = reviews.groupBy(F.col("insert_date").alias("day_text")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("positive_review"), F.lit(1))).alias("positive_reviews"),
    )
    calendar = calendar.withColumn("day_text", F.date_format("date", "yyyy-MM-dd"))
    return (
        calendar.join(loans, "date", "left")
        .join(sales, "date", "left")
        .join(opinions, "day_text", "left")
        .select(
            "date",
            F.col("loan_rows").isNotNull().alias("landed"),
            F.coalesce("loan_rows", F.lit(0)).alias("loan_rows"),
            F.coalesce("purchase_lines", F.lit(0)).alias("purchase_lines"),
            "revenue",
            F.coalesce("reviews", F.lit(0)).alias("reviews"),
            F.coalesce("positive_reviews", F.lit(0)).alias("positive_reviews"),
        )
    )
