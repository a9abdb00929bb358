"""The loan tracker's core: rows counted per category, per run date.

Categories are compared exactly: case, blanks and Unicode form matter, NULL is
one group and the text 'NULL' another.  Repeated rows count each time, and a
category with no rows gets no row (never a zero).  A day's count is a level for
that day, so counts of different days are never added together.

The count is a partial-then-final hash aggregate: map-side partial counts absorb
a hot category before the shuffle, so no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import normalize_label
from tallylake.operators.landings import current_rows

CATEGORY = "loan_category"


def category_count(rows: DataFrame, key: str = CATEGORY) -> DataFrame:
    """Rows per distinct key value: ``key``, ``count`` (bigint)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def sort_by_category(counts: DataFrame, key: str = CATEGORY) -> DataFrame:
    """Order by key ascending by code point, NULL first."""
    return counts.orderBy(F.col(key).asc_nulls_first())


def stamp_run_date(df: DataFrame, run_date: str, column: str = "insert_date") -> DataFrame:
    """Append the run's logical date as a text column."""
    return df.withColumn(column, F.lit(run_date).cast("string"))


def daily_counts(rows: DataFrame, key: str = CATEGORY, date_column: str = "run_date") -> DataFrame:
    """Counts per (key, date) in one pass: ``key``, ``count``, ``insert_date``."""
    return rows.groupBy(key, date_column).agg(F.count(F.lit(1)).alias("count")).select(
        key, "count", F.col(date_column).alias("insert_date")
    )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two versions of the same dates' counts side by side, 0 where a version lacks the category."""
    old = before.select(CATEGORY, "insert_date", F.col("count").alias("previous_count"), F.lit(0).alias("count"))
    new = after.select(CATEGORY, "insert_date", F.lit(0).alias("previous_count"), "count")
    return old.unionByName(new).groupBy("insert_date", CATEGORY).agg(
        F.sum("previous_count").alias("previous_count"), F.sum("count").alias("count")
    )


def current_daily_counts(snapshots: DataFrame, latest: list | None = None) -> DataFrame:
    """Counts per exact category over the latest landing of every run date.

    ``latest`` may pass the landing list of ``snapshots`` if already collected."""
    return daily_counts(current_rows(snapshots, latest))


def normalized_daily_counts(snapshots: DataFrame) -> DataFrame:
    """Daily counts after folding spelling variants of a category together.

    The exact counts are aggregated first; the Python normalisation then runs on
    the (category, date) groups only, and a second aggregate merges variants."""
    exact = current_daily_counts(snapshots)
    return (
        exact.withColumn(CATEGORY, normalize_label(F.col(CATEGORY)))
        .groupBy(CATEGORY, "insert_date")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select(CATEGORY, "count", "insert_date")
    )


def category_variants(snapshots: DataFrame) -> DataFrame:
    """Every raw category spelling with its normalised form and row count.

    Raw NULL is left out; the text 'NULL' is an ordinary value."""
    per_spelling = (
        current_rows(snapshots)
        .where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_spelling.select(
        CATEGORY, normalize_label(F.col(CATEGORY)).alias("normalized_category"), "rows"
    )


# The counts above stated in SQL (DuckDB dialect), over the input tables as views.
CURRENT_ROWS_SQL = """
current_rows AS (
  SELECT s.* FROM loan_snapshots s
  WHERE s.landed_at = (SELECT max(t.landed_at) FROM loan_snapshots t WHERE t.run_date = s.run_date)
)"""

CURRENT_DAILY_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count(*) AS count, run_date AS insert_date
FROM current_rows GROUP BY loan_category, run_date
"""

NORMALIZED_DAILY_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT upper(trim(nfc_normalize(loan_category))) AS loan_category, count(*) AS count,
       run_date AS insert_date
FROM current_rows GROUP BY 1, run_date
"""

CATEGORY_VARIANTS_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, upper(trim(nfc_normalize(loan_category))) AS normalized_category,
       count(*) AS rows
FROM current_rows WHERE loan_category IS NOT NULL GROUP BY loan_category
"""
