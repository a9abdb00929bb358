"""Tracker jobs run end to end from the input tables.

Each function takes a session and the folder of input tables, lays out a fresh
lake under the session's shared checkpoint folder, runs the job there and
returns what the job published, read back from storage.  ``loan_snapshots``
holds the content of every landed extract (superseded landings included) and
``published_counts`` the stage history as it stood before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.schemas import TRACKER_COLUMNS_DDL
from tallylake.operators import active_borrowers as ab
from tallylake.operators.clean_book import CLEAN_BOOK_SQL
from tallylake.operators.landings import current_rows, landing_rounds
from tallylake.operators.tracker import CATEGORY, CURRENT_ROWS_SQL, count_changes, daily_counts
from tallylake.plans import tracker_jobs as tj
from tallylake.sources import catalog as cat
from tallylake.sources import lake as lk
from tallylake.sources import tables as tb
from tallylake.sources.lake import Lake
from tallylake.sources.workspace import fresh_folder



def new_lake(spark: SparkSession) -> Lake:
    return Lake(fresh_folder(spark, "loan-lake"))


def daily_loan_tracker(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Land run date D's current extract as CSV, count it per category and publish it.

    D defaults to the latest landed run date.  A date with no landing publishes
    an empty result.  Returns the published rows in category order."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    run_date = lk.validate_run_date(run_date or tj.latest_run_date(snapshots))
    lake = new_lake(spark)
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    if not tj.land_current_extract(snapshots, lake, run_date):
        tj.publish_empty(spark, stage, run_date, ledger, "daily")
        return tj.sort_by_category(lk.read_stage(spark, stage).where(F.col("insert_date") == run_date))
    return tj.daily_tracker(spark, lake.raw(tj.TRACKER), stage, run_date, ledger)


DAILY_LOAN_TRACKER_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count(*) AS count, run_date AS insert_date
FROM current_rows WHERE run_date = (SELECT max(run_date) FROM loan_snapshots)
GROUP BY loan_category, run_date ORDER BY loan_category NULLS FIRST
"""


def loan_extract_scan(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Land run date D's current extract as header CSV and read it back as text.

    Columns are bound by header name; nothing is trimmed, inferred or dropped."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    run_date = lk.validate_run_date(run_date or tj.latest_run_date(snapshots))
    lake = new_lake(spark)
    if not tj.land_current_extract(snapshots, lake, run_date):
        return current_rows(snapshots.where(F.lit(False)))
    extract = lk.scan_extract(spark, lk.date_folder(lake.raw(tj.TRACKER), "run_date", run_date))
    return extract.select(
        *tb.LOAN_EXTRACT_COLUMNS,
        F.lit(run_date).alias("run_date"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


LOAN_EXTRACT_SCAN_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT * FROM current_rows WHERE run_date = (SELECT max(run_date) FROM loan_snapshots)
"""


def land_in_landing_order(snapshots: DataFrame, raw_root: str) -> None:
    """Apply every landing to the raw zone in ``landed_at`` order.

    Landings are applied in rounds (first landing of each run date, then second
    landings, ...); each round is one dynamic-overwrite write, so a later
    landing replaces its date's folder and other dates stay untouched."""
    for round_landings in landing_rounds(snapshots):
        lk.land_extracts(snapshots.join(round_landings, ["run_date", "landed_at"], "left_semi"), raw_root)


def loan_raw_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract into the raw zone and read the zone back."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    lake = new_lake(spark)
    land_in_landing_order(snapshots, lake.raw(tj.TRACKER))
    raw = lk.read_raw_zone(spark, lake.raw(tj.TRACKER), required=("loan_category", "landed_at"))
    return raw.select(
        "loan_id", "loan_category", "amount", "notes", "run_date",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


LOAN_RAW_LANDING_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_id, loan_category, amount, notes, run_date, landed_at FROM current_rows
"""


def _seeded_lake(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame]:
    lake = new_lake(spark)
    tj.seed_stage(
        spark, tb.published_counts(spark, tables_dir), lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    )
    return lake, tb.loan_snapshots(spark, tables_dir)


def loan_stage_publish(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Publish run date D (default: latest landed) into the existing history.

    Returns the whole history afterwards: other dates unchanged, D replaced."""
    lake, snapshots = _seeded_lake(spark, tables_dir)
    run_date = lk.validate_run_date(run_date or tj.latest_run_date(snapshots))
    stage, ledger = lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER)
    if tj.land_current_extract(snapshots, lake, run_date):
        tj.daily_tracker(spark, lake.raw(tj.TRACKER), stage, run_date, ledger)
    else:
        tj.publish_empty(spark, stage, run_date, ledger, "daily")
    return lk.read_stage(spark, stage)


LOAN_STAGE_PUBLISH_SQL = f"""
WITH {CURRENT_ROWS_SQL}, d AS (SELECT max(run_date) AS d FROM loan_snapshots)
SELECT loan_category, count, insert_date FROM published_counts WHERE insert_date <> (SELECT d FROM d)
UNION ALL
SELECT loan_category, count(*), run_date FROM current_rows
WHERE run_date = (SELECT d FROM d) GROUP BY loan_category, run_date
"""


def loan_backfill(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Publish every landed run date in ``[first, last]`` (default: all) in one pass."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    lake = new_lake(spark)
    stage = lake.stage(tj.TRACKER)
    dates = tj.backfill(spark, snapshots, stage, lake.ledger(tj.TRACKER), first, last)
    return lk.read_stage(spark, stage).where(F.col("insert_date").isin(dates))


LOAN_BACKFILL_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count(*) AS count, run_date AS insert_date
FROM current_rows GROUP BY loan_category, run_date
"""


def loan_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed dates missing from the existing history; return their rows."""
    lake, snapshots = _seeded_lake(spark, tables_dir)
    stage = lake.stage(tj.TRACKER)
    dates = tj.catch_up(spark, snapshots, stage, lake.ledger(tj.TRACKER))
    return lk.read_stage(spark, stage).where(F.col("insert_date").isin(dates))


LOAN_CATCH_UP_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count(*) AS count, run_date AS insert_date FROM current_rows
WHERE run_date NOT IN (SELECT insert_date FROM published_counts)
GROUP BY loan_category, run_date
"""


def _refreshed_history(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame]:
    """Bring a copy of the existing history up to date; return the lake and history."""
    lake, snapshots = _seeded_lake(spark, tables_dir)
    stage = lake.stage(tj.TRACKER)
    tj.refresh_history(spark, snapshots, stage, lake.ledger(tj.TRACKER))
    return lake, lk.read_stage(spark, stage)


def loan_backfill_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every landed date over the existing history, restartably."""
    return _refreshed_history(spark, tables_dir)[1]


LOAN_BACKFILL_RESTART_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT loan_category, count, insert_date FROM published_counts
WHERE insert_date NOT IN (SELECT run_date FROM loan_snapshots)
UNION ALL
SELECT loan_category, count(*), run_date FROM current_rows GROUP BY loan_category, run_date
"""


def serve_tracker_table(spark: SparkSession, lake: Lake, namespace: str) -> str:
    """Create the namespace and (re)define the tracker table over the stage."""
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.loan_tracker"
    cat.define_external_table(
        spark, name, TRACKER_COLUMNS_DDL, lake.stage(tj.TRACKER), "parquet", partitioned_by=["insert_date"]
    )
    return name


def _namespace(lake: Lake) -> str:
    return "tallylake_" + lake.root.rsplit("-", 1)[-1]


def loan_tracker_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the existing stage history as a typed catalog table and read it fully."""
    lake, _ = _seeded_lake(spark, tables_dir)
    name = serve_tracker_table(spark, lake, _namespace(lake))
    return spark.table(name).select("loan_category", "count", "insert_date")


LOAN_TRACKER_TABLE_SQL = "SELECT loan_category, count, insert_date FROM published_counts"


def category_history(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Dashboard dataset: the up-to-date history in ``[first, last]``, read through SQL."""
    lake, _ = _refreshed_history(spark, tables_dir)
    name = serve_tracker_table(spark, lake, _namespace(lake))
    return tj.history_range(spark.table(name), first, last).select("loan_category", "count", "insert_date")


CATEGORY_HISTORY_SQL = f"""
SELECT * FROM ({LOAN_BACKFILL_RESTART_SQL}) h
ORDER BY insert_date, loan_category NULLS FIRST
"""


def loan_raw_zone_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up from the raw CSV zone itself, as the command line does.

    Every landing is applied to the raw zone in landed_at order, the existing
    history is laid out as the stage, and the landed dates without a completed
    publish are counted from their CSV folders and published.  Returns the rows
    published by the catch-up."""
    lake, snapshots = _seeded_lake(spark, tables_dir)
    land_in_landing_order(snapshots, lake.raw(tj.TRACKER))
    stage = lake.stage(tj.TRACKER)
    dates = tj.catch_up_from_raw(spark, lake.raw(tj.TRACKER), stage, lake.ledger(tj.TRACKER))
    return lk.read_stage(spark, stage).where(F.col("insert_date").isin(dates))


LOAN_RAW_ZONE_CATCH_UP_SQL = LOAN_CATCH_UP_SQL


def landing_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every landing in order to an empty lake and show what each rerun of a run date changed.

    First landings are published together, then second ones, and so on.  Both
    counts are read from the served history, just before and just after a rerun."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    lake = new_lake(spark)
    namespace = _namespace(lake)
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    table, raw = f"{namespace}.loan_tracker", lake.raw(tj.TRACKER)
    cat.define_date_folders_table(spark, table, TRACKER_COLUMNS_DDL, lake.stage(tj.TRACKER), [])
    changes = []
    for number, landed in enumerate(landing_rounds(snapshots)):
        dates = sorted(r["run_date"] for r in landed.collect())
        before = lk.materialize(spark.table(table).where(F.col("insert_date").isin(dates)))
        lk.land_extracts(snapshots.join(landed, ["run_date", "landed_at"], "left_semi"), raw)
        counts = daily_counts(lk.read_raw_zone(spark, raw, required=(CATEGORY,)).where(F.col("run_date").isin(dates)))
        tj.publish_version(spark, table, counts, dates, f"{lake.stage(tj.TRACKER)}/version={number}")
        if number:
            after = lk.materialize(spark.table(table).where(F.col("insert_date").isin(dates)))
            changes.append(count_changes(before, after).join(landed.withColumnRenamed("run_date", "insert_date"), "insert_date"))
    columns = ["insert_date", "landed_at", CATEGORY, "previous_count", "count"]
    if not changes:
        return spark.createDataFrame([], "insert_date string, landed_at timestamp_ntz, loan_category string, previous_count bigint, count bigint")
    return reduce(DataFrame.unionByName, changes).select(columns)


LANDING_RERUNS_SQL = """
WITH landed AS (
  SELECT run_date, landed_at, lag(landed_at) OVER (PARTITION BY run_date ORDER BY landed_at) AS replaced
  FROM (SELECT DISTINCT run_date, landed_at FROM loan_snapshots)
),
c AS (SELECT run_date, landed_at, loan_category, count(*) AS n FROM loan_snapshots GROUP BY ALL),
both_sides AS (
  SELECT l.run_date, l.landed_at, loan_category, 0 AS old, n AS new FROM landed l JOIN c USING (run_date, landed_at) WHERE replaced IS NOT NULL
  UNION ALL
  SELECT l.run_date, l.landed_at, loan_category, n, 0 FROM landed l JOIN c ON c.run_date = l.run_date AND c.landed_at = replaced
)
SELECT run_date AS insert_date, landed_at, loan_category, sum(old)::BIGINT AS previous_count, sum(new)::BIGINT AS count
FROM both_sides GROUP BY ALL
"""


def loan_active_borrowers(spark: SparkSession, tables_dir: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Estimated distinct borrowers per category over the given periods, from stored daily summaries.

    By default every landed date has a period: the 30 days that end on it."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    lake = new_lake(spark)
    dates = tj.summarize_borrowers(spark, snapshots, lake.stage("borrower_summaries"))
    summaries = lk.read_stage(spark, lake.stage("borrower_summaries"), ab.SUMMARY_SCHEMA)
    return ab.borrowers_in_periods(summaries, ab.days_back(dates) if periods is None else periods)


def loan_clean_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every landing as typed rows, in the order they landed, and read the book through SQL.

    First landings are published together; a later landing then replaces its run date only."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    lake = new_lake(spark)
    in_turn = [snapshots.join(landed, ["run_date", "landed_at"], "left_semi") for landed in landing_rounds(snapshots)]
    for landed in in_turn or [snapshots]:
        tj.publish_clean_book(landed, lake.stage(tj.CLEAN_BOOK))
    return cat.run_sql(spark, f"SELECT * FROM {tj.serve_clean_book(spark, lake, _namespace(lake))}")


LOAN_CLEAN_BOOK_SQL = CLEAN_BOOK_SQL
