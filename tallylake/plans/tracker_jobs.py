"""The daily loan tracker and its many-day variants.

``daily_tracker`` is the flagship job: read one run date's landed extract (header
CSV, every column text, bound by header name), count rows per exact loan
category, stamp the run date and publish the result as that date's stage
partition, replacing only that date.  The other jobs publish many dates in one
pass (``backfill``), only the dates that were landed but never published
(``catch_up``), or every landed date in a restartable way (``refresh_history``).

Every publish appends the dates it completed to the stage's ledger, after the
write has committed; a date is published when the ledger says so, even when its
result is empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.schemas import TRACKER_COLUMNS_DDL
from tallylake.operators.active_borrowers import borrower_summaries
from tallylake.operators.clean_book import CLEAN_BOOK_COLUMNS, clean_rows
from tallylake.operators.landings import current_rows, landed_dates, latest_landing_list, latest_landings
from tallylake.operators.tracker import (
    CATEGORY,
    category_count,
    daily_counts,
    sort_by_category,
    stamp_run_date,
)
from tallylake.sources import catalog as cat
from tallylake.sources import lake as lk
from tallylake.sources.lake import Lake, validate_run_date

TRACKER = "loan_tracker"
CLEAN_BOOK = "loan_book"
# A run-date partition folder in a lake path.
RUN_DATE_FOLDER = re.compile(r"/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/")


def _dates(df: DataFrame, column: str) -> list[str]:
    """Collect a short list of distinct dates (one per day at most)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def daily_tracker(
    spark: SparkSession,
    raw_root: str,
    stage_root: str,
    run_date: str,
    ledger_root: str | None = None,
    job: str = "daily",
) -> DataFrame:
    """Count one run date's landed extract per category and publish it.

    The run date is validated before anything is read or written.  Returns the
    published partition read back, ordered by category (code point, NULL first)."""
    validate_run_date(run_date)
    extract = lk.scan_extract(spark, lk.date_folder(raw_root, "run_date", run_date), required=(CATEGORY,))
    counts = stamp_run_date(category_count(extract), run_date)
    lk.publish_partition(counts, stage_root, run_date)
    if ledger_root is not None:
        lk.record_commits(spark, ledger_root, [run_date], job)
    published = lk.read_stage(spark, stage_root).where(F.col("insert_date") == run_date)
    return sort_by_category(published)


def publish_empty(spark: SparkSession, stage_root: str, run_date: str, ledger_root: str | None, job: str) -> None:
    """Publish a date with no rows (its extract was never landed or was empty)."""
    empty = spark.createDataFrame([], lk.STAGE_COUNTS_SCHEMA)
    lk.publish_partition(empty, stage_root, run_date)
    if ledger_root is not None:
        lk.record_commits(spark, ledger_root, [run_date], job)


def seed_stage(spark: SparkSession, history: DataFrame, stage_root: str, ledger_root: str, job: str = "seed") -> list[str]:
    """Lay an existing history table out as the stage, one folder per date.

    Rows are kept as they are, repeats included.  Returns the seeded dates."""
    dates = _dates(history, "insert_date")
    lk.publish_partitions(history.select(CATEGORY, "count", "insert_date"), stage_root, dates)
    lk.record_commits(spark, ledger_root, dates, job)
    return dates


def publish_counts(
    spark: SparkSession,
    snapshots: DataFrame,
    stage_root: str,
    ledger_root: str,
    dates: Sequence[str],
    job: str,
    latest: list | None = None,
) -> None:
    """Publish the current-landing counts of ``dates`` in one pass and log them.

    ``latest`` may pass the landing list of ``snapshots`` if already collected."""
    if not dates:
        return
    scoped = snapshots.where(F.col("run_date").isin(list(dates)))
    lk.publish_partitions(daily_counts(current_rows(scoped, latest)), stage_root, dates)
    lk.record_commits(spark, ledger_root, dates, job, {r["run_date"]: r["landed_at"] for r in latest or []})


def backfill(
    spark: SparkSession,
    snapshots: DataFrame,
    stage_root: str,
    ledger_root: str,
    first: str | None = None,
    last: str | None = None,
    job: str = "backfill",
) -> list[str]:
    """Publish every landed run date in ``[first, last]`` in one pass.

    Dates outside the range are untouched; a landed date yielding no rows is
    cleared.  Returns the published dates."""
    scoped = snapshots
    if first is not None:
        scoped = scoped.where(F.col("run_date") >= validate_run_date(first))
    if last is not None:
        scoped = scoped.where(F.col("run_date") <= validate_run_date(last))
    latest = latest_landing_list(scoped)
    if latest is None:
        dates = _dates(landed_dates(scoped), "run_date")
    else:
        dates = sorted(r["run_date"] for r in latest)
    publish_counts(spark, scoped, stage_root, ledger_root, dates, job, latest)
    return dates


def unpublished_dates(spark: SparkSession, snapshots: DataFrame, ledger_root: str) -> list[str]:
    """Landed run dates with no completed publish in the ledger."""
    done = lk.committed_dates(spark, ledger_root).withColumnRenamed("insert_date", "run_date")
    return _dates(landed_dates(snapshots).join(done, "run_date", "left_anti"), "run_date")


def catch_up(spark: SparkSession, snapshots: DataFrame, stage_root: str, ledger_root: str) -> list[str]:
    """Publish only the landed dates that were never published.

    Published dates are never recomputed, even when their stored counts look
    wrong.  A second run finds nothing and writes nothing."""
    missing = unpublished_dates(spark, snapshots, ledger_root)
    publish_counts(spark, snapshots, stage_root, ledger_root, missing, "catch_up")
    return missing


def unpublished_landings(spark: SparkSession, snapshots: DataFrame, ledger_root: str, job: str) -> list[Row]:
    """The latest landing (run_date, landed_at) of every run date that ``job`` hasn't published from it."""
    ledger = lk.read_stage(spark, ledger_root, lk.LEDGER_SCHEMA).where(F.col("job") == job)
    done = ledger.select(F.col("insert_date").alias("run_date"), "landed_at")
    return sorted(latest_landings(snapshots).join(done, ["run_date", "landed_at"], "left_anti").collect())


def refresh_history(
    spark: SparkSession,
    snapshots: DataFrame,
    stage_root: str,
    ledger_root: str,
    job: str = "refresh",
    dates_per_commit: int | None = None,
    on_commit: Callable[[list[str]], None] | None = None,
) -> list[str]:
    """Republish every landed run date from its latest landing, resumably.

    Dates are published in groups of ``dates_per_commit`` (all at once by
    default); each group is logged under ``job`` only after its write commits.
    A stopped run that is started again skips the logged dates and redoes the
    rest, so no date is lost, doubled or mixed from two runs.  The log names the
    landing each date was counted from, so a date that landed again since is
    published again.  Returns the dates published by this call."""
    todo = unpublished_landings(spark, snapshots, ledger_root, job)
    step = dates_per_commit or max(len(todo), 1)
    for i in range(0, len(todo), step):
        landings = todo[i : i + step]
        group = [r["run_date"] for r in landings]
        publish_counts(spark, snapshots, stage_root, ledger_root, group, job, landings)
        if on_commit is not None:
            on_commit(group)
    return [r["run_date"] for r in todo]


def publish_date_folders(
    spark: SparkSession, input_root: str, output_root: str, table: str = TRACKER, run_date: str | None = None
) -> list[str]:
    """Count an existing lake whose date folders are named just YYYY-MM-DD, and serve the history.

    The extracts in ``input_root/<date>/`` are read where they lie, and their
    counts replace ``output_root/<date>/``; dates without an extract stay.
    ``run_date`` restricts the run to one date.  ``table`` is defined over the
    output, one partition per date folder.  Its files name the date too, for
    readers that open the folders themselves.  Returns the dates counted."""
    dates = lk.bare_date_folders(spark, input_root) if run_date is None else [validate_run_date(run_date)]
    if dates:
        extracts = lk.read_bare_dated_csv(spark, input_root, date=run_date, required=(CATEGORY,))
        counts = lk.materialize(daily_counts(extracts))
        # All dates are written in one pass, through a table whose partitions are the folders.
        loading = f"{table}_loading"
        cat.define_date_folders_table(spark, loading, f"{TRACKER_COLUMNS_DDL}, folder STRING", output_root, dates, "folder")
        cat.replace_partitions(counts.withColumn("folder", F.col("insert_date")).hint("rebalance", "folder"), loading)
        for empty in sorted({*dates}.difference(_dates(counts, "insert_date"))):
            cat.clear_partition(spark, loading, empty, "folder")
        cat.drop_table(spark, loading)
    cat.define_date_folders_table(spark, table, TRACKER_COLUMNS_DDL, output_root, {*lk.bare_date_folders(spark, output_root), *dates})
    return dates


def publish_version(spark: SparkSession, table: str, counts: DataFrame, dates: Sequence[str], version_root: str) -> None:
    """Publish whole dates: write their rows to a new folder, then point the table's partitions there.

    Whoever reads the table sees a date's old rows until its partition moves and its
    new rows from then on.  A publish that stops while writing changes nothing, and
    one that stops while moving leaves every date either old or new.  Replaced
    folders stay until the storage's own retention removes them."""
    lk.publish_partitions(counts, version_root, dates)
    folders = {d: lk.date_folder(version_root, "insert_date", d) for d in dates}
    cat.place_partitions(spark, table, folders)
    for date, folder in folders.items():
        cat.move_partition(spark, table, date, folder)
    spark.catalog.refreshTable(table)


def publish_clean_book(landed: DataFrame, stage_root: str) -> None:
    """Type the rows of landed extracts, one landing per run date, and replace these dates in the clean book.

    Other dates keep their files.  The clean rows come clustered by date, so a large
    one is written by many tasks and small ones don't leave many small files."""
    (
        clean_rows(landed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", lk.MAX_ROWS_PER_FILE)
        .partitionBy("run_date")
        .parquet(stage_root)
    )


def serve_clean_book(spark: SparkSession, lake: Lake, namespace: str) -> str:
    """(Re)define the table over the clean book and return its name."""
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.loan_book"
    cat.define_external_table(spark, name, CLEAN_BOOK_COLUMNS, lake.stage(CLEAN_BOOK), partitioned_by=["run_date"])
    return name


def summarize_borrowers(spark: SparkSession, snapshots: DataFrame, summary_root: str) -> list[str]:
    """Store each landed date's borrower summaries, replacing those of these dates only.  Returns the dates."""
    latest = latest_landing_list(snapshots)
    dates = _dates(landed_dates(snapshots), "run_date") if latest is None else sorted(r["run_date"] for r in latest)
    lk.publish_partitions(borrower_summaries(current_rows(snapshots, latest)), summary_root, dates, "run_date")
    return dates


def history_range(history: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rows of a stage history with ``first <= insert_date <= last`` (as text),
    ordered by date, then category by code point with NULL first."""
    if first is not None:
        history = history.where(F.col("insert_date") >= first)
    if last is not None:
        history = history.where(F.col("insert_date") <= last)
    return history.orderBy(F.col("insert_date").asc(), F.col(CATEGORY).asc_nulls_first())


def latest_run_date(snapshots: DataFrame) -> str | None:
    return snapshots.agg(F.max("run_date")).first()[0]


def land_current_extract(snapshots: DataFrame, lake: Lake, run_date: str) -> bool:
    """Land the latest landing of ``run_date`` into the raw zone; False if none."""
    rows = current_rows(snapshots.where(F.col("run_date") == run_date))
    if rows.limit(1).count() == 0:
        return False
    lk.land_extract(rows.drop("run_date"), lake.raw(TRACKER), run_date)
    return True


def raw_landed_dates(spark: SparkSession, raw_root: str) -> list[str]:
    """Run dates that have a landed extract in the raw zone, header-only ones included.

    Taken from the file listing (``inputFiles``), so no extract is read."""
    try:
        files = spark.read.format("text").load(raw_root).inputFiles()
    except AnalysisException as error:
        if not lk.is_missing_path(error):
            raise
        return []
    found = {m.group(1) for m in (RUN_DATE_FOLDER.search(f) for f in files) if m}
    return sorted(found)


def backfill_from_raw(
    spark: SparkSession,
    raw_root: str,
    stage_root: str,
    ledger_root: str,
    first: str | None = None,
    last: str | None = None,
    only: Sequence[str] | None = None,
    job: str = "backfill",
) -> list[str]:
    """Publish the landed run dates of the raw zone in one pass.

    Each date's folder holds exactly its current landing, so every row counts.
    Days whose extracts have different column orders are read apart and
    combined by column name.  ``first``/``last`` bound the range; ``only``
    restricts to listed dates."""
    dates = [
        d
        for d in raw_landed_dates(spark, raw_root)
        if (first is None or d >= validate_run_date(first))
        and (last is None or d <= validate_run_date(last))
        and (only is None or d in set(only))
    ]
    if dates:
        raw = lk.read_raw_dates(spark, raw_root, dates, required=(CATEGORY,))
        lk.publish_partitions(daily_counts(raw), stage_root, dates)
        lk.record_commits(spark, ledger_root, dates, job)
    return dates


def catch_up_from_raw(spark: SparkSession, raw_root: str, stage_root: str, ledger_root: str) -> list[str]:
    """Publish the raw zone's landed dates that have no completed publish."""
    done = {r[0] for r in lk.committed_dates(spark, ledger_root).collect()}
    missing = [d for d in raw_landed_dates(spark, raw_root) if d not in done]
    if not missing:
        return []
    return backfill_from_raw(spark, raw_root, stage_root, ledger_root, only=missing, job="catch_up")
