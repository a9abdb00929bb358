"""Keep date-partitioned results current while input files keep landing.

The lake's input zones are date-partitioned folders in which a landing replaces
a date's folder (a re-landed loan extract, a reloaded purchase file).  A
running sum over arriving rows would add a replaced landing on top of the old
one.  These jobs therefore take from the stream what it guarantees, the
exactly-once notification of each new file, and keep the results per date:

- A ``binaryFile`` stream over the zone lists the new files of each
  micro-batch; only their paths come from the stream.
- Loan counts (``stream_loan_tracker``): the batch's new files are read once
  and counted per file and category.  The counts are kept in a store keyed by run
  date; a micro-batch rewrites the entries of the dates it touches and drops
  those of replaced files, so the store stays as small as the lake's current
  content.  Each touched run date is then published as the sum over the files
  its folder holds now, so a re-landing replaces the old counts and every
  landed file is read exactly once.  A date
  whose files are spread over several micro-batches waits for the last of them;
  one with a zero-byte file stays unpublished until it is landed again.
- Customer spend (``stream_daily_spend``): each touched load date is
  recomputed from its current folder.

Both are idempotent per micro-batch, so a batch replayed after a failure, or a
restart from the checkpoint, never double counts, and dates not touched by new
files are never rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.joins import join_small
from tallylake.operators.purchases import customer_daily_spend
from tallylake.plans.retail_lake import read_purchase_stage
from tallylake.sources import lake as lk

# A landed file's date folder and name at the end of its path.
FILE_KEY_PATTERN = r"(run_date=[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+)$"
FILE_KEY_RE = re.compile(FILE_KEY_PATTERN)
LANDED_FILES = "*.csv"
FILE_COUNTS_SCHEMA = "file string, loan_category string, count bigint, batch_id bigint, run_date string"
FILE_KEYS_SCHEMA = "file string, run_date string"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SPEND_SCHEMA = "customerid int, insert_date date, amount_spent decimal(18,5), lines bigint"


def watch_files(
    spark: SparkSession,
    zone_root: str,
    date_column: str,
    on_files: Callable[[list[str], list[str], int], None],
    checkpoint: str,
    file_glob: str = LANDED_FILES,
    max_files_per_batch: int = 10_000,
) -> None:
    """Hand every file that landed under ``zone_root`` since the last run to
    ``on_files(paths, dates, batch_id)``, one micro-batch at a time.

    Runs the stream until the files available now are processed
    (``availableNow``), then returns; call it again to pick up later files.  A
    micro-batch holds at most ``max_files_per_batch`` files, so the path list
    brought to the driver stays bounded however many files land at once."""
    pattern = re.compile(rf"/{date_column}=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r[0] for r in batch.select("path").collect())
        dates = sorted({m.group(1) for m in (pattern.search(p) for p in paths) if m})
        if paths:
            on_files(paths, dates, batch_id)

    query = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_batch)
        .load(zone_root)
        .select("path")
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_key(path: F.Column) -> F.Column:
    """A file's identity inside a raw zone: its date folder and file name, the
    same whatever URI scheme the path was written with."""
    return F.regexp_extract(path, FILE_KEY_PATTERN, 1)


def counted_files(counts_root: str) -> str:
    """Where the keys of the counted files are kept, files without rows included."""
    return f"{counts_root}-files"


def count_files(spark: SparkSession, raw_root: str, paths: list[str], batch_id: int) -> DataFrame:
    """Read the given landed files once and count their rows per file and category.

    Files that share a header are read together, so days whose column order
    drifted are each bound by their own header."""
    partial = [
        lk.scan_extract_files(spark, group, raw_root, required=("loan_category",))
        .groupBy(file_key(F.col("_metadata.file_path")).alias("file"), "run_date", "loan_category")
        .agg(F.count(F.lit(1)).alias("count"))
        for group in lk.files_by_header(spark, paths)
    ]
    return reduce(DataFrame.unionByName, partial).withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def replace_counts(
    spark: SparkSession, raw_root: str, paths: list[str], counts_root: str, dates: list[str], batch_id: int
) -> None:
    """Bring the stored counts of the touched run dates up to date with the files they hold now.

    Counts of files that a later landing replaced are dropped, so the store
    holds no more than the lake's current files.  A replayed micro-batch counts
    its files again in place of its earlier counts."""
    new = {key.group(1) for key in map(FILE_KEY_RE.search, paths) if key}
    kept = sorted({*current_file_keys(spark, raw_root, dates)} - new)
    for root, schema, added in (
        (counts_root, FILE_COUNTS_SCHEMA, count_files(spark, raw_root, paths, batch_id)),
        (counted_files(counts_root), FILE_KEYS_SCHEMA, _keys(spark, sorted(new))),
    ):
        stored = lk.read_stage(spark, root, schema).where(F.col("run_date").isin(dates))
        earlier = join_small(stored, _keys(spark, kept).select("file"), "file", "left_semi")
        lk.publish_partitions(earlier.select(added.columns).unionByName(added), root, dates, "run_date")


def _keys(spark: SparkSession, keys: list[str]) -> DataFrame:
    return spark.createDataFrame([(k, k.partition("/")[0].partition("=")[2]) for k in keys], FILE_KEYS_SCHEMA)


def current_file_keys(spark: SparkSession, raw_root: str, dates: list[str]) -> list[str]:
    """Keys of the files the given run-date folders hold now (a listing, no reads)."""
    folders = [lk.date_folder(raw_root, "run_date", d) for d in dates]
    try:
        listed = spark.read.format("text").option("basePath", raw_root).option("pathGlobFilter", LANDED_FILES)
        files = listed.load(folders).inputFiles()
    except AnalysisException as error:
        if not lk.is_missing_path(error):
            raise
        return []
    keys = (FILE_KEY_RE.search(f) for f in files)
    return sorted({k.group(1) for k in keys if k})


def publish_current_counts(
    spark: SparkSession, raw_root: str, counts_root: str, stage_root: str, ledger_root: str, dates: list[str]
) -> None:
    """Publish each run date as the sum of the stored counts of the files it holds now.

    Dates with files that are still to be counted are left for a later micro-batch."""
    keys = _keys(spark, current_file_keys(spark, raw_root, dates))
    counted = lk.read_stage(spark, counted_files(counts_root), FILE_KEYS_SCHEMA).where(F.col("run_date").isin(dates))
    waiting = {r[0] for r in keys.join(counted, "file", "left_anti").select("run_date").distinct().collect()}
    dates = [d for d in dates if d not in waiting]
    if not dates:
        return
    stored = lk.read_stage(spark, counts_root, FILE_COUNTS_SCHEMA).where(F.col("run_date").isin(dates))
    counts = (
        join_small(stored, keys.select("file"), "file", "left_semi")
        .groupBy("loan_category", "run_date")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select("loan_category", "count", F.col("run_date").alias("insert_date"))
    )
    lk.publish_partitions(counts, stage_root, dates)
    lk.record_commits(spark, ledger_root, dates, "stream")


def stream_loan_tracker(
    spark: SparkSession,
    raw_root: str,
    stage_root: str,
    ledger_root: str,
    checkpoint: str,
    max_files_per_batch: int = 10_000,
) -> None:
    """Publish the category counts of every run date whose extract landed since the last run.

    Per-file counts are kept beside the checkpoint (``<checkpoint>-file-counts``)."""
    counts_root = f"{checkpoint.rstrip('/')}-file-counts"

    def on_files(paths: list[str], dates: list[str], batch_id: int) -> None:
        replace_counts(spark, raw_root, paths, counts_root, dates, batch_id)
        publish_current_counts(spark, raw_root, counts_root, stage_root, ledger_root, dates)

    watch_files(spark, raw_root, "run_date", on_files, checkpoint, max_files_per_batch=max_files_per_batch)


def refresh_daily_spend(spark: SparkSession, stage_root: str, output_root: str, dates: list[str]) -> None:
    """Recompute customer spend for the given load dates from their staging folders."""
    lines = read_purchase_stage(spark, stage_root).where(F.col("insert_date").isin(dates))
    lk.publish_partitions(customer_daily_spend(lines), output_root, dates)


def stream_daily_spend(spark: SparkSession, stage_root: str, output_root: str, checkpoint: str) -> None:
    """Keep per-customer daily spend current as purchase staging files arrive."""
    watch_files(
        spark,
        stage_root,
        "insert_date",
        lambda paths, dates, batch_id: refresh_daily_spend(spark, stage_root, output_root, dates),
        checkpoint,
    )


def read_daily_spend(spark: SparkSession, output_root: str) -> DataFrame:
    return lk.read_stage(spark, output_root, SPEND_SCHEMA).select("customerid", "insert_date", "amount_spent", "lines")
