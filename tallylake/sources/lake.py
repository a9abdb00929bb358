"""Raw and stage zones of the data lake.

Layout under a lake root (any Hadoop-compatible URI):

- ``raw/<dataset>/run_date=<YYYY-MM-DD>/``: header CSV extracts as landed.
  Landing a run date again replaces that folder only.
- ``stage/<dataset>/insert_date=<YYYY-MM-DD>/``: published daily results as
  Parquet, the partition column kept in the folder name.  Publishing a date
  overwrites its leaf folder only, so every other date's files stay untouched.
- ``catalog/<namespace>.db/``: files of managed tables of a namespace.
- ``ledger/<dataset>/``: a small Parquet log of completed publishes.  A row is
  appended only after a date's write has committed, even when the date's result
  is empty, so a restarted job can tell finished dates from interrupted ones.

All file access goes through Spark readers and writers, so the same code runs on
local disk, HDFS or object stores.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallylake.sources.workspace import checkpoint_root, session_setting

# CSV writer options that keep every value as it was: quotes are doubled inside
# quoted fields, and leading or trailing blanks are not trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# CSV reader options matching the writer: values may hold line breaks, so files
# are parsed whole (``multiLine``); nothing is trimmed and nothing is inferred.
# An unquoted empty field is NULL and a quoted one is empty text: Spark keeps the
# two apart only if its mark for NULL is something other than empty text.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

STAGE_COUNTS_SCHEMA = StructType(
    [
        StructField("loan_category", StringType()),
        StructField("count", LongType()),
        StructField("insert_date", StringType()),
    ]
)

# ``landed_at`` names the landing that a publish was counted from, where that is known.
LEDGER_SCHEMA = "insert_date string, job string, landed_at timestamp_ntz, committed_at timestamp_ntz"

# Rows of a landed CSV file.  Readers take each file in one task.
MAX_ROWS_PER_FILE = 1_000_000
# Dates whose CSV files one task writes side by side; it sorts the rows of any further dates.
MAX_OPEN_DATES = 400


class RunDateError(ValueError):
    """A run date is missing or is not a valid YYYY-MM-DD date."""


class ExtractError(ValueError):
    """A landed extract cannot be read as the job needs it."""


def validate_run_date(run_date: str | None) -> str:
    """Return ``run_date`` if it is a real calendar date written as YYYY-MM-DD."""
    if not run_date or not isinstance(run_date, str):
        raise RunDateError("a run date (YYYY-MM-DD) is required")
    try:
        parsed = dt.date.fromisoformat(run_date)
    except ValueError as exc:
        raise RunDateError(f"run date {run_date!r} is not a YYYY-MM-DD date") from exc
    if parsed.isoformat() != run_date:
        raise RunDateError(f"run date {run_date!r} is not a YYYY-MM-DD date")
    return run_date


@dataclass(frozen=True)
class Lake:
    """Paths of one lake root."""

    root: str

    def raw(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/raw/{dataset}"

    def stage(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/stage/{dataset}"

    def ledger(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/ledger/{dataset}"

    def catalog(self, namespace: str) -> str:
        """Location of a catalog namespace (its managed tables) inside the lake."""
        return f"{self.root.rstrip('/')}/catalog/{namespace}.db"


def date_folder(root: str, column: str, value: str) -> str:
    return f"{root.rstrip('/')}/{column}={value}"


# ---------------------------------------------------------------- raw zone


def _as_text(df: DataFrame) -> DataFrame:
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def land_extract(
    extract: DataFrame, raw_root: str, run_date: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Write one run date's extract as header CSV, replacing that date's folder.

    ``extract`` holds the file's columns; every value is written as text and
    comes back unchanged (blanks, commas, quotes and line breaks included)."""
    validate_run_date(run_date)
    cols = [c for c in extract.columns if c != "run_date"]
    (
        _as_text(extract.select(cols))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .options(**CSV_WRITE_OPTIONS)
        .csv(date_folder(raw_root, "run_date", run_date))
    )


def land_extracts(
    extracts: DataFrame,
    raw_root: str,
    date_column: str = "run_date",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Land many run dates in one pass, replacing exactly the dates present.

    Equivalent to calling ``land_extract`` once per date: dynamic partition
    overwrite replaces each written date's folder and leaves the others.  Rows
    are not shuffled: each task writes the dates it holds, so input clustered by
    date (as daily extracts are) gives a few files per date, and no file exceeds
    ``max_rows_per_file`` rows.  Nor are they sorted: a task keeps one file open
    per date and writes rows as they come, so it never holds them in memory."""
    text_columns = [F.col(c).cast("string").alias(c) for c in extracts.columns if c != date_column]
    with session_setting(extracts.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_DATES)):
        (
            extracts.select(*text_columns, date_column)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", max_rows_per_file)
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_WRITE_OPTIONS)
            .partitionBy(date_column)
            .csv(raw_root)
        )


def refuse_zero_byte_files(spark: SparkSession, paths: str | Sequence[str]) -> None:
    """Raise ``ExtractError`` if a file has no bytes, and so no header.

    Scans skip such files, but the file listing holds them, so the two differ."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    if files.select("path").count() < len(files.inputFiles()):
        raise ExtractError(f"extract at {paths} is incomplete: a zero-byte file has no header")


def scan_extract(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = ("loan_category",),
) -> DataFrame:
    """Read header CSV files as text columns bound by header name.

    Raises ``ExtractError`` when a file is empty (a zero-byte file has no
    header) or when a required column is missing.  Every file's header is checked against the
    first one (``enforceSchema=false``), so files with different or reordered
    headers fail the read instead of binding values to the wrong columns."""
    try:
        columns = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    except AnalysisException as exc:
        raise ExtractError(f"no extract files at {path}") from exc
    if not columns:
        raise ExtractError(f"extract at {path} is empty: a zero-byte file has no header")
    missing = [c for c in required if c not in columns]
    if missing:
        raise ExtractError(f"extract at {path} has no column(s) {missing}; header is {columns}")
    refuse_zero_byte_files(spark, path)
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .csv(path)
    )


def scan_extract_files(
    spark: SparkSession, paths: Sequence[str], base_path: str, required: Sequence[str] = ("loan_category",)
) -> DataFrame:
    """Read the listed header CSV files of a date-partitioned zone, by header name.

    ``base_path`` is the zone's root, so the partition column (``run_date``)
    is taken from each file's folder."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("basePath", base_path)
    columns = reader.csv(list(paths)).columns
    missing = [c for c in required if c not in columns]
    if missing:
        raise ExtractError(f"extract files have no column(s) {missing}; header is {columns}")
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**CSV_READ_OPTIONS)
        .option("basePath", base_path)
        .option("enforceSchema", "false")
        .csv(list(paths))
    )


# A run date written as a bare folder name, e.g. ``.../2024-01-02/loan.csv``; the
# file may itself be a folder of part files.
BARE_DATE_FOLDER_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+(?:/[^/]+)?$"
# The same, or a partition folder ``run_date=2024-01-02``.
ANY_DATE_FOLDER_PATTERN = r"[/=]([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+(?:/[^/]+)?$"


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a file in any store that Spark reads, without a Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(path.getFileSystem(conf).open(path), "UTF-8"))
    try:
        return lines.readLine()
    finally:
        lines.close()


def files_by_header(spark: SparkSession, files: Iterable[str]) -> list[list[str]]:
    """Files grouped by their first line; files without one are left out."""
    files = sorted(files)
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for file, header in zip(files, pool.map(lambda f: first_line(spark, f), files), strict=True):
            if header is not None:
                groups.setdefault(header, []).append(file)
    return list(groups.values())


def read_by_header(
    spark: SparkSession, folders: Mapping[str, str], required: Sequence[str] = (), options: Mapping[str, str] | None = None
) -> DataFrame | None:
    """Read dated folders of header CSV files by column name, tolerating header drift between days.

    ``folders`` gives each date's folder.  Dates that share a header are read
    together, so the number of Spark jobs follows the headers, not the dates.
    Within a date, files whose headers differ fail the read."""
    if not folders:
        return None
    reader = lambda: spark.read.options(**CSV_READ_OPTIONS).options(**(options or {}))
    refuse_zero_byte_files(spark, list(folders.values()))
    files = spark.read.format("text").option("recursiveFileLookup", "true").load(list(folders.values())).inputFiles()
    one_file = {m.group(1): f for f in sorted(files, reverse=True) if (m := re.search(ANY_DATE_FOLDER_PATTERN, f))}
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(one_file, pool.map(lambda f: first_line(spark, f), one_file.values()), strict=True))
    groups: dict[str | None, list[str]] = {}
    for date in sorted(folders):
        groups.setdefault(headers.get(date), []).append(folders[date])
    frames = []
    for paths in groups.values():
        columns = [c for c in reader().csv(paths[0]).columns if c != "run_date"]
        missing = [c for c in required if c not in columns]
        if not columns or missing:
            raise ExtractError(f"extract at {paths[0]} has no column(s) {missing}; header is {columns}")
        schema = StructType([StructField(c, StringType()) for c in columns])
        frames.append(reader().schema(schema).option("enforceSchema", "false").csv(paths).withColumn("file_path", F.col("_metadata.file_path")))
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    return combined


def read_bare_dated_csv(
    spark: SparkSession, root: str, date_column: str = "run_date", date: str | None = None, required: Sequence[str] = ()
) -> DataFrame:
    """Read header CSV files kept in bare date folders (``root/<YYYY-MM-DD>/``), or in one of them.

    Such folders are not ``key=value`` partitions, so the date is taken from each
    file's path."""
    dates = bare_date_folders(spark, root) if date is None else [validate_run_date(date)]
    folders = {d: f"{root.rstrip('/')}/{d}" for d in dates}
    rows = read_by_header(spark, folders, required, {"recursiveFileLookup": "true"})
    if rows is None:
        raise ExtractError(f"no extract files at {root}")
    return rows.withColumn(date_column, F.regexp_extract("file_path", BARE_DATE_FOLDER_PATTERN, 1)).drop("file_path")


def bare_date_folders(spark: SparkSession, root: str) -> list[str]:
    """The dates of the bare date folders below ``root`` that hold files, from the file listing alone."""
    try:
        files = spark.read.format("text").option("recursiveFileLookup", "true").load(root).inputFiles()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return []
    return sorted({m.group(1) for m in (re.search(BARE_DATE_FOLDER_PATTERN, f) for f in files) if m})


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing whatever ``path`` held."""
    df.write.mode("overwrite").parquet(path)


def read_raw_zone(spark: SparkSession, raw_root: str, required: Sequence[str] = ()) -> DataFrame:
    """Read every landed date of a raw zone, binding columns by header name.

    ``run_date`` comes from the folder names and stays text."""
    return scan_extract(spark, raw_root, required=(*required, "run_date"))


def read_raw_dates(
    spark: SparkSession, raw_root: str, dates: Sequence[str], required: Sequence[str] = ("loan_category",)
) -> DataFrame:
    """Read the listed run dates of a raw zone, tolerating header drift between days."""
    rows = read_by_header(spark, {d: date_folder(raw_root, "run_date", d) for d in dates}, required)
    if rows is None:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in (*required, "run_date")]))
    return rows.withColumn("run_date", F.regexp_extract("file_path", ANY_DATE_FOLDER_PATTERN, 1)).drop("file_path")


# ---------------------------------------------------------------- stage zone


def publish_partition(result: DataFrame, stage_root: str, insert_date: str, date_column: str = "insert_date") -> None:
    """Replace one date's stage folder with ``result`` (written even when empty)."""
    validate_run_date(insert_date)
    write_parquet(result.drop(date_column), date_folder(stage_root, date_column, insert_date))


def publish_partitions(
    result: DataFrame,
    stage_root: str,
    dates: Iterable[str],
    date_column: str = "insert_date",
) -> None:
    """Replace the stage folders of ``dates`` with ``result`` in one pass.

    A date is written as one file unless it is large enough for adaptive
    execution to split it.  The result is checkpointed once; dates present in it are replaced by dynamic partition overwrite, and
    dates listed but absent from it are cleared with an empty write, so a date
    with no rows is still published (and empty)."""
    dates = sorted({validate_run_date(d) for d in dates})
    if not dates:
        return
    scoped = materialize(result.where(F.col(date_column).isin(dates)))
    (
        scoped.hint("rebalance", F.col(date_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(stage_root)
    )
    present = {str(r[0]) for r in scoped.select(date_column).distinct().collect()}
    for d in dates:
        if d not in present:
            publish_partition(result.limit(0), stage_root, d, date_column)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder.

    A result that is both written and inspected (which dates it holds) is read
    back from the checkpoint instead of being recomputed, and its lineage is
    cut, so a lost executor does not send the job back to the input."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_stage(spark: SparkSession, stage_root: str, schema: StructType | str = STAGE_COUNTS_SCHEMA) -> DataFrame:
    """Read Parquet history with its declared schema (the date stays text).

    A folder that was never written holds no rows."""
    try:
        return spark.read.schema(schema).parquet(stage_root)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- ledger


def record_commits(
    spark: SparkSession,
    ledger_root: str,
    dates: Iterable[str],
    job: str,
    landed_at: Mapping[str, dt.datetime] | None = None,
) -> None:
    """Append one ledger row per date after the dates' writes have committed.

    ``landed_at`` gives the landing that each date's result was counted from."""
    rows = [(d, job, (landed_at or {}).get(d)) for d in sorted(set(dates))]
    if not rows:
        return
    (
        spark.createDataFrame(rows, "insert_date string, job string, landed_at timestamp_ntz")
        .withColumn("committed_at", F.localtimestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(ledger_root)
    )


def committed_dates(spark: SparkSession, ledger_root: str, job: str | None = None) -> DataFrame:
    """Dates with a completed publish (optionally by one job): ``insert_date``."""
    ledger = read_stage(spark, ledger_root, LEDGER_SCHEMA)
    if job is not None:
        ledger = ledger.where(F.col("job") == job)
    return ledger.select("insert_date").distinct()
