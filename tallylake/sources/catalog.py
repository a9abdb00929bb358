"""Catalog objects: namespaces, external tables over lake folders, managed tables.

External tables describe files they do not own: dropping one keeps its files,
and files published after the table exists become visible once the table's
partitions are recovered and its cached listing refreshed.  Managed tables own
their files and are loaded one date partition at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def quote_identifier(name: str) -> str:
    """Quote a possibly qualified name (``db.table``) part by part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_sql(spark: SparkSession, statement: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run one SQL statement, with named parameters bound safely, and return its result."""
    return spark.sql(statement, args=dict(args) if args else None)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet."""
    where = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}{where}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table definition if present.  An external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(name)}")


def define_external_table(
    spark: SparkSession,
    name: str,
    columns: str,
    location: str,
    fmt: str = "parquet",
    partitioned_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """(Re)define an external table over existing files.

    Any stale definition is dropped first (the files stay).  For a partitioned
    table, the partitions already on storage are registered."""
    drop_table(spark, name)
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_quote_literal(k)} {_quote_literal(v)}" for k, v in options.items()) + ")"
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} ({columns}) USING {fmt}{opts}{parts} "
        f"LOCATION {_quote_literal(location)}"
    )
    refresh_table(spark, name, partitioned=bool(partitioned_by))


def define_bare_dated_parquet_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """(Re)define an unpartitioned Parquet table over bare date folders
    (``location/<YYYY-MM-DD>/``) whose files carry the date as a column."""
    define_external_table(spark, name, columns, location, "parquet", options={"recursiveFileLookup": "true"})


def define_date_folders_table(
    spark: SparkSession,
    name: str,
    columns: str,
    location: str,
    dates: Iterable[str],
    date_column: str = "insert_date",
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    leaf: str = "",
) -> None:
    """(Re)define an external table whose partitions are bare date folders (``location/<YYYY-MM-DD>/<leaf>``).

    Each of ``dates`` becomes a partition, whether or not its folder exists yet.
    Loading partitions writes into these folders, without a marker file beside them,
    and reading one date opens its folder only."""
    drop_table(spark, name)
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false", **(options or {})}
    opts = ", ".join(f"{_quote_literal(k)} {_quote_literal(v)}" for k, v in options.items())
    spark.sql(
        f"CREATE TABLE {quote_identifier(name)} ({columns}) USING {fmt} OPTIONS ({opts}) PARTITIONED BY ({date_column}) "
        f"LOCATION {_quote_literal(location)}"
    )
    place_partitions(spark, name, {d: f"{location.rstrip('/')}/{d}/{leaf}".rstrip("/") for d in dates}, date_column)


def place_partitions(spark: SparkSession, name: str, folders: Mapping[str, str], date_column: str = "insert_date") -> None:
    """Register date partitions that the table lacks at the given folders."""
    known = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {quote_identifier(name)}").collect()}
    parts = [f"PARTITION ({date_column} = {_quote_literal(d)}) LOCATION {_quote_literal(f)}" for d, f in sorted(folders.items()) if d not in known]
    if parts:
        spark.sql(f"ALTER TABLE {quote_identifier(name)} ADD {' '.join(parts)}")
    spark.catalog.refreshTable(name)


def move_partition(spark: SparkSession, name: str, date: str, folder: str, date_column: str = "insert_date") -> None:
    """Let a date's partition point to another folder; readers see the old files or the new ones."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} PARTITION ({date_column} = {_quote_literal(date)}) "
        f"SET LOCATION {_quote_literal(folder)}"
    )


def replace_partitions(rows: DataFrame, name: str) -> None:
    """Replace the partitions of a table that ``rows`` have, leaving the others."""
    spark, key = rows.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def clear_partition(spark: SparkSession, name: str, date: str, date_column: str = "insert_date") -> None:
    """Remove the rows of one date partition."""
    columns = [c for c in spark.table(name).columns if c != date_column]
    nothing = ", ".join(f"NULL AS {quote_identifier(c)}" for c in columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {quote_identifier(name)} PARTITION ({date_column} = {_quote_literal(date)}) "
        f"SELECT {nothing} WHERE false"
    )


def create_managed_table(spark: SparkSession, name: str, columns: str, partitioned_by: Sequence[str] = ()) -> None:
    """Create a table that owns its files, if it does not exist yet."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({columns}) USING parquet{parts}")


def refresh_table(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """Register partitions added on storage and drop cached file listings."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
