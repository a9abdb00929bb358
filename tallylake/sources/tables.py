"""Input tables: one Parquet dataset per table name inside a tables folder.

A tables folder holds ``<name>.parquet`` for every table the jobs read
(``loan_snapshots``, ``loan_category_codes``, ``published_counts``,
``purchase_lines``, ``movie_reviews``).  Readers return lazy DataFrames, so
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_SNAPSHOTS = "loan_snapshots"
LOAN_CATEGORY_CODES = "loan_category_codes"
PUBLISHED_COUNTS = "published_counts"
PURCHASE_LINES = "purchase_lines"
MOVIE_REVIEWS = "movie_reviews"

# Columns of one loan extract file, in the order the bank exports them.
LOAN_EXTRACT_COLUMNS = [
    "loan_id",
    "customer_id",
    "loan_category",
    "amount",
    "balance",
    "interest_rate",
    "term_months",
    "loan_status",
    "branch_code",
    "opened_on",
    "notes",
]

# Raw purchase staging columns, all text except the load-date partition.
PURCHASE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "detail",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "customerid",
    "Country",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table lazily."""
    return spark.read.parquet(table_path(tables_dir, name))


def loan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAN_SNAPSHOTS)


def loan_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAN_CATEGORY_CODES)


def published_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PUBLISHED_COUNTS)


def purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PURCHASE_LINES)


def movie_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVIE_REVIEWS)
