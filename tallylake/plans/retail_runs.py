"""Retail staging, catalog and metric-table jobs run end to end from the input tables.

Each function lays out a fresh lake (and, where tables are defined, a fresh
catalog namespace) under the session's shared checkpoint folder, runs the job
and returns what it produced, read back from storage or the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions import schemas as sc
from tallylake.operators.reviews import behavior_metric
from tallylake.plans import retail_lake as rl
from tallylake.plans import tracker_jobs as tj
from tallylake.plans.retail_reports import CUSTOMER_BEHAVIOR_METRIC_SQL, TYPED_PURCHASES_SQL
from tallylake.sources import catalog as cat
from tallylake.sources import tables as tb
from tallylake.sources.lake import Lake
from tallylake.sources.workspace import fresh_folder

TYPED_COLUMNS = "InvoiceNo, StockCode, detail, Quantity, InvoiceDate, UnitPrice, customerid, Country, insert_date"


def _lake(spark: SparkSession) -> tuple[Lake, str]:
    lake = Lake(fresh_folder(spark, "retail-lake"))
    return lake, "tallylake_" + lake.root.rsplit("-", 1)[-1]


def _staged_purchases(spark: SparkSession, tables_dir: str) -> tuple[Lake, str, str]:
    lake, namespace = _lake(spark)
    stage = lake.stage(rl.PURCHASES)
    rl.land_purchases(tb.purchase_lines(spark, tables_dir), stage)
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.user_purchase_staging"
    rl.define_purchase_table(spark, name, stage)
    return lake, namespace, name


def purchase_stage_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land purchase lines as header CSV per load date and read the zone back."""
    lake, _ = _lake(spark)
    stage = lake.stage(rl.PURCHASES)
    rl.land_purchases(tb.purchase_lines(spark, tables_dir), stage)
    return rl.read_purchase_stage(spark, stage)


PURCHASE_STAGE_LANDING_SQL = f"SELECT {TYPED_COLUMNS} FROM purchase_lines"


def purchase_staging_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the staged purchase files as a typed catalog table."""
    _, _, name = _staged_purchases(spark, tables_dir)
    return rl.typed_purchase_table(spark, name)


PURCHASE_STAGING_TABLE_SQL = f"WITH {TYPED_PURCHASES_SQL} SELECT {TYPED_COLUMNS} FROM typed"


def purchase_partition_read(spark: SparkSession, tables_dir: str, load_date: str | None = None) -> DataFrame:
    """Typed lines of one load date (default: the latest), read from its partition only."""
    _, _, name = _staged_purchases(spark, tables_dir)
    if load_date is None:
        load_date = str(tb.purchase_lines(spark, tables_dir).agg(F.max("insert_date")).first()[0])
    table = spark.table(name).where(F.col("insert_date") == F.lit(load_date).cast("date"))
    return sc.typed_purchase_lines(table)


PURCHASE_PARTITION_READ_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT {TYPED_COLUMNS} FROM typed WHERE insert_date = (SELECT max(insert_date) FROM purchase_lines)
"""


def purchase_conform_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged field that does not fit its declared type, written to a side table."""
    lake, _, name = _staged_purchases(spark, tables_dir)
    side = lake.stage("user_purchase_rejects")
    sc.purchase_field_failures(spark.table(name)).write.mode("overwrite").parquet(side)
    return spark.read.parquet(side)


_INT_OK = "regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL"
_PRICE_OK = (
    r"regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
    "AND TRY_CAST(trim(UnitPrice) AS DECIMAL(8,3)) IS NOT NULL"
)


def _failure(column: str, ok: str) -> str:
    return (
        f"SELECT InvoiceNo, StockCode, insert_date, '{column}' AS \"column\", {column} AS raw_value "
        f"FROM purchase_lines WHERE {column} IS NOT NULL AND NOT ({ok})"
    )


PURCHASE_CONFORM_QUARANTINE_SQL = "\nUNION ALL\n".join(
    [
        _failure("Quantity", _INT_OK.format(c="Quantity")),
        _failure("customerid", _INT_OK.format(c="customerid")),
        _failure("UnitPrice", _PRICE_OK),
        _failure(
            "InvoiceDate",
            "coalesce(regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
            " AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"
            " OR coalesce(regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')"
            " AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL, false)",
        ),
    ]
    + [_failure(c, f"length({c}) <= {n}") for c, n in sc.PURCHASE_TEXT_LENGTHS.items()]
)


def purchase_strict_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the typed purchase table date by date, refusing dates with a field that does not conform.

    One row per load date: its lines in the table, or the first failing field and the error."""
    lake, namespace = _lake(spark)
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.user_purchase"
    purchases = tb.purchase_lines(spark, tables_dir)
    refused = rl.load_conforming_purchases(spark, name, purchases)
    loaded = spark.table(name).groupBy("insert_date").agg(F.count(F.lit(1)).alias("lines"))
    dates = purchases.select("insert_date").distinct().join(loaded, "insert_date", "left").join(refused, "insert_date", "left")
    return dates.select(
        "insert_date", F.col("message").isNull().alias("loaded"), F.coalesce("lines", F.lit(0)).alias("lines"),
        "InvoiceNo", "StockCode", "column", "raw_value", "message",
    )


PURCHASE_STRICT_LOAD_SQL = f"""
WITH f AS ({PURCHASE_CONFORM_QUARANTINE_SQL}),
r AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY insert_date ORDER BY InvoiceNo NULLS FIRST, StockCode NULLS FIRST,
    list_position(string_split('{TYPED_COLUMNS}', ', '), "column"), raw_value) = 1
),
d AS (SELECT insert_date, count(*) AS n FROM purchase_lines GROUP BY 1)
SELECT d.insert_date, r.insert_date IS NULL AS loaded, CASE WHEN r.insert_date IS NULL THEN n ELSE 0 END AS lines,
  InvoiceNo, StockCode, "column", raw_value,
  'load date ' || r.insert_date || ' is refused: ' || "column" || ' value ''' || raw_value
    || ''' does not fit its declared type' AS message
FROM d LEFT JOIN r ON d.insert_date = r.insert_date
"""


def review_stage_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land classified reviews as Parquet in the review stage and read it back."""
    lake, _ = _lake(spark)
    stage = lake.stage(rl.REVIEWS)
    rl.land_reviews(tb.movie_reviews(spark, tables_dir), stage)
    return spark.read.parquet(stage)


REVIEW_STAGE_LANDING_SQL = "SELECT cid, positive_review, insert_date, review_id, review_text FROM movie_reviews"


def review_staging_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the staged reviews as a table with the declared columns."""
    lake, namespace = _lake(spark)
    stage = lake.stage(rl.REVIEWS)
    rl.land_reviews(tb.movie_reviews(spark, tables_dir), stage)
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.classified_movie_review"
    rl.define_review_table(spark, name, stage)
    return sc.typed_reviews(spark.table(name))


REVIEW_STAGING_TABLE_SQL = (
    "SELECT left(cid, 100) AS cid, positive_review, left(insert_date, 12) AS insert_date FROM movie_reviews"
)


def inactive_customer_erasure(spark: SparkSession, tables_dir: str, retention_days: int = 60) -> DataFrame:
    """Stage purchases and reviews, erase the ids of inactive customers, and read the purchases back."""
    lake, _ = _lake(spark)
    purchases, reviews = lake.stage(rl.PURCHASES), lake.stage(rl.REVIEWS)
    rl.land_purchases(tb.purchase_lines(spark, tables_dir), purchases)
    rl.land_reviews(tb.movie_reviews(spark, tables_dir), reviews)
    rl.erase_inactive_customers(spark, purchases, reviews, retention_days)
    return rl.read_purchase_stage(spark, purchases)


_CUSTOMER = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END"
INACTIVE_CUSTOMER_ERASURE_SQL = f"""
WITH gone AS (
  SELECT {_CUSTOMER.format(c="customerid")} AS customer FROM purchase_lines GROUP BY 1
  HAVING customer IS NOT NULL AND max(insert_date) < (SELECT max(insert_date) FROM purchase_lines) - 60
)
SELECT InvoiceNo, StockCode, detail, Quantity, InvoiceDate, UnitPrice,
  CASE WHEN coalesce({_CUSTOMER.format(c="customerid")} IN (SELECT customer FROM gone), false) THEN NULL ELSE customerid END AS customerid,
  Country, insert_date
FROM purchase_lines
"""


def behavior_metric_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the customer metric into its managed table, every input date replaced."""
    lake, namespace = _lake(spark)
    cat.create_namespace(spark, namespace, location=lake.catalog(namespace))
    name = f"{namespace}.user_behavior_metric"
    purchases, reviews = tb.purchase_lines(spark, tables_dir), tb.movie_reviews(spark, tables_dir)
    rl.create_metric_table(spark, name)
    dates = rl.distinct_dates(rl.metric_input_dates(purchases, reviews))
    rl.load_metric_dates(spark, name, behavior_metric(purchases, reviews), dates)
    return spark.table(name)


BEHAVIOR_METRIC_LOAD_SQL = CUSTOMER_BEHAVIOR_METRIC_SQL


def warehouse_catalog_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespaces and define the tracker, purchase, review and metric tables.

    Stale definitions are dropped first.  Returns one row per table: namespace,
    name, kind, format, partition column and the number of rows it serves."""
    lake, prefix = _lake(spark)
    loans_ns, retail_ns = f"{prefix}_loans", f"{prefix}_retail"
    for ns in (loans_ns, retail_ns):
        cat.create_namespace(spark, ns, location=lake.catalog(ns))
    tj.seed_stage(spark, tb.published_counts(spark, tables_dir), lake.stage(tj.TRACKER), lake.ledger(tj.TRACKER))
    cat.define_external_table(
        spark, f"{loans_ns}.loan_tracker", sc.TRACKER_COLUMNS_DDL, lake.stage(tj.TRACKER),
        partitioned_by=["insert_date"],
    )
    purchases, reviews = tb.purchase_lines(spark, tables_dir), tb.movie_reviews(spark, tables_dir)
    rl.land_purchases(purchases, lake.stage(rl.PURCHASES))
    rl.define_purchase_table(spark, f"{retail_ns}.user_purchase_staging", lake.stage(rl.PURCHASES))
    rl.land_reviews(reviews, lake.stage(rl.REVIEWS))
    rl.define_review_table(spark, f"{retail_ns}.classified_movie_review", lake.stage(rl.REVIEWS))
    metric = f"{retail_ns}.user_behavior_metric"
    cat.drop_table(spark, metric)
    rl.create_metric_table(spark, metric)
    tables = [
        (loans_ns, "loan_tracker", "external", "parquet", "insert_date"),
        (retail_ns, "user_purchase_staging", "external", "csv", "insert_date"),
        (retail_ns, "classified_movie_review", "external", "parquet", None),
        (retail_ns, "user_behavior_metric", "managed", "parquet", "insert_date"),
    ]
    rows = None
    for ns, table, kind, fmt, part in tables:
        one = spark.table(f"{ns}.{table}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(ns).alias("namespace"),
            F.lit(table).alias("table_name"),
            F.lit(kind).alias("kind"),
            F.lit(fmt).alias("format"),
            F.lit(part).cast("string").alias("partition_column"),
            "rows",
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows
