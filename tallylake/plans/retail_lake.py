"""Retail staging zones, their catalog tables and the customer metric table.

- Purchase lines are staged as comma-delimited header files, one folder per
  load date (``insert_date=YYYY-MM-DD``); reloading a date replaces its folder.
- Classified reviews are staged as Parquet in one folder; landing replaces it.
- Both are served as external tables with the declared columns, and the
  customer behaviour metric is loaded into a managed table one date partition
  at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions import schemas as sc
from tallylake.functions.parse import trimmed_integer
from tallylake.operators.joins import join_small
from tallylake.operators.purchases import RAW_PURCHASE_COLUMNS
from tallylake.sources import catalog as cat
from tallylake.sources import lake as lk
from tallylake.sources.lake import Lake

PURCHASES = "user_purchase"
REVIEWS = "movie_review"
CSV_TABLE_OPTIONS = {k: v for k, v in lk.CSV_READ_OPTIONS.items() if k != "inferSchema"}


def land_purchases(purchases: DataFrame, stage_root: str) -> None:
    """Write purchase lines as header CSV, one folder per load date.

    Only the load dates present are replaced; other dates' folders stay."""
    lk.land_extracts(purchases.select(*RAW_PURCHASE_COLUMNS), stage_root, date_column="insert_date")


def read_purchase_stage(spark: SparkSession, stage_root: str) -> DataFrame:
    """Read staged purchase lines as text plus their load date, by header name."""
    return (
        spark.read.schema(sc.PURCHASE_RAW_COLUMNS_DDL)
        .options(**lk.CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .csv(stage_root)
    )


def define_purchase_table(spark: SparkSession, name: str, stage_root: str) -> None:
    """External CSV table over the staged purchase files, one header line per file,
    with every load-date partition registered."""
    cat.define_external_table(
        spark,
        name,
        sc.PURCHASE_RAW_COLUMNS_DDL,
        stage_root,
        fmt="csv",
        partitioned_by=["insert_date"],
        options=CSV_TABLE_OPTIONS,
    )


def typed_purchase_table(spark: SparkSession, name: str) -> DataFrame:
    """The purchase table read with the declared types and lengths."""
    return sc.typed_purchase_lines(spark.table(name))


def land_reviews(reviews: DataFrame, stage_root: str) -> None:
    """Write classified reviews as Parquet, replacing the earlier copy."""
    reviews.write.mode("overwrite").parquet(stage_root)


def define_review_table(spark: SparkSession, name: str, stage_root: str) -> None:
    """External Parquet table over the review files, with the declared columns."""
    cat.define_external_table(spark, name, sc.REVIEW_COLUMNS_DDL, stage_root, fmt="parquet")


def create_metric_table(spark: SparkSession, name: str) -> None:
    """Managed table for the customer metric, partitioned by date, if missing."""
    cat.create_managed_table(spark, name, sc.METRIC_COLUMNS_DDL, partitioned_by=["insert_date"])


def load_metric_date(spark: SparkSession, name: str, metric: DataFrame, insert_date: str) -> None:
    """Replace one date partition of the metric table with that date's rows.

    A date whose metric is empty is cleared."""
    lk.validate_run_date(insert_date)
    view = f"metric_load_{abs(hash((name, insert_date)))}"
    metric.where(F.col("insert_date") == F.lit(insert_date).cast("date")).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {cat.quote_identifier(name)} PARTITION (insert_date = DATE'{insert_date}') "
            f"SELECT customerid, amount_spent, review_score, review_count FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def load_purchase_date(spark: SparkSession, name: str, purchases: DataFrame, load_date: str) -> None:
    """Load one date's lines into the typed table, or raise ``ConformanceError`` and write nothing."""
    lines = purchases.where(F.col("insert_date") == F.lit(lk.validate_run_date(load_date)).cast("date"))
    cat.create_managed_table(spark, name, sc.PURCHASE_TYPED_COLUMNS_DDL, partitioned_by=["insert_date"])
    cat.replace_partitions(sc.strict_typed_purchase_lines(lines), name)


def load_conforming_purchases(spark: SparkSession, name: str, purchases: DataFrame) -> DataFrame:
    """Load every date whose fields all conform in one pass; return the refused dates with their errors."""
    refused = lk.materialize(sc.refused_load_dates(purchases))
    cat.create_managed_table(spark, name, sc.PURCHASE_TYPED_COLUMNS_DDL, partitioned_by=["insert_date"])
    cat.replace_partitions(sc.typed_purchase_lines(join_small(purchases, refused, "insert_date", "left_anti")), name)
    return refused


def load_metric_dates(spark: SparkSession, name: str, metric: DataFrame, dates: Iterable[str]) -> None:
    """Replace the partitions of ``dates`` in one pass; other dates stay.

    The metric rows are computed once (checkpointed); present dates are
    replaced by a dynamic-overwrite insert and listed dates with no metric rows
    are cleared one by one."""
    dates = sorted({lk.validate_run_date(str(d)) for d in dates})
    if not dates:
        return
    scoped = lk.materialize(
        metric.where(F.col("insert_date").isin([F.lit(d).cast("date") for d in dates])).select(
            "customerid", "amount_spent", "review_score", "review_count", "insert_date"
        )
    )
    cat.replace_partitions(scoped, name)
    present = {str(r[0]) for r in scoped.select("insert_date").distinct().collect()}
    for d in dates:
        if d not in present:
            load_metric_date(spark, name, scoped.limit(0), d)


def metric_input_dates(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Load dates that have purchase lines or validly dated reviews: ``insert_date``."""
    return (
        purchases.select(F.col("insert_date").cast("date").alias("insert_date"))
        .union(reviews.select(sc.review_date("insert_date").alias("insert_date")))
        .where(F.col("insert_date").isNotNull())
        .distinct()
    )


def distinct_dates(df: DataFrame, column: str = "insert_date") -> list[str]:
    return sorted(str(r[0]) for r in df.select(column).distinct().collect() if r[0] is not None)


def input_fingerprints(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """A per-date fingerprint of the metric's inputs.

    Row count plus the sum of 64-bit row hashes, per side: order-independent, so
    any added, removed or changed row of a date changes its fingerprint."""
    def fp(df: DataFrame, date: F.Column, prefix: str) -> DataFrame:
        # The hash skips NULLs, so each column's NULL flag is hashed as well.
        h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")
        return df.groupBy(date.alias("insert_date")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum(h).cast("decimal(38,0)").alias(f"{prefix}_hash")
        )

    p = fp(purchases, F.col("insert_date").cast("date"), "purchase")
    r = fp(reviews, sc.review_date("insert_date"), "review").where(F.col("insert_date").isNotNull())
    return p.join(r, "insert_date", "full").select(
        "insert_date",
        F.coalesce("purchase_rows", F.lit(0)).alias("purchase_rows"),
        F.coalesce("purchase_hash", F.lit(0).cast("decimal(38,0)")).alias("purchase_hash"),
        F.coalesce("review_rows", F.lit(0)).alias("review_rows"),
        F.coalesce("review_hash", F.lit(0).cast("decimal(38,0)")).alias("review_hash"),
    )


FINGERPRINT_SCHEMA = (
    "insert_date date, purchase_rows bigint, purchase_hash decimal(38,0), review_rows bigint, "
    "review_hash decimal(38,0), loaded_at timestamp_ntz"
)


def loaded_fingerprints(spark: SparkSession, ledger_root: str) -> DataFrame:
    """The latest recorded fingerprint per loaded date."""
    ledger = lk.read_stage(spark, ledger_root, FINGERPRINT_SCHEMA)
    latest = F.row_number().over(Window.partitionBy("insert_date").orderBy(F.col("loaded_at").desc()))
    return ledger.withColumn("n", latest).where(F.col("n") == 1).drop("n", "loaded_at")


def load_metric_with_ledger(
    spark: SparkSession,
    name: str,
    purchases: DataFrame,
    reviews: DataFrame,
    ledger_root: str,
    dates: Iterable[str],
    prints: DataFrame | None = None,
) -> None:
    """Load ``dates`` and record the fingerprints of the input they were built from.

    ``prints`` may pass the input's fingerprints if already computed."""
    from tallylake.operators.reviews import behavior_metric

    dates = sorted(set(dates))
    if not dates:
        return
    create_metric_table(spark, name)
    load_metric_dates(spark, name, behavior_metric(purchases, reviews), dates)
    if prints is None:
        prints = input_fingerprints(purchases, reviews)
    prints = prints.where(F.col("insert_date").isin([F.lit(d).cast("date") for d in dates]))
    wanted = spark.createDataFrame([(d,) for d in dates], "d string").select(F.col("d").cast("date").alias("insert_date"))
    (
        wanted.join(prints, "insert_date", "left")
        .na.fill(0)
        .withColumn("loaded_at", F.localtimestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(ledger_root)
    )


def due_metric_dates(
    spark: SparkSession,
    purchases: DataFrame,
    reviews: DataFrame,
    ledger_root: str,
    prints: DataFrame | None = None,
) -> list[str]:
    """Dates whose input changed since their last load, or that were never loaded.

    A date whose input disappeared entirely is due too, so its rows are cleared."""
    now = (prints if prints is not None else input_fingerprints(purchases, reviews)).alias("now")
    then = loaded_fingerprints(spark, ledger_root).alias("then")
    cols = ["purchase_rows", "purchase_hash", "review_rows", "review_hash"]
    same = None
    for c in cols:
        term = F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))
        same = term if same is None else same & term
    joined = now.join(then, F.col("now.insert_date") == F.col("then.insert_date"), "full")
    due = joined.where(
        F.col("then.insert_date").isNull()
        | (F.col("now.insert_date").isNull() & (F.col("then.purchase_rows") + F.col("then.review_rows") > 0))
        | (F.col("now.insert_date").isNotNull() & F.col("then.insert_date").isNotNull() & ~same)
    ).select(F.coalesce("now.insert_date", "then.insert_date").alias("insert_date"))
    return distinct_dates(due)


def catch_up_metric(
    spark: SparkSession, name: str, purchases: DataFrame, reviews: DataFrame, ledger_root: str
) -> list[str]:
    """Recompute and load only the due dates; a second run with no new input
    finds nothing and writes nothing.  Returns the dates loaded.

    The input is fingerprinted once (one scan per side, checkpointed) and the
    same fingerprints decide the due dates and go to the ledger."""
    prints = lk.materialize(input_fingerprints(purchases, reviews))
    due = due_metric_dates(spark, purchases, reviews, ledger_root, prints)
    load_metric_with_ledger(spark, name, purchases, reviews, ledger_root, due, prints)
    return due


def inactive_customers(purchases: DataFrame, retention_days: int) -> DataFrame:
    """Customers whose lines were all loaded more than ``retention_days`` days before the last load: ``customer``."""
    last = purchases.agg(F.max("insert_date")).first()[0]
    seen = purchases.groupBy(trimmed_integer("customerid").alias("customer")).agg(F.max("insert_date").alias("seen"))
    return seen.where(F.col("customer").isNotNull() & (F.col("seen") < F.date_sub(F.lit(last), retention_days))).select("customer")


def without_customers(rows: DataFrame, column: str, customers: DataFrame) -> DataFrame:
    """``rows`` with NULL in ``column`` where it reads as the number of one of ``customers``."""
    erased = customers.select("customer", F.lit(True).alias("erased"))
    matched = join_small(rows.withColumn("customer", trimmed_integer(column)), erased, "customer", "left")
    return matched.withColumn(column, F.when(F.col("erased").isNull(), F.col(column))).select(rows.columns)


def erase_inactive_customers(spark: SparkSession, purchase_root: str, review_root: str, retention_days: int = 60) -> list[str]:
    """Remove the ids of customers without recent purchases from both staging areas.

    All other values stay, so sales figures don't change.  Only load dates with
    lines of such customers are rewritten, and their earlier files go.  Reviews are
    cleared first: a run stopped in between still finds the same customers in the
    purchases.  Only rows that are already cleared are stored on the way.  Returns
    the load dates rewritten."""
    purchases, reviews = read_purchase_stage(spark, purchase_root), spark.read.parquet(review_root)
    gone = inactive_customers(purchases, retention_days)
    theirs = lambda rows, column: join_small(rows.withColumn("customer", trimmed_integer(column)), gone, "customer", "left_semi")
    if not theirs(reviews, "cid").isEmpty():
        land_reviews(lk.materialize(without_customers(reviews, "cid", gone)), review_root)
    dates = distinct_dates(theirs(purchases, "customerid"))
    if dates:
        touched = purchases.where(F.col("insert_date").isin([F.lit(d).cast("date") for d in dates]))
        land_purchases(lk.materialize(without_customers(touched, "customerid", gone)), purchase_root)
    return dates
