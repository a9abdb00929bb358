"""Shopping visits kept current while purchase files arrive.

A visit is a customer's purchase lines with no more than a gap between one and the
next.  Lines may be loaded long after the purchase; one that falls between two
visits joins them.  Spark's session windows do that in the state store, which
therefore keeps every visit: no line is too late to count.  The checkpoint records
which files were read, so a run that stops resumes without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.schemas import PURCHASE_RAW_COLUMNS_DDL, line_value, money, typed_purchase_lines
from tallylake.sources.lake import CSV_READ_OPTIONS, read_stage

GAP = "30 minutes"
VISITS_SCHEMA = (
    "customerid int, visit_start timestamp_ntz, visit_end timestamp_ntz, lines bigint, invoices bigint, amount_spent decimal(18,5)"
)


def visits(lines: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per visit of a batch or stream of raw purchase lines.

    Lines without a readable customer or time belong to no visit.  A window ends
    just before the gap is over, so it is made a microsecond longer."""
    typed = typed_purchase_lines(lines, keep_raw=True).where(F.col("customerid").isNotNull() & F.col("InvoiceDate").isNotNull())
    return (
        typed.groupBy("customerid", F.session_window("InvoiceDate", f"{gap} 1 microsecond"))
        .agg(
            F.min("InvoiceDate").alias("visit_start"),
            F.max("InvoiceDate").alias("visit_end"),
            F.count(F.lit(1)).alias("lines"),
            F.size(F.collect_set("invoice_raw")).cast("bigint").alias("invoices"),
            money(F.sum(line_value())).alias("amount_spent"),
        )
        .drop("session_window")
    )


def stream_customer_visits(spark: SparkSession, purchase_root: str, output_root: str, checkpoint: str, gap: str = GAP) -> None:
    """Fold every purchase file that arrived since the last run into the visits."""
    lines = spark.readStream.schema(PURCHASE_RAW_COLUMNS_DDL).options(**CSV_READ_OPTIONS).csv(purchase_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_root)

    query = (
        visits(lines, gap).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_customer_visits(spark: SparkSession, output_root: str) -> DataFrame:
    """The visits as of the last run; none before the first."""
    return read_stage(spark, output_root, VISITS_SCHEMA)


CUSTOMER_VISITS_SQL = """
WITH typed AS (
  SELECT CASE WHEN regexp_full_match(trim(customerid), '[+-]?[0-9]+') THEN TRY_CAST(trim(customerid) AS INTEGER) END AS customerid,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(InvoiceDate, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS t,
    InvoiceNo, CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity) AS INTEGER) END
      * TRY_CAST(trim(UnitPrice) AS DECIMAL(8,3)) AS value
  FROM purchase_lines
),
starts AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM typed WHERE customerid IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY customerid ORDER BY t)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customerid ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM starts)
SELECT customerid, min(t) AS visit_start, max(t) AS visit_end, count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices,
  CAST(sum(value) AS DECIMAL(18,5)) AS amount_spent
FROM numbered GROUP BY customerid, visit
"""
