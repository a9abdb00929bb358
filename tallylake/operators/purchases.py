"""Retail purchase reports over the purchase staging lines.

Inputs are the raw staging lines (text plus the ``insert_date`` load date).
Lines are typed with ``typed_purchase_lines``; identifiers that a report groups
by (invoice, stock code, country) are taken as sent, uncut.  Lines
with a NULL invoice number, stock code or country form a group of their own.  Every sum of
line values skips lines with a NULL factor and is NULL when no line has a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.schemas import line_value, money, typed_purchase_lines
from tallylake.sources.lake import materialize

RAW_PURCHASE_COLUMNS = [
    "InvoiceNo", "StockCode", "detail", "Quantity", "InvoiceDate", "UnitPrice", "customerid", "Country",
    "insert_date",
]


def _typed(raw: DataFrame) -> DataFrame:
    return typed_purchase_lines(raw, keep_raw=True).withColumn("value", line_value())


def _customers(raw: DataFrame) -> DataFrame:
    return _typed(raw).where(F.col("customerid").isNotNull())


def customer_daily_spend(raw: DataFrame) -> DataFrame:
    """Money spent and lines bought per identified customer and load date."""
    return _customers(raw).groupBy("customerid", "insert_date").agg(
        money(F.sum("value")).alias("amount_spent"), F.count(F.lit(1)).alias("lines")
    )


def invoice_totals(raw: DataFrame) -> DataFrame:
    """One row per invoice: lines, total value, buyer, time, and whether it is a return."""
    return (
        _typed(raw)
        .groupBy(F.col("invoice_raw").alias("InvoiceNo"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money(F.sum("value")).alias("total"),
            F.min("customerid").alias("customerid"),
            F.min("InvoiceDate").alias("invoice_time"),
        )
        .withColumn("is_return", F.col("InvoiceNo").startswith("C"))
    )


def returns_by_customer(raw: DataFrame) -> DataFrame:
    """Value sold, value returned and the return rate per identified customer.

    Lines without a value (a NULL factor) are skipped entirely."""
    valued = _customers(raw).where(F.col("value").isNotNull())
    per = valued.groupBy("customerid").agg(
        money(F.coalesce(F.sum(F.when(F.col("Quantity") > 0, F.col("value"))), F.lit(0))).alias("sold_value"),
        money(F.coalesce(-F.sum(F.when(F.col("Quantity") < 0, F.col("value"))), F.lit(0))).alias("returned_value"),
        F.count(F.when(F.col("Quantity") < 0, F.lit(1))).alias("returned_lines"),
    )
    return per.withColumn(
        "return_rate",
        F.when(F.col("sold_value") != 0, F.col("returned_value").cast("double") / F.col("sold_value").cast("double")),
    )


def matched_returns(raw: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest sale of that product up to then.

    Sales are looked up once per customer, product and time, so that a hot product
    is reduced before its history is ordered.  Of sales at the same time the
    smallest invoice number counts."""
    product = ["customerid", "StockCode"]
    lines = typed_purchase_lines(raw, keep_raw=True).select(
        F.col("invoice_raw").alias("InvoiceNo"), F.col("stock_raw").alias("StockCode"),
        "customerid", "Quantity", "InvoiceDate", "insert_date",
    )
    sold = F.col("Quantity") > 0
    times = lines.where("Quantity <> 0").dropna(subset=[*product, "InvoiceDate"]).groupBy(*product, "InvoiceDate").agg(
        F.max(F.when(sold, F.col("InvoiceDate"))).alias("sale_time"),
        F.min(F.when(sold, F.col("InvoiceNo"))).alias("sale_invoice"),
        F.max(~sold).alias("returned"),
    )
    so_far = Window.partitionBy(*product).orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, 0)
    sale = F.last(F.when(F.col("sale_time").isNotNull(), F.struct("sale_invoice", "sale_time")), ignorenulls=True)
    matched = times.withColumn("sale", sale.over(so_far)).where("returned").select(*product, "InvoiceDate", "sale.*")
    return lines.where("Quantity < 0").join(matched, [*product, "InvoiceDate"], "left").select(
        *lines.columns, "sale_invoice", "sale_time", F.datediff("InvoiceDate", "sale_time").alias("days_since_sale")
    )


def sales_by_country_day(raw: DataFrame) -> DataFrame:
    """Revenue, lines and distinct invoices per country (as sent) and load date."""
    return (
        _typed(raw)
        .groupBy(F.col("country_raw").alias("Country"), "insert_date")
        .agg(
            money(F.sum("value")).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_raw").alias("invoices"),
        )
    )


def top_products_by_revenue(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products by net revenue, ties broken by stock code."""
    per = (
        _typed(raw)
        .groupBy(F.col("stock_raw").alias("StockCode"))
        .agg(F.sum("value").alias("revenue"), F.sum("Quantity").cast("bigint").alias("quantity"))
        .where(F.col("revenue").isNotNull())
    )
    order = [F.col("revenue").desc(), F.col("StockCode").asc_nulls_first()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        "StockCode", money(F.col("revenue")).alias("revenue"), "quantity", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def product_description_conflicts(raw: DataFrame) -> DataFrame:
    """Products whose lines carry two or more descriptions, with lines per description."""
    pairs = (
        raw.where(F.col("detail").isNotNull())
        .groupBy("StockCode", "detail")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("StockCode"))
    return pairs.withColumn("variants", variants).where(F.col("variants") > 1).drop("variants")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines repeated within one load date (all columns equal, NULL equal to NULL)."""
    return (
        raw.groupBy(*RAW_PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("InvoiceNo", "StockCode", "insert_date", "copies")
    )


def resent_lines(raw: DataFrame) -> DataFrame:
    """Lines sent again on a later load date (all columns but the date equal)."""
    content = [c for c in RAW_PURCHASE_COLUMNS if c != "insert_date"]
    return (
        raw.groupBy(*content)
        .agg(
            F.min("insert_date").alias("first_load"),
            F.max("insert_date").alias("last_load"),
            F.countDistinct("insert_date").alias("load_dates"),
        )
        .where(F.col("load_dates") >= 2)
        .select("InvoiceNo", "StockCode", "first_load", "last_load", "load_dates")
    )


def late_lines(raw: DataFrame) -> DataFrame:
    """Lines per load date and days between invoice and load."""
    typed = typed_purchase_lines(raw).where(F.col("InvoiceDate").isNotNull())
    lag = F.datediff("insert_date", F.to_date("InvoiceDate")).cast("int")
    return typed.groupBy("insert_date", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("lines"))


def customer_rfm(raw: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer as of the last load date."""
    as_of = raw.agg(F.max("insert_date")).first()[0]
    per = _customers(raw).groupBy("customerid").agg(
        F.max(F.when(F.col("Quantity") > 0, F.col("InvoiceDate"))).alias("last_purchase"),
        F.countDistinct(F.when(~F.col("invoice_raw").startswith("C"), F.col("invoice_raw"))).alias("frequency"),
        money(F.sum("value")).alias("monetary"),
    )
    recency = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_purchase")).cast("int")
    return per.select("customerid", "last_purchase", recency.alias("recency_days"), "frequency", "monetary")


def monthly_cohorts(raw: DataFrame) -> DataFrame:
    """Active customers per month by the month of their first purchase."""
    active = (
        typed_purchase_lines(raw)
        .where(F.col("customerid").isNotNull() & F.col("InvoiceDate").isNotNull())
        .select("customerid", F.date_format("InvoiceDate", "yyyy-MM").alias("activity_month"))
        .distinct()
    )
    first = active.groupBy("customerid").agg(F.min("activity_month").alias("cohort_month"))
    return (
        active.join(first, "customerid")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def distinct_customers_approx(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of identified customers per country (as sent)."""
    return (
        _typed(raw)
        .groupBy(F.col("country_raw").alias("Country"))
        .agg(F.approx_count_distinct("customerid", relative_sd).cast("bigint").alias("customers_estimate"))
    )


def line_value_quantiles_approx(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of line value per load date."""
    valued = _typed(raw).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.95], accuracy)
    return valued.groupBy("insert_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "insert_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


# Segment names, checked in this order against quintile scores (5 = best).
SEGMENT_RULES = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("big_spenders", "m_score >= 4"),
    ("recent", "r_score >= 4"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2"),
]


def customer_segments(raw: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Segment customers by recency, frequency and monetary quintile scores.

    The per-customer measures are computed once (checkpointed), quintile cut
    points come from ``approxQuantile`` (four numbers per measure, returned to
    the driver), and scoring and naming are plain column expressions."""
    rfm = materialize(customer_rfm(raw).withColumn("monetary_d", F.col("monetary").cast("double")))
    cuts = rfm.approxQuantile(
        ["recency_days", "frequency", "monetary_d"], [0.2, 0.4, 0.6, 0.8], relative_error
    )

    def score(column: str, points: list[float], higher_is_better: bool) -> F.Column:
        above = sum((F.col(column) > F.lit(p)).cast("int") for p in points) if points else F.lit(0)
        s = F.lit(1) + above
        return (F.lit(6) - s if not higher_is_better else s).cast("int")

    scored = rfm.select(
        "customerid",
        "recency_days",
        "frequency",
        "monetary",
        F.when(F.col("recency_days").isNull(), F.lit(1))
        .otherwise(score("recency_days", cuts[0], higher_is_better=False))
        .alias("r_score"),
        score("frequency", cuts[1], True).alias("f_score"),
        F.when(F.col("monetary_d").isNull(), F.lit(1)).otherwise(score("monetary_d", cuts[2], True)).alias("m_score"),
    )
    segment = F.lit("others")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(rule), F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)
