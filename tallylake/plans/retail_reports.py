"""Purchase, review and customer reports run from the input tables, with
the same results stated in SQL (DuckDB dialect) where they can be stated exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import daily_kpi as kpi
from tallylake.operators import purchases as pu
from tallylake.operators import reviews as rv
from tallylake.operators.tracker import CURRENT_ROWS_SQL
from tallylake.sources import tables as tb

# Purchase lines typed as in the staging table, with the uncut identifiers kept.
TYPED_PURCHASES_SQL = r"""
typed AS (
  SELECT left(InvoiceNo, 10) AS InvoiceNo, left(StockCode, 20) AS StockCode, left(detail, 1000) AS detail,
    CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity,
    coalesce(
      CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END) AS InvoiceDate,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(UnitPrice) AS DECIMAL(8,3)) END AS UnitPrice,
    CASE WHEN regexp_full_match(trim(customerid), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(customerid) AS INTEGER) END AS customerid,
    left(Country, 20) AS Country, insert_date,
    InvoiceNo AS invoice_raw, StockCode AS stock_raw, Country AS country_raw
  FROM purchase_lines
)"""

# A reviewer id as an integer customer id, and a review date valid as YYYY-MM-DD.
REVIEW_CUSTOMER_SQL = "CASE WHEN regexp_full_match(trim(cid), '[+-]?[0-9]+') THEN TRY_CAST(trim(cid) AS INTEGER) END"
REVIEW_DATE_SQL = (
    "CASE WHEN regexp_full_match(insert_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(insert_date AS DATE) END"
)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.purchase_lines(spark, tables_dir)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.movie_reviews(spark, tables_dir)


def customer_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money spent and lines bought per identified customer and load date."""
    return pu.customer_daily_spend(_purchases(spark, tables_dir))


CUSTOMER_DAILY_SPEND_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT customerid, insert_date, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS amount_spent, count(*) AS lines
FROM typed WHERE customerid IS NOT NULL GROUP BY ALL
"""


def customer_behavior_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, positive reviews and reviews per customer and load date."""
    return rv.behavior_metric(_purchases(spark, tables_dir), _reviews(spark, tables_dir))


CUSTOMER_BEHAVIOR_METRIC_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
spend AS (
  SELECT customerid, insert_date, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS amount_spent
  FROM typed WHERE customerid IS NOT NULL GROUP BY ALL
),
score AS (
  SELECT {REVIEW_CUSTOMER_SQL} AS customerid, {REVIEW_DATE_SQL} AS insert_date,
         count(*) FILTER (WHERE positive_review) AS pos, count(*) AS n
  FROM movie_reviews GROUP BY ALL
)
SELECT s.customerid, amount_spent, CAST(coalesce(pos, 0) AS INTEGER) AS review_score,
       CAST(coalesce(n, 0) AS INTEGER) AS review_count, s.insert_date
FROM spend s LEFT JOIN score r ON s.customerid = r.customerid AND s.insert_date = r.insert_date
"""


def review_customer_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and total reviews per reviewer and review date."""
    return rv.customer_score(_reviews(spark, tables_dir))


REVIEW_CUSTOMER_SCORE_SQL = f"""
SELECT {REVIEW_CUSTOMER_SQL} AS customerid, {REVIEW_DATE_SQL} AS insert_date,
       CAST(count(*) FILTER (WHERE positive_review) AS INTEGER) AS review_score,
       CAST(count(*) AS INTEGER) AS review_count
FROM movie_reviews WHERE {REVIEW_CUSTOMER_SQL} IS NOT NULL AND {REVIEW_DATE_SQL} IS NOT NULL
GROUP BY ALL
"""


def review_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and unclassified reviews per raw review date."""
    return rv.daily_sentiment(_reviews(spark, tables_dir))


REVIEW_DAILY_SENTIMENT_SQL = """
SELECT insert_date, count(*) AS reviews, count(*) FILTER (WHERE positive_review) AS positive,
  count(*) FILTER (WHERE NOT positive_review) AS negative,
  count(*) FILTER (WHERE positive_review IS NULL) AS unclassified,
  CASE WHEN count(positive_review) > 0
       THEN count(*) FILTER (WHERE positive_review) / count(positive_review) END AS positive_share
FROM movie_reviews GROUP BY insert_date
"""


def review_cid_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews tied to purchasing customers, and why the others are not."""
    return rv.cid_reconciliation(_reviews(spark, tables_dir), _purchases(spark, tables_dir))


REVIEW_CID_RECONCILIATION_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
buyers AS (SELECT DISTINCT customerid FROM typed WHERE customerid IS NOT NULL),
r AS (
  SELECT cid, CASE WHEN cid IS NULL THEN 'null'
                   WHEN {REVIEW_CUSTOMER_SQL} IS NULL THEN 'not_numeric'
                   WHEN {REVIEW_CUSTOMER_SQL} NOT IN (SELECT customerid FROM buyers) THEN 'no_purchases'
                   ELSE 'matched' END AS status
  FROM movie_reviews
)
SELECT status, count(*) AS reviews, count(DISTINCT cid) AS reviewers FROM r GROUP BY status
"""


def review_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids with several rows, and whether the copies agree."""
    return rv.duplicate_reviews(_reviews(spark, tables_dir))


REVIEW_DUPLICATES_SQL = """
WITH v AS (
  SELECT review_id, count(*) AS n FROM movie_reviews
  GROUP BY cid, positive_review, insert_date, review_id, review_text
)
SELECT review_id, sum(n) AS copies, count(*) = 1 AS identical FROM v GROUP BY review_id HAVING sum(n) > 1
"""


def customer_spend_vs_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per purchasing customer beside their reviews and positive share."""
    return rv.spend_vs_sentiment(_purchases(spark, tables_dir), _reviews(spark, tables_dir))


CUSTOMER_SPEND_VS_SENTIMENT_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
spend AS (
  SELECT customerid, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS amount_spent
  FROM typed WHERE customerid IS NOT NULL GROUP BY ALL
),
op AS (
  SELECT {REVIEW_CUSTOMER_SQL} AS customerid, count(*) AS reviews,
         count(*) FILTER (WHERE positive_review) AS positive, count(positive_review) AS classified
  FROM movie_reviews WHERE {REVIEW_CUSTOMER_SQL} IS NOT NULL GROUP BY 1
)
SELECT s.customerid, amount_spent, coalesce(reviews, 0) AS reviews, coalesce(positive, 0) AS positive,
       CASE WHEN classified > 0 THEN positive / classified END AS positive_share
FROM spend s LEFT JOIN op USING (customerid)
"""


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice with lines, total, buyer, time and return flag."""
    return pu.invoice_totals(_purchases(spark, tables_dir))


INVOICE_TOTALS_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT invoice_raw AS InvoiceNo, count(*) AS lines, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS total,
       min(customerid) AS customerid, min(InvoiceDate) AS invoice_time, starts_with(invoice_raw, 'C') AS is_return
FROM typed GROUP BY invoice_raw
"""


def purchase_returns_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value sold, value returned and the return rate per customer."""
    return pu.returns_by_customer(_purchases(spark, tables_dir))


PURCHASE_RETURNS_BY_CUSTOMER_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
v AS (
  SELECT customerid, Quantity, Quantity * UnitPrice AS value FROM typed
  WHERE customerid IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
),
p AS (
  SELECT customerid,
    CAST(coalesce(sum(value) FILTER (WHERE Quantity > 0), 0) AS DECIMAL(18,5)) AS sold_value,
    CAST(coalesce(-sum(value) FILTER (WHERE Quantity < 0), 0) AS DECIMAL(18,5)) AS returned_value,
    count(*) FILTER (WHERE Quantity < 0) AS returned_lines
  FROM v GROUP BY customerid
)
SELECT *, CASE WHEN sold_value <> 0 THEN CAST(returned_value AS DOUBLE) / CAST(sold_value AS DOUBLE) END AS return_rate
FROM p
"""


def purchase_returns_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line beside the customer's latest earlier sale of that product."""
    return pu.matched_returns(_purchases(spark, tables_dir))


PURCHASE_RETURNS_MATCHED_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
s AS (
  SELECT customerid, stock_raw, InvoiceDate AS sale_time, min(invoice_raw) AS sale_invoice
  FROM typed WHERE Quantity > 0 GROUP BY ALL
)
SELECT t.invoice_raw AS InvoiceNo, t.stock_raw AS StockCode, t.customerid, t.Quantity, t.InvoiceDate, t.insert_date,
       s.sale_invoice, s.sale_time,
       CAST(date_diff('day', CAST(s.sale_time AS DATE), CAST(t.InvoiceDate AS DATE)) AS INTEGER) AS days_since_sale
FROM typed t ASOF LEFT JOIN s
  ON t.customerid = s.customerid AND t.stock_raw = s.stock_raw AND t.InvoiceDate >= s.sale_time
WHERE t.Quantity < 0
"""


def sales_by_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines and invoices per country and load date."""
    return pu.sales_by_country_day(_purchases(spark, tables_dir))


SALES_BY_COUNTRY_DAY_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT country_raw AS Country, insert_date, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS revenue,
       count(*) AS lines, count(DISTINCT invoice_raw) AS invoices
FROM typed GROUP BY ALL
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 products with the highest net revenue."""
    return pu.top_products_by_revenue(_purchases(spark, tables_dir), 20)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
p AS (
  SELECT stock_raw AS StockCode, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS revenue,
         sum(Quantity) AS quantity
  FROM typed GROUP BY 1
)
SELECT * FROM (
  SELECT StockCode, revenue, quantity,
         CAST(row_number() OVER (ORDER BY revenue DESC, StockCode NULLS FIRST) AS INTEGER) AS rank
  FROM p WHERE revenue IS NOT NULL
) WHERE rank <= 20
"""


def product_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with more than one description, with lines per description."""
    return pu.product_description_conflicts(_purchases(spark, tables_dir))


PRODUCT_DESCRIPTION_CONFLICTS_SQL = """
WITH p AS (
  SELECT StockCode, detail, count(*) AS lines FROM purchase_lines
  WHERE detail IS NOT NULL GROUP BY ALL
)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY StockCode) > 1
"""


def purchase_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated within one load date."""
    return pu.duplicate_lines(_purchases(spark, tables_dir))


PURCHASE_DUPLICATE_LINES_SQL = """
SELECT InvoiceNo, StockCode, insert_date, count(*) AS copies FROM purchase_lines
GROUP BY InvoiceNo, StockCode, detail, Quantity, InvoiceDate, UnitPrice, customerid, Country, insert_date
HAVING count(*) > 1
"""


def purchase_resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sent again on a later load date."""
    return pu.resent_lines(_purchases(spark, tables_dir))


PURCHASE_RESENT_LINES_SQL = """
SELECT InvoiceNo, StockCode, min(insert_date) AS first_load, max(insert_date) AS last_load,
       count(DISTINCT insert_date) AS load_dates
FROM purchase_lines
GROUP BY InvoiceNo, StockCode, detail, Quantity, InvoiceDate, UnitPrice, customerid, Country
HAVING count(DISTINCT insert_date) >= 2
"""


def purchase_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per load date and days between invoice and load."""
    return pu.late_lines(_purchases(spark, tables_dir))


PURCHASE_LATE_LINES_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT insert_date, CAST(date_diff('day', CAST(InvoiceDate AS DATE), insert_date) AS INTEGER) AS lag_days,
       count(*) AS lines
FROM typed WHERE InvoiceDate IS NOT NULL GROUP BY ALL
"""


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return pu.customer_rfm(_purchases(spark, tables_dir))


CUSTOMER_RFM_SQL = f"""
WITH {TYPED_PURCHASES_SQL}, a AS (SELECT max(insert_date) AS d FROM purchase_lines)
SELECT customerid, max(InvoiceDate) FILTER (WHERE Quantity > 0) AS last_purchase,
  CAST(date_diff('day', CAST(max(InvoiceDate) FILTER (WHERE Quantity > 0) AS DATE), (SELECT d FROM a)) AS INTEGER)
    AS recency_days,
  count(DISTINCT invoice_raw) FILTER (WHERE NOT starts_with(invoice_raw, 'C')) AS frequency,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS monetary
FROM typed WHERE customerid IS NOT NULL GROUP BY customerid
"""


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per month by month of first purchase."""
    return pu.monthly_cohorts(_purchases(spark, tables_dir))


CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH {TYPED_PURCHASES_SQL},
act AS (
  SELECT DISTINCT customerid, strftime(InvoiceDate, '%Y-%m') AS m FROM typed
  WHERE customerid IS NOT NULL AND InvoiceDate IS NOT NULL
),
f AS (SELECT customerid, min(m) AS cohort FROM act GROUP BY 1)
SELECT f.cohort AS cohort_month, act.m AS activity_month, count(*) AS active_customers
FROM act JOIN f USING (customerid) GROUP BY ALL
"""


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by RFM quintiles and named by segment."""
    return pu.customer_segments(_purchases(spark, tables_dir))


def purchase_distinct_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated identified customers per country."""
    return pu.distinct_customers_approx(_purchases(spark, tables_dir))


# Exact counts the estimates are held against (within 5%).
PURCHASE_DISTINCT_CUSTOMERS_EXACT_SQL = f"""
WITH {TYPED_PURCHASES_SQL}
SELECT country_raw AS Country, count(DISTINCT customerid) AS customers FROM typed GROUP BY 1
"""


def line_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line value per load date."""
    return pu.line_value_quantiles_approx(_purchases(spark, tables_dir))


def daily_kpi_summary(
    spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01", last_day: str = "2024-03-31"
) -> DataFrame:
    """One row per calendar day: loans on the book, revenue and review activity."""
    return kpi.daily_kpi_summary(
        tb.loan_snapshots(spark, tables_dir), _purchases(spark, tables_dir), _reviews(spark, tables_dir),
        first_day, last_day,
    )


DAILY_KPI_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL}, {TYPED_PURCHASES_SQL},
cal AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS date
),
l AS (SELECT CAST(run_date AS DATE) AS date, count(*) AS n FROM current_rows GROUP BY 1),
p AS (
  SELECT insert_date AS date, count(*) AS n, CAST(sum(Quantity * UnitPrice) AS DECIMAL(18,5)) AS revenue
  FROM typed GROUP BY 1
),
r AS (
  SELECT insert_date AS t, count(*) AS n, count(*) FILTER (WHERE positive_review) AS pos
  FROM movie_reviews GROUP BY 1
)
SELECT cal.date, l.n IS NOT NULL AS landed, coalesce(l.n, 0) AS loan_rows, coalesce(p.n, 0) AS purchase_lines,
       p.revenue, coalesce(r.n, 0) AS reviews, coalesce(r.pos, 0) AS positive_reviews
FROM cal LEFT JOIN l ON l.date = cal.date LEFT JOIN p ON p.date = cal.date
LEFT JOIN r ON r.t = strftime(cal.date, '%Y-%m-%d')
"""


def review_sentiment_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review sentiment of each RFM customer segment."""
    segments = pu.customer_segments(_purchases(spark, tables_dir))
    return rv.sentiment_by_segment(segments, _reviews(spark, tables_dir))
