"""Basket mining, the review classifier and the loan models run from the input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators import adoption as ad
from tallylake.operators import baskets as bk
from tallylake.operators import default_warning as dw
from tallylake.operators import forecast as fc
from tallylake.operators import recommend as rc
from tallylake.operators import sentiment as st
from tallylake.sources import tables as tb
from tallylake.sources.lake import materialize

log = logging.getLogger(__name__)

BASKET_LINES_SQL = """
b AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM purchase_lines
  WHERE InvoiceNo IS NOT NULL AND NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL
)"""


def frequently_bought_together(spark: SparkSession, tables_dir: str, min_invoices: int = 20) -> DataFrame:
    """Pairs of products held together by at least ``min_invoices`` invoices."""
    return bk.frequently_bought_together(tb.purchase_lines(spark, tables_dir), min_invoices)


FREQUENTLY_BOUGHT_TOGETHER_SQL = f"""
WITH {BASKET_LINES_SQL}
SELECT x.StockCode AS stock_a, y.StockCode AS stock_b, count(*) AS invoices
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode
GROUP BY ALL HAVING count(*) >= 20
"""


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Sets of products found together in at least ``min_support`` of the invoices."""
    return bk.frequent_itemsets(tb.purchase_lines(spark, tables_dir), min_support)


def association_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3
) -> DataFrame:
    """Rules between frequent product sets, with confidence, lift and support."""
    return bk.association_rules(tb.purchase_lines(spark, tables_dir), min_support, min_confidence)


def review_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every review with a classifier learnt from the non-held-out labels.

    The held-out accuracy is logged."""
    result = st.classify_reviews(tb.movie_reviews(spark, tables_dir))
    log.warning(
        "review sentiment classifier: held-out accuracy %s over %d reviews",
        None if result.held_out_accuracy is None else round(result.held_out_accuracy, 4),
        result.held_out_reviews,
    )
    return result.predictions


def product_adoption_paths(spark: SparkSession, tables_dir: str, min_support: float = 0.2) -> DataFrame:
    """Orders of first purchases that at least a fifth of the customers share."""
    return ad.adoption_paths(tb.purchase_lines(spark, tables_dir), min_support)


def loan_category_forecast(spark: SparkSession, tables_dir: str, known_until: str | None = None) -> DataFrame:
    """Expected loans per category for the two weeks after the last known run date.

    By default that date lies two weeks before the last landed one, and the
    error on the dates landed since is logged."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    known_until = known_until or fc.last_known_date(snapshots, days=14)
    if known_until is None:
        return spark.createDataFrame([], "loan_category string, run_date string, forecast double")
    forecast = fc.forecast_category_counts(snapshots, known_until)
    error, repeated = fc.forecast_error(forecast, snapshots, known_until)
    log.warning("loan forecast after %s: absolute error %.1f, %.1f when repeating the last counts", known_until, error, repeated)
    return forecast


def loan_default_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each open loan defaults within 30 days.

    Loans are scored as of the last run date with 30 days behind it, so that the
    ranking can be checked against what happened since; its quality is logged."""
    snapshots = tb.loan_snapshots(spark, tables_dir)
    as_of = fc.last_known_date(snapshots, dw.DAYS_AHEAD)
    if as_of is None:
        return spark.createDataFrame([], "loan_id string, as_of string, default_probability double")
    warnings = dw.warn_of_defaults(snapshots, as_of)
    quality, defaults = dw.ranking_quality(warnings, snapshots, as_of)
    log.warning("default warning as of %s: %.3f of pairs ranked rightly, %d defaults since", as_of, quality, defaults)
    return warnings


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every identified customer that they haven't bought yet.

    What was loaded in the last 14 days takes no part in learning; the share of
    customers who then bought a recommended product is logged."""
    purchases = tb.purchase_lines(spark, tables_dir)
    until = rc.last_known_load(purchases)
    known, later = purchases.where(F.col("insert_date") <= F.lit(until)), purchases.where(F.col("insert_date") > F.lit(until))
    recommended = materialize(rc.recommend_products(known))
    share, customers = rc.recommendation_quality(recommended, rc.product_visits(known), rc.product_visits(later))
    log.warning("recommendations: %s of %d customers with new purchases bought one", share, customers)
    return recommended
