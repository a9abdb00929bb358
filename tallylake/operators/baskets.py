"""Market-basket analysis of purchase invoices with Spark ML's FP-growth.

A basket is one invoice (raw ``InvoiceNo`` not starting with 'C', i.e. not a
return) holding the distinct non-NULL raw stock codes of its lines; an invoice
whose lines carry no stock code is an empty basket and still counts in the
basket total B.  FP-growth (parallel FP-growth, one conditional tree per item
group) finds every itemset contained in at least ``min_count`` baskets without
enumerating item pairs per basket.

Spark derives its count threshold as ``ceil(minSupport * B)`` in floating
point, which can land one above the exact threshold (``0.01 * 3000`` is not
exactly 30).  The threshold is therefore computed exactly here and passed as a
support half a basket below it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def invoice_baskets(raw: DataFrame) -> DataFrame:
    """One row per non-return invoice: ``InvoiceNo``, ``items`` (distinct stock codes)."""
    return (
        raw.where(F.col("InvoiceNo").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
        .groupBy("InvoiceNo")
        .agg(F.array_sort(F.collect_set("StockCode")).alias("items"))
    )


def min_basket_count(min_support: float | Fraction, baskets: int) -> int:
    """Smallest integer count c with c >= min_support * baskets, computed exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * baskets))


def fit_fp_growth(baskets: DataFrame, min_count: int, min_confidence: float = 0.0) -> FPGrowthModel:
    """Fit FP-growth so that exactly the itemsets in ``min_count`` or more baskets are frequent."""
    total = baskets.count()
    support = (min_count - 0.5) / total if total else 1.0
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence)
    return fp.fit(baskets.select("items"))


def frequent_itemsets(raw: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every set of stock codes in at least ``min_support`` of the baskets: ``items``, ``freq``."""
    baskets = invoice_baskets(raw)
    model = fit_fp_growth(baskets, min_basket_count(min_support, baskets.count()))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def frequently_bought_together(raw: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Pairs of stock codes held together by at least ``min_invoices`` baskets.

    Codes in fewer baskets can't form such a pair, so they are left out before
    the remaining codes of each basket are paired.  Adaptive execution splits
    baskets with very many codes (``spark.sql.adaptive.skewJoin.enabled``)."""
    held = raw.where(
        F.col("InvoiceNo").isNotNull() & ~F.col("InvoiceNo").startswith("C") & F.col("StockCode").isNotNull()
    ).select("InvoiceNo", "StockCode").distinct()
    common = held.groupBy("StockCode").count().where(F.col("count") >= min_invoices).select("StockCode")
    a = held.join(common, "StockCode").select("InvoiceNo", F.col("StockCode").alias("stock_a"))
    b = a.select("InvoiceNo", F.col("stock_a").alias("stock_b"))
    pairs = a.join(b, "InvoiceNo").where(F.col("stock_a") < F.col("stock_b"))
    counted = pairs.groupBy("stock_a", "stock_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.where(F.col("invoices") >= min_invoices)


def association_rules(raw: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules 'antecedent implies consequent' among the frequent itemsets.

    One rule per frequent set S of two or more codes and code y in S, with
    confidence freq(S) / freq(S - y) at least ``min_confidence``; lift divides
    the confidence by y's own basket share, support is freq(S) / B."""
    baskets = invoice_baskets(raw)
    model = fit_fp_growth(baskets, min_basket_count(min_support, baskets.count()), min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
        "support",
    )
