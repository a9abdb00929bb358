"""The orders in which customers take up products, mined with Spark ML's PrefixSpan.

A customer takes up a product on the day of their first purchase of it.  Their
history is a sequence of days, each with the products taken up on it.  PrefixSpan
grows frequent sequences one product at a time and keeps only the rest of each
history behind the last match, so no pairs of products are listed per customer.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import invoice_timestamp, trimmed_integer
from tallylake.operators.baskets import min_basket_count
from tallylake.operators.joins import join_small

# Longer than any history; PrefixSpan stops at ten products otherwise.
ANY_LENGTH = 1_000_000


def first_purchases(raw: DataFrame) -> DataFrame:
    """The day of each customer's first purchase of each product: ``customerid``, ``StockCode``, ``day``."""
    bought = raw.where(trimmed_integer("Quantity") > 0).select(
        trimmed_integer("customerid").alias("customerid"), "StockCode", invoice_timestamp("InvoiceDate").cast("date").alias("day")
    )
    return bought.dropna().groupBy("customerid", "StockCode").agg(F.min("day").alias("day"))


def adoption_paths(raw: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Sequences of products that at least ``min_support`` of the customers took up one after the other.

    ``products`` in their order, and ``customers``.  Products of the same day have
    no order, and others may come in between."""
    first = first_purchases(raw)
    least = min_basket_count(min_support, first.select("customerid").distinct().count())
    common = first.groupBy("StockCode").count().where(F.col("count") >= least).select("StockCode")
    days = join_small(first, common, "StockCode").groupBy("customerid", "day").agg(F.collect_set("StockCode").alias("products"))
    histories = days.groupBy("customerid").agg(F.array_sort(F.collect_list(F.struct("day", "products"))).alias("days"))
    sequences = histories.select(F.col("days.products").alias("sequence"))
    number = sequences.count()
    if not number:
        return raw.sparkSession.createDataFrame([], "products array<string>, customers bigint")
    # Half a customer less keeps the rounding of the share from moving the threshold.
    found = PrefixSpan(minSupport=(least - 0.5) / number, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(sequences)
    one_a_day = F.forall("sequence", lambda products: F.size(products) == 1)
    return found.where(one_a_day).select(F.flatten("sequence").alias("products"), F.col("freq").cast("bigint").alias("customers"))
