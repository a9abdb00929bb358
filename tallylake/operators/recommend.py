"""Product recommendations from what is bought together.

A customer's visit is what they bought on one load date.  A product's score for a
customer starts from the share of all visits that hold it.  Each product they
know adds how much more often its visits hold the other one than visits do on
average, so that products bought together are recommended together.  Rare products
have few visits to judge by; their pairs are pulled towards the average.

Only a product's strongest companions count.  All other products keep their plain
share, so a customer's best ones are among those companions and the most bought
products that they lack.  Both lists grow with what customers bought, not with
customers times products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.parse import trimmed_integer
from tallylake.operators.joins import join_small
from tallylake.sources.lake import materialize

# Visits of average composition that every product is given in addition to its own.
AVERAGE_VISITS = 200
# Companions kept for each product.
COMPANIONS = 20


def product_visits(raw: DataFrame) -> DataFrame:
    """What each customer bought on each load date, once: ``customerid``, ``insert_date``, ``StockCode``."""
    return (
        raw.where(trimmed_integer("Quantity") > 0)
        .select(trimmed_integer("customerid").alias("customerid"), "insert_date", "StockCode")
        .where(F.col("customerid").isNotNull() & F.col("StockCode").isNotNull())
        .distinct()
    )


def last_known_load(raw: DataFrame, days: int = 14) -> dt.date | None:
    """The load date that leaves ``days`` days after it to judge by."""
    last = raw.agg(F.max("insert_date")).first()[0]
    return last and last - dt.timedelta(days=days)


def companions(visits: DataFrame, products: DataFrame, total: int) -> DataFrame:
    """Each product's strongest companions: ``StockCode``, ``other`` and how much its visits raise the other's share."""
    visit = ["customerid", "insert_date"]
    others = visits.select(*visit, F.col("StockCode").alias("other"))
    together = visits.join(others, visit).where("StockCode <> other").groupBy("StockCode", "other").agg(F.count(F.lit(1)).alias("both"))
    of_other = products.select(F.col("StockCode").alias("other"), (F.col("visits") / total).alias("share"))
    lift = (F.col("both") - F.col("visits") * F.col("share")) / (F.col("visits") + AVERAGE_VISITS)
    strongest = F.row_number().over(Window.partitionBy("StockCode").orderBy(F.col("lift").desc(), "other"))
    return (
        together.join(products, "StockCode").join(of_other, "other")
        .select("StockCode", "other", lift.alias("lift"))
        .where("lift > 0")
        .withColumn("place", strongest)
        .where(F.col("place") <= COMPANIONS)
        .drop("place")
    )


def most_bought(known: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """The ``count`` most bought products that each customer lacks.

    A customer with m products lacks that many among the first m + ``count``."""
    held = known.groupBy("customerid").agg(F.count(F.lit(1)).alias("products"))
    longest = held.agg(F.max("products")).first()[0] or 0
    order = [F.col("visits").desc(), F.col("StockCode")]
    ranked = products.orderBy(*order).limit(longest + count).select("StockCode", F.row_number().over(Window.orderBy(*order)).alias("place"))
    places = held.select("customerid", F.explode(F.sequence(F.lit(1), (F.col("products") + count).cast("int"))).alias("place"))
    lacking = join_small(places, ranked, "place").join(known, ["customerid", "StockCode"], "left_anti")
    first = F.row_number().over(Window.partitionBy("customerid").orderBy("place"))
    return lacking.withColumn("n", first).where(F.col("n") <= count).select("customerid", "StockCode")


def recommend_products(raw: DataFrame, count: int = 10) -> DataFrame:
    """``count`` products for every customer who bought something: ``customerid``, ``rank``, ``StockCode``.

    Fewer only where the customer lacks fewer products.  Ties go to the smaller code."""
    visits = materialize(product_visits(raw))
    products = materialize(visits.groupBy("StockCode").agg(F.count(F.lit(1)).alias("visits")))
    total = visits.select("customerid", "insert_date").distinct().count()
    known = materialize(visits.select("customerid", "StockCode").distinct())
    held = known.groupBy("customerid").agg(F.count(F.lit(1)).alias("products"))
    raised = (
        known.join(companions(visits, products, max(total, 1)), "StockCode")
        .groupBy("customerid", F.col("other").alias("StockCode"))
        .agg(F.sum("lift").alias("lift"))
        .join(known, ["customerid", "StockCode"], "left_anti")
        .join(held, "customerid")
        .select("customerid", "StockCode", (F.col("lift") / F.col("products")).alias("lift"))
    )
    plain = most_bought(known, products, count).withColumn("lift", F.lit(0.0))
    scored = raised.union(plain).groupBy("customerid", "StockCode").agg(F.sum("lift").alias("lift")).join(products, "StockCode")
    score = F.round(F.col("visits") / max(total, 1) + F.col("lift"), 12)
    best = F.row_number().over(Window.partitionBy("customerid").orderBy(F.col("score").desc(), "StockCode"))
    return scored.withColumn("score", score).withColumn("rank", best).where(F.col("rank") <= count).select("customerid", "rank", "StockCode")


def recommendation_quality(recommended: DataFrame, known: DataFrame, later: DataFrame) -> tuple[float | None, int]:
    """The share of customers with later new purchases who were recommended one of them, and their number."""
    new = later.join(known, ["customerid", "StockCode"], "left_anti").join(known.select("customerid").distinct(), "customerid", "left_semi")
    met = new.select("customerid", "StockCode").distinct().join(recommended.withColumn("met", F.lit(1)), ["customerid", "StockCode"], "left")
    share = met.groupBy("customerid").agg(F.coalesce(F.max("met"), F.lit(0)).alias("met")).agg(F.avg("met"), F.count("met")).first()
    return share[0], share[1]
