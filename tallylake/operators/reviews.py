"""Review reports and the customer behaviour metric that joins reviews to purchases.

A review belongs to a customer when its ``cid``, ignoring surrounding blanks,
reads as that customer's integer id; NULL and non-numeric ids match nobody.
Both sides are aggregated to (customer, date) or (customer) before they are
joined, so a joined row never multiplies spend by review counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.schemas import line_value, money, review_customer_id, review_date, typed_purchase_lines
from tallylake.operators.joins import join_small
from tallylake.operators.purchases import customer_daily_spend

REVIEW_COLUMNS = ["cid", "positive_review", "insert_date", "review_id", "review_text"]


def _count_true(c: str) -> F.Column:
    return F.count(F.when(F.col(c), F.lit(1)))


def customer_score(reviews: DataFrame) -> DataFrame:
    """Positive and total reviews per reviewer and review date (YYYY-MM-DD only)."""
    keyed = reviews.select(
        review_customer_id("cid").alias("customerid"),
        review_date("insert_date").alias("insert_date"),
        "positive_review",
    ).where(F.col("customerid").isNotNull() & F.col("insert_date").isNotNull())
    return keyed.groupBy("customerid", "insert_date").agg(
        _count_true("positive_review").cast("int").alias("review_score"),
        F.count(F.lit(1)).cast("int").alias("review_count"),
    )


def behavior_metric(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Spend, positive reviews and reviews per customer and load date.

    One row per spend group; customers without reviews that date get 0 and 0,
    and reviews without a spend group give no row."""
    spend = customer_daily_spend(purchases).drop("lines")
    score = customer_score(reviews)
    return spend.join(score, ["customerid", "insert_date"], "left").select(
        "customerid",
        "amount_spent",
        F.coalesce("review_score", F.lit(0)).cast("int").alias("review_score"),
        F.coalesce("review_count", F.lit(0)).cast("int").alias("review_count"),
        "insert_date",
    )


def daily_sentiment(reviews: DataFrame) -> DataFrame:
    """Positive, negative and unclassified reviews per raw review date text."""
    counts = reviews.groupBy("insert_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        _count_true("positive_review").alias("positive"),
        F.count(F.when(~F.col("positive_review"), F.lit(1))).alias("negative"),
        F.count(F.when(F.col("positive_review").isNull(), F.lit(1))).alias("unclassified"),
    )
    return with_positive_share(counts)


def with_positive_share(counts: DataFrame) -> DataFrame:
    classified = F.col("positive") + F.col("negative")
    return counts.withColumn("positive_share", F.when(classified > 0, F.col("positive") / classified))


def cid_reconciliation(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """How many reviews tie to a purchasing customer, and why the others do not."""
    per_cid = reviews.groupBy("cid").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "customerid", review_customer_id("cid")
    )
    buyers = (
        typed_purchase_lines(purchases)
        .where(F.col("customerid").isNotNull())
        .select(F.col("customerid").alias("buyer"))
        .distinct()
    )
    tied = join_small(per_cid, buyers, per_cid["customerid"] == buyers["buyer"], "left")
    status = (
        F.when(F.col("cid").isNull(), "null")
        .when(F.col("customerid").isNull(), "not_numeric")
        .when(F.col("buyer").isNull(), "no_purchases")
        .otherwise("matched")
    )
    return tied.groupBy(status.alias("status")).agg(
        F.sum("rows").cast("bigint").alias("reviews"), F.countDistinct("cid").alias("reviewers")
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids with two or more rows, and whether all their rows are identical."""
    variants = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy("review_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") > 1)
        .select("review_id", "copies", (F.col("variants") == 1).alias("identical"))
    )


def opinions_per_customer(reviews: DataFrame) -> DataFrame:
    """Per customer id read from ``cid``: ``reviews``, ``positive`` and
    ``classified`` (verdict not NULL), repeats counted; unmatched ids left out."""
    return (
        reviews.select(review_customer_id("cid").alias("customerid"), "positive_review")
        .where(F.col("customerid").isNotNull())
        .groupBy("customerid")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            _count_true("positive_review").alias("positive"),
            F.count("positive_review").alias("classified"),
        )
    )


def spend_vs_sentiment(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Total spend per purchasing customer beside their review count and positive share."""
    lines = typed_purchase_lines(purchases).where(F.col("customerid").isNotNull())
    spend = lines.groupBy("customerid").agg(money(F.sum(line_value())).alias("amount_spent"))
    opinions = opinions_per_customer(reviews)
    joined = spend.join(opinions, "customerid", "left")
    return joined.select(
        "customerid",
        "amount_spent",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("positive", F.lit(0)).alias("positive"),
        F.when(F.col("classified") > 0, F.col("positive") / F.col("classified")).alias("positive_share"),
    )


def sentiment_by_segment(segments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review sentiment of each customer segment.

    ``segments`` maps ``customerid`` to ``segment`` (one row per customer).
    Reviews are tied to customers as elsewhere (cid read as an integer); per
    segment: customers, reviewers among them, reviews, positive reviews and
    the positive share of classified reviews (NULL when none is classified)."""
    opinions = opinions_per_customer(reviews)
    joined = segments.select("customerid", "segment").join(opinions, "customerid", "left")
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("reviews").alias("reviewers"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce(F.sum("classified"), F.lit(0)).cast("bigint").alias("classified"),
    )
    return per_segment.select(
        "segment",
        "customers",
        "reviewers",
        "reviews",
        "positive",
        F.when(F.col("classified") > 0, F.col("positive") / F.col("classified")).alias("positive_share"),
    )
