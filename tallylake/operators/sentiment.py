"""A review sentiment classifier learnt with Spark ML from the reviews' text.

Labelled reviews (``positive_review`` not NULL) train a tokenizer, TF-IDF and
logistic-regression pipeline; reviews whose id is divisible by 5 are held out
of learning and used to measure accuracy.  Every distinct review id is then
scored: ``probability`` is the estimated chance of a positive review and
``predicted_positive`` is ``probability >= 0.5``.  Rows sharing a review id are
copies, so one row per id is scored and all copies share its prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLD_OUT_MODULUS = 5


@dataclass
class SentimentResult:
    predictions: DataFrame
    held_out_accuracy: float | None
    held_out_reviews: int


def _one_per_review(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "review_text", "positive_review").dropDuplicates(["review_id"])


def is_held_out(review_id: F.Column) -> F.Column:
    return (review_id % HOLD_OUT_MODULUS) == 0


def sentiment_pipeline(num_features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


def fit_sentiment(reviews: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled reviews that are not held out."""
    train = (
        _one_per_review(reviews)
        .where(F.col("positive_review").isNotNull() & ~is_held_out(F.col("review_id")))
        .select(F.coalesce("review_text", F.lit("")).alias("text"), F.col("positive_review").cast("double").alias("label"))
    )
    return sentiment_pipeline().fit(train)


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id``, ``predicted_positive``, ``probability`` for every distinct review id."""
    scored = model.transform(
        _one_per_review(reviews).select("review_id", F.coalesce("review_text", F.lit("")).alias("text"))
    )
    p = vector_to_array("probability")[1]
    return scored.select("review_id", (p >= 0.5).alias("predicted_positive"), p.alias("probability"))


def held_out_accuracy(predictions: DataFrame, reviews: DataFrame) -> tuple[float | None, int]:
    """Share of held-out labelled reviews predicted correctly, and how many there are."""
    labels = _one_per_review(reviews).where(
        F.col("positive_review").isNotNull() & is_held_out(F.col("review_id"))
    ).select("review_id", "positive_review")
    row = (
        labels.join(predictions, "review_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg((F.col("predicted_positive") == F.col("positive_review")).cast("double")).alias("acc"),
        )
        .first()
    )
    return (row["acc"], row["n"])


def classify_reviews(reviews: DataFrame) -> SentimentResult:
    """Learn from the training reviews, score every review, measure held-out accuracy."""
    model = fit_sentiment(reviews)
    predictions = score_reviews(model, reviews)
    accuracy, n = held_out_accuracy(predictions, reviews)
    return SentimentResult(predictions, accuracy, n)
