"""Daily review sentiment counts maintained by a stateful streaming aggregation.

Review files are only ever added, in any order, so the counts are a running
aggregate: Structured Streaming keeps the per-date counts in its state store
and the checkpoint records which files were consumed, so a restart resumes
without counting a file twice.  Each micro-batch rewrites the small result
table (one row per review date) in full.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.reviews import with_positive_share

REVIEW_SCHEMA = "cid string, positive_review boolean, insert_date string, review_id bigint, review_text string"
SENTIMENT_SCHEMA = "insert_date string, reviews bigint, positive bigint, negative bigint, unclassified bigint"


def stream_review_sentiment(spark: SparkSession, review_root: str, output_root: str, checkpoint: str) -> None:
    """Fold every review file that arrived since the last run into the daily counts."""
    counts = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .parquet(review_root)
        .groupBy("insert_date")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(F.col("positive_review"), F.lit(1))).alias("positive"),
            F.count(F.when(~F.col("positive_review"), F.lit(1))).alias("negative"),
            F.count(F.when(F.col("positive_review").isNull(), F.lit(1))).alias("unclassified"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_root)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_review_sentiment(spark: SparkSession, output_root: str) -> DataFrame:
    try:
        counts = spark.read.schema(SENTIMENT_SCHEMA).parquet(output_root)
    except AnalysisException:
        counts = spark.createDataFrame([], SENTIMENT_SCHEMA)
    return with_positive_share(counts)
