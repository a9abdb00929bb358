"""Loans about to default, scored by a model learnt from the book's own history.

The model sees what a loan's rows said up to an earlier run date and whether the
loan defaulted in the 30 days after it.  Both lie before the date that loans are
scored for, so nothing from after that date takes part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import plain_double
from tallylake.operators.forecast import last_known_date
from tallylake.operators.landings import current_rows

DAYS_AHEAD = 30
FACTS = ["late_now", "late_week", "late_month", "ever_late", "left_to_pay"]


def _days_from(date: str, days: int) -> str:
    return (dt.date.fromisoformat(date) + dt.timedelta(days=days)).isoformat()


def open_loans(snapshots: DataFrame, as_of: str) -> DataFrame:
    """How late each loan on the book of ``as_of`` has been; loans that defaulted by then are left out."""
    rows = current_rows(snapshots.where(F.col("run_date") <= as_of)).where("loan_id IS NOT NULL")
    late = F.coalesce(F.upper(F.trim("loan_status")) == "LATE", F.lit(False)).cast("double")
    today = F.col("run_date") == as_of

    def share(days: int):
        return F.coalesce(F.avg(F.when(F.col("run_date") > _days_from(as_of, -days), late)), F.lit(0.0))

    amount = plain_double("amount")
    left = F.when(today & (amount > 0), plain_double("balance") / amount)
    facts = rows.groupBy("loan_id").agg(
        F.max(today).alias("on_book"),
        F.coalesce(F.max(F.col("loan_status") == "DEFAULTED"), F.lit(False)).alias("defaulted"),
        F.max(F.when(today, late).otherwise(0.0)).alias("late_now"),
        share(7).alias("late_week"),
        share(30).alias("late_month"),
        F.max(late).alias("ever_late"),
        F.coalesce(F.least(F.max(left), F.lit(1.0)), F.lit(1.0)).alias("left_to_pay"),
    )
    return facts.where("on_book AND NOT defaulted").select("loan_id", *FACTS)


def with_outcome(loans: DataFrame, snapshots: DataFrame, as_of: str) -> DataFrame:
    """Add ``label``: 1 for loans that show DEFAULTED in the 30 days after ``as_of``."""
    ahead = snapshots.where((F.col("run_date") > as_of) & (F.col("run_date") <= _days_from(as_of, DAYS_AHEAD)))
    defaults = current_rows(ahead).where("loan_status = 'DEFAULTED'").select("loan_id").distinct()
    return loans.join(defaults.withColumn("label", F.lit(1.0)), "loan_id", "left").fillna(0.0, ["label"])


def warn_of_defaults(snapshots: DataFrame, as_of: str) -> DataFrame:
    """``loan_id``, ``as_of``, ``default_probability`` of every open loan on ``as_of``.

    If the history is too short to learn from, the probability is the share of
    the last month's rows on which the loan was late."""
    loans = open_loans(snapshots, as_of)
    known = snapshots.where(F.col("run_date") <= as_of)
    earlier = last_known_date(known, DAYS_AHEAD)
    examples = with_outcome(open_loans(known, earlier), known, earlier) if earlier else None
    if examples is None or examples.isEmpty():
        scored = loans.withColumn("default_probability", F.col("late_month"))
    else:
        steps = [VectorAssembler(inputCols=FACTS, outputCol="features"), LogisticRegression(regParam=0.001)]
        model = Pipeline(stages=steps).fit(examples)
        scored = model.transform(loans).withColumn("default_probability", vector_to_array("probability")[1])
    return scored.select("loan_id", F.lit(as_of).alias("as_of"), "default_probability")


def ranking_quality(warnings: DataFrame, snapshots: DataFrame, as_of: str) -> tuple[float, int]:
    """Share of (defaulting, other) pairs that the probabilities rank rightly, and the number of defaults since."""
    judged = with_outcome(warnings, snapshots, as_of)
    defaults = judged.where("label = 1").count()
    area = BinaryClassificationEvaluator(rawPredictionCol="default_probability").evaluate(judged) if defaults else 0.0
    return area, defaults
