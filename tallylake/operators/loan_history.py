"""Loan-level history across landed run dates.

Loans are identified by ``loan_id`` (NULL ids are ignored) and the calendar is
the list of landed run dates: the previous date of D is the greatest landed
date before D.  Comparisons between D and its previous date move the earlier
date's rows onto D with a join against the small date calendar (broadcast when
its list is short, see ``landed_date_steps``) and compare by grouping.  Reports
that follow a loan over time put its distinct states in date order instead, at
most a few per landed date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.parse import iso_or_day_first_date
from tallylake.operators.joins import join_small
from tallylake.operators.landings import current_rows, landed_date_steps, landed_dates, latest_landing_list

STATE_COLUMNS = [
    "customer_id", "loan_category", "amount", "interest_rate", "term_months", "loan_status", "branch_code",
]


def _loans(snapshots: DataFrame, latest: list | None = None) -> DataFrame:
    return current_rows(snapshots, latest).where(F.col("loan_id").isNotNull())


def _next_date_map(steps: DataFrame) -> DataFrame:
    """(run_date = previous landed date P, next_date = D) for every D with a P."""
    return steps.where(F.col("previous_run_date").isNotNull()).select(
        F.col("previous_run_date").alias("run_date"), F.col("run_date").alias("next_date")
    )


def current_state(snapshots: DataFrame) -> DataFrame:
    """Every loan's distinct rows on the greatest run date on which it appears."""
    loans = _loans(snapshots)
    last_seen = loans.groupBy("loan_id").agg(F.max("run_date").alias("run_date"))
    cols = ["loan_id", "customer_id", "loan_category", "amount", "balance", "loan_status", "run_date"]
    return loans.join(last_seen, ["loan_id", "run_date"], "left_semi").select(*cols).distinct()


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Loans added, removed or changed between each landed date and the previous one.

    A loan's state on a date is its set of distinct state tuples.  Rows of the
    previous landed date P are moved onto D and unioned with D's rows, tagged by
    side; grouping by (loan, D, tuple) shows which side holds each tuple (NULL
    equal to NULL, as grouping does), and a second grouping by (loan, D) tells
    added, removed, changed and unchanged loans apart.  Both groupings combine
    map-side, so a loan with many rows never lands whole in one task, and no
    join between the two dates' rows is needed."""
    latest = latest_landing_list(snapshots)
    steps = landed_date_steps(snapshots, latest)
    rows = _loans(snapshots, latest).select("loan_id", "run_date", *STATE_COLUMNS)
    moved = rows.join(_next_date_map(steps), "run_date").select(
        "loan_id", F.col("next_date").alias("run_date"), *STATE_COLUMNS
    )
    tagged = rows.withColumn("side", F.lit(1)).unionByName(moved.withColumn("side", F.lit(2)))
    per_tuple = tagged.groupBy("loan_id", "run_date", *STATE_COLUMNS).agg(
        F.max((F.col("side") == 1).cast("int")).alias("on_d"),
        F.max((F.col("side") == 2).cast("int")).alias("on_p"),
    )
    per_loan = per_tuple.groupBy("run_date", "loan_id").agg(
        F.max("on_d").alias("has_d"),
        F.max("on_p").alias("has_p"),
        F.min(F.col("on_d") * F.col("on_p")).alias("all_matched"),
    )
    pairs = steps.where(F.col("previous_run_date").isNotNull()).select("run_date", "previous_run_date")
    change = (
        F.when(F.col("has_p") == 0, "added")
        .when(F.col("has_d") == 0, "removed")
        .when(F.col("all_matched") == 0, "changed")
    )
    return (
        per_loan.join(pairs, "run_date")
        .select("run_date", "previous_run_date", "loan_id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def status_history(snapshots: DataFrame) -> DataFrame:
    """Spans of consecutive landed dates on which a loan shows a (category, status) pair.

    Gaps-and-islands: with landed dates numbered 1, 2, ..., the index minus the
    pair's row number is constant along an unbroken span."""
    latest = latest_landing_list(snapshots)
    pairs = _loans(snapshots, latest).select("loan_id", "loan_category", "loan_status", "run_date").distinct()
    steps = landed_date_steps(snapshots, latest).select("run_date", "date_index")
    indexed = pairs.join(steps, "run_date")
    key = ["loan_id", "loan_category", "loan_status"]
    island = F.col("date_index") - F.row_number().over(Window.partitionBy(*key).orderBy("date_index"))
    spans = indexed.withColumn("island", island).groupBy(*key, "island").agg(
        F.min("run_date").alias("valid_from"), F.max("run_date").alias("valid_to")
    )
    if latest is not None:
        last = max((r["run_date"] for r in latest), default=None)
    else:
        last = landed_dates(snapshots).agg(F.max("run_date")).first()[0]
    return spans.select(*key, "valid_from", "valid_to", (F.col("valid_to") == F.lit(last)).alias("is_current"))


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Roll-rate matrix: loans moving between statuses from P to the next landed date D.

    Only loans with exactly one distinct status (NULL counts as a value) on
    both days take part; staying in a status is a transition too.  Each loan's
    distinct statuses are put in date order once, and every date looks back one step."""
    latest = latest_landing_list(snapshots)
    steps = landed_date_steps(snapshots, latest).select("run_date", "date_index")
    statuses = _loans(snapshots, latest).join(steps, "run_date").select("loan_id", "date_index", "loan_status").distinct()
    by_date = Window.partitionBy("loan_id").orderBy("date_index")
    today, before = by_date.rangeBetween(0, 0), by_date.rangeBetween(-1, -1)
    moves = statuses.select(
        "date_index",
        F.first("loan_status").over(before).alias("from_status"),
        F.col("loan_status").alias("to_status"),
        F.count(F.lit(1)).over(today).alias("statuses"),
        F.count(F.lit(1)).over(before).alias("statuses_before"),
    ).where("statuses = 1 AND statuses_before = 1")
    counts = moves.groupBy("date_index", "from_status", "to_status").agg(F.count(F.lit(1)).alias("loans"))
    return counts.join(steps, "date_index").select("run_date", "from_status", "to_status", "loans")


def vintage_cohort(snapshots: DataFrame) -> DataFrame:
    """Distinct loans on the book at each month end, by the month they were opened.

    A month's end is its greatest landed date."""
    month_ends = landed_dates(snapshots).groupBy(F.substring("run_date", 1, 7).alias("run_month")).agg(
        F.max("run_date").alias("run_date")
    )
    rows = join_small(_loans(snapshots), month_ends, "run_date")
    opened = F.date_format(iso_or_day_first_date("opened_on"), "yyyy-MM")
    return (
        rows.select("loan_id", "run_month", opened.alias("open_month"))
        .where(F.col("open_month").isNotNull())
        .groupBy("open_month", "run_month")
        .agg(F.countDistinct("loan_id").alias("loans"))
    )


def status_transition_rates(snapshots: DataFrame) -> DataFrame:
    """Roll rates: the share of the loans in each from-status on the previous
    landed date that moved to each to-status on D (shares of a from-status sum to 1)."""
    moves = status_transitions(snapshots)
    total = F.sum("loans").over(Window.partitionBy("run_date", "from_status"))
    return moves.select("run_date", "from_status", "to_status", "loans", (F.col("loans") / total).alias("rate"))
