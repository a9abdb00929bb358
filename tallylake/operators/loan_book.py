"""Category- and day-level reports over the loan extracts.

Unless a function says otherwise it works on the latest landing of every run
date (``current_rows``) and compares categories exactly.  Reports that relate
dates (day-over-day change, rolling and weekly averages) aggregate to
(category, date) first and then work on those few rows, so the large table is
read once and shuffled only as partial aggregates.  Joins between such
aggregates carry no broadcast hint: adaptive execution measures each side at
run time and broadcasts it only below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.parse import is_plain_decimal, iso_date, plain_double, readable_money
from tallylake.operators.joins import join_small
from tallylake.operators.landings import (
    current_rows,
    landed_date_steps,
    landed_dates,
    landings,
    latest_landing_list,
)
from tallylake.operators.tracker import CATEGORY, current_daily_counts

EXTRACT_COLUMNS = [
    "loan_id", "customer_id", "loan_category", "amount", "balance", "interest_rate",
    "term_months", "loan_status", "branch_code", "opened_on", "notes", "run_date", "landed_at",
]


def _daily(snapshots: DataFrame, latest: list | None = None) -> DataFrame:
    """(loan_category, run_date, count) over the latest landings."""
    return current_daily_counts(snapshots, latest).withColumnRenamed("insert_date", "run_date")


def _text_date(c) -> F.Column:
    return F.date_format(c, "yyyy-MM-dd")


def category_share(snapshots: DataFrame) -> DataFrame:
    """Each category's share of its run date's rows (NULL category included)."""
    daily = _daily(snapshots)
    total = F.sum("count").over(Window.partitionBy("run_date"))
    return daily.select("run_date", CATEGORY, "count", (F.col("count") / total).alias("share"))


def category_day_change(snapshots: DataFrame) -> DataFrame:
    """Change of each category's count from the previous landed run date.

    One row per (category, D) where the category has rows on D or on the
    landed date before D; the first landed date has no previous count."""
    latest = latest_landing_list(snapshots)
    daily = _daily(snapshots, latest)
    steps = landed_date_steps(snapshots, latest)
    today = daily.select(CATEGORY, "run_date", F.col("count").alias("today"))
    shift = steps.where(F.col("previous_run_date").isNotNull()).select(
        F.col("previous_run_date").alias("prev_date"), F.col("run_date").alias("next_date")
    )
    before = (
        daily.join(shift, daily["run_date"] == shift["prev_date"])
        .select(F.col(CATEGORY).alias("prev_category"), F.col("next_date"), F.col("count").alias("before"))
    )
    both = today.join(
        before,
        today[CATEGORY].eqNullSafe(before["prev_category"]) & (today["run_date"] == before["next_date"]),
        "full",
    ).select(
        F.when(F.col("run_date").isNotNull(), F.col(CATEGORY)).otherwise(F.col("prev_category")).alias(CATEGORY),
        F.coalesce("run_date", "next_date").alias("run_date"),
        F.coalesce("today", F.lit(0)).cast("bigint").alias("count"),
        F.col("before"),
    )
    firsts = steps.select("run_date", F.col("previous_run_date").isNull().alias("is_first"))
    return both.join(firsts, "run_date").select(
        CATEGORY,
        "run_date",
        "count",
        F.when(~F.col("is_first"), F.coalesce("before", F.lit(0))).cast("bigint").alias("previous_count"),
    ).withColumn("change", F.col("count") - F.col("previous_count"))


def _window_ends(dates: DataFrame, date_col: str, span_days: int) -> DataFrame:
    """Pair each date with the calendar dates ``date .. date + span_days - 1``."""
    return dates.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(span_days - 1))).alias("offset"),
    ).withColumn("window_end", _text_date(F.date_add(iso_date(F.col(date_col)), F.col("offset"))))


def category_rolling_7d(snapshots: DataFrame) -> DataFrame:
    """Seven-day rolling average of each category's daily count.

    For landed date D the window is the landed dates in the calendar range
    D-6..D; absent days count 0, so the average divides by the landed days."""
    days = landed_dates(snapshots)
    daily = _daily(snapshots)
    ends = days.withColumnRenamed("run_date", "window_end")
    sums = (
        _window_ends(daily, "run_date", 7)
        .join(ends, "window_end")
        .groupBy(CATEGORY, "window_end")
        .agg(F.sum("count").alias("total"))
    )
    sizes = (
        _window_ends(days, "run_date", 7)
        .join(ends, "window_end")
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).cast("int").alias("days_in_window"))
    )
    return sums.join(sizes, "window_end").select(
        CATEGORY,
        F.col("window_end").alias("run_date"),
        "days_in_window",
        (F.col("total") / F.col("days_in_window")).alias("avg_count_7d"),
    )


def category_weekly(snapshots: DataFrame) -> DataFrame:
    """Average and largest daily count per category per Monday-to-Sunday week."""
    def week(c: str) -> F.Column:
        return _text_date(F.date_trunc("week", iso_date(F.col(c))).cast("date"))

    days = landed_dates(snapshots).groupBy(week("run_date").alias("week_start")).agg(
        F.count(F.lit(1)).cast("int").alias("landed_days")
    )
    per_week = (
        _daily(snapshots)
        .groupBy(week("run_date").alias("week_start"), CATEGORY)
        .agg(F.sum("count").alias("total"), F.max("count").alias("max_count"))
    )
    return per_week.join(days, "week_start").select(
        "week_start",
        CATEGORY,
        "landed_days",
        (F.col("total") / F.col("landed_days")).alias("avg_count"),
        F.col("max_count").cast("bigint"),
    )


def category_missing_days(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Landed dates on which an active reference category has no rows at all.

    A code is active on D when it has no retirement date or retires after D.
    Each code is expanded over the landed span (a short date list) instead of
    cross-joining codes with dates."""
    days = landed_dates(snapshots)
    span = days.agg(F.min("run_date").alias("first"), F.max("run_date").alias("last")).first()
    if span["first"] is None:
        return days.select(F.lit(None).cast("string").alias(CATEGORY), "run_date").where(F.lit(False))
    expected = (
        codes.select(
            CATEGORY,
            F.explode(F.sequence(F.to_date(F.lit(span["first"])), F.to_date(F.lit(span["last"])))).alias("d"),
            "retired_on",
        )
        .where(F.col("retired_on").isNull() | (F.col("retired_on") > F.col("d")))
        .select(CATEGORY, _text_date(F.col("d")).alias("run_date"))
        .join(days, "run_date")
    )
    present = _daily(snapshots).select(CATEGORY, "run_date")
    return expected.join(present, [CATEGORY, "run_date"], "left_anti").select(CATEGORY, "run_date")


def unknown_categories(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows per run date whose category is NULL or not exactly a reference code."""
    per_day = _daily(snapshots).select("run_date", CATEGORY, F.col("count").alias("rows"))
    known = codes.select(CATEGORY).distinct()
    return join_small(per_day, known, per_day[CATEGORY] == known[CATEGORY], "left_anti")


def book_by_category(snapshots: DataFrame) -> DataFrame:
    """Principal and balance per category and date, exact to the cent."""
    rows = current_rows(snapshots)
    return rows.groupBy("run_date", CATEGORY).agg(
        F.count(F.lit(1)).alias("rows"),
        readable_money("amount").alias("amount_total"),
        readable_money("balance").alias("balance_total"),
        F.count(F.when(~is_plain_decimal("amount"), F.lit(1))).alias("unreadable_amounts"),
    )


def branch_category_rollup(snapshots: DataFrame) -> DataFrame:
    """Rows per (branch, category), per branch and in total, for every run date.

    One grouping-sets aggregate; ``grouping_id`` tells subtotals from detail
    rows whose branch or category is NULL."""
    rows = current_rows(snapshots)
    agg = rows.groupingSets(
        [["run_date", "branch_code", CATEGORY], ["run_date", "branch_code"], ["run_date"]],
        "run_date",
        "branch_code",
        CATEGORY,
    ).agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "branch").otherwise("total")
    return agg.select("run_date", level.alias("level"), "branch_code", CATEGORY, "rows")


def top_customers_by_exposure(snapshots: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` borrowers by outstanding balance on the latest landed run date.

    The date is found first, so the scan reads that date's rows only; the
    ranking is a top-k (``limit`` after ``orderBy``), not a global sort."""
    last = snapshots.agg(F.max("run_date")).first()[0]
    rows = current_rows(snapshots.where(F.col("run_date") == F.lit(last)))
    per_customer = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(readable_money("balance"), F.lit(0).cast("decimal(22,2)")).alias("exposure"),
            F.countDistinct("loan_id").alias("loans"),
        )
    )
    order = [F.col("exposure").desc(), F.col("customer_id").asc()]
    best = per_customer.orderBy(*order).limit(top)
    return best.select(
        "customer_id", "exposure", "loans", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def distinct_borrowers(snapshots: DataFrame) -> DataFrame:
    """Exact distinct borrowers and rows per category and run date."""
    return current_rows(snapshots).groupBy("run_date", CATEGORY).agg(
        F.countDistinct("customer_id").alias("borrowers"), F.count(F.lit(1)).alias("rows")
    )


def distinct_borrowers_approx(snapshots: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per category over all dates."""
    return current_rows(snapshots).groupBy(CATEGORY).agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("borrowers_estimate")
    )


def amount_quantiles_approx(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of readable principals.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups are
    combined map-side; rank error is about 1/accuracy of the group size."""
    rows = current_rows(snapshots).where(is_plain_decimal("amount"))
    q = F.percentile_approx(plain_double("amount"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("run_date", CATEGORY).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "run_date", CATEGORY, "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def default_rate(snapshots: DataFrame) -> DataFrame:
    """Share of distinct loans that are defaulted, with late loans, per category and date.

    Rows are reduced to one per loan first, so each loan is counted once even
    if it shows several statuses that day.  Rows without a loan id count as no
    loan, but their category is listed."""
    known = F.col("loan_id").isNotNull()
    per_loan = current_rows(snapshots).groupBy("run_date", CATEGORY, "loan_id").agg(
        F.max((known & (F.col("loan_status") == "LATE")).cast("bigint")).alias("is_late"),
        F.max((known & (F.col("loan_status") == "DEFAULTED")).cast("bigint")).alias("is_defaulted"),
    )
    counts = per_loan.groupBy("run_date", CATEGORY).agg(
        F.count("loan_id").alias("loans"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late"),
        F.coalesce(F.sum("is_defaulted"), F.lit(0)).cast("bigint").alias("defaulted"),
    )
    return counts.withColumn(
        "default_rate", F.when(F.col("loans") > 0, F.col("defaulted") / F.col("loans"))
    )


def interest_accrual(snapshots: DataFrame) -> DataFrame:
    """Interest earned per month and category, accrued daily on the book as last landed.

    A day without a landing repeats the book before it.  Each landed book is
    summed once and then multiplied by the days of each month that it stood for.
    Rows without a readable balance and rate earn nothing and count as unpriced."""
    earned = plain_double("balance") * plain_double("interest_rate") / 100 / 365
    books = current_rows(snapshots).distinct().withColumn("earned", earned).groupBy("run_date", CATEGORY).agg(
        F.coalesce(F.sum("earned"), F.lit(0.0)).alias("earned"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("earned").isNull(), F.lit(1))).alias("unpriced"),
    )
    day = iso_date("run_date")
    # One row per landed date, so a single window partition is small.
    last_day = F.coalesce(F.date_sub(F.lead(day).over(Window.orderBy("run_date")), 1), day)
    stood = snapshots.select("run_date").distinct().withColumn("last_day", last_day)
    days = stood.select("run_date", F.explode(F.sequence(day, "last_day")).alias("day"))
    months = days.groupBy("run_date", F.date_format("day", "yyyy-MM").alias("month")).agg(F.count(F.lit(1)).alias("days"))
    return books.join(months, "run_date").groupBy("month", CATEGORY).agg(
        F.sum(F.col("earned") * F.col("days")).alias("interest"),
        F.sum(F.col("rows") * F.col("days")).alias("loan_days"),
        F.sum(F.col("unpriced") * F.col("days")).alias("unpriced_days"),
    )


def landing_audit(snapshots: DataFrame) -> DataFrame:
    """Rows per landing, whether it is current, how late it landed, and unlanded dates."""
    lands = landings(snapshots)
    latest = F.max("landed_at").over(Window.partitionBy("run_date"))
    audited = lands.select(
        "run_date",
        "landed_at",
        "rows",
        (F.col("landed_at") == latest).alias("is_current"),
        F.datediff(F.to_date("landed_at"), F.date_add(iso_date("run_date"), 1)).cast("int").alias("days_late"),
    )
    calendar = lands.agg(
        F.min(iso_date("run_date")).alias("first"), F.max(iso_date("run_date")).alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("d"))
    missing = calendar.select(_text_date(F.col("d")).alias("run_date")).join(
        lands.select("run_date").distinct(), "run_date", "left_anti"
    )
    return audited.unionByName(
        missing.select(
            "run_date",
            F.lit(None).cast("timestamp_ntz").alias("landed_at"),
            F.lit(0).cast("bigint").alias("rows"),
            F.lit(False).alias("is_current"),
            F.lit(None).cast("int").alias("days_late"),
        )
    )


def duplicate_rows(snapshots: DataFrame) -> DataFrame:
    """Rows repeated within one landing (all columns equal, NULL equal to NULL)."""
    return (
        snapshots.groupBy(*snapshots.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("loan_id", "run_date", "landed_at", "copies")
    )


def extract_dedup(snapshots: DataFrame) -> DataFrame:
    """Distinct rows of each run date's latest landing, all columns as landed."""
    return current_rows(snapshots).distinct()


def quarantine_checks(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Every row of every landing with the list of checks it fails (``reasons``)."""
    known = codes.select(F.col(CATEGORY).alias("known_category")).distinct()
    flagged = join_small(snapshots, known, snapshots[CATEGORY] == known["known_category"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("loan_id").isNull(), F.lit("missing_loan_id")),
            F.when(F.col("known_category").isNull(), F.lit("unknown_category")),
            F.when(~is_plain_decimal("amount"), F.lit("bad_amount")),
        )
    )
    return flagged.select(*snapshots.columns, reasons.alias("reasons"))


def extract_quarantine(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per failed check per row occurrence, with the check's name."""
    checked = quarantine_checks(snapshots, codes)
    return checked.select(
        "run_date", "landed_at", "loan_id", CATEGORY, "amount", F.explode("reasons").alias("reason")
    )


def extract_passing(snapshots: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows that pass every check, ready for counting."""
    checked = quarantine_checks(snapshots, codes)
    return checked.where(F.size("reasons") == 0).drop("reasons")


def published_counts_reconciliation(published: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare published counts with counts recomputed from the latest landings.

    Only dates both published and landed are compared.  Status: 'repeated' when
    a pair was published more than once, 'missing' when never published,
    'extra' when nothing was recomputed, 'ok' when equal, else 'stale'."""
    recomputed = _daily(snapshots).select(
        F.col("run_date").alias("insert_date"), CATEGORY, F.col("count").alias("recomputed_count")
    )
    pub = published.groupBy("insert_date", CATEGORY).agg(
        F.count(F.lit(1)).alias("published_rows"), F.max("count").alias("max_count")
    )
    both_dates = published.select("insert_date").distinct().join(
        landed_dates(snapshots).withColumnRenamed("run_date", "insert_date"), "insert_date"
    )
    pub = pub.join(both_dates, "insert_date").alias("pub")
    rec = recomputed.join(both_dates, "insert_date").alias("rec")
    joined = pub.join(
        rec,
        (F.col("pub.insert_date") == F.col("rec.insert_date"))
        & F.col(f"pub.{CATEGORY}").eqNullSafe(F.col(f"rec.{CATEGORY}")),
        "full",
    ).select(
        F.coalesce("pub.insert_date", "rec.insert_date").alias("insert_date"),
        F.when(F.col("pub.insert_date").isNotNull(), F.col(f"pub.{CATEGORY}"))
        .otherwise(F.col(f"rec.{CATEGORY}"))
        .alias(CATEGORY),
        F.coalesce("pub.published_rows", F.lit(0)).alias("published_rows"),
        F.when(F.col("pub.published_rows") == 1, F.col("pub.max_count")).alias("published_count"),
        F.coalesce("rec.recomputed_count", F.lit(0)).alias("recomputed_count"),
    )
    status = (
        F.when(F.col("published_rows") > 1, "repeated")
        .when(F.col("published_rows") == 0, "missing")
        .when(F.col("recomputed_count") == 0, "extra")
        .when(F.col("published_count") == F.col("recomputed_count"), "ok")
        .otherwise("stale")
    )
    return joined.withColumn("status", status)


def category_count_anomalies(snapshots: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Flag category counts that move sharply against their recent level.

    For each category with rows on landed date D, the baseline is its average
    daily count over the landed dates in the calendar range D-7..D-1 (absent
    days count 0).  Rows are returned where such a baseline exists;
    ``deviation`` is (count - baseline) / baseline and ``is_anomaly`` marks
    |deviation| > ``threshold``.  A broken or partial extract shows up here as
    many categories falling at once."""
    days = landed_dates(snapshots)
    daily = _daily(snapshots)
    ends = days.withColumnRenamed("run_date", "window_end")

    def later_days(df: DataFrame) -> DataFrame:
        shifted = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("offset"))
        return shifted.withColumn(
            "window_end", _text_date(F.date_add(iso_date(F.col("run_date")), F.col("offset")))
        ).join(ends, "window_end")

    sums = later_days(daily).groupBy(CATEGORY, "window_end").agg(F.sum("count").alias("total"))
    sizes = later_days(days).groupBy("window_end").agg(F.count(F.lit(1)).alias("days_before"))
    today = daily.withColumnRenamed("run_date", "window_end")
    joined = (
        today.join(sizes, "window_end")
        .join(sums, [today[CATEGORY].eqNullSafe(sums[CATEGORY]), today["window_end"] == sums["window_end"]], "left")
        .select(
            today["window_end"].alias("run_date"),
            today[CATEGORY],
            today["count"],
            (F.coalesce(sums["total"], F.lit(0)) / F.col("days_before")).alias("baseline"),
        )
    )
    deviation = F.when(F.col("baseline") > 0, (F.col("count") - F.col("baseline")) / F.col("baseline"))
    return joined.withColumn("deviation", deviation).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("deviation")) > F.lit(threshold), F.lit(False))
    )


def portfolio_balance_trend(snapshots: DataFrame) -> DataFrame:
    """Loans and outstanding balance of the whole book per landed date, with the
    change from the previous landed date (exact to the cent)."""
    latest = latest_landing_list(snapshots)
    per_day = current_rows(snapshots, latest).groupBy("run_date").agg(
        F.countDistinct("loan_id").alias("loans"),
        readable_money("balance").alias("balance_total"),
    )
    steps = landed_date_steps(snapshots, latest).select("run_date", "previous_run_date")
    before = per_day.select(
        F.col("run_date").alias("previous_run_date"), F.col("balance_total").alias("previous_balance_total")
    )
    return (
        per_day.join(steps, "run_date")
        .join(before, "previous_run_date", "left")
        .select(
            "run_date",
            "loans",
            "balance_total",
            "previous_balance_total",
            (F.col("balance_total") - F.col("previous_balance_total")).cast("decimal(22,2)").alias("balance_change"),
        )
    )
