"""Landings of daily loan extracts and the landed-date calendar.

The bank exports its whole loan book every day.  Each export is landed under
its run date; a run date may be landed again later, and the latest landing (the
greatest ``landed_at`` of the run date) replaces the earlier ones.  Almost every
loan report therefore starts from ``current_rows``: the rows of the latest
landing of each run date.

The landing list is tiny next to the rows: one entry per landed file, at most a
few per calendar day.  It is aggregated from two columns, brought to the driver
as a short list (checked against a size limit) and joined back as a broadcast
side, so the large table is read once and never shuffled to find its latest
landing.  Above the limit the same join runs as a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

# Landings or dates below which the list is planned on the driver and broadcast.
MAX_LISTED = 100_000

LANDING_SCHEMA = "run_date string, landed_at timestamp_ntz"
STEP_SCHEMA = "run_date string, previous_run_date string, date_index int"


def landings(snapshots: DataFrame) -> DataFrame:
    """One row per landing: ``run_date``, ``landed_at``, ``rows``."""
    return snapshots.groupBy("run_date", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def latest_landings(snapshots: DataFrame) -> DataFrame:
    """The current landing of each run date: ``run_date``, ``landed_at``."""
    return snapshots.groupBy("run_date").agg(F.max("landed_at").alias("landed_at"))


def _short_list(df: DataFrame) -> list[Row] | None:
    """Collect ``df`` if it has at most ``MAX_LISTED`` rows, else None."""
    rows = df.limit(MAX_LISTED + 1).collect()
    return rows if len(rows) <= MAX_LISTED else None


def landing_list(snapshots: DataFrame) -> list[Row] | None:
    """Every landing (``run_date``, ``landed_at``) as a short driver-side list,
    or None when there are too many to list."""
    return _short_list(snapshots.select("run_date", "landed_at").distinct())


def landing_rounds(snapshots: DataFrame) -> list[DataFrame]:
    """The landings split into rounds: first landings of each run date, then
    second landings, and so on, each round a small (run_date, landed_at) table.

    Applying the rounds in order applies every run date's landings in
    ``landed_at`` order."""
    listed = landing_list(snapshots)
    spark = snapshots.sparkSession
    if listed is None:
        ranked = landings(snapshots).withColumn(
            "landing_round", F.row_number().over(Window.partitionBy("run_date").orderBy("landed_at"))
        )
        count = ranked.agg(F.max("landing_round")).first()[0] or 0
        return [
            ranked.where(F.col("landing_round") == n).select("run_date", "landed_at") for n in range(1, count + 1)
        ]
    per_date: dict[str, list] = {}
    for run_date, landed_at in sorted(listed, key=lambda r: (r[0], r[1])):
        per_date.setdefault(run_date, []).append(landed_at)
    depth = max((len(v) for v in per_date.values()), default=0)
    return [
        F.broadcast(
            spark.createDataFrame(
                [(d, times[n]) for d, times in per_date.items() if len(times) > n], LANDING_SCHEMA
            )
        )
        for n in range(depth)
    ]


def latest_landing_list(snapshots: DataFrame) -> list[Row] | None:
    """The latest landing of each run date as a short driver-side list, or None
    when there are too many landings to list."""
    return _short_list(latest_landings(snapshots))


def current_rows(snapshots: DataFrame, latest: list[Row] | None = None) -> DataFrame:
    """Rows of the latest landing of each run date, all columns unchanged.

    ``latest`` may pass a landing list already collected for this input."""
    if latest is None:
        latest = latest_landing_list(snapshots)
    if latest is None:
        side = latest_landings(snapshots)
    else:
        side = F.broadcast(snapshots.sparkSession.createDataFrame(latest, LANDING_SCHEMA))
    kept = snapshots.join(side, ["run_date", "landed_at"], "left_semi")
    return kept.select(*snapshots.columns)


def landed_dates(snapshots: DataFrame) -> DataFrame:
    """Distinct landed run dates: ``run_date``."""
    return snapshots.select("run_date").distinct()


def landed_date_steps(snapshots: DataFrame, latest: list[Row] | None = None) -> DataFrame:
    """Each landed run date with the previous landed one.

    Columns ``run_date``, ``previous_run_date`` (NULL for the first landed date)
    and ``date_index`` (1 for the first landed date).  The previous date is the
    greatest landed date before, not the calendar day before.  The date list is
    numbered on the driver when it is short (one entry per calendar day), else
    by a window over the distinct dates.  ``latest`` may pass the landing list
    of ``snapshots`` if already collected (its run dates are the landed dates)."""
    dates = latest if latest is not None else _short_list(landed_dates(snapshots))
    if dates is None:
        order = Window.orderBy("run_date")
        return landed_dates(snapshots).select(
            "run_date",
            F.lag("run_date").over(order).alias("previous_run_date"),
            F.row_number().over(order).alias("date_index"),
        )
    ordered = sorted(r[0] for r in dates if r[0] is not None)
    steps = [(d, ordered[i - 1] if i else None, i + 1) for i, d in enumerate(ordered)]
    return F.broadcast(snapshots.sparkSession.createDataFrame(steps, STEP_SCHEMA))
