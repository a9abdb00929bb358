"""How likely and how soon loans end in default, from the status moves seen so far.

Loans move between statuses from one landed date to the next.  Taken together, the
observed moves form a Markov chain in which some statuses are never left.  The
chance of ever reaching default, and the expected number of steps until then, are
the solutions of two systems of linear equations with one unknown per status.  The
moves are counted by Spark; only their totals, one per pair of statuses, come to
the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.parse import readable_money
from tallylake.operators.joins import join_small
from tallylake.operators.landings import current_rows, latest_landing_list
from tallylake.operators.loan_history import status_transitions

DEFAULTED, CLOSED = "DEFAULTED", "CLOSED"
# Distinct statuses above which the moves are taken for a damaged extract.
MOST_STATUSES = 2000


def default_outlook(moves: Mapping[tuple[str, str], int], final: tuple[str, ...] = (DEFAULTED, CLOSED)) -> dict[str, tuple[float, float | None]]:
    """For every status, the chance of ending in default and the expected steps until then if it does.

    ``moves`` counts moves by (from, to).  A status in ``final`` or without moves
    is never left.  The steps are None where default is out of reach."""
    statuses = sorted({s for pair in moves for s in pair} | {DEFAULTED})
    place = {s: i for i, s in enumerate(statuses)}
    share = np.zeros((len(statuses), len(statuses)))
    for (start, end), loans in moves.items():
        if start not in final:
            share[place[start], place[end]] += loans
    share /= np.maximum(share.sum(axis=1, keepdims=True), 1)
    # Statuses from which default can be reached; outside them the equations have no single solution.
    reaches = np.zeros(len(statuses), dtype=bool)
    reaches[place[DEFAULTED]] = True
    while (wider := reaches | (share[:, reaches] > 0).any(axis=1)).sum() > reaches.sum():
        reaches = wider
    open_ = np.flatnonzero(reaches & (np.arange(len(statuses)) != place[DEFAULTED]))
    left = np.eye(len(open_)) - share[np.ix_(open_, open_)]
    chance = np.linalg.solve(left, share[open_, place[DEFAULTED]])
    steps = np.linalg.solve(left, chance) / chance
    outlook: dict[str, tuple[float, float | None]] = dict.fromkeys(statuses, (0.0, None))
    outlook[DEFAULTED] = (1.0, 0.0)
    return outlook | {statuses[i]: (min(1.0, float(c)), float(n)) for i, c, n in zip(open_, chance, steps, strict=True)}


def lifetime_default(snapshots: DataFrame) -> DataFrame:
    """The last landed book per category and status with its outlook and the balance at stake.

    Moves from or to a missing status are left out, and a missing status on the
    book has no outlook.  A status that no loan ever left or entered stays as it is."""
    latest = latest_landing_list(snapshots)
    moves = status_transitions(snapshots).where("from_status is not null and to_status is not null")
    totals = moves.groupBy("from_status", "to_status").agg(F.sum("loans").alias("loans")).limit(MOST_STATUSES**2 + 1).collect()
    outlook = default_outlook({(r[0], r[1]): r[2] for r in totals})
    if len(outlook) > MOST_STATUSES:
        raise ValueError(f"{len(outlook)} different loan statuses; at most {MOST_STATUSES} are expected")
    rows = [(s, chance, steps) for s, (chance, steps) in outlook.items()]
    known = snapshots.sparkSession.createDataFrame(rows, "loan_status string, chance double, steps_to_default double")
    last = snapshots.agg(F.max("run_date")).first()[0]
    of_last = None if latest is None else [r for r in latest if r["run_date"] == last]
    book = current_rows(snapshots.where(F.col("run_date") == F.lit(last)), of_last).distinct()
    groups = book.groupBy("loan_category", "loan_status").agg(readable_money("balance").alias("balance"))
    chance = F.when(F.col("loan_status").isNotNull(), F.coalesce("chance", F.lit(0.0)))
    return join_small(groups, known, "loan_status", "left").select(
        "loan_category", "loan_status", "balance",
        chance.alias("default_probability"), "steps_to_default",
        (F.col("balance").cast("double") * chance).alias("expected_default"),
    )
