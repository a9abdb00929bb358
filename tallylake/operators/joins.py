"""Joins against sides that are expected to be small, with a checked size.

A broadcast join avoids shuffling the large side, but a broadcast side that
grows with the data eventually exhausts executor memory.  ``join_small`` counts
the small side first and broadcasts it only under a row limit; above the limit
it falls back to a shuffle join, which adaptive execution may still turn into a
broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows below which a small side (dates, landings, reference codes) is broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it is small."""
    side = F.broadcast(small) if small.count() <= max_broadcast_rows else small
    return large.join(side, on, how)

