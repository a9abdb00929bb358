"""Cut an ordered corpus into shards of nearly equal size, keeping equal texts together.

Groups of equal texts are ordered by digest.  The driver first sees sums over
ranges of digests and finds the smallest capacity that lets them fit into the
shards in order.  Ranges in which a cut could fall are then divided again and
again, down to single groups, so the capacity is the least that the groups
themselves allow, while the driver never holds more than some ranges per cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.sources.workspace import checkpoint_root

# Groups are told apart by this many leading bits of their digest; ranges start out with fewer.
KEY_BITS, FIRST_BITS = 60, 16
# The sums that dividing ranges may bring to the driver at a time, as long as each range is divided at all.
SUMS_AT_ONCE = 1 << 21
# Rows of one digest range are numbered in this many parts, as one text may have very many copies.
PARTS = 64


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which the sizes, taken in order, fill at most ``shards`` shards."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        capacity, at = (low + high) // 2, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        low, high = (low, capacity) if at == len(sizes) else (capacity + 1, high)
    return low


def shard_ends(sizes: np.ndarray, shards: int) -> list[int]:
    """Where each shard ends, so that none exceeds the smallest capacity.

    Within that capacity every cut goes as near as possible to an even share of
    what is left, so the last shard isn't left short.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    earliest = [len(sizes)]  # from here on, so many shards suffice
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    cuts, at = [], 0
    for left in range(shards, 0, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        near = int(np.searchsorted(ends, even))
        near -= near > at and even - ends[near - 1] < ends[min(near, len(sizes))] - even
        most = int(np.searchsorted(ends, ends[at] + capacity, side="right")) - 1
        at = min(max(near, earliest[left - 1], at), most)
        cuts.append(at)
    return cuts


def ranges_to_divide(ranges: pd.DataFrame, shards: int) -> np.ndarray:
    """Which ranges of several groups keep the smallest capacity from being exact.

    No capacity can be below the largest group or an even share.  With a capacity
    between that and the one found so far, each cut can only fall within a
    certain window; ranges outside of all windows may stay whole."""
    sizes, several = ranges["bytes"].to_numpy(), ranges["groups"].to_numpy() > 1
    if not several.any():
        return several
    ends = np.concatenate([[0], np.cumsum(sizes)])
    least = int(max(ranges["largest"].max(), -(-ends[-1] // shards)))
    most = smallest_capacity(sizes, shards)
    if most == least:
        return np.zeros(len(sizes), dtype=bool)
    if (several & (sizes > least)).any():
        return several & (sizes > least)
    reached, marks, low, high = 0, np.zeros(len(sizes) + 1, dtype=np.int64), 0, 0
    for _ in range(shards - 1):
        reached = int(np.searchsorted(ends, ends[reached] + least, side="right")) - 1
        low, high = ends[reached], min(high + most, ends[-1])
        marks[reached] += 1
        marks[max(reached, int(np.searchsorted(ends, high, side="left")))] -= 1
    return several & (np.cumsum(marks[:-1]) > 0)


def sum_ranges(groups: DataFrame, bits: int) -> pd.DataFrame:
    """Bytes, groups and the largest group of each range of keys that share their first ``bits`` bits."""
    start = F.shiftleft(F.shiftright("key", KEY_BITS - bits), KEY_BITS - bits)
    sums = groups.groupBy(start.alias("start")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("groups"), F.max("bytes").alias("largest")
    )
    return sums.toPandas().astype("int64").assign(bits=bits)


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The first key of every shard but the first, for groups given by key and bytes.

    The largest shard is as small as it can be with groups kept whole and in order."""
    ranges = sum_ranges(groups, FIRST_BITS).sort_values("start", ignore_index=True)
    while (divide := ranges_to_divide(ranges, shards)).any():
        more = max(1, min(12, (SUMS_AT_ONCE // int(divide.sum())).bit_length() - 1))
        finer = [ranges[~divide]]
        for bits, chosen in ranges[divide].groupby("bits"):
            open_ = groups.sparkSession.createDataFrame(chosen[["start"]], "start long")
            start = F.shiftleft(F.shiftright("key", KEY_BITS - bits), KEY_BITS - bits)
            inside = groups.withColumn("start", start).join(open_, "start", "left_semi")
            finer.append(sum_ranges(inside, min(KEY_BITS, bits + more)))
        ranges = pd.concat(finer).sort_values("start", ignore_index=True)
    starts = [*ranges["start"].tolist(), 1 << KEY_BITS]
    return [starts[cut] for cut in shard_ends(ranges["bytes"].to_numpy(), shards)[:-1]]


def assign_shards(rows: DataFrame, shards: int, size: Column, digest: Column, row_id: str = "doc_id") -> DataFrame:
    """Add shard (0 to shards - 1) and slot (0, 1, 2 ... within the shard).

    ``size`` is what shards should have equal sums of; ``digest`` is a hex
    string, and rows with the same one share a shard.  No null is allowed in
    either.  Columns called shard or slot are replaced, others stay whatever
    their names.  Repeated rows get slots of their own; an empty table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.drop("shard", "slot")
    keyed = rows.select(
        F.struct("*").alias("row"),
        size.alias("bytes"),
        F.conv(F.rpad(F.substring(digest, 1, KEY_BITS // 4), KEY_BITS // 4, "0"), 16, 10).cast("long").alias("key"),
        F.pmod(F.xxhash64(row_id), F.lit(PARTS)).cast("int").alias("part"),
    )
    parts = keyed.groupBy("key", "part").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")).checkpoint()
    starts = shard_starts(parts.groupBy("key").agg(F.sum("bytes").alias("bytes")), shards)
    place = {
        "shard": F.size(F.filter(F.lit(starts).cast("array<long>"), lambda start: start <= F.col("key"))),
        "range": F.shiftright("key", KEY_BITS - FIRST_BITS),
    }
    where = [*place, "part"]
    earlier = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumns(place).groupBy(where).agg(F.sum("rows").alias("rows"))
    offsets = offsets.select(*where, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy(where).orderBy(F.col("row")[row_id])) - 1
    numbered = keyed.withColumns(place).withColumn("number", number).join(offsets, where)
    return numbered.select("row.*", "shard", (F.col("offset") + F.col("number")).cast("long").alias("slot"))
