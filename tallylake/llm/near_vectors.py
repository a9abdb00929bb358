"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction, and a vector belongs to every filter whose direction it
is close enough to.  Vectors at a small angle almost surely share one.
Directions are pairs of random half-length code words, so a vector's filters are
decoded from two short lists of scores instead of being compared one by one
(Becker, Ducas, Gama and Laarhoven, 2016).  Independent codes of such filters are
added until enough similar pairs share one, however many vectors there are.
Vectors that share a filter are compared exactly; a pair counts in the first
filter it shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tallylake.llm.components import components
from tallylake.sources.workspace import checkpoint_root

# Filters of one code that an average vector belongs to, and vectors in an average filter.
FILTERS_EACH = 4
VECTORS_EACH = 400
# Share of the pairs just similar enough that meet in a filter, and random pairs to try it on.
RECALL = 0.98
TRIED_PAIRS = 2000
# Rows that one task multiplies with as many others; larger filters are split.
BLOCK_ROWS = 1500
DECODED_AT_ONCE = 256
# Shorter vectors are filled up with zeros, as few dimensions hold few different directions.
LEAST_DIMENSIONS = 16
# Filter numbers of one vector length lie below this power of two.
LENGTH_SHIFT = 42


def cap_height(dimensions: int, share: float) -> float:
    """The cosine that a random direction reaches with the share ``share`` of all directions."""
    heights = np.linspace(1, -1, 200_001)
    above = np.cumsum(np.maximum(1 - heights**2, 0) ** ((dimensions - 3) / 2))
    return float(np.interp(share, above / above[-1], heights))


@lru_cache(maxsize=64)
def code_words(dimensions: int, words: int, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors in two halves of the space, which are turned at random for each code."""
    random = np.random.default_rng([dimensions, words, code])
    turned = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    halves = turned[:, : dimensions // 2], turned[:, dimensions // 2 :]
    first, second = (h @ random.standard_normal((h.shape[1], words)) for h in halves)
    return first / np.linalg.norm(first, axis=0), second / np.linalg.norm(second, axis=0)


def filters_of(vectors: np.ndarray, share: float, code: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filter numbers of all filters of one code that unit vectors belong to.

    Every direction falls into the share ``share`` of all filters on average.
    """
    dimensions, words = vectors.shape[1], int(np.ceil(np.sqrt(FILTERS_EACH / share)))
    least = cap_height(dimensions, share) * np.sqrt(2)
    a, b = (vectors @ half for half in code_words(dimensions, words, code))
    # Only code words that reach the threshold with the best partner stay on the lists.
    lists = []
    for own, other in ((a, b), (b, a)):
        longest = max(1, int((own + other.max(axis=1, keepdims=True) >= least).sum(axis=1).max()))
        best = np.argsort(-own, axis=1)[:, :longest]
        lists.append((best, np.take_along_axis(own, best, axis=1)))
    (first_word, first_score), (second_word, second_score) = lists
    row, i, j = np.nonzero(first_score[:, :, None] + second_score[:, None, :] >= least)
    return row, (code * words + first_word[row, i]) * words + second_word[row, j]


@lru_cache(maxsize=64)
def codes_needed(dimensions: int, share: float, least: float) -> int:
    """How many codes let ``RECALL`` of the pairs with cosine ``least`` share a filter.

    The codes are tried on random pairs.  As they are turned at random, a pair's
    chance depends on its cosine only, not on how the vectors are spread.
    """
    random = np.random.default_rng(dimensions)
    one, way = random.standard_normal((2, TRIED_PAIRS, dimensions))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    way -= (way * one).sum(axis=1, keepdims=True) * one
    two = least * one + np.sqrt(max(1 - least**2, 0)) * way / np.linalg.norm(way, axis=1, keepdims=True)
    apart, codes = np.arange(TRIED_PAIRS), 0
    while len(apart) > (1 - RECALL) * TRIED_PAIRS:
        met = []
        for part in (apart[k : k + DECODED_AT_ONCE] for k in range(0, len(apart), DECODED_AT_ONCE)):
            sides = (filters_of(side[part], share, codes) for side in (one, two))
            ours, theirs = (np.stack(side, axis=1) for side in sides)
            pairs, times = np.unique(np.concatenate([ours, theirs]), axis=0, return_counts=True)
            met.append(part[np.unique(pairs[times > 1, 0])])
        apart, codes = np.setdiff1d(apart, np.concatenate(met)), codes + 1
    return codes


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    vectors = np.array([column[int(i)].values.to_numpy() for i in rows], dtype=np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def all_filters(vectors: np.ndarray, share: float, least: float) -> list[np.ndarray]:
    """The sorted numbers of each unit vector's filters in all codes that ``least`` needs."""
    length = vectors.shape[1]
    wide = np.pad(vectors, ((0, 0), (0, max(0, LEAST_DIMENSIONS - length))))
    found = [filters_of(wide, share, code) for code in range(codes_needed(wide.shape[1], share, least))]
    row, number = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((number, row))
    # Vectors of different lengths never meet.
    number = number[order] + (length << LENGTH_SHIFT)
    return np.split(number, np.cumsum(np.bincount(row, minlength=len(vectors)))[:-1])


def with_filters(vectors: DataFrame, share: float, least: float) -> DataFrame:
    """Add the sorted numbers of all filters to (vector_key, copies, vector)."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = np.array([len(v) for v in column])
            found: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(lengths)
            for length in np.unique(lengths):
                members = np.flatnonzero(lengths == length)
                for part in (members[k : k + DECODED_AT_ONCE] for k in range(0, len(members), DECODED_AT_ONCE)):
                    for i, numbers in zip(part, all_filters(_unit(column, part), share, least), strict=True):
                        found[i] = numbers
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "filters"])

    return vectors.mapInArrow(decoded, StructType(vectors.schema.fields[:]).add("filters", ArrayType(LongType())))


def _share_earlier(filters: list[np.ndarray], number: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of ``left`` and ``right`` share a filter that comes before ``number``."""
    earlier = [f[f < number] for f in filters]
    every, column = np.unique(np.concatenate(earlier), return_inverse=True)
    table = np.zeros((len(filters), len(every)), dtype=np.float32)
    table[np.repeat(np.arange(len(filters)), [len(e) for e in earlier]), column] = 1
    return table[left] @ table[right].T > 0


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links within one cell of a filter: per vector their number, and a vector it is connected with."""
    table = table.combine_chunks()
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    block, keys = table.column("part").to_numpy(), table.column("vector_key").to_numpy()
    copies = table.column("copies").to_numpy()
    unit = _unit(table.column("vector").combine_chunks(), np.arange(len(keys)))
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = unit[left] @ unit[right].T >= least
    if low == high:
        np.fill_diagonal(linked, False)
    busy = linked.any(axis=1), linked.any(axis=0)
    left, right, linked = left[busy[0]], right[busy[1]], linked[np.ix_(*busy)]
    links, root = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
    if linked.size:
        filters = [f.values.to_numpy() for f in table.column("filters")]
        linked &= ~_share_earlier(filters, table.column("filter")[0].as_py(), left, right)
        links[left] += linked @ copies[right]
        if low != high:
            links[right] += linked.T @ copies[left]
        while True:  # the smallest row number spreads along the links
            before = root.copy()
            root[left] = np.minimum(root[left], np.where(linked, root[right], len(keys)).min(axis=1))
            np.minimum.at(root, right, np.where(linked, root[left][:, None], len(keys)).min(axis=0))
            if (root == before).all():
                break
    some = links > 0
    return pa.table({"vector_key": keys[some], "links": links[some], "other": keys[root[some]]})


def link_vectors(table: DataFrame, least: float = 0.95, vector: str = "embedding", row_id: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns one row per input row: the id, n_links (rows linked with it),
    component_id (the smallest id reachable) and kept (whether that is its own).
    Equal vectors are linked with each other.  Vectors without a direction (null,
    zero, or with null or non-finite components) and vectors of different
    lengths aren't linked.  Ids may repeat or be null.
    """
    checkpoint_root(table.sparkSession)
    keyed = table.select(
        F.col(row_id).alias("id"), F.when(usable(vector), F.xxhash64(vector)).alias("vector_key"), F.col(vector).alias("vector")
    )
    distinct = keyed.where("vector_key IS NOT NULL").groupBy("vector_key", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")
    ).checkpoint()
    count = max(distinct.count(), 2 * VECTORS_EACH)
    share = VECTORS_EACH / count

    listed = with_filters(distinct.select("vector_key", "copies", "vector"), share, least).checkpoint()
    filled = listed.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    blocks = filled.select("filter", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = listed.withColumn("filter", F.explode("filters")).join(blocks, "filter")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vector_key"), "blocks").cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = rows.withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}).drop("with", "blocks")
    found = (
        cells.groupBy("filter", "low", "high")
        .applyInArrow(lambda t: _compare(t, least), "vector_key long, links long, other long")
        .checkpoint()
    )

    joined = components(found.select(F.col("vector_key").alias("a"), F.col("other").alias("b")))
    placed = distinct.select("vector_key", "copies", "first").join(
        joined.select(F.col("node").alias("vector_key"), "component"), "vector_key", "left"
    ).withColumn("component", F.coalesce("component", "vector_key"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    links = found.groupBy("vector_key").agg(F.sum("links").alias("links"))
    facts = placed.join(smallest, "component").join(links, "vector_key", "left")
    facts = facts.select("vector_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = keyed.select("id", "vector_key").join(facts, "vector_key", "left")
    component = F.when(F.col("vector_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
