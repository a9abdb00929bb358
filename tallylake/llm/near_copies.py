"""Documents linked by the Jaccard similarity of their word shingles.

Similar documents are put into groups, and each group stores the union of its
members' rarest shingles.  A document that shares too few of them can't reach the
similarity with any member, so it never meets the group.  The others come as
queries: the overlap with the union of all shingles bounds the similarity, and
only if the bound allows a link is the group opened and compared.

Only what connects documents matters for components.  Within a group, members
linked with its leader need no comparison with each other, so a group of very
many near copies costs little more than one pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tallylake.llm.components import components
from tallylake.llm.text_arrays import HASH_BITS, mix, shingle_sets, shingles, slices
from tallylake.operators.joins import join_small
from tallylake.sources.workspace import checkpoint_root

# Cells that count how common shingles are.  They only set the order in which a
# document's shingles are tried; any order gives the same links.
CELL_BITS = 22
CELL_BLOCK = 1 << 16
CLASS_BITS = 6
# Besides the shingles that similar sets must share one of, one more in so many
# is listed, so that similar sets must share a twentieth of their shingles.
EXTRA = 20
# Shingles of all members that one task compares at a time.
BLOCK_SHINGLES = 1_500_000


def shingle_classes(docs: DataFrame, size: int, text: str = "text") -> np.ndarray:
    """How common the shingles of each hash cell are: 0 for usual ones, then a class per doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.int32)
        for batch in batches:
            for _, data, offsets in slices(batch, text):
                runs = shingles(data, offsets, size)[0] >> np.uint64(HASH_BITS - CELL_BITS)
                cells += np.bincount(runs.astype(np.int64), minlength=1 << CELL_BITS).astype(np.int32)
        # Most counts of one task fit in a byte.
        blocks = [b.astype(np.min_scalar_type(b.max())).tobytes() for b in cells.reshape(-1, CELL_BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_buffer(), dtype=f"u{len(counts.as_buffer()) // CELL_BLOCK}")
                totals[block] = totals.get(block, 0) + part.astype(np.int64)
        # A byte holds eight times the logarithm, which is all that the driver needs.
        levels = [np.rint(8 * np.log2(1 + t)).astype(np.uint8).tobytes() for t in totals.values()]
        columns = [pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary()), pa.array([int(t.sum()) for t in totals.values()], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "levels", "total"])

    parts = docs.select(text).mapInArrow(count, "block int, counts binary").repartition("block")
    rows = parts.mapInArrow(add, "block int, levels binary, total long").collect()
    usual = 2 * sum(r["total"] for r in rows) / (1 << CELL_BITS) + 8
    class_of_level = np.ceil(np.log2(np.maximum((2 ** (np.arange(256) / 8) - 1) / usual, 1))).astype(np.uint8)
    classes = np.zeros(((1 << CELL_BITS) // CELL_BLOCK, CELL_BLOCK), dtype=np.uint8)
    for r in rows:
        classes[r["block"]] = class_of_level[np.frombuffer(r["levels"], dtype=np.uint8)]
    return classes.ravel()


def describe_sets(docs: DataFrame, classes: Broadcast, size: int, percent: int, text: str = "text") -> DataFrame:
    """Per row, in place of the text: set_id, n_shingles, least_shared, fame and the rarest shingles.

    ``rarest`` holds so many shingles that two sets similar enough share at least
    ``least_shared`` of them.  ``fame`` is lower the more common a set's shingles are.
    """
    others = [c for c in docs.columns if c != text]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, text):
                runs, doc = shingle_sets(data, offsets, size)
                n = np.bincount(doc, minlength=rows.num_rows)
                begin = np.concatenate([[0], np.cumsum(n)])
                ids = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(runs))])
                ids = mix(ids[begin[1:]] - ids[begin[:-1]] + n.astype(np.uint64)).view(np.int64)
                common = classes.value[(runs >> np.uint64(HASH_BITS - CELL_BITS)).astype(np.int64)]
                fame = -1000 * np.bincount(doc, weights=common, minlength=rows.num_rows) / np.maximum(n, 1)
                token = (runs >> np.uint64(CLASS_BITS)) | (common.astype(np.uint64) << np.uint64(HASH_BITS - CLASS_BITS))
                packed = np.sort(token | (doc.astype(np.uint64) << np.uint64(HASH_BITS)))
                # doc is ascending, so places within a document are as before sorting.
                least = (percent * n + 99) // 100
                tried = np.where(n > 0, np.minimum(n - least + 1 + n // EXTRA, n), 0)
                first = np.arange(len(packed)) - begin[doc] < tried[doc]
                rarest = (packed[first] & np.uint64((1 << HASH_BITS) - 1)).view(np.int64)
                ends = np.concatenate([[0], np.cumsum(tried)]).astype(np.int32)
                columns = [
                    *(rows.column(c) for c in others),
                    pa.array(ids),
                    pa.array(n, pa.int64()),
                    pa.array(1 + least // EXTRA, pa.int64()),
                    pa.array(fame.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(rarest)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "set_id", "n_shingles", "least_shared", "fame", "rarest"])

    schema = StructType([docs.schema[c] for c in others]).add("set_id", "long").add("n_shingles", "long").add("least_shared", "long")
    return docs.mapInArrow(described, schema.add("fame", "integer").add("rarest", ArrayType(LongType())))


class OpenGroup:
    """The shingle sets of a group, ready to be compared with one set at a time."""

    def __init__(self, runs: np.ndarray, owner: np.ndarray, members: int, percent: int):
        self.percent, self.sizes = percent, np.bincount(owner, minlength=members)
        order = np.argsort(runs, kind="stable")
        self.owner = owner[order]
        self.union, first = np.unique(runs[order], return_index=True)
        self.first, self.count = first, np.diff(np.append(first, len(runs)))

    def linked(self, run: np.ndarray) -> np.ndarray:
        """Members similar enough to a set, none without opening the group if the union rules it out."""
        if not len(self.union) or not len(run):
            return np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.union, run), len(self.union) - 1)
        at = at[self.union[at] == run]
        if 100 * len(at) < self.percent * len(run):
            return np.zeros(0, dtype=np.int64)
        count = self.count[at]
        ends = np.cumsum(count)
        shared = self.owner[np.repeat(self.first[at] - ends + count, count) + np.arange(ends[-1])]
        both = np.bincount(shared, minlength=len(self.sizes))
        return np.flatnonzero((both > 0) & (100 * both >= self.percent * (self.sizes + len(run) - both)))


def link_group(ids: np.ndarray, queries: np.ndarray, runs: np.ndarray, owner: np.ndarray, leader: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is connected in one group and its queries.

    Members linked with the leader are left alone: any link of theirs with
    another row is found from that row's side.
    """
    begin = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))])
    inside = ~queries[owner]
    place = np.cumsum(~queries) - 1
    members = np.flatnonzero(~queries)
    group = OpenGroup(runs[inside], place[owner[inside]], len(members), percent)
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    settled = np.zeros(len(ids), dtype=bool)
    found = []
    for i in [*np.flatnonzero(ids == leader), *range(len(ids))]:
        if settled[i]:
            continue
        settled[i] = True
        for j in members[group.linked(runs[begin[i] : begin[i + 1]])]:
            if ids[i] == leader:
                settled[j] = True
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                found.append((int(ids[i]), int(ids[j])))
    return found


def _compare(docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each (leader, block).

    ``rows`` says which text (row_key) stands for which set_id, and whether it
    belongs to the group or is a query.
    """

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        runs, owner, seen = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
        for batch in table.to_batches():
            for part, data, offsets in slices(batch, "text"):
                run, doc = shingle_sets(data, offsets, size)
                runs.append(run)
                owner.append(doc + seen)
                seen += part.num_rows
        ids = table.column("set_id").to_numpy()
        queries = np.array(table.column("query").to_pylist(), dtype=bool)
        links = link_group(ids, queries, np.concatenate(runs), np.concatenate(owner), table.column("leader")[0].as_py(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    rows = rows.checkpoint()
    texts = join_small(docs.select("row_key", "text"), rows, "row_key")
    return texts.groupBy("leader", "block").applyInArrow(compared, "a long, b long")


def _shared(sets: DataFrame) -> DataFrame:
    """The rare shingles of all sets that share enough of them with others to be similar to one."""
    rare = sets.select("set_id", "n_shingles", "least_shared", "fame", F.explode("rarest").alias("token"))
    order = Window.partitionBy("token").orderBy("set_id")
    alone = F.lag("set_id").over(order).isNull() & F.lead("set_id").over(order).isNull()
    common = rare.withColumn("alone", alone).where("NOT alone").drop("alone").checkpoint()
    enough = common.groupBy("set_id", "least_shared").count().where("count >= least_shared").select("set_id")
    return common.join(enough, "set_id")


def _leaders(shared: DataFrame) -> DataFrame:
    """Beside every shared shingle of a set, the set with the most common shingles that has it too."""
    order = Window.partitionBy("token").orderBy("fame", "set_id")
    first = {f"leader{k}": F.first(c).over(order) for k, c in (("", "set_id"), ("_fame", "fame"), ("_size", "n_shingles"))}
    return shared.withColumns(first)


def _groups(shared: DataFrame) -> DataFrame:
    """Every set that shares a rare shingle, in the group of its best leader.

    Large groups are split into blocks, each with the leader among its members.
    ``home`` marks the one place where a set belongs.  A set that leads all its
    shingles, but is nobody's best leader, has a group of its own.
    """
    best = F.min(F.struct("leader_fame", "leader", "leader_size"))
    followers = shared.where("set_id <> leader").groupBy("set_id", "n_shingles").agg(best.alias("best")).select("set_id", "n_shingles", "best.*")
    weights = followers.groupBy("leader", "leader_size").agg(F.sum("n_shingles").alias("weight"))
    blocks = (F.floor(F.col("weight") / BLOCK_SHINGLES) + 1).cast("int")
    weights = weights.select("leader", "leader_size", blocks.alias("blocks"))
    members = followers.join(weights.select("leader", "blocks"), "leader").select(
        "set_id", "n_shingles", "leader", F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("block"), F.lit(True).alias("home")
    )
    # A leader that follows no other one is at home in the first block of its own group.
    follows = followers.select(F.col("set_id").alias("leader"), F.lit(True).alias("follows"))
    own = weights.join(follows, "leader", "left").select(
        F.col("leader").alias("set_id"),
        F.col("leader_size").alias("n_shingles"),
        "leader",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("follows").isNull().alias("alone"),
    )
    placed = members.unionByName(own.withColumn("home", F.col("alone") & (F.col("block") == 0)).drop("alone")).checkpoint()
    left = shared.where("set_id = leader").select("set_id", "n_shingles").distinct().join(placed, "set_id", "left_anti")
    return placed.unionByName(left.select("set_id", "n_shingles", F.col("set_id").alias("leader"), F.lit(0).alias("block"), F.lit(True).alias("home")))


def _queries(shared: DataFrame, groups: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The sets that have to be compared with a group other than their own.

    That is, where they share enough rare shingles, sizes allow a link and the group's
    leader isn't connected with them yet.  Between two groups that are connected
    within, the smaller one queries the larger one.
    """
    joined = components(links).select(F.col("node").alias("set_id"), "component")
    known = groups.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    leading = known.where("set_id = leader").select("leader", F.col("component").alias("leading")).distinct()
    facts = known.join(leading, "leader").groupBy("leader", "block", "leading").agg(
        F.count(F.lit(1)).alias("members"),
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
        F.min(F.col("component") == F.col("leading")).alias("whole"),
    )
    homes = known.where("home").join(facts, ["leader", "block"]).select(
        "set_id", "n_shingles", "component", "whole", F.struct("members", "leader", "block").alias("home")
    )
    placed = shared.select("token", "set_id", "least_shared").join(homes, "set_id")
    # The token-group matrix: a group has a shingle if any of its members does.
    matrix = placed.select("token", F.col("home").alias("other"), F.col("whole").alias("other_whole")).distinct()
    matrix = matrix.join(facts.select(F.struct("members", "leader", "block").alias("other"), "leading", "least", "most"), "other")
    meets = (
        (F.col("component") != F.col("leading"))
        & (F.col("home") != F.col("other"))
        & (F.col("least") * percent <= F.col("n_shingles") * 100)
        & (F.col("n_shingles") * percent <= F.col("most") * 100)
        & (~F.col("whole") | ~F.col("other_whole") | (F.col("home") < F.col("other")))
    )
    overlap = placed.join(matrix, "token").where(meets).groupBy("set_id", "least_shared", "other").count()
    return overlap.where("count >= least_shared").select("set_id", "other.leader", "other.block")


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The component of every document when similar ones are linked.

    A document is the set of its distinct runs of ``size`` words (A-Z read as
    a-z, blanks as separators); one with fewer words has its whole sequence as
    the only run.  Two link if their sets' Jaccard similarity is at least
    ``percent`` / 100.  Returns one row per input row with the id, row_key (a
    hash of id and text), n_shingles and component_id, the smallest id
    reachable.  A null or text without words is linked with nothing.  Ids may
    repeat or be null; a null counts as no id.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select(F.col(row_id).alias("id"), F.xxhash64(row_id, text).alias("row_key"), F.col(text).alias("text"))
    classes = docs.sparkSession.sparkContext.broadcast(shingle_classes(keyed, size))
    described = describe_sets(keyed, classes, size, percent).checkpoint()
    classes.destroy()
    rows = described.select("id", "row_key", "set_id", "n_shingles")
    shared = _leaders(_shared(described.where("n_shingles > 0").dropDuplicates(["set_id"]))).checkpoint()
    groups = _groups(shared).checkpoint()

    key_of = rows.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    members = groups.join(key_of, "set_id").select("set_id", "row_key", "leader", "block", F.lit(False).alias("query"))
    links = _compare(keyed, members, size, percent).checkpoint()
    queries = _queries(shared, groups, links, percent).checkpoint()
    opened = members.join(queries.select("leader", "block").distinct(), ["leader", "block"])
    asked = queries.join(key_of, "set_id").withColumn("query", F.lit(True))
    more = _compare(keyed, opened.unionByName(asked), size, percent)

    joined = components(links.unionByName(more)).select(F.col("node").alias("set_id"), "component")
    placed = key_of.select("set_id").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = rows.groupBy("set_id").agg(F.min("id").alias("first")).join(placed, "set_id")
    least = first.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = first.join(least, "component").select("set_id", "component_id")
    found = rows.join(of_set, "set_id").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    )
    return found.select(F.col("id").alias(row_id), "row_key", "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Keep one document of each component, the one with the smallest id, with the input's columns.

    Rows that repeat both id and text count as one document and stay together.
    Documents without words all stay.
    """
    found = link_near_copies(docs, size, percent, text, row_id).where("n_shingles > 0").checkpoint()
    chosen = found.where(F.col(row_id).eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(F.min("row_key").alias("row_key"))
    dropped = found.join(chosen.select("row_key"), "row_key", "left_anti").select(F.col("row_key").alias("_row_key")).distinct().checkpoint()
    keyed = docs.withColumn("_row_key", F.xxhash64(row_id, text))
    return join_small(keyed, dropped, "_row_key", "left_anti").select(docs.columns)
