"""Exact duplicates with heavy hitters handled apart.

A text that makes up a large share of all rows would send that share to one
task.  The Misra-Gries summary behind ``freqItems`` names every digest above a
given share in one pass.  Their true sizes and winners fit in a small broadcast
table, so all but the winning rows of such groups are settled where they are
read.  Everything else is shuffled by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Digests on more than this share of the rows count as frequent, so there are
# at most a thousand of them at any input size.
FREQUENT_SHARE = 0.001


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in lowercase hex; a null text counts as empty."""
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


def frequent_winners(keyed: DataFrame, row_id: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Size and largest id of each repeated digest among the frequent ones."""
    found = keyed.select("_digest").stat.freqItems(["_digest"], share)
    candidates = found.select(F.explode("_digest_freqItems").alias("_digest"))
    return (
        keyed.select("_digest", row_id)
        .join(F.broadcast(candidates), "_digest")
        .groupBy("_digest")
        .agg(F.max(row_id).alias("_winner"), F.count(F.lit(1)).alias("_size"))
        .where("_size > 1 AND _winner IS NOT NULL")
    )


def _split(docs: DataFrame, text: str, row_id: str, share: float) -> tuple[DataFrame, DataFrame]:
    """Rows known to lose within a frequent group, and all others."""
    keyed = docs.drop("_digest", "_winner", "_size", "_place")
    keyed = keyed.withColumn("_digest", text_digest(text))
    marked = keyed.join(F.broadcast(frequent_winners(keyed, row_id, share)), "_digest", "left")
    loses = F.coalesce(F.col("_winner").isNotNull() & ~F.col(row_id).eqNullSafe(F.col("_winner")), F.lit(False))
    return marked.where(loses), marked.where(~loses)


def _place(row_id: str) -> Column:
    return F.row_number().over(Window.partitionBy("_digest").orderBy(F.col(row_id).desc_nulls_last()))


def mark_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", share: float = FREQUENT_SHARE) -> DataFrame:
    """Add text_sha256, keep_id, group_size and kept to every row.

    Of rows with identical text the one with the largest id stays; exactly one
    row stays even if ids repeat.  Rows without an id lose to rows with one.
    Null and empty texts are equal.  Input columns of the added names are replaced.
    """
    losers, others = _split(docs.drop("text_sha256", "keep_id", "group_size", "kept"), text, row_id, share)
    group = Window.partitionBy("_digest")
    settled = losers.withColumns(
        {"keep_id": F.col("_winner"), "group_size": F.col("_size"), "kept": F.lit(False)}
    )
    compared = others.withColumns(
        {
            "keep_id": F.coalesce("_winner", F.max(row_id).over(group)),
            "group_size": F.coalesce("_size", F.count(F.lit(1)).over(group)),
            "kept": _place(row_id) == 1,
        }
    )
    return settled.unionByName(compared).withColumnRenamed("_digest", "text_sha256").drop("_winner", "_size")


def drop_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", share: float = FREQUENT_SHARE) -> DataFrame:
    """Keep one row of each distinct text, as ``mark_copies`` chooses it, with the input's columns."""
    _, others = _split(docs, text, row_id, share)
    return others.withColumn("_place", _place(row_id)).where("_place = 1").select(docs.columns)
