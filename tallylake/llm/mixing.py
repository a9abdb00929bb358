"""Mix sources to target weights within a token budget.

The budget runs down a tree of groups (say domain, language, source).  Each
node's share follows its weight, but a node gets no more than its documents can
supply in the allowed epochs.  What it can't use goes to its siblings first;
only what the whole branch can't use reaches the branches beside it.  Each leaf
then reads its documents in a seeded order until its budget is used up,
reshuffled for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.sources.workspace import checkpoint_root

# Each leaf's last epoch is cut by ranges of the order, so that only the rows of
# one range have to be sorted.
ORDER_RANGES = 4096


def estimated_tokens(text: str = "text") -> Column:
    """About one token for every four bytes of text, at least one; null counts as empty."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str | None, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in given.items() if name is not None for x in (name, float(weight))]
    others = F.lit(float(given.get(None, 0)))
    if not pairs:
        return others
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce(F.col(level).cast("string"), F.lit(""))), others)


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null, keeping the left side's keys."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    condition = F.lit(True)
    for k in keys:
        condition = condition & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, condition, how).drop(*[f"_r_{k}" for k in keys])


def leaf_budgets(
    supply: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str | None, float]],
    budget: float,
    max_epochs: int = 1,
) -> DataFrame:
    """Divide ``budget`` over the leaves of ``supply`` (the levels and ``tokens``).

    ``weights`` gives, per level, the weight of each value; each value it leaves
    out has the weight given for None, or else 0, and a level without weights
    divides evenly.  Returns the levels, tokens and budget of every leaf.
    """
    leaves = supply.withColumn("_cap", F.col("tokens") * F.lit(float(max_epochs)))
    for level in levels:
        leaves = leaves.withColumn("_cap", F.when(_weight(level, weights) > 0, F.col("_cap")).otherwise(0.0))
    nodes = None
    for depth, level in enumerate(levels):
        path, parent = list(levels[: depth + 1]), list(levels[:depth])
        children = leaves.groupBy(path).agg(F.sum("_cap").alias("_cap")).withColumn("_w", _weight(level, weights))
        children = children.where("_w > 0 AND _cap > 0")
        children = _same(children, nodes, parent) if parent else children.withColumn("budget", F.lit(float(budget)))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        # Children that run dry first come first.  A child runs dry when what its
        # predecessors leave, divided by weight, exceeds what it can supply.
        queue = siblings.orderBy(F.col("_cap") / F.col("_w"), level)
        before = queue.rowsBetween(Window.unboundedPreceding, -1)
        after = queue.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        share = (F.col("budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after)
        children = children.withColumn("_dry", F.col("_cap") <= F.col("_w") * share)
        used = F.coalesce(F.sum(F.when(F.col("_dry"), F.col("_cap"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("_dry"), F.col("_w"))).over(siblings)
        given = F.when(F.col("_dry"), F.col("_cap")).otherwise(F.col("_w") * (F.col("budget") - used) / open_weight)
        nodes = children.withColumn("_given", given).select(*path, F.col("_given").alias("budget"))
    return _same(supply, nodes, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str | None, float]],
    budget_share: float = 0.5,
    max_epochs: int = 1,
    seed: int = 0,
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Select documents so that token shares follow the weights.

    The budget is ``budget_share`` of all tokens.  Returns the selected rows
    with ``tokens`` and ``epochs``, how often each is read.  A leaf never gets
    more than its budget, so it may stay below it by less than one document.  A
    null in a level forms a group of its own, named '' in the weights.  Input
    columns called tokens or epochs are replaced; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    counted = docs.drop("tokens", "epochs").withColumn("tokens", estimated_tokens(text))
    supply = counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(supply, levels, weights, total * budget_share, max_epochs)
    full = F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(max_epochs))
    plan = plan.select(
        *levels, full.alias("_full"), F.floor(F.col("budget") - full * F.col("tokens")).alias("_rest")
    ).where("_full > 0 OR _rest > 0").checkpoint()

    order = F.xxhash64(F.lit(seed), F.col("_full"), F.col(row_id))
    placed = _same(counted, plan, levels).withColumn("_order", order)
    placed = placed.withColumn("_range", F.shiftrightunsigned("_order", 64 - (ORDER_RANGES.bit_length() - 1)))

    ranges = placed.groupBy(*levels, "_rest", "_range").agg(F.sum("tokens").alias("_sum"))
    so_far = Window.partitionBy(*levels).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(so_far), F.lit(0)))
        .where("_before <= _rest AND _before + _sum > _rest")
        .select(*levels, F.col("_range").alias("_cut"), "_before")
        .checkpoint()
    )
    # Without a cut the whole last epoch fits.
    placed = _same(placed, cuts, levels, "left").withColumn("_cut", F.coalesce("_cut", F.lit(ORDER_RANGES)))
    clear = placed.where("_range <> _cut").withColumn("_more", (F.col("_range") < F.col("_cut")).cast("int"))
    running = Window.partitionBy(*levels).orderBy("_order", row_id).rowsBetween(Window.unboundedPreceding, 0)
    edge = placed.where("_range = _cut").withColumn(
        "_more", (F.col("_before") + F.sum("tokens").over(running) <= F.col("_rest")).cast("int")
    )
    chosen = clear.unionByName(edge).withColumn("epochs", (F.col("_full") + F.col("_more")).cast("int"))
    return chosen.where("epochs > 0").select(*counted.columns, "epochs")
