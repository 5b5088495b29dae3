"""Mixing sources to target weights, in DataFrame operations only.

A budget of tokens is handed down a tree of groups, for instance domain, language,
source.  Siblings share their parent's budget by weight.  A group that has too few
tokens, even when read ``epochs`` times, gives all it has; what is missing is shared
among its siblings first, and reaches the parent's siblings only if all of them
together have too little.

Each leaf then takes whole epochs, and of one more epoch the prefix that fits: the
documents in an order that the seed and the epoch fix.  The end of the prefix is
found from token counts by slices of that order, so no task sorts a whole leaf, and
documents are picked by comparing their place with it: their texts are never
shuffled.

Tokens are runs of characters other than white space.  A null text has none and is
taken with the documents around it.  A null group counts as the empty name, groups
without a stated weight weigh 1, and repeated rows are picked alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from episodic.llm.storage import saved

#: Slices of a leaf's order whose tokens are counted.
SLICES = 4096
_PLACES = 1 << 62


def _place(id_col: str, seed: int, epoch: Column) -> Column:
    """A document's place in the order of an epoch."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col(id_col)), F.lit(_PLACES))


def budgets(supply: DataFrame, levels: list[str], total: float, weights: dict[tuple[str, ...], float]) -> DataFrame:
    """``supply`` (levels, tokens, most) with the tokens that each leaf gives,
    ``budget``: ``total`` handed down the tree as the module describes.
    ``weights`` has groups by their path from the root."""
    handed = supply.select(F.lit(float(total)).alias("budget")).limit(1)
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        stated = [(F.array(*path) == F.array(*[F.lit(x) for x in key]), w) for key, w in weights.items() if len(key) == depth]
        weight = reduce(lambda rest, case: F.when(case[0], F.lit(float(case[1]))).otherwise(rest), stated, F.lit(1.0))
        groups = supply.groupBy(*path).agg(F.sum("most").alias("most")).withColumn("weight", weight)
        groups = groups.join(handed, parent) if parent else groups.crossJoin(F.broadcast(handed))  # one row
        # The share of a weight of 1 is the highest that any group's turn gives, groups
        # that run dry first coming first.
        turn = Window.partitionBy(*parent).orderBy(F.col("most") / F.col("weight"), path[-1])
        spent = F.coalesce(F.sum("most").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(turn.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        groups = groups.withColumn("share", (F.col("budget") - spent) / left)
        share = F.max("share").over(Window.partitionBy(*parent))
        handed = groups.select(*path, F.greatest(F.lit(0.0), F.least(F.col("most"), F.col("weight") * share)).alias("budget"))
    return supply.join(handed, levels)


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    portion: float,
    weights: dict[tuple[str, ...], float] | None = None,
    epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    epoch_col: str | None = "epoch",
) -> DataFrame:
    """``docs`` mixed to ``portion`` times their tokens, one row for each time that a
    document is read: all their columns, and the number of the time (from 0) as
    ``epoch_col``, in place of any column of that name; with None, it is left out."""
    names = [f"level{i}" for i in range(len(levels))]
    group = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in zip(levels.values(), names, strict=True)]
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    sizes = saved(docs.select(F.col(id_col).alias("doc_id"), *group, tokens.alias("tokens")), "mixing-tokens")

    supply = sizes.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn("most", F.col("tokens") * epochs)
    total = supply.agg(F.sum("tokens")).first()[0] or 0.0
    planned = budgets(supply, names, total * portion, weights or {})
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0)).cast("int")
    planned = saved(planned.select(*names, whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "mixing-budgets")

    # Where the prefix of the last, partial epoch ends: first the slice, then the place in it.
    placed = sizes.join(planned, names).withColumn("place", _place("doc_id", seed, F.col("whole"))).withColumn("slice", F.floor(F.col("place") / (_PLACES // SLICES)).cast("int"))
    slices = placed.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    order = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("through", F.sum("tokens").over(order))
    last = slices.filter("through > rest and through - tokens <= rest").select(*names, "slice", (F.col("through") - F.col("tokens")).alias("before"))
    inside = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A document at the end is taken if at least half of it fits.
    taken = F.col("before") + F.sum("tokens").over(inside) - F.col("tokens") / 2 <= F.col("rest")
    ends = (
        placed.join(last, [*names, "slice"])
        .withColumn("taken", taken)
        .groupBy(*names, "slice")
        .agg(F.max(F.when(F.col("taken"), F.col("place") + 1)).alias("end"))
        .select(*names, F.coalesce("end", F.col("slice").cast("long") * (_PLACES // SLICES)).alias("end"))
    )
    everything = F.when(F.col("rest") > 0.5, F.lit(_PLACES)).otherwise(F.lit(0))
    plan = planned.join(ends, names, "left").select(F.struct(*names).alias("leaf"), "whole", F.coalesce("end", everything).alias("end"))
    plan = saved(plan, "mixing-plan")

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct(*group).alias("leaf"), F.col(id_col).alias("id"))
    times = F.col("whole") + F.when(_place("id", seed, F.col("whole")) < F.col("end"), 1).otherwise(0)
    return (
        row.join(plan, "leaf")
        .withColumn("times", times)
        .filter("times > 0")
        .select("row", F.explode(F.expr("sequence(0, times - 1)")).alias("epoch"))
        .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != epoch_col], *([F.col("epoch").alias(epoch_col)] if epoch_col else []))
    )
