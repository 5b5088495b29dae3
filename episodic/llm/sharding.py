"""Balanced shards by k-d tree partitioning, in DataFrame operations only.

A node of the tree holds documents whose metadata lie in one box.  It is split
along the dimension in which it is widest, relative to the whole table, at the
median weighted by bytes, until every leaf holds one shard's share of the bytes.

Medians are found without sorting: a histogram of bytes over the dimension is
refined around the median until the bytes that lie between two cuts no longer
matter.  Only such histograms, a fixed number of rows, reach the driver.  Positions
along a dimension continue with a hash of the text and then of the identifier.
So a value that many documents share (one source may hold a third of them) is
split like any other, while copies of a text stay together unless their group
itself has to be split.

A document's size is its UTF-8 bytes plus 1.  A null text has no bytes, a null
metadata value sorts first, and repeated rows are placed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from episodic.llm.storage import saved

#: Bits of a position: the metadata value, the text's hash, the identifier's hash.
VALUE, TEXT, ID = 30, 20, 10
#: Histogram cells for each refinement (log2); bytes left undecided at a cut, as
#: a share of one shard.
STEP, TOLERANCE = 12, 0.005
#: Rows numbered by one task.
_NUMBERED = 100_000


def _number(column: Column, kind: str) -> Column:
    """A metadata value as a number; text by its first six bytes."""
    if kind == "string":
        return F.conv(F.substring(F.rpad(F.hex(column), 12, "0"), 1, 12), 16, 10).cast("double")
    return column.cast("double")


def kd_tree_shards(docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32 (unsigned), shard (from 0)
    and slot (its number in the shard, without gaps, from 0)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = dict(docs.dtypes)
    axes = [f"axis{i}" for i in range(len(dimensions))]
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            (F.pmod(F.xxhash64(text), F.lit(1 << TEXT)) * (1 << ID) + F.pmod(F.xxhash64(id_col), F.lit(1 << ID))).alias("tie"),
            *[_number(F.col(c), kinds[c]).alias(axis) for c, axis in zip(dimensions, axes, strict=True)],
        ),
        "shard-sizes",
    )
    whole = rows.agg(F.count("*").alias("rows"), *[f(a).alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max))]).first()

    def position(axis: str) -> Column:
        low, high = whole[f"low_{axis}"], whole[f"high_{axis}"]
        reach = (high - low) if low is not None and high > low else 1.0
        value = F.floor((F.col(axis) - F.lit(low or 0.0)) / reach * ((1 << VALUE) - 1)).cast("long")
        return F.coalesce(value, F.lit(0)) * (1 << (TEXT + ID)) + F.col("tie")

    rows = saved(rows.select("doc_id", "size", "text_crc32", *[position(a).alias(a) for a in axes]), "shard-positions")

    cuts: dict[int, tuple[str, int]] = {}  # node: axis and first position of its upper child; the children of n are 2n and 2n + 1

    def node(n: int = 1) -> Column:
        """The leaf of the tree grown so far that a row belongs to."""
        if n not in cuts:
            return F.lit(n)
        axis, cut = cuts[n]
        return F.when(F.col(axis) < cut, node(2 * n)).otherwise(node(2 * n + 1))

    leaves = {1: shards}  # how many shards each leaf will hold
    while open_nodes := {n: k for n, k in leaves.items() if k > 1}:
        boxes = rows.withColumn("node", node()).groupBy("node").agg(
            F.sum("size").alias("size"), *[(F.max(a) - F.min(a)).alias(a) for a in axes]
        )
        found = {r.node: r for r in boxes.collect() if r.node in open_nodes}
        search = {}  # node: axis, first position and width (log2) of the searched stretch, bytes wanted below the cut
        for n, k in open_nodes.items():
            axis = max(axes, key=lambda a: found[n][a]) if n in found else axes[0]
            wanted = found[n].size * (k // 2) / k if n in found else 0
            search[n] = [axis, 0, VALUE + TEXT + ID, wanted]
        undecided = {n for n in search if n in found}
        for n in search.keys() - undecided:
            cuts[n] = (search[n][0], 0)
        # All medians of a level are searched together.
        while undecided:
            cell = F.coalesce(*[
                F.when(F.col("node") == n, F.shiftright(F.col(axis) - F.lit(start), max(0, width - STEP)))
                for n, (axis, start, width, _) in search.items() if n in undecided
            ])
            counted = rows.withColumn("node", node()).withColumn("cell", cell)
            histogram = counted.filter(F.col("cell").between(0, (1 << STEP) - 1)).groupBy("node", "cell").agg(F.sum("size").alias("size")).collect()
            for n in list(undecided):
                axis, start, width, wanted = search[n]
                step, below = max(0, width - STEP), 0
                for _, position_in, size in sorted(r for r in histogram if r.node == n):
                    if below + size >= wanted:
                        break
                    below += size
                edge = start + (position_in << step)
                share = found[n].size / open_nodes[n]
                if step == 0 or size <= TOLERANCE * share:
                    above = below + size - wanted < wanted - below  # the nearer side of the last stretch
                    cuts[n] = (axis, edge + (1 << step) if above else edge)
                    undecided.remove(n)
                else:
                    search[n] = [axis, edge, step, wanted - below]
        leaves = {m: k for n, all_k in leaves.items() for m, k in ([(2 * n, all_k // 2), (2 * n + 1, all_k - all_k // 2)] if n in cuts else [(n, all_k)])}

    order = {n: i for i, n in enumerate(sorted(leaves, key=lambda n: f"{n:b}"))}
    shard = F.element_at(F.create_map(*[F.lit(x).cast("int") for pair in order.items() for x in pair]), node().cast("int"))
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))

    # Slots: each task numbers a bounded part of a shard, after the parts before it.
    parts = max(1, -(-whole.rows // (shards * _NUMBERED)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    sizes = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("number", inside).join(offsets, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
