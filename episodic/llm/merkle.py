"""Merkle manifest of a table: proof that every document is still what it was.

Each document is a leaf, hashed from chosen columns.  The leaves of one group
(a language, say) form a binary tree in order of their identifiers, and the
groups' roots form another tree above them, whose root stands for the whole
table.  With the root alone and the hashes next to a leaf's way up, one document
can be checked without the others.

The levels are built bottom-up, ``LEVELS`` at a time: a stretch of 1,024
neighbours is one small task, whatever the size of its group.  Every node is
stored with its parent and the hashes beside its way there, so a tree over billions
of leaves is a few steps high.  A recursive query then climbs from all leaves at
once, appending those hashes and folding the leaf's present hash into them.

Odd rows: a null group is a group of its own and comes first.  Null columns hash
differently from empty ones.  Documents with a null or repeated identifier are
leaves too, in order of their hashes.  Of the present rows that share an
identifier, the one with the least hash is checked.  A document that is gone is
not verified.  An empty table has no root and no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episodic.llm.storage import saved

#: Tree levels between a stored node and its stored parent.
LEVELS = 10
#: Name of the tree over the groups' roots; those of groups begin otherwise.
TOP = "*"
_NODE = ("name", "parent", "place", "digest", "beside")


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256, in lowercase hex, of a row's ``columns``: each as its length in
    bytes, a colon and its text, or as a dash if null."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """``leaves``: one row per document, ``nodes``: the levels above, ``root`` in hex."""

    columns: tuple[str, ...]
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _placed(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` under ``order``, from 0, and
    the tree's ``size``.  Sorted partitions are counted, so no task sees a whole tree."""
    # The number that Spark gives a row holds its partition and its place in there.
    rows = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()), "leaves-in-order")
    stretch = rows.groupBy("tree", F.shiftright("place", 33).alias("part")).agg(F.min("place").alias("begins"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretch = stretch.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("begins")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    keyed = rows.withColumn("part", F.shiftright("place", 33))
    return keyed.join(stretch, ["tree", "part"]).withColumn("place", F.col("place") + F.col("shift")).drop("part", "shift")


def _hash(*digests: bytes) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def _stretch(rows: pa.Table, levels: int) -> pa.Table:
    """One stretch of neighbours, so many ``levels`` high, with the hashes beside their way up, and, as a
    further row, what they fold into."""
    rows = rows.sort_by("place")
    size, level = rows["size"][0].as_py(), rows["digest"].to_pylist()
    beside: list[list] = [[] for _ in level]
    for height in range(levels):
        if size <= 1:
            break
        for i, ways in enumerate(beside):
            other = (i >> height) ^ 1
            ways.append(level[other] if other < len(level) else None)
        level = [_hash(*level[i : i + 2]) for i in range(0, len(level), 2)]
        size = (size + 1) // 2
    above = rows.slice(0, 1)
    out = {name: pa.chunked_array([*rows[name].chunks, *above[name].chunks]) for name in rows.column_names}
    out["digest"] = pa.array([*rows["digest"].to_pylist(), level[0]], pa.binary())
    out["place"] = pa.array([*rows["place"].to_pylist(), above["place"][0].as_py() >> levels], pa.int64())
    out["size"] = pa.array([*rows["size"].to_pylist(), size], pa.int64())
    out["beside"] = pa.array([*beside, None], pa.list_(pa.binary()))
    return pa.table(out)


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Stored nodes of all trees, lowest first, and (tree, digest) of the roots.
    ``leaves``: name, tree, place, size, digest and further columns."""
    nodes, roots, step, levels = [], [], 0, LEVELS
    while True:
        schema = T.StructType(list(leaves.schema.fields)).add("beside", T.ArrayType(T.BinaryType()))
        built = saved(leaves.groupBy("tree", F.shiftright("place", levels)).applyInArrow(lambda rows: _stretch(rows, levels), schema), "tree-nodes")
        root = F.concat(F.lit("root of "), F.col("tree"))
        above = F.concat_ws("/", F.lit(str(step + 1)), F.shiftright("place", levels).cast("string"), "tree")
        nodes.append(built.filter("beside is not null").withColumn("parent", F.when(F.col("size") <= 1 << levels, root).otherwise(above)))
        roots.append(built.filter("beside is null and size = 1").select("tree", "digest"))
        step += 1
        name = F.concat_ws("/", F.lit(str(step)), F.col("place").cast("string"), "tree").alias("name")
        leaves = built.filter("beside is null and size > 1").select(name, "tree", "place", "size", "digest")
        if leaves.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return nodes, found


def build_manifest(docs: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id") -> Manifest:
    """Hash every document over ``columns`` and build the trees of all groups and
    the one above.  The manifest's tables lie in the shared checkpoint folder."""
    group = F.col(f"`{group_col}`").cast("string")
    # A null group sorts first, the others by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    rows = saved(docs.select(F.col(f"`{id_col}`").alias("doc_id"), tree.alias("tree"), F.unhex(leaf_digest(columns)).alias("digest")), "leaf-digests")
    levels, roots = _levels(_placed(rows, "doc_id", "digest").withColumn("name", F.lit(None).cast("string")))
    groups = roots.select(F.concat(F.lit("root of "), F.col("tree")).alias("name"), F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest")
    upper, top = _levels(_placed(groups, "group"))
    leaves, *inner = levels
    nodes = upper[0].select(*_NODE)
    for level in [*inner, *upper[1:]]:
        nodes = nodes.union(level.select(*_NODE))
    root = top.first()
    return Manifest(tuple(columns), leaves.select("doc_id", *_NODE[1:]), saved(nodes, "manifest-nodes"), root.digest.hex() if root else None)


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Recursive queries stop at a million rows by default."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _folded(digest: str, node: str) -> str:
    """SQL that folds the hex hash ``digest`` into those beside the way of ``node``."""
    return f"""aggregate({node}.beside, struct({digest} AS digest, {node}.place AS place), (low, other) -> struct(
        sha2(if(low.place % 2 = 0, concat(low.digest, coalesce(lower(hex(other)), '')), concat(lower(hex(other)), low.digest)), 256) AS digest,
        shiftright(low.place, 1) AS place)).digest"""


_CLIMB = f"""
WITH RECURSIVE climb (doc_id, leaf, parent, proof, subroot, folded) AS (
    SELECT doc_id, digest, parent, aggregate(beside, X'', (low, other) -> concat(low, coalesce(other, X''))), CAST(NULL AS BINARY), {_folded("present", "leaves")}
    FROM {{leaves}} AS leaves
    UNION ALL
    SELECT climb.doc_id, climb.leaf, nodes.parent, aggregate(nodes.beside, climb.proof, (low, other) -> concat(low, coalesce(other, X''))),
        if(climb.parent LIKE 'root of %', nodes.digest, climb.subroot), {_folded("climb.folded", "nodes")}
    FROM climb JOIN {{nodes}} AS nodes ON climb.parent = nodes.name
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE parent = 'root of {TOP}'
"""


def verify(manifest: Manifest, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Check the present ``docs`` against a manifest.

    One row per document of the manifest: doc_id, leaf, subroot (its group's
    root), root, proof_sha256 (hash of all hashes beside its way up), folded_root
    (the root that its present content leads to) and whether it is ``verified``.
    """
    spark = docs.sparkSession
    present = docs.select(F.col(f"`{id_col}`").alias("present_id"), leaf_digest(manifest.columns).alias("present"))
    present = saved(present.groupBy("present_id").agg(F.min("present").alias("present")), "present-digests")
    leaves = manifest.leaves.join(present, F.col("doc_id").eqNullSafe(F.col("present_id")), "left").drop("present_id")
    # Upper nodes are a thousandth of the leaves: Spark broadcasts them while they are small.
    with _any_number_of_rows(spark):
        found = saved(spark.sql(_CLIMB, leaves=leaves, nodes=manifest.nodes), "climbed")
    root = F.lit(manifest.root)
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    )
