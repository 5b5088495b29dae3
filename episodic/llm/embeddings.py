"""Exact near-duplicate search over embeddings by cover-tree dual traversal.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``.  A cover tree nests centres in levels whose radii halve; every
node knows how far its members really reach.  Two nodes whose centres are
further apart than that distance plus both reaches hold no linked pair and are
pruned; the others are split one level down and compared again, until few
members are left and their cosines are computed in double precision.

The upper levels are shared by the cluster: centres chosen from a bounded sample
cut the vectors into cells, and pairs of cells are pruned by their reaches.
Cells are cut into blocks of bounded size.  One task for each block grows its next
level, and each surviving pair of blocks is a task that traverses both blocks'
nodes, growing deeper levels where it has to.  Tasks return a count for
each vector and a spanning forest, not pairs, so a group of thousands of near
copies stays linear in size.

Equal vectors are compared once and counted as often as they occur.  A vector
that is null, zero, or holds a null or non-finite component links with nothing,
nor do vectors of different lengths link.  Rows that repeat an identifier count
as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.components import join_roots
from episodic.llm.storage import saved
from episodic.operators.components import connected_components

#: Distinct vectors in one block of a cell.
BLOCK = 4096
#: Vectors sampled for the shared upper levels, and cells made from them at most.
SAMPLE, CELLS = 2000, 64
#: Radius of the first level that blocks grow.
RADIUS = 0.5
#: Node pairs with at most so many member pairs are compared at once.
_FEW = 1 << 14
#: Room for rounding in bounds; cosines themselves decide links.
_SLACK = 1e-9


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, made in one matrix to save memory; the
    square root's argument is cut at 0."""
    out = a @ b.T
    out *= -2.0
    out += 2.0
    np.maximum(out, 0.0, out=out)
    return np.sqrt(out, out=out)


def cover(unit: np.ndarray, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, float]]:
    """Nodes (centre, members, reach) such that every member is within
    ``radius`` of its centre and centres are further apart than that."""
    near = _distances(unit[members], unit[members]) if len(members) <= BLOCK else None
    centre_of = np.full(len(members), -1)
    reach_of = np.zeros(len(members))
    for i in range(len(members)):
        if centre_of[i] < 0:
            row = near[i] if near is not None else _distances(unit[members[i : i + 1]], unit[members])[0]
            taken = (row <= radius) & (centre_of < 0)
            taken[i] = True
            centre_of[taken] = i
            reach_of[taken] = row[taken]
            reach_of[i] = 0.0
    order = np.argsort(centre_of, kind="stable")
    cuts = np.flatnonzero(np.diff(centre_of[order])) + 1
    return [(int(members[centre_of[part[0]]]), members[part], float(reach_of[part].max())) for part in np.split(order, cuts)]


class DualTraversal:
    """Links among the rows of ``unit``; ``copies`` says how often each occurs."""

    def __init__(self, unit: np.ndarray, copies: np.ndarray, cosine: float):
        self.unit, self.copies, self.cosine = unit, copies, cosine
        self.coarse = unit.astype(np.float32)  # for bounds only
        self.apart = float(np.sqrt(2.0 - 2.0 * cosine)) + _SLACK
        self.links = np.zeros(len(unit), np.int64)
        self.root = np.arange(len(unit))
        self.nodes: dict[tuple[int, int, float], list[tuple[int, np.ndarray, float]]] = {}

    def know(self, members: np.ndarray, names: np.ndarray, centre: np.ndarray, reach: np.ndarray) -> None:
        """Take over the nodes that were grown for ``members`` already."""
        if len(members):
            order = members[np.lexsort((names[members] != centre[members], centre[members]))]  # centres first
            nodes = np.split(order, np.flatnonzero(np.diff(centre[order])) + 1)
            self.nodes[(int(members[0]), len(members), RADIUS)] = [(int(x[0]), x, float(reach[x[0]])) for x in nodes]

    def split(self, members: np.ndarray, radius: float) -> list[tuple[int, np.ndarray, float]]:
        key = (int(members[0]), len(members), radius)
        if key not in self.nodes:
            self.nodes[key] = cover(self.unit, members, radius)
        return self.nodes[key]

    def near(self, left: list, right: list) -> Iterator[tuple[int, int]]:
        """Pairs of nodes that may hold linked members.  Single precision finds
        them, with room for its rounding."""
        reach_a, reach_b = (np.array([x[2] for x in nodes]) for nodes in (left, right))
        a, b = (self.coarse[[x[0] for x in nodes]] for nodes in (left, right))
        furthest = 1.0 - (self.apart + reach_a + reach_b.max()) ** 2 / 2 - 1e-5
        for start in range(0, len(left), 1024):  # bounds the matrix of cosines
            cosines = a[start : start + 1024] @ b.T
            i, j = np.nonzero(cosines >= furthest[start : start + 1024, None].astype(np.float32))
            away = np.sqrt(np.maximum(2.0 - 2.0 * cosines[i, j].astype(np.float64), 0.0))
            kept = away <= self.apart + reach_a[i + start] + reach_b[j] + 2e-3
            yield from zip((i[kept] + start).tolist(), j[kept].tolist(), strict=True)

    def compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        """Count and join the linked pairs of two member lists."""
        if same and len(a) == 1:
            return
        linked = self.unit[a] @ self.unit[b].T >= self.cosine
        if same:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.links[a] += linked @ self.copies[b]
        if not same:
            self.links[b] += self.copies[a] @ linked
        i, j = np.nonzero(linked)
        join_roots(self.root, a[i], b[j])

    def run(self, a: np.ndarray, b: np.ndarray, same: bool, radius: float = RADIUS) -> None:
        """Traverse two nodes' members, split at ``radius``."""
        if len(a) * len(b) <= _FEW or radius < self.apart / 4:
            for start in range(0, len(a), 1024):  # bounds the matrix of cosines
                part = a[start : start + 1024]
                if same:
                    self.compare(part, part, True)
                    self.compare(part, a[start + 1024 :], False)
                else:
                    self.compare(part, b, False)
            return
        left = self.split(a, radius)
        right = left if same else self.split(b, radius)
        for i, j in self.near(left, right):
            if not same or i < j:
                self.run(left[i][1], right[j][1], False, radius / 2)
            elif i == j and len(left[i][1]) > 1:
                self.run(left[i][1], left[i][1], True, radius / 2)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long lists."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled first, so that very large and very small components keep their squares in range.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cells(sample: np.ndarray) -> np.ndarray:
    """Centres of the deepest level of the sample's cover tree that has at most
    ``CELLS`` nodes."""
    centres, radius = sample[:1], 1.0
    while len(sample):
        nodes = cover(sample, np.arange(len(sample)), radius)
        if len(nodes) > CELLS or len(nodes) == len(sample):
            break
        centres, radius = sample[[x[0] for x in nodes]], radius / 2
    return centres


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with a cosine of at
    least ``cosine``), component_id (smallest identifier that links reach) and
    kept (whether that is the vector's own)."""
    vector = F.col(vector_col)
    rows = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
    finite = F.expr(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    )
    usable = F.coalesce(finite, F.lit(False))
    distinct = saved(
        rows.filter(usable)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), "*", F.size("vector").alias("length")),
        "distinct-vectors",
    )

    # Shared upper levels: cells around centres from a bounded sample of the most common length.
    length = distinct.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    picked = distinct.filter(F.col("length") == (length.length if length else 0)).orderBy(F.xxhash64("node")).limit(SAMPLE)
    sample = picked.select("vector").toArrow().column(0).combine_chunks()
    centres = _cells(_matrix(sample)) if len(sample) else np.zeros((0, 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.full(batch.num_rows, -1, np.int32), np.zeros(batch.num_rows)
            usual = np.flatnonzero(batch.column("length").to_numpy() == centres.shape[1])
            if len(usual) and len(centres):
                to = _distances(_matrix(batch.column("vector").take(pa.array(usual))), centres)
                cell[usual], away[usual] = to.argmin(axis=1), to.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    kind = vectors.schema[vector_col].dataType.simpleString()
    ids = vectors.schema[id_col].dataType.simpleString()
    placed = saved(
        distinct.mapInArrow(place, f"node long, vector {kind}, first_id {ids}, copies long, length int, cell int, away double"), "placed-vectors"
    )
    # One row a cell and vector length: its reach and number of blocks.
    reach = placed.groupBy("length", "cell").agg(F.max("away").alias("reach"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).collect()
    apart = float(np.sqrt(2.0 - 2.0 * cosine)) + _SLACK
    between = _distances(centres, centres) if len(centres) else None
    partners = [
        (x.length, x.cell, y.cell, y.blocks)
        for x in reach
        for y in reach
        if x.length == y.length and (x.cell < 0 or between[x.cell, y.cell] <= apart + x.reach + y.reach)
    ]
    spark = vectors.sparkSession
    pairs = spark.createDataFrame(partners, "length int, cell int, other int, other_blocks int")
    blocks = spark.createDataFrame([(x.length, x.cell, x.blocks) for x in reach], "length int, cell int, own_blocks int")
    blocked = placed.join(F.broadcast(blocks), ["length", "cell"]).select(
        "node", "vector", "copies", "length", "cell", F.pmod(F.xxhash64("node"), F.col("own_blocks")).cast("int").alias("block")
    )

    def grow(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, centre, reach = table["node"].to_numpy(), np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows)
        for at, members, far in cover(_matrix(table["vector"].combine_chunks()), np.arange(len(node)), RADIUS):
            centre[members], reach[members] = node[at], far
        return table.append_column("centre", pa.array(centre)).append_column("reach", pa.array(reach))

    grown = saved(
        blocked.groupBy("length", "cell", "block").applyInArrow(
            grow, f"node long, vector {kind}, copies long, length int, cell int, block int, centre long, reach double"
        ),
        "vector-nodes",
    )
    met = (
        grown.join(F.broadcast(pairs), ["length", "cell"])
        .withColumn("other_block", F.explode(F.expr("sequence(0, other_blocks - 1)")))
    )
    mine, theirs = F.struct("cell", "block"), F.struct(F.col("other").alias("cell"), F.col("other_block").alias("block"))
    tasks = met.select("node", "vector", "copies", "length", "centre", "reach", mine.alias("side"), F.least(mine, theirs).alias("low"), F.greatest(mine, theirs).alias("high"))

    def traverse(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        search = DualTraversal(_matrix(table["vector"].combine_chunks()), table["copies"].to_numpy(), cosine)
        low, centre, reach = (table[c].to_numpy() for c in ("is_low", "centre", "reach"))
        a, b = np.flatnonzero(low), np.flatnonzero(~low)
        for members in (a, b):
            search.know(members, node, centre, reach)
        if len(b):
            search.run(a, b, False)
        elif table["alone"][0].as_py():
            search.run(a, a, True)
        found = np.flatnonzero(search.links)
        return pa.table({"node": node[found], "links": search.links[found], "root": node[search.root[found]]})

    found = saved(
        tasks.select("node", "vector", "copies", "length", "centre", "reach", "low", "high", (F.col("side") == F.col("low")).alias("is_low"), (F.col("low") == F.col("high")).alias("alone"))
        .groupBy("length", "low", "high")
        .applyInArrow(traverse, "node long, links long, root long"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = distinct.select("node", "first_id", "copies", "vector").join(links, "node", "left").join(components, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.filter(usable).join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
