"""Exact deduplication by content sort.

Documents are range-partitioned and sorted by their normalised text, with
splitters that Spark samples from the data, so equal texts become neighbours.
One pass over each sorted partition compares every text in full with the one
before it.  A group of copies may fill many partitions: only the partitions'
edges are then stitched together.

The sort key is the first bytes of the normalised text followed by its
SHA-256, which orders equal texts together like the whole text would but keeps
the sampled splitters small.  Within a group the document that stays sorts
first: most code points in the original text, then the smallest identifier.

A null text counts as empty, and all empty texts are equal.  Rows that repeat an
identifier are rows of their own; of equal ones a single row stays.  A null
identifier sorts last, and a group of nothing else has a null ``keep_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from episodic.llm.storage import saved

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _sorted(docs: DataFrame, id_col: str, text_col: str, whole: bool = False) -> DataFrame:
    """(doc_id, text_sha256, normalised) in content order; with ``whole`` also the
    document itself as a struct ``row``, which then carries the only copy of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    bare = F.translate(text, WHITE_SPACE, "")
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        row if whole else text.alias("text"),
        F.substring(bare, 1, 16).alias("head"),
        F.sha2(bare, 256).alias("text_sha256"),
        (-F.char_length(text)).alias("shortness"),
    )
    order = ["head", "text_sha256", "shortness", F.col("doc_id").asc_nulls_last()]
    return (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("normalised", F.translate(F.coalesce(F.col("row").getField(text_col), F.lit("")) if whole else "text", WHITE_SPACE, ""))
        .drop("head", "shortness", "text")
    )


def _with_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch without its text, and which rows equal the row before."""
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = batch.column("normalised")
        same = np.zeros(batch.num_rows, bool)
        same[0] = last is not None and text[0].as_py() == last
        same[1:] = pc.equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        last = text[len(text) - 1].as_py()
        yield batch.drop_columns(["normalised"]), same


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition with the size and first identifier of their
    run of equal texts.  Only identifiers of a run that is still open are held."""
    part, number, held = TaskContext.get().partitionId(), 0, []

    def closed(rows: list[pa.RecordBatch], starts: np.ndarray, last: bool) -> pa.RecordBatch:
        nonlocal number
        rows = pa.Table.from_batches(rows).combine_chunks()
        sizes = np.diff(np.append(starts, rows.num_rows))
        run = np.repeat(np.arange(len(starts)), sizes)
        head = np.zeros(rows.num_rows, bool)
        head[starts] = True
        edge = np.full(rows.num_rows, last)
        if number == 0:
            edge[: sizes[0]] = True
        out = pa.RecordBatch.from_pydict(
            {
                "doc_id": rows["doc_id"].combine_chunks(),
                "text_sha256": rows["text_sha256"].combine_chunks(),
                "keep_id": rows["doc_id"].take(pa.array(starts[run])).combine_chunks(),
                "group_size": pa.array(sizes[run]),
                "kept": pa.array(head),
                "part": pa.array(np.full(rows.num_rows, part, np.int32)),
                "run": pa.array(run + number),
                "edge": pa.array(edge),
            }
        )
        number += len(starts)
        return out

    for rows, same in _with_repeats(batches):
        starts = np.flatnonzero(~same)
        if not len(starts):
            held.append(rows)
            continue
        if held:
            yield closed([*held, rows.slice(0, starts[0])], np.zeros(1, np.int64), False)
        if starts[-1] > starts[0]:
            yield closed([rows.slice(starts[0], starts[-1] - starts[0])], starts[:-1] - starts[0], False)
        held = [rows.slice(starts[-1])]
    if held:
        yield closed(held, np.zeros(1, np.int64), True)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id (the document of its group that
    stays), group_size, kept and the normalised text's SHA-256."""
    ids = docs.schema[id_col].dataType.simpleString()
    rows = saved(
        _sorted(docs, id_col, text_col).mapInArrow(
            _runs,
            f"doc_id {ids}, text_sha256 string, keep_id {ids}, group_size long, kept boolean, part int, run long, edge boolean",
        ),
        "content-runs",
    )
    # At most two runs a partition touch its edges; those of one text are one group.
    edges = rows.filter("edge and kept").select("part", "run", "text_sha256", "keep_id", "group_size")
    group = Window.partitionBy("text_sha256")
    stitched = edges.select(
        F.col("part").alias("edge_part"),
        F.col("run").alias("edge_run"),
        F.sum("group_size").over(group).alias("whole_size"),
        F.first("keep_id").over(group.orderBy("part")).alias("first_id"),
        (F.row_number().over(group.orderBy("part")) == 1).alias("begins"),
    )
    joined = rows.join(F.broadcast(stitched), F.expr("edge and part = edge_part and run = edge_run"), "left")
    return joined.select(
        "doc_id",
        F.when(F.col("begins").isNull(), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("begins", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every run of equal texts, whole."""
    part, first = TaskContext.get().partitionId(), True
    for rows, same in _with_repeats(batches):
        heads = rows.filter(pa.array(~same))
        if heads.num_rows:
            opens = np.zeros(heads.num_rows, bool)
            opens[0], first = first, False
            yield pa.RecordBatch.from_arrays(
                [heads.column("row"), heads.column("text_sha256"), pa.array(np.full(heads.num_rows, part, np.int32)), pa.array(opens)],
                names=["row", "text_sha256", "part", "opens"],
            )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    schema = T.StructType().add("row", T.StructType(docs.schema.fields)).add("text_sha256", "string")
    heads = saved(
        _sorted(docs, id_col, text_col, whole=True).drop("doc_id").mapInArrow(_heads, schema.add("part", "integer").add("opens", "boolean")),
        "content-heads",
    )
    # A partition's first text may have begun in an earlier partition (one row a partition).
    opening = heads.filter("opens").select("text_sha256").distinct()
    begins = (
        heads.select("text_sha256", "part")
        .join(F.broadcast(opening), "text_sha256")
        .groupBy(F.col("text_sha256").alias("opening_sha256"))
        .agg(F.min("part").alias("begin"))
    )
    return (
        heads.join(F.broadcast(begins), F.col("text_sha256") == F.col("opening_sha256"), "left")
        .filter("begin is null or part = begin")
        .select("row.*")
    )
