"""Near-duplicate documents by SimHash and pivot distance tables.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of
its word shingles.  Documents are linked when their fingerprints differ in few
bits, and a group is everything that links connect.

Pairs are found among distinct fingerprints.  For every block of candidates the
Hamming distances to many reference fingerprints (pivots) are computed once; by
the triangle inequality two fingerprints within ``most_bits`` of each other have
distances to any pivot that differ by at most ``most_bits``.  Candidates are
sorted by their distance to the first pivot and compared only while that holds,
the other pivots discard nearly all of the rest, and the survivors' bits are
counted.

A distance table alone would have to see every pair.  So candidates are first
brought together by segments of the fingerprint: with ``most_bits + 2`` segments
any linked pair agrees on two of them at least, hence meets in one group, and no
link is lost.  A group too large for one task is cut into chunks that are
compared two by two.  Tasks return a spanning forest, not all pairs, so a large
group of near copies stays linear in size.

A text without words has fingerprint zero and is linked like any other; null
counts as empty.  Rows that repeat an identifier are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.components import join_roots
from episodic.llm.storage import saved
from episodic.operators.components import connected_components

HASH_SEED = 42
PIVOTS = np.random.RandomState(64).randint(0, 2**64, 24, np.uint64)
#: Rows of one segment group that a task compares among themselves.
CHUNK = 16_384
#: Shingles whose bits are counted at a time.
_SHINGLES = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the ``shingle``-word sequences of ``text``, A-Z in
    lower case, words split at ASCII white space, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for start in range(0, n, _SHINGLES):
        part = range(start, min(n, start + _SHINGLES))
        hashes = b"".join([digest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in part])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {ids}, fingerprint long")


def _close_pairs(prints: np.ndarray, group: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs within ``most_bits``, for rows sorted by group and by
    distance to the first pivot."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    left, step = np.arange(len(prints) - 1), 1
    while len(left):
        right = left + step
        # Beyond the first row that leaves the group or the pivot's range, no later one returns.
        near = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= most_bits)
        left = left[near]
        a, b = left, left + step
        for first in range(1, len(PIVOTS), 6):
            coordinates = slice(first, first + 6)
            fits = (np.abs(table[a, coordinates] - table[b, coordinates]) <= most_bits).all(axis=1)
            a, b = a[fits], b[fits]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= most_bits
        if linked.any():
            yield a[linked], b[linked]
        step += 1
        left = left[left + step < len(prints)]


def _forest(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect what close pairs connect inside each group.
    Groups are whole and adjacent in a partition, but may span batches."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        columns = [rows[c].to_numpy() for c in ("segments", "value", "task")]
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        changes = np.any([x[1:] != x[:-1] for x in columns], axis=0)
        group = np.concatenate([[0], np.cumsum(changes)])
        root = np.arange(len(prints))
        for a, b in _close_pairs(prints, group, most_bits):
            join_roots(root, a, b)
        other = np.flatnonzero(root != np.arange(len(root)))
        signed = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[other]), pa.array(signed[root[other]])], names=["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows
        keys = [rows[c].to_numpy() for c in ("segments", "value", "task")]
        open_group = np.all([x == x[-1] for x in keys], axis=0)
        begin = int(np.argmax(open_group))  # sorted, so the last group is one stretch at the end
        if begin:
            yield links(rows.slice(0, begin))
        held = rows.slice(begin)
    if held:
        yield links(held)


def linked_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints.fingerprint`` that
    connect the same groups as all pairs within ``most_bits`` do."""
    edges = np.linspace(0, 64, most_bits + 3).round().astype(int).tolist()
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.struct(F.lit(i).cast("short").alias("segments"), F.col("fingerprint").bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("value")) for i, (a, b) in enumerate(combinations(masks, 2))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    # Groups beyond one chunk: each row goes to every pair of chunks that its own chunk is in.
    large = keyed.groupBy("segments", "value").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")).filter("chunks > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    task = F.expr("explode(if(chunks is null, array(0), transform(sequence(0, chunks - 1), j -> least(j, own) * chunks + greatest(j, own))))")
    dealt = keyed.join(large, ["segments", "value"], "left").withColumn("own", own).select("segments", "value", "fingerprint", task.alias("task"))
    first_pivot = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(PIVOTS[:1].view(np.int64)[0])).cast("long")))
    ordered = dealt.repartition("segments", "value", "task").sortWithinPartitions("segments", "value", "task", first_pivot)
    return ordered.mapInArrow(lambda batches: _forest(batches, most_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, most_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest identifier that links of at most ``most_bits``
    differing bits reach, its own included."""
    rows = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(linked_fingerprints(distinct, most_bits))
    named = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = saved(named, "fingerprint-components")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        rows.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle: int, most_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose identifier is the smallest
    of their group.  Rows without an identifier stay."""
    groups = near_duplicates(docs, shingle, most_bits, id_col, text_col)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
