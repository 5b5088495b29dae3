"""Text quality by hashed word n-grams and logistic regression.

Features are single tokens and pairs of neighbours, hashed into a fixed number of
weights; a document's score is the logistic function of the sparse dot product
of its relative n-gram frequencies with the weights.  A token is a run of letters
and digits or a run of other signs, so decoration and separators are words too.
A token that repeats the one before counts as one shared "again" token, whatever
it says, so stuck text is recognised in any language.

The weights are trained with follow-the-regularised-leader updates, one document
after the other, on a bounded sample of labelled documents.  They have a fixed
size, so they can be sent to every task.

A null text counts as empty; texts without tokens are scored by the bias alone.
Documents whose label is null or missing are scored but not learned from.
Without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.arrow_text import SpanHasher, flat_text, row_blocks, scramble, word_spans

#: log2 of the number of weights; the last weight is the bias.
BITS = 18
#: Labelled documents that are learned from at most, and updates made (whole
#: passes over the sample until there are so many).
SAMPLE, UPDATES = 12_000, 30_000
#: FTRL settings: learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-4
_BLOCK = 4 << 20
_AGAIN = np.uint64(0x5851F42D4C957F2D)

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
#: 0: white space and control characters, 1: letters and digits, 2: other signs.
CLASSES = np.where(_BYTES <= 0x20, 0, np.where(_LETTERS, 1, 2)).astype(np.int8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams of all rows, and where each row begins.
    A row of n tokens has n single tokens followed by n - 1 pairs and one pair
    with the row's end."""
    text, bounds = flat_text(column)
    starts, ends, first = word_spans(text, bounds, CLASSES)
    token = SpanHasher(text, _BYTES)(starts, ends)
    last = np.zeros(len(token), bool)
    last[first[1:][first[1:] > first[:-1]] - 1] = True
    again = np.zeros(len(token), bool)
    again[1:] = (token[1:] == token[:-1]) & ~last[:-1]
    # Words followed by the same sign each time ("so, so, so,") repeat at a distance of two.
    again[2:] |= (token[2:] == token[:-2]) & ~last[1:-1] & ~last[:-2]
    token[again] = _AGAIN
    following = np.where(last, np.uint64(1), np.roll(token, -1))
    pair = scramble(token * np.uint64(3) + following)
    grams = np.stack([token, pair], axis=1).ravel() >> np.uint64(64 - BITS)
    return grams.astype(np.int32), 2 * first


def dot_products(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """Bias plus mean weight of each row's n-grams."""
    out = []
    for block in row_blocks(column, _BLOCK):
        grams, bounds = features(block)
        sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
        sizes = np.diff(bounds)
        out.append(weights[-1] + (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1))
    return np.concatenate(out) if out else np.zeros(0)


def train(column: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over the rows."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    rows = []
    for block in row_blocks(column, _BLOCK):
        grams, bounds = features(block)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            at, counts = np.unique(grams[a:b], return_counts=True)
            rows.append((np.append(at, 1 << BITS), np.append(counts / max(b - a, 1), 1.0)))
    weigh = lambda z, n: np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    for _ in range(-(-UPDATES // max(len(rows), 1))):
        for (at, x), label in zip(rows, labels, strict=True):
            w = weigh(z[at], n[at])
            g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weigh(z, n)


def known_labels(labels: DataFrame, label: str, usable: Column, id_col: str) -> DataFrame:
    """(labelled_id, label) of every label of 0 or 1.  Repeated labels count once."""
    known = labels.filter(F.col(label).isin(0, 1) & usable)
    return known.groupBy(F.col(id_col).alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))


def with_labels(docs: DataFrame, known: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, label) of the documents that ``known`` labels."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.join(known, F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, id_col: str, text_col: str) -> DataFrame:
    """The same of at most ``most`` documents with a label of 0 or 1, picked and
    ordered by a hash of their identifier."""
    picked = known_labels(labels, label, usable, id_col).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    return with_labels(docs, F.broadcast(picked), id_col, text_col)


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the chance that its label is 1.
    ``usable`` tells which rows of ``labels`` may be learned from."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [x for x in batches if x.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches)
            order = np.argsort(scramble(np.arange(rows.num_rows, dtype=np.uint64)), kind="stable")
            rows = rows.take(pa.array(order)).combine_chunks()
            found = train(rows["text"].combine_chunks(), rows["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["weights"])

    ids = docs.schema[id_col].dataType.simpleString()
    sample = labelled_sample(docs, labels, label, usable, SAMPLE, id_col, text_col)
    # One bounded sample, one task: the updates depend on each other.
    learned = sample.repartitionByRange(1, "doc_id").sortWithinPartitions("doc_id").mapInArrow(fit, "weights binary").first()
    weights = np.frombuffer(learned.weights) if learned else np.zeros((1 << BITS) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logit = np.clip(dot_products(shared.value, batch.column(1)), -35, 35)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1.0 / (1.0 + np.exp(-logit)))], names=["doc_id", "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"doc_id {ids}, score double")
