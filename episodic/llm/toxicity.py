"""Toxic spans by a linear-chain conditional random field.

Every word of a text is tagged as toxic or not.  A word's evidence is a sum of
weights for the word itself and for its beginnings, so inflected forms are
recognised, and of one weight that all known toxic forms share; transition weights
tie neighbouring tags.  Forward-backward gives each
word's marginal probability.  A document's score is the highest marginal, and its
offending offsets are the words whose marginal reaches one half.

Labels exist for whole documents only, so the training words are labelled first:
a word form counts as toxic if nearly all documents with it are toxic, which is
hardly ever chance given how many forms there are, and if it stands in many
different contexts.  The last condition keeps out words of passages that are merely
copied a lot.  Forms are counted over ``COUNTED`` labelled documents of either kind,
enough for rare words and languages; fewer are all counted.

The weights are fitted on a bounded sample of labelled documents in one task.  A
toxic form that the sample lacks has the shared weight.  The model has the size of
the toxic vocabulary and is sent to every task.

A null text counts as empty; texts without words score 0.  Documents whose label
is null or missing are scored but not learned from; without toxic labels every
score is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.arrow_text import SpanHasher, flat_text, row_blocks, word_spans
from episodic.llm.quality import CLASSES, known_labels, with_labels
from episodic.llm.storage import saved

#: Labelled documents of either kind whose word forms are counted, about, if there are more.
COUNTED = 20_000
#: Labelled documents of either kind that the weights are fitted on at most.
SAMPLE = 1500
#: A word's evidence: its first bytes, so many of them; the last is the whole word.
BEGINNINGS = (4, 5, 6, 1 << 30)
#: Accepted share of forms that qualify by accident.
CHANCE = 0.01
ROUNDS, STEP, PENALTY = 100, 0.15, 1e-3
#: Messages along a chain forget what is further away than this many words, to
#: within rounding; longer stretches of unknown words all sound the same.
MARGIN = 32
_BLOCK = 2 << 20

_WORDS = np.where(CLASSES == 1, 1, 0).astype(np.int8)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def words(column: pa.Array):
    """(hashes of each word's beginnings [words x kinds], starts, ends, number of
    each row's first word, row bounds)."""
    text, bounds = flat_text(column)
    starts, ends, first = word_spans(text, bounds, _WORDS)
    hasher = SpanHasher(text, _LOWER)
    kinds = [hasher(starts, np.minimum(starts + n, ends)) for n in BEGINNINGS]
    # A word no longer than a beginning is that beginning: told apart by the kind.
    forms = np.stack([h ^ np.uint64(i) for i, h in enumerate(kinds)], axis=1)
    return forms, starts, ends, first, bounds


class FormTable:
    """Numbers of known forms by their 64-bit hash, without false hits."""

    def __init__(self, forms: np.ndarray):
        self.forms = np.sort(forms)
        self.bits = max(12, int(len(forms)).bit_length() + 6)
        self.slots = np.zeros(1 << self.bits, bool)
        self.slots[self.forms >> np.uint64(64 - self.bits)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The form's number, or the number of forms where it is unknown."""
        flat = hashes.ravel()
        found = np.full(len(flat), len(self.forms), np.int64)
        likely = np.flatnonzero(self.slots[flat >> np.uint64(64 - self.bits)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.forms, flat[likely]), len(self.forms) - 1)
            hit = self.forms[at] == flat[likely]
            found[likely[hit]] = at[hit]
        return found.reshape(hashes.shape)

    def any(self, hashes: np.ndarray) -> np.ndarray:
        """Whether any form of each word is known."""
        return (self(hashes) < len(self.forms)).any(axis=1)


def _pass_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log-odds of the next tag that a tag's log-odds ``odds`` imply under the
    transition scores ``stay`` (score of [tag, next tag])."""
    return np.logaddexp(odds + stay[1, 1], stay[0, 1]) - np.logaddexp(odds + stay[1, 0], stay[0, 0])


def _settled(bias: float, stay: np.ndarray) -> float:
    """What a word hears from a long stretch of unknown words."""
    heard = 0.0
    for _ in range(200):
        heard = _pass_on(bias + heard, stay)
    return float(heard)


def marginals(evidence: np.ndarray, first: np.ndarray, bias: float, stay: np.ndarray):
    """Forward-backward over many chains at once, unknown words around each.
    Returns every word's log-odds of being toxic, and what it hears from the
    words before and after it."""
    before, after = np.full(len(evidence), _settled(bias, stay)), np.full(len(evidence), _settled(bias, stay.T))
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")  # longest first, so that chains still going are a prefix
    begins, lasts, sizes = first[:-1][order], first[1:][order] - 1, sizes[order]
    for step in range(1, int(sizes[0]) if len(sizes) else 0):
        rows = int(np.searchsorted(-sizes, -step, side="left"))
        at = begins[:rows] + step
        before[at] = _pass_on(evidence[at - 1] + before[at - 1], stay)
        at = lasts[:rows] - step
        after[at] = _pass_on(evidence[at + 1] + after[at + 1], stay.T)
    return evidence + before + after, before, after


def windows(known: np.ndarray, first: np.ndarray, margin: int) -> tuple[np.ndarray, np.ndarray]:
    """Words within ``margin`` words of a known one in their row, and where each
    unbroken stretch of them begins (one more entry than stretches)."""
    seen = np.concatenate([[0], np.cumsum(known)])
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    word = np.arange(len(known))
    near = np.flatnonzero(seen[np.minimum(word + margin + 1, first[row + 1])] > seen[np.maximum(word - margin, first[row])])
    starts = np.ones(len(near), bool)
    starts[1:] = (np.diff(near) > 1) | (row[near[1:]] != row[near[:-1]])
    return near, np.append(np.flatnonzero(starts), len(near))


def _form_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, label): in how many toxic and clean texts each form stands,
    for every block of text; the null form stands in all."""
    for batch in batches:
        start = 0
        for block in row_blocks(batch.column(0), _BLOCK):
            toxic = batch.column(1).slice(start, len(block)).to_numpy() == 1
            start += len(block)
            forms, _, _, first, _ = words(block)
            form, number = np.unique(forms, return_inverse=True)
            row = np.repeat(np.arange(len(block)), np.diff(first))
            seen = np.unique((row[:, None] * len(form) + number.reshape(forms.shape)).ravel())
            row, number = np.divmod(seen, max(len(form), 1))
            bad, every = np.bincount(number[toxic[row]], minlength=len(form)), np.bincount(number, minlength=len(form))
            all_texts = np.arange(len(form) + 1) == len(form)
            columns = [pa.array(np.append(form, np.uint64(0)).view(np.int64), mask=all_texts), pa.array(np.append(bad, toxic.sum())), pa.array(np.append(every - bad, (~toxic).sum()))]
            yield pa.RecordBatch.from_arrays(columns, names=["form", "toxic", "clean"])


def _least_surprise(found: dict[int, int], forms: int) -> float:
    """The least surprise at which chance explains no more than the accepted share
    of the forms that reach it (Benjamini-Hochberg).  ``found`` has the number of
    candidates by whole surprise, out of ``forms``."""
    able = [s for s in found if forms * np.exp(-s) <= CHANCE * sum(n for other, n in found.items() if other >= s)]
    return float(min(able, default=np.inf))


def toxic_forms(texts: DataFrame, toxic: DataFrame) -> np.ndarray:
    """Forms that mark toxic texts; see the module's description.  ``texts`` has
    distinct texts with a label of 0 or 1, ``toxic`` those with 1."""
    counts = texts.mapInArrow(_form_counts, "form long, toxic long, clean long").groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = saved(counts.filter("toxic > 0"), "word-forms")
    total = counts.filter("form is null").first()
    if not total or not total.clean:
        return np.zeros(0, np.uint64)
    # Chance that a form's texts are toxic ones as often as they are (Chernoff bound).
    base = total.toxic / (total.toxic + total.clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    surprise = (F.col("toxic") + F.col("clean")) * (share * F.log(share / base) + rest)
    able = counts.filter(F.col("form").isNotNull() & (F.col("toxic") >= 3) & (share > 0.9)).withColumn("surprise", surprise)
    found = able.groupBy(F.least(F.floor("surprise"), F.lit(100)).alias("s")).count().collect()
    least = _least_surprise({r["s"]: r["count"] for r in found}, counts.count() - 1)
    able = able.filter(F.col("surprise") >= least)
    shared = texts.sparkSession.sparkContext.broadcast(np.array([r.form for r in able.select("form").collect()], np.int64).view(np.uint64))
    if not len(shared.value):
        return shared.value

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FormTable(shared.value)
        for batch in batches:
            for block in row_blocks(batch.column(0), _BLOCK):
                forms = words(block)[0]
                around = np.roll(forms[:, -1], -1) * np.uint64(3) + np.roll(forms[:, -1], 1)
                word, kind = np.nonzero(table(forms) < len(table.forms))
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (forms[word, kind], around[word])], names=["form", "context"])

    around = toxic.select("text").mapInArrow(contexts, "form long, context long").groupBy("form").agg(F.count_distinct("context").alias("contexts"))
    picked = able.join(around, "form").filter(F.col("contexts") >= F.greatest(F.col("toxic") / 3, F.lit(least / -np.log(base))))
    return np.array([r.form for r in picked.select("form").collect()], np.int64).view(np.uint64)


def train(texts: pa.Array, toxic: np.ndarray, marks: np.ndarray) -> dict | None:
    """The model learned from whole labelled texts and the toxic forms ``marks``,
    or None without evidence."""
    parts = {1: [], 0: []}
    for kind in parts:
        for block in row_blocks(texts.filter(pa.array(toxic == kind)), _BLOCK):
            forms, _, _, first, _ = words(block)
            parts[kind].append((forms, first))
    if not parts[1] or not parts[0]:
        return None
    picked = FormTable(marks)
    # Labelled words: toxic forms in toxic documents.  Words far from any known
    # form teach nothing new, so chains are cut to the neighbourhoods of such words.
    tagged = [(forms, first, picked.any(forms), kind == 1) for kind in (1, 0) for forms, first in parts[kind]]
    table = FormTable(np.unique(np.concatenate([forms[marked & bad] for forms, _, marked, bad in tagged])))
    if not len(table.forms):
        return None
    known = len(table.forms)
    numbers, tags, first, words_so_far = [], [], [np.zeros(1, np.int64)], 0
    for forms, bounds, marked, bad in tagged:
        number = np.column_stack([table(forms), known + marked])
        near, begins = windows((number != known).any(axis=1), bounds, MARGIN // 4)
        numbers.append(number[near])
        tags.append((marked & bad)[near])
        first.append(begins[1:] + words_so_far)
        words_so_far += len(near)
    number, tags, first = np.concatenate(numbers), np.concatenate(tags), np.concatenate(first)
    inner = np.ones(len(tags), bool)
    inner[first[1:] - 1] = False
    pair = np.flatnonzero(inner)
    labelled = np.bincount(2 * tags[pair] + tags[pair + 1], minlength=4)
    # Parameters: a weight for each form, 0 for unknown ones, the weight that toxic forms share, then the bias and four transition scores.
    values, mean, spread = np.zeros(known + 7), np.zeros(known + 7), np.zeros(known + 7)
    values[known + 2] = -4.0
    random = np.random.RandomState(7)
    for turn in range(1, ROUNDS + 1):
        bias, stay = values[known + 2], values[known + 3 :].reshape(2, 2)
        # Hiding the longer forms and the shared weight now and then teaches the others to do alone.
        shown = np.ones(number.shape)
        shown[:, 2:] = random.rand(len(number), 3) < 0.7
        evidence = (values[number] * shown).sum(axis=1) + bias
        odds, before, after = marginals(evidence, first, bias, stay)
        gap = 1 / (1 + np.exp(-np.clip(odds, -35, 35))) - tags
        left, right = (evidence + before)[pair], (evidence + after)[pair + 1]
        joint = np.stack([np.full(len(pair), stay[0, 0]), right + stay[0, 1], left + stay[1, 0], left + right + stay[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        slope = PENALTY * values
        slope[: known + 2] += np.bincount(number.ravel(), (gap[:, None] * shown).ravel(), known + 2)
        slope[known + 2] += gap.sum()
        slope[known + 3 :] += (joint / joint.sum(axis=0)).sum(axis=1) - labelled
        slope[known] = 0.0
        # Steps of even size for rare and common forms (Adam).
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values -= STEP * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-9)
    return {"forms": table.forms, "marks": marks, "weights": values[: known + 2], "bias": float(values[known + 2]), "stay": values[known + 3 :].reshape(2, 2)}


class Tagger:
    def __init__(self, model: dict):
        self.table, self.marks, self.weights = FormTable(model["forms"]), FormTable(model["marks"]), model["weights"]
        self.bias, self.stay = model["bias"], model["stay"]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Each row's score, and its toxic spans as (first, length) in UTF-8 bytes."""
        forms, starts, ends, first, bounds = words(column)
        known = len(self.table.forms)
        number = np.column_stack([self.table(forms), known + self.marks.any(forms)])
        near, begins = windows((number != known).any(axis=1), first, MARGIN)
        found, _, _ = marginals(self.weights[number[near]].sum(axis=1) + self.bias, begins, self.bias, self.stay)
        # Every other word has unknown words only for MARGIN words on either side.
        odds = np.full(len(forms), self.bias + _settled(self.bias, self.stay) + _settled(self.bias, self.stay.T))
        odds[near] = found
        scores, filled = np.zeros(len(column)), np.flatnonzero(np.diff(first))
        if len(filled):
            scores[filled] = 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(odds, first[filled]), -35, 35)))
        toxic = np.flatnonzero(odds >= 0)
        row = np.searchsorted(first, toxic, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array((starts[toxic] - bounds[row]).astype(np.int32)), pa.array((ends - starts)[toxic].astype(np.int32))], ["start", "length"])
        return scores, pa.ListArray.from_arrays(pa.array(np.searchsorted(toxic, first).astype(np.int32)), spans)


def _learnable(docs: DataFrame, labels: DataFrame, label: str, usable: Column, id_col: str, text_col: str) -> DataFrame:
    """(labelled_id, label) of about ``COUNTED`` documents of either kind at most, by
    a hash of their identifier.  Of a text with many copies one document counts.
    Only digests are shuffled, no texts."""
    known = saved(known_labels(labels, label, usable, id_col), "known-labels")
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("digest")
    rows = docs.select(F.col(id_col).alias("doc_id"), digest).join(known, F.col("doc_id") == F.col("labelled_id"))
    once = saved(rows.groupBy("digest").agg(F.min("doc_id").alias("labelled_id"), F.max("label").alias("label")).drop("digest"), "labelled-texts")
    found = {r.label: r["count"] for r in once.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, min(1.0, COUNTED / found.get(1, 1))).otherwise(min(1.0, COUNTED / found.get(0, 1)))
    return saved(once.filter(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < share * (1 << 20)), "learnable")


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", keep: bool = False) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and spans, the toxic words
    as array<struct<start, length>> in bytes.  ``usable`` tells which rows of
    ``labels`` may be learned from.  With ``keep`` the rows are those of ``docs``
    whole, in a struct ``row``, in place of doc_id."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [x for x in batches if x.num_rows]
        if batches:
            rows = pa.Table.from_batches(batches).combine_chunks()
            found = train(rows["text"].combine_chunks(), rows["label"].to_numpy(), marks)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)])], names=["model"])

    known = _learnable(docs, labels, label, usable, id_col, text_col)
    marks = toxic_forms(*[with_labels(docs, F.broadcast(chosen), id_col, text_col).select("text", "label") for chosen in (known, known.filter("label = 1"))])
    picked = [known.filter(F.col("label") == kind).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE) for kind in (0, 1)]
    sample = with_labels(docs, F.broadcast(picked[0].union(picked[1])), id_col, text_col).select("text", "label")
    # One bounded sample, one task.
    learned = sample.repartitionByRange(1, "text").sortWithinPartitions("text").mapInArrow(fit, "model binary").first()
    model = docs.sparkSession.sparkContext.broadcast(bytes(learned.model) if learned else pickle.dumps(None))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pickle.loads(model.value)
        tagger = Tagger(found) if found else None
        for batch in batches:
            start = 0
            for block in row_blocks(batch.column(1), _BLOCK):
                scores, spans = tagger(block) if tagger else (np.zeros(len(block)), pa.array([[]] * len(block), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(block)), pa.array(scores), spans], names=[batch.schema.names[0], "score", "spans"])
                start += len(block)

    first = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row") if keep else F.col(id_col).alias("doc_id")
    rows = docs.select(first, F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(score, f"`{rows.columns[0]}` {kind}, score double, spans array<struct<start:int,length:int>>")
