"""Spelling variants of words, grouped under their usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  As multisets of letters such words differ in one letter, or in two if they
are equally long.  Letters are dealt to ``PARTS`` parts; leaving out any one part
(any two for equally long words) gives a word's signatures, and near words share one
for certain.  So an equi-join on signatures finds all pairs without comparing every
word with every other, and the edit distance confirms them.

A word's form is its most frequent near word, if that is frequent enough to be the
intended one.  Following forms leads to the root of a family of variants.

Null texts hold no words.  Repeated documents count as often as they occur.  An
empty table, or one without frequent words, gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episodic.llm.storage import saved

#: Letters of words, frequent ones first so that every part gets some.
LETTERS = "etaoinshrdlucmfwypvbgkjqxz" + "".join(chr(c) for c in range(0xC0, 0x100))
PARTS = 8
#: Words counted before a task hands its counts on.
_HELD = 100_000

#: All such letters have one byte in Latin-1; the rest becomes a space.
_ONLY_LETTERS = bytes(c if chr(c) in LETTERS else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_ONLY_LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all words in ``docs``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(words_of(text.as_py()))
                if len(held) > _HELD:
                    yield out()
                    held.clear()
        yield out()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(length: Column | int, left_out: int) -> Column:
    """Array of a word's ``letters`` without those of any ``left_out`` parts, each
    with the ``length`` that it stands for."""
    parts = [LETTERS[i::PARTS] for i in range(PARTS)]
    chosen = [(i,) for i in range(PARTS)] if left_out == 1 else [(i, j) for i in range(PARTS) for j in range(i)]
    return F.array(*[F.concat_ws(" ", F.lit("-".join(map(str, c))), length.cast("string"), F.translate("letters", "".join(parts[i] for i in c), "")) for c in chosen])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of near words among the distinct ``words`` (column ``word``), each once."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")
    words = words.select("word", F.char_length("word").alias("length"), letters)

    def signed(name: str, length: Column, left_out: int) -> DataFrame:
        return words.select(F.col("word").alias(name), F.explode(_signatures(length, left_out)).alias("signature"))

    # A word's many signatures are not in Spark's estimate of their size: without the
    # hint, all of them could be collected and broadcast.
    length = F.col("length")
    confirmed = F.levenshtein("a", "b", 1) == 1
    replaced = signed("a", length, 2).hint("merge").join(signed("b", length, 2), "signature").filter((F.col("a") < F.col("b")) & confirmed)
    inserted = signed("a", length, 1).hint("merge").join(signed("b", length - 1, 1), "signature").filter(confirmed)
    return replaced.union(inserted).select("a", "b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, root), each word's root being one step away
    at first.  Every pass doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("step"), F.col("root").alias("next"))
        forms = saved(forms.join(onward, F.col("root") == F.col("step"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if forms.filter("moved").isEmpty():
            return forms.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, outnumbers: int = 5) -> DataFrame:
    """One row per word of at least ``least_length`` letters and ``least_count``
    occurrences: word, form (the near word that occurs most, if ``outnumbers``
    times as often; the first of equals), root, n, n_near (its near words) and form_n."""
    counted = count_words(docs, text_col)
    words = saved(counted.filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    pairs = saved(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a"))
    best = (
        both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "b")).alias("most"))
    )
    usual = -F.col("most.order") >= outnumbers * F.col("n")
    found = saved(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("most.b")).alias("form"),
            F.when(usual, -F.col("most.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
