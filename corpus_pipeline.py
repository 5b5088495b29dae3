"""From raw documents to training tokens.

Each stage reads what the stage before it kept and is written as a table, so a
failed run costs one stage.  All stages but the last return documents with their
own columns, whatever these are.

In every stage a null text counts as empty and an empty table stays empty.  Repeated
rows are copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm import exact, mixing, pieces, simhash, toxicity
from episodic.llm.queries import model_file
from episodic.llm.storage import saved, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, judged from all labels."""
    scored = toxicity.toxicity_scores(docs, table(spark, tables_dir, "labels"), F.lit(True), keep=True)
    return scored.filter("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts, white space aside."""
    return exact.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=4, most_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the tokens, with languages by weight and sources alike, so
    the largest source makes room first; no document is read twice."""
    return mixing.mix(docs, {"lang": F.col("lang"), "source": F.col("source")}, 0.9, {("en",): 3.0}, seed=1, epoch_col=None)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids."""
    coded = pieces.encode_documents(docs, model_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
