"""Named corpus jobs, each a function (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm import embeddings, exact, mixing, pieces, quality, sharding, simhash, surrogates, toxicity, warc
from episodic.llm.storage import table
from episodic.sources.tables import fresh_folder

#: Vocabulary of the token jobs, in the folder that TOKENIZER_DIR names.
MODEL = "piece_bpe_32k.model"
#: Longest document, in tokens, that a training sequence holds.
MOST_TOKENS = 4096


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, fixed by its identifier."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, and their groups."""
    return embeddings.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), 0.95)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out."""
    held_out = _fold(4) == 2
    scores = quality.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return _judged(scores, held_out, 0.7)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact.copy_groups(table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, near in language and length."""
    placed = sharding.kd_tree_shards(table(spark, tables_dir, "documents"), 16, ["lang", "n_chars"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 4 bits at most."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, most_bits=4)


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced.  The key comes from
    SURROGATE_KEY; without it, a random one is used once, so that nobody can
    trace the surrogates back."""
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex()
    return surrogates.replace_personal_data(table(spark, tables_dir, "documents"), key)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    held_out = _fold(5) == 0
    scores = toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return _judged(scores, held_out, 0.5)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    coded = pieces.encode_documents(table(spark, tables_dir, "documents"), model_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of the corpus's tokens, mixed over text form, language and source:
    long texts weigh twice as much as short ones, English as much as the other
    three languages together, and sources alike.  Small groups are read twice."""
    docs = table(spark, tables_dir, "documents")
    form = F.when(F.col("n_chars") >= 2000, "long").otherwise("short")
    weights = {("long",): 2.0, ("short",): 1.0, ("long", "en"): 3.0, ("short", "en"): 3.0}
    mixed = mixing.mix(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, 0.5, weights, epochs=2, seed=1)
    return mixed.select("doc_id", "lang", "source", "n_chars", "epoch")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for one sequence."""
    counts = pieces.count_tokens(table(spark, tables_dir, "documents"), model_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to compressed web archives, as these give it back."""
    pages, folder = table(spark, tables_dir, "pages"), fresh_folder(spark, "archives")
    warc.write_archives(pages, folder, "2026-05-04T00:00:00Z")
    found = warc.read_archives(spark, folder)
    numbers = [F.col(c).cast(pages.schema["page_id"].dataType).alias(c) for c in ("page_id", "refers_to")]
    return found.select(numbers[0], "payload_bytes", "payload_digest", "record_type", numbers[1])
