"""The corpus queries: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm import (
    bpe,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    near_duplicates,
    repeated_passages,
    secret_scan,
    sharding,
    source_divergence,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again, as digests."""
    return bpe.round_trip(table(spark, folder, "documents"), bpe.tokenizer_path())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return token_counts.count_tokens(table(spark, folder, "documents"), bpe.tokenizer_path())


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def held_out():
    """Every third document by a checksum of its id is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, by a grammar that learns from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out()))
    out = toxicity.scored(docs, model).select("doc_id", held_out().alias("held_out"), "score")
    return out.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards of nearly equal bytes."""
    out = sharding.assign_shards(table(spark, folder, "documents"), shards=16)
    return out.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, also those behind URL, Unicode, base64 and compressed layers."""
    out = secret_scan.scan(table(spark, folder, "documents"))
    return out.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are."""
    return fingerprints.compare_edits(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates; the first of each group is kept."""
    return near_duplicates.group(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 400 bytes that occur elsewhere, as a digest."""
    out = repeated_passages.remove_repeated(table(spark, folder, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the languages given for four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    languages = language_id.learn(docs.where(~held))
    found = language_id.identified(docs.select("doc_id", held, "text"), languages)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def word_use_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How sources of a language differ in their use of its common words."""
    return source_divergence.divergence(table(spark, folder, "documents"))
