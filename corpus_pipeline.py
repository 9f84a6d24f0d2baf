"""A pipeline that turns raw documents into tokens for training.

Each stage takes the session, the documents that the stage before kept, and the folder with the tables
``labels`` and ``benchmark``. All but the last return the columns of the documents they get.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sward.llm import bpe, decontamination, near_duplicates, secret_scan, toxicity
from sward.llm.queries import TOXIC_FROM, table
from sward.sources.workdir import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the limit; all labelled ones teach the score."""
    model = toxicity.learn(docs, table(spark, folder, "labels"))
    return toxicity.scored(docs, model, name="toxicity score").where(F.col("toxicity score") < TOXIC_FROM).drop("toxicity score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id."""
    kept = near_duplicates.group(docs).where("not kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.clean_documents(docs, table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, also encoded ones, and count the characters anew."""
    clean = secret_scan.redacted(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, without its text."""
    tokens = bpe.encode_documents(docs, bpe.tokenizer_path()).drop("text")
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
