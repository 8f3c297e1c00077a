"""From raw documents to the token stream of a training run.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; between stages the documents are written as Parquet
and read again, so a lost executor never repeats more than one stage. All stages but the last keep the columns; from
mixing on, ``position`` says when in the training a document is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, mixing, quality, repeats, simhash
from tidemark.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality classifier accepts. It learns from the labels under ``sf_dir``."""
    scored = quality.score(docs, quality.train_on_labels(spark, sf_dir))
    return scored.where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes long passages out of the texts that several documents hold, and counts characters anew."""
    cut = repeats.remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as their source's target asks and gives each copy its ``position`` in the training."""
    return mixing.mix_sources(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again.

    Texts are compared by digest, so that a row need not hold its text twice. Training reads the rows by ``position``;
    documents that were not mixed have none.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    position = F.col("position") if "position" in docs.columns else F.lit(None).cast("double").alias("position")
    texts = docs.select("doc_id", "source", "lang", position, "text", digest.alias("digest"))
    return bpe.round_trip(texts, bpe.read_model()).select(
        "doc_id", "source", "lang", "position", "n_tokens", "tokens",
        (F.sha2("text", 256) == F.col("digest")).alias("intact"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_by_weight),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
