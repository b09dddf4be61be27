"""From raw documents to training tokens, one written table per stage.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from the folder and returns the
token ids of every document that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import bpe, decontamination, line_dedup, near_dedup, queries, toxicity
from playledger.llm.common import stored


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``dropped``; those without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably toxic go."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~queries.is_held_out(F.col("doc_id")))
    return without(docs, toxicity.score_toxicity(docs, labels).where(F.col("score") >= queries.TOXIC))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Long lines that several documents share stay in one of them."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = line_dedup.drop_repeated_lines(docs, carry=others).withColumnRenamed("kept_text", "text")
    values = {c: F.col("carried")[c] for c in others} | {"n_chars": F.char_length("text").cast("long")}
    return kept.select(*(values.get(c, F.col(c)).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    return without(docs, near_dedup.near_duplicates(docs).where(~F.col("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without(docs, decontamination.benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs, queries.tokenizer_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
