"""One function of (spark, folder) per corpus job, with production settings."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import (
    bpe,
    decontamination,
    exact_dedup,
    filter_audit,
    language_model,
    line_dedup,
    near_dedup,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
    whitening,
)
from playledger.llm.common import WHITESPACE, text_of

#: Which parts of the web a crawl takes, as host and start of path.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

#: Documents that score this or more are taken for toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary's JSON in ``folder``, by default the one in TOKENIZER_DIR."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text that they decode to."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        # As one string, "[1, 2]", the ids need far less memory than as an array of strings.
        F.sha2(F.btrim(F.replace(F.col("ids").cast("string"), F.lit(", "), F.lit(",")), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot after a full shuffle into 40 shards of equal row counts."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        (F.octet_length(text_of()) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text_of()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rules' verdict on every page's url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def line_drops(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of what stays."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each one among equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold most of a benchmark item, with the item and its coverage."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels are only for measuring."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated toxicity score for every document."""
    labels = _table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity.score_toxicity(_table(spark, folder, "documents"), labels).select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, min_similarity=85)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five common quality filters remove from each language, in every order they could run in.

    A: fewer than 100 words. B: under 80 % different words. C: over 10 % capitals. D: signs of markup or code.
    E: copies of another text.
    """
    text = text_of()
    spaced = F.translate(text, WHITESPACE, " " * len(WHITESPACE))
    documents = _table(spark, folder, "documents").withColumn("words", F.array_remove(F.split(spaced, " "), ""))
    without = lambda signs: F.octet_length(F.translate(text, signs, ""))
    filters = {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * (F.octet_length(text) - without(string.ascii_uppercase)) > 10 * F.char_length(text),
        "D": F.octet_length(text) > without("#$%&*|"),
    }
    effects = filter_audit.audit_filters(documents, _table(spark, folder, "labels"), filters, repeats="E")
    return effects.withColumn("filter_order", F.concat_ws("", "filter_order"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every embedding, uncorrelated and of unit variance."""
    result = whitening.whiten(_table(spark, folder, "embeddings"), components=32, per_unit=64, offset=1_000_000)
    return result.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus that a seventh of it was kept from."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    scored = language_model.score_texts(documents, model)
    return scored.withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
