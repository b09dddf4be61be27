"""A full shuffle of a corpus into evenly filled shards, in two passes over the disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.common import stored, text_of

#: Text bytes that one bucket should hold, so that a task shuffles it in memory.
BUCKET_BYTES = 16 << 20
#: Bytes counted for a row besides its text.
ROW_BYTES = 16


def shuffled_buckets(documents: DataFrame, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents in random order, written to the shared folder: ``doc_id``, ``text``,
    ``bucket`` and ``place``, the row's 0-based place in its bucket.

    First pass: a seeded hash of the id scatters the rows evenly over as many buckets as the
    corpus needs. Second pass: each bucket, small enough for one task's memory, gets a
    Fisher-Yates shuffle (Spark's ``shuffle``) and is written. Rows are sorted before they
    are shuffled, so a task that runs again after a lost executor writes the same order.
    """
    total = documents.agg(F.sum(F.octet_length(text_of()) + ROW_BYTES)).first()[0] or 0
    n_buckets = total // bucket_bytes + 1
    scattered = documents.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_buckets)).alias("bucket"),
        F.struct("doc_id", "text").alias("row"),
    ).repartition(n_buckets, "bucket")
    gathered = (
        scattered.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .sortWithinPartitions("bucket")
    )
    dealt = gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    return stored(dealt.select("row.doc_id", "row.text", "bucket", "place"), "shuffled")


def shard_documents(
    documents: DataFrame, shards: int = 40, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The shuffled documents (``doc_id``, ``text``) with ``shard`` and ``slot``.

    Documents are numbered in their shuffled order and dealt like cards: number ``n`` goes to
    shard ``n % shards`` at slot ``n / shards``. Shard sizes therefore differ by one row at
    most and slots have no gaps, for any corpus. A null text stays null. Rows that repeat an
    id, or have none, are dealt like all others. No documents give no rows.
    """
    shuffled = shuffled_buckets(documents, seed, bucket_bytes)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("bucket")
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    number = F.col("start") + F.col("place")
    return shuffled.join(starts, "bucket").select(
        "doc_id",
        "text",
        (number % shards).cast("int").alias("shard"),
        F.floor(number / shards).cast("long").alias("slot"),
    )
