"""Exact duplicates: documents whose texts are the same apart from runs of white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import WHITESPACE, text_of


def squeezed(text: Column) -> Column:
    """Every run of white space as one space. Only texts with longer runs pay for a pattern."""
    for sign in WHITESPACE.strip(" "):
        text = F.replace(text, F.lit(sign), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def content_digest(text: Column) -> Column:
    """A 128-bit digest of the text."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    documents: DataFrame, digest: Callable[[Column], Column] = content_digest
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Documents are grouped by ``digest`` and, inside it, by the bytes of the text, so two
    texts that share a digest stay apart. Copies are merged before the shuffle, which keeps
    a text that makes up much of the corpus from piling up in one task.

    A null text counts as empty. Rows that repeat an id are returned as often as they occur,
    and all of those with the smallest id are kept; a null id is never the smallest unless
    the whole group lacks ids. No documents give no rows.
    """
    rows = documents.select("doc_id", squeezed(text_of()).alias("body")).withColumn(
        "digest", digest(F.col("body"))
    )
    sha = F.sha2("body", 256).alias("text_sha256")
    groups = (
        rows.groupBy("digest", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", sha, "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", "digest", sha)
        .join(groups, ["digest", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
