"""Repeated lines: long lines that many documents share stay only in the last of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.common import WHITESPACE, ascii_lower, text_of

#: A line found in this many documents counts as repeated.
MIN_DOCUMENTS = 3
MIN_CHARS = 20
#: One line's rows are split into so many segments before they are sorted.
SEGMENTS = 64


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, body_hash, pos, k1, k2) of every line that is long enough to count."""
    lines = documents.select(
        "doc_id",
        F.xxhash64("text").alias("body_hash"),
        F.posexplode(lines_of(text_of())).alias("pos", "line"),
    )
    trimmed = lines.select("doc_id", "body_hash", "pos", F.btrim("line", F.lit(WHITESPACE)).alias("line"))
    key = ascii_lower(F.col("line"))
    return trimmed.where(F.char_length("line") >= min_chars).select(
        "doc_id", "body_hash", "pos", F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2")
    )


def _nth_document(*keys: str) -> Column:
    """Which document of its key a row belongs to, the largest id being number 1.

    Rows stream past in the order (document, position); nothing but a counter is kept.
    """
    return F.sum("opens").over(
        Window.partitionBy(*keys).orderBy(F.desc("doc_id"), "body_hash", "pos").rowsBetween(Window.unboundedPreceding, 0)
    )


def _opens_document(*keys: str) -> Column:
    w = Window.partitionBy(*keys).orderBy(F.desc("doc_id"), "body_hash", "pos")
    first = F.row_number().over(w) == 1
    return (first | ~F.lag("doc_id").over(w).eqNullSafe(F.col("doc_id"))).cast("int")


def repeated_line_bitmaps(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    segments: int = SEGMENTS,
) -> DataFrame:
    """(doc_id, body_hash, words) for each document that loses lines.

    Bit ``i % 64`` of ``words[i / 64]`` is set when line ``i`` is dropped; all-zero words at
    the end are left out, and documents that keep every line have no row.

    Line hashes are range-partitioned and sorted by document and position, so first
    occurrences are found by streaming. A line that much of the corpus shares is first cut
    into ``segments`` by document. In a segment, everything from the ``min_documents``-th
    document on is certainly dropped; the few documents before it meet those of the other
    segments in a second, small round that settles them.
    """
    key, segment = ("k1", "k2"), ("k1", "k2", "segment")
    rows = _line_keys(documents, min_chars).withColumn(
        "segment", F.pmod(F.xxhash64("doc_id"), F.lit(segments)).cast("int")
    )
    first_round = (
        rows.repartitionByRange(*segment)
        .withColumn("opens", _opens_document(*segment))
        .withColumn("nth", _nth_document(*segment))
        .select("doc_id", "body_hash", "pos", *key, "nth")
    )
    certain = first_round.where(F.col("nth") > min_documents).select("doc_id", "body_hash", "pos")
    # The min_documents-th document of a segment goes on too: it shows that the key is frequent.
    whole_key = Window.partitionBy(*key)
    second_round = (
        first_round.where(F.col("nth") <= min_documents)
        .withColumn("opens", _opens_document(*key))
        .withColumn("place", _nth_document(*key))
        .withColumn("documents", F.max("place").over(whole_key))
        .where((F.col("place") > 1) & (F.col("documents") >= min_documents))
        .select("doc_id", "body_hash", "pos")
    )
    by_word = (
        certain.unionByName(second_round)
        .groupBy("doc_id", "body_hash", F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    )
    sparse = by_word.groupBy("doc_id", "body_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"), F.max("word").alias("last")
    )
    return sparse.select(
        "doc_id",
        "body_hash",
        F.expr("transform(sequence(0, last), w -> coalesce(bits[w], 0L))").alias("words"),
    )


def drop_repeated_lines(documents: DataFrame, carry: tuple[str, ...] = (), **rules: int) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines`` before dropping, ``n_dropped``, ``kept_text``,
    the other lines joined by newlines, and ``carried``, a struct of the columns in ``carry``.

    A line's key is the line without white space at its ends, A-Z in lower case. A key of at
    least ``min_chars`` characters in at least ``min_documents`` documents loses all its lines
    except those in the document with the largest id. A null or empty text is one empty
    line. Rows that repeat an id count as one document and each keep their own text; null ids
    count as one document, before all others. No documents give no rows.
    """
    bitmaps = repeated_line_bitmaps(documents, **rules).withColumnsRenamed({"doc_id": "id", "body_hash": "hash"})
    carried = (F.struct(*carry) if carry else F.lit(None)).alias("carried")
    own = documents.select("doc_id", text_of().alias("text"), F.xxhash64("text").alias("body_hash"), carried)
    joined = own.join(
        bitmaps,
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("body_hash") == F.col("hash")),
        "left",
    )
    kept = F.filter(
        lines_of(F.col("text")),
        lambda _, i: F.coalesce(F.getbit(F.get("words", (i / 64).cast("int")), i % 64), F.lit(0)) == 0,
    )
    dropped = F.aggregate("words", F.lit(0), lambda n, w: n + F.bit_count(w))
    return joined.select(
        "doc_id",
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("words").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        "carried",
    )
