"""A search index over the catalogue: which tracks have which three letters in a row.

A search reads the few postings of its own letters instead of every title, artist and album.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.catalog import search_predicate
from playledger.plans.warehouse import Warehouse

FIELDS = ("track", "artist", "album")
#: Ends a text, so that its last letters start a piece, too.
_END = "\x00\x00"


def text_pieces(catalog: DataFrame) -> DataFrame:
    """``piece``, ``field`` and ``track_id``: all three letters in a row, in lower case, of each text."""
    fields = F.array(*(F.struct(F.lit(f).alias("field"), F.lower(f).alias("text")) for f in FIELDS))
    texts = catalog.select("track_id", F.inline(fields)).where(F.length("text") > 0)
    padded = F.concat("text", F.lit(_END))
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring(padded, i, F.lit(3))))
    return texts.select(F.explode(pieces).alias("piece"), "field", "track_id")


def publish_index(out: Warehouse, catalog: DataFrame) -> None:
    """Write the catalogue and its pieces as new versions; sorted, so that a search skips most files and row groups."""
    out.replace("search_catalog", catalog)
    pieces = text_pieces(out.read("search_catalog"))
    out.replace("search_pieces", pieces.repartitionByRange("piece", "track_id").sortWithinPartitions("piece", "track_id"))


def candidates(pieces: DataFrame, text: str) -> DataFrame | None:
    """The ``track_id`` values that can match; None if the text has no letter to look up.

    '%' and '_' stand for any letters, so only what lies between them is looked up. All pieces must stand in the
    same field. One or two letters are found as the beginning of a piece.
    """
    parts = [p.lower() for p in re.split("[%_]", text.strip()) if p and len(p.lower()) == len(p)]
    wanted = sorted({p[k : k + 3] for p in parts for k in range(len(p) - 2)})
    if wanted:
        hits = pieces.where(F.col("piece").isin(wanted)).groupBy("track_id", "field").agg(F.count("*").alias("n"))
        return hits.where(F.col("n") == len(wanted)).select("track_id").distinct()
    if parts:
        return pieces.where(F.col("piece").startswith(max(parts, key=len))).select("track_id").distinct()
    return None


def indexed_search(out: Warehouse, text: str, n: int | None = 10) -> DataFrame:
    """The same hits as ``catalog.search_tracks``, most played first."""
    catalog = out.read("search_catalog")
    found = candidates(out.read("search_pieces"), text)
    if found is not None:
        catalog = catalog.join(found, "track_id", "left_semi")
    hits = catalog.where(search_predicate(text)).orderBy(F.desc("scrobbles"), "track_id")
    return hits if n is None else hits.limit(n)
