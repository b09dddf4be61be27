"""The streaming service's history export, read with its fixed 23-field schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.text import blank_to_null, trim_unicode
from playledger.schemas import LISTENING_EXPORT


def read_listening_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an export with the declared schema, never an inferred one.

    ``fmt='json'`` reads the service's own download, a JSON array per file.
    """
    reader = spark.read.schema(LISTENING_EXPORT)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


def iso_utc_seconds(ts) -> "F.Column":
    """Epoch seconds of an ISO 8601 UTC text such as 2024-05-01T10:00:00Z; NULL if it does not parse."""
    parsed = F.coalesce(
        F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )
    return F.unix_seconds(parsed)


def export_plays(export: DataFrame) -> DataFrame:
    """Music rows shaped like landed plays: artist, track, album, timestamp, ms_played, skipped, is_loved.

    Rows need a non-blank track and artist name; podcast, audiobook and
    content-less rows have none and drop out. Repeated rows stay.
    """
    artist = trim_unicode(F.col("master_metadata_album_artist_name"))
    track = trim_unicode(F.col("master_metadata_track_name"))
    return (
        export.select(
            artist.alias("artist"),
            track.alias("track"),
            blank_to_null(trim_unicode(F.col("master_metadata_album_album_name"))).alias("album"),
            iso_utc_seconds(F.col("ts")).alias("timestamp"),
            "ms_played",
            "skipped",
            F.lit(False).alias("is_loved"),
        )
        .where((F.col("artist") != "") & (F.col("track") != "") & F.col("timestamp").isNotNull())
    )
