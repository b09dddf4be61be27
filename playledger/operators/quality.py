"""Data quality: tracks without a length, typed fixes, and constraint checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.durations import parse_duration


def _missing_length():
    return F.col("duration_ms").isNull() | (F.col("duration_ms") == 0)


def _missing_with_plays(tracks: DataFrame, plays: DataFrame, artists: DataFrame) -> DataFrame:
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    return (
        tracks.where(_missing_length())
        .select(F.col("id"), "artist_id", F.col("name").alias("track_name"))
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")), "artist_id")
        .join(counts.withColumnRenamed("track_id", "id"), "id", "left")
        .withColumn("plays", F.coalesce(F.col("plays"), F.lit(0).cast("long")))
    )


def missing_duration_artists(tracks: DataFrame, plays: DataFrame, artists: DataFrame,
                             rank_by: str = "plays", limit: int | None = 1) -> DataFrame:
    """Artists ranked by plays of (or number of) their tracks without a length."""
    per_artist = (
        _missing_with_plays(tracks, plays, artists)
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("missing_tracks"), F.sum("plays").cast("long").alias("total_scrobbles"))
    )
    keys = ["total_scrobbles", "missing_tracks"]
    if rank_by == "tracks":
        keys.reverse()
    out = per_artist.orderBy(*[F.col(k).desc() for k in keys], F.col("artist_name").asc())
    return out if limit is None else out.limit(limit)


def missing_duration_tracks(tracks: DataFrame, plays: DataFrame, artists: DataFrame,
                            artist: str | None = None, limit: int | None = 15) -> DataFrame:
    """One artist's tracks without a length, most played first.

    Without ``artist`` the artist ranked first by ``missing_duration_artists``
    is used, through a semi-join, so nothing is collected to the driver.
    """
    rows = _missing_with_plays(tracks, plays, artists)
    if artist is None:
        top = missing_duration_artists(tracks, plays, artists).select("artist_name")
        rows = rows.join(top, "artist_name", "left_semi")
    else:
        rows = rows.where(F.col("artist_name") == F.lit(artist))
    out = rows.select("id", "track_name", F.col("plays").alias("scrobble_count")).orderBy(
        F.col("scrobble_count").desc(), F.col("track_name").asc(), F.col("id").asc())
    return out if limit is None else out.limit(limit)


def popular_missing_durations(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                              min_plays: int = 50) -> DataFrame:
    """Tracks whose length is exactly 0 with more than ``min_plays`` plays."""
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("scrobbles")).where(F.col("scrobbles") > min_plays)
    return (
        tracks.where(F.col("duration_ms") == 0)
        .select(F.col("id").alias("track_id"), "artist_id", F.col("name").alias("track"))
        .join(counts, "track_id")
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
        .select(F.col("track_id").alias("id"), "track", "artist", "scrobbles")
        .orderBy(F.col("scrobbles").desc(), F.col("id").asc())
    )


def parsed_duration_fixes(fixes: DataFrame) -> DataFrame:
    """Each typed fix parsed: track_id, seq, value, duration_ms, status."""
    ms, status = parse_duration(F.col("value"))
    return fixes.select("track_id", "seq", "value", ms.alias("duration_ms"), status.alias("status"))


def accepted_fixes(parsed: DataFrame) -> DataFrame:
    """The first accepted fix (smallest seq) per track: track_id, seq, duration_ms."""
    return (
        parsed.where(F.col("status") == "ok")
        .groupBy("track_id")
        .agg(F.min("seq").alias("seq"), F.min_by("duration_ms", "seq").alias("duration_ms"))
    )


def fixes_to_apply(tracks: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accepted fixes for tracks whose length is missing: track_id, seq, duration_ms."""
    missing = tracks.where(_missing_length()).select(F.col("id").alias("track_id"))
    return accepted_fixes(parsed).join(missing, "track_id", "left_semi")


def repaired_tracks(tracks: DataFrame, applied: DataFrame) -> DataFrame:
    """The track table with missing lengths filled from ``applied`` fixes.

    Only ``duration_ms`` changes, and only where it is NULL or 0 and a fix
    exists; every other row and column stays as stored.
    """
    fix = applied.select(F.col("track_id").alias("id"), F.col("duration_ms").alias("_fix"))
    return tracks.join(fix, "id", "left").select(
        "id", "artist_id", "name", "album_name",
        F.when(_missing_length() & F.col("_fix").isNotNull(), F.col("_fix")).otherwise(F.col("duration_ms"))
        .alias("duration_ms"),
        "global_playcount",
    )


def tracks_with_metadata(tracks: DataFrame, artists: DataFrame, answers: DataFrame) -> DataFrame:
    """The track table with unknown albums, lengths and play counts filled from metadata.

    ``answers`` has one row per (artist, track) name pair. A NULL album takes the answer's; a
    length or play count that is NULL or 0 takes the answer's if that is above 0. Known values never change.
    """
    found = answers.where(F.col("status") == "ok").select(
        F.col("artist").alias("artist_name"), F.col("track").alias("name"), F.col("album").alias("_album"),
        F.col("duration_ms").alias("_duration_ms"), F.col("global_playcount").alias("_global_playcount"))
    named = tracks.join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")),
                        "artist_id", "left")

    def filled(column: str) -> Column:
        unknown = F.coalesce(F.col(column), F.lit(0)) == 0
        return F.when(unknown & (F.col(f"_{column}") > 0), F.col(f"_{column}")).otherwise(F.col(column)).alias(column)

    return named.join(found, ["artist_name", "name"], "left").select(
        "id", "artist_id", "name", F.coalesce("album_name", "_album").alias("album_name"),
        filled("duration_ms"), filled("global_playcount"))


def integrity_report(artists: DataFrame, tracks: DataFrame, scrobbles: DataFrame) -> DataFrame:
    """Violations of the constraints the stored tables should meet, nine checks."""
    def dup_rows(df: DataFrame, keys: list[str], check: str) -> DataFrame:
        # Rows whose key occurs more than once, counting every such row.
        return (
            df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.sum("n").alias("violations")).select(F.lit(check).alias("check"), "violations")
        )

    def count_rows(df: DataFrame, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(check).alias("check"), "violations")

    artist_ids = artists.select(F.col("id").alias("artist_id"))
    track_ids = tracks.select(F.col("id").alias("track_id"))
    # Counted before the join, so that a much-played track is one row in it.
    plays_per_track = scrobbles.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    checks = [
        dup_rows(artists, ["id"], "artist_duplicate_id"),
        dup_rows(tracks, ["id"], "track_duplicate_id"),
        dup_rows(scrobbles, ["id"], "play_duplicate_id"),
        dup_rows(artists, ["name"], "artist_duplicate_name"),
        dup_rows(tracks, ["artist_id", "name"], "track_duplicate_key"),
        dup_rows(scrobbles, ["track_id", "timestamp"], "play_duplicate_key"),
        count_rows(artists.where(F.col("name").isNull()).select("id")
                   .unionByName(tracks.where(F.col("name").isNull()).select("id")), "null_name"),
        count_rows(tracks.join(artist_ids, "artist_id", "left_anti"), "track_orphan_artist"),
        plays_per_track.join(track_ids, "track_id", "left_anti").agg(F.sum("n").alias("violations"))
        .select(F.lit("play_orphan_track").alias("check"), "violations"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
