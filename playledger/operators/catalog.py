"""Catalogue, search and per-track drill-downs.

A drill-down takes an optional ``track_id``; without one it computes the
result for every track in one job, with ``track_id`` as the leading key.
A given id becomes a filter that Catalyst pushes below the aggregation to
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.text import base_title, like_contains_pattern
from playledger.operators.models import TRAILING_WINDOWS

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _only(df: DataFrame, column: str, track_id: int | None) -> DataFrame:
    return df if track_id is None else df.where(F.col(column) == F.lit(track_id))


def _joined_counts(plays: DataFrame, tracks: DataFrame, *keys: str) -> DataFrame:
    """Plays per track (and keys) for tracks present in the track table."""
    return (
        plays.groupBy("track_id", *keys).agg(F.count(F.lit(1)).alias("plays"))
        .join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
    )


def track_lookup(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Natural key (artist name, track name) of each stored track: id, track_name, artist_name."""
    return tracks.join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name")),
                       "artist_id").select("id", F.col("name").alias("track_name"), "artist_name")


def track_catalog(tracks: DataFrame, artists: DataFrame, plays: DataFrame,
                  limit: int | None = None, offset: int = 0) -> DataFrame:
    """Every track with an artist row, with its plays (0 if none), most played first."""
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    out = (
        tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track"), "artist_id",
                      F.col("album_name").alias("album"))
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
        .join(counts, "track_id", "left")
        .select("track_id", "track", "artist", "album",
                F.coalesce(F.col("plays"), F.lit(0).cast("long")).alias("scrobbles"))
        .orderBy(F.col("scrobbles").desc(), F.col("track_id").asc())
    )
    if offset:
        out = out.offset(offset)
    return out if limit is None else out.limit(limit)


def catalog_where(tracks: DataFrame, artists: DataFrame, scrobbles: DataFrame, predicate) -> DataFrame:
    """``track_catalog`` rows (unordered) for the tracks matching ``predicate``.

    ``predicate`` is a Column over track, artist and album. The matching ids are
    semi-joined to the raw play rows, so only their plays are de-duplicated and counted; how
    to join is left to the planner.
    """
    from playledger.operators.plays import distinct_plays

    named = (
        tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track"), "artist_id",
                      F.col("album_name").alias("album"))
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
        .where(predicate)
    )
    rows = scrobbles.join(named.select("track_id"), "track_id", "left_semi")
    counts = distinct_plays(rows).groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    return named.join(counts, "track_id", "left").select(
        "track_id", "track", "artist", "album", F.coalesce(F.col("plays"), F.lit(0).cast("long")).alias("scrobbles"))


def search_predicate(text: str):
    """The search match: track, artist or album contains ``text``, ignoring case; blank matches all."""
    needle = text.strip()
    if not needle:
        return F.lit(True)
    pattern = like_contains_pattern(needle)
    return (
        F.coalesce(F.col("track").ilike(pattern), F.lit(False))
        | F.coalesce(F.col("artist").ilike(pattern), F.lit(False))
        | F.coalesce(F.col("album").ilike(pattern), F.lit(False))
    )


def track_links(tracks: DataFrame) -> DataFrame:
    return tracks.select("id", "name", F.concat(F.lit("tracks/"), F.col("id").cast("string")).alias("link"))


def search_tracks(catalog: DataFrame, text: str = "", n: int | None = 10) -> DataFrame:
    """Catalogue rows whose track, artist or album contains ``text``, ignoring case.

    '%' and '_' in the text are wildcards; every other character is literal.
    The text is passed as a pattern value, never spliced into SQL.
    """
    hits = catalog.where(search_predicate(text)).orderBy(F.col("scrobbles").desc(), F.col("track_id").asc())
    return hits if n is None else hits.limit(n)


def search_facets(hits: DataFrame, n: int = 10) -> DataFrame:
    """Summed plays of search hits per track title, artist and album; top n each."""
    long = hits.select(
        "scrobbles",
        F.explode(F.array(
            F.struct(F.lit("track").alias("dimension"), F.col("track").alias("value")),
            F.struct(F.lit("artist").alias("dimension"), F.col("artist").alias("value")),
            F.struct(F.lit("album").alias("dimension"), F.col("album").alias("value")),
        )).alias("f"),
    ).select("f.dimension", "f.value", "scrobbles").where(F.col("value").isNotNull())
    sums = long.groupBy("dimension", "value").agg(F.sum("scrobbles").alias("scrobbles"))
    w = Window.partitionBy("dimension").orderBy(F.col("scrobbles").desc(), F.col("value").asc())
    return sums.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def select_track(catalog: DataFrame, dimension: str, value: str) -> DataFrame:
    """The most played catalogue track whose ``dimension`` column equals ``value``."""
    if dimension not in ("track", "artist", "album"):
        raise ValueError(f"unknown facet dimension: {dimension!r}")
    return (
        catalog.where(F.col(dimension) == F.lit(value))
        .orderBy(F.col("scrobbles").desc(), F.col("track_id").asc())
        .limit(1)
        .select("track_id", "track")
    )


def track_card(details: DataFrame, track_id: int) -> DataFrame:
    return details.where(F.col("id") == F.lit(track_id))


def track_rank_card(movement: DataFrame, track_id: int | None = None) -> DataFrame:
    """Rank movement without percentages, plus a one-phrase note per horizon."""
    def note(s: str):
        return F.when(F.col(f"has_rank_delta{s}"), F.col(f"rank_delta{s}").cast("string")) \
            .otherwise(F.col(f"rank_status{s}"))

    cols = [c for c in movement.columns if not c.startswith("play_pct_delta")]
    return _only(movement, "id", track_id).select(*cols, note("_4w").alias("rank_note_4w"),
                                                  note("_6m").alias("rank_note_6m"))


def recency_bucket(details: DataFrame) -> DataFrame:
    """The shortest trailing window with a play, and the plays in it."""
    period, plays = F.lit(None).cast("string"), F.lit(None).cast("long")
    for name, _, _ in reversed(TRAILING_WINDOWS):
        c = F.col(f"scrobbles_{name}")
        period = F.when(c > 0, F.lit(name)).otherwise(period)
        plays = F.when(c > 0, c).otherwise(plays)
    return details.select("id", period.alias("period"), plays.alias("plays"))


def track_daily_history(plays: DataFrame, tracks: DataFrame, track_id: int | None = None) -> DataFrame:
    """Plays per track and local day with a running lifetime total.

    After the daily aggregation a track has at most one row per day, so the
    running-sum window per track is bounded by the days of the history even
    for the hottest track.
    """
    daily = _joined_counts(_only(plays, "track_id", track_id), tracks, "listen_date")
    w = Window.partitionBy("track_id").orderBy("listen_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.join(tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track")), "track_id")
        .select("track_id", F.col("listen_date").alias("day"), "track", F.col("plays").alias("scrobbles"),
                F.sum("plays").over(w).alias("accum_scrobbles"))
    )


def track_hourly_plays(plays: DataFrame, tracks: DataFrame, track_id: int | None = None,
                       dense: bool = False) -> DataFrame:
    """Plays per track and local hour; with one ``track_id`` and ``dense``, all 24 hours."""
    counts = _joined_counts(_only(plays, "track_id", track_id), tracks, "listen_hour").select(
        "track_id", F.col("listen_hour").alias("hour"), "plays")
    if dense and track_id is not None:
        from playledger.operators.overview import dense_hours

        counts = dense_hours(counts.select("hour", "plays")).select(
            F.lit(track_id).cast("long").alias("track_id"), "hour", "plays")
    return counts


def track_weekday_plays(plays: DataFrame, tracks: DataFrame, track_id: int | None = None) -> DataFrame:
    """Plays per track and weekday name, Monday first."""
    counts = _joined_counts(_only(plays, "track_id", track_id), tracks, "day_of_week")
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    return counts.orderBy("track_id", order).select("track_id", "day_of_week", "plays")


def similar_tracks(tracks: DataFrame, track_id: int | None = None, rows_per_salt: int = 5_000) -> DataFrame:
    """Other tracks, by any artist, whose title reduces to the same base title.

    A hash equi-join on the base title. For all tracks, an empty base title
    matches nothing (every title starting with a parenthesis would otherwise
    match every other); for one given track it matches other empty ones.

    A common title ("Intro") can hold a large share of the catalogue, and
    its pairs would all be produced by one task. Every title's probing rows
    are therefore split over ceil(n / rows_per_salt) salts by a hash of the
    track id, and its matching rows are repeated once per salt.
    """
    titled = tracks.select("id", "name", base_title(F.col("name")).alias("base"))
    if track_id is not None:
        left = titled.where(F.col("id") == F.lit(track_id)).select(F.col("id").alias("track_id"), "base")
        other = titled.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"), "base")
        pairs = left.join(other, "base")
    else:
        titled = titled.where(F.col("base") != "")
        sizes = titled.groupBy("base").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_salt)).cast("int").alias("salts"))
        with_salts = titled.join(sizes, "base")
        left = with_salts.select(F.col("id").alias("track_id"), "base",
                                 F.pmod(F.xxhash64("id"), F.col("salts")).cast("int").alias("salt"))
        other = with_salts.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"), "base",
                                  F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"))
        pairs = left.join(other, ["base", "salt"])
    return (
        pairs.where(F.col("track_id") != F.col("other_id"))
        .select("track_id", F.col("other_id").alias("id"), F.col("other_name").alias("track"),
                F.concat(F.lit("/tracks/"), F.col("other_id").cast("string")).alias("track_url"))
    )


def album_share(plays: DataFrame, tracks: DataFrame, track_id: int | None = None,
                scope: str = "album", n: int = 10) -> DataFrame:
    """Each played track's share of its album's plays, top ``n`` per album.

    An album is (artist_id, album_name). The total is taken before the
    limit. With ``track_id``, only that track's album; ``scope='track'``
    keeps only the selected track, whose share is then 1.
    """
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    album_tracks = tracks.where(F.col("album_name").isNotNull()).select(
        F.col("id").alias("track_id"), "artist_id", F.col("album_name").alias("album"), F.col("name").alias("track"))
    if track_id is not None:
        chosen = album_tracks.where(F.col("track_id") == F.lit(track_id)).select("artist_id", "album")
        if scope == "track":
            album_tracks = album_tracks.where(F.col("track_id") == F.lit(track_id))
        else:
            # Null-safe: the tracks without an artist form one album per name.
            own = chosen.select(F.col("artist_id").alias("_a"), F.col("album").alias("_al"))
            same = F.col("artist_id").eqNullSafe(F.col("_a")) & (F.col("album") == F.col("_al"))
            album_tracks = album_tracks.join(own, same, "left_semi")
    per_track = counts.join(album_tracks, "track_id")
    # Album totals by a grouped aggregate (combined map-side), and the top n
    # by a rank-only window, which Spark limits per partition before the
    # shuffle; no window has to hold a whole album.
    totals = per_track.groupBy("artist_id", "album").agg(F.sum("plays").alias("total_album_plays"))
    order = Window.partitionBy("artist_id", "album").orderBy(
        F.col("plays").desc(), F.col("track").asc(), F.col("track_id").asc())
    top = per_track.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")
    # Null-safe on artist_id: tracks without an artist still form one album
    # per name, as they do in the window partition.
    t = totals.select(F.col("artist_id").alias("_a"), F.col("album").alias("_al"), "total_album_plays")
    joined = top.join(t, F.col("artist_id").eqNullSafe(F.col("_a")) & (F.col("album") == F.col("_al")))
    return joined.select(
        "artist_id", "album", "track_id", "track", "plays", "total_album_plays",
        (F.col("plays") / F.col("total_album_plays")).cast("double").alias("pct_of_album"))


def select_track_by_facet(catalog: DataFrame, facets: DataFrame, dimension: str = "track") -> DataFrame:
    """``select_track`` for the top facet value of ``dimension``, chosen by a join.

    The facet value is not brought to the driver: the top facet row (most
    plays, then value ascending) is semi-joined to the catalogue.
    """
    top = (
        facets.where(F.col("dimension") == F.lit(dimension))
        .orderBy(F.col("scrobbles").desc(), F.col("value").asc())
        .limit(1)
        .select(F.col("value").alias(dimension))
    )
    return (
        catalog.join(top, dimension, "left_semi")
        .orderBy(F.col("scrobbles").desc(), F.col("track_id").asc())
        .limit(1)
        .select("track_id", "track")
    )
