"""Dashboard overview: headline figures, charts and listening-time series.

Every operator takes the plays model (``local_plays``) plus the dimensions
it needs. Plays are aggregated per track (or per track and day) before any
dimension join, so the joins see one row per group instead of one per play
and a hot track cannot skew them. Ties are broken by name or day ascending
so that every limit has a total order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.timefn import in_local_years

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def _in_years(plays: DataFrame, years: Iterable[int] | None) -> DataFrame:
    pred = in_local_years(F.col("ts_utc"), years)
    return plays if pred is None else plays.where(pred)


def _track_counts(plays: DataFrame, *keys: str) -> DataFrame:
    return plays.groupBy("track_id", *keys).agg(F.count(F.lit(1)).alias("plays"))


def _limit(df: DataFrame, n: int | None) -> DataFrame:
    return df if n is None else df.limit(n)


def recent_plays(plays: DataFrame, tracks: DataFrame, artists: DataFrame, n: int = 10) -> DataFrame:
    """The n latest plays with track, artist, album and length in minutes.

    Only each track's own n latest plays are joined; Spark applies that limit before the shuffle.
    """
    latest = Window.partitionBy("track_id").orderBy(F.col("ts_utc").desc())
    joined = (
        plays.select("id", "track_id", "ts_utc", "ts_local")
        .withColumn("position", F.row_number().over(latest)).where(F.col("position") <= n)
        .join(tracks.select(F.col("id").alias("track_id"), "artist_id", F.col("name").alias("track"),
                            F.col("album_name").alias("album"), "duration_ms"), "track_id")
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
    )
    return (
        joined.orderBy(F.col("ts_utc").desc(), F.col("track_id").asc())
        .limit(n)
        .select("id", "ts_local", "track", "artist", "album",
                (F.col("duration_ms") / F.lit(float(MS_PER_MINUTE))).alias("duration_min"))
    )


def total_plays(plays: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    return _in_years(plays, years).agg(F.count(F.lit(1)).alias("total_scrobbles"))


def catalog_artist_count(artists: DataFrame) -> DataFrame:
    return artists.agg(F.count_distinct("id").alias("total_artists"))


def active_artist_count(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                        years: Iterable[int] | None = None) -> DataFrame:
    played = _in_years(plays, years).select("track_id").distinct()
    return (
        played.join(tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
        .join(artists.select(F.col("id").alias("artist_id")), "artist_id")
        .agg(F.count_distinct("artist_id").alias("total_artists"))
    )


def total_minutes(plays: DataFrame, tracks: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Full track length summed over plays, in minutes; NULL when no play joins."""
    counts = _track_counts(_in_years(plays, years))
    return (
        counts.join(tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id")
        .agg((F.sum(F.col("plays") * F.col("duration_ms")) / F.lit(float(MS_PER_MINUTE))).alias("total_time"))
    )


def artist_chart(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                 years: Iterable[int] | None = None, n: int | None = None) -> DataFrame:
    """Plays per artist, most played first; selected years are pooled."""
    counts = _track_counts(_in_years(plays, years))
    chart = (
        counts.join(tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
        .join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
        .groupBy("artist")
        .agg(F.sum("plays").alias("scrobbles"))
        .orderBy(F.col("scrobbles").desc(), F.col("artist").asc())
    )
    return _limit(chart, n)


def album_chart(plays: DataFrame, tracks: DataFrame,
                years: Iterable[int] | None = None, n: int | None = None) -> DataFrame:
    """Plays per album name; equal names by different artists merge."""
    counts = _track_counts(_in_years(plays, years))
    chart = (
        counts.join(tracks.where(F.col("album_name").isNotNull())
                    .select(F.col("id").alias("track_id"), F.col("album_name").alias("album")), "track_id")
        .groupBy("album")
        .agg(F.sum("plays").alias("scrobbles"))
        .orderBy(F.col("scrobbles").desc(), F.col("album").asc())
    )
    return _limit(chart, n)


def track_chart(plays: DataFrame, tracks: DataFrame,
                years: Iterable[int] | None = None, n: int | None = None) -> DataFrame:
    """Plays per track title; equal titles by different artists merge."""
    counts = _track_counts(_in_years(plays, years))
    chart = (
        counts.join(tracks.select(F.col("id").alias("track_id"), F.col("name").alias("track")), "track_id")
        .groupBy("track")
        .agg(F.sum("plays").alias("scrobbles"))
        .orderBy(F.col("scrobbles").desc(), F.col("track").asc())
    )
    return _limit(chart, n)


def daily_plays(plays: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Plays per local day with at least one play, newest first."""
    return (
        _in_years(plays, years).groupBy(F.col("listen_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("scrobbles"))
        .orderBy(F.col("day").desc())
    )


def listening_streaks(plays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest runs of consecutive local days with plays, in scope 'all' and per year.

    A streak over New Year counts whole in 'all' and is cut in two for the years. Ties
    go to the earlier start. Windows hold one row per day, so they are bounded by the calendar.
    """
    days = plays.where(F.col("listen_date").isNotNull()).groupBy(F.col("listen_date").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"))
    scoped = days.select("day", "plays", F.explode(F.array(F.lit("all"), F.date_format("day", "yyyy"))).alias("scope"))
    # In an unbroken run, the day minus its number stays the same.
    number = F.row_number().over(Window.partitionBy("scope").orderBy("day"))
    streaks = (
        scoped.withColumn("run", F.date_sub("day", number)).groupBy("scope", "run")
        .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("days"),
             F.sum("plays").alias("scrobbles"))
    )
    longest = Window.partitionBy("scope").orderBy(F.col("days").desc(), F.col("start_day"))
    return (
        streaks.withColumn("position", F.row_number().over(longest).cast("long")).where(F.col("position") <= n)
        .select("scope", "position", "start_day", "end_day", "days", "scrobbles")
    )


def peak_day(plays: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """The busiest local day; ties go to the earliest day."""
    return daily_plays(plays, years).orderBy(F.col("scrobbles").desc(), F.col("day").asc()).limit(1)


def daily_hours(plays: DataFrame, tracks: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Listening hours per local day, each play counted at its track's length."""
    counts = _track_counts(_in_years(plays, years), "listen_date")
    return (
        counts.join(tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id")
        .groupBy(F.col("listen_date").alias("day"))
        .agg((F.sum(F.col("plays") * F.col("duration_ms")) / F.lit(float(MS_PER_HOUR))).alias("total_listen_time_hrs"))
        .orderBy(F.col("day").desc())
    )


def avg_daily_plays(plays: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Mean plays over the days that have plays; silent days are not zeros."""
    return daily_plays(plays, years).agg(F.avg("scrobbles").cast("double").alias("avg_counts"))


def avg_daily_hours(plays: DataFrame, tracks: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    return daily_hours(plays, tracks, years).agg(F.avg("total_listen_time_hrs").alias("avg_time"))


def hourly_plays(plays: DataFrame, dense: bool = False) -> DataFrame:
    """Plays per local hour of day over the whole history.

    Silent hours are absent, or 0 with ``dense`` (as the clock chart draws them).
    """
    counts = plays.groupBy(F.col("listen_hour").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    if dense:
        counts = dense_hours(counts)
    return counts.orderBy("hour")


def dense_hours(counts: DataFrame) -> DataFrame:
    """All 24 hours (hour, plays) from sparse hourly counts, 0 where absent."""
    hours = counts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    # 24 rows on the build side, a fixed bound.
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce(F.col("plays"), F.lit(0).cast("long")).alias("plays"))


def hour_label(hour):
    """'12 AM', '1 AM' ... '11 AM', '12 PM', '1 PM' ... '11 PM'."""
    twelve = F.when(hour % 12 == 0, F.lit(12)).otherwise(hour % 12)
    return F.concat(twelve.cast("string"), F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def hour_clock(plays: DataFrame) -> DataFrame:
    """All 24 hours with labels and play counts, zero for silent hours."""
    return (
        hourly_plays(plays, dense=True)
        .select("hour", hour_label(F.col("hour")).alias("label"), "plays")
        .orderBy("hour")
    )


def weekly_trend(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Weekly plays and hours, each a centred moving average over 3 present weeks.

    The window runs over one row per week with a play, which is bounded by
    the length of the history, so ordering it in a single partition is cheap.
    """
    counts = _track_counts(plays.withColumn("week", F.trunc("listen_date", "week")), "week")
    weekly = (
        counts.join(tracks.select(F.col("id").alias("track_id"), "duration_ms"), "track_id")
        .groupBy("week")
        .agg(F.sum("plays").alias("c"),
             (F.sum(F.col("plays") * F.col("duration_ms")) / F.lit(float(MS_PER_HOUR))).alias("h"))
    )
    w = Window.orderBy("week").rowsBetween(-1, 1)
    return weekly.select(
        "week",
        F.avg("c").over(w).cast("double").alias("plays"),
        F.avg("h").over(w).alias("hours"),
    ).orderBy("week")


def available_years(plays: DataFrame) -> DataFrame:
    return plays.select(F.year("listen_date").alias("year")).distinct().orderBy(F.col("year").desc())


def _top_name(name: str, count: str = "scrobbles"):
    """The name with the largest count, ties by name ascending (an aggregate)."""
    return F.min_by(F.col(name), F.struct((-F.col(count)).alias("k"), F.col(name).alias("n")))


def _day_track_counts(plays: DataFrame) -> DataFrame:
    """Plays per (local day, track): the one aggregate the summaries derive from.

    Every figure of a summary is a roll-up of this table, so all branches of
    the plan share its single dedup and aggregation exchange.
    """
    return plays.groupBy("listen_date", "track_id").agg(F.count(F.lit(1)).alias("plays"))


def _summary(day_track: DataFrame, tracks: DataFrame, artists: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """Per-``keys`` roll-ups of a (day, track) count table, each keyed by ``keys``."""
    per_track = day_track.groupBy(*keys, "track_id").agg(F.sum("plays").alias("plays"))
    named = per_track.join(
        tracks.select(F.col("id").alias("track_id"), "artist_id", F.col("name").alias("track"),
                      F.col("album_name").alias("album"), "duration_ms"), "track_id")
    with_artist = named.join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")),
                             "artist_id")
    per_day = day_track.groupBy(*keys, "listen_date").agg(F.sum("plays").alias("n"))

    def top(df: DataFrame, name: str, out: str) -> DataFrame:
        return (df.groupBy(*keys, name).agg(F.sum("plays").alias("scrobbles"))
                .groupBy(*keys).agg(_top_name(name).alias(out)))

    return {
        "plays": day_track.groupBy(*keys).agg(F.sum("plays").cast("long").alias("plays")),
        "minutes": named.groupBy(*keys).agg(
            (F.sum(F.col("plays") * F.col("duration_ms")) / F.lit(float(MS_PER_MINUTE))).alias("minutes")),
        "active": with_artist.groupBy(*keys).agg(F.count_distinct("artist_id").alias("active_artists")),
        "top_artist": top(with_artist, "artist", "top_artist"),
        "top_album": top(named.where(F.col("album").isNotNull()), "album", "top_album"),
        "top_track": top(named, "track", "top_track"),
        "avg_daily": per_day.groupBy(*keys).agg(F.avg("n").cast("double").alias("avg_daily_plays")),
        "peak": per_day.groupBy(*keys).agg(
            F.min_by(F.struct(F.col("listen_date").alias("d"), F.col("n").alias("c")),
                     F.struct((-F.col("n")).alias("k"), F.col("listen_date").alias("d2"))).alias("peak")),
    }


def as_it_is(counts: DataFrame) -> DataFrame:
    return counts


def overview_headline(plays: DataFrame, tracks: DataFrame, artists: DataFrame, years: Iterable[int] | None = None,
                      keep: Callable[[DataFrame], DataFrame] = as_it_is) -> DataFrame:
    """The headline row for a year selection, as one plan and one job.

    Figures are roll-ups of one (day, track) count table; the one-row
    results are stacked by name and folded into one row, so no cross join
    is needed. The peak day always covers all years.

    ``keep`` may write the count table and return what was written, so that the plays are read once
    however many figures come from them.
    """
    everything = keep(_day_track_counts(plays))
    chosen = everything if years is None else everything.where(F.year("listen_date").isin([int(y) for y in years]))
    part = _summary(chosen, tracks, artists, [])
    peak_all = part["peak"] if years is None else _summary(everything, tracks, artists, [])["peak"]
    pieces = [
        part["plays"].select(F.col("plays").alias("total_scrobbles")),
        artists.agg(F.count_distinct("id").alias("catalog_artists")),
        part["active"],
        part["minutes"].select(F.col("minutes").alias("total_minutes")),
        part["top_artist"], part["top_album"], part["top_track"], part["avg_daily"],
        peak_all.select(F.col("peak.d").alias("peak_day"), F.col("peak.c").alias("peak_day_scrobbles")),
    ]
    stacked = pieces[0]
    for p in pieces[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = ["total_scrobbles", "catalog_artists", "active_artists", "total_minutes", "top_artist",
            "top_album", "top_track", "avg_daily_plays", "peak_day", "peak_day_scrobbles"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols]).select(
        F.coalesce(F.col("total_scrobbles"), F.lit(0)).cast("long").alias("total_scrobbles"),
        F.col("catalog_artists").cast("long"),
        F.coalesce(F.col("active_artists"), F.lit(0)).cast("long").alias("active_artists"),
        "total_minutes", "top_artist", "top_album", "top_track", "avg_daily_plays", "peak_day",
        F.col("peak_day_scrobbles").cast("long"),
    )


def year_in_review(plays: DataFrame, tracks: DataFrame, artists: DataFrame,
                   keep: Callable[[DataFrame], DataFrame] = as_it_is) -> DataFrame:
    """Per local year: plays, minutes, active artists, top artist and track, busiest day.

    Every figure is a per-year roll-up of one (day, track) count table; the
    per-year results have one row per year and are joined on it. ``keep`` is as in ``overview_headline``.
    """
    day_track = keep(_day_track_counts(plays)).withColumn("year", F.year("listen_date"))
    part = _summary(day_track, tracks, artists, ["year"])
    out = part["plays"]
    for name in ("minutes", "active", "top_artist", "top_track", "peak"):
        out = out.join(part[name], "year", "left")
    return (
        out.select(F.col("year").cast("int"), "plays", "minutes", F.col("active_artists").cast("long"),
                   "top_artist", "top_track", F.col("peak.d").alias("peak_day"))
        .orderBy("year")
    )
