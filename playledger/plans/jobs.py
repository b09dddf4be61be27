"""One job per report or model, each a function of (spark, folder).

``folder`` holds the stored and landed tables as ``<name>.parquet``. Each
job reads only the columns it needs (Catalyst prunes the scan), applies the
dashboard's default parameters and returns a lazy DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import catalog, company, habits, history, models, overview, quality
from playledger.operators import ingest as ing
from playledger.operators.plays import local_plays as _local_plays
from playledger.session import new_run_dir
from playledger.sources import landing
from playledger.sources.tables import read_table

# Local years the headline tiles use when a report is run for a fixed selection.
HEADLINE_YEARS = (2025, 2026)
SEARCH_TEXT = "harbor"
DEFAULT_TRACK_ID = 1
MODELS_AS_OF = models.DEFAULT_AS_OF


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _plays(spark, folder, years=None, where=None) -> DataFrame:
    return _local_plays(_t(spark, folder, "scrobbles"), years=years, where=where)


def _quarantined(spark, rows: DataFrame, table: str) -> DataFrame:
    """Write rows to a table of their own under the shared folder and return what was written."""
    path = f"{new_run_dir(spark, 'quarantine')}/{table}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _written(counts: DataFrame) -> DataFrame:
    """Counts that several figures need, written under the shared folder and read back."""
    path = new_run_dir(counts.sparkSession, "counts")
    counts.write.parquet(path)
    return counts.sparkSession.read.schema(counts.schema).parquet(path)


# Plays model and overview ------------------------------------------------

def local_plays(spark, folder):
    """Each stored play once per (track, second) with local time and calendar fields."""
    return _plays(spark, folder)


def recent_plays(spark, folder, n=10):
    """The latest plays with track, artist, album and length, for the recent-activity list."""
    return overview.recent_plays(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"), n)


def tracks_played_together(spark, folder, n=10, min_hours=3):
    """For each track the ones most often heard in the same hours."""
    return company.tracks_played_together(_plays(spark, folder), _t(spark, folder, "tracks"), n, min_hours, _written)


def listening_variety(spark, folder):
    """Different artists and tracks of the last week, four weeks and year before each day with plays."""
    return company.listening_variety(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"))


def album_history(spark, folder):
    """Plays per track and the album that was known when it was played."""
    return history.album_history(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"),
                                 _t(spark, folder, "track_info"))


def tag_history(spark, folder):
    """How each local year's plays spread over genre tags."""
    return company.tag_history(_items(spark, folder), _plays(spark, folder), _t(spark, folder, "tracks"),
                               _t(spark, folder, "artists"), landing.track_tags(_t(spark, folder, "track_info")))


def total_plays(spark, folder, years=HEADLINE_YEARS):
    """How many plays fall in the selected local years (default 2025 and 2026)."""
    return overview.total_plays(_plays(spark, folder, years), None)


def catalog_artist_count(spark, folder):
    """How many artists the catalogue holds, played or not."""
    return overview.catalog_artist_count(_t(spark, folder, "artists"))


def active_artist_count(spark, folder, years=None):
    """How many distinct artists were played in the selected local years."""
    return overview.active_artist_count(_plays(spark, folder, years), _t(spark, folder, "tracks"),
                                        _t(spark, folder, "artists"))


def total_minutes(spark, folder, years=None):
    """Listening time in minutes, each play counted at its track's full length."""
    return overview.total_minutes(_plays(spark, folder, years), _t(spark, folder, "tracks"))


def artist_chart(spark, folder, years=None, n=None):
    """Plays per artist, most played first; selected years are pooled."""
    return overview.artist_chart(_plays(spark, folder, years), _t(spark, folder, "tracks"),
                                 _t(spark, folder, "artists"), None, n)


def album_chart(spark, folder, years=None, n=None):
    """Plays per album name, most played first."""
    return overview.album_chart(_plays(spark, folder, years), _t(spark, folder, "tracks"), None, n)


def track_chart(spark, folder, years=None, n=None):
    """Plays per track title, most played first."""
    return overview.track_chart(_plays(spark, folder, years), _t(spark, folder, "tracks"), None, n)


def daily_plays(spark, folder, years=None):
    """Plays per local day, the calendar heatmap's data."""
    return overview.daily_plays(_plays(spark, folder, years))


def listening_streaks(spark, folder, n=10):
    """The longest runs of consecutive days with plays, over the whole history and per year."""
    return overview.listening_streaks(_plays(spark, folder), n)


def peak_day(spark, folder, years=None):
    """The local day with the most plays; ties go to the earliest day."""
    return overview.peak_day(_plays(spark, folder, years))


def daily_hours(spark, folder, years=None):
    """Listening hours per local day."""
    return overview.daily_hours(_plays(spark, folder, years), _t(spark, folder, "tracks"))


def avg_daily_plays(spark, folder, years=None):
    """Average plays per day with at least one play."""
    return overview.avg_daily_plays(_plays(spark, folder, years))


def avg_daily_hours(spark, folder, years=None):
    """Average listening hours per day with at least one play."""
    return overview.avg_daily_hours(_plays(spark, folder, years), _t(spark, folder, "tracks"))


def hourly_plays(spark, folder):
    """Plays per local hour of day over the whole history."""
    return overview.hourly_plays(_plays(spark, folder))


def hour_clock(spark, folder):
    """All 24 local hours with labels and play counts, zero for silent hours."""
    return overview.hour_clock(_plays(spark, folder))


def weekly_trend(spark, folder):
    """Weekly plays and hours, each smoothed over the week and its present neighbours."""
    return overview.weekly_trend(_plays(spark, folder), _t(spark, folder, "tracks"))


def available_years(spark, folder):
    """The local years that have plays, for the year picker."""
    return overview.available_years(_plays(spark, folder))


def year_in_review(spark, folder):
    """Per local year: plays, minutes, active artists, top artist and track, busiest day."""
    return overview.year_in_review(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"), _written)


def overview_headline(spark, folder, years=None):
    """The dashboard's headline row for a year selection, in one job."""
    return overview.overview_headline(_plays(spark, folder), _t(spark, folder, "tracks"),
                                      _t(spark, folder, "artists"), years, _written)


def top_artists(spark, folder, years=HEADLINE_YEARS, n=10):
    """The ten most played artists in the headline years."""
    return overview.artist_chart(_plays(spark, folder, years), _t(spark, folder, "tracks"),
                                 _t(spark, folder, "artists"), None, n)


# Models -----------------------------------------------------------------

def track_details(spark, folder, as_of=MODELS_AS_OF):
    """Lifetime and trailing play statistics for every played track."""
    return models.track_details(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"),
                                as_of)


def artist_details(spark, folder, as_of=MODELS_AS_OF, n=10):
    """Lifetime and trailing play statistics for every played artist, with its top tracks."""
    return models.artist_details(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"),
                                 as_of, n)


def listening_sessions(spark, folder, gap_minutes=30):
    """When, how long and how varied each sitting was."""
    return habits.listening_sessions(_plays(spark, folder), _t(spark, folder, "tracks"), gap_minutes)


def discovery_history(spark, folder):
    """How much new music each month brought."""
    return habits.discovery_history(_plays(spark, folder), _t(spark, folder, "tracks"), _t(spark, folder, "artists"))


def _period_counts(spark, folder, as_of):
    lo = models.period_window_start(as_of)
    plays = _plays(spark, folder, where=F.col("timestamp") >= F.lit(lo))
    return models.period_counts(plays, _t(spark, folder, "tracks"), as_of)


def period_counts(spark, folder, as_of=MODELS_AS_OF):
    """Plays per track in the current and previous four-week and six-month periods."""
    return _period_counts(spark, folder, as_of)


def period_ranks(spark, folder, as_of=MODELS_AS_OF):
    """Competition rank of each track by plays in each of the four periods."""
    return models.period_ranks(_period_counts(spark, folder, as_of))


def rank_movement(spark, folder, as_of=MODELS_AS_OF):
    """How each recently played track's plays and rank moved between periods."""
    return models.rank_movement(_period_counts(spark, folder, as_of))


def weekly_rank_history(spark, folder):
    """Each track's weekly chart rank against its rank the week before."""
    return models.weekly_rank_history(_plays(spark, folder), _t(spark, folder, "tracks"), _written)


# Catalogue and drill-downs ---------------------------------------------

def _catalog(spark, folder):
    return catalog.track_catalog(_t(spark, folder, "tracks"), _t(spark, folder, "artists"), _plays(spark, folder))


def track_catalog(spark, folder, limit=None, offset=0):
    """Every catalogued track with its plays, unplayed ones included, most played first."""
    return catalog.track_catalog(_t(spark, folder, "tracks"), _t(spark, folder, "artists"), _plays(spark, folder),
                                 limit, offset)


def track_links(spark, folder):
    """The page link of every track."""
    return catalog.track_links(_t(spark, folder, "tracks"))


def track_lookup(spark, folder):
    """Each stored track's natural key (artist name, track name) and id."""
    return catalog.track_lookup(_t(spark, folder, "tracks"), _t(spark, folder, "artists"))


def _matching(spark, folder, predicate):
    return catalog.catalog_where(_t(spark, folder, "tracks"), _t(spark, folder, "artists"),
                                 _t(spark, folder, "scrobbles"), predicate)


def search_tracks(spark, folder, text=SEARCH_TEXT, n=10):
    """Catalogue tracks whose title, artist or album contains the search text."""
    return catalog.search_tracks(_matching(spark, folder, catalog.search_predicate(text)), text, n)


def search_facets(spark, folder, text=SEARCH_TEXT, n=10):
    """Summed plays of the search hits per track title, artist and album."""
    hits = catalog.search_tracks(_matching(spark, folder, catalog.search_predicate(text)), text, n)
    return catalog.search_facets(hits, n)


def select_track(spark, folder, dimension="track", value=None, text=SEARCH_TEXT):
    """The track a facet selection points to; by default the top track facet of the search."""
    if value is not None:
        return catalog.select_track(_matching(spark, folder, F.col(dimension) == F.lit(value)), dimension, value)
    hits = catalog.search_tracks(_matching(spark, folder, catalog.search_predicate(text)), text, 10)
    facets = catalog.search_facets(hits, 10)
    return catalog.select_track_by_facet(_catalog(spark, folder), facets, dimension)


def track_card(spark, folder, track_id=DEFAULT_TRACK_ID, as_of=MODELS_AS_OF):
    """The detail card of one track."""
    plays = _plays(spark, folder, where=F.col("track_id") == F.lit(track_id))
    details = models.track_details(plays, _t(spark, folder, "tracks"), _t(spark, folder, "artists"), as_of)
    return catalog.track_card(details, track_id)


def track_rank_card(spark, folder, as_of=MODELS_AS_OF, track_id=None):
    """Rank movement with a one-phrase note per horizon, as the track page shows it."""
    return catalog.track_rank_card(models.rank_movement(_period_counts(spark, folder, as_of)), track_id)


def recency_bucket(spark, folder, as_of=MODELS_AS_OF):
    """The shortest trailing window in which each played track was played."""
    return catalog.recency_bucket(track_details(spark, folder, as_of))


def track_daily_history(spark, folder, track_id=None):
    """Each track's plays per local day with a running lifetime total."""
    return catalog.track_daily_history(_plays(spark, folder), _t(spark, folder, "tracks"), track_id)


def similar_tracks(spark, folder, track_id=None):
    """Other versions of each track: tracks whose title has the same base title."""
    return catalog.similar_tracks(_t(spark, folder, "tracks"), track_id)


def track_hourly_plays(spark, folder, track_id=None):
    """Each track's plays per local hour."""
    return catalog.track_hourly_plays(_plays(spark, folder), _t(spark, folder, "tracks"), track_id)


def track_weekday_plays(spark, folder, track_id=None):
    """Each track's plays per weekday, Monday first."""
    return catalog.track_weekday_plays(_plays(spark, folder), _t(spark, folder, "tracks"), track_id)


def album_share(spark, folder, scope="album", track_id=None):
    """Each played track's share of its album's plays, top ten per album.

    For one selected track, only the plays of that album's tracks are counted.
    """
    tracks = _t(spark, folder, "tracks")
    scrobbles = _t(spark, folder, "scrobbles")
    if track_id is not None:
        chosen = tracks.where(F.col("id") == F.lit(track_id)).select(
            F.col("artist_id").alias("_a"), F.col("album_name").alias("_al"))
        same = F.col("artist_id").eqNullSafe(F.col("_a")) & (F.col("album_name") == F.col("_al"))
        ids = tracks.join(chosen, same, "left_semi").select(F.col("id").alias("track_id"))
        scrobbles = scrobbles.join(ids, "track_id", "left_semi")
    return catalog.album_share(_local_plays(scrobbles), tracks, track_id, scope)


# Data quality -------------------------------------------------------------

def missing_duration_artists(spark, folder, rank_by="plays", limit=1):
    """The artist whose tracks most need a length fixed."""
    return quality.missing_duration_artists(_t(spark, folder, "tracks"), _plays(spark, folder),
                                            _t(spark, folder, "artists"), rank_by, limit)


def missing_duration_tracks(spark, folder, artist=None, limit=15):
    """One artist's tracks without a length, most played first, as a worklist."""
    return quality.missing_duration_tracks(_t(spark, folder, "tracks"), _plays(spark, folder),
                                           _t(spark, folder, "artists"), artist, limit)


def popular_missing_durations(spark, folder, min_plays=50):
    """Well-played tracks whose length is recorded as zero."""
    return quality.popular_missing_durations(_plays(spark, folder), _t(spark, folder, "tracks"),
                                             _t(spark, folder, "artists"), min_plays)


def parsed_duration_fixes(spark, folder):
    """Each typed track length parsed and marked ok, rejected or skipped."""
    return quality.parsed_duration_fixes(_t(spark, folder, "duration_fixes"))


def integrity_report(spark, folder):
    """Violations of the constraints the stored tables should meet."""
    return quality.integrity_report(_t(spark, folder, "artists"), _t(spark, folder, "tracks"),
                                    _t(spark, folder, "scrobbles"))


# Landed data ---------------------------------------------------------------

def _items(spark, folder):
    return landing.normalized_plays(_t(spark, folder, "play_pages"))


def normalized_plays(spark, folder):
    """Landed page bodies flattened into clean play items."""
    return _items(spark, folder)


def rejected_play_items(spark, folder):
    """Landed items that cannot become plays, with the reason, written to a quarantine table."""
    return _quarantined(spark, landing.rejected_play_items(_t(spark, folder, "play_pages")), "rejected_items")


def landing_audit(spark, folder):
    """Every landed page row classified: ok, error, no plays or malformed.

    The bodies that can't be parsed are written to a quarantine table.
    """
    pages = _t(spark, folder, "play_pages")
    parsed = landing.landed_rows(pages).where(F.col("reason") == landing.MALFORMED_PAGE)
    _quarantined(spark, parsed.select("batch", "page", "fetched_at", "body"), "malformed_pages")
    return landing.landing_audit(pages)


def missing_pages(spark, folder):
    """The history pages that each fetch run never got, with the time range to fetch again."""
    return landing.missing_pages(_t(spark, folder, "page_requests"))


def track_info_latest(spark, folder):
    """One usable metadata answer per requested artist and track."""
    return landing.track_info_latest(_t(spark, folder, "track_info"))


def high_water_mark(spark, folder):
    """The latest stored play time, where the next increment starts."""
    return ing.high_water_mark(_t(spark, folder, "scrobbles"))


def first_seen_album(spark, folder):
    """The first non-empty album per landed artist and track, in fetch order."""
    return ing.first_seen_album(_items(spark, folder))


def new_artists(spark, folder):
    """Landed artist names the artist table does not hold yet."""
    return ing.new_artists(_items(spark, folder), _t(spark, folder, "artists"))


def new_tracks(spark, folder):
    """Landed (artist, track) pairs the track table does not hold yet."""
    return ing.new_tracks(_items(spark, folder), track_lookup(spark, folder))


def enriched_new_tracks(spark, folder):
    """New tracks with album, length and global play count from metadata."""
    items = _items(spark, folder)
    new = ing.new_tracks(items, track_lookup(spark, folder))
    return ing.enriched_new_tracks(new, track_info_latest(spark, folder), ing.first_seen_album(items))


def resolved_plays(spark, folder):
    """Landed plays with names swapped for stored track ids."""
    return ing.resolved_plays(_items(spark, folder), track_lookup(spark, folder))


def new_unique_plays(spark, folder):
    """The landed plays to append: one per track and second, none already stored."""
    return ing.new_unique_plays(resolved_plays(spark, folder), _t(spark, folder, "scrobbles"))
