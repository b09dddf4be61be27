"""Declared schemas of every stored and landed table. Nothing is inferred."""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTISTS = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), True),
])

TRACKS = StructType([
    StructField("id", LongType(), False),
    StructField("artist_id", LongType(), True),
    StructField("name", StringType(), True),
    StructField("album_name", StringType(), True),
    StructField("duration_ms", LongType(), True),
    StructField("global_playcount", LongType(), True),
])

SCROBBLES = StructType([
    StructField("id", LongType(), True),
    StructField("track_id", LongType(), True),
    StructField("timestamp", LongType(), True),
    StructField("is_loved", BooleanType(), True),
])

# One landed API page per row; the body is the raw response text.
PLAY_PAGES = StructType([
    StructField("batch", LongType(), True),
    StructField("page", IntegerType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])

# One request for a page of history per row, failed tries included.
PAGE_REQUESTS = StructType([
    StructField("run", LongType(), True),
    StructField("page", IntegerType(), True),
    StructField("from_ts", LongType(), True),
    StructField("to_ts", LongType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])

# One landed track-metadata response per row, keyed by the requested names.
TRACK_INFO = StructType([
    StructField("artist", StringType(), True),
    StructField("track", StringType(), True),
    StructField("fetched_at", TimestampType(), True),
    StructField("body", StringType(), True),
])

DURATION_FIXES = StructType([
    StructField("track_id", LongType(), True),
    StructField("value", StringType(), True),
    StructField("seq", LongType(), True),
    StructField("entered_at", TimestampType(), True),
])

# The streaming service's history export: 23 fields, all as exported.
LISTENING_EXPORT = StructType([
    StructField("ts", StringType(), True),
    StructField("platform", StringType(), True),
    StructField("ms_played", LongType(), True),
    StructField("conn_country", StringType(), True),
    StructField("ip_addr", StringType(), True),
    StructField("master_metadata_track_name", StringType(), True),
    StructField("master_metadata_album_artist_name", StringType(), True),
    StructField("master_metadata_album_album_name", StringType(), True),
    StructField("spotify_track_uri", StringType(), True),
    StructField("episode_name", StringType(), True),
    StructField("episode_show_name", StringType(), True),
    StructField("spotify_episode_uri", StringType(), True),
    StructField("audiobook_title", StringType(), True),
    StructField("audiobook_uri", StringType(), True),
    StructField("audiobook_chapter_uri", StringType(), True),
    StructField("audiobook_chapter_title", StringType(), True),
    StructField("reason_start", StringType(), True),
    StructField("reason_end", StringType(), True),
    StructField("shuffle", BooleanType(), True),
    StructField("skipped", BooleanType(), True),
    StructField("offline", BooleanType(), True),
    StructField("offline_timestamp", LongType(), True),
    StructField("incognito_mode", BooleanType(), True),
])

TABLES = {
    "artists": ARTISTS,
    "tracks": TRACKS,
    "scrobbles": SCROBBLES,
    "play_pages": PLAY_PAGES,
    "page_requests": PAGE_REQUESTS,
    "track_info": TRACK_INFO,
    "duration_fixes": DURATION_FIXES,
    "listening_export": LISTENING_EXPORT,
}
