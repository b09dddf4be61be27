"""Albums as they were known at each play, and variety from sketches against exact counts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from playledger.operators import history
from playledger.operators.plays import local_plays
from playledger.plans import jobs, runs
from playledger.sources.tables import read_table


def test_plays_get_the_album_known_at_their_time(spark):
    # Made-up answers: an album changes, is repeated, and comes back.
    at = lambda day: dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    seconds = lambda day: int(at(day).timestamp())
    body = lambda album: json.dumps({"track": {"album": {"title": album} if album else None}})
    info = spark.createDataFrame(
        [("A", "t", at(5), body("one")), ("A", "t", at(7), body("one")), ("A", "t", at(9), body("two")), ("A", "t", at(9), '{"error": 6}'),
         ("A", "t", at(11), body(None)), ("A", "t", at(12), body("one")), ("A", "other", at(1), body("x"))],
        "artist string, track string, fetched_at timestamp, body string")
    artists = spark.createDataFrame([(1, "A")], "id long, name string")
    tracks = spark.createDataFrame([(7, 1, "t", "old"), (8, 1, "unasked", "old")], "id long, artist_id long, name string, album_name string")
    times = [seconds(d) for d in (2, 5, 8, 9, 10, 11, 12, 30)] + [seconds(5) - 1, 0]
    plays = spark.createDataFrame([(i, track, t, False) for i, t in enumerate(times) for track in (7, 8)],
                                  "id long, track_id long, timestamp long, is_loved boolean")
    found = history.album_history(local_plays(plays), tracks, artists, info)
    assert {(r.album, r.valid_from, r.valid_to): r.scrobbles for r in found.collect()} == {
        ("old", None, seconds(5)): 2, ("one", seconds(5), seconds(9)): 2, ("two", seconds(9), seconds(11)): 2,
        (None, seconds(11), seconds(12)): 1, ("one", seconds(12), None): 2}


def test_every_play_of_a_described_track_counts_once(spark, odd):
    found = jobs.album_history(spark, odd)
    per_track = found.groupBy("track_id").agg(F.sum("scrobbles").alias("n"))
    plays = local_plays(read_table(spark, odd, "scrobbles")).where("ts_utc <> 0").groupBy("track_id").count()
    joined = per_track.join(plays, "track_id")
    assert joined.count() == per_track.count() > 0 and joined.where("n <> count").count() == 0


def test_sketches_are_close_and_can_be_extended(spark, sf001):
    plays, tracks = local_plays(read_table(spark, sf001, "scrobbles")), read_table(spark, sf001, "tracks")
    exact = plays.where("ts_utc <> 0").join(tracks.select(F.col("id").alias("track_id"), "artist_id"), "track_id")
    halves = [history.daily_sketches(plays.where(F.pmod("ts_utc", F.lit(2)) == k), tracks) for k in (0, 1)]
    whole = {(r.period, r.start): r for r in runs.estimated_variety(spark, sf001).collect()}
    for period in ("month", "year"):
        counts = exact.groupBy(F.trunc("listen_date", period).alias("start")).agg(F.countDistinct("artist_id"), F.countDistinct("track_id")).collect()
        parts = {r.start: r for r in history.estimated_variety(halves[0].unionByName(halves[1]), period).collect()}
        assert len(counts) == sum(key[0] == period for key in whole)
        for start, artists, tracks_played in counts:
            for found in (whole[period, start], parts[start]):
                assert abs(found.artists - artists) <= 0.02 * artists and abs(found.tracks - tracks_played) <= 0.02 * tracks_played
