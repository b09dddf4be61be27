"""Small hand-built warehouse with known answers for the edge semantics.

All names and plays are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playledger import schemas
from playledger.operators import catalog, models, overview, quality
from playledger.operators.plays import local_plays

AS_OF = dt.datetime(2024, 7, 1)


def ts(month, day, h=10, m=0, s=0, year=2024):
    return int(dt.datetime(year, month, day, h, m, s, tzinfo=dt.timezone.utc).timestamp())


TRACKS = [
    (1, 1, "Harbor", "Tides", 180000, 100),
    (2, 1, "Harbor (Live)", "Tides", 240000, 0),
    (3, 2, "Harbor", "Tides", 0, 50),
    (4, 2, "Ember - Remaster", None, None, 10),
    (5, 2, "Quiet", "Stone", 120000, 20),
    (6, 1, "Drift", "Tides", 60000, 5),
    (7, 3, "Unheard", None, 0, 0),
    (8, 1, "Relic", "Old", 60000, 5),
]
PLAYS = {
    1: [ts(5, 10), ts(6, 3, 0), ts(6, 30), ts(6, 30, 20, 30)],
    2: [ts(5, 6, 0), ts(6, 2, 23, 59, 59), ts(6, 10)],
    3: [ts(6, 30, 11)],
    4: [ts(5, 20)],
    5: [ts(12, 31, 21, year=2023)],
    6: [ts(5, 15), ts(6, 15)],
    8: [ts(3, 1, year=2022)],
}


@pytest.fixture(scope="module")
def wh(spark):
    artists = spark.createDataFrame([(1, "Alder"), (2, "Birch"), (3, "Cedar")], schemas.ARTISTS)
    tracks = spark.createDataFrame(TRACKS, schemas.TRACKS)
    rows = [(tid * 1000 + i, tid, t, False) for tid, times in PLAYS.items() for i, t in enumerate(times)]
    scrobbles = spark.createDataFrame(rows, schemas.SCROBBLES)
    return artists, tracks, scrobbles, local_plays(scrobbles)


def test_rank_movement_four_weeks(wh):
    _, tracks, _, plays = wh
    got = {r["id"]: r for r in models.rank_movement(models.period_counts(plays, tracks, AS_OF)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    want = {
        1: (3, 1, 2.0, 1, 2, 1, "improved"),
        2: (1, 2, -0.5, 2, 1, -1, "declined"),
        3: (1, 0, None, 2, None, None, "new entry"),
        4: (0, 1, -1.0, None, 2, None, "dropped out"),
        5: (0, 0, None, None, None, None, "not ranked"),
        6: (1, 1, 0.0, 2, 2, 0, "unchanged"),
    }
    for i, w in want.items():
        r = got[i]
        assert (r.play_count_4w, r.prev_play_count_4w, r.play_pct_delta_4w, r.rank_4w, r.prev_rank_4w,
                r.rank_delta_4w, r.rank_status_4w) == w, i
        assert r.has_rank_delta_4w == (w[5] is not None)
    six = {i: (r.rank_6m, r.rank_status_6m) for i, r in got.items()}
    assert six == {1: (1, "new entry"), 2: (2, "new entry"), 6: (3, "new entry"), 3: (4, "new entry"),
                   4: (4, "new entry"), 5: (None, "dropped out")}


def test_histogram_rank_equals_window_rank(spark):
    from pyspark.sql import Window

    values = [(i, v) for i, v in enumerate([5, 3, 3, 9, 1, 0, 3, 9, 2, 0, 7])]
    df = spark.createDataFrame(values, "id long, c long")
    ranks = models.count_histogram_ranks(df, "c")
    got = {r["id"]: r["rank"] for r in df.join(ranks, "c", "left").collect()}
    w = Window.orderBy(F.col("c").desc())
    want = {r["id"]: (r["r"] if r["c"] > 0 else None)
            for r in df.withColumn("r", F.rank().over(w)).collect()}
    assert got == want


def test_track_details(wh):
    artists, tracks, _, plays = wh
    got = {r["id"]: r for r in models.track_details(plays, tracks, artists, AS_OF).collect()}
    assert 7 not in got
    one = got[1]
    assert one.pct_global_plays == pytest.approx(0.04)
    assert (one.scrobbles_last_week, one.scrobbles_last_month, one.scrobbles_last_quarter,
            one.scrobbles_last_half_year, one.scrobbles_last_year) == (2, 3, 4, 4, 4)
    assert got[2].pct_global_plays is None


def test_headline_figures(wh):
    artists, tracks, _, plays = wh
    assert overview.total_plays(plays).first()[0] == 13
    assert overview.catalog_artist_count(artists).first()[0] == 3
    assert overview.active_artist_count(plays, tracks, artists).first()[0] == 2
    assert overview.total_minutes(plays, tracks).first()[0] == pytest.approx(29.0)
    assert [tuple(r) for r in overview.artist_chart(plays, tracks, artists).collect()] == [("Alder", 10), ("Birch", 3)]
    assert overview.album_chart(plays, tracks, n=1).first() == ("Tides", 10)
    assert overview.track_chart(plays, tracks, n=1).first() == ("Harbor", 5)
    assert overview.peak_day(plays).first() == (dt.date(2024, 6, 3), 2)
    assert [r[0] for r in overview.available_years(plays).collect()] == [2024, 2022]


def test_hours_and_weeks(wh):
    _, tracks, _, plays = wh
    hours = {r["hour"]: r["plays"] for r in overview.hour_clock(plays).collect()}
    assert len(hours) == 24
    assert {h: n for h, n in hours.items() if n} == {0: 1, 1: 1, 3: 1, 15: 1, 4: 2, 14: 7}
    assert overview.hour_clock(plays).first()["label"] == "12 AM"
    weeks = overview.weekly_trend(plays, tracks).collect()
    assert len(weeks) == 9
    assert weeks[0]["plays"] == pytest.approx(1.0)
    assert weeks[-1]["plays"] == pytest.approx(1.5)


def test_missing_durations(wh):
    artists, tracks, _, plays = wh
    assert quality.missing_duration_artists(tracks, plays, artists).first() == ("Birch", 2, 2)
    # Tied on plays, so ordered by title.
    assert [r["id"] for r in quality.missing_duration_tracks(tracks, plays, artists).collect()] == [4, 3]
    assert quality.popular_missing_durations(plays, tracks, artists, min_plays=0).collect()[0]["id"] == 3


def test_similar_tracks_and_album_share(wh):
    artists, tracks, _, plays = wh
    assert sorted(r["id"] for r in catalog.similar_tracks(tracks, 1).collect()) == [2, 3]
    shares = {r["track_id"]: (r["plays"], r["total_album_plays"]) for r in catalog.album_share(plays, tracks, 1).collect()}
    assert shares == {1: (4, 9), 2: (3, 9), 6: (2, 9)}
    only = catalog.album_share(plays, tracks, 1, scope="track").collect()
    assert [(r["track_id"], r["pct_of_album"]) for r in only] == [(1, 1.0)]


def test_base_titles(spark):
    from playledger.functions.text import base_title

    titles = ["Harbor (Live)", "Harbor - Remaster", "Harbor (Live) - 2011", "Harbor -x", "Re-Entry",
              "Harbor [Live]", "Harbor (Live", "(Intro) Harbor", "Harbor\t(Live)"]
    df = spark.createDataFrame([(t,) for t in titles], "name string")
    got = [r[0] for r in df.select(base_title(F.col("name"))).collect()]
    assert got == ["Harbor", "Harbor", "Harbor", "Harbor", "Re-Entry", "Harbor [Live]", "Harbor (Live", "", "Harbor"]


def test_duration_parsing(spark):
    values = ["3:45", "1:02:03", "215000", "1:75", "1:-30", " 2:00 ", "0", "-5", "a:b", "1:2:3:4", "1.5", "",
              "\t", None, "SKIP", "q", "words", "99999999999999999999"]
    df = spark.createDataFrame([(1, v, i, None) for i, v in enumerate(values)], schemas.DURATION_FIXES)
    got = [(r["duration_ms"], r["status"]) for r in quality.parsed_duration_fixes(df).orderBy("seq").collect()]
    assert got == [
        (225000, "ok"), (3723000, "ok"), (215000, "ok"), (135000, "ok"), (30000, "ok"), (120000, "ok"),
        (None, "rejected"), (None, "rejected"), (None, "rejected"), (None, "rejected"), (None, "rejected"),
        (None, "skipped"), (None, "skipped"), (None, "skipped"), (None, "skipped"), (None, "skipped"),
        (None, "rejected"), (None, "rejected"),
    ]


def test_search_wildcards(spark):
    rows = [(1, "Harbor", "Alder", "Tides", 5), (2, "O'Clock", "Birch", None, 3), (3, "Other", "C_d", "x%y", 1),
            (4, "Hxrbor", "Dune", "TIDES", 2), (5, "back\\slash", "Elm", None, 0)]
    cat = spark.createDataFrame(rows, "track_id long, track string, artist string, album string, scrobbles long")

    def ids(text):
        return [r["track_id"] for r in catalog.search_tracks(cat, text, None).collect()]

    assert ids("  ") == [1, 2, 4, 3, 5]
    assert ids("tides") == [1, 4]
    assert ids("h_rbor") == [1, 4]
    assert ids("o'c") == [2]
    assert ids("%") == [1, 2, 4, 3, 5]
    assert ids("k\\s") == [5]
    facets = {(r["dimension"], r["value"]): r["scrobbles"] for r in catalog.search_facets(
        catalog.search_tracks(cat, "tides", 10)).collect()}
    assert facets == {("track", "Harbor"): 5, ("track", "Hxrbor"): 2, ("artist", "Alder"): 5,
                      ("artist", "Dune"): 2, ("album", "Tides"): 5, ("album", "TIDES"): 2}


def test_salted_similar_titles_match_plain_join(spark, sf0001):
    from playledger.sources.tables import read_table

    tracks = read_table(spark, sf0001, "tracks")
    plain = catalog.similar_tracks(tracks)
    salted = catalog.similar_tracks(tracks, rows_per_salt=1)
    assert sorted(plain.collect()) == sorted(salted.collect())
    assert plain.count() > 0


def test_album_share_for_one_track_matches_all_albums(spark, sf0001):
    from playledger.plans import jobs

    every = {(r["artist_id"], r["album"], r["track_id"]): r for r in jobs.album_share(spark, sf0001).collect()}
    one = jobs.album_share(spark, sf0001, track_id=1).collect()
    assert one
    for r in one:
        assert every[(r["artist_id"], r["album"], r["track_id"])] == r
    only = jobs.album_share(spark, sf0001, scope="track", track_id=1).collect()
    assert [(r["track_id"], r["pct_of_album"]) for r in only] == [(1, 1.0)]


def test_album_share_of_artistless_tracks(spark, odd):
    from playledger.plans import jobs
    from playledger.sources.tables import read_table

    every = {tuple(r) for r in jobs.album_share(spark, odd).where("artist_id is null").collect()}
    assert every
    track = min(r[2] for r in every)
    found = {tuple(r) for r in jobs.album_share(spark, odd, track_id=track).collect()}
    album = read_table(spark, odd, "tracks").where(f"id = {track}").first()["album_name"]
    assert found == {r for r in every if r[1] == album}


def test_listening_streaks_match_plain_python(spark, sf0001):
    import datetime as dt

    from playledger.plans import jobs

    plays = {r["day"]: r["scrobbles"] for r in jobs.daily_plays(spark, sf0001).collect()}
    expected = []
    for scope in ["all", *sorted({f"{d.year:04}" for d in plays})]:
        days = sorted(d for d in plays if scope in ("all", f"{d.year:04}"))
        runs = []
        for d in days:
            if runs and d - runs[-1][-1] == dt.timedelta(1):
                runs[-1].append(d)
            else:
                runs.append([d])
        runs.sort(key=lambda r: (-len(r), r[0]))
        expected += [(scope, k, r[0], r[-1], len(r), sum(map(plays.get, r))) for k, r in enumerate(runs[:10], 1)]
    assert sorted(tuple(r) for r in jobs.listening_streaks(spark, sf0001).collect()) == sorted(expected)


def test_artist_details_sum_the_artists_tracks(wh):
    artists, tracks, _, plays = wh
    got = {r["name"]: r for r in models.artist_details(plays, tracks, artists, AS_OF, n=2).collect()}
    assert set(got) == {"Alder", "Birch"}
    alder = got["Alder"]
    assert (alder["scrobbles"], alder["tracks_played"]) == (10, 4)
    assert alder["total_minutes"] == pytest.approx((4 * 180 + 3 * 240 + 2 * 60 + 60) / 60)
    assert [tuple(t) for t in alder["top_tracks"]] == [(1, "Harbor", 4), (2, "Harbor (Live)", 3)]
    details = models.track_details(plays, tracks, artists, AS_OF).where(F.col("artist") == "Alder").collect()
    for column in ("scrobbles", "scrobbles_last_week", "scrobbles_last_month", "scrobbles_last_year"):
        assert alder[column] == sum(r[column] for r in details)
    # Tracks played equally often come in the order of their names.
    assert [t["track"] for t in got["Birch"]["top_tracks"]] == ["Ember - Remaster", "Harbor"]
