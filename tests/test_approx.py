"""Estimates against exact answers on the odd tables and sf0.01."""

import os

import pytest
from pyspark.sql import functions as F

from playledger.operators import approx, overview
from playledger.operators.plays import local_plays
from playledger.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_top_tracks_bounds(spark, folder):
    scrobbles = read_table(spark, folder, "scrobbles")
    plays = local_plays(scrobbles)
    n = plays.count()
    exact = {r["track_id"]: r["c"] for r in plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["track_id"]: r["est_plays"] for r in approx.approx_top_tracks(scrobbles).collect()}
    assert {t for t, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[t] >= 0.005 * n for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)


def test_active_artists_within_two_percent(spark, folder):
    scrobbles, tracks, artists = (read_table(spark, folder, t) for t in ("scrobbles", "tracks", "artists"))
    plays = local_plays(scrobbles)
    got = {r["year"]: r["approx_artists"] for r in approx.approx_active_artists(scrobbles, tracks, artists).collect()}
    years = [r["year"] for r in overview.available_years(plays).collect()]
    for y in years:
        exact = overview.active_artist_count(plays, tracks, artists, [y]).first()[0]
        if exact:
            assert abs(got[y] - exact) <= 0.02 * exact, y
        else:
            assert y not in got


def test_daily_quantiles_are_observed_values(spark, folder):
    plays = local_plays(read_table(spark, folder, "scrobbles"))
    daily = overview.daily_plays(plays)
    counts = sorted(r["scrobbles"] for r in daily.collect())
    n = len(counts)
    for r in approx.approx_daily_play_quantiles(daily).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert ranks, r
        assert min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n
