"""Export-to-history play matching against a pairwise brute force.

All names and plays are made up for this test.
"""

import random

from playledger import schemas
from playledger.operators.export import export_play_matching
from playledger.operators.plays import local_plays
from playledger.plans import runs

TOL = 300


def _brute(export_rows, stored, lookup):
    """Mutual-nearest pairs within the tolerance, ties by stored id then export time."""
    ex = {}
    for artist, track, ts, ms in export_rows:
        key = (artist, track, ts)
        ex[key] = max(ex.get(key, ms), ms) if ms is not None else ex.get(key)
    cands = []
    for (artist, track, ts), ms in ex.items():
        start = ts - (ms or 0) // 1000
        tid = lookup.get((artist, track))
        for sid, stid, sts in stored:
            if tid is not None and stid == tid and abs(sts - start) <= TOL:
                cands.append(((artist, track, ts), sid, abs(sts - start), sts - start))
    best_e = {}
    for c in sorted(cands, key=lambda c: (c[2], c[1])):
        best_e.setdefault(c[0], c)
    best_s = {}
    for c in sorted(cands, key=lambda c: (c[2], c[0][2], c[0][0], c[0][1])):
        best_s.setdefault(c[1], c)
    out = {}
    for key, c in best_e.items():
        if best_s[c[1]] is c:
            out[key] = (c[1], c[3])
    return ex, out


def test_matching_matches_brute_force(spark):
    rnd = random.Random(7)
    artists = [(1, "Alder"), (2, "Birch")]
    tracks = [(10, 1, "Harbor", None, 0, 0), (11, 1, "Drift", None, 0, 0), (12, 2, "Harbor", None, 0, 0)]
    lookup = {("Alder", "Harbor"): 10, ("Alder", "Drift"): 11, ("Birch", "Harbor"): 12}
    stored = []
    export_rows = []
    base = 1_700_000_000
    sid = 1
    for i in range(120):
        tid = rnd.choice([10, 11, 12])
        start = base + i * 400 + rnd.randint(-50, 50)
        stored.append((sid, tid, start))
        sid += 1
        name = [k for k, v in lookup.items() if v == tid][0]
        ms = rnd.choice([20_000, 180_000, 240_000])
        skew = rnd.choice([-400, -120, 0, 30, 250, 900])
        export_rows.append((name[0], name[1], start + ms // 1000 + skew, ms))
    # Two export plays competing for one stored play, a repeated export row,
    # and a track the history does not know.
    export_rows.append(("Alder", "Harbor", stored[0][2] + 200, 180_000))
    export_rows.append(export_rows[3])
    export_rows.append(("Cedar", "Quiet", base, 200_000))
    scrob = spark.createDataFrame([(s, t, ts, False) for s, t, ts in stored], schemas.SCROBBLES)
    ex_df = spark.createDataFrame(export_rows, "artist string, track string, timestamp long, ms_played long")
    got = export_play_matching(ex_df, local_plays(scrob), spark.createDataFrame(tracks, schemas.TRACKS),
                               spark.createDataFrame(artists, schemas.ARTISTS), TOL).collect()
    ex, want = _brute(export_rows, stored, lookup)
    assert len(got) == len(ex)
    for r in got:
        key = (r["artist"], r["track"], r["timestamp"])
        if key in want:
            assert (r["matched_id"], r["offset_s"]) == want[key], key
            assert r["status"] == "matched"
        elif r["matched_id"] is None:
            assert r["status"] == ("unmatched_short" if (ex[key] or 0) < 30_000 else "unmatched")
    _assert_complete(got, stored, lookup)


def _assert_complete(got, stored, lookup):
    """Each stored play is used once and in range, and no unmatched export play has a free one in range."""
    times = {sid: (tid, ts) for sid, tid, ts in stored}
    matched = [r["matched_id"] for r in got if r["matched_id"] is not None]
    assert len(matched) == len(set(matched))
    free = set(times) - set(matched)
    for r in got:
        track = lookup.get((r["artist"], r["track"]))
        if r["matched_id"] is not None:
            assert times[r["matched_id"]] == (track, r["matched_ts"]) and abs(r["offset_s"]) <= TOL
            assert r["offset_s"] == r["matched_ts"] - r["start_ts"]
        else:
            assert not [i for i in free if times[i][0] == track and abs(times[i][1] - r["start_ts"]) <= TOL]


def test_plays_that_lose_their_nearest_partner_take_another(spark):
    rnd = random.Random(3)
    stored = [(1, 10, 120), (2, 10, 300)] + [(i, 11, rnd.randrange(5_000, 25_000)) for i in range(3, 80)]
    stored = list({(t, ts): (i, t, ts) for i, t, ts in stored}.values())
    starts = [("Harbor", 100), ("Harbor", 150)] + [("Drift", rnd.randrange(5_000, 25_000)) for _ in range(80)]
    export = spark.createDataFrame([("Alder", name, start + 60, 60_000) for name, start in starts],
                                   "artist string, track string, timestamp long, ms_played long")
    got = export_play_matching(
        export, local_plays(spark.createDataFrame([(*s, False) for s in stored], schemas.SCROBBLES)),
        spark.createDataFrame([(10, 1, "Harbor", None, 0, 0), (11, 1, "Drift", None, 0, 0)], schemas.TRACKS),
        spark.createDataFrame([(1, "Alder")], schemas.ARTISTS), TOL).collect()
    assert {r["start_ts"]: r["matched_id"] for r in got if r["track"] == "Harbor"} == {100: 1, 150: 2}
    _assert_complete(got, stored, {("Alder", "Harbor"): 10, ("Alder", "Drift"): 11})


def test_the_stored_plays_are_read_for_the_candidates_only(spark, sf0001):
    plan = runs.export_play_matching(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "listening_export.parquet" in plan and "scrobbles.parquet" not in plan
