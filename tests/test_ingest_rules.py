"""Ingest steps against a plain-Python computation over the same files."""

import os

import pyarrow.parquet as pq
import pytest

from playledger.plans import jobs
from tests import landing_rules as rules
from tests.conftest import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    read = lambda t: pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()
    items = []
    for p in read("play_pages"):
        for pos, it in enumerate(rules.page_items(p["body"]) or []):
            now, a, t, al, ts, lv, reason = rules.clean_item(it)
            if not now and reason is None:
                items.append({"batch": p["batch"], "page": p["page"], "pos": pos, "artist": a, "track": t,
                              "album": al, "timestamp": ts, "is_loved": lv})
    artists = read("artists")
    tracks = read("tracks")
    names = {a["id"]: a["name"] for a in artists}
    lookup = {}
    for t in tracks:
        if t["artist_id"] in names:
            lookup.setdefault((names[t["artist_id"]], t["name"]), []).append(t["id"])
    return folder, items, artists, lookup, read


def test_first_seen_album(spark, world):
    folder, items, *_ = world
    best = {}
    for it in items:
        if it["album"] is not None:
            key = (it["artist"], it["track"])
            order = (it["batch"], it["page"], it["pos"])
            if key not in best or order < best[key][0]:
                best[key] = (order, it["album"])
    want = [(k[0], k[1], v[1]) for k, v in best.items()]
    assert as_bag(jobs.first_seen_album(spark, folder).collect()) == as_bag(want)


def test_new_artists_and_tracks(spark, world):
    folder, items, artists, lookup, _ = world
    stored = {a["name"] for a in artists}
    want_artists = {(it["artist"],) for it in items if it["artist"] not in stored}
    assert as_bag(jobs.new_artists(spark, folder).collect()) == as_bag(want_artists)
    want_tracks = {(it["artist"], it["track"]) for it in items if (it["artist"], it["track"]) not in lookup}
    assert as_bag(jobs.new_tracks(spark, folder).collect()) == as_bag(want_tracks)


def test_enriched_new_tracks(spark, world):
    folder, items, artists, lookup, read = world
    best = {}
    for r in read("track_info"):
        ok, album, d, g = rules.info_answer(r["body"])
        key = (r["artist"], r["track"])
        if ok and (key not in best or (r["fetched_at"], r["body"]) > best[key][0]):
            best[key] = ((r["fetched_at"], r["body"]), album, d, g)
    seen = {}
    for it in items:
        key = (it["artist"], it["track"])
        if it["album"] is not None and (key not in seen or (it["batch"], it["page"], it["pos"]) < seen[key][0]):
            seen[key] = ((it["batch"], it["page"], it["pos"]), it["album"])
    new = {(it["artist"], it["track"]) for it in items if (it["artist"], it["track"]) not in lookup}
    want = []
    for key in new:
        info = best.get(key)
        album = (info[1] if info else None) or (seen[key][1] if key in seen else None)
        want.append((key[0], key[1], album, info[2] if info else 0, info[3] if info else 0))
    assert as_bag(jobs.enriched_new_tracks(spark, folder).collect()) == as_bag(want)


def test_resolved_and_new_unique_plays(spark, world):
    folder, items, artists, lookup, read = world
    resolved = [(tid, it["timestamp"], it["is_loved"], it["batch"], it["page"], it["pos"])
                for it in items for tid in lookup.get((it["artist"], it["track"]), [])]
    assert as_bag(jobs.resolved_plays(spark, folder).collect()) == as_bag(resolved)
    stored = {(s["track_id"], s["timestamp"]) for s in read("scrobbles")}
    first = {}
    for tid, ts, lv, b, p, pos in resolved:
        if (tid, ts) not in stored and ((tid, ts) not in first or (b, p, pos) < first[(tid, ts)][0]):
            first[(tid, ts)] = ((b, p, pos), lv)
    want = [(k[0], k[1], v[1]) for k, v in first.items()]
    assert as_bag(jobs.new_unique_plays(spark, folder).collect()) == as_bag(want)


def test_track_rank_card_notes(spark, world):
    folder = world[0]
    card = {r["id"]: r for r in jobs.track_rank_card(spark, folder).collect()}
    movement = {r["id"]: r for r in jobs.rank_movement(spark, folder).collect()}
    assert card.keys() == movement.keys()
    for i, m in movement.items():
        for s in ("_4w", "_6m"):
            note = str(m[f"rank_delta{s}"]) if m[f"has_rank_delta{s}"] else m[f"rank_status{s}"]
            assert card[i][f"rank_note{s}"] == note
        assert "play_pct_delta_4w" not in card[i].asDict()


def test_select_track_is_top_catalogue_match(spark, world):
    folder = world[0]
    catalog = jobs.track_catalog(spark, folder).collect()
    for dim in ("track", "artist", "album"):
        value = next(r[dim] for r in catalog if r[dim] is not None)
        got = jobs.select_track(spark, folder, dimension=dim, value=value).collect()
        matches = sorted((r for r in catalog if r[dim] == value), key=lambda r: (-r["scrobbles"], r["track_id"]))
        assert [(r["track_id"], r["track"]) for r in got] == [(matches[0]["track_id"], matches[0]["track"])]
    assert jobs.select_track(spark, folder, dimension="track", value="\u0000 no such title").count() == 0
