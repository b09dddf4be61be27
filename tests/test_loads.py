"""Write jobs: replays, restarts, ids and referential integrity."""

import uuid

import pytest
from pyspark.sql import functions as F

from playledger.operators.catalog import track_lookup
from playledger.operators.plays import distinct_plays
from playledger.plans import loads, runs
from playledger.plans.warehouse import Warehouse
from playledger.session import shared_dir
from playledger.sources.landing import track_info_latest
from playledger.sources.tables import read_table
from playledger.streaming import ingest as stream_ingest

COUNTS = ["artists_added", "tracks_added", "plays_added"]


def _fresh(spark, folder, label):
    return runs.open_warehouse(spark, folder, label)


def _load(spark, folder, wh, run, tag, **bounds):
    return loads.ingest_increment(wh, read_table(spark, folder, "play_pages"), read_table(spark, folder, "track_info"),
                                  f"{run}/{tag}", **bounds).first().asDict()


def test_replay_appends_nothing(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "replay")
    first = _load(spark, sf0001, wh, run, "a")
    assert first["plays_added"] > 0 and first["tracks_added"] > 0
    again = _load(spark, sf0001, wh, run, "b")
    assert [again[c] for c in COUNTS] == [0, 0, 0]
    assert again["items_rejected"] == first["items_rejected"]


def test_backfill_then_rerun(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "backfill")
    bounds = dict(from_ts=1546300800, to_ts=1609459199)
    first = _load(spark, sf0001, wh, run, "a", **bounds)
    assert first["plays_added"] > 0
    second = _load(spark, sf0001, wh, run, "b", **bounds)
    assert [second[c] for c in COUNTS] == [0, 0, 0]
    plays = wh.read("scrobbles")
    added = plays.where(F.col("id") > 0).join(read_table(spark, sf0001, "scrobbles").select("id"), "id", "left_anti")
    out_of_range = added.where((F.col("timestamp") < bounds["from_ts"]) | (F.col("timestamp") > bounds["to_ts"]))
    assert out_of_range.count() == 0


def test_ids_unique_and_references_hold(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "ids")
    counts = _load(spark, sf0001, wh, run, "a", from_ts=None)
    for table, added in (("artists", "artists_added"), ("tracks", "tracks_added"), ("scrobbles", "plays_added")):
        stored_max = read_table(spark, sf0001, table).agg(F.max("id")).first()[0]
        new = wh.read(table).where(F.col("id") > stored_max)
        # New ids lie above every stored id and are unique.
        assert new.count() == counts[added] == new.select("id").distinct().count(), table
        assert wh.read(table).count() == read_table(spark, sf0001, table).count() + counts[added], table
    tracks, artists, plays = wh.read("tracks"), wh.read("artists"), wh.read("scrobbles")
    stored_tracks = read_table(spark, sf0001, "tracks").select("id")
    new_tracks = tracks.join(stored_tracks, "id", "left_anti")
    assert new_tracks.join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_anti").count() == 0
    stored_plays = read_table(spark, sf0001, "scrobbles").select("id")
    new_plays = plays.join(stored_plays, "id", "left_anti")
    assert new_plays.join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_anti").count() == 0
    # A new play never repeats a stored (track, second).
    assert distinct_plays(plays).count() == distinct_plays(read_table(spark, sf0001, "scrobbles")).count() \
        + new_plays.count()


def test_stream_with_restart_matches_one_batch(spark, sf0001):
    pages = read_table(spark, sf0001, "play_pages")
    landing_dir = f"{shared_dir(spark)}/landing-{uuid.uuid4().hex[:8]}"
    batches = sorted(r[0] for r in pages.select("batch").distinct().collect())
    wh_batch, run = _fresh(spark, sf0001, "batch")
    want = _load(spark, sf0001, wh_batch, run, "all", from_ts=None)

    wh, run = _fresh(spark, sf0001, "stream")
    info = read_table(spark, sf0001, "track_info")
    for i, b in enumerate(batches):
        # Land one fetch run at a time; the stream restarts from its checkpoint after each.
        pages.where(F.col("batch") == b).coalesce(1).write.parquet(f"{landing_dir}/run={i}.parquet")
        stream = stream_ingest.landed_pages_stream(spark, landing_dir, glob="*.parquet")
        stream_ingest.ingest_stream(wh, stream, info, f"{run}/stream").awaitTermination()
    got = stream_ingest.stream_totals(wh).first().asDict()
    assert got == {c: want[c] for c in COUNTS}
    assert wh.read("scrobbles").count() == wh_batch.read("scrobbles").count()


def test_compaction_is_idempotent(spark, odd):
    wh, _ = _fresh(spark, odd, "compact")
    once = loads.compact_scrobbles(wh)
    keys = once.select("track_id", "timestamp")
    assert once.count() == keys.distinct().count()
    assert once.where(F.col("track_id").isNull() | F.col("timestamp").isNull()).count() == 0
    twice = loads.compact_scrobbles(wh)
    assert sorted(once.collect()) == sorted(twice.collect())
    # Each rewrite is a version of its own; the table they started from is not copied.
    assert len(wh.versions("scrobbles")) == 2


def test_loads_write_only_new_rows(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "in-place")
    stored = read_table(spark, sf0001, "scrobbles").count()
    counts = _load(spark, sf0001, wh, run, "a")
    assert spark.read.parquet(wh.current("scrobbles")).count() == counts["plays_added"] > 0
    assert wh.read("scrobbles").count() == stored + counts["plays_added"]
    loads.duration_repair(wh, read_table(spark, sf0001, "duration_fixes"), "fixes")
    assert wh.versions("scrobbles") == ["v=00000001"] and wh.versions("tracks") == ["v=00000001", "v=00000002"]


def test_metadata_repair_fills_only_unknown_values(spark, odd):
    wh, _ = _fresh(spark, odd, "metadata")
    before = {r["id"]: r for r in wh.read("tracks").collect()}
    names = {r["id"]: r["name"] for r in wh.read("artists").collect()}
    info = track_info_latest(read_table(spark, odd, "track_info")).where("status = 'ok'").collect()
    answers = {(r["artist"], r["track"]): r for r in info}
    after = loads.metadata_repair(wh, read_table(spark, odd, "track_info")).collect()
    assert len(after) == len(before)
    changed = 0
    for row in after:
        old = before[row["id"]]
        answer = answers.get((names.get(old["artist_id"]), old["name"]))
        want = old.asDict()
        if answer:
            if old["album_name"] is None:
                want["album_name"] = answer["album"]
            for column in ("duration_ms", "global_playcount"):
                if not old[column] and answer[column] > 0:
                    want[column] = answer[column]
        assert row.asDict() == want
        changed += want != old.asDict()
    assert changed > 0
    again = loads.metadata_repair(wh, read_table(spark, odd, "track_info")).collect()
    assert sorted(again, key=lambda r: r["id"]) == sorted(after, key=lambda r: r["id"])


def test_duration_repair_changes_only_missing(spark, odd):
    wh, run = _fresh(spark, odd, "repair")
    before = {r["id"]: r for r in wh.read("tracks").collect()}
    fixes = read_table(spark, odd, "duration_fixes")
    after = {r["id"]: r for r in loads.duration_repair(wh, fixes, "r1").collect()}
    assert before.keys() == after.keys()
    changed = [i for i in before if before[i] != after[i]]
    assert changed
    for i in changed:
        assert before[i]["duration_ms"] in (None, 0)
        assert after[i]["duration_ms"] > 0
        assert {k: v for k, v in before[i].asDict().items() if k != "duration_ms"} == \
            {k: v for k, v in after[i].asDict().items() if k != "duration_ms"}
    again = {r["id"]: r for r in loads.duration_repair(wh, fixes, "r2").collect()}
    assert again == after
    assert spark.read.parquet(f"{wh.root}/applied_fixes").count() >= len(changed)


def test_refresh_models_counts(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "models")
    out = Warehouse(spark, f"{run}/models")
    rows = {r["model"]: r["row_count"] for r in loads.refresh_models(wh, out).collect()}
    assert rows["artists"] == wh.read("artists").count()
    assert rows["tracks"] == wh.read("tracks").count()
    assert rows["local_plays"] == distinct_plays(wh.read("scrobbles")).count()
    assert set(rows) == set(loads.MODEL_NAMES)


def test_export_ingest_counts_and_replay(spark, sf0001):
    import datetime as dt

    import pyarrow.parquet as pq

    from playledger.sources.export import export_plays

    folder = sf0001
    read = lambda t: pq.read_table(f"{folder}/{t}.parquet").to_pylist()
    names = {a["id"]: a["name"] for a in read("artists")}
    lookup = {(names[t["artist_id"]], t["name"]) for t in read("tracks") if t["artist_id"] in names}
    items = set()
    for r in read("listening_export"):
        a = (r["master_metadata_album_artist_name"] or "").strip()
        t = (r["master_metadata_track_name"] or "").strip()
        if a and t:
            ts = int(dt.datetime.strptime(r["ts"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc).timestamp())
            items.add((a, t, ts))
    want_artists = {a for a, _, _ in items} - set(names.values())
    want_tracks = {(a, t) for a, t, _ in items} - lookup
    wh, run = _fresh(spark, folder, "export")
    counts = loads.load_export(wh, export_plays(read_table(spark, folder, "listening_export")), f"{run}/a")
    assert counts["artists_added"] == len(want_artists)
    assert counts["tracks_added"] == len(want_tracks)
    stored = {(s["track_id"], s["timestamp"]) for s in read("scrobbles")}
    ids = {(r["artist_name"], r["track_name"]): r["id"]
           for r in track_lookup(wh.read("tracks"), wh.read("artists")).collect()}
    want_plays = {(ids[(a, t)], ts) for a, t, ts in items} - stored
    assert counts["plays_added"] == len(want_plays)
    again = loads.load_export(wh, export_plays(read_table(spark, folder, "listening_export")), f"{run}/b")
    assert [again[c] for c in COUNTS] == [0, 0, 0]


def test_quarantine_holds_malformed_pages_and_rejected_items(spark, odd):
    from playledger.sources import landing

    wh, run = _fresh(spark, odd, "quarantine")
    pages = read_table(spark, odd, "play_pages")
    counts = _load(spark, odd, wh, run, "q", from_ts=None)
    malformed = spark.read.parquet(f"{wh.root}/quarantine/malformed_pages")
    audit = landing.landing_audit(pages)
    assert malformed.count() == audit.where(F.col("status") == "malformed").count()
    assert malformed.where(F.col("body").isNull()).count() == 0
    rejected = spark.read.parquet(f"{wh.root}/quarantine/rejected_items")
    assert rejected.count() == counts["items_rejected"] == landing.rejected_play_items(pages).count()


def test_failed_ingest_publishes_nothing(spark, sf0001):
    wh, run = _fresh(spark, sf0001, "sched")
    out = Warehouse(spark, f"{run}/models")
    pages, info = read_table(spark, sf0001, "play_pages"), read_table(spark, sf0001, "track_info")
    first = loads.scheduled_refresh(wh, out, pages, info, f"{run}/a").first()
    assert first["total_plays"] == distinct_plays(wh.read("scrobbles")).count()
    before = {m: out.current(m) for m in loads.MODEL_NAMES}
    broken = info.drop("body")  # metadata without its response column makes the ingest fail
    with pytest.raises(Exception):
        loads.scheduled_refresh(wh, out, pages, broken, f"{run}/b")
    assert {m: out.current(m) for m in loads.MODEL_NAMES} == before


def _page(batch, *items):
    """A landed page of made-up plays, given as (track, uts)."""
    import datetime as dt
    import json

    tracks = [{"name": t, "artist": {"#text": "Made Up"}, "date": {"uts": u}} for t, u in items]
    body = {"recenttracks": {"track": tracks, "@attr": {"page": "1", "totalPages": "1"}}}
    return (batch, 1, dt.datetime(2026, 11, 1), json.dumps(body))


def test_loads_keep_their_own_quarantine_and_survive_any_time(spark, tmp_path):
    from playledger import schemas
    from playledger.operators.overview import daily_plays
    from playledger.operators.plays import local_plays
    from playledger.plans import loads
    from playledger.plans.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    info = spark.createDataFrame([], schemas.TRACK_INFO)
    far = "99999999999999999"
    for day, items in (("day1", [("a", "1700000000"), ("b", "x")]), ("day2", [("c", "1700000100"), ("d", far), ("e", "5\n")])):
        pages = spark.createDataFrame([_page(1, *items)], schemas.PLAY_PAGES)
        row = loads.ingest_increment(wh, pages, info, str(tmp_path / day / "stage")).first()
        assert (row["plays_added"], row["plays_attempted"], row["items_rejected"]) == (1, 1, len(items) - 1)
    reasons = spark.read.parquet(f"{wh.root}/quarantine/rejected_items").select("reason").collect()
    assert sorted(r[0] for r in reasons) == ["bad_timestamp", "bad_timestamp", "impossible_time"]
    stored = wh.read("scrobbles")
    assert stored.count() == 2
    extreme = stored.union(stored.limit(1).selectExpr("id + 9", "track_id", f"{far}L", "is_loved"))
    assert sum(r["scrobbles"] for r in daily_plays(local_plays(extreme)).collect()) == 3


def test_two_streams_into_one_warehouse_are_both_counted(spark, tmp_path):
    from playledger import schemas
    from playledger.plans.warehouse import Warehouse
    from playledger.streaming import ingest

    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    info = spark.createDataFrame([], schemas.TRACK_INFO)
    for k, items in enumerate([[("a", "1700000000")], [("b", "1700000100"), ("c", "1700000200")]]):
        landed = str(tmp_path / f"landed{k}")
        spark.createDataFrame([_page(k, *items)], schemas.PLAY_PAGES).write.parquet(landed)
        ingest.ingest_stream(wh, ingest.landed_pages_stream(spark, landed), info, str(tmp_path / f"work{k}")).awaitTermination()
    assert ingest.stream_totals(wh).first()["plays_added"] == 3
