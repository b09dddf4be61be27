"""Write jobs over a warehouse: ingest, backfill, compaction, repair, publishing.

Loads append artists, then tracks, then plays, so an interrupted load leaves
no orphan rows and a rerun completes it. Every set of new rows is first
written to a staging folder under the run folder (which also cuts the
lineage), then appended minus the rows the table already holds. A rerun
with the same staging folder reuses what was staged, so counts and ids stay
exactly-once across restarts.
"""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playledger import schemas
from playledger.functions.timefn import in_calendar
from playledger.operators import catalog, models, quality, repair
from playledger.operators import ingest as ing
from playledger.operators.changes import changed_rows
from playledger.operators.plays import distinct_plays, local_plays
from playledger.plans.warehouse import Warehouse, month_of
from playledger.sources import landing

USE_HIGH_WATER_MARK = "high_water_mark"

LOAD_COUNTS = StructType([
    StructField("artists_added", LongType(), False),
    StructField("tracks_added", LongType(), False),
    StructField("plays_added", LongType(), False),
    StructField("plays_attempted", LongType(), False),
    StructField("items_rejected", LongType(), False),
])

NATURAL_KEYS = {"artists": ["name"], "tracks": ["artist_id", "name"], "scrobbles": ["track_id", "timestamp"]}


def stage(df: DataFrame, path: str, wh: Warehouse) -> DataFrame:
    """Write ``df`` to ``path`` once and read it back; reuse an earlier complete write.

    A committed write (``_SUCCESS`` present) is never replaced; only an
    unfinished attempt of the same run is overwritten.
    """
    if not wh.exists(f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(df.schema).parquet(path)


def stored_max_ids(wh: Warehouse) -> dict[str, int]:
    """The largest id of each table that is stored or referred to, in one job that reads only the id columns.

    Some rows refer to ids that no longer exist; a new row must not get such an id, or it would inherit them.
    """
    used = {"artists": [("tracks", "artist_id")], "tracks": [("scrobbles", "track_id")], "scrobbles": []}
    parts = [wh.read(t).agg(F.max(c).alias("top")).select(F.lit(table).alias("table"), "top")
             for table, references in used.items() for t, c in [(table, "id"), *references]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["table"]: (r["top"] or 0) for r in out.groupBy("table").agg(F.max("top").alias("top")).collect()}


def with_new_ids(rows: DataFrame, base: int) -> DataFrame:
    """Give rows ids above ``base`` (the stored maximum): unique, disjoint, otherwise opaque.

    The offset per row is ``monotonically_increasing_id``, unique across
    partitions. Rows must be staged right after, since the offsets depend on
    partitioning.
    """
    return rows.withColumn("id", F.lit(base + 1) + F.monotonically_increasing_id())


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several (staged) frames in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("k"), "n") for k, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["k"]: r["n"] for r in out.collect()}


def append_new(wh: Warehouse, table: str, rows: DataFrame, existing: DataFrame | None = None) -> None:
    """Insert-if-absent: append the rows whose natural key the table lacks.

    A stored row always wins. ``existing`` may be a pre-pruned view of the
    table (for plays, only the months the rows touch).
    """
    keys = NATURAL_KEYS[table]
    existing = wh.read(table) if existing is None else existing
    wh.append(table, rows.join(existing.select(*keys), keys, "left_anti"))


def load_items(wh: Warehouse, items: DataFrame, info: DataFrame | None, run_dir: str,
               albums=ing.first_seen_album, staged: bool = False) -> dict[str, int]:
    """Append the new artists, tracks and plays of cleaned play ``items``.

    ``items`` has the normalized play columns; ``info`` the landed track
    metadata (None: no metadata, so lengths and play counts are 0).
    ``albums`` picks each new track's fallback album from the items.
    ``staged`` says ``items`` already reads a staged table, so it is cheap
    to read again and needs no copy. Returns the appended row counts and
    the attempted plays.
    """
    if not staged:
        items = stage(items, f"{run_dir}/items", wh)
    tops = stored_max_ids(wh)
    if info is None:
        info = wh.spark.createDataFrame([], schemas.TRACK_INFO)

    new_art = ing.new_artists(items, wh.read("artists"))
    staged_art = stage(with_new_ids(new_art, tops["artists"]).select("id", "name"), f"{run_dir}/new_artists", wh)
    append_new(wh, "artists", staged_art, wh.read("artists"))

    artists = wh.read("artists")
    new_trk = ing.new_tracks(items, catalog.track_lookup(wh.read("tracks"), artists))
    # Parse only the metadata responses of the new tracks, not every landed one.
    needed = info.join(new_trk.select("artist", "track"), ["artist", "track"], "left_semi")
    enriched = ing.enriched_new_tracks(new_trk, landing.track_info_latest(needed), albums(items))
    rows = (
        enriched.join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist")
        .select("artist_id", F.col("track").alias("name"), "album_name", "duration_ms", "global_playcount")
    )
    staged_trk = stage(with_new_ids(rows, tops["tracks"]).select(*[f.name for f in schemas.TRACKS.fields]),
                       f"{run_dir}/new_tracks", wh)
    append_new(wh, "tracks", staged_trk, wh.read("tracks"))

    lookup = catalog.track_lookup(wh.read("tracks"), wh.read("artists"))
    resolved = stage(ing.resolved_plays(items, lookup), f"{run_dir}/resolved", wh)
    # Only stored plays of the months the items touch can collide with them.
    # The month list is bounded by the calendar (twelve per year of history).
    months = [r[0] for r in resolved.select(month_of(F.col("timestamp"))).distinct().collect()]
    touched = wh.read_plays_in_months(months)
    new_plays = ing.new_unique_plays(resolved, touched)
    staged_plays = stage(
        with_new_ids(new_plays, tops["scrobbles"]).select(*[f.name for f in schemas.SCROBBLES.fields]),
        f"{run_dir}/new_plays", wh)
    # ``touched`` was listed before this append, so a row already appended by
    # an interrupted earlier attempt of this run is skipped, and none twice.
    append_new(wh, "scrobbles", staged_plays, touched)

    return count_rows({"artists_added": staged_art, "tracks_added": staged_trk, "plays_added": staged_plays,
                       "plays_attempted": resolved})


def run_key(run_dir: str) -> str:
    """A folder name that belongs to this run alone: the same for a replay, another for any other folder."""
    return hashlib.sha256(run_dir.rstrip("/").encode()).hexdigest()[:32]


def parse_landed(wh: Warehouse, pages: DataFrame, run_dir: str) -> tuple[DataFrame, int]:
    """Parse every landed page once; quarantine what cannot load.

    Malformed pages and rejected items go to their own tables under
    ``quarantine/`` (one folder per run, overwritten if the run repeats, so
    a replay never doubles them). Returns the staged usable items and the
    number of rejected items.
    """
    run = run_key(run_dir)
    rows = stage(landing.landed_rows(pages), f"{run_dir}/landed_rows", wh)
    # A time no calendar holds would also become the high-water mark and hide all later plays.
    no_time = F.col("reason").isNull() & ~in_calendar(F.col("timestamp"))
    rows = rows.withColumn("reason", F.when(no_time, F.lit("impossible_time")).otherwise(F.col("reason")))
    is_marker = F.coalesce(F.col("reason") == landing.MALFORMED_PAGE, F.lit(False))
    stage(rows.where(is_marker).select("batch", "page", "fetched_at", "body"),
          f"{wh.root}/quarantine/malformed_pages/run={run}", wh)
    items = rows.where(~is_marker).drop("body")
    bad = stage(landing.rejected(items), f"{wh.root}/quarantine/rejected_items/run={run}", wh)
    return landing.usable(items), bad.count()


def ingest_increment(wh: Warehouse, pages: DataFrame, info: DataFrame, run_dir: str,
                     from_ts: int | str | None = USE_HIGH_WATER_MARK, to_ts: int | None = None) -> DataFrame:
    """Load landed pages and metadata into the warehouse, adding only what is new.

    ``from_ts`` defaults to the stored high-water mark; ``from_ts`` and
    ``to_ts`` are inclusive and a bound of 0 or None is ignored. Returns one
    row of counts; rejected items are counted over all pages.
    """
    if from_ts == USE_HIGH_WATER_MARK:
        from_ts = ing.high_water_mark(wh.read("scrobbles")).first()[0]
    items, rejected = parse_landed(wh, pages, run_dir)
    counts = load_items(wh, ing.select_increment(items, from_ts, to_ts), info, run_dir, staged=True)
    counts["items_rejected"] = rejected
    return wh.spark.createDataFrame([tuple(counts[f.name] for f in LOAD_COUNTS.fields)], LOAD_COUNTS)


def load_export(wh: Warehouse, export_items: DataFrame, run_dir: str) -> dict[str, int]:
    """Merge the export's music plays into the warehouse as one history.

    New tracks take the album of their earliest export play that has one;
    lengths and play counts are unknown (0). Stored rows always win.
    """
    from playledger.operators.export import earliest_album

    items = export_items.select(
        F.lit(0).cast("long").alias("batch"), F.lit(0).alias("page"), F.lit(0).alias("pos"),
        "artist", "track", "album", "timestamp", F.lit(False).alias("is_loved"))
    return load_items(wh, items, None, run_dir, albums=earliest_album)


def compact_scrobbles(wh: Warehouse) -> DataFrame:
    """Rewrite the play table with one row per (track, second), smallest id kept.

    The compacted copy is written as the next version, so readers switch
    from the old copy to the new one at once.
    """
    wh.replace("scrobbles", distinct_plays(wh.read("scrobbles")))
    return wh.read("scrobbles")


def duration_repair(wh: Warehouse, fixes: DataFrame, run: str) -> DataFrame:
    """Fill missing track lengths from typed fixes; log applied fixes; publish the tracks.

    The applied fixes are written to their own append-only table
    (``applied_fixes``, one folder per run) before the repaired track table
    is written as a new version, so each repair can be traced to its fix.
    """
    tracks = wh.read("tracks")
    parsed = quality.parsed_duration_fixes(fixes.dropDuplicates())
    applied = quality.fixes_to_apply(tracks, parsed)
    applied_path = f"{wh.root}/applied_fixes/run={run}"
    applied = stage(applied, applied_path, wh)
    wh.replace("tracks", quality.repaired_tracks(tracks, applied))
    return wh.read("tracks")


def metadata_repair(wh: Warehouse, info: DataFrame) -> DataFrame:
    """Fill what stored tracks lack from landed metadata; publish the track table as a new version."""
    answers = landing.track_info_latest(info)
    wh.replace("tracks", quality.tracks_with_metadata(wh.read("tracks"), wh.read("artists"), answers))
    return wh.read("tracks")


def warehouse_repair(wh: Warehouse, run_dir: str) -> DataFrame:
    """Restore the keys and references of the stored tables; one row per id that is gone.

    Rejected rows are kept whole under ``quarantine/``. Plays are published first and artists last, so
    that every reference holds at each moment and a repair that was interrupted can run again.
    """
    artists = repair.repaired_artists(wh.read("artists"))
    moved = stage(repair.moved_references(wh.read("tracks"), "artist_id", artists), f"{run_dir}/moved_artists", wh)
    tracks = repair.repaired_tracks(wh.read("tracks"), moved)
    moved = stage(repair.moved_references(wh.read("scrobbles"), "track_id", tracks), f"{run_dir}/moved_tracks", wh)
    plays = repair.repaired_plays(wh.read("scrobbles"), moved)
    gone = None
    for table, fate in (("artists", artists), ("tracks", tracks), ("scrobbles", plays)):
        rejected = stage(fate.rejected, f"{wh.root}/quarantine/rejected_{table}/run={run_key(run_dir)}", wh)
        ids = fate.merged.select("id", F.lit("merged").alias("reason"), "merged_into").unionByName(
            rejected.select("id", F.lit("rejected").alias("reason"), F.lit(None).cast("long").alias("merged_into")).distinct())
        ids = ids.select(F.lit(table).alias("table_name"), "*")
        gone = ids if gone is None else gone.unionByName(ids)
    gone = stage(gone, f"{run_dir}/removed_ids", wh)
    for table, fate in (("scrobbles", plays), ("tracks", tracks), ("artists", artists)):
        wh.replace(table, fate.kept, by_time=table == "scrobbles")
    return gone


def double_play_repair(wh: Warehouse, run_dir: str, min_gap_seconds: int = 30) -> DataFrame:
    """Take plays that were recorded twice a few seconds apart out of the stored plays; one row per double.

    Every stored row of a double is kept under ``quarantine/``.
    """
    stored = wh.read("scrobbles")
    # The few plays near another one are written first. All that follows needs no others, but for the table without doubles.
    close = stage(repair.close_plays(stored, min_gap_seconds), f"{run_dir}/close_plays", wh)
    doubles = stage(repair.double_plays(close, min_gap_seconds), f"{run_dir}/double_plays", wh)
    keys = ["track_id", "timestamp"]
    stage(close.join(doubles.select(*keys), keys, "left_semi").select(*stored.columns),
          f"{wh.root}/quarantine/double_plays/run={run_key(run_dir)}", wh)
    wh.replace("scrobbles", stored.join(doubles.select(*keys), keys, "left_anti"))
    return doubles


def maintenance_run(wh: Warehouse, info: DataFrame, fixes: DataFrame, run_dir: str) -> DataFrame:
    """Restore keys and references, then fill metadata, then lengths; one row per stored id that is gone or changed.

    Each repair works on the result of the one before and writes new versions of the tables.
    """
    before = {table: wh.read(table) for table in NATURAL_KEYS}
    warehouse_repair(wh, run_dir)
    metadata_repair(wh, info)
    duration_repair(wh, fixes, run_key(run_dir))
    changes = None
    for table, old in before.items():
        part = changed_rows(old, wh.read(table), table)
        changes = part if changes is None else changes.unionByName(part)
    return stage(changes, f"{run_dir}/changes", wh)


MODEL_NAMES = ["artists", "tracks", "local_plays", "track_details", "rank_movement"]


def refresh_models(wh: Warehouse, out: Warehouse, as_of: dt.datetime = models.DEFAULT_AS_OF) -> DataFrame:
    """Publish the five reader-facing models, each as a new whole version.

    The plays model is written first and the other models are computed from
    the written copy, so the dedup runs once. Returns rows written per model.
    """
    artists, tracks = wh.read("artists"), wh.read("tracks")
    out.replace("artists", artists)
    out.replace("tracks", tracks)
    out.replace("local_plays", local_plays(wh.read("scrobbles")))
    plays = out.read("local_plays")
    start = F.col("ts_utc") >= F.lit(models.period_window_start(as_of))
    out.replace("track_details", models.track_details(plays, tracks, artists, as_of))
    out.replace("rank_movement", models.rank_movement(models.period_counts(plays.where(start), tracks, as_of)))
    rows = [(name, out.read(name).count()) for name in MODEL_NAMES]
    return wh.spark.createDataFrame(rows, "model string, row_count long")


def scheduled_refresh(wh: Warehouse, out: Warehouse, pages: DataFrame, info: DataFrame, run_dir: str,
                      as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """The whole refresh: ingest the landed increment, then publish the models.

    Publishing starts only after the ingest returned; if the ingest raises,
    no model is written and readers keep the previous versions. Returns
    plays_added, total_plays (rows of the published plays model),
    total_artists and ranked_tracks_4w.
    """
    counts = ingest_increment(wh, pages, info, run_dir).first()
    refresh_models(wh, out, as_of)
    totals = count_rows({
        "total_plays": out.read("local_plays"),
        "total_artists": wh.read("artists"),
        "ranked_tracks_4w": out.read("rank_movement").where(F.col("rank_4w").isNotNull()),
    })
    return wh.spark.createDataFrame(
        [(counts["plays_added"], totals["total_plays"], totals["total_artists"], totals["ranked_tracks_4w"])],
        "plays_added long, total_plays long, total_artists long, ranked_tracks_4w long")
