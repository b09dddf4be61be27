"""The track page's figures, kept current from the newly loaded plays alone.

One row per played track holds its totals and its plays in each trailing period, as of a reference
time. New plays are added to it. When the reference time moves on, only the plays that the periods leave behind are
read, and subtracted; the rest of the history isn't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefn import LOCAL_OFFSET_S, epoch_seconds, in_calendar, local_ts
from playledger.operators.models import DEFAULT_AS_OF, TRAILING_WINDOWS, period_bounds, period_ranks, trailing_cutoffs
from playledger.operators.plays import distinct_plays
from playledger.plans.warehouse import Warehouse
from playledger.streaming.ingest import ingest_stream
from playledger.streaming.state import KeptTable

TRAILING = [f"scrobbles_{name}" for name, *_ in TRAILING_WINDOWS]
RANKED = ["play_count_4w", "play_count_6m"]
COUNTS = ["scrobbles", *TRAILING, *RANKED]


def period_starts(as_of: dt.datetime) -> dict[str, int]:
    """The first second (UTC) of every counted period that ends at ``as_of``."""
    starts = {f"scrobbles_{name}": epoch_seconds(t) - LOCAL_OFFSET_S for name, t in trailing_cutoffs(as_of).items()}
    bounds = period_bounds(as_of)
    return starts | {"play_count_4w": bounds["cur_4w"], "play_count_6m": bounds["cur_6m"]}


def count_plays(plays: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The statistics of distinct ``plays`` (``track_id``, ``timestamp``), one row per track."""
    time = F.col("timestamp")
    dated = F.when(in_calendar(time), time)
    return plays.groupBy("track_id").agg(
        F.lit(epoch_seconds(as_of)).cast("long").alias("as_of"),
        F.min(dated).alias("first"),
        F.max(dated).alias("last"),
        F.count("*").alias("scrobbles"),
        *(F.count_if(time >= start).alias(name) for name, start in period_starts(as_of).items()),
    )


def add_up(*parts: DataFrame) -> DataFrame:
    """The statistics of several sets of plays that have none in common."""
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    return both.groupBy("track_id").agg(
        F.max("as_of").alias("as_of"), F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in COUNTS)
    )


def moved_to(statistics: DataFrame, as_of: dt.datetime, wh: Warehouse) -> DataFrame:
    """The same statistics as of another time.

    Reads the plays between the old and the new start of each period only, and of the stored files only those of
    their months.
    """
    row = statistics.select("as_of").first()
    if row is None or row.as_of == epoch_seconds(as_of):
        return statistics
    old, new = period_starts(dt.datetime.fromtimestamp(row.as_of, dt.UTC).replace(tzinfo=None)), period_starts(as_of)
    time, between, changes = F.col("timestamp"), F.lit(False), {}
    for name in new:
        low, high = sorted((old[name], new[name]))
        passed = (time >= low) & (time < high)
        between = between | passed
        changes[name] = F.count_if(passed) * (-1 if new[name] > old[name] else 1)
    spans = [sorted((old[name], new[name])) for name in new]
    plays = distinct_plays(wh.read_plays_between(spans), between)
    passed = plays.groupBy("track_id").agg(
        F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("scrobbles"),
        *(change.alias(name) for name, change in changes.items()),
    )
    here = F.lit(epoch_seconds(as_of)).cast("long")
    return add_up(statistics.withColumn("as_of", here), passed.withColumn("as_of", here))


def track_models(statistics: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """The statistics as the track page shows them, with each track's ranks among all catalogued tracks."""
    known = statistics.withColumnRenamed("track_id", "id").join(
        tracks.select("id", "artist_id", F.col("name").alias("track")), "id"
    )
    none = F.lit(0).cast("long")
    recent = known.where(F.greatest(*RANKED) > 0).select("id", *RANKED, *(none.alias(f"prev_{c}") for c in RANKED))
    named = known.join(artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist")), "artist_id")
    return named.join(period_ranks(recent).select("id", "rank_4w", "rank_6m"), "id", "left").select(
        "artist", "track", "scrobbles", local_ts(F.col("first")).alias("first_scrobble"),
        local_ts(F.col("last")).alias("last_scrobble"), *TRAILING, "rank_4w", "rank_6m",
    )


class LiveTrackModels:
    """Statistics per track over a warehouse that a stream of landed pages is loaded into.

    ``work_dir`` must stay the same across restarts. The whole history is counted once, before the first batch.
    """

    def __init__(self, wh: Warehouse, work_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.wh, self.work_dir, self.as_of = wh, work_dir, as_of
        self.statistics = KeptTable(wh, f"{work_dir}/track_statistics")

    def start(self, pages: DataFrame, info: DataFrame, available_now: bool = True):
        """Start loading; returns the StreamingQuery."""
        self.statistics.begin(lambda: count_plays(distinct_plays(self.wh.read("scrobbles")), self.as_of))
        return ingest_stream(self.wh, pages, info, self.work_dir, available_now, after_batch=self._add)

    def _add(self, batch_id: int, new_plays: DataFrame) -> None:
        def update(before: DataFrame) -> DataFrame:
            row = before.select("as_of").first()
            then = dt.datetime.fromtimestamp(row.as_of, dt.UTC).replace(tzinfo=None) if row else self.as_of
            return moved_to(add_up(before, count_plays(new_plays, then)), self.as_of, self.wh)

        self.statistics.change(batch_id, update)

    def read(self) -> DataFrame:
        """The figures of every catalogued track with plays, as of the reference time."""
        current = moved_to(self.statistics.read(), self.as_of, self.wh)
        return track_models(current, self.wh.read("tracks"), self.wh.read("artists"))
