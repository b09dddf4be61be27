"""Listening sessions, kept current as new pages land.

A new play can lengthen a session, join two or open one of its own. So the sessions on the days around new plays
are taken apart and built again from their plays; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.habits import in_local_time, sessions
from playledger.operators.plays import distinct_plays
from playledger.plans.loads import stage
from playledger.plans.warehouse import Warehouse
from playledger.streaming.ingest import ingest_stream
from playledger.streaming.state import KeptTable

_DAY_S = 86400


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(F.floor(first / _DAY_S), F.floor(last / _DAY_S)))


def _timed(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("timestamp") != 0).select("track_id", F.col("timestamp").alias("ts_utc"))


class LiveSessions:
    """Sessions over a warehouse that a stream of landed pages is loaded into.

    ``work_dir`` and ``gap_minutes`` must stay the same across restarts.
    """

    def __init__(self, wh: Warehouse, work_dir: str, gap_minutes: int = 30):
        self.wh, self.work_dir, self.gap_minutes = wh, work_dir, gap_minutes
        self.sessions = KeptTable(wh, f"{work_dir}/sessions")

    def start(self, pages: DataFrame, info: DataFrame, available_now: bool = True):
        """Start loading; returns the StreamingQuery."""
        self.sessions.begin(lambda: self._built(_timed(distinct_plays(self.wh.read("scrobbles")))))
        return ingest_stream(self.wh, pages, info, self.work_dir, available_now, after_batch=self._add)

    def _built(self, plays: DataFrame) -> DataFrame:
        return sessions(plays, self.wh.read("tracks"), self.gap_minutes)

    def _add(self, batch_id: int, new_plays: DataFrame) -> None:
        def update(before: DataFrame) -> DataFrame:
            new, gap, time = _timed(new_plays), 60 * self.gap_minutes, F.col("ts_utc")
            around = new.select(_days(time - gap, time + gap).alias("day")).distinct()
            on_days = before.select("first", "last", _days(F.col("first"), F.col("last")).alias("day"))
            near = on_days.join(around, "day", "left_semi").select("first").distinct()
            opened = stage(on_days.join(near, "first", "left_semi"), f"{self.work_dir}/opened/batch={batch_id}", self.wh)
            # A list of days is as long as the calendar at most.
            days = [r.day for r in opened.select("day").distinct().collect()]
            stored = _timed(distinct_plays(self.wh.read_plays_between([(d * _DAY_S, d * _DAY_S + 1) for d in days])))
            theirs = (
                stored.withColumn("day", F.floor(time / _DAY_S)).join(opened, "day")
                .where(time.between(F.col("first"), F.col("last"))).select("track_id", "ts_utc")
            )
            rebuilt = self._built(theirs.unionByName(new).distinct())
            return before.join(opened.select("first").distinct(), "first", "left_anti").unionByName(rebuilt)

        self.sessions.change(batch_id, update)

    def read(self) -> DataFrame:
        """All sessions in local time, as ``habits.listening_sessions`` gives them."""
        return in_local_time(self.sessions.read())
