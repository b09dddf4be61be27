"""The plays model: stored plays, each once, with local calendar fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.timefn import (
    LOCAL_OFFSET_S,
    in_local_years,
    local_date,
    local_hour,
    local_ts,
)


#: The column by which ``by_time`` spreads the plays of one second.
SPREAD = "spread"


def by_time(plays: DataFrame) -> DataFrame:
    """Plays dealt to the tasks by time, each task a range of its own, with the column ``SPREAD``.

    No partition count is given, so adaptive execution sizes the tasks.
    """
    # A few thousand parts are enough for the plays of one second, and take less to shuffle than a whole hash.
    return plays.withColumn(SPREAD, F.pmod(F.xxhash64("track_id"), F.lit(4096))).repartitionByRange("timestamp", SPREAD)


def distinct_plays(scrobbles: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per distinct non-null (track_id, timestamp): id, track_id, timestamp, is_loved.

    Replayed loads leave exact copies and re-keyed copies in the stored
    table; a play is its (track, second). The kept id and loved flag are
    those of the copy with the smallest id. ``where`` is applied to the raw
    rows first, so range predicates on ``timestamp`` reach the Parquet scan.
    The dedup shuffles on the full key, so a hot track spreads over all
    partitions. Rows are shuffled as they are: few are copies, and a task that
    dropped them before would hold all plays of its part of the input.
    """
    rows = scrobbles.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull())
    if where is not None:
        rows = rows.where(where)
    # Fixed-width aggregates keep both sides of the shuffle hash-based;
    # copies sharing the smallest id are identical, so min_by is exact.
    return (
        rows.repartition("track_id", "timestamp").groupBy("track_id", "timestamp")
        .agg(F.min("id").alias("id"), F.min_by("is_loved", "id").alias("is_loved"))
        .select("id", "track_id", "timestamp", "is_loved")
    )


def local_plays(
    scrobbles: DataFrame,
    years: Iterable[int] | None = None,
    offset: int = LOCAL_OFFSET_S,
    where: Column | None = None,
) -> DataFrame:
    """The plays model with local time and calendar fields.

    Columns: id, track_id, is_loved, ts_utc, ts_local, listen_date,
    listen_hour, day_of_week, listen_month. ``years`` keeps plays whose
    local year is listed; it becomes a range filter on the raw timestamp.
    """
    pred = in_local_years(F.col("timestamp"), years, offset)
    if where is not None:
        pred = where if pred is None else (pred & where)
    plays = distinct_plays(scrobbles, pred)
    ts = F.col("timestamp")
    day = local_date(ts, offset)
    return plays.select(
        "id",
        "track_id",
        "is_loved",
        ts.alias("ts_utc"),
        local_ts(ts, offset).alias("ts_local"),
        day.alias("listen_date"),
        local_hour(ts, offset).alias("listen_hour"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.trunc(day, "month").alias("listen_month"),
    )
