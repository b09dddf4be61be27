"""Splitting event times into unbroken runs wherever a gap is too long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_S = 86400


def unbroken_runs(events: DataFrame, time: str, gap_s: int, keys: Sequence[str] = ()) -> DataFrame:
    """Each distinct (*keys, ``time``) with ``run_start``, the first time of its run.

    An event more than ``gap_s`` seconds after the one before it opens a new run. Times are
    first cut into pieces within each day, so a window sorts at most the 86,400 seconds of a
    day. Only a day's first and last piece can go on past midnight; these, two a day at most, are
    ordered over the whole history to join those that do.
    """
    day = F.floor(F.col(time) / _DAY_S)
    in_day = Window.partitionBy(*keys, "_day").orderBy(time)
    whole_day = Window.partitionBy(*keys, "_day")
    opens = F.coalesce(F.col(time) - F.lag(time).over(in_day) > gap_s, F.lit(True))
    seconds = (
        events.select(*keys, time).distinct().withColumn("_day", day)
        .withColumn("_open", F.when(opens, F.col(time)))
        .withColumn("_piece", F.max("_open").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_at_edge", F.col("_piece").isin(F.min("_open").over(whole_day), F.max("_open").over(whole_day)))
    )
    over_days = Window.partitionBy(*keys).orderBy("_piece")
    pieces = seconds.where("_at_edge").groupBy(*keys, "_piece").agg(F.max(time).alias("_end"))
    continued = F.coalesce(F.col("_piece") - F.lag("_end").over(over_days) <= gap_s, F.lit(False))
    runs = (
        pieces.withColumn("_first", F.when(~continued, F.col("_piece")))
        .select(*keys, "_piece",
                F.max("_first").over(over_days.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"))
    )
    return seconds.join(runs, [*keys, "_piece"], "left").select(
        *keys, time, F.coalesce("_run", "_piece").alias("run_start"))
