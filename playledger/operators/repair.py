"""Restore the keys and references of the stored tables: merge duplicates, set orphans aside."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.runs import unbroken_runs
from playledger.operators.plays import SPREAD, by_time, distinct_plays


class Repaired(NamedTuple):
    """What became of a table's rows."""

    kept: DataFrame  # the repaired table
    merged: DataFrame  # id, merged_into: rows that gave way to one with a smaller id
    rejected: DataFrame  # rows whose reference or time leads nowhere


def moved_references(rows: DataFrame, column: str, target: Repaired) -> DataFrame:
    """``column`` and ``moved_to`` of the references that can't stay; NULL where no row is left to refer to.

    Each referenced id counts once, so a much-played track is one row here.
    """
    survivors = target.kept.select(F.col("id").alias(column), F.col("id").alias("moved_to"))
    merged = target.merged.select(F.col("id").alias(column), F.col("merged_into").alias("moved_to"))
    return (
        rows.select(column).where(F.col(column).isNotNull()).distinct()
        .join(survivors.unionByName(merged), column, "left")
        .where(~F.col(column).eqNullSafe(F.col("moved_to")))
    )


def with_valid_references(rows: DataFrame, column: str, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with references moved to surviving rows, and the rows, as stored, that have none.

    ``moves`` are the ``moved_references``. Where they were written before, Spark knows how few they are and needn't shuffle
    the rows to find them.
    """
    judged = rows.join(moves.withColumn("moves", F.lit(True)), column, "left").withColumn(
        "moved_to", F.when(F.col("moves"), F.col("moved_to")).otherwise(F.col(column)))
    valid = judged.where(F.col("moved_to").isNotNull()).withColumn(column, F.col("moved_to"))
    return valid.select(*rows.columns), judged.where(F.col("moved_to").isNull()).select(*rows.columns)


def merge_duplicates(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """One row per natural key, the one with the smallest id, and ``id``, ``merged_into`` of the others."""
    same = Window.partitionBy(*keys).orderBy(F.col("id").asc_nulls_last())
    kept = rows.withColumn("place", F.row_number().over(same)).where("place = 1").select(*rows.columns)
    merged = (
        rows.select("id", *keys).withColumn("merged_into", F.min("id").over(same))
        .where(F.col("id") != F.col("merged_into")).select("id", "merged_into").distinct()
    )
    return kept, merged


def repaired_artists(artists: DataFrame) -> Repaired:
    """Artists of one name become one."""
    return Repaired(*merge_duplicates(artists, ["name"]), rejected=artists.limit(0))


def repaired_tracks(tracks: DataFrame, moved_artists: DataFrame) -> Repaired:
    """Tracks of unknown artists go; those of one artist and title become one."""
    valid, orphans = with_valid_references(tracks, "artist_id", moved_artists)
    return Repaired(*merge_duplicates(valid, ["artist_id", "name"]), rejected=orphans)


def repaired_plays(scrobbles: DataFrame, moved_tracks: DataFrame) -> Repaired:
    """Plays without a time or of unknown tracks go; those of one track and second become one.

    The plays that stay are in the order of ``by_time``.
    """
    valid, orphans = with_valid_references(scrobbles, "track_id", moved_tracks)
    timeless = valid.where(F.col("timestamp").isNull())
    timed = valid.where(F.col("timestamp").isNotNull())
    _, merged = merge_duplicates(timed, ["track_id", "timestamp"])
    # All plays of one track and second are in one task already, so that finding the first of them moves no row again.
    kept, _ = merge_duplicates(by_time(timed), ["timestamp", SPREAD, "track_id"])
    return Repaired(kept.drop(SPREAD), merged, rejected=orphans.unionByName(timeless))


def close_plays(scrobbles: DataFrame, min_gap_seconds: int = 30) -> DataFrame:
    """The stored rows of plays that may lie less than ``min_gap_seconds`` from another row of their track.

    All rows that do are among them, and those that close to midnight, as each day is looked at alone.
    """
    second = F.pmod("timestamp", F.lit(86400))
    day = Window.partitionBy("track_id", "day").orderBy("timestamp")
    near = lambda other: F.coalesce(F.abs(F.col("timestamp") - other) < min_gap_seconds, F.lit(False))
    return (
        scrobbles.where(F.col("track_id").isNotNull() & (F.col("timestamp") != 0))
        .withColumn("day", F.floor(F.col("timestamp") / 86400))
        .withColumn("before", F.lag("timestamp").over(day)).withColumn("after", F.lead("timestamp").over(day))
        .where(near(F.col("before")) | near(F.col("after")) | (second < min_gap_seconds) | (second >= 86400 - min_gap_seconds))
        .select(*scrobbles.columns)
    )


def double_plays(scrobbles: DataFrame, min_gap_seconds: int = 30) -> DataFrame:
    """Plays that start less than ``min_gap_seconds`` after the last kept play of their track: id, track_id,
    timestamp and kept_timestamp.

    Whether a play is kept depends on which one was kept before, so close plays are walked through in order. A play after
    a longer gap is always kept, which cuts a track's plays into short chains; these are spread over all tasks, however
    often a track was played, and a task remembers one time only.
    """
    known = distinct_plays(scrobbles).where(F.col("timestamp") != 0).select("id", "track_id", "timestamp")
    chained = unbroken_runs(known, "timestamp", min_gap_seconds - 1, ["track_id"])
    chains = chained.groupBy("track_id", "run_start").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    close = known.join(chained.join(chains, ["track_id", "run_start"]), ["track_id", "timestamp"])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain, kept = None, 0
        for batch in batches:
            doubles = []
            for row in batch.itertuples(index=False):
                if (row.track_id, row.run_start) != chain or row.timestamp - kept >= min_gap_seconds:
                    chain, kept = (row.track_id, row.run_start), row.timestamp
                else:
                    doubles.append((row.id, row.track_id, row.timestamp, kept))
            yield pd.DataFrame(doubles, columns=["id", "track_id", "timestamp", "kept_timestamp"])

    in_order = close.repartition("track_id", "run_start").sortWithinPartitions("track_id", "run_start", "timestamp")
    return in_order.mapInPandas(walk, "id long, track_id long, timestamp long, kept_timestamp long")
