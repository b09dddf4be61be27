"""Local time derived from UTC epoch seconds, and pushable time bounds.

Local time is UTC plus a fixed offset (default four hours). Every derived
field is computed arithmetically from the epoch seconds, so the results do
not depend on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_S = 14400
_DAY_S = 86400


def in_calendar(ts: Column) -> Column:
    """Whether epoch seconds fall in the years 1 to 9998, which dates and timestamps can hold."""
    return ts.between(-62_135_596_800 + 86_400, 253_370_764_800 - 1)


def local_seconds(ts: Column, offset: int = LOCAL_OFFSET_S) -> Column:
    """Seconds on the local clock; NULL for times outside the calendar."""
    return F.when(in_calendar(ts), ts + F.lit(offset))


def local_ts(ts: Column, offset: int = LOCAL_OFFSET_S) -> Column:
    """Wall-clock local time as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", local_seconds(ts, offset), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_date(ts: Column, offset: int = LOCAL_OFFSET_S) -> Column:
    return F.date_from_unix_date(F.floor(local_seconds(ts, offset) / _DAY_S).cast("int"))


def local_hour(ts: Column, offset: int = LOCAL_OFFSET_S) -> Column:
    return (F.pmod(local_seconds(ts, offset), F.lit(_DAY_S)) / 3600).cast("int")


def epoch_seconds(moment: dt.datetime) -> int:
    """Epoch seconds of a naive UTC datetime (or an aware one)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def add_months(moment: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic; a day past the month's end clamps to it."""
    index = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def local_year_ranges(years: Iterable[int], offset: int = LOCAL_OFFSET_S) -> list[tuple[int, int]]:
    """Half-open UTC epoch ranges covering the given local years, merged.

    A local year starts ``offset`` seconds before UTC midnight of 1 January,
    so its range starts in the previous UTC December.
    """
    spans = sorted(
        (epoch_seconds(dt.datetime(y, 1, 1)) - offset, epoch_seconds(dt.datetime(y + 1, 1, 1)) - offset)
        for y in set(int(y) for y in years)
    )
    merged: list[tuple[int, int]] = []
    for lo, hi in spans:
        if merged and lo <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def in_local_years(ts: Column, years: Iterable[int] | None, offset: int = LOCAL_OFFSET_S) -> Column | None:
    """A predicate on raw epoch seconds selecting plays in the local years.

    It is a disjunction of plain range comparisons, which Parquet readers
    push down to row-group statistics; ``year(...) IN (...)`` would not be.
    Returns None for "all years".
    """
    if years is None:
        return None
    ranges = local_year_ranges(years, offset)
    if not ranges:
        return F.lit(False)
    pred = None
    for lo, hi in ranges:
        p = (ts >= F.lit(lo)) & (ts < F.lit(hi))
        pred = p if pred is None else (pred | p)
    return pred
