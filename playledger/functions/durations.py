"""Parsing hand-typed track lengths into milliseconds, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.text import trim_unicode

# Words a person types to pass over a track instead of giving its length.
SKIP_WORDS = ["skip", "s", "done", "d", "q"]

_NUMBER = r"^[+-]?[0-9]+\z"


def _number(part: Column) -> Column:
    return F.when(part.rlike(_NUMBER), part.try_cast("bigint"))


def parse_duration(value: Column) -> tuple[Column, Column]:
    """Return (duration_ms, status) expressions for a typed length.

    ``m:s`` and ``h:m:s`` are converted to milliseconds, a bare number is
    milliseconds already. Each part is an optional sign and ASCII digits and
    is not range-checked. Blank input or a skip word is 'skipped'; anything
    unparsable, or a result of 0 or less, is 'rejected'; the rest is 'ok'.
    """
    v = trim_unicode(value)
    parts = F.split(v, ":", -1)
    n = F.size(parts)
    p0, p1, p2 = (_number(F.try_element_at(parts, F.lit(i))) for i in (1, 2, 3))
    sec2 = F.try_add(F.try_multiply(p0, F.lit(60)), p1)
    sec3 = F.try_add(F.try_add(F.try_multiply(p0, F.lit(3600)), F.try_multiply(p1, F.lit(60))), p2)
    ms = (
        F.when(~v.contains(":"), _number(v))
        .when(n == 2, F.try_multiply(sec2, F.lit(1000)))
        .when(n == 3, F.try_multiply(sec3, F.lit(1000)))
    )
    skipped = value.isNull() | (v == "") | F.lower(v).isin(SKIP_WORDS)
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(ms.isNull() | (ms <= 0), F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    return F.when(status == "ok", ms), status
