"""A warehouse folder: the stored tables as versioned Parquet folders.

Layout: ``<root>/<table>/v=<8 digits>/`` holds one complete copy of a table.
Appends add files to the newest version; a whole-table rewrite (compaction,
repair, model publishing) writes the next version, and readers pick the
newest version whose ``_SUCCESS`` marker exists. A reader therefore never
sees a mix of an old and a new copy, and a failed rewrite leaves the old
copy current. Plays are partitioned by UTC month so that time-bounded reads
(increments, backfills, the dedup anti join) prune whole folders.

Paths go through the Hadoop FileSystem API, so the root may be on any
cluster file system.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playledger import schemas
from playledger.functions.timefn import in_calendar
from playledger.session import configure

MONTH = "month"
#: The version that holds the rows appended to a base table.
APPENDED = "v=00000001"
PARTITIONS = {"scrobbles": [MONTH]}


def month_of(ts: Column) -> Column:
    """UTC month 'yyyy-MM' of epoch seconds; the play table's partition value.

    Computed from the epoch day, so it does not depend on the session zone. Times
    outside the calendar share one partition of their own.
    """
    day = F.when(in_calendar(ts), F.floor(ts / 86400).cast("int"))
    return F.coalesce(F.date_format(F.date_from_unix_date(day), "yyyy-MM"), F.lit("none"))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return bool(marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker))


class Warehouse:
    """Versioned tables under ``root``, on top of tables that are only read.

    ``base`` holds stored tables that live elsewhere. Rows appended to one of them go to version 1,
    which is read together with the base; a rewrite is version 2 or later and stands alone. So a load
    writes only its new rows, and the base is never copied or changed.
    """

    def __init__(self, spark: SparkSession, root: str, schemas_by_table: dict[str, StructType] | None = None,
                 base: dict[str, DataFrame] | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.schemas = dict(schemas.TABLES)
        self.schemas.update(schemas_by_table or {})
        # Listed relations per table, so that one load lists a table's files
        # once; a write to the table drops its entry.
        self._base = dict(base or {})
        self._listed: dict[str, tuple[str, DataFrame]] = {}

    # File system --------------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def finished(self, base: str, prefix: str) -> list[str]:
        """The names of the committed writes in a folder that start with ``prefix``, sorted."""
        if not self.exists(base):
            return []
        names = [s.getPath().getName() for s in self._fs(base).listStatus(self._path(base)) if s.isDirectory()]
        return sorted(n for n in names if n.startswith(prefix) and self.exists(f"{base}/{n}/_SUCCESS"))

    def versions(self, table: str) -> list[str]:
        return self.finished(f"{self.root}/{table}", "v=")

    def current(self, table: str) -> str | None:
        v = self.versions(table)
        return f"{self.root}/{table}/{v[-1]}" if v else None

    def _next_version(self, table: str, rewrite: bool = False) -> str:
        base = f"{self.root}/{table}"
        taken = [APPENDED] if rewrite and table in self._base else []
        if self.exists(base):
            taken += [s.getPath().getName() for s in self._fs(base).listStatus(self._path(base))]
        nums = [int(n[2:]) for n in taken if n.startswith("v=") and n[2:].isdigit()]
        return f"{base}/v={(max(nums) + 1 if nums else 1):08d}"

    # Reading --------------------------------------------------------------
    def _read_schema(self, table: str) -> StructType:
        schema = self.schemas[table]
        extra = [StructField(c, StringType(), True) for c in PARTITIONS.get(table, [])]
        return StructType(list(schema.fields) + extra)

    def _relation(self, table: str) -> DataFrame | None:
        """The current copy with partition columns, listed once per version."""
        path = self.current(table)
        base = self._base.get(table)
        if path is None:
            return None if base is None else self._prepare(table, base)
        hit = self._listed.get(table)
        if hit is None or hit[0] != path:
            reader = self.spark.read
            if table in self.schemas:
                reader = reader.schema(self._read_schema(table))
            rows = reader.parquet(path)
            if base is not None and path.endswith(f"/{APPENDED}"):
                rows = self._prepare(table, base).unionByName(rows)
            hit = (path, rows)
            self._listed[table] = hit
        return hit[1]

    def read(self, table: str) -> DataFrame:
        """The current copy with its declared schema; empty before the first write.

        Tables without a declared schema (published models) are read with the
        schema their writer stored in the Parquet footers.
        """
        df = self._relation(table)
        if table not in self.schemas:
            if df is None:
                raise FileNotFoundError(f"no committed copy of {table} under {self.root}")
            return df
        schema = self.schemas[table]
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema.fields])

    def read_plays_in_months(self, months: list[str]) -> DataFrame:
        """Stored plays of the given UTC months ('yyyy-MM'), reading only those folders."""
        df = self._relation("scrobbles")
        if df is None:
            return self.read("scrobbles")
        return df.where(F.col(MONTH).isin(list(months))).select(*[f.name for f in self.schemas["scrobbles"].fields])

    def read_plays_between(self, spans: Iterable[tuple[int, int]]) -> DataFrame:
        """Stored plays of all months that the half-open spans of epoch seconds touch; plays outside the spans may be among them."""
        months = set()
        for low, high in spans:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=low // 86400)
            last = dt.date(1970, 1, 1) + dt.timedelta(days=max(low, high - 1) // 86400)
            while (day.year, day.month) <= (last.year, last.month):
                months.add(f"{day.year:04d}-{day.month:02d}")
                day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        return self.read_plays_in_months(sorted(months))

    # Writing ------------------------------------------------------------
    def _prepare(self, table: str, df: DataFrame) -> DataFrame:
        if table not in self.schemas:
            return df
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
        out = df.select(*cols)
        if table == "scrobbles":
            out = out.withColumn(MONTH, month_of(F.col("timestamp")))
        return out

    def _writer(self, table: str, df: DataFrame, by_time: bool = False):
        w = df.write
        parts = PARTITIONS.get(table)
        if parts and by_time:
            w = df.write.partitionBy(*parts)
        elif parts:
            # Range-partition on (month, timestamp): each writer task holds a
            # contiguous time range, so a month is written as one or a few
            # files, while the sampled range bounds split a month holding
            # most of the rows across several tasks.
            # No partition count is given, so adaptive execution sizes the files.
            df = df.repartitionByRange(*[F.col(c) for c in parts], F.col("timestamp"), F.xxhash64("track_id"))
            w = df.write.partitionBy(*parts)
        return w

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the current copy (the first append creates version 1)."""
        path = self.current(table) or self._next_version(table)
        self._writer(table, self._prepare(table, df)).mode("append").parquet(path)
        self._listed.pop(table, None)

    def replace(self, table: str, df: DataFrame, by_time: bool = False) -> str:
        """Write a whole new copy as the next version and return its path.

        ``by_time`` says that each task of ``df`` holds a range of time already, so its rows aren't moved again.

        The old copy stays current until the new one is committed, so a
        failed rewrite changes nothing for readers.
        """
        path = self._next_version(table, rewrite=True)
        self._writer(table, self._prepare(table, df), by_time).mode("errorifexists").parquet(path)
        self._listed.pop(table, None)
        return path
