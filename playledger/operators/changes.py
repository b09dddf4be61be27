"""What differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """``table_name``, ``id``, ``change`` ('removed' or 'changed') and ``changed_columns`` of each id of ``old`` that differs.

    Copies of a row count once. Both versions are reduced to one row per id in the same shuffle, which takes the plain
    rows: hardly any id repeats within a version, so reducing them before would only sort them all once more.
    """
    columns = sorted(c for c in old.columns if c != "id")
    sides = old.select("id", F.lit(False).alias("is_new"), *columns).unionByName(
        new.select("id", F.lit(True).alias("is_new"), *columns)).repartition("id")
    side = lambda is_new: F.max(F.when(F.col("is_new") == is_new, F.struct(*columns)))
    both = sides.groupBy("id").agg(side(False).alias("before"), side(True).alias("after")).where(F.col("before").isNotNull())
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns)))
    gone = F.col("after").isNull()
    return both.where(gone | ~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(table).alias("table_name"), "id",
        F.when(gone, F.lit("removed")).otherwise(F.lit("changed")).alias("change"),
        F.when(~gone, differing).alias("changed_columns"))
