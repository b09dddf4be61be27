"""Text rules and storage shared by the corpus operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.session import new_run_dir

#: The six ASCII white-space characters that separate words and pad lines.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case.

    Pure ASCII text takes the byte-wise ``lower``; only other text pays for ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts lineage with a table every executor can reach, so losing executors
    afterwards costs only the tasks that were running.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merged_in_tree(parts: DataFrame, merge: Callable[[pd.Series], bytes], fan_in: int = 32) -> bytes | None:
    """The column ``packed`` of all ``parts`` merged into one value, at most about ``fan_in`` at a time.

    ``merge`` gets some values and returns one of the same kind; the order must not matter. Every round is
    written to the shared folder. No parts give None.
    """
    parts = stored(parts, "parts")
    while (n := parts.count()) > 1:
        groups = F.pmod(F.xxhash64("packed"), F.lit(-(-n // fan_in))).alias("group")
        merged = parts.groupBy(groups).applyInPandas(lambda g: pd.DataFrame({"packed": [merge(g.packed)]}), "packed binary")
        parts = stored(merged, "parts")
    first = parts.first()
    return first and bytes(first.packed)


def find_package_on_workers(df: DataFrame) -> DataFrame:
    """Let Python workers import this package from where the driver has it.

    Workers otherwise find it only if it is installed or the driver was started beside it.
    """
    environment = df.sparkSession.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    environment["PYTHONPATH"] = os.pathsep.join([p for p in known if p and p != root] + [root])
    return df
