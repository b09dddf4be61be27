"""Allow and block rules for urls, looked up in a sorted array of hashed rule keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.common import ascii_lower, find_package_on_workers
from playledger.session import shared_dir

#: Host and path of a url: what stands between the first :// and a query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _hashed(keys: list[str]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))


class RuleIndex:
    """A memory-mapped rule file: sorted 64-bit hashes, then where each rule's text ends,
    then the texts. The operating system loads only the pages that lookups touch."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, np.int64, 1)[0])
        self.hashes = np.memmap(path, np.uint64, "r", 8, (n,)) if n else np.empty(0, np.uint64)
        self.ends = np.memmap(path, np.int64, "r", 8 + 8 * n, (n + 1,))
        self.texts = np.memmap(path, np.uint8, "r", 8 + 8 * n + 8 * (n + 1))

    @staticmethod
    def pack(rules: dict[str, str]) -> bytes:
        keys = list(rules)
        hashes = _hashed(keys)
        order = np.argsort(hashes)
        texts = [f"{rules[keys[i]]} {keys[i]}".encode() for i in order]
        ends = np.cumsum([0, *map(len, texts)], dtype=np.int64)
        return b"".join([np.int64(len(keys)).tobytes(), hashes[order].tobytes(), ends.tobytes(), *texts, b"\0"])

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of the rule that equals each key, or None.

        All keys are searched at once. A hash that is found counts only if the stored text is
        the same; rules that share a hash stand next to each other and are all compared.
        """
        hashes = _hashed(keys)
        first = np.searchsorted(self.hashes, hashes)
        hit = first < len(self.hashes)
        hit[hit] = self.hashes[first[hit]] == hashes[hit]
        found: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(hit).tolist():
            at = int(first[k])
            while at < len(self.hashes) and self.hashes[at] == hashes[k] and found[k] is None:
                verdict, _, rule = bytes(self.texts[self.ends[at] : self.ends[at + 1]]).decode().partition(" ")
                found[k] = verdict if rule == keys[k] else None
                at += 1
        return found


def _publish(spark: SparkSession, content: bytes) -> str:
    """Put a file on every executor by way of the shared folder; returns its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(content)
    finally:
        out.close()
    sc.addFile(path.toString())
    return name


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of
    ``urls`` (``page_id``, ``url``).

    ``rules`` holds ``rule``, a host directly followed by the start of a path (``org/en/``), and
    ``verdict``. A rule fits its host and all subdomains of it, on paths that start with its own.
    Of the rules that fit, the longest decides, and at equal length the one that names more of the
    host; where none fits, ``rule`` is null and the verdict is ``otherwise``. A rule given twice
    counts once, with its alphabetically last verdict ("block" before "allow").

    A null url, or one without ``://``, has an empty host and path, which no rule fits. Rules are
    kept by hand or bought as lists; the driver packs them once (about 50 bytes each) and every
    executor maps the file, so memory holds only the parts that are searched.
    """
    spark = urls.sparkSession
    listed = {r.rule: r.verdict for r in rules.groupBy("rule").agg(F.max("verdict").alias("verdict")).toLocalIterator()}
    name = _publish(spark, RuleIndex.pack(listed))
    lengths = sorted({len(rule) - rule.index("/") for rule in listed if "/" in rule}, reverse=True)

    def fitting(host: str, path: str) -> list[str]:
        """Every key that a fitting rule could have, the deciding one first."""
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))] if path else []
        return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path)), key=len, reverse=True)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(SparkFiles.get(name))
        for pages in batches:
            keys = [fitting(h, p) for h, p in zip(pages["host"], pages["path"], strict=True)]
            verdicts = iter(index.find([k for own in keys for k in own]))
            best = [next(((k, v) for k, v in [(k, next(verdicts)) for k in own] if v), (None, otherwise)) for own in keys]
            yield pages.assign(rule=[k for k, _ in best], verdict=[v for _, v in best])

    kind = urls.schema["page_id"].dataType.simpleString()
    parts = urls.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return find_package_on_workers(parts).mapInPandas(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
