"""Repeated passages: bytes that belong to a long string which occurs earlier in the corpus.

Strings of LENGTH bytes are compared by hash, but a corpus has as many of them as bytes. So each is
filed under an anchor: of the SEED-byte windows inside it, the one with the smallest hash. Equal
strings have equal anchors, and neighbouring strings mostly share theirs, so a few dozen
neighbours travel as one row, a block.

1. A block that occurred before, byte for byte, is repeated as a whole.
2. Blocks that share an anchor but not all bytes lie at the edge of a repeated passage. Only
   their strings are compared one by one.

In both steps a task first settles what repeats among its own rows and passes on one row
for each, so a passage that is everywhere doesn't pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playledger.llm.common import find_package_on_workers, stored, text_of
from playledger.llm.rolling import Windows, mixed

LENGTH = 100
SEED = 40
#: How a block goes on: to be compared, known to be repeated, or known to share its anchor with other
#: blocks (``TELLS`` is the one of those that tells the other tasks).
OPEN, REPEATED, EDGE, TELLS = range(4)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_blocks(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """(seed, block, start, count): the anchor's hash, the hash of all bytes that the block's strings
    cover, the first string's start and the number of strings."""
    hashes = Windows(data)
    seeds = hashes.of(SEED)
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    # Half of the hash, then the place, so that the leftmost of equal seeds wins.
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    anchor = (sliding_minimum(ranked, length - SEED + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=len(anchor))
    return seeds[anchor[start]], hashes.between(start, start + count + length - 1), start, count


def _earlier(doc: np.ndarray, start: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows by key, document and start, and whether each sorted row's key occurs
    before it at another place."""
    order = np.lexsort((start, doc, *keys))
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    opens = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.empty(0, np.int64)
    first = np.repeat(opens, np.diff(opens, append=len(order)))
    moved = (doc[order] != doc[order][first]) | (start[order] != start[order][first])
    return order, moved


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(t, np.uint8) for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        parts = [anchored_blocks(t) for t in _texts(batch)]
        seed, block, start, count = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.empty(0, np.int64)] * 4
        doc = np.repeat(ids, [len(p[0]) for p in parts])
        order, moved = _earlier(doc, start, block, seed)
        seed, block, doc, start, count = (x[order] for x in (seed, block, doc, start, count))
        state = np.where(moved, REPEATED, OPEN).astype(np.int8)
        left = np.flatnonzero(~moved)
        new_seed = np.diff(seed[left], prepend=~seed[left][:1]) != 0
        number = np.cumsum(new_seed) - 1
        # Blocks are sorted inside a seed, so a change of block there means that it has several.
        several = np.zeros(int(new_seed.sum()), bool)
        several[number[1:][~new_seed[1:] & (block[left][1:] != block[left][:-1])]] = True
        state[left[several[number]]] = EDGE
        state[left[several[number] & new_seed]] = TELLS
        settled = (state == REPEATED) | (state == EDGE)
        seed = np.where(settled, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), seed)  # spread over all tasks
        columns = [seed.view(np.int64), block.view(np.int64), doc, start.astype(np.int64), count.astype(np.int32), state]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "block", "id", "start", "count", "state"])


def _edge_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of edge blocks: hash, place, and whether it is known to be repeated."""
    for batch in batches:
        ids, edges = batch.column("id").to_numpy(), batch.column("edges")
        found = []
        for k, text in enumerate(_texts(batch)):
            own = edges[k].values
            start, count = own.field("start").to_numpy(), own.field("count").to_numpy()
            at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
            found.append((Windows(text).between(at, at + LENGTH), at))
        key = np.concatenate([np.empty(0, np.uint64), *(x[0] for x in found)])
        start = np.concatenate([np.empty(0, np.int64), *(x[1] for x in found)])
        doc = np.repeat(ids, [len(x[0]) for x in found])
        order, moved = _earlier(doc, start, key)
        key, doc, start = (x[order] for x in (key, doc, start))
        key = np.where(moved, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), key)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), doc, start, moved)], ["key", "id", "start", "repeated"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, own in zip(_texts(batch), batch.column("covers"), strict=True):
            if not own.is_valid:
                spans.append([])
                kept.append(text.tobytes())
                continue
            steps = np.zeros(len(text) + 1, np.int64)
            np.add.at(steps, own.values.field("start").to_numpy(), 1)
            np.add.at(steps, own.values.field("end").to_numpy(), -1)
            gone = np.cumsum(steps[:-1]) > 0
            edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
            kept.append(text[~gone].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pc.binary_length(batch.column("text").cast(pa.binary())).cast(pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``removed`` (the byte spans that go, merged) and
    ``kept``, the other bytes.

    A byte goes when a string of LENGTH bytes that covers it also starts earlier: in a document with a
    smaller id, or before it in the same one. Strings are judged on the given texts, not on
    what is left, and never cross documents. Texts count as UTF-8; what is kept may start or end
    inside a character.

    Null and empty texts have nothing to remove. A null id counts as the smallest. Rows that repeat an
    id and text are one document and treated alike. No documents give no rows.
    """
    no_id = -(1 << 63)
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("id"), text_of().alias("text"))
    blocks = find_package_on_workers(texts).mapInArrow(
        _blocks, "seed long, block long, id long, start long, count int, state byte"
    )
    in_seed, in_block = Window.partitionBy("seed"), Window.partitionBy("seed", "block").orderBy("id", "start")
    judged = stored(
        blocks.withColumn("several", (F.min("block").over(in_seed) != F.max("block").over(in_seed)) | (F.max("state").over(in_seed) == TELLS))
        .withColumn("place", F.rank().over(in_block))
        .select(
            "id",
            "start",
            "count",
            ((F.col("state") == REPEATED) | (F.col("place") > 1)).alias("repeated"),
            ((F.col("state") == EDGE) | F.col("several")).alias("edge"),
        )
        .where("repeated or edge"),
        "passages",
    )
    edges = judged.where("not repeated").groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("edges"))
    strings = texts.join(edges, "id").mapInArrow(_edge_strings, "key long, id long, start long, repeated boolean")
    single = (
        strings.withColumn("place", F.rank().over(Window.partitionBy("key").orderBy("id", "start")))
        .where("repeated or place > 1")
        .select("id", "start", (F.col("start") + LENGTH).alias("end"))
    )
    whole = judged.where("repeated").select("id", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))
    covers = whole.unionByName(single).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("covers"))
    kept = texts.join(covers, "id", "left").mapInArrow(
        _removed, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )
    return kept.select(F.nullif("id", F.lit(no_id)).alias("doc_id"), "n_bytes", "removed", "kept")
