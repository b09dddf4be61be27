"""Near-duplicate documents by word shingles: an inverted join of MinHash signatures finds
what may be linked, and comparing the full shingle sets decides.

1. Each text gives a set of word shingles and a signature of COORDINATES minima. Documents
   with equal sets are one from here on.
2. Every document is posted under its rarest coordinate values only. Two documents that agree
   in enough coordinates share at least one such posting (the prefix filter), so the long
   lists of popular passages are never read.
3. Inside a list, signatures are compared and enough pairs are kept to hold together whatever
   agrees; connected lists make a family.
4. Inside a family, full sets are compared in the same way. The components of these exact links are
   the result.

Lists and families that are too large for a task are split into blocks. A few members, the hubs,
go into every block and hold the blocks together. Most members of a group of near copies are joined to
one hub this way, and need no further comparison with each other. Only those that aren't are
compared with the other blocks, so no link between groups is lost and popular pages cost linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playledger.llm.common import find_package_on_workers, stored
from playledger.llm.components import connected_components
from playledger.llm.rolling import mixed

COORDINATES = 32
#: The most that a pair at the similarity threshold may risk to agree in too few coordinates.
MISS_CHANCE = 1e-6
#: Documents of a list, and shingles of a family, that one block holds.
LIST_BLOCK = 2048
FAMILY_BLOCK = 1_000_000
#: Members of a large list or family that stand in each of its blocks.
HUBS = 8
#: Places of the table that tells which documents a family may hold: 64 to a row, so at most a million small rows.
PLACES = 1 << 26

_FACTORS = mixed(np.arange(COORDINATES)) | np.uint64(1)


def needed_matches(min_similarity: int) -> int:
    """How many coordinates two documents must agree in to be compared in full.

    Each coordinate agrees with the probability of the similarity, so the number is binomial.
    """
    p, below = min_similarity / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if below > MISS_CHANCE:
            return max(matches, 1)
    return COORDINATES


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles. Words are split at ASCII white space,
    with A-Z in lower case; a text of fewer words is one shingle, one without words none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    places = mixed(np.arange(100, 100 + size)) | np.uint64(1)
    if len(words) < size:
        return mixed((hashes * places[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    n = len(words) - size + 1
    found = np.sort(mixed(sum(hashes[k : k + n] * places[k] for k in range(size))))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each coordinate's own order."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(found), 1 << 14):  # bounds the table for very long texts
        least = np.minimum(least, (found[start : start + (1 << 14), None] * _FACTORS).min(axis=0))
    return least


def text_signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_digest``, ``minima`` (one number per coordinate and value) and
    ``sketch`` (16 bits of each minimum)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, shingle_words) for t in batch.column("text").to_pylist()]
            least = [signature(s) for s in sets]
            minima = [mixed(m + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64) for m in least]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(minima, pa.list_(pa.int64())),
                    pa.array([(m >> np.uint64(24)).astype(np.uint16).tobytes() for m in least], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_digest", "minima", "sketch"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_digest binary, minima array<long>, sketch binary"
    return find_package_on_workers(documents.select("doc_id", "text")).mapInArrow(sign, schema)


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold together the same nodes as all links do, at most n - 1 of them.

    ``near(u, others)`` tells which of the others are linked with ``u``. Nodes that were reached are
    not compared again, so a dense group costs little more than one comparison a node.
    """
    waiting, links = np.arange(n), []
    while len(waiting) > 1:
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            u = queue.pop()
            hit = near(u, waiting)
            links += [(u, v) for v in waiting[hit].tolist()]
            queue += waiting[hit].tolist()
            waiting = waiting[~hit]
    return links


def similar_signatures(sketches: list[bytes], min_matches: int) -> list[tuple[int, int]]:
    table = np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, COORDINATES)
    return spanning_links(len(table), lambda u, rest: (table[rest] == table[u]).sum(axis=1) >= min_matches)


def similar_texts(texts: list[str], shingle_words: int, min_similarity: int) -> list[tuple[int, int]]:
    """Spanning links between texts whose shingle sets are similar enough."""
    sets = [shingles(t, shingle_words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    seen, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(numbers, np.cumsum(sizes)[:-1])
    marks, kept = np.zeros(len(seen), bool), {}

    def near(u: int, rest: np.ndarray) -> np.ndarray:
        if kept.get("n") != len(rest):  # the others only ever get fewer
            kept.update(n=len(rest), flat=np.concatenate([own[v] for v in rest]), at=np.cumsum([0, *sizes[rest][:-1]]))
        marks[own[u]] = True
        shared = np.add.reduceat(marks[kept["flat"]], kept["at"], dtype=np.int64)
        marks[own[u]] = False
        return 100 * shared >= min_similarity * (sizes[u] + sizes[rest] - shared)

    return spanning_links(len(sets), near)


def _compared(placed: DataFrame, values: DataFrame, link: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """Apply ``link`` to the values of each (group, block) of ``placed`` (group, block, doc_id, hub).

    Returns edges ``a``, ``b``. Where a block has hubs, every other member also gives a row with its id as
    ``a``, no ``b``, its ``group`` and the first ``hub`` that links of this block lead to.
    """

    def linked(key: tuple, ids: list, hubs: list, members: list) -> list[tuple]:
        links = link(members) if len(ids) > 1 else []
        if not any(hubs):
            return [(ids[i], ids[j], None, None) for i, j in links]
        start = list(range(len(ids)))
        for i, j in links:  # each link leads from a member that was reached before
            start[j] = start[i]
        first: dict[int, int] = {}
        for at, hub in zip(start, hubs, strict=True):
            if hub:
                first[at] = min(hub, first.get(at, hub))
        reached = [(i, None, key[0], first.get(at)) for i, at, hub in zip(ids, start, hubs, strict=True) if not hub]
        return [(ids[i], ids[j], None, None) for i, j in links] + reached

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, hubs, members = None, [], [], []
        for batch in batches:
            found = []
            for group, block, doc_id, hub, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (group, block) != key:
                    found += linked(key, ids, hubs, members)
                    key, ids, hubs, members = (group, block), [], [], []
                ids.append(doc_id)
                hubs.append(hub)
                members.append(value)
            yield _rows(found)
        yield _rows(linked(key, ids, hubs, members))

    rows = placed.join(values.toDF("doc_id", "value"), "doc_id").select("group", "block", "doc_id", "hub", "value")
    rows = rows.repartition("group", "block").sortWithinPartitions("group", "block", "doc_id")
    return find_package_on_workers(rows).mapInArrow(run, "a long, b long, group long, hub int")


def _rows(found: list[tuple]) -> pa.RecordBatch:
    types = {"a": pa.int64(), "b": pa.int64(), "group": pa.int64(), "hub": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(types.values())], list(types))


def group_links(
    members: DataFrame, values: DataFrame, block_weight: int, link: Callable[[list], list[tuple[int, int]]]
) -> DataFrame:
    """Edges ``a``, ``b`` that hold together what all links inside the groups do.

    ``members`` has ``group``, ``doc_id``, ``weight`` and ``blocks``, the number of blocks its group needs when
    one holds about ``block_weight``; ``values`` has each id's value for ``link``.
    """
    members = stored(members.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))), "group-members")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    hubs = (
        members.where("blocks > 1")
        .withColumn("hub", F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")))
        .where(F.col("hub") <= HUBS)
        .select("group", every_block.alias("block"), "doc_id", "hub")
    )
    placed = members.select("group", F.col("own").alias("block"), "doc_id", F.lit(None).cast("int").alias("hub"))
    found = stored(_compared(placed.unionByName(hubs), values, link), "block-links")
    edges, reached = found.where("b IS NOT NULL").select("a", "b"), found.where("b IS NULL")
    # All members that are joined to the group's main hub belong together already.
    votes = reached.where("hub IS NOT NULL").groupBy("group", "hub").agg(F.count("*").alias("votes"))
    main = votes.groupBy("group").agg(F.max(F.struct("votes", "hub"))["hub"].alias("main"))
    apart = reached.join(main, "group", "left").where(F.col("hub").isNull() | (F.col("hub") != F.col("main")))
    apart = stored(apart.select("group", F.col("a").alias("doc_id")).distinct().join(members, ["group", "doc_id"]), "apart")
    if apart.isEmpty():
        return edges
    # The members apart are dealt into parts of their own; each part meets every block of the group.
    parts = apart.groupBy("group").agg(F.ceil(F.sum("weight") / block_weight).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts"))
    block = lambda own, part: (F.col(own) * F.col("parts") + F.col(part)).alias("block")
    others = members.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    guests = apart.join(parts, "group").withColumn("part", part).withColumn("other", every_block).where("other != own")
    meeting = others.select("group", block("own", "part"), "doc_id").unionByName(
        guests.select("group", block("other", "part"), "doc_id")
    )
    # Once written, its true size is known, so that few members apart don't shuffle all values.
    meeting = stored(meeting.withColumn("hub", F.lit(None).cast("int")), "meeting")
    more = _compared(meeting, values, link)
    return edges.unionByName(more.select("a", "b"))


def rare_postings(distinct: DataFrame, min_matches: int) -> DataFrame:
    """``minimum``, ``holders`` and ``doc_id``: each document under its rarest coordinate values.

    Of a document's COORDINATES values, the ``min_matches - 1`` most frequent are skipped, and so are those
    that no other document has. Every list thus leaves out the documents that can't reach
    that many matches through it.
    """
    posted = distinct.select("doc_id", F.explode("minima").alias("minimum"))
    shared = posted.groupBy("minimum").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("doc_id")
    return (
        posted.join(shared, "minimum")
        .withColumn("place", F.row_number().over(own.orderBy("holders", "minimum")))
        .withColumn("shared", F.count("*").over(own))
        .where(F.col("place") <= F.col("shared") - (min_matches - 1))
        .select("minimum", "holders", "doc_id")
    )


def likely_members(documents: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose id is in ``members``, and perhaps a few others.

    An id is looked up by a place that its hash gives, in a table small enough for every task however many
    members there are. A join by id then need not shuffle the texts of all documents.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    row, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    # shiftleft takes its distance from a column only as SQL.
    taken = members.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("taken"))
    return documents.join(F.broadcast(taken), row == F.col("row")).where(F.getbit("taken", bit) == 1).select(*documents.columns)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, min_similarity: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, itself included) and ``kept`` (whether that is its own).

    Documents are linked when their shingle sets share at least ``min_similarity`` percent of their union.
    Null and empty texts, and texts of white space only, have no shingles and no links. Rows
    that repeat an id are returned as often as they occur. A null id has a null component and is kept.
    No documents give no rows.
    """
    min_matches = needed_matches(min_similarity)
    similar = partial(similar_texts, shingle_words=shingle_words, min_similarity=min_similarity)
    agreeing = partial(similar_signatures, min_matches=min_matches)
    signed = stored(text_signatures(documents, shingle_words), "signatures")
    distinct = stored(
        signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "minima", "sketch"))),
        "distinct-sets",
    )
    lists = rare_postings(distinct, min_matches).select(
        F.col("minimum").alias("group"), "doc_id", F.lit(1).alias("weight"), F.ceil(F.col("holders") / LIST_BLOCK).alias("blocks")
    )
    families = stored(
        connected_components(group_links(lists, distinct.select("doc_id", "sketch"), LIST_BLOCK, agreeing))
        .withColumnsRenamed({"node": "doc_id", "component": "group"})
        .join(distinct.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id"),
        "families",
    )
    sizes = families.groupBy("group").agg(F.ceil(F.sum("weight") / FAMILY_BLOCK).alias("blocks"))
    texts = likely_members(documents.select("doc_id", "text"), families)
    components = connected_components(group_links(families.join(sizes, "group"), texts, FAMILY_BLOCK, similar))
    classes = distinct.select("set_digest", F.col("doc_id").alias("node")).join(components, "node", "left")
    return signed.join(
        classes.select("set_digest", F.coalesce("component", "node").alias("component")), "set_digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
    )
