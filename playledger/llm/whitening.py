"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are read as whole steps, so all sums are exact. Blocks of centred rows are reduced to triangles by QR, which
are merged in a tree; the one that is left has the singular values and directions of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import find_package_on_workers, merged_in_tree, stored
from playledger.llm.singular import right_singular

#: Rows that one QR step takes in.
BLOCK_ROWS = 8192
#: Squares are summed in two halves of so many bits each, as their sum can exceed 64 bits.
HALF = 26

Rows = tuple[pa.Array, np.ndarray]


class Steps:
    """Reads vectors as whole steps: each entry c becomes floor(per_unit * c) + offset."""

    def __init__(self, id_column: str, vector_column: str, per_unit: int, offset: int):
        self.id_column, self.vector_column, self.per_unit, self.offset = id_column, vector_column, per_unit, offset

    def read(self, batch: pa.RecordBatch, length: int | None = None) -> Iterator[Rows]:
        """Ids and steps of the vectors without null or non-finite entries, by length, in blocks."""
        sizes = pc.list_value_length(batch.column(self.vector_column))
        for size in [length] if length else [n for n in pc.unique(sizes).to_pylist() if n]:
            own = batch.filter(pc.equal(sizes, size))
            for start in range(0, len(own), BLOCK_ROWS):
                block = own.slice(start, BLOCK_ROWS)
                entries = block.column(self.vector_column).flatten().to_numpy(zero_copy_only=False)
                table = entries.astype(float).reshape(-1, size)
                whole = np.isfinite(table).all(axis=1)
                ids = block.column(self.id_column).filter(pa.array(whole))
                yield ids, np.floor(self.per_unit * table[whole]).astype(np.int64) + self.offset


def _sums(vectors: DataFrame, steps: Steps) -> tuple[int, np.ndarray]:
    """How many vectors have the commonest length, and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in steps.read(batch):
                size = x.shape[1]
                sums[size] = sums.get(size, 0) + np.array([len(x), *x.sum(axis=0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([*sums], pa.int32()), pa.array([*sums.values()], pa.list_(pa.int64()))], ["length", "sums"]
        )

    parts = stored(vectors.mapInArrow(add, "length int, sums array<long>"), "dimension-sums")
    counts = parts.groupBy("length").agg(F.sum(F.col("sums")[0]).alias("n")).where("n > 0")
    if not (most := counts.orderBy(F.desc("n"), F.desc("length")).first()):
        return 0, np.empty(0, np.int64)
    places = parts.where(F.col("length") == most.length).select(F.posexplode("sums").alias("place", "value"))
    totals = dict(map(tuple, places.groupBy("place").agg(F.sum("value")).collect()))
    return most.n, np.array([totals[k + 1] for k in range(most.length)], np.int64)


def _merged(triangles: Iterator[np.ndarray]) -> bytes:
    """One triangle with the same squares and products as all of the given rows together."""
    held = None
    for rows in triangles:
        held = np.linalg.qr(rows if held is None else np.vstack([held, rows]), mode="r")
    return b"" if held is None else held.tobytes()


def triangle(vectors: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """R of the QR decomposition of all rows that ``rows`` makes, each ``width`` long.

    Every task sends one triangle, whatever its number of rows.
    """

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = _merged(x for batch in batches for x in rows(batch) if len(x))
        yield pa.RecordBatch.from_arrays([pa.array([packed] if packed else [], pa.binary())], ["packed"])

    merge = lambda packed: _merged(np.frombuffer(p).reshape(-1, width) for p in packed)
    whole = merged_in_tree(vectors.mapInArrow(reduce_rows, "packed binary"), merge)
    return np.frombuffer(whole).reshape(-1, width)


def whiten(
    embeddings: DataFrame, components: int, vector: str = "embedding", vector_id: str = "vec_id", per_unit: int = 64, offset: int = 0
) -> DataFrame:
    """One row per usable vector and component, largest variance first.

    Each entry c counts as the whole number floor(``per_unit`` * c) + ``offset``. All usable vectors decide the components: the
    unit eigenvectors of their covariance, either way round. Columns: the id; ``component`` from 1; ``n``, the number
    of vectors; ``deviation``, the exact sum of (n * entry - sum of its dimension) ** 2 as decimal; ``whitened``, the centred
    vector along the component over its standard deviation; ``explained``, the component's share of
    all variance; ``identity_error``, the largest difference between the covariance of the results and the identity.

    Vectors that are null or empty, hold null or non-finite entries, or are not of the commonest length
    are left out. Repeated rows count and return as often as they occur. Components without variance are left out, so
    equal vectors, a single one or none give no rows.
    """
    steps = Steps(vector_id, vector, per_unit, offset)
    vectors = find_package_on_workers(embeddings.select(vector_id, vector))
    id_type = embeddings.schema[vector_id].dataType.simpleString()
    schema = f"{vector_id} {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n, sums = _sums(vectors, steps)
    if not n:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = len(sums)

    def deviations(batch: pa.RecordBatch) -> Iterator[Rows]:
        """n times the centred steps, which is whole."""
        return ((ids, n * x - sums) for ids, x in steps.read(batch, size))

    whole = triangle(vectors, lambda batch: (d / n for _, d in deviations(batch)), size)
    square = np.zeros((size, size))
    square[: len(whole)] = whole
    squares, directions = right_singular(square, components)
    if not len(squares):
        return embeddings.sparkSession.createDataFrame([], schema)
    directions = directions / np.sqrt(squares / n)
    # Behind a column of ones, QR centres all other columns.
    results = lambda batch: (np.column_stack([np.ones(len(d)), d / n @ directions]) for _, d in deviations(batch))
    checked = triangle(vectors, results, len(squares) + 1)[1:, 1:]
    error = float(np.abs(checked.T @ checked / n - np.eye(len(squares))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, d in deviations(batch):
                high, low = d >> HALF, d & ((1 << HALF) - 1)
                halves = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
                values = pa.array((d / n @ directions).ravel())
                lists = pa.ListArray.from_arrays(np.arange(len(d) + 1, dtype=np.int32) * len(squares), values)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, halves), lists], [vector_id, "hh", "hl", "ll", "values"])

    projected = vectors.mapInArrow(project, f"{vector_id} {id_type}, hh long, hl long, ll long, values array<double>")
    digits = lambda column, bits: F.col(column).cast("decimal(19,0)") * F.lit(1 << bits).cast("decimal(17,0)")
    deviation = (digits("hh", 2 * HALF) + digits("hl", HALF + 1) + F.col("ll")).cast("decimal(38,0)")
    shares = F.array(*(F.lit(float(s / np.square(whole).sum())) for s in squares))
    return projected.select(vector_id, deviation.alias("deviation"), F.posexplode("values").alias("place", "whitened")).select(
        vector_id,
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
