"""What each quality filter takes out of a corpus, in every order the filters could run in.

Documents are counted by which filters they fail. For each part of the corpus these counts make a
decision diagram; exchanging neighbouring levels leads through all orders of the filters, and in
each order the path of the documents that pass everything tells what every step removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playledger.llm.common import find_package_on_workers, text_of

#: All orders are listed, so their number is the factorial of the number of filters.
MAX_FILTERS = 7
NOBODY = -1


class FailureDiagram:
    """A decision diagram of counted failure masks.

    Level k asks whether a document fails the k-th filter of ``order``. A node holds the places of
    its two successors on the next level, for passing and failing, with NOBODY where no document
    goes; nodes with equal successors are one. ``weights[k]`` holds how many documents reach each node below, one sum
    per kind of document that is counted.
    """

    def __init__(self, order: str | list[str], counts: dict[int, tuple[int, ...]]):
        """``counts`` has the documents of each mask, whose bit k is set for failing ``order[k]``."""
        self.order = list(order)
        self.none = (0,) * len(next(iter(counts.values())))
        leaves: dict[tuple[int, ...], int] = {}
        places = {mask: leaves.setdefault(tuple(c), len(leaves)) for mask, c in counts.items()}
        self.levels, self.weights = [], [list(leaves)]
        for k in reversed(range(len(self.order))):
            nodes: dict[tuple[int, int], int] = {}
            above = {m & ~(1 << k) for m in places}
            children = {m: (places.get(m, NOBODY), places.get(m | 1 << k, NOBODY)) for m in above}
            places = {m: nodes.setdefault(pair, len(nodes)) for m, pair in children.items()}
            self.levels.insert(0, list(nodes))
            self.weights.insert(0, self._sums(self.levels[0], self.weights[0]))

    def _weight(self, weights: list[tuple[int, ...]], place: int) -> tuple[int, ...]:
        return self.none if place == NOBODY else weights[place]

    def _sums(self, nodes: list[tuple[int, int]], below: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        both = lambda a, b: tuple(map(sum, zip(self._weight(below, a), self._weight(below, b), strict=True)))
        return [both(*node) for node in nodes]

    def swap(self, k: int) -> None:
        """Exchange the filters at places k and k + 1; only these two levels change."""
        lower, fresh = self.levels[k + 1], {}
        successors = lambda place: (NOBODY, NOBODY) if place == NOBODY else lower[place]
        shared = lambda *pair: NOBODY if pair == (NOBODY, NOBODY) else fresh.setdefault(pair, len(fresh))
        upper = []
        for passed, failed in self.levels[k]:
            (pp, pf), (fp, ff) = successors(passed), successors(failed)
            upper.append((shared(pp, fp), shared(pf, ff)))
        self.levels[k : k + 2] = upper, list(fresh)
        self.weights[k + 1] = self._sums(self.levels[k + 1], self.weights[k + 2])
        self.order[k : k + 2] = self.order[k + 1], self.order[k]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter with the documents it keeps and removes, along the path of those that pass."""
        place = 0
        for name, nodes, below in zip(self.order, self.levels, self.weights[1:], strict=True):
            place, failed = (NOBODY, NOBODY) if place == NOBODY else nodes[place]
            yield name, self._weight(below, place), self._weight(below, failed)


def plain_changes(n: int) -> Iterator[int]:
    """The places k to exchange with k + 1, one after the other, to see every order of ``n`` things once."""
    if n < 2:
        return
    leftwards, rightwards = range(n - 2, -1, -1), range(n - 1)
    yield from leftwards
    at_left = True
    for k in plain_changes(n - 1):
        yield k + at_left
        yield from rightwards if at_left else leftwards
        at_left = not at_left


def order_table(counts: dict[int, tuple[int, int, int]], names: list[str]) -> pd.DataFrame:
    """One row per order and step, from documents, good ones and toxic ones by failure mask."""
    diagram, rows = FailureDiagram(names, counts), []
    for change in [None, *plain_changes(len(names))]:
        if change is not None:
            diagram.swap(change)
        order = list(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((order, step, name, kept[0], *removed))
    table = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    # As the first filter it removes all that fail it, as the last one those that fail nothing else.
    fails = table[table.step == 1].groupby("filter").removed.first()
    table["redundant"] = table["filter"].map(fails) - table.removed
    table["unique_fails"] = table["filter"].map(table[table.step == len(names)].groupby("filter").removed.first())
    table["shapley"] = table["filter"].map(table.groupby("filter").removed.sum())
    return table


def failure_counts(documents: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None, part: str) -> DataFrame:
    """``part``, ``mask``, ``n``, ``good`` and ``toxic``: documents by part and failure mask."""
    conditions = [F.when(F.coalesce(c, F.lit(False)), 1 << k).otherwise(0) for k, c in enumerate(filters.values())]
    judged = documents.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        reduce(Column.__add__, conditions, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(text_of(), 256)).alias("digest"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"),
    )
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "mask", "good", "toxic"]
    if repeats is None:
        counted = marked.groupBy(*kinds).agg(F.count("*").alias("n"))
    else:
        # Copies are counted by kind before anything is compared, so a text with very many copies
        # leaves a few rows. The first copy passes, and all others of its text fail.
        age = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
        copies = marked.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min(age).alias("first"))
        leads = (F.col("first") == F.min("first").over(Window.partitionBy("digest"))).cast("int")
        late = F.col("mask").bitwiseOR(F.lit(1 << len(filters)))
        both = F.array(
            F.struct(F.col("mask"), F.col("leads").cast("long").alias("n")), F.struct(late.alias("mask"), (F.col("n") - F.col("leads")).alias("n"))
        )
        counted = copies.withColumn("leads", leads).select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(
    documents: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str | None = None, part: str = "lang"
) -> DataFrame:
    """One row per part of the corpus, order of the filters and step in it.

    ``filters`` maps names to conditions on ``documents`` that are true where a document fails;
    null counts as passing. ``repeats`` names one more filter, which fails every copy of a text but the one with the
    smallest ``doc_id``, wherever in the corpus it stands and whether or not another filter removes it.

    Columns: ``part`` (null counts as empty), ``filter_order``, ``step`` (from 1), ``filter``, and as counts
    of documents ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail the filter but were gone),
    ``unique_fails`` (they fail nothing else), ``good_lost`` and ``toxic_lost`` (removed ones that ``labels`` marks
    with ``quality`` 1 and ``toxic`` 1) and ``shapley`` (the filter's removed documents summed over all orders).

    A null text counts as empty. Documents without an id count as the last of their copies, and of rows that repeat
    both id and text one counts as the first. Of several labels for one id, any mark counts.
    No documents give no rows.
    """
    names = [*filters, *([repeats] if repeats else [])]
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"all orders of {len(names)} filters can't be listed; give 1 to {MAX_FILTERS}")

    def tabulate(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {r.mask: (r.n, r.good, r.toxic) for r in rows.itertuples()}
        return order_table(counts, names).assign(part=rows.part.iloc[0])

    columns = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    counts = find_package_on_workers(failure_counts(documents, labels, filters, repeats, part))
    return counts.groupBy("part").applyInPandas(tabulate, f"part string, filter_order array<string>, step int, filter string, {columns}")
