"""Benchmark passages in a corpus, found whole, in pieces or reordered, by greedy string tiling."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import find_package_on_workers
from playledger.llm.rolling import Windows

#: The shortest run of words that counts as a match.
MIN_MATCH = 5
#: The share of a test item's words that must be found in a document.
MIN_COVERAGE = 0.8
#: A single run of so many words is a copy, however little of a long test item it covers.
LONG_MATCH = 13
#: A question of so many words counts where it is asked word for word, though it is shorter than a match.
MIN_QUESTION = 3
#: Test items are searched in blocks of so many characters, which bounds what is sent to executors.
BLOCK_CHARS = 32 << 20

# Thai, Lao, Burmese, Khmer, Chinese and Japanese are written without spaces, so each of their letters is a word.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|\w")
_LETTER = re.compile(f"[{_UNSPACED}]")
_ASKED = r"\W{0,2}[?\uff1f\u061f]"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def tiles(document: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """(document start, item start, length) of greedily chosen matches, longest first.

    Each round finds the longest run that both sides still have unmarked, by comparing window
    hashes, marks it in both and goes on until no run of ``min_match`` is left. A word is
    marked once at most, so a passage counts once however often it is repeated.
    """
    found = []
    document, item = document.astype(np.int64), item.astype(np.int64)
    next_mark = -2
    longest = min(len(document), len(item))
    while longest >= min_match:
        ours, theirs = Windows(document), Windows(item)
        common = lambda n: np.flatnonzero(np.isin(theirs.of(n), ours.of(n)))
        low, high = min_match - 1, longest
        if len(common(longest)):
            low = longest
        while low < high:  # a common run of n words holds common runs of all shorter lengths
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)) else (low, middle - 1)
        longest = low
        if longest < min_match:
            break
        j = int(common(longest)[0])
        i = int(np.flatnonzero(ours.of(longest) == theirs.of(longest)[j])[0])
        found.append((i, j, longest))
        # Marked words get numbers that no other word has, so no later match can cross them.
        document[i : i + longest] = np.arange(next_mark, next_mark - longest, -1)
        item[j : j + longest] = np.arange(next_mark - longest, next_mark - 2 * longest, -1)
        next_mark -= 2 * longest
    return found


def can_be_judged(text: str | None, min_match: int = MIN_MATCH) -> bool:
    """Whether a test item is long enough to tell a copy from ordinary language.

    "Yes" or "I don't know" stand in many texts that never saw the test. Of the items shorter than a match, only
    questions of MIN_QUESTION words can be told.
    """
    words = words_of(text)
    if len(words) >= min_match:
        return True
    size = sum(0.5 if _LETTER.match(w) else 1.0 for w in words)
    return size >= MIN_QUESTION and re.search(_ASKED + r"\W*$", text) is not None


def items_without_judgement(benchmark: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """The rows of ``benchmark`` that ``benchmark_matches`` can't find, so that they can be checked in another way."""
    judged = F.udf(lambda text: can_be_judged(text, min_match), "boolean")
    return find_package_on_workers(benchmark).where(~judged("text"))


class TestItems:
    """A block of test items, indexed by the hashes of their runs of ``min_match`` words."""

    def __init__(self, items: list[tuple[int, str]], min_match: int = MIN_MATCH):
        self.vocabulary: dict[str, int] = defaultdict(lambda: len(self.vocabulary))
        self.ids = [i for i, _ in items]
        self.words = [np.array([self.vocabulary[w] for w in words_of(t)], np.int64) for _, t in items]
        # Two letters of a script without spaces make about one word of a long match.
        weight = np.array([0.5 if _LETTER.match(w) else 1.0 for w in self.vocabulary])
        self.weights = [weight[w] for w in self.words]
        self.vocabulary.default_factory = None
        self.min_match = min_match
        seeds = [Windows(w).of(min_match) if len(w) >= min_match else np.empty(0, np.uint64) for w in self.words]
        # Shorter questions are looked up whole: by length, their hashes and numbers.
        self.short, self.asked = {}, {}
        for k, (_, text) in enumerate(items):
            if len(self.words[k]) < min_match and can_be_judged(text, min_match):
                self.asked[k] = re.compile(r"(?<!\w)" + r"\W*".join(map(re.escape, words_of(text))) + _ASKED)
        for n in {len(self.words[k]) for k in self.asked}:
            own = [k for k in self.asked if len(self.words[k]) == n]
            self.short[n] = np.array([Windows(self.words[k]).of(n)[0] for k in own]), np.array(own)
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds] or [np.empty(0, int)])
        hashes = np.concatenate([np.empty(0, np.uint64), *seeds])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.place = hashes[order], owner[order], place[order]

    def candidates(self, words: np.ndarray, min_coverage: float, long_match: int) -> list[int]:
        """Items whose words could reach the coverage or a long match: those under any shared seed count."""
        known = np.convolve(words >= 0, np.ones(self.min_match, int), "valid") == self.min_match
        if not known.any():
            return []
        seeds = np.unique(Windows(words).of(self.min_match)[known])
        first, last = np.searchsorted(self.hashes, seeds), np.searchsorted(self.hashes, seeds, "right")
        hit = np.concatenate([np.arange(a, b) for a, b in zip(first, last, strict=True) if a < b] or [np.empty(0, int)])
        out = []
        for k in np.unique(self.owner[hit]):
            covered = np.zeros(len(self.words[k]), bool)
            for shift in range(self.min_match):
                covered[self.place[hit][self.owner[hit] == k] + shift] = True
            if covered.mean() >= min_coverage or self.weights[k][covered].sum() >= long_match:
                out.append(int(k))
        return out

    def search(self, text: str | None, min_coverage: float, long_match: int) -> Iterator[tuple[int, int, int]]:
        """(item id, its words, words covered) of each item that the text covers or has a long run of."""
        number = self.vocabulary.get
        words = np.array([number(w, -1) for w in words_of(text)], np.int64)
        for n, (hashes, own) in self.short.items():
            if len(words) >= n:
                for k in own[np.isin(hashes, Windows(words).of(n))]:
                    if len(words) == n or self.asked[k].search(text.lower()):
                        yield self.ids[k], n, n
        if len(words) < self.min_match:
            return
        for k in self.candidates(words, min_coverage, long_match):
            found = tiles(words, self.words[k], self.min_match)
            covered = sum(n for *_, n in found)
            if covered >= min_coverage * len(self.words[k]) or any(self.weights[k][j : j + n].sum() >= long_match for _, j, n in found):
                yield self.ids[k], len(self.words[k]), covered


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if block and size + len(row.text or "") > most:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text or ""))
        size += len(row.text or "")
    yield block


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_chars: int = BLOCK_CHARS,
    long_match: int = LONG_MATCH,
) -> DataFrame:
    """One row per contaminated document and test item that it holds: ``doc_id``, ``item_id``,
    ``item_words``, ``covered_words`` and ``coverage``.

    Words are runs of letters, digits and underscores in lower case, and single letters in scripts
    without spaces; there, two count as one word of a long match. Matches of at least
    ``min_match`` words are tiled onto the item without overlap; at ``min_coverage`` the
    document counts as contaminated, in whatever order the pieces stand, and so it does with a
    single match of ``long_match`` words. Whole documents are searched, each on its own, so popular passages need no shuffle. The items are sent out in
    blocks of ``block_chars`` and the documents are read once per block.

    An item of fewer than ``min_match`` words is found only if it is a question of at least three words, where it is asked
    word for word or is the whole document; ``items_without_judgement`` lists the others. Null or empty texts and items match nothing. Repeated
    rows give repeated matches. No documents or no items give no rows.
    """
    spark = documents.sparkSession
    doc_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, item_words long, covered_words long"
    found = None
    for block in _blocks(benchmark, block_chars):
        shipped = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shipped=shipped) -> Iterator[pd.DataFrame]:
            items = TestItems(shipped.value, min_match)
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for match in items.search(text, min_coverage, long_match)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "item_words", "covered_words"])

        part = find_package_on_workers(documents.select("doc_id", "text")).mapInPandas(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumn("coverage", F.col("covered_words") / F.col("item_words"))
