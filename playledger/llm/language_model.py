"""How likely texts are under a language model that is trained on the corpus itself.

The chance of a word is that of its class times that of the word within its class. A class is a
path of choices between two halves of the vocabulary, and each choice is a maximum-entropy model (a
softmax over the two halves) with hashed features: the words before, in a row and with gaps. Within a class, words count as often as the corpus
has them. Classes are read from a word's hash, so no vocabulary has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import WHITESPACE, find_package_on_workers, merged_in_tree, stored
from playledger.llm.rolling import Windows, mixed

#: Choices on the path to a class; there are two to the power of it classes.
CHOICES = 12
CLASSES = 1 << CHOICES
#: Bits of a feature's place in the table of weights.
WEIGHT_BITS = 17
#: Texts are read in pieces of so many bytes, and words in blocks of so many.
PIECE_BYTES = 1 << 20
BLOCK = 4096
#: Words that are learned from before the weights change.
BATCH = 8 * BLOCK
#: How far weights move, and how much slope a weight must have gathered before it moves freely.
STEP, CAUTION = 0.2, 30.0
#: Words with at least this share of all words travel to the tasks with their counts: at most so many exist.
MOST_COMMON = 1 << 20
#: The same for words that predict the next ones. All others look alike to the model.
MOST_CONTEXT = 1 << 12

#: What a class without words counts for, so that every choice has a chance.
EMPTY_CLASS = 1e-3

_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
#: A-Z count as a-z.
_LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
END, RARE = mixed(np.array([-1, -2]))
_SPREAD = mixed(np.arange(1, 5)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words, with END after each text, and where each text's words end.

    64 bits tell words apart; among a thousand million different words, one pair is alike with a chance of 3 %.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends, at, hashes, start = ends - ends[0], [], [], 0
    while start < len(data):
        stop = start + PIECE_BYTES
        while stop < len(data) and not _IS_SPACE[data[stop]]:  # no word is cut
            stop += 1
        piece = data[start:stop]
        edges = ends[np.searchsorted(ends, start) : np.searchsorted(ends, start + len(piece))] - start
        inside = np.append(~_IS_SPACE[piece], False)
        first = inside[:-1] & np.insert(~inside[:-2], 0, True)
        last = inside[:-1] & ~inside[1:]
        first[edges] = inside[edges]
        last[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        starts = np.flatnonzero(first)
        hashes.append(Windows(_LOWER[piece]).between(starts, np.flatnonzero(last) + 1))
        at.append(starts + start)
        start = stop
    places = np.searchsorted(np.concatenate(at), ends[1:]) if at else np.zeros(len(texts), int)
    words = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    return np.insert(words, places, END), places + np.arange(1, len(places) + 1)


def in_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring texts of about PIECE_BYTES together; a longer text is a slice of its own."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // PIECE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    return (texts[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b)


@dataclass
class Predictor:
    """The part of the model that tasks need. Its size has a bound, however large the corpus is."""

    common: np.ndarray  # hashes of common words, sorted
    counts: np.ndarray  # and how often each occurs
    context: np.ndarray  # hashes of the words that predict others, each at the place its first bits give
    mass: np.ndarray  # words and different words by class
    weights: np.ndarray

    def __post_init__(self) -> None:
        below = [np.maximum(self.mass, EMPTY_CLASS)]
        while len(below[0]) > 1:
            below.insert(0, below[0].reshape(-1, 2).sum(axis=1))
        tree = np.concatenate([[1.0], *below])
        # The log odds of the right half at every choice, as the corpus has it without any context.
        self.odds = np.concatenate([[0.0], np.log(tree[3::2] / tree[2::2])]).astype(np.float32)
        self.choice_places = (mixed(np.arange(CLASSES)) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)

    def features(self, known: np.ndarray, depth: np.ndarray, block: slice) -> np.ndarray:
        """Places in the weights for the word before, the two before, and those two and three back."""
        before = []
        for distance in (1, 2, 3):
            back = np.full(len(depth[block]), END)
            inside = np.flatnonzero(depth[block] >= distance)  # nothing of the text before is seen
            back[inside] = known[inside + (block.start - distance)]
            before.append(back)
        one, two, three = before
        values = one * _SPREAD[0], (one * _SPREAD[1]) ^ (two * _SPREAD[2]), two * _SPREAD[3], three * _SPREAD[3]
        return np.stack([(mixed(v) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64) for v in values])

    def blocks(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Block after block: its words, the active weights, whether each choice goes right, and its log odds."""
        known = np.where(self.context[words >> np.uint64(48)] == words, words, RARE)
        starts = np.insert(ends[:-1], 0, 0)
        depth = np.arange(len(words)) - np.repeat(starts, ends - starts)
        steps = np.arange(CHOICES, 0, -1)[:, None]
        for start in range(0, len(words), BLOCK):
            block = slice(start, start + BLOCK)
            leaves = class_of(words[block]) + CLASSES
            choices = leaves >> steps
            active = (self.features(known, depth, block)[:, None] + self.choice_places[choices]) & ((1 << WEIGHT_BITS) - 1)
            yield block, active, (leaves >> (steps - 1)) & 1, self.odds[choices] + self.weights[active].sum(axis=0)

    def class_chances(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's class's chance after the words before it."""
        chances = np.empty(len(words))
        for block, _, right, odds in self.blocks(words, ends):
            chances[block] = -np.logaddexp(0, np.where(right, -odds, odds)).sum(axis=0)
        return chances

    def learn(self, texts: Iterator[tuple[np.ndarray, np.ndarray]], step: float = STEP) -> int:
        """Change the weights along the gradient of the texts' likelihood; returns the number of words seen."""
        seen, waiting, squares = 0, [], np.full(len(self.weights), CAUTION)

        def update() -> None:
            slope = np.zeros(len(self.weights))
            errors = np.concatenate([e for _, e in waiting])
            for places in np.concatenate([a for a, _ in waiting], axis=1):
                slope += np.bincount(places, errors, len(slope))
            np.add(squares, slope * slope, out=squares)
            self.weights += (step * slope / np.sqrt(squares)).astype(np.float32)
            waiting.clear()

        for words, ends in texts:
            for _, active, right, odds in self.blocks(words, ends):
                waiting.append((active.reshape(len(active), -1), (right - 1 / (1 + np.exp(-odds))).ravel()))
                if len(waiting) * BLOCK >= BATCH:
                    update()
            seen += len(words)
        if waiting:
            update()
        return seen


def class_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CHOICES)).astype(np.int64)


@dataclass
class LanguageModel:
    """A trained model: ``counts`` (``word``, a hash, and ``n``) and what the tasks need."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    predictor: Broadcast


def _word_counts(documents: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate([np.empty(0, np.uint64), *(word_hashes(t)[0] for t in in_slices(batch.column("text")))])
            words, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trained(documents: DataFrame, start: Predictor) -> np.ndarray:
    """Weights after one round: every task learns from its own texts, and the results are averaged by
    the number of words behind them."""
    shipped = documents.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shipped.value, weights=shipped.value.weights.copy())
        seen = own.learn(word_hashes(texts) for batch in batches for texts in in_slices(batch.column("text")))
        packed = [np.append(own.weights * seen, seen).astype(np.float32).tobytes()] if seen else []
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["packed"])

    add = lambda packed: np.sum([np.frombuffer(p, np.float32) for p in packed], axis=0, dtype=np.float32).tobytes()
    total = merged_in_tree(documents.select("text").mapInArrow(learn, "packed binary"), add)
    if total is None:
        return start.weights
    *weights, seen = np.frombuffer(total, np.float32)
    return np.array(weights, np.float32) / seen


def train(documents: DataFrame, rounds: int = 2) -> LanguageModel:
    """A model of all texts in ``documents``; each text is learned from in one of the rounds.

    Null texts count as empty. No documents give a model that knows no words.
    """
    spark = documents.sparkSession
    documents = find_package_on_workers(documents)
    counts = stored(_word_counts(documents), "word-counts")
    # The first bits of the hash, as an unsigned number.
    own_class = F.shiftrightunsigned("word", 64 - CHOICES).cast("int").alias("class")
    by_class = counts.groupBy(own_class).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    mass = np.zeros(CLASSES, np.int64)
    for r in by_class:
        mass[r["class"]] += r.n + r.words
    tokens, vocabulary = sum(r.n for r in by_class), sum(r.words for r in by_class)
    common = np.array(counts.where(F.col("n") * MOST_COMMON >= tokens).orderBy("n").collect(), np.int64).reshape(-1, 2)
    words, often = common[:, 0].copy().view(np.uint64), common[:, 1]
    context, telling = np.zeros(1 << 16, np.uint64), words[often * MOST_CONTEXT >= tokens]
    context[telling >> np.uint64(48)] = telling  # of two words at one place the more frequent stays
    order = np.argsort(words)
    predictor = Predictor(words[order], often[order], context, mass, np.zeros(1 << WEIGHT_BITS, np.float32))
    for k in range(rounds):
        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == k)
        predictor = replace(predictor, weights=_trained(share, predictor))
    return LanguageModel(counts, tokens, vocabulary, spark.sparkContext.broadcast(predictor))


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that the model has
    seen), ``base_score`` and ``score``.

    Both scores are the log10 chance of the whole text: ``base_score`` by counts alone, with one added to each word's,
    ``score`` by the model. In both, all unknown words together are one more word that was never seen. Words are what white space separates, with A-Z in lower case. A null or
    empty text is its end alone. Repeated rows and missing ids are scored like any others; no documents give no rows.
    """
    shipped = model.predictor
    every = float(np.log10(model.tokens + model.vocabulary + 1))

    def score_slice(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        predictor = shipped.value
        words, ends = word_hashes(texts)
        starts = np.insert(ends[:-1], 0, 0)
        place = np.searchsorted(predictor.common, words).clip(max=max(len(predictor.common) - 1, 0))
        is_common = predictor.common[place] == words if len(predictor.common) else np.zeros(len(words), bool)
        counted = np.zeros(len(words))
        counted[is_common] = np.log10(predictor.counts[place[is_common]] + 1)
        # The chance of the word's class, shared by all that the class has counted.
        share = predictor.class_chances(words, ends) / np.log(10) - np.log10(np.maximum(predictor.mass, 1))[class_of(words)]
        total = lambda values: pa.array(np.add.reduceat(np.where(is_common, values, 0), starts))
        # Other words are looked up in the full table, each once per text.
        text, others = np.repeat(np.arange(len(ends)), ends - starts)[~is_common], words[~is_common]
        order = np.lexsort([others, text])
        text, others, shares = text[order], others[order], share[~is_common][order]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(others, prepend=~others[:1]) != 0))
        fields = {
            "word": others[new].view(np.int64),
            "times": np.diff(new, append=len(others)),
            "share": np.add.reduceat(shares, new) if len(new) else shares,
        }
        pairs = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], [*fields])
        bounds = np.searchsorted(text[new], np.arange(len(ends) + 1)).astype(np.int32)
        columns = {
            "doc_id": doc_ids,
            "n_tokens": pa.array(ends - starts),
            "n_common": total(1),
            "counted": total(counted),
            "share": total(share),
            "others": pa.ListArray.from_arrays(bounds, pairs),
        }
        return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in in_slices(batch.column("text")):
                yield score_slice(batch.column("doc_id")[start : start + len(texts)], texts)
                start += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    others = "array<struct<word: long, times: long, share: double>>"
    schema = f"doc_id {kind}, n_tokens long, n_common long, counted double, share double, others {others}"
    scored = find_package_on_workers(documents.select("doc_id", "text")).mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    looked_up = (
        scored.select("row", F.inline("others"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.sum("times").alias("found"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counted"),
            F.sum("share").alias("more_share"),
        )
    )
    or_zero = lambda column: F.coalesce(column, F.lit(0))
    n_known = F.col("n_common") + or_zero("found")
    counted = F.col("counted") + or_zero("more_counted")
    # Known words share what the one unknown word leaves.
    left = float(np.log10(1 - 10.0**-every)) if every else 0.0
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (counted - F.col("n_tokens") * every).alias("base_score"),
        (counted + F.col("share") + or_zero("more_share") + n_known * left - (F.col("n_tokens") - n_known) * every).alias("score"),
    )
