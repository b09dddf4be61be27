"""The language model against plain counts, and its chances against the laws that they must keep."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import language_model as lm


def words_of(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two languages without common words, and odd ones."""
    r = random.Random(6)
    made = []
    for k in range(600):
        letters = "abcd" if k % 2 else "wxyz"
        made.append(" ".join("".join(r.choice(letters) for _ in range(r.randint(1, 3))) for _ in range(r.randint(1, 60))))
    return [*made, None, "", " \n ", "NEWÉ newé newÉ", "a\tB\x0bc\x0cD e f", "unseen " * 50]


def test_words_are_told_apart_wherever_texts_are_cut(texts, monkeypatch):
    monkeypatch.setattr(lm, "PIECE_BYTES", 7)
    hashes, ends = lm.word_hashes(pa.array(texts))
    expected = [w for t in texts for w in words_of(t)]
    assert ends.tolist() == np.cumsum([len(words_of(t)) for t in texts]).tolist()
    assert len(set(zip(hashes.tolist(), expected, strict=True))) == len(set(expected)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("most_common", [1, 40, 1 << 20])
def test_scores(spark, texts, monkeypatch, most_common):
    monkeypatch.setattr(lm, "MOST_COMMON", most_common)
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    model = lm.train(documents.where("doc_id < 500"))
    counts = collections.Counter(w for i, t, _ in rows if i is not None and i < 500 for w in words_of(t))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    chance = lambda w: math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1))
    expected = {i: (len(words_of(t)), sum(w in counts for w in words_of(t)), sum(map(chance, words_of(t)))) for i, t, _ in rows}
    found = [r for r in lm.score_texts(documents, model).collect() if r.doc_id is not None]
    assert len(found) == sum(i is not None for i, *_ in rows)
    for r in found:
        assert (r.n_tokens, r.n_known) == expected[r.doc_id][:2]
        assert r.base_score == pytest.approx(expected[r.doc_id][2])
    new = [r for r in found if 500 <= r.doc_id < 600]
    if most_common > 100:  # else no word is common enough to tell what follows
        assert sum(r.score for r in new) > sum(r.base_score for r in new) + 100


def test_chances_of_all_classes_add_up_and_neighbours_do_not_matter(spark, texts):
    model = lm.train(spark.createDataFrame([(t,) for t in texts], "text string")).predictor.value
    # Every class once after the same two words.
    classes = np.arange(lm.CLASSES, dtype=np.uint64) << np.uint64(64 - lm.CHOICES)
    before, _ = lm.word_hashes(pa.array(["ab cd"]))
    words = np.column_stack([np.repeat(before[:1], len(classes)), np.repeat(before[1:2], len(classes)), classes]).ravel()
    chances = model.class_chances(words, np.arange(1, len(classes) + 1) * 3)[2::3]
    assert np.exp(chances).sum() == pytest.approx(1, abs=1e-5)
    alone = model.class_chances(*lm.word_hashes(pa.array(["wx yz x"])))
    beside = model.class_chances(*lm.word_hashes(pa.array(["ab cd ab", "wx yz x", ""])))[4:8]
    np.testing.assert_allclose(alone, beside, rtol=1e-6)


def test_without_documents_nothing_is_known(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = lm.train(documents.where("false"))
    assert [(r.n_tokens, r.n_known, r.base_score) for r in lm.score_texts(documents, model).orderBy("doc_id").collect()] == [(3, 0, 0), (1, 0, 0)]
    assert lm.score_texts(documents.where("false"), model).count() == 0
