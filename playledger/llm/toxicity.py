"""A toxicity score from boosted trees over a few dense features of each text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import find_package_on_workers, stored, text_of

#: Insults, in four languages, that the densities count.
INSULTS = frozenset(
    "idiot idiots moron morons stupid trash worthless pathetic loser losers clown scum disgusting dumb fool "
    "imbecile garbage filth vermin pig pigs ugly coward liar freak jerk creep bastard bitch crap hate shut "
    "idiota imbécil estúpido basura asqueroso inútil payaso cerdo idiote imbécile débile ordure minable "
    "dégoûtant crétin abruti dumm dummkopf trottel abschaum müll ekelhaft wertlos versager".split()
)
SECOND_PERSON = frozenset("you your yours yourself youre u ur tu tú te vous votre usted du dich dir dein deine ihr".split())
#: Signs written in place of letters to get past word lists.
DISGUISES = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "i", "!": "i", "|": "i", "0": "o", "$": "s", "5": "s", "7": "t", "*": None, ".": None, "-": None, "_": None})
FEATURES = (
    "log_words", "insults", "insult_share", "learned_terms", "learned_share", "learned_weight", "near_you", "insults_in_capitals",
    "disguised", "capitals", "exclamations", "signs", "digits",
)
#: An insult this close to a second-person word is aimed at the reader.
NEAR = 3
#: How much of a word's beginning stands for its inflected forms.
STEM = 5

_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"\w*[@$!|*\d][\w@$!|*]*\w")
_CAPITALS, _SIGNS = bytes(range(65, 91)), bytes(b for b in range(33, 127) if not chr(b).isalnum())
_DIGITS = b"0123456789"


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The values named in FEATURES, as counts or as rates per word or byte."""
    raw = (text or "").encode()
    cased = _WORD.findall(text or "")
    words = [w.lower() for w in cased]
    n, size = max(len(words), 1), max(len(raw), 1)
    weigh = lexicon.get
    learned = [x for w in set(words) if (x := max(weigh(w, 0.0), weigh(w[:STEM] + "*", 0.0)))]
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in insults)
    disguised = sum(m.lower().translate(DISGUISES) in INSULTS for m in _MIXED.findall(text or ""))
    count = lambda kept: len(raw) - len(raw.translate(None, kept))
    return [
        float(np.log1p(len(words))), float(len(insults)), len(insults) / n, float(len(learned)), len(learned) / n,
        sum(learned), near / n, sum(cased[i].isupper() for i in insults) / n, disguised / n, count(_CAPITALS) / size,
        count(b"!?") / size, count(_SIGNS) / size, count(_DIGITS) / size,
    ]


def toxic_terms(examples: DataFrame, min_documents: int = 3, min_odds: float = 12.0) -> dict[str, float]:
    """Words and word beginnings (``vermi*``) that labelled toxic texts hold far more often than
    others, with the logarithm of how much more often.

    ``examples`` (``text``, ``label``) is a bounded sample, and a term must occur in several of
    its toxic texts, so the list is short.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    clean, toxic = examples.agg(F.sum(1 - F.col("label")), F.sum("label")).first()
    odds = (F.col("toxic") + 0.5) / ((toxic or 0) + 1) * ((clean or 0) + 1) / (F.col("n") - F.col("toxic") + 0.5)
    terms = (
        examples.select(F.explode(F.array_union(words, stems)).alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .where((F.col("toxic") >= min_documents) & (odds > min_odds) & (F.col("term") != ""))
        .select("term", F.log(odds).alias("weight"))
    )
    return {r.term: r.weight for r in terms.toLocalIterator()}


def text_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``values``, the features of each whole text."""
    shipped = documents.sparkSession.sparkContext.broadcast(lexicon)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "values": [features(t, shipped.value) for t in batch["text"]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return find_package_on_workers(documents.select("doc_id", "text")).mapInPandas(extract, f"doc_id {kind}, values array<double>")


def score_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 50_000, seed: int = 7) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row of ``documents``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn from. About
    ``max_rows`` of them at most are used, chosen by a hash of the id, so that the sample fits a
    broadcast and no text is shuffled. Three tenths of the sample yield a lexicon of toxic terms,
    three tenths train gradient-boosted trees on densities and style, and the rest calibrate the
    trees' output by isotonic regression: of the texts scored 0.7, seven in ten are labelled toxic.

    Null and empty texts are scored like any other, from features of zero. Labels that are null or
    of unknown documents are left out. Without labels of both classes there is nothing to tell
    apart and every score is the share of toxic labels, or 0. Repeated rows get equal scores.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    total = known.count()
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sample = stored(
        known.where(F.pmod(draw, F.lit(max(total, 1))) < max_rows)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .withColumn("fold", F.pmod(F.shiftright(draw, 20), F.lit(10)).cast("int")),
        "toxicity-sample",
    )
    learn, boost, calibrate = F.col("fold") < 3, F.col("fold").between(3, 5), F.col("fold") > 5
    texts = documents.select("doc_id", text_of().alias("text"))
    lexicon = toxic_terms(texts.join(F.broadcast(sample.where(learn)), "doc_id").select("text", "label"))
    values = stored(text_features(documents, lexicon), "text-features")
    examples = values.join(F.broadcast(sample), "doc_id").select(array_to_vector("values").alias("features"), "label", "fold").cache()
    classes = examples.where(boost).groupBy("label").count().count()
    if classes < 2 or examples.where(calibrate).isEmpty():
        share = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return values.select("doc_id", F.lit(share).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=seed).fit(examples.where(boost))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw(examples.where(calibrate)).select("raw", "label"))
    examples.unpersist()
    return curve.transform(raw(values.withColumn("features", array_to_vector("values"))).select("doc_id", "raw")).select(
        "doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score")
    )
