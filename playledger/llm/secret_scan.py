"""Secrets in texts: strings that look random are candidates, and a random forest that was trained
on labelled findings removes the false ones.

Everything runs on Spark's own functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import WHITESPACE, text_of

#: At least 16 characters that keys and tokens are made of. Some random keys hold letters only, so long words count too.
#: Equals signs belong to a key as padding at its end only; elsewhere they assign it.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: So many characters before a candidate tell what it is. Text without white space, such as minified code, has no nearer bound.
LEAD = 80
#: Words that people write into names, paths and placeholders but that random strings rarely hold.
DICTIONARY = (
    "example test sample dummy fake placeholder changeme change your here value default token secret password "
    "user name mail file data image index html http www com org net usr local lib bin src main config version "
    "release build python node modules site packages docs assets static backup report order number page"
).split()
#: Pairs of letters that are common in written words and rare in random strings.
WORD_PAIRS = (
    "th he in er an re nd on en at ou ed ha to or it is hi es ng st ar te se me de le al ti ve ro ra la el as ne ri li io ce ec ch ei ie "
    "un ge be ic il us ur ai qu ue em co ma si ni om ta tr ac et ad ag am ca ct di ec id lo no ol os po pr so ul un ut ss ll ee oo sh ke ck"
).split()
SECRET_WORDS = r"(?i)token|secret|passw|pwd|api.?key|auth|bearer|credential|private|access.?key"
PUBLIC_WORDS = r"(?i)commit|sha\d*|hash|digest|checksum|uuid|guid|\bid\b|order|version|revision|etag|build|see"
HARMLESS_PATHS = r"(?i)test|example|sample|fixture|mock|docs?/|readme"
FEATURES = (
    "length", "transitions", "transition_share", "dictionary_share", "word_pair_share", "digit_share", "capital_share", "distinct_share", "hex_only",
    "dashes", "slashes", "after_secret_word", "after_public_word", "assigned", "quoted", "harmless_path",
)


def _removed(text: Column, pattern: str) -> Column:
    """How many characters a pattern's matches cover."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def candidates(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``candidate`` and the FEATURES of each candidate in ``texts``
    (``doc_id``, ``text``, ``path``)."""
    # Few texts hold a candidate at all; only those are taken apart.
    holding = texts.select("doc_id", text_of().alias("text"), text_of("path").alias("path")).where(
        F.col("text").rlike(CANDIDATE)
    )
    words = F.split("text", f"[{WHITESPACE}]+")
    none = F.lit("")
    near = F.arrays_zip(
        words.alias("word"),
        F.concat(F.array(none), words).alias("before"),
        F.concat(F.array(none, none), words).alias("before2"),
    )
    found = (
        holding.select("doc_id", "path", F.explode(F.filter(near, lambda w: w["word"].rlike(CANDIDATE))).alias("near"))
        .select(
            "doc_id",
            "path",
            F.concat_ws(" ", "near.before2", "near.before").alias("before"),
            F.regexp_extract_all("near.word", F.lit(CANDIDATE), F.lit(0)).alias("candidates"),
            F.split("near.word", CANDIDATE, -1).alias("gaps"),
        )
        # A word such as compact JSON or an address can hold many; each one's gap is the text up to it.
        .select(
            "doc_id",
            "path",
            F.explode(
                F.arrays_zip(
                    F.col("candidates").alias("candidate"),
                    F.slice("gaps", F.lit(1), F.size("candidates")).alias("gap"),
                    F.slice(F.concat(F.array("before"), "candidates"), F.lit(1), F.size("candidates")).alias("before"),
                )
            ).alias("found"),
        )
        .select("doc_id", "path", "found.*")
        .where(F.col("candidate").rlike("[A-Za-z0-9]"))  # not a ruled line
    )
    c, n = F.col("candidate"), F.length("candidate")
    # What stands just before the candidate: in its own word (token="...), and the two words or the candidate before that.
    lead = F.right(F.concat_ws(" ", "before", "gap"), F.lit(LEAD))
    runs = F.regexp_count(c, F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+"))
    flag = lambda condition: condition.cast("int")
    values = {
        "length": n,
        "transitions": runs - 1,
        "transition_share": (runs - 1) / n,
        "dictionary_share": _removed(F.lower(c), "|".join(DICTIONARY)) / n,
        "word_pair_share": _removed(F.lower(c), "|".join(WORD_PAIRS)) / n,
        "digit_share": _removed(c, "[0-9]") / n,
        "capital_share": _removed(c, "[A-Z]") / n,
        "distinct_share": F.size(F.array_distinct(F.split(c, ""))) / n,
        "hex_only": flag(c.rlike("^[0-9a-fA-F]+$")),
        "dashes": _removed(c, "[-_]"),
        "slashes": _removed(c, "/"),
        "after_secret_word": flag(lead.rlike(SECRET_WORDS)),
        "after_public_word": flag(lead.rlike(PUBLIC_WORDS)),
        "assigned": flag(lead.rlike("[=:][\"' ]*$")),
        "quoted": flag(lead.rlike("[\"']$")),
        "harmless_path": flag(F.col("path").rlike(HARMLESS_PATHS)),
    }
    return found.select("doc_id", "path", "candidate", *(values[f].cast("double").alias(f) for f in FEATURES))


def train(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 11) -> PipelineModel | None:
    """A forest from labelled findings: ``doc_id``, ``text`` around the finding, ``path`` and ``secret``
    (1 for a real secret, 0 for a false alarm). Findings without a label or candidate are left out; if none is left,
    there is no model.

    A text can hold several candidates. The label is about those that contain ``finding``, if there is such
    a column, and else about all of them."""
    finding = F.col("finding") if "finding" in findings.columns else F.lit("")
    labels = findings.where(F.col("secret").isNotNull()).select(
        "doc_id", F.col("secret").cast("double").alias("secret"), finding.alias("finding")
    )
    rows = candidates(findings).join(labels, "doc_id").where(F.col("candidate").contains(F.col("finding")))
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(
        labelCol="secret", numTrees=trees, maxDepth=depth, minInstancesPerNode=3, featureSubsetStrategy="sqrt", seed=seed
    )
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan_secrets(texts: DataFrame, model: PipelineModel | None, min_score: float = 0.5) -> DataFrame:
    """The secrets in ``texts``: ``doc_id``, ``path``, ``length``, ``score`` and ``secret_sha256``, which tells
    secrets apart without repeating them.

    Whole texts are searched, each on its own. Null and empty texts hold nothing, a null path counts
    as empty, repeated rows give repeated findings, and a secret that a text repeats is found each
    time. No texts give no rows, and neither does a scan without a model.
    """
    if model is None:
        judged = candidates(texts).where("false").withColumn("score", F.lit(0.0))
    else:
        judged = model.transform(candidates(texts)).withColumn("score", vector_to_array("probability")[1])
    return (
        judged
        .where(F.col("score") >= min_score)
        .select("doc_id", "path", F.col("length").cast("int").alias("length"), "score", F.sha2("candidate", 256).alias("secret_sha256"))
    )
