"""The filter audit against running the filters one after the other."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from playledger.llm import filter_audit


def test_every_order_is_seen_once_by_swapping_neighbours():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for k in filter_audit.plain_changes(n):
            order[k : k + 2] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(order)))
        assert len(list(filter_audit.plain_changes(n))) == len(seen) - 1


def expected_rows(documents, labels, fails, names):
    """Rows as the audit gives them, by removing documents step by step."""
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    rows = []
    for part in {d[2] or "" for d in documents}:
        own = [d for d in documents if (d[2] or "") == part]
        shapley = collections.Counter()
        per_part = []
        for order in itertools.permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d[0]]]
                left = [d for d in left if name not in fails[d[0]]]
                shapley[name] += len(gone)
                all_failing = sum(name in fails[d[0]] for d in own)
                unique = sum(fails[d[0]] == {name} for d in own)
                lost = [sum(d[0] in marked for d in gone) for marked in (good, toxic)]
                per_part.append((part, "".join(order), step, len(left), len(gone), all_failing - len(gone), unique, *lost, name))
        rows += [(*r[:-1], shapley[r[-1]]) for r in per_part]
    return sorted(rows)


def test_steps_equal_filtering_in_that_order(spark):
    r = random.Random(4)
    texts = [None, "", "a", "a b", "a b c", "X", "X y", "x # y", "X #", "long enough text here"]
    documents = [(i, r.choice(texts), r.choice(["en", "de", None, ""]), "clash") for i in range(300)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 400, 2)]
    first = {}
    for i, text, *_ in documents:
        first.setdefault(text or "", i)
    fails = {
        i: {n for n, bad in zip("ABE", (len((t or "").split()) < 2, "#" in (t or ""), first[t or ""] < i), strict=True) if bad}
        for i, t, *_ in documents
    }
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, mask string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    text = F.coalesce("text", F.lit(""))
    filters = {"A": F.size(F.array_remove(F.split(text, " "), "")) < 2, "B": F.col("text").contains("#")}
    found = filter_audit.audit_filters(table, marks, filters, repeats="E").withColumn("filter_order", F.concat_ws("", "filter_order"))
    columns = ("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert sorted(map(tuple, found.select(*columns).collect())) == expected_rows(documents, labels, fails, "ABE")
    assert filter_audit.audit_filters(table.where("false"), marks, filters, repeats="E").count() == 0


def test_repeated_and_missing_ids_have_one_first_copy(spark):
    rows = [(None, "same", "en"), (3, "same", "en"), (3, "same", "en"), (None, "other", "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks, {}, repeats="copy").first()
    assert (found.kept, found.removed) == (2, 2)
