"""The corpus jobs and the pipeline over small written tables, against plain Python."""

import collections
import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from playledger.llm import bpe, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_documents(spark, folder, rows):
    documents = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = lambda n: " ".join("".join(r.choices("abcdeé漢", k=r.randint(2, 7))) for _ in range(n))
    passage, line = words(40), "This line STANDS in many texts"
    rows = [None, "", " \t", "\n", "a" * 350, "two  words", "two words"]
    for k in range(30):
        rows.append(f"{words(r.randint(1, 50))} {passage if k % 3 == 0 else ''}\n{line.lower() if k % 2 else line} \n{words(3)}")
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    write_documents(spark, path, texts)
    return path


def test_repeated_passages_report(spark, texts, folder):
    seen, expected = set(), []
    for i, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept)))
    assert sum(row[3] for row in expected) > 5
    assert sorted_rows(queries.passage_repeats(spark, folder)) == expected


def test_repeated_lines_report(spark, texts, folder):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert sum(row[2] for row in expected) > 20
    assert sorted_rows(queries.line_drops(spark, folder)) == expected


def test_exact_copies_report(spark, texts, folder):
    plain = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t in texts}
    groups = collections.defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    expected = [(i, min(groups[t]), len(groups[t]), i == min(groups[t]), digest(t)) for i, t in plain.items()]
    found = queries.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted_rows(found) == expected


def test_shards_report(spark, texts, folder):
    found = {r.doc_id: r for r in queries.shuffled_shards(spark, folder).collect()}
    for i, text in texts:
        data = (text or "").encode()
        assert (found[i]["size"], found[i].text_crc32, found[i].law) == (len(data) + 16, zlib.crc32(data), "rows")
    slots = collections.defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[k]) for k in range(40)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    """All texts are made up for the test, the abusive ones too."""
    r = random.Random(9)
    vocabulary = ["".join(r.choices("abcdefghijklmnoprstu", k=r.randint(3, 8))) for _ in range(3000)]
    words = lambda n: " ".join(r.choices(vocabulary, k=n))
    abuse = lambda: " ".join(r.choice(["you stupid idiot", "shut up you worthless trash", "you are a pathetic moron"]) for _ in range(4))
    # Both kinds have the same lengths, so that only the words can tell them apart.
    clean = {i: words(r.randint(30, 120)) for i in range(300)}
    toxic = {i: f"{words(r.randint(10, 80))} {abuse()} {words(r.randint(5, 20))}" for i in range(1000, 1120)}
    question, line = words(30), "read more about this and other offers on our pages"
    for i in (1, 2, 3, 4):
        clean[i] += "\n" + line
    copies = {2000: clean[10], 2001: clean[11] + " end", 2002: "start " + clean[12]}
    leaks = {3000: f"{words(50)} {question} {words(40)}"}
    odd = {4000: "", 4001: None}
    write_documents(spark, tmp_path, (clean | toxic | copies | leaks | odd).items())
    labels = [(i, 1, int(i in toxic)) for i in (*clean, *toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, question), (2, "yes"), (3, vocabulary[0])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    found = {row.doc_id: row.text for row in bpe.decode_documents(tokens, queries.tokenizer_file()).collect()}
    expected = clean | {i: t or "" for i, t in odd.items()}
    for i in (1, 2, 3):  # the line stays in the last document that holds it
        expected[i] = clean[i].split("\n")[0]
    assert found == expected
