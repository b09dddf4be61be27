"""The corpus operators against plain-Python statements of their rules, on small made-up texts."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playledger.llm import (
    bpe,
    common,
    components,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    queries,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, keep_id string, bucket string, words string"


def table(spark, rows):
    """Documents with further columns that bear the operators' own names."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with copies, near copies, shared lines and passages, and odd ones."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeéß漢") for _ in range(r.randint(2, 7)))
    shared = " ".join(word() for _ in range(60))
    lines = ["A line that MANY documents share", "only two documents have this line", "short"]
    texts = [None, "", "   ", "\n\n", "one", "two words", "a" * 700, "ab" * 300, "tab\tand  space", "tab and space"]
    for k in range(60):
        own = [word() for _ in range(r.randint(5, 120))]
        if k % 5 == 0:
            own[3:3] = shared.split()
        texts.append(" ".join(own) + ("\n" + lines[0].upper() + " \n" if k % 4 == 0 else "") + ("\n" + lines[1] if k < 2 else "\nshort"))
        if k % 3 == 0:
            texts += [texts[-1]] * (k % 4)
            texts.append(" ".join(own[:-2] + ["changed", "end"]))
    ids = list(range(len(texts)))
    r.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates(spark, corpus):
    groups = collections.defaultdict(list)
    norm = lambda t: "".join(" " if c in common.WHITESPACE else c for c in t or "")
    for i, t in corpus:
        text = norm(t)
        while "  " in text:
            text = text.replace("  ", " ")
        groups[text].append(i)
    expected = sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert rows_of(exact_dedup.exact_duplicates(table(spark, corpus)), *columns) == expected
    colliding = exact_dedup.exact_duplicates(table(spark, corpus), digest=lambda text: F.lit(b"same"))
    assert rows_of(colliding, *columns) == expected


@pytest.mark.parametrize("segments", [1, 2, 64])
def test_repeated_lines(spark, corpus, segments):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(common.WHITESPACE))
    split = {i: (t or "").split("\n") for i, t in corpus}
    holders = collections.defaultdict(set)
    for i, lines in split.items():
        for line in lines:
            holders[key(line)].add(i)
    stays = lambda i, k: len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i
    expected = sorted(
        (i, len(lines), len(lines) - len(kept), "\n".join(kept))
        for i, lines in split.items()
        for kept in [[line for line in lines if stays(i, key(line))]]
    )
    result = line_dedup.drop_repeated_lines(table(spark, corpus), segments=segments)
    assert rows_of(result, "doc_id", "n_lines", "n_dropped", "kept_text") == expected
    assert sum(r[2] for r in expected) > 10


def test_near_duplicates_match_all_pairs(spark, corpus, monkeypatch):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()

    sets = {i: shingles(t) for i, t in corpus}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    expected = sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert rows_of(near_dedup.near_duplicates(table(spark, corpus), 3, 85), *columns) == expected
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 2)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 100)
    assert rows_of(near_dedup.near_duplicates(table(spark, corpus), 3, 85), *columns) == expected
    monkeypatch.setattr(near_dedup, "HUBS", 1)
    assert rows_of(near_dedup.near_duplicates(table(spark, corpus), 3, 85), *columns) == expected


def test_only_texts_that_may_have_near_copies_are_joined(spark, monkeypatch):
    compared, read = near_dedup._compared, []
    monkeypatch.setattr(near_dedup, "_compared", lambda p, v, link: read.append(v) or compared(p, v, link))
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(300)] + [(-7, "w5x0 w5x1 " + " ".join(f"w5x{k}" for k in range(30)))]
    found = near_dedup.near_duplicates(table(spark, texts), 3, 85).where("NOT kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(5, -7)]
    joined = {r.doc_id for values in read if "text" in values.columns for r in values.collect()}
    assert {5, -7} <= joined and len(joined) < 10


def test_work_in_a_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    compared, placed = near_dedup._compared, []
    monkeypatch.setattr(near_dedup, "_compared", lambda p, *rest: placed.append(p.count()) or compared(p, *rest))
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 50)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 10_000)
    page = [f"word{k}" for k in range(200)]
    counts = []
    for n in (500, 1000):
        placed.clear()
        copies = [(i, " ".join([*page[: i % 190], f"own{i}", *page[i % 190 :]])) for i in range(n)]
        assert {r.component_id for r in near_dedup.near_duplicates(table(spark, copies)).collect()} == {0}
        counts.append(sum(placed))
    assert counts[1] < 2.3 * counts[0]


def test_links_of_far_members_cross_blocks(spark):
    """A long chain: no member is near a hub, but each is linked with the next one."""
    n = 60
    chain = spark.createDataFrame([(7, k, 1, 12) for k in range(n)], "group long, doc_id long, weight int, blocks long")
    values = spark.createDataFrame([(k, k) for k in range(n)], "doc_id long, value long")

    def next_to_each_other(members):
        return near_dedup.spanning_links(len(members), lambda u, rest: np.array([abs(members[u] - members[v]) <= 1 for v in rest]))

    links = near_dedup.group_links(chain, values, 5, next_to_each_other)
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_components_of_long_paths(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(101, 100), (102, 100), (7, 7)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)


def test_repeated_passages(spark, corpus):
    seen, expected = set(), []
    for i, text in sorted((i, (t or "").encode()) for i, t in corpus):
        gone = bytearray(len(text))
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(text[k : k + 100])
        expected.append((i, len(text), bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    result = substring_dedup.remove_repeated_passages(table(spark, corpus).repartition(5))
    found = sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in result.collect())
    assert found == expected


def test_encoding_equals_the_library_and_decodes_back(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(1000, "x\n\ny !!'s  a's   b <|endoftext|> 　c"), (1001, "\x1c \x85 z ")]
    rows, library = corpus + odd, Tokenizer.from_file(path)
    encoded = bpe.encode_documents(table(spark, rows), bpe.read_tokenizer(path))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r.ids for r in encoded.collect()} == ids
    decoded = bpe.decode_documents(encoded, bpe.read_tokenizer(path))
    both = bpe.round_trip(table(spark, rows), bpe.read_tokenizer(path))
    assert sorted(map(repr, both.collect())) == sorted(map(repr, decoded.collect()))
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in rows}


def test_texts_without_spaces_are_cut_and_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, library, r = bpe.Codec(bpe.read_tokenizer(path)), Tokenizer.from_file(path), random.Random(8)
    pieces = ["漢", "字", "。", "の", "é", "क", "ि", "a", "qz", "7", "٣", "'", "'s", "'re", "{", '"', "\u3000", "\u0301", " ", "\n", "<|endoftext|>"]
    texts = ["".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(3000)]
    han = "".join(chr(r.randint(0x4E00, 0x9FA0)) for _ in range(400_000))
    minified = "".join(r.choices('{}[]":,();=abcdefghijklmnopqrstuvwxyz0123456789', k=400_000))
    texts += [han, minified]
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert codec.encode(pa.array(texts, pa.large_string())).to_pylist() == expected
    for text in (han, minified):
        cuts = codec.cuts(np.frombuffer(text.encode(), np.uint8))
        assert np.diff(cuts).max() < 1000


def test_token_digests(spark, corpus, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in sorted(corpus):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(text or "")))
    assert rows_of(queries.token_round_trip(spark, str(tmp_path)), "*") == expected


def test_shards_are_even_complete_and_repeatable(spark, corpus):
    deal = lambda seed: sharding.shard_documents(table(spark, corpus), shards=7, seed=seed, bucket_bytes=2000)
    rows = deal(1).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i, t or "") for i, t in corpus)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1
    assert rows_of(deal(1), "doc_id", "shard", "slot") == sorted((r.doc_id, r.shard, r.slot) for r in rows)
    assert rows_of(deal(2), "doc_id", "shard", "slot") != sorted((r.doc_id, r.shard, r.slot) for r in rows)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block"), ("com/b/", "block"), ("a.org/x/y", "allow")], "rule string, verdict string")
    cases = {
        "http://A.org/z": ("a.org", "/z", "org/", "allow"),
        "http://s.a.org/xx?q=/": ("s.a.org", "/xx", "a.org/x", "block"),
        "http://a.org/x/y#f": ("a.org", "/x/y", "a.org/x/y", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://c.com/b": ("c.com", "/b", None, "deny"),
        "http://org?u=http://c.com/b/": ("org", "", None, "deny"),
        "no address": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
    }
    urls = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(urls, rules, otherwise="deny").collect()}
    assert found == dict(enumerate(cases.values()))


def test_rules_that_share_a_hash_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter, "_hashed", lambda keys: url_filter.np.full(len(keys), 5, url_filter.np.uint64))
    (tmp_path / "rules").write_bytes(url_filter.RuleIndex.pack({"a/": "allow", "b/": "block"}))
    assert url_filter.RuleIndex(str(tmp_path / "rules")).find(["b/", "c/", "a/"]) == ["block", None, "allow"]


def test_benchmark_items_are_found_whole_and_reordered(spark):
    item = [f"w{k}" for k in range(30)]
    rows = [
        (1, "Before, " + " ".join(item) + " after"),
        (2, " ".join(["x", *item[15:], "between", *item[:15]])),
        (3, " ".join(item[:20])),
        (4, " ".join(w for k in range(0, 30, 3) for w in [*item[k : k + 3], "gap"])),
        (5, None),
        (6, ""),
        (7, " ".join(["x", *item[4:17], "y"])),
        (8, " ".join([*item[:12], "between", *item[18:]][:20])),
    ]
    items = spark.createDataFrame([(9, " ".join(item).upper()), (8, "too short"), (7, None)], "item_id long, text string")
    for block in (1, 1 << 20):
        found = decontamination.benchmark_matches(table(spark, rows), items, block_chars=block)
        assert rows_of(found, "doc_id", "item_id", "covered_words") == [(1, 9, 30), (2, 9, 30), (3, 9, 20), (7, 9, 13)]


def test_short_items_and_scripts_without_spaces_match(spark):
    rows = [
        (1, "So: who wrote Hamlet? Nobody knows."),
        (2, "who once wrote hamlet"),
        (3, "他问道日本的首都是哪个城市然后离开了"),
        (4, "日本的城市"),
        (5, "Who wrote Hamlet"),
    ]
    items = spark.createDataFrame([(7, "Who wrote Hamlet?"), (8, "日本的首都是哪个城市?"), (9, "?")], "item_id long, text string")
    found = decontamination.benchmark_matches(table(spark, rows), items)
    assert rows_of(found, "doc_id", "item_id", "covered_words") == [(1, 7, 3), (3, 8, 10), (5, 7, 3)]


def test_short_answers_are_no_sign_of_a_test(spark, corpus):
    rows = [(-1, "The end."), (-2, "yes"), (-3, "I don't know. Yes, the end?"), (-4, "Is it? Who wrote Hamlet, the play"), (-5, "(WHO wrote 'Hamlet'?)")]
    texts = ["The", "yes", "Yes?", "I don't know", "the end", "Who wrote Hamlet?", "", None, "one two three four five"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = decontamination.benchmark_matches(table(spark, corpus + rows), items)
    assert rows_of(found, "doc_id", "item_id") == [(-5, 5)]
    assert rows_of(decontamination.items_without_judgement(items), "item_id") == [(k,) for k in (0, 1, 2, 3, 4, 6, 7)]


def test_toxicity_on_held_out_texts(spark):
    # Made-up sentences; every tenth label is wrong on purpose.
    r = random.Random(5)
    insult = ["idiot", "moron", "grobzak", "grobzaki"]
    rows, labels = [], []
    for i in range(900):
        words = [r.choice("the a house tree walks sees green slow you river".split()) for _ in range(20)]
        toxic = i % 3 == 0
        if toxic:
            words[4:4] = [r.choice(insult), r.choice(insult)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic) if i % 10 else 1 - int(toxic)))
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, rows + [(5000, None), (5001, "")])
    score = {x.doc_id: x.score for x in toxicity.score_toxicity(docs, labelled.where("doc_id < 600")).collect()}
    assert len(score) == 902 and all(0 <= s <= 1 for s in score.values())
    right = sum((score[i] >= 0.7) == (i % 3 == 0) for i in range(600, 900))
    assert right >= 285 and score[5000] == score[5001] < 0.7
    assert {x.score for x in toxicity.score_toxicity(docs, labelled.where("false")).collect()} == {0.0}


def test_secret_scan_keeps_keys_and_drops_lookalikes(spark):
    # All keys are made up from hashes.
    h = lambda i: hashlib.sha1(f"made up {i}".encode()).hexdigest()
    text = lambda i: f'set token = "{h(i)}" here' if i % 2 else f"see commit {h(i)} here"
    findings = spark.createDataFrame([(i, text(i), "src", i % 2) for i in range(200)], "doc_id long, text string, path string, secret int")
    model = secret_scan.train(findings, trees=10, depth=4)
    texts = spark.createDataFrame([(i, text(i), None) for i in range(900, 920)] + [(1, None, "a"), (2, "", "a")], "doc_id long, text string, path string")
    found = secret_scan.scan_secrets(texts, model)
    assert rows_of(found, "doc_id", "secret_sha256") == [(i, hashlib.sha256(h(i).encode()).hexdigest()) for i in range(901, 920, 2)]


def test_every_candidate_of_a_word_is_judged_by_what_stands_before_it(spark):
    # All keys are made up from hashes.
    h = lambda i: hashlib.sha1(f"made up {i}".encode()).hexdigest()
    address = "com/v1/projects/12345/items"
    texts = {
        1: f"https://api.example.{address}?access_token={h(1)}",
        2: f'{{"commit":"{h(2)}","token":"{h(3)}","commit":"{h(2)}"}}',
        3: "".join(f'var a{i}="{h(i)}";' for i in range(300)),
    }
    rows = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, path string")
    found = collections.defaultdict(list)
    for r in secret_scan.candidates(rows).collect():
        found[r.doc_id].append((r.candidate, r.after_secret_word, r.after_public_word))
    assert [c for c, *_ in found[1]] == [address, h(1)]
    assert found[2] == [(h(2), 0, 1), (h(3), 1, 0), (h(2), 0, 1)]
    assert [c for c, *_ in found[3]] == [h(i) for i in range(300)]


def test_a_key_is_the_same_in_every_notation(spark):
    # The key is made up from a hash.
    key = hashlib.sha1(b"made up").hexdigest() + "=="
    texts = [f"api_key={key}", f'token = "{key}"', f"client_secret_value={key}&x=1", f"{{'private_access_key':'{key}'}}", key, f"long_name_of_a_setting=={key}"]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, path string")
    found = {r.doc_id for r in secret_scan.candidates(rows).collect() if r.candidate == key}
    assert found == set(range(len(texts)))


def test_nothing_to_learn_from_finds_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string, path string, secret int")
    model = secret_scan.train(none)
    assert model is None and secret_scan.scan_secrets(none, model).count() == 0


def test_keys_of_letters_only_are_found_and_long_words_are_not(spark):
    # All keys are made up at random.
    r = random.Random(8)
    kinds = ["abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"]
    key = lambda i: "".join(r.choice(kinds[i % 3]) for _ in range(20))
    parts = "the inter nation connection handler reader station control under standing mentions".split()
    name = lambda i: [str.title, str.upper, str.lower][i % 3](" ".join(r.choice(parts) for _ in range(5))).replace(" ", "")
    value = {i: key(i // 2) if i % 2 else name(i // 2) for i in range(700)}
    rows = [(i, f'set token = "{v}" here\n{"-" * 40}', None, i % 2) for i, v in value.items()]
    findings = spark.createDataFrame(rows, "doc_id long, text string, path string, secret int")
    model = secret_scan.train(findings.where("doc_id < 600"), trees=10, depth=4)
    found = {x.doc_id for x in secret_scan.scan_secrets(findings.where("doc_id >= 600"), model).collect()}
    assert len(found ^ set(range(601, 700, 2))) <= 2


def test_empty_tables_and_repeated_or_missing_ids(spark):
    none = table(spark, [])
    odd = table(spark, [(None, "some words here"), (None, None), (4, "x " * 90), (4, "x " * 90), (5, "x " * 90)])
    rules = spark.createDataFrame([("org/", "allow")], "rule string, verdict string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    vocabulary = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (
        exact_dedup.exact_duplicates,
        line_dedup.drop_repeated_lines,
        near_dedup.near_duplicates,
        substring_dedup.remove_repeated_passages,
        sharding.shard_documents,
        lambda docs: bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary),
        lambda docs: url_filter.judge_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), rules),
    ):
        assert run(none).count() == 0
        assert run(odd).count() == 5
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert decontamination.benchmark_matches(odd, items.where("false")).count() == 0
