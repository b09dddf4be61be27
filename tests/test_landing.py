"""Landing parsers against a plain-Python statement of the same rules."""

import os

import pyarrow.parquet as pq
import pytest

from playledger.sources import landing
from playledger.sources.tables import read_table
from tests import landing_rules as rules
from tests.conftest import as_bag

FOLDERS = ["sf0.01", "odd"]


def _pages(folder):
    return pq.read_table(os.path.join(folder, "play_pages.parquet")).to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _expected_items(folder):
    for p in _pages(folder):
        items = rules.page_items(p["body"])
        for pos, it in enumerate(items or []):
            yield p, pos, rules.clean_item(it)


def test_normalized_plays(spark, folder):
    want = [
        (p["batch"], p["page"], pos, a, t, al, ts, lv)
        for p, pos, (now, a, t, al, ts, lv, reason) in _expected_items(folder)
        if not now and reason is None
    ]
    got = landing.normalized_plays(read_table(spark, folder, "play_pages")).select(
        "batch", "page", "pos", "artist", "track", "album", "timestamp", "is_loved").collect()
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)


def test_rejected_play_items(spark, folder):
    want = [
        (p["batch"], p["page"], pos, reason)
        for p, pos, (now, a, t, al, ts, lv, reason) in _expected_items(folder)
        if not now and reason is not None
    ]
    got = landing.rejected_play_items(read_table(spark, folder, "play_pages")).select(
        "batch", "page", "pos", "reason").collect()
    assert as_bag(got) == as_bag(want)


def test_landing_audit(spark, folder):
    want = [(p["batch"], p["page"], *rules.audit(p["body"])) for p in _pages(folder)]
    got = landing.landing_audit(read_table(spark, folder, "play_pages")).select(
        "batch", "page", "status", "items", "total_pages").collect()
    assert as_bag(got) == as_bag(want)


def test_track_info_latest(spark, folder):
    best = {}
    for r in pq.read_table(os.path.join(folder, "track_info.parquet")).to_pylist():
        key = (r["artist"], r["track"])
        ok, album, d, g = rules.info_answer(r["body"])
        best.setdefault(key, None)
        if ok:
            rank = (r["fetched_at"], r["body"])
            if best[key] is None or rank > best[key][0]:
                best[key] = (rank, album, d, g)
    want = [(k[0], k[1], "ok" if v else "failed", *(v[1:] if v else (None, None, None))) for k, v in best.items()]
    got = landing.track_info_latest(read_table(spark, folder, "track_info")).collect()
    assert as_bag(got) == as_bag(want)
