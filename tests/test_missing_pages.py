"""Pages that fetch runs never got. All answers are made up for this test."""

import json

from playledger import schemas
from playledger.sources.landing import missing_pages


def body(times, total, key="recenttracks"):
    items = [{"artist": {"#text": "Alder"}, "name": "Drift", "date": {"uts": str(t)}} for t in times]
    return json.dumps({key: {"track": items, "@attr": {"totalPages": str(total)}}})


def blocks(spark, requests):
    rows = [(run, page, lo, hi, None, text) for run, page, lo, hi, text in requests]
    found = missing_pages(spark.createDataFrame(rows, schemas.PAGE_REQUESTS))
    return sorted(tuple(r) for r in found.collect())


def test_blocks_lie_between_the_plays_around_them(spark):
    assert blocks(spark, [
        (1, 1, 100, None, body([900, 850], 5)), (1, 2, 100, None, None), (1, 3, 100, None, "{cut"),
        (1, 4, 100, None, body([500, 480, 0], 6)), (1, 4, 100, None, body([500, 480, 0], 6)),
    ]) == [(1, 2, 3, 500, 850), (1, 5, 6, 100, 480)]


def test_runs_without_any_page_ask_for_the_first_again(spark):
    assert blocks(spark, [(2, 1, 100, 200, None), (2, 1, 100, 200, body([150], 9, "other"))]) == [(2, 1, 1, 100, 200)]
    assert blocks(spark, [(3, 1, None, None, '{"error": 8}')]) == [(3, 1, 1, None, None)]


def test_complete_and_empty_runs_give_no_row(spark):
    assert blocks(spark, [(4, 1, None, None, body([], 0)), (5, 2, 1, 2, body([7], 2)), (5, 1, 1, 2, body([9], 1))]) == []


def test_a_later_try_and_a_huge_total(spark):
    assert blocks(spark, [(6, 1, None, None, None), (6, 1, None, None, body([70], 10**15))]) == [
        (6, 2, 10**15, None, 70)]


def test_no_requests(spark):
    assert missing_pages(spark.createDataFrame([], schemas.PAGE_REQUESTS)).count() == 0
