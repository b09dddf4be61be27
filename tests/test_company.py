"""Genre tags, spelling groups and the search index against plain statements of their rules."""

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from playledger.operators import catalog, search
from playledger.operators.plays import local_plays
from playledger.plans import jobs, runs
from playledger.plans.warehouse import Warehouse
from playledger.session import new_run_dir
from playledger.sources.tables import read_table


def test_all_plays_have_a_place_in_the_tag_history(spark, odd):
    rows = jobs.tag_history(spark, odd).collect()
    assert len({(r.year, r.tag) for r in rows}) == len(rows) and any(r.tag is None for r in rows)
    assert all((r.share is None) == (r.tag is None) and (r.share or 0) <= 1 for r in rows)


@pytest.fixture(scope="module")
def index(spark, odd):
    out = Warehouse(spark, new_run_dir(spark, "search"))
    own = [(-1, "100% Übergröße", "Ab", None), (-2, "a\\b_c", "x", ""), (-3, "İstanbul ΟΔΟΣ", None, "ΟΔΟΣΑ"), (-4, "é", "%", "__")]
    extra = spark.createDataFrame(own, "track_id long, track string, artist string, album string").withColumn("scrobbles", F.lit(9).cast("long"))
    tables = (read_table(spark, odd, t) for t in ("tracks", "artists", "scrobbles"))
    tracks, artists, scrobbles = tables
    search.publish_index(out, catalog.track_catalog(tracks, artists, local_plays(scrobbles)).unionByName(extra))
    return out


@pytest.mark.parametrize("text", [
    "harbor", "HARBOR", " live ", "a", "é", "ab", "x", "", "%", "_", "ha%or", "h_rb", "the%(live", "a\\b", "b_c", "100%", "ÜBERGRÖSSE", "übergröße",
    "istanbul", "İst", "οδος", "ΟΔΟΣ", "zzzz", "(", "ar%e", "'"])
def test_the_index_finds_what_a_scan_finds(index, text):
    found = [r.track_id for r in search.indexed_search(index, text, None).collect()]
    assert found == [r.track_id for r in catalog.search_tracks(index.read("search_catalog"), text, None).collect()]


def test_a_search_reads_few_postings(index):
    pieces = index.read("search_pieces")
    asked = pieces.where(F.col("piece").isin("har", "arb", "rbo", "bor"))
    assert 0 < asked.count() < pieces.count() / 20
    plan = search.candidates(pieces, "harbor")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(piece, [arb,bor,har,rbo])]" in plan


def test_search_job_equals_the_scan(spark, sf0001):
    assert runs.indexed_search(spark, sf0001).collect() == jobs.search_tracks(spark, sf0001).collect()
    assert collections.Counter(runs.indexed_search(spark, sf0001, "a", 3).columns) == collections.Counter(jobs.search_tracks(spark, sf0001).columns)


def test_pairs_of_tracks_are_never_rows_of_a_join(spark, odd):
    plan = jobs.tracks_played_together(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
