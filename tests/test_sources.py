"""Landed-page formats and the export reader."""

import json
import os


from playledger.sources import landing
from playledger.sources.export import export_plays, read_listening_export
from tests.conftest import as_bag


def test_jsonl_landing_matches_table(spark, sf0001, tmp_path):
    pages = landing.read_landed_pages(spark, os.path.join(sf0001, "play_pages.parquet"))
    lines = []
    for r in pages.collect():
        try:
            envelope = {"batch": r["batch"], "page": r["page"], "fetched_at": r["fetched_at"].isoformat(),
                        "response": json.loads(r["body"])}
            lines.append(json.dumps(envelope))
        except ValueError:
            lines.append(r["body"])  # a cut-off body stays a broken line
    path = tmp_path / "pages.jsonl"
    path.write_text("\n".join(lines) + "\n")
    from_text = landing.read_landed_pages(spark, str(path), fmt="jsonl")
    want = landing.normalized_plays(pages).drop("fetched_at").collect()
    got = landing.normalized_plays(from_text).drop("fetched_at").collect()
    assert as_bag(got) == as_bag(want)
    audit = landing.landing_audit(from_text).groupBy("status").count().collect()
    assert {r["status"] for r in audit} >= {"ok"}


def test_export_json_and_parquet_agree(spark, sf0001, tmp_path):
    table = read_listening_export(spark, os.path.join(sf0001, "listening_export.parquet"))
    rows = [r.asDict() for r in table.limit(50).collect()]
    path = tmp_path / "export.json"
    path.write_text(json.dumps(rows))  # one JSON array, as the service exports it
    from_json = read_listening_export(spark, str(path), fmt="json")
    assert from_json.schema == table.schema
    assert as_bag(export_plays(from_json).collect()) == as_bag(export_plays(table.limit(50)).collect())
