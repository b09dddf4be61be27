"""Repair of keys and references across the stored tables."""

from playledger import schemas
from playledger.operators.quality import integrity_report
from playledger.operators import repair
from playledger.plans import loads
from playledger.plans.warehouse import Warehouse


def test_repair_follows_references_through_all_tables(spark, tmp_path):
    rows = {
        "artists": [(1, "A"), (2, "A"), (3, "B")],
        # 11 becomes a copy of 10 once artist 2 is artist 1; the artist of 13 is unknown.
        "tracks": [(10, 1, "t", None, 5, 5), (11, 2, "t", "x", 6, 6), (12, 3, "t", None, 7, 7), (13, 9, "t", None, 8, 8),
                   (14, None, "t", None, 8, 8)],
        "scrobbles": [(100, 11, 50, True), (101, 10, 50, False), (101, 10, 50, False), (102, 13, 60, None), (103, 77, 60, None),
                      (104, None, 60, None), (105, 12, None, None), (105, 12, None, None), (106, 12, 60, None), (106, 12, 60, None)],
    }
    base = {name: spark.createDataFrame(data, schemas.TABLES[name]) for name, data in rows.items()}
    wh = Warehouse(spark, str(tmp_path / "warehouse"), base=base)
    gone = {tuple(r) for r in loads.warehouse_repair(wh, str(tmp_path / "first")).collect()}
    assert gone == {
        ("artists", 2, "merged", 1), ("tracks", 11, "merged", 10), ("tracks", 13, "rejected", None), ("tracks", 14, "rejected", None),
        ("scrobbles", 101, "merged", 100),
        *(("scrobbles", i, "rejected", None) for i in (102, 103, 104, 105)),
    }
    assert sorted(map(tuple, wh.read("scrobbles").collect())) == [(100, 10, 50, True), (106, 12, 60, None)]
    assert sorted(map(tuple, wh.read("tracks").collect())) == [(10, 1, "t", None, 5, 5), (12, 3, "t", None, 7, 7)]
    assert spark.read.parquet(f"{wh.root}/quarantine/rejected_scrobbles").count() == 5
    report = integrity_report(*(wh.read(t) for t in ("artists", "tracks", "scrobbles"))).collect()
    assert {r["violations"] for r in report} == {0}
    assert loads.warehouse_repair(wh, str(tmp_path / "second")).count() == 0


def test_repairing_the_plays_moves_them_once(spark, tmp_path):
    spark.createDataFrame([(1, 7, 50, True), (2, 8, 50, False), (3, 9, 70, None)], schemas.SCROBBLES).write.parquet(f"{tmp_path}/plays")
    spark.createDataFrame([(8, 7), (9, None)], "track_id long, moved_to long").write.parquet(f"{tmp_path}/moved")
    found = repair.repaired_plays(spark.read.parquet(f"{tmp_path}/plays"), spark.read.parquet(f"{tmp_path}/moved"))
    assert [tuple(r) for r in found.kept.collect()] == [(1, 7, 50, True)]
    assert [tuple(r) for r in found.merged.collect()] == [(2, 1)]
    assert [tuple(r) for r in found.rejected.collect()] == [(3, 9, 70, None)]
    plan = found.kept._jdf.queryExecution().sparkPlan().toString() + found.kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange rangepartitioning" in plan and "Exchange hashpartitioning" not in plan
