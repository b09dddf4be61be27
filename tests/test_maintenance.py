"""Double plays against a walk through each track's plays, and the list of changes against the tables."""

import random

from pyspark.sql import functions as F

from playledger.operators import repair
from playledger.operators.changes import changed_rows
from playledger.plans import loads, runs
from playledger.sources.tables import read_table

SCROBBLES = "id long, track_id long, timestamp long, is_loved boolean"


def walked(rows, gap):
    first = {}
    for i, track, time, _ in rows:
        if track is not None and time:
            first[track, time] = min(i, first.get((track, time), i))
    doubles, kept = [], {}
    for (track, time), i in sorted(first.items()):
        if track in kept and time - kept[track] < gap:
            doubles.append((i, track, time, kept[track]))
        else:
            kept[track] = time
    return sorted(doubles)


def test_doubles_equal_a_walk_in_time_order(spark):
    r = random.Random(7)
    # Chains across midnight, a chain of several days and single plays.
    times = [86400 * 20_000 - 40 + 7 * k for k in range(12)] + [86400 * 20_010 + 25 * k for k in range(9000)]
    rows = [(i, 1, t, False) for i, t in enumerate(times)]
    rows += [(20_000 + i, r.randint(2, 6), 1_700_000_000 + r.randint(0, 9000), True) for i in range(1500)]
    rows += [(90_000, 1, times[3], False), (90_001, None, 5, None), (90_002, 1, None, None), (90_003, 1, 0, None), (90_004, 1, 3, None)]
    for gap in (30, 1, 200_000):
        found = repair.double_plays(spark.createDataFrame(rows, SCROBBLES).repartition(6), gap)
        assert sorted(map(tuple, found.collect())) == walked(rows, gap)


def test_double_play_repair_removes_every_copy_and_nothing_else(spark, odd):
    wh, run = runs.open_warehouse(spark, odd, "doubles")
    before = wh.read("scrobbles")
    doubles = loads.double_play_repair(wh, f"{run}/a")
    assert sorted(map(tuple, doubles.collect())) == walked(list(map(tuple, before.collect())), 30)
    gone = {(r.track_id, r.timestamp) for r in doubles.collect()}
    left = [tuple(r) for r in before.collect() if (r.track_id, r.timestamp) not in gone]
    assert sorted(map(repr, left)) == sorted(repr(tuple(r)) for r in wh.read("scrobbles").collect())
    assert loads.double_play_repair(wh, f"{run}/b").count() == 0


def test_changes_name_the_columns_that_differ(spark):
    schema = "id long, name string, album string, n long"
    old = spark.createDataFrame([(1, "a", None, 1), (2, "b", "x", None), (2, "b", "x", None), (3, "c", "y", 3), (4, None, None, None)], schema)
    new = spark.createDataFrame([(1, "a", None, 1), (2, "B", "x", 0), (4, None, None, None)], schema)
    found = changed_rows(old, new, "things").collect()
    assert sorted(map(tuple, found)) == [("things", 2, "changed", ["n", "name"]), ("things", 3, "removed", None)]
    assert changed_rows(new, new, "things").count() == 0


def test_maintenance_lists_what_it_did_and_finds_nothing_the_second_time(spark, odd):
    wh, run = runs.open_warehouse(spark, odd, "maintenance")
    old = {t: {r.id: r for r in wh.read(t).collect()} for t in loads.NATURAL_KEYS}
    info, fixes = read_table(spark, odd, "track_info"), read_table(spark, odd, "duration_fixes")
    found = {(r.table_name, r.id): r for r in loads.maintenance_run(wh, info, fixes, f"{run}/a").collect()}
    expected = {}
    for table, rows in old.items():
        new = {r.id: r for r in wh.read(table).collect()}
        assert new.keys() <= rows.keys()
        for i, row in rows.items():
            if i not in new:
                expected[table, i] = ("removed", None)
            elif row != new[i]:
                expected[table, i] = ("changed", sorted(c for c in row.asDict() if row[c] != new[i][c]))
    assert {k: (r.change, r.changed_columns) for k, r in found.items()} == expected
    assert {k[0] for k in found} >= {"tracks", "scrobbles"}
    assert wh.read("tracks").join(wh.read("artists").select(F.col("id").alias("artist_id")), "artist_id", "left_anti").count() == 0
    assert loads.maintenance_run(wh, info, fixes, f"{run}/b").count() == 0


def test_versions_are_compared_without_reducing_them_before(spark):
    rows = spark.range(5).selectExpr("id", "id AS n")
    plan = changed_rows(rows, rows, "things")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_only_plays_near_another_are_looked_at_closely(spark):
    day = 86400 * 20_000
    rows = [(1, 1, day + 100, None), (2, 1, day + 129, None), (3, 1, day + 159, None), (4, 2, day + 130, None), (5, 1, day + 5000, None),
            (6, 1, day + 5000, None), (7, 1, day - 1, None), (8, 1, 0, None), (9, 1, None, None), (10, None, day + 100, None)]
    found = repair.close_plays(spark.createDataFrame(rows, SCROBBLES))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.id for r in found.collect()) == [1, 2, 5, 6, 7]
