"""Plan properties: built-ins only, no cross products, pushed filters, bounded global windows."""

import contextlib
import inspect
import io

import pytest

from playledger.plans import jobs
from playledger.session import configure

READ_ONLY = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if not name.startswith("_") and fn.__module__ == jobs.__name__]

# Reports whose only unpartitioned windows run over inputs with a fixed bound:
# a few rows per day or week of history, or a histogram of distinct play counts.
BOUNDED_GLOBAL_WINDOWS = {"weekly_trend", "period_ranks", "rank_movement", "track_rank_card", "listening_sessions",
                          "listening_variety"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_properties(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window " in line or line.strip().startswith("+- Window") or line.strip().startswith("Window"):
            below = next((ln for ln in lines[i + 1:] if "Exchange" in ln), "")
            if "SinglePartition" in below:
                assert name in BOUNDED_GLOBAL_WINDOWS, line


def test_year_selection_reaches_the_scan(spark, sf0001):
    plan = _formatted(jobs.total_plays(spark, sf0001, years=(2025,)))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(timestamp,1735675200)" in plan
    assert "LessThan(timestamp,1767211200)" in plan


def test_one_track_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.track_card(spark, sf0001, track_id=7))
    assert "EqualTo(track_id,7)" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.daily_plays(spark, sf0001))
    assert "ReadSchema: struct<track_id:bigint,timestamp:bigint>" in plan


def test_a_task_reads_little_of_a_shuffle_unless_the_session_says_so(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert configure(spark.newSession()).conf.get(key) == "16MB"
    own = spark.newSession()
    own.conf.set(key, "5MB")
    assert configure(own).conf.get(key) == "5MB"


def test_no_task_holds_the_plays_of_its_part_of_the_input(spark, sf0001):
    plan = _plan(jobs.local_plays(spark, sf0001))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
