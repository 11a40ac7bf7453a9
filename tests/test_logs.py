"""Log step timing: hand-written logs and a text-file round trip."""

import datetime as dt
import os
import tempfile

import pytest

from runlens.operators.logs import log_step_timing, step_duration_stats
from runlens.plans import logs as plan
from tests.compare import assert_same, duck


def _line(ts: str, verb: str, name: str) -> str:
    return f"[2026-03-04T{ts}.123456Z] [debug] [pid:7] ||| {verb} {name} tests/x/{name}.pm"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "job_id bigint, line_no int, line string")


def test_pairs_runs_of_markers(spark):
    rows = [(1, 1, _line("10:00:00", "starting", "a")),
            (1, 2, "noise without a marker"),
            (1, 3, _line("10:00:30", "finished", "a")),
            (1, 4, _line("10:01:00", "starting", "b")),
            (1, 5, _line("10:02:30", "finished", "b"))]
    got = {(r.name, r.seconds, r.duration_rank, r.job_minutes)
           for r in log_step_timing(_lines(spark, rows)).collect()}
    assert got == {("a", 30, 1, 2.0), ("b", 90, 2, 2.0)}


def test_recurring_name_is_new_step_and_lone_marker_is_open(spark):
    names = ["a", "a", "b", "b", "a", "a", "c"]
    rows = [(2, i + 1, _line(f"10:00:{i:02d}", "starting", n)) for i, n in enumerate(names)]
    out = sorted(log_step_timing(_lines(spark, rows)).collect(), key=lambda r: r.step_no)
    assert [r.name for r in out] == ["a", "b", "a", "c"]
    assert out[-1].ended is None and out[-1].seconds is None
    assert out[-1].duration_rank == 4


def test_step_over_midnight_stays_positive(spark):
    rows = [(3, 1, "[2026-03-04T23:59:50Z] ||| starting late x"),
            (3, 2, "[2026-03-05T00:00:10Z] ||| finished late x")]
    out = log_step_timing(_lines(spark, rows)).collect()
    assert out[0].seconds == 20
    assert out[0].ended == dt.datetime(2026, 3, 5, 0, 0, 10)


def test_wrong_verb_and_empty_name_are_not_markers(spark):
    rows = [(4, 1, "[2026-03-04T10:00:00Z] ||| started a"),
            (4, 2, "[2026-03-04T10:00:00Z] ||| starting "),
            (4, 3, _line("10:00:05", "starting", "b"))]
    stats = step_duration_stats(_lines(spark, rows)).collect()
    assert [(r.name, r.steps, r.open_steps) for r in stats] == [("b", 1, 1)]


def test_matches_sql(spark, sf001):
    con = duck(sf001)
    assert assert_same(plan.log_step_timing(spark, sf001), con, plan.STEP_TIMING_SQL) > 0
    assert assert_same(plan.step_duration_stats(spark, sf001), con,
                       plan.STEP_NAME_DURATIONS_SQL) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tiny_ranges_match_sql(spark, sf001, scale):
    # Ranges of three lines and two steps: nearly every run and tie crosses a range.
    folder = os.path.join(os.path.dirname(sf001), scale)
    lines = spark.read.parquet(os.path.join(folder, "job_logs.parquet"))
    con = duck(folder)
    assert assert_same(log_step_timing(lines, line_range=3, tie_range=2), con,
                       plan.STEP_TIMING_SQL) > 0
    assert assert_same(step_duration_stats(lines, line_range=3), con,
                       plan.STEP_NAME_DURATIONS_SQL) > 0


def test_long_run_across_many_ranges(spark):
    # One step repeated over 40 markers, then two steps of equal length.
    rows = [(1, i, _line(f"10:00:{i:02d}", "starting", "a")) for i in range(1, 41)]
    rows += [(1, 41, _line("10:01:00", "starting", "b")), (1, 42, _line("10:01:05", "finished", "b")),
             (1, 43, _line("10:02:00", "starting", "c")), (1, 44, _line("10:02:05", "finished", "c"))]
    got = sorted((r.step_no, r.name, r.seconds, r.duration_rank)
                 for r in log_step_timing(_lines(spark, rows), line_range=4, tie_range=1).collect())
    assert got == [(1, "a", 39, 3), (2, "b", 5, 1), (3, "c", 5, 2)]
