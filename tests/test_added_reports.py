"""Queue backlog, worker utilization, flaky modules and retry rates on small
hand-built tables."""

import datetime as dt

from runlens.operators.attempts import flaky_modules, retry_rate_by_test

RUNS = ("id bigint, group_id bigint, test string, flavor string, arch string, build string, "
        "state string, result string, t_created timestamp_ntz, t_started timestamp_ntz")
MODULES = "job_id bigint, script string, result string"


def _t(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour, minutes=minute)


def _run(id_, state, created, started, flavor="F", test="t", build="0001", result="passed"):
    return (id_, 1, test, flavor, "x86_64", build, state, result, created, started)


def test_flaky_modules(spark):
    runs = spark.createDataFrame([
        _run(10, "done", _t(0), _t(0)), _run(11, "done", _t(1), _t(1)),
        _run(12, "done", _t(2), _t(2)),
        _run(12, "done", _t(2), _t(2)),                   # a repeated row of job 12
        _run(20, "done", _t(0), _t(0), test="u"), _run(21, "running", _t(1), _t(1), test="u"),
    ], RUNS)
    modules = spark.createDataFrame([
        (10, "boot.pm", "failed"), (10, "net.pm", "failed"), (10, "disk.pm", "failed"),
        (11, "boot.pm", "passed"), (11, "boot.pm", "passed"), (11, "net.pm", "failed"),
        (11, "disk.pm", "none"),
        (12, "boot.pm", "failed"), (12, "boot.pm", "passed"),
        (20, "boot.pm", "failed"), (21, "boot.pm", "passed"),  # retry not done: not judged
        (10, None, "failed"), (None, "boot.pm", "failed"),
    ], MODULES)
    got = {(r.script, r.retried_failures, r.passed_on_retry, r.failed_again, r.not_reached)
           for r in flaky_modules(runs, modules).collect()}
    # 10 -> 11: boot passed, net failed again, disk not reached.  11 -> 12: net not reached.
    # 12 is not its own retry although its row repeats.
    assert got == {("boot.pm", 1, 1, 0, 0), ("net.pm", 2, 0, 1, 1), ("disk.pm", 1, 0, 0, 1)}


def test_retry_rate_by_test(spark):
    runs = spark.createDataFrame([
        _run(1, "done", _t(0), _t(0)), _run(2, "done", _t(1), _t(1)),
        _run(2, "done", _t(1), _t(1)),                    # repeated row: one attempt
        _run(3, "done", _t(0), _t(0), build="0002"),
        _run(4, "done", _t(0), _t(0), test="u"), _run(5, "done", _t(1), _t(1), test="u"),
        _run(6, "done", _t(2), _t(2), test="u"),
        _run(7, "done", _t(0), _t(0), flavor=None),        # incomplete scenario key
    ], RUNS)
    got = {(r.test, r.scenarios, r.retried_scenarios, r.extra_attempts, r.retry_share)
           for r in retry_rate_by_test(runs).collect()}
    assert got == {("t", 2, 1, 1, 0.5), ("u", 1, 1, 2, 1.0)}
