"""Leads to the cause of failures, on small made-up tables."""

import datetime as dt
import random

import pytest

from runlens import session
from runlens.operators import causes
from runlens.operators.logs import has_message, message

RUNS = ("id bigint, build string, group_id bigint, test string, arch string, flavor string, result string, "
        "t_created timestamp_ntz")


def _runs(spark, *rows):
    return spark.createDataFrame(
        [(i, build, 1, test, "x86_64", "Full", result, dt.datetime(2026, 5, 1) + dt.timedelta(hours=i))
         for i, build, test, result in rows], RUNS)


@pytest.fixture(scope="module")
def runs(spark):
    return _runs(
        spark,
        (1, "01", "boot", "passed"), (2, "02", "boot", "failed"), (3, "03", "boot", "skipped"),
        (4, "04", "boot", "incomplete"),                       # broke at 2, after 1
        (11, "01", "net", "softfailed"), (12, "02", "net", "failed"),
        (21, "01", "disk", "failed"),                          # never passed
        (31, "01", "ssh", "failed"), (32, "02", "ssh", "passed"),  # passes again
        (41, "01", "vm", "passed"), (42, "02", "vm", "failed"), (43, "02", "vm", "passed"))  # retried


def test_incident_suspects(spark, runs):
    settings = spark.createDataFrame([
        (1, "OS_TEST_ISSUES", "100"), (2, "OS_TEST_ISSUES", " 100, 200,,300\t"), (4, "OS_TEST_ISSUES", "400"),
        (12, "OS_TEST_ISSUES", "200"), (12, "OS_TEST_ISSUES", "200"), (12, "OS_TEST_ISSUES", None),
        (32, "OS_TEST_ISSUES", "200"), (43, "OS_TEST_ISSUES", "200,200"), (42, "OS_TEST_ISSUES", "500"),
        (2, "os_test_issues", "600")], "job_id bigint, key string, value string")
    found = {tuple(row) for row in causes.incident_suspects(runs, settings)
             .withColumn("first_bad_ids", causes.F.array_join("first_bad_ids", " ")).collect()}
    assert found == {("200", 2, 1, "2 12", 2), ("300", 1, 0, "2", 0)}


def test_regression_setting_changes(spark, runs):
    settings = spark.createDataFrame([
        (1, "ISO", "disk-01.iso"), (2, "ISO", "disk-02.iso"),      # only the build differs
        (1, "RAM", "1024"), (2, "RAM", "2048"), (2, "RAM", "1024"), (2, "RAM", None),
        (1, "OLD", None), (2, "NEW", "x"), (1, "NAME", "a"), (2, "NAME", "b"),
        (1, "GONE", "y"), (2, "GONE", None), (1, "STAMP", "v02"), (2, "STAMP", "v02"),
        (4, "LATE", "z"), (32, "RAM", "1")], "job_id bigint, key string, value string")
    found = {(r.good_id, r.bad_id, r.key, r.change, r.good_value, r.bad_value)
             for r in causes.regression_setting_changes(runs, settings).collect()}
    assert found == {(1, 2, "RAM", "changed", "1024", "2048"), (1, 2, "OLD", "removed", None, None),
                     (1, 2, "NEW", "added", None, "x"), (1, 2, "GONE", "changed", "y", None)}


def test_ticket_followup(spark, runs):
    comments = spark.createDataFrame([
        (31, "see POO#1 and poo#1"), (2, "bsc#2"), (4, "now poo#3"),   # boot was given another ticket
        (12, "poo#1"), (21, "xpoo#4x"), (99, "poo#5"), (4, None), (2, "poo#")], "job_id bigint, text string")
    found = {(r.ticket, r.tests, r.recovered, r.relabelled, r.unresolved, r.last_cited.hour, r.closable)
             for r in causes.ticket_followup(comments, runs).collect()}
    assert found == {("poo#1", 2, 1, 0, 1, 7, False), ("bsc#2", 1, 0, 1, 0, 2, True),
                     ("poo#3", 1, 0, 0, 1, 4, False), ("poo#4", 1, 0, 0, 1, 21, False)}


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_similar_failures_equal_a_comparison_of_all_pairs(spark, least):
    random.seed(7)
    kinds = [random.sample("abcdefghijklmnop", random.randint(1, 9)) for _ in range(14)]
    said = {}
    for job in random.sample(range(1, 400), 60):  # many runs say exactly the same
        said[job] = set(random.choice(kinds)) | set(random.choice([[], [], ["x"], ["y", "z"]]))
    lines = [(job, f"[2026-05-01T0{random.randint(0, 9)}:00:00] {m}  took {random.randint(1, 99)}\t s ")
             for job, messages in said.items() for m in sorted(messages) for _ in range(2)]
    lines += [(500, "[2026-05-01T00:00:00]  "), (501, "a took 1 s")]  # no message; not failed
    runs = _runs(spark, (500, "1", "t", "failed"), (501, "1", "t", "passed"), *[(j, "1", "t", "failed") for j in said])
    expected = {}
    for job, own in said.items():
        ranked = [(len(own & said[j]) / len(own | said[j]), j, len(own & said[j])) for j in said if j < job]
        if ranked and max(ranked)[0] >= least:
            similarity, match, shared = max(ranked)
            expected[job] = (match, shared, similarity)
    found = causes.similar_failures(spark.createDataFrame(lines, "job_id bigint, line string"), runs, least, id_range=50)
    assert {r.job_id: (r.match_id, r.shared_messages, r.similarity) for r in found.collect()} == expected
    assert expected


def test_whole_logs_are_compared_only_for_runs_with_much_in_common(spark):
    said = {job: [0, *range(100 * job, 100 * job + 9)] for job in range(1, 41)}  # all share one message
    said[50] = [0, *range(700, 708), 9999]                                       # nearly the messages of run 7
    said[60], said[61] = [0, *range(10_000, 10_300)], [0, *range(10_001, 10_300)]   # long logs
    sets = spark.createDataFrame([(job, str(job), messages, len(messages)) for job, messages in said.items()],
                                 "first bigint, set string, messages array<bigint>, n int")
    assert {tuple(row) for row in causes.alike_pairs(sets, 0.5).collect()} == {(50, 7), (61, 60)}


def test_messages_are_made_only_for_failed_runs(spark, runs, monkeypatch, tmp_path):
    plans = {}

    def written(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return session.written(df, job)

    monkeypatch.setattr(causes, "written", written)
    lines = spark.createDataFrame([(2, "a 1"), (2, " "), (12, "a 2"), (1, "a 3")], "job_id bigint, line string")
    lines.write.parquet(f"{tmp_path}/lines")
    runs.write.parquet(f"{tmp_path}/runs")
    lines, runs = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("lines", "runs"))
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert [tuple(row) for row in causes.similar_failures(lines, runs).collect()] == [(12, 2, 1, 1.0)]
    assert "might_contain" in plans["failed-run-messages"]


def test_lines_without_a_message(spark):
    stamp = "[2026-05-01T00:00:00]"  # made-up log lines
    lines = spark.createDataFrame(
        [(line,) for line in (None, "", " ", "\n\n a", "\x0b", "\x1c", "5", stamp, f"{stamp} \t\r\n", f"{stamp}x", stamp[:-1],
                              f"{stamp} {stamp}", f" {stamp}", "[2026-05-01T\n]\x0b", "[2026-05-01]", "\u00a0")], "line string")
    found = lines.select(has_message("line").alias("has"), (message("line") != "").alias("made")).collect()
    assert [row.has for row in found] == [row.made for row in found]
    assert {row.has for row in found} == {None, True, False}
