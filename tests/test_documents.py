"""Exported documents: readable forms, newest versions, images and the job table, on made-up exports."""

import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

DAY = datetime.datetime(2026, 3, 1)


def job(group, build='"0300"', assets='{"hdd": ["a.qcow2", "b.qcow2"], "iso": ["m.iso"]}'):
    return (f'{{"job": {{"id": 1, "name": "n", "test": "t", "group_id": {group}, "state": "done", '
            f'"settings": {{"BUILD": {build}, "RAM": 4096}}, "assets": {assets}}}}}')


# kind, job, group, days after the first export, document
MADE_UP = [
    ("job", 1, None, 0, job(10, '"0299"')),
    ("job", 1, None, 1, job(10)),
    ("job", 1, None, 2, '{"error": "gone"}'),
    ("job", 2, None, 0, job(11, "300", '{"hdd": [], "iso": [""]}')),
    ("job", 3, None, 0, job(11, '"1", "BUILD": "0300"', '{"iso": ["x.iso"], "repo": ["r"]}')),
    ("job", 4, None, 0, job("null", "null", "[]")),
    ("job", 5, None, 0, job(12)[:-3]),
    ("job", 6, None, 0, job(12) + "]"),
    ("job", 7, None, None, job(13, assets='{"hdd": "a"}')),
    ("job", 7, None, 0, None),
    ("group_overview", None, 10, 0, '{"group": "g", "build_results": [{"build": "0300"}, {"build": "0299"}]}'),
    ("group_overview", None, 11, 0, '{"build_results": [{"build": "0300", "total": 3}]}'),
    ("group_overview", None, 11, 0, '{"build_results": []}'),
    ("job_comments", 1, None, 0, '[{"id": 1, "bugrefs": ["poo#2", "bsc#1"]}, {"id": 2, "bugrefs": ["poo#2"]}, {}]'),
    ("job_comments", 2, None, 0, "[]"),
    ("job_comments", 3, None, 0, '[{"id": 1}],"more": [1]'),
    ("job_comments", 4, None, 0, "[5]"),
    ("job_list", None, 10, 0, '[{"id": 1, "name": "n"}, {"id": 1}]'),
    ("job_list", None, 11, 0, '[{"id": 2}]'),
    ("package_file", None, None, 0, "Version: 1"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("exports"))
    rows = [(i, kind, job_id, group_id, None if days is None else DAY + datetime.timedelta(days), text)
            for i, (kind, job_id, group_id, days, text) in enumerate(MADE_UP)]
    spark.createDataFrame(rows, "id bigint, kind string, job_id bigint, group_id bigint, "
                                "t_exported timestamp_ntz, document string").write.parquet(
        f"{path}/stored_documents.parquet")
    return path


def test_alert_rules(spark):
    from pyspark.sql import functions as F

    from runlens.streaming.jobs import match_alert_rules
    events = spark.createDataFrame([
        ("lab.ci.job.done", "failed", "cloud_a", 4), ("lab.ci.job.done", "failed", None, 9),
        ("lab.ci.job.done", "passed", "cloud_a", 4), ("ops.ci.job.done", "failed", "x", 4),
        ("lab.ci.job.create", "failed", "cloud_a", 4)],
        "topic string, result string, test string, group_id bigint")
    rules = [("*.ci.job.done", (F.col("result") == "failed") & F.col("test").startswith("cloud_")),
             ("lab.#", (F.col("result") == "failed") & F.col("group_id").isin(4))]
    got = sorted((r.topic, r.test) for r in match_alert_rules(events, rules).collect())
    assert got == [("lab.ci.job.create", "cloud_a"), ("lab.ci.job.done", "cloud_a")]
