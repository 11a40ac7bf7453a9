"""Metadata, packages and schedule requests on made-up rows, some of them missing, repeated or broken."""

import datetime

import pytest

T0 = datetime.datetime(2026, 1, 1)
METADATA = [
    ("a.yml", "aggregate: {FLAVOR: Full}\nincidents:\n  FLAVOR: {Full: {archs: [x]}, Basic: }\n"),
    ("b.yml", "aggregate:\n  FLAVOR: Full\nincidents: {FLAVOR: [basic, basic, 16.0]}\n"),
    ("c.yml", "incidents: {FLAVOR: Full}\naggregate:\n"), ("d.yml", "a: [b"), ("e.yml", None), ("f.txt", "a: 1"),
]
PACKAGES = [
    ("old", 1, "old.tgz", None), ("old", 2, "old.spec", "Version: 1.9\nSource: u/old-%{version}.tgz\n"),
    ("old", 3, "old-doc.spec", "Version: 9\nSource: x\n"), ("new", 1, "new.spec", "Version: 2.0\nSource: x\n"),
    ("bad", 1, "bad.spec", "Version: one\nSource: x\n"), ("gone", 1, "gone.spec", None),
    ("zero", 1, "zero.spec", "Version: 1\nSource0: x\n"), ("none", 1, "README", "Version: 1\n"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("products"))
    rows = [(i, "product_metadata", None, None, name, text) for i, (name, text) in enumerate(METADATA)]
    rows += [(100 + i, "package_file", package, pos, name, text)
             for i, (package, pos, name, text) in enumerate(PACKAGES)]
    spark.createDataFrame(rows, "id bigint, kind string, package string, pos int, path string, document string"
                          ).write.parquet(f"{path}/stored_documents.parquet")
    runs = [(1, "Full", T0, "one"), (2, "Full", T0 + datetime.timedelta(1), "two"), (3, "other", T0, "three")]
    spark.createDataFrame(runs, "id bigint, flavor string, t_created timestamp_ntz, name string").write.parquet(
        f"{path}/test_runs.parquet")
    requests = [(1, "b1", "t1,t2", None, None, False, 60, [1, 9], [(3, ["no worker"])]),
                (2, None, None, "net,retired", "own.iso", False, None, [2], []),
                (3, "b1", "t1", "net", None, True, 10, None, None)]
    spark.createDataFrame(
        [(i, "sle", "16", "Full", "x", build, test, alias, iso, noiso, False, False, None, "A=1" if i == 1 else None,
          priority, T0, ids, failed) for i, build, test, alias, iso, noiso, priority, ids, failed in requests],
        "request_id bigint, distri string, version string, flavor string, arch string, build string, test string, "
        "alias string, iso string, noiso boolean, snapshot boolean, nostartafter boolean, branch string, "
        "params string, priority int, t_requested timestamp_ntz, ids array<bigint>, "
        "failed array<struct<job_id: bigint, error_messages: array<string>>>").write.parquet(
        f"{path}/schedule_log.parquet")
    return path


def test_needle_lookup_reads_one_bucket(spark, folder, tmp_path):
    from runlens.plans import history
    source = str(tmp_path)
    details = [(1, ["a", "a", None]), (2, ["a", "b"]), (3, []), (9, ["a"])]
    spark.createDataFrame([(i, 1, needles) for i, needles in details],
                          "module_id bigint, seconds bigint, needles array<string>").write.parquet(
        f"{source}/module_details.parquet")
    spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "id bigint, job_id bigint").write.parquet(
        f"{source}/run_modules.parquet")
    found = history.jobs_using_needle(spark, source, "a", history.write_needle_index(spark, source))
    assert [r.job_id for r in found.collect()] == [10]
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString()


def test_screenshots_of_modules_without_a_job(spark):
    from runlens.operators.modules import needle_usage
    details = spark.createDataFrame([(1, ["a"]), (2, ["a"]), (5, ["b"])], "module_id bigint, needles array<string>")
    modules = spark.createDataFrame([(1, None, "failed", T0), (2, 7, "passed", T0)],
                                    "id bigint, job_id bigint, result string, t_created timestamp_ntz")
    assert {tuple(r) for r in needle_usage(details, modules).collect()} == {
        ("a", 2, 1, 1, T0, T0), ("b", 0, 0, 0, None, None)}
