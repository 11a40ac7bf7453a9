"""Coverage reports of small templates against rows written by hand."""

import json

import pytest
import yaml
from pyspark.sql import functions as F
from runlens.plans import coverage as plan
from runlens.session import complete_runs

# Made-up templates of two groups.
FIRST = """
scenarios:
  x86_64:
    sle-15-SP6-Nimbus-BYOS-Updates-x86_64:
      - cloud_boot
      - cloud_net: {settings: {QEMURAM: '4096'}}
      - cloud_boot
      - base_install
    sle-15-SP6-CIRRUS-Standard-x86_64:
      - cloud_boot
"""
SECOND = """
scenarios:
  x86_64:
    sle-15-SP6-Nimbus-BYOS-Updates-x86_64:
      - cloud_boot
    sle-15-SP6-Stratus-Basic-x86_64:
      - cloud_disk
"""


@pytest.fixture(scope="module")
def two_groups(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("two_groups"))
    spark.createDataFrame([(1, FIRST), (2, SECOND)], "group_id bigint, template string").write.parquet(
        f"{folder}/group_templates.parquet")
    return folder


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_report(spark, two_groups):
    got = {(r.suite, r.version, r.flavor, r.test, r.arch): r.entries
           for r in plan.coverage_report(spark, two_groups).collect()}
    assert got == {("group-1", "15-SP6", "Nimbus-BYOS", "boot", "x86_64"): 2,
                   ("group-1", "15-SP6", "Nimbus-BYOS", "net", "x86_64"): 1,
                   ("group-1", "15-SP6", "CIRRUS-Standard", "boot", "x86_64"): 1,
                   ("group-2", "15-SP6", "Nimbus-BYOS", "boot", "x86_64"): 1,
                   ("group-2", "15-SP6", "Stratus-Basic", "disk", "x86_64"): 1}


def test_distincts(spark, two_groups):
    assert _rows(plan.coverage_distincts(spark, two_groups)) == {
        ("group-1", "flavor", "Nimbus-BYOS"), ("group-1", "flavor", "CIRRUS-Standard"),
        ("group-1", "test", "boot"), ("group-1", "test", "net"),
        ("group-2", "flavor", "Nimbus-BYOS"), ("group-2", "flavor", "Stratus-Basic"),
        ("group-2", "test", "boot"), ("group-2", "test", "disk")}


def test_matrix_keeps_document_order_and_duplicates(spark, two_groups):
    got = {(r.suite, r.matrix_key): r.tests for r in plan.coverage_matrix(spark, two_groups).collect()}
    assert got == {("group-1", "Nimbus-BYOS-15-SP6-x86_64"): "boot,net,boot",
                   ("group-1", "CIRRUS-Standard-15-SP6-x86_64"): "boot",
                   ("group-2", "Nimbus-BYOS-15-SP6-x86_64"): "boot",
                   ("group-2", "Stratus-Basic-15-SP6-x86_64"): "disk"}


def test_gaps_shared_and_unshared(spark, two_groups):
    pair = ("group-1", "group-2")
    assert _rows(plan.flavor_gaps(spark, two_groups)) == {
        (*pair, "CIRRUS-Standard", "right"), (*pair, "Stratus-Basic", "left")}
    assert _rows(plan.suite_test_gaps(spark, two_groups)) == {(*pair, "net", "right"), (*pair, "disk", "left")}
    assert [(r.test, r.flavors) for r in plan.shared_flavors_by_test(spark, two_groups).collect()] == [
        ("boot", ["Nimbus-BYOS"])]
    assert _rows(plan.unshared_tests(spark, two_groups)) == {(*pair, "net"), (*pair, "disk")}


def test_flavors_by_provider_is_case_sensitive(spark, two_groups):
    got = _rows(plan.flavors_by_provider(spark, two_groups))
    assert ("Nimbus", "Nimbus-BYOS") in got
    assert not any(flavor == "CIRRUS-Standard" for _, flavor in got)


TEMPLATE = """
defaults: {x86_64: {priority: 50}}
scenarios:
  x86_64:
    sle-15-SP5-EC2-BYOS-Updates-x86_64:
      - maint_cloud_proof
      - cloud_boot: {settings: {QEMURAM: '4096', FLAG: no, VER: 0341}}
      - cloud_boot
    sle-micro-5.5-EC2-BYOS-x86_64:
      - cloud_net
    sle-15-SP5-Online-ppc64le:
      - cloud_x
  s390x:
    sle-15-s390x-Server-s390x:
      - cloud_boot
"""


def _one(spark, text):
    return spark.createDataFrame([(7, text), (8, None), (9, "a: [unclosed")],
                                 "group_id bigint, template string")


# Made-up template in which two archs share a list, and entries share options.
SHARED = """
defaults: {x86_64: {machine: 64bit, priority: 50, on: no, build: '0341', day: 2026-01-01, none: ~}}
scenarios:
  aarch64:
    one: &list
    - boot
    - boot: &options {priority: 50, settings: {A: 'yes', B: yes}}
  x86_64:
    one: *list
    two: ["boot", {boot: *options}, {<<: {boot: 5}}, boots]
  s390x: {<<: {three: [boot]}}
"""


def test_chosen_suites_and_pairs(spark, two_groups):
    suites = spark.createDataFrame([("both", 1, "cloud_"), ("both", 2, "cloud_"), ("second", 2, "cloud_")],
                                   "suite string, group_id bigint, marker string")
    pairs = spark.createDataFrame([("both", "second")] * 2, "left_suite string, right_suite string")
    gaps = plan.suite_test_gaps(spark, two_groups, suites, pairs).collect()
    assert [tuple(r) for r in gaps] == [("both", "second", "net", "right")]
    probes = spark.createDataFrame([("both", "CIRRUS-Standard", "boot"), ("second", "CIRRUS-Standard", "boot")],
                                   "suite string, flavor string, test string")
    found = plan.coverage_exists(spark, two_groups, suites, probes).collect()
    assert {r.suite: r.covered for r in found} == {"both": True, "second": False}


def test_templates_are_parsed_once(spark, two_groups):
    plan.coverage_distincts(spark, two_groups).collect()
    runs = complete_runs(spark, "parsed_templates", last="hashes")
    later = plan.unshared_tests(spark, two_groups)
    assert later.count() and complete_runs(spark, "parsed_templates", last="hashes") == runs
    assert "MapInPandas" not in later._jdf.queryExecution().toString()


def test_suites_of_groups_with_gaps_between_ids(spark):
    suites = spark.createDataFrame([("a", 1), ("c", 3), ("d", 9)], "suite string, group_id bigint")
    assert [tuple(r) for r in plan.adjacent_pairs(suites).collect()] == [("a", "c"), ("c", "d")]


def test_rename_plan_writes_new_table(spark, sf001):
    rows = plan.scenario_test_rename(spark, sf001).collect()
    assert rows and not any(r.name == "cloud_boot_smoke" and r.arch_key == "x86_64" for r in rows)


def test_template_scenarios_without_runs(spark, sf001):
    rows = plan.template_scenarios_without_runs(spark, sf001).collect()
    assert rows and all(r.entries >= 1 for r in rows)
