"""Coverage reports over the job groups' scenario templates.

By default every group with a template is its own suite (``group-<id>``)
with the marker ``cloud_``; suites are compared with the suite of the next
group id, and probes are the (flavor, test) pairs that the group actually
ran, so ``coverage_exists`` answers "is what we run listed in the template?".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.operators import coverage as C
from runlens.session import complete_runs, run_folder, written
from runlens.sources.tables import CiTables
from runlens.sources.templates import SCENARIO_SCHEMA, read_scenario_templates, rename_scenario_test

MARKER = "cloud_"
PROVIDERS = ("Nimbus", "Cirrus", "Stratus")


def default_suites(templates: DataFrame, marker: str = MARKER) -> DataFrame:
    """One suite per group with a template."""
    return (templates.where(F.col("template").isNotNull())
            .select(F.concat(F.lit("group-"), F.col("group_id").cast("string")).alias("suite"),
                    "group_id", F.lit(1).alias("group_pos"), F.lit(marker).alias("marker")))


def adjacent_pairs(suites: DataFrame) -> DataFrame:
    """Each suite paired with the suite of the next greater group id."""
    order = Window.orderBy("group_id", "suite")  # one row for each group
    return (suites.select(F.col("suite").alias("left_suite"), F.lead("suite").over(order).alias("right_suite"))
            .where(F.col("right_suite").isNotNull()))


def run_probes(runs: DataFrame, suites: DataFrame) -> DataFrame:
    """(suite, flavor, test) of every run of a suite's group whose test has the marker."""
    s = suites.select("suite", F.col("group_id").alias("sg"), "marker")
    return (runs.join(s, runs["group_id"] == s["sg"])
            .where(F.col("test").contains(F.col("marker")) & F.col("flavor").isNotNull())
            .select("suite",
                    F.regexp_replace("flavor", r"-Updates\z", "").alias("flavor"),
                    F.expr("substring(test, instr(test, marker) + length(marker))").alias("test"))
            .distinct())


def scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of all scenario templates (see ``read_scenario_templates``).

    Parsed templates are kept by the hash of their text, so each text is
    parsed once, however many reports read it.
    """
    templates = CiTables(spark, folder).group_templates.where(F.col("template").isNotNull()).select(
        "group_id", F.xxhash64("template").alias("hash"), "template")
    runs = complete_runs(spark, "parsed_templates", last="hashes")
    parsed = spark.read.schema("hash bigint").parquet(*[f"{run}/hashes" for run in runs]) if runs else None
    new = templates.join(parsed, "hash", "left_anti") if runs else templates
    if not runs or not new.isEmpty():
        run = run_folder(spark, "parsed_templates")
        new = new.select(F.col("hash").alias("group_id"), "template").dropDuplicates(["group_id"])
        read_scenario_templates(new).write.parquet(f"{run}/entries")
        new.select(F.col("group_id").alias("hash")).write.parquet(f"{run}/hashes")
        runs = complete_runs(spark, "parsed_templates", last="hashes")
    entries = spark.read.schema(SCENARIO_SCHEMA).parquet(*[f"{run}/entries" for run in runs]).distinct()
    return (templates.select("group_id", "hash").join(entries.withColumnRenamed("group_id", "hash"), "hash")
            .drop("hash"))


def _entries(spark: SparkSession, folder: str, suites: DataFrame | None = None):
    t = CiTables(spark, folder)
    suites = default_suites(t.group_templates) if suites is None else suites
    return C.coverage_entries(scenarios(spark, folder), suites), suites, t


def coverage_report(spark: SparkSession, folder: str,
                    suites: DataFrame | None = None) -> DataFrame:
    """Coverage rows per suite; writes the rows and quarantines malformed products.

    Here and below, ``suites`` has ``suite, group_id, marker``; by default
    every group with a template is a suite of its own.
    """
    entries, suites, _ = _entries(spark, folder, suites)
    base = run_folder(spark, "coverage_report", folder)
    entries.write.parquet(base + "/entries")
    C.product_rejects(scenarios(spark, folder), suites).write.parquet(base + "/rejects")
    return C.coverage_report(spark.read.parquet(base + "/entries"))


def coverage_distincts(spark: SparkSession, folder: str, suites: DataFrame | None = None) -> DataFrame:
    """Distinct flavors and tests of each suite."""
    return C.coverage_distincts(_entries(spark, folder, suites)[0])


def coverage_exists(spark: SparkSession, folder: str, suites: DataFrame | None = None,
                    probes: DataFrame | None = None) -> DataFrame:
    """Whether each suite covers the flavors and tests of ``probes`` (``suite, flavor, test``);
    by default those that its group ran."""
    entries, suites, t = _entries(spark, folder, suites)
    return C.coverage_exists(entries, run_probes(t.test_runs, suites) if probes is None else probes)


def coverage_matrix(spark: SparkSession, folder: str, sep: str = ",",
                    suites: DataFrame | None = None) -> DataFrame:
    """Tests per suite and flavor-version-arch key, in template order."""
    return C.coverage_matrix(_entries(spark, folder, suites)[0], sep)


def flavors_by_provider(spark: SparkSession, folder: str, providers: Iterable[str] = PROVIDERS,
                        suites: DataFrame | None = None) -> DataFrame:
    """Distinct flavors containing each cloud provider token."""
    return C.flavors_by_provider(_entries(spark, folder, suites)[0], providers)


def _compared(spark: SparkSession, folder: str, suites: DataFrame | None, pairs: DataFrame | None):
    entries, suites, _ = _entries(spark, folder, suites)
    return entries, adjacent_pairs(suites) if pairs is None else pairs


def flavor_gaps(spark: SparkSession, folder: str, suites: DataFrame | None = None,
                pairs: DataFrame | None = None) -> DataFrame:
    """Flavors in only one suite of each pair.

    Here and below, ``pairs`` has ``left_suite, right_suite``; by default
    each suite is compared with that of the next group.
    """
    return C.flavor_gaps(*_compared(spark, folder, suites, pairs))


def suite_test_gaps(spark: SparkSession, folder: str, suites: DataFrame | None = None,
                    pairs: DataFrame | None = None) -> DataFrame:
    """Tests in only one suite of each pair."""
    return C.suite_test_gaps(*_compared(spark, folder, suites, pairs))


def shared_flavors_by_test(spark: SparkSession, folder: str, suites: DataFrame | None = None,
                           pairs: DataFrame | None = None) -> DataFrame:
    """Per pair and test, the flavors both suites run it on."""
    return C.shared_flavors_by_test(*_compared(spark, folder, suites, pairs))


def unshared_tests(spark: SparkSession, folder: str, suites: DataFrame | None = None,
                   pairs: DataFrame | None = None) -> DataFrame:
    """Per pair, tests with no flavor shared by both suites."""
    return C.unshared_tests(*_compared(spark, folder, suites, pairs))


def template_scenarios_without_runs(spark: SparkSession, folder: str,
                                    builds: DataFrame | None = None) -> DataFrame:
    """Scenarios a group's template lists but its latest build never ran."""
    from runlens.operators.attempts import latest_build_per_group
    t = CiTables(spark, folder)
    builds = latest_build_per_group(t.test_runs) if builds is None else builds
    return C.template_scenarios_without_runs(scenarios(spark, folder),
                                             t.test_runs, builds)


def scenario_test_rename(spark: SparkSession, folder: str, old: str = "cloud_boot_smoke",
                         new: str = "cloud_boot_basic", arch: str = "x86_64") -> DataFrame:
    """Rename a test under one arch in every template; returns all entries.

    One YAML document per edited group goes to a new table; the source
    templates are untouched.
    """
    templates = written(rename_scenario_test(CiTables(spark, folder).group_templates, old, new, arch),
                        "renamed-templates")
    (templates.where("renamed").drop("renamed")
     .write.parquet(run_folder(spark, "scenario_test_rename", folder) + "/templates"))
    rows = read_scenario_templates(templates)
    return (rows.where(F.col("error").isNull())
            .select("group_id", "arch_key", "product", "pos", "name", "options_json"))
