"""Job-history reports over test runs, modules, settings, comments and audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import history as H
from runlens.operators.modules import needle_bucket, needle_index
from runlens.session import run_folder
from runlens.sources.tables import CiTables

BUILD = "0100"
SCRIPT = "tests/console/firewalld.pm"
AFTER = "2026-03-01"


def failing_modules(spark: SparkSession, folder: str, build: str = BUILD) -> DataFrame:
    """Which test modules fail most in a build (failed modules of failed jobs)."""
    t = CiTables(spark, folder)
    return H.failing_modules(t.test_runs, t.run_modules, build)


FAILED_MODULES_PER_SCRIPT_SQL = f"""
SELECT script, count(*) AS failures
FROM run_modules
WHERE result = 'failed'
  AND job_id IN (SELECT id FROM test_runs WHERE build = '{BUILD}' AND result = 'failed')
GROUP BY script
ORDER BY failures DESC, script
"""


def select_jobs(spark: SparkSession, folder: str, equals: dict | None = None,
                where: str | None = "t_finished < t_started OR t_started IS NULL") -> DataFrame:
    """Jobs matching column equalities and an extra predicate (default: done
    x86_64 jobs that never started or finished before they started)."""
    if equals is None:
        equals = {"arch": "x86_64", "state": "done"}
    return H.select_jobs(CiTables(spark, folder).test_runs, where, equals)


X86_DONE_JOBS_WITH_CLOCK_SKEW_SQL = """
SELECT * FROM test_runs
WHERE arch = 'x86_64' AND state = 'done'
  AND (t_finished < t_started OR t_started IS NULL)
"""


def recent_runs(spark: SparkSession, folder: str, test: str = "cloud_boot_smoke",
                as_of: str = "2026-12-01", days: int = 30) -> DataFrame:
    """A test's runs created after midnight ``days`` days before ``as_of``."""
    return H.recent_runs(CiTables(spark, folder).test_runs, test, as_of, days)


RECENT_CLOUD_BOOT_RUNS_SQL = """
SELECT id, t_started, t_finished, result, state FROM test_runs
WHERE test = 'cloud_boot_smoke' AND t_created > DATE '2026-12-01' - INTERVAL 30 DAY
ORDER BY id, t_started
"""


def search_audit_events(spark: SparkSession, folder: str, event: str = "job_restart",
                        after: str = AFTER, pattern: str = '%"auto": 0%') -> DataFrame:
    """Audit events of one type after a date whose payload is LIKE a pattern."""
    return H.search_audit_events(CiTables(spark, folder).audit_events, event, after, pattern)


MANUAL_RESTARTS_SQL = f"""
SELECT id, user_id, event_data, t_created FROM audit_events
WHERE event = 'job_restart' AND t_created > TIMESTAMP '{AFTER}'
  AND event_data LIKE '%"auto": 0%'
ORDER BY t_created DESC
"""


def child_groups(spark: SparkSession, folder: str,
                 parent_ids: tuple[int, ...] = (1, 2, 3, 2)) -> DataFrame:
    """Direct children of the given parent groups."""
    return H.child_groups(CiTables(spark, folder).job_groups, parent_ids)


CHILDREN_OF_TOP_GROUPS_SQL = """
SELECT id, name FROM job_groups WHERE parent_id IN (1, 2, 3) ORDER BY id
"""


def jobs_with_setting(spark: SparkSession, folder: str, key: str = "PUBLIC_CLOUD_PROVIDER",
                      value: str = "NIMBUS") -> DataFrame:
    """Coordinates of the jobs carrying one setting value."""
    t = CiTables(spark, folder)
    return H.jobs_with_setting(t.test_runs, t.run_settings, key, value)


NIMBUS_JOBS_SQL = """
SELECT id, test, distri, version, flavor, arch, build, machine FROM test_runs
WHERE id IN (SELECT job_id FROM run_settings
             WHERE key = 'PUBLIC_CLOUD_PROVIDER' AND value = 'NIMBUS')
ORDER BY distri
"""


BOOT_SCRIPT = "tests/boot/boot_system.pm"
BOOT_AFTER = "2026-01-05"


def jobs_running_module(spark: SparkSession, folder: str, script: str = BOOT_SCRIPT,
                        after: str = BOOT_AFTER, build: str = BUILD) -> DataFrame:
    """A build's jobs that ran a script after a date, with their worker."""
    t = CiTables(spark, folder)
    return H.jobs_running_module(t.test_runs, t.run_modules, script, after, build)


BUILD_JOBS_RUNNING_SCRIPT_SQL = f"""
SELECT id, test, distri, version, flavor, arch, build, machine, assigned_worker_id
FROM test_runs
WHERE build = '{BUILD}'
  AND id IN (SELECT job_id FROM run_modules
             WHERE script = '{BOOT_SCRIPT}' AND t_created > TIMESTAMP '{BOOT_AFTER}')
"""


def jobs_failing_module(spark: SparkSession, folder: str, script: str = SCRIPT) -> DataFrame:
    """Jobs in which a script failed."""
    t = CiTables(spark, folder)
    return H.jobs_failing_module(t.test_runs, t.run_modules, script)


JOBS_WHERE_SCRIPT_FAILED_SQL = f"""
SELECT id, result, test, distri, version, flavor, arch, build, machine FROM test_runs
WHERE id IN (SELECT job_id FROM run_modules WHERE script = '{SCRIPT}' AND result = 'failed')
"""


def cascade_preview(spark: SparkSession, folder: str, test: str = "cloud_boot_smoke",
                    flavor: str = "Nimbus-BYOS-Updates") -> DataFrame:
    """Module rows a deletion of one test and flavor would take along."""
    t = CiTables(spark, folder)
    return H.cascade_preview(t.test_runs, t.run_modules, test, flavor)


MODULES_OF_DELETED_JOBS_SQL = """
SELECT * FROM run_modules
WHERE job_id IN (SELECT id FROM test_runs
                 WHERE test = 'cloud_boot_smoke' AND flavor = 'Nimbus-BYOS-Updates')
"""


def groups_running_module(spark: SparkSession, folder: str, script: str = SCRIPT,
                          after: str = AFTER) -> DataFrame:
    """Groups with a job that ran a script after a date."""
    t = CiTables(spark, folder)
    return H.groups_running_module(t.job_groups, t.test_runs, t.run_modules, script, after)


GROUPS_RUNNING_SCRIPT_SQL = f"""
SELECT id, name FROM job_groups
WHERE id IN (SELECT group_id FROM test_runs
             WHERE id IN (SELECT job_id FROM run_modules
                          WHERE script = '{SCRIPT}' AND t_created > TIMESTAMP '{AFTER}'))
"""


def user_audit_events(spark: SparkSession, folder: str, nickname: str = "ci-robot",
                      event: str = "job_restart", after: str = AFTER) -> DataFrame:
    """One user's events of one type after a date."""
    t = CiTables(spark, folder)
    return H.user_audit_events(t.audit_events, t.accounts, nickname, event, after)


ROBOT_RESTARTS_SQL = f"""
SELECT id, event_data FROM audit_events
WHERE event = 'job_restart' AND t_created > TIMESTAMP '{AFTER}'
  AND user_id IN (SELECT id FROM accounts WHERE nickname = 'ci-robot')
"""


def module_bug_comments(spark: SparkSession, folder: str, name: str = "boot_system",
                        after: str = AFTER, pattern: str = "%poo%") -> DataFrame:
    """Distinct ticket-like comments on jobs where a module failed after a date."""
    t = CiTables(spark, folder)
    return H.module_bug_comments(t.run_comments, t.run_modules, name, after, pattern)


BOOT_FAILURE_TICKET_COMMENTS_SQL = f"""
SELECT DISTINCT text FROM run_comments
WHERE text LIKE '%poo%'
  AND job_id IN (SELECT job_id FROM run_modules
                 WHERE name = 'boot_system' AND result = 'failed'
                   AND t_created > TIMESTAMP '{AFTER}')
"""


def first_run_per_test(spark: SparkSession, folder: str, script: str = SCRIPT,
                       after: str = AFTER) -> DataFrame:
    """Tests that ran a script, each result they had, and their first such job."""
    t = CiTables(spark, folder)
    return H.first_run_per_test(t.test_runs, t.run_modules, script, after)


FIRST_JOB_PER_TEST_SQL = f"""
WITH jobs AS (
  SELECT id, test, result, t_created FROM test_runs
  WHERE id IN (SELECT job_id FROM run_modules
               WHERE script = '{SCRIPT}' AND t_created > TIMESTAMP '{AFTER}'))
SELECT DISTINCT test, result,
       first_value(id) OVER (PARTITION BY test ORDER BY t_created, id) AS first_id
FROM jobs
"""


def comment_frequency(spark: SparkSession, folder: str, build: str = BUILD) -> DataFrame:
    """How often each comment text occurs on a build's jobs."""
    t = CiTables(spark, folder)
    return H.comment_frequency(t.run_comments, t.test_runs, build)


COMMENT_COUNTS_OF_BUILD_SQL = f"""
SELECT text, count(text) AS count FROM run_comments
WHERE job_id IN (SELECT id FROM test_runs WHERE build = '{BUILD}')
GROUP BY text ORDER BY count DESC
"""


def daily_jobs_by_setting(spark: SparkSession, folder: str, key: str = "PUBLIC_CLOUD_PROVIDER",
                          values: tuple[str, ...] = ("NIMBUS", "CIRRUS", "NIMBUS"),
                          since: str = "2026-06-01") -> DataFrame:
    """Per creation day, matches of a setting key with listed values."""
    t = CiTables(spark, folder)
    return H.daily_jobs_by_setting(t.test_runs, t.run_settings, key, values, since)


DAILY_CLOUD_PROVIDER_MATCHES_SQL = """
SELECT CAST(j.t_created AS DATE) AS day, count(*) AS jobs
FROM test_runs j JOIN run_settings s ON s.job_id = j.id
WHERE s.key = 'PUBLIC_CLOUD_PROVIDER' AND s.value IN ('NIMBUS', 'CIRRUS')
  AND j.t_created >= TIMESTAMP '2026-06-01'
GROUP BY 1 ORDER BY 1
"""


def write_needle_index(spark: SparkSession, folder: str, buckets: int = 64) -> str:
    """Writes which jobs used which expected screenshot, in buckets of file names; returns the path."""
    t = CiTables(spark, folder)
    path = run_folder(spark, "needle_index", folder)
    (needle_index(t.module_details, t.run_modules, buckets).repartitionByRange("bucket", "job_id")
     .write.partitionBy("bucket").parquet(path))
    return path


def jobs_using_needle(spark: SparkSession, folder: str, filename: str = "boot_system-screen-20250101.json",
                      index: str | None = None, buckets: int = 64) -> DataFrame:
    """Jobs whose modules used an expected screenshot.

    Reads one bucket of ``index``, as written by :func:`write_needle_index`
    with that number of ``buckets``; without one it writes the index first.
    """
    links = spark.read.schema("filename string, job_id bigint, bucket int").parquet(
        index or write_needle_index(spark, folder, buckets))
    own = spark.range(1).select(needle_bucket(F.lit(filename), buckets)).first()[0]
    return links.where((F.col("bucket") == own) & (F.col("filename") == filename)).select("job_id")


JOBS_USING_BOOT_SCREENSHOT_SQL = """
SELECT DISTINCT job_id FROM run_modules WHERE id IN (
  SELECT module_id FROM module_details WHERE list_contains(needles, 'boot_system-screen-20250101.json'))
"""
