"""Scenario and attempt reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import attempts as A
from runlens.sources.tables import CiTables

_SCENARIO_NOT_NULL = ("build IS NOT NULL AND group_id IS NOT NULL AND test IS NOT NULL "
                      "AND arch IS NOT NULL AND flavor IS NOT NULL")


def current_attempts(spark: SparkSession, folder: str,
                     results: tuple[str, ...] | None = ("failed", "incomplete")) -> DataFrame:
    """Current attempt of every scenario, kept when its result is listed."""
    return A.current_attempts(CiTables(spark, folder).test_runs, results)


CURRENT_FAILED_ATTEMPTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY build, group_id, test, arch, flavor
                               ORDER BY id DESC) AS rn
  FROM test_runs WHERE {_SCENARIO_NOT_NULL})
SELECT id, build, group_id, test, arch, flavor, version, machine, state, result, t_created
FROM ranked WHERE rn = 1 AND result IN ('failed', 'incomplete')
"""


def failures_awaiting_review(spark: SparkSession, folder: str) -> DataFrame:
    """Failed current attempts that nobody has commented on yet."""
    t = CiTables(spark, folder)
    return A.failures_awaiting_review(t.test_runs, t.run_comments)


UNREVIEWED_FAILURES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY build, group_id, test, arch, flavor) AS attempts
  FROM test_runs WHERE {_SCENARIO_NOT_NULL}
  WINDOW w AS (PARTITION BY build, group_id, test, arch, flavor ORDER BY id DESC))
SELECT id, build, group_id, test, arch, flavor, result, t_finished, attempts
FROM ranked
WHERE rn = 1 AND state = 'done' AND result IN ('failed', 'incomplete', 'timeout_exceeded')
  AND id NOT IN (SELECT job_id FROM run_comments WHERE regexp_matches(text, '\\S'))
"""


def flaky_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios whose attempts both passed and failed."""
    return A.flaky_scenarios(CiTables(spark, folder).test_runs)


FLAKY_SCENARIOS_SQL = f"""
SELECT build, group_id, test, arch, flavor,
       count(*) FILTER (WHERE state = 'done') AS attempts,
       count(*) FILTER (WHERE state = 'done' AND result = 'passed') AS passed_attempts,
       count(*) FILTER (WHERE state = 'done' AND result = 'failed') AS failed_attempts,
       max(id) AS current_id, arg_max(result, id) AS current_result
FROM test_runs WHERE {_SCENARIO_NOT_NULL}
GROUP BY ALL
HAVING passed_attempts > 0 AND failed_attempts > 0
"""


def group_build_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and build, result counts of current attempts and build rank."""
    t = CiTables(spark, folder)
    return A.group_build_summary(t.test_runs, t.job_groups)


GROUP_BUILD_OVERVIEW_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY build, group_id, test, arch, flavor
                                              ORDER BY id DESC) AS rn
                 FROM test_runs WHERE {_SCENARIO_NOT_NULL}) WHERE rn = 1),
per AS (
  SELECT group_id, build, max(t_created) AS last_created, count(*) AS jobs,
         count(*) FILTER (WHERE result = 'passed') AS passed,
         count(*) FILTER (WHERE result = 'softfailed') AS softfailed,
         count(*) FILTER (WHERE result = 'failed') AS failed,
         count(*) FILTER (WHERE state <> 'done') AS unfinished
  FROM cur GROUP BY group_id, build)
SELECT p.group_id, p.build, g.name AS group_name, last_created, jobs, passed, softfailed,
       failed, unfinished,
       CAST(row_number() OVER (PARTITION BY p.group_id ORDER BY last_created DESC, p.build DESC)
            AS INTEGER) AS build_rank
FROM per p LEFT JOIN job_groups g ON g.id = p.group_id
"""


def regressions_between_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Scenarios that failed right after a build in which they passed."""
    return A.regressions_between_builds(CiTables(spark, folder).test_runs)


BUILD_TO_BUILD_REGRESSIONS_SQL = f"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY build, group_id, test, arch, flavor
                                              ORDER BY id DESC) AS rn
                 FROM test_runs WHERE {_SCENARIO_NOT_NULL}) WHERE rn = 1),
seq AS (
  SELECT group_id, test, arch, flavor, build, id, result,
         lag(result) OVER w AS prev_result, lag(build) OVER w AS previous_build,
         lag(id) OVER w AS previous_job_id
  FROM cur WINDOW w AS (PARTITION BY group_id, test, arch, flavor ORDER BY t_created, id))
SELECT group_id, test, arch, flavor, build, id AS job_id, previous_build, previous_job_id
FROM seq WHERE result = 'failed' AND prev_result = 'passed'
"""


def flaky_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Per script: failures in an attempt judged by the scenario's next attempt."""
    t = CiTables(spark, folder)
    return A.flaky_modules(t.test_runs, t.run_modules)


FLAKY_MODULES_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT left_id, right_id FROM (
    SELECT lag(id) OVER (PARTITION BY build, group_id, test, arch, flavor ORDER BY id) AS left_id,
           id AS right_id
    FROM test_runs WHERE {_SCENARIO_NOT_NULL})
  WHERE left_id < right_id
    AND right_id IN (SELECT id FROM test_runs WHERE state = 'done')),
per_job_script AS (
  SELECT job_id, script, bool_or(result = 'failed') AS failed,
         bool_or(result IN ('passed', 'softfailed')) AS ok
  FROM run_modules WHERE job_id IS NOT NULL AND script IS NOT NULL
  GROUP BY job_id, script),
judged AS (
  SELECT f.script,
         CASE WHEN r.failed THEN 'failed_again' WHEN r.ok THEN 'passed_on_retry'
              ELSE 'not_reached' END AS outcome
  FROM per_job_script f JOIN pairs p ON f.job_id = p.left_id
  LEFT JOIN per_job_script r ON r.job_id = p.right_id AND r.script = f.script
  WHERE f.failed)
SELECT script, count(*) AS retried_failures,
       count(*) FILTER (WHERE outcome = 'passed_on_retry') AS passed_on_retry,
       count(*) FILTER (WHERE outcome = 'failed_again') AS failed_again,
       count(*) FILTER (WHERE outcome = 'not_reached') AS not_reached,
       (count(*) FILTER (WHERE outcome = 'passed_on_retry')) / count(*) AS flake_rate
FROM judged GROUP BY script
"""


def retry_rate_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Per test: scenarios, retried scenarios, extra attempts and retry share."""
    return A.retry_rate_by_test(CiTables(spark, folder).test_runs)


RETRIES_PER_TEST_SQL = f"""
WITH per_scenario AS (
  SELECT build, group_id, test, arch, flavor, count(DISTINCT id) AS attempts
  FROM test_runs WHERE {_SCENARIO_NOT_NULL} AND id IS NOT NULL
  GROUP BY ALL)
SELECT test, count(*) AS scenarios,
       count(*) FILTER (WHERE attempts > 1) AS retried_scenarios,
       sum(attempts - 1)::BIGINT AS extra_attempts,
       (count(*) FILTER (WHERE attempts > 1)) / count(*) AS retry_share
FROM per_scenario GROUP BY test
"""
