"""Reports on how runs and schedule requests turned out, on module times and on clean-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import logs, modules, outcomes, retention
from runlens.session import run_folder
from runlens.sources.tables import CiTables

BEFORE = "2026-07-01 00:00:00"


def job_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per run for dashboards, written by month of creation to a new run folder."""
    t = CiTables(spark, folder)
    facts = outcomes.job_fact_table(t.test_runs, t.job_groups, t.run_modules, t.run_comments, t.run_settings)
    path = run_folder(spark, "job_fact_table", folder)
    facts.withColumn("month", F.date_format("t_created", "yyyy-MM")).write.partitionBy("month").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).drop("month")


JOB_FACTS_SQL = """
SELECT r.id, r.group_id, r.test, r.build, r.version, r.flavor, r.arch, r.state, r.result, r.t_created,
       g.name AS group_name, p.name AS parent_name,
       date_diff('microsecond', r.t_created, r.t_started) / 1e6 AS wait_seconds,
       date_diff('microsecond', r.t_started, r.t_finished) / 1e6 AS run_seconds,
       CASE WHEN r.build IS NOT NULL AND r.group_id IS NOT NULL AND r.test IS NOT NULL
                 AND r.arch IS NOT NULL AND r.flavor IS NOT NULL
            THEN r.id = max(r.id) OVER (PARTITION BY r.build, r.group_id, r.test, r.arch, r.flavor) END
         AS is_current,
       (SELECT count(*) FROM run_modules m WHERE m.job_id = r.id) AS modules,
       (SELECT count(*) FROM run_modules m WHERE m.job_id = r.id AND m.result = 'failed') AS failed_modules,
       (SELECT count(c.text) FROM run_comments c WHERE c.job_id = r.id) AS comments,
       coalesce((SELECT list_sort(list_distinct(flatten(list(
                   regexp_extract_all(lower(c.text), '(?:poo|bsc)#[0-9]+')))))
                 FROM run_comments c WHERE c.job_id = r.id AND c.text IS NOT NULL), []) AS tickets,
       (SELECT max(s.value) FROM run_settings s WHERE s.job_id = r.id AND s.key = 'PUBLIC_CLOUD_PROVIDER')
         AS provider
FROM test_runs r LEFT JOIN job_groups g ON g.id = r.group_id LEFT JOIN job_groups p ON p.id = g.parent_id
"""


def failing_since(spark: SparkSession, folder: str) -> DataFrame:
    """The builds between which each currently failing test broke."""
    return outcomes.failing_since(CiTables(spark, folder).test_runs)


FAILING_SINCE_SQL = """
WITH judged AS (
  SELECT *, result IN ('failed', 'incomplete', 'timeout_exceeded') AS bad FROM test_runs
  WHERE build IS NOT NULL AND group_id IS NOT NULL AND test IS NOT NULL AND arch IS NOT NULL
    AND flavor IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY build, group_id, test, arch, flavor)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, test, arch, flavor
                               ORDER BY t_created DESC, id DESC) AS back
  FROM judged WHERE bad OR result IN ('passed', 'softfailed')),
ends AS (
  SELECT group_id, test, arch, flavor, coalesce(min(back) FILTER (WHERE NOT bad), count(*) + 1) AS good
  FROM ranked GROUP BY ALL)
SELECT r.group_id, r.test, r.arch, r.flavor, arg_max(build, back) FILTER (WHERE back < good),
       arg_max(id, back) FILTER (WHERE back < good), arg_min(build, back), arg_min(id, back), any_value(good) - 1,
       any_value(build) FILTER (WHERE back = good), any_value(id) FILTER (WHERE back = good)
FROM ranked r JOIN ends e USING (group_id, test, arch, flavor) WHERE good > 1
GROUP BY r.group_id, r.test, r.arch, r.flavor
"""


def schedule_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every schedule request with its created and refused jobs and how they fared."""
    t = CiTables(spark, folder)
    return outcomes.schedule_request_status(t.schedule_log, t.test_runs)


SCHEDULE_STATUS_SQL = """
WITH ends AS (
  SELECT r.id, coalesce(c.state, r.state) AS state, coalesce(c.result, r.result) AS result
  FROM test_runs r LEFT JOIN (
    SELECT * FROM test_runs
    QUALIFY id = max(id) OVER (PARTITION BY build, group_id, test, arch, flavor)) c
  ON c.build = r.build AND c.group_id = r.group_id AND c.test = r.test AND c.arch = r.arch
     AND c.flavor = r.flavor),
created AS (SELECT DISTINCT request_id, unnest(ids) AS job_id FROM schedule_log),
fates AS (
  SELECT request_id, CASE WHEN e.id IS NULL THEN 'missing' WHEN result IN ('passed', 'softfailed') THEN 'passed'
                          WHEN state IN ('done', 'cancelled') THEN 'failed' ELSE 'pending' END AS fate
  FROM created c LEFT JOIN ends e ON e.id = c.job_id WHERE c.job_id IS NOT NULL)
SELECT s.request_id, s.ids IS NOT NULL OR s.failed IS NOT NULL,
       (SELECT count(*) FROM fates f WHERE f.request_id = s.request_id),
       coalesce(len(list_distinct(list_transform(failed, lambda x: x.job_id))), 0),
       coalesce(list_sort(list_distinct(flatten(list_transform(failed, lambda x: coalesce(x.error_messages, []))))), []),
       (SELECT count(*) FROM fates f WHERE f.request_id = s.request_id AND fate = 'passed'),
       (SELECT count(*) FROM fates f WHERE f.request_id = s.request_id AND fate = 'failed'),
       (SELECT count(*) FROM fates f WHERE f.request_id = s.request_id AND fate = 'pending'),
       (SELECT count(*) FROM fates f WHERE f.request_id = s.request_id AND fate = 'missing')
FROM schedule_log s
"""


def slow_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Per test, the share of its run time that each test file takes."""
    t = CiTables(spark, folder)
    return modules.slow_modules(t.module_details, t.run_modules, t.test_runs)


SLOW_MODULES_SQL = """
WITH sums AS (
  SELECT test, script, count(*) AS modules, count(DISTINCT m.job_id) AS jobs, sum(seconds) AS total,
         avg(seconds) AS mean, max(seconds) AS longest
  FROM module_details d JOIN run_modules m ON m.id = d.module_id JOIN test_runs r ON r.id = m.job_id
  WHERE seconds >= 0 GROUP BY test, script)
SELECT test, script, modules, jobs, total, mean, longest,
       total / nullif(sum(total) OVER (PARTITION BY test), 0),
       row_number() OVER (PARTITION BY test ORDER BY total DESC, script)
FROM sums
"""


def needle_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per expected-screenshot file, who uses it and when it last passed."""
    t = CiTables(spark, folder)
    return modules.needle_usage(t.module_details, t.run_modules)


NEEDLE_USAGE_SQL = """
WITH used AS (SELECT DISTINCT module_id, unnest(needles) AS filename FROM module_details)
SELECT filename, count(m.id), count(DISTINCT m.job_id), count(*) FILTER (WHERE m.result = 'failed'),
       max(m.t_created), max(m.t_created) FILTER (WHERE m.result = 'passed')
FROM used u LEFT JOIN run_modules m ON m.id = u.module_id WHERE filename IS NOT NULL GROUP BY filename
"""


def log_failure_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Log messages without times and numbers, with the failed and other runs that have them."""
    t = CiTables(spark, folder)
    return logs.failure_signatures(t.job_logs, t.test_runs)


LOG_SIGNATURES_SQL = r"""
WITH signed AS (
  SELECT job_id, trim(regexp_replace(regexp_replace(regexp_replace(line,
           '^\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[^\]]*\]', ''), '[0-9]+', '#', 'g'),
           '[\x09-\x0D ]+', ' ', 'g')) AS signature
  FROM job_logs)
SELECT signature, count(*), count(DISTINCT job_id),
       count(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT id FROM test_runs WHERE result = 'failed')),
       count(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT id FROM test_runs WHERE result = 'failed'))
         / count(DISTINCT job_id)
FROM signed WHERE signature != '' GROUP BY signature
"""


def job_retention_plan(spark: SparkSession, folder: str, before: str = BEFORE) -> DataFrame:
    """Runs old enough to delete, with the rows that each would take along."""
    t = CiTables(spark, folder)
    return retention.job_retention_plan(
        t.test_runs, t.job_groups, t.group_comments,
        {"modules": t.run_modules, "settings": t.run_settings, "comments": t.run_comments,
         "log_lines": t.job_logs}, before)


RETENTION_PLAN_SQL = rf"""
SELECT r.id, r.group_id, r.build, r.t_created,
       (SELECT count(*) FROM run_modules d WHERE d.job_id = r.id),
       (SELECT count(*) FROM run_settings d WHERE d.job_id = r.id),
       (SELECT count(*) FROM run_comments d WHERE d.job_id = r.id),
       (SELECT count(*) FROM job_logs d WHERE d.job_id = r.id)
FROM test_runs r LEFT JOIN job_groups g ON g.id = r.group_id
WHERE r.t_created < TIMESTAMP '{BEFORE}' AND NOT EXISTS (
  SELECT 1 FROM group_comments c
  WHERE ((c.scope = 'group' AND c.group_id = r.group_id) OR (c.scope = 'parent' AND c.group_id = g.parent_id))
    AND regexp_matches(c.text, 'tag:' || regexp_escape(r.build) || ':important:[A-Za-z0-9_]'))
"""


def asset_cleanup_plan(spark: SparkSession, folder: str, before: str = BEFORE) -> DataFrame:
    """Stored images that no run has used of late."""
    t = CiTables(spark, folder)
    return retention.asset_cleanup_plan(t.asset_inventories, t.run_settings, t.test_runs, before)


ASSET_CLEANUP_SQL = rf"""
WITH uses AS (
  SELECT DISTINCT CASE key WHEN 'HDD_1' THEN 'hdd' ELSE 'iso' END AS asset_type,
         regexp_replace(value, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g') AS name, r.id, r.t_created
  FROM run_settings s JOIN test_runs r ON r.id = s.job_id WHERE key IN ('HDD_1', 'ISO')),
stored AS (
  SELECT asset_type, name, max(size_bytes) AS size_bytes, max(t_added) AS added FROM asset_inventories
  WHERE place = 'local' AND asset_type IN ('hdd', 'iso') GROUP BY asset_type, name)
SELECT i.asset_type, i.name, any_value(size_bytes), count(u.id), max(u.t_created),
       (i.asset_type, i.name) IN (SELECT (asset_type, name) FROM asset_inventories WHERE place = 'source')
FROM stored i LEFT JOIN uses u ON u.asset_type = i.asset_type AND u.name = i.name
WHERE added < TIMESTAMP '{BEFORE}' GROUP BY i.asset_type, i.name
HAVING coalesce(max(u.t_created) < TIMESTAMP '{BEFORE}', true)
"""
