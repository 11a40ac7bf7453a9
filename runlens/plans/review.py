"""Failure review reports: failed modules, tickets, forced results, audit activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import review as R
from runlens.sources.tables import CiTables


def first_failed_module(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest failed module of every failed run."""
    t = CiTables(spark, folder)
    return R.first_failed_module(t.test_runs, t.run_modules)


FIRST_FAILED_MODULE_SQL = """
WITH fm AS (
  SELECT job_id, min(id) AS module_id, count(*) AS failed_modules
  FROM run_modules WHERE result = 'failed' GROUP BY job_id)
SELECT j.id AS job_id, fm.module_id, m.name, m.script,
       coalesce(fm.failed_modules, 0) AS failed_modules
FROM test_runs j LEFT JOIN fm ON fm.job_id = j.id LEFT JOIN run_modules m ON m.id = fm.module_id
WHERE j.result = 'failed'
"""


def module_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly module runs, failures and failure rate per script."""
    return R.module_failure_trend(CiTables(spark, folder).run_modules)


WEEKLY_SCRIPT_FAILURES_SQL = """
SELECT script, CAST(date_trunc('week', t_created) AS DATE) AS week, count(*) AS runs,
       count(*) FILTER (WHERE result = 'failed') AS failures,
       (count(*) FILTER (WHERE result = 'failed')) / count(*) AS failure_rate
FROM run_modules GROUP BY 1, 2
"""


def ticket_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket reference: citing comments, jobs, their creation span and builds."""
    t = CiTables(spark, folder)
    return R.ticket_mentions(t.run_comments, t.test_runs)


TICKET_CITATIONS_SQL = """
WITH refs AS (
  SELECT DISTINCT c.id, c.job_id, lower(r) AS ticket
  FROM run_comments c, unnest(regexp_extract_all(c.text, '(?i)((?:poo|bsc)#[0-9]+)', 1)) AS u(r))
SELECT ticket, count(*) AS comments, count(DISTINCT refs.job_id) AS jobs,
       min(j.t_created) AS first_created, max(j.t_created) AS last_created,
       count(DISTINCT j.build) AS builds
FROM refs LEFT JOIN test_runs j ON j.id = refs.job_id
GROUP BY ticket
"""


def forced_results(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose review comments force another result."""
    t = CiTables(spark, folder)
    return R.forced_results(t.run_comments, t.test_runs)


FORCED_RESULT_LABELS_SQL = r"""
WITH lab AS (
  SELECT job_id, id,
         regexp_extract(text, 'label:force_result:([a-z_]+)(?::([^\s]*))?', 1) AS forced,
         nullif(regexp_extract(text, 'label:force_result:([a-z_]+)(?::([^\s]*))?', 2), '') AS ticket
  FROM run_comments WHERE regexp_matches(text, 'label:force_result:([a-z_]+)')),
newest AS (SELECT job_id, max(id) AS comment_id FROM lab GROUP BY job_id)
SELECT n.job_id, n.comment_id, l.forced AS forced_result, l.ticket, j.result AS run_result
FROM newest n JOIN lab l ON l.id = n.comment_id LEFT JOIN test_runs j ON j.id = n.job_id
"""


def build_failure_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and build: failures, the most failing script, cited tickets."""
    t = CiTables(spark, folder)
    return R.build_failure_digest(t.test_runs, t.run_modules, t.run_comments)


BUILD_FAILURE_DIGEST_SQL = """
WITH counts AS (
  SELECT group_id, build, count(*) AS jobs, count(*) FILTER (WHERE result = 'failed') AS failed_jobs
  FROM test_runs GROUP BY group_id, build),
per_script AS (
  SELECT j.group_id, j.build, m.script, count(*) AS n
  FROM run_modules m JOIN test_runs j ON j.id = m.job_id
  WHERE m.result = 'failed' AND j.result = 'failed' GROUP BY 1, 2, 3),
top AS (
  SELECT group_id, build, script AS top_script, n AS top_script_failures FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, build ORDER BY n DESC, script) AS rn
    FROM per_script) WHERE rn = 1),
refs AS (
  SELECT DISTINCT c.job_id, lower(r) AS ticket
  FROM run_comments c, unnest(regexp_extract_all(c.text, '(?i)((?:poo|bsc)#[0-9]+)', 1)) AS u(r)),
tickets AS (
  SELECT j.group_id, j.build, list_sort(list(DISTINCT ticket)) AS tickets
  FROM refs JOIN test_runs j ON j.id = refs.job_id GROUP BY 1, 2)
SELECT c.group_id, c.build, jobs, failed_jobs, top_script,
       coalesce(top_script_failures, 0) AS top_script_failures,
       coalesce(tickets, []) AS tickets
FROM counts c
LEFT JOIN top t ON t.group_id IS NOT DISTINCT FROM c.group_id AND t.build = c.build
LEFT JOIN tickets k ON k.group_id IS NOT DISTINCT FROM c.group_id AND k.build = c.build
"""


def audit_activity_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and event type: count, first and last time, nickname."""
    t = CiTables(spark, folder)
    return R.audit_activity_by_user(t.audit_events, t.accounts)


AUDIT_ACTIVITY_SQL = """
SELECT a.user_id, a.event, u.nickname, count(*) AS events,
       min(a.t_created) AS first_at, max(a.t_created) AS last_at
FROM audit_events a LEFT JOIN accounts u ON u.id = a.user_id
GROUP BY a.user_id, a.event, u.nickname
"""


def failure_ticket_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """A ticket to look at for each failed job nobody has commented on yet."""
    t = CiTables(spark, folder)
    return R.ticket_suggestions(t.test_runs, t.run_modules, t.run_comments)
