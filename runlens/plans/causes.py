"""Reports that help reviewers to find why tests fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import causes
from runlens.sources.tables import CiTables

BROKEN_TESTS = """
WITH judged AS (
  SELECT *, result IN ('failed', 'incomplete', 'timeout_exceeded') AS bad FROM test_runs
  WHERE build IS NOT NULL AND group_id IS NOT NULL AND test IS NOT NULL AND arch IS NOT NULL
    AND flavor IS NOT NULL
  QUALIFY id = max(id) OVER (PARTITION BY build, group_id, test, arch, flavor)),
ordered AS (
  SELECT group_id, test, arch, flavor, id AS bad_id, build AS bad_build, bad, lag(id) OVER line AS good_id,
         lag(build) OVER line AS good_build, lag(bad) OVER line AS bad_before,
         sum(CASE WHEN bad THEN 0 ELSE 1 END) OVER (
           PARTITION BY group_id, test, arch, flavor ORDER BY t_created DESC, id DESC) AS good_since
  FROM judged WHERE bad OR result IN ('passed', 'softfailed')
  WINDOW line AS (PARTITION BY group_id, test, arch, flavor ORDER BY t_created, id)),
broken AS (SELECT * FROM ordered WHERE bad AND NOT bad_before AND good_since = 0)"""


def incident_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance incidents that may have broken tests, with the runs that passed despite them."""
    t = CiTables(spark, folder)
    return causes.incident_suspects(t.test_runs, t.run_settings)


INCIDENT_SUSPECTS_SQL = BROKEN_TESTS + r""",
listed AS (
  SELECT DISTINCT job_id, regexp_replace(item, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g') AS incident
  FROM (SELECT job_id, unnest(string_split(value, ',')) AS item FROM run_settings WHERE key = 'OS_TEST_ISSUES')),
suspects AS (
  SELECT bad_id, incident, count(*) OVER (PARTITION BY bad_id) AS n
  FROM broken b JOIN listed l ON l.job_id = b.bad_id
  WHERE incident != '' AND NOT EXISTS (
    SELECT 1 FROM listed g WHERE g.job_id = b.good_id AND g.incident = l.incident))
SELECT incident, count(*), count(*) FILTER (WHERE n = 1), list_sort(list(bad_id)),
       (SELECT count(*) FROM listed l JOIN test_runs r ON r.id = l.job_id
        WHERE l.incident = s.incident AND r.result IN ('passed', 'softfailed'))
FROM suspects s GROUP BY incident
"""


def regression_setting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Settings that changed between each failing test's last good run and its first bad one."""
    t = CiTables(spark, folder)
    return causes.regression_setting_changes(t.test_runs, t.run_settings)


SETTING_CHANGES_SQL = BROKEN_TESTS + """,
given AS (SELECT job_id, key, max(value) AS value FROM run_settings WHERE key != 'NAME' GROUP BY job_id, key),
keys AS (SELECT DISTINCT b.*, key FROM broken b JOIN given g ON g.job_id IN (b.bad_id, b.good_id))
SELECT k.group_id, k.test, k.arch, k.flavor, k.good_id, k.bad_id, k.key,
       CASE WHEN g.key IS NULL THEN 'added' WHEN b.key IS NULL THEN 'removed' ELSE 'changed' END, g.value, b.value
FROM keys k LEFT JOIN given g ON g.job_id = k.good_id AND g.key = k.key
LEFT JOIN given b ON b.job_id = k.bad_id AND b.key = k.key
WHERE g.key IS NULL OR b.key IS NULL OR (
  g.value IS DISTINCT FROM b.value
  AND replace(g.value, k.good_build, '') IS DISTINCT FROM replace(b.value, k.bad_build, ''))
"""


def similar_failures(spark: SparkSession, folder: str, min_similarity: float = 0.5) -> DataFrame:
    """For every failed run, the earlier failed run whose log messages are most alike."""
    t = CiTables(spark, folder)
    return causes.similar_failures(t.job_logs, t.test_runs, min_similarity)


SIMILAR_FAILURES_SQL = r"""
WITH said AS (
  SELECT DISTINCT job_id, trim(regexp_replace(regexp_replace(regexp_replace(line,
           '^\[[0-9]{4}-[0-9]{2}-[0-9]{2}T[^\]]*\]', ''), '[0-9]+', '#', 'g'), '[\x09-\x0D ]+', ' ', 'g')) AS message
  FROM job_logs WHERE job_id IN (SELECT id FROM test_runs WHERE result = 'failed')),
sizes AS (SELECT job_id, count(*) AS n FROM said WHERE message != '' GROUP BY job_id),
pairs AS (
  SELECT a.job_id, b.job_id AS match_id, count(*) AS shared FROM said a JOIN said b USING (message)
  WHERE message != '' AND b.job_id < a.job_id GROUP BY a.job_id, b.job_id)
SELECT p.job_id, match_id, shared, shared / (a.n + b.n - shared) AS similarity
FROM pairs p JOIN sizes a ON a.job_id = p.job_id JOIN sizes b ON b.job_id = p.match_id
WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY p.job_id ORDER BY similarity DESC, match_id DESC) = 1
"""


def ticket_followup(spark: SparkSession, folder: str) -> DataFrame:
    """For every cited ticket, whether the tests it was blamed for pass again."""
    t = CiTables(spark, folder)
    return causes.ticket_followup(t.run_comments, t.test_runs)


TICKET_FOLLOWUP_SQL = """
WITH cites AS (
  SELECT DISTINCT job_id, unnest(regexp_extract_all(lower(text), '(?:poo|bsc)#[0-9]+')) AS ticket FROM run_comments),
known AS (SELECT *, hash(group_id, test, arch, flavor) AS line FROM test_runs
          WHERE group_id IS NOT NULL AND test IS NOT NULL AND arch IS NOT NULL AND flavor IS NOT NULL),
covered AS (SELECT ticket, line, max(t_created) AS cited_at FROM cites JOIN known ON id = job_id GROUP BY ALL),
verdicts AS (
  SELECT line, id, result IN ('passed', 'softfailed') AS good FROM known
  WHERE result IN ('passed', 'softfailed', 'failed', 'incomplete', 'timeout_exceeded')
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY t_created DESC, id DESC) = 1),
fates AS (
  SELECT c.ticket, cited_at, CASE WHEN good THEN 'recovered'
    WHEN id IN (SELECT job_id FROM cites) AND (id, c.ticket) NOT IN (SELECT (job_id, ticket) FROM cites)
      THEN 'relabelled' ELSE 'unresolved' END AS fate
  FROM covered c LEFT JOIN verdicts v ON v.line = c.line)
SELECT ticket, count(*), count(*) FILTER (WHERE fate = 'recovered'), count(*) FILTER (WHERE fate = 'relabelled'),
       count(*) FILTER (WHERE fate = 'unresolved'), max(cited_at), count(*) FILTER (WHERE fate = 'unresolved') = 0
FROM fates GROUP BY ticket
"""
