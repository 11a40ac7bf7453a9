"""Reports over job settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import settings as S
from runlens.operators.attempts import previous_attempts
from runlens.session import run_folder
from runlens.sources.tables import CiTables

BASE_URL = "https://ci.example.org"
_WS_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def hdd_image_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate of done jobs per booted HDD_1 image."""
    t = CiTables(spark, folder)
    return S.hdd_image_failure_rates(t.run_settings, t.test_runs)


HDD_IMAGE_FAILURE_RATES_SQL = f"""
WITH img AS (
  SELECT DISTINCT job_id, {_WS_TRIM.format('value')} AS hdd_1
  FROM run_settings WHERE key = 'HDD_1' AND value IS NOT NULL)
SELECT hdd_1, count(*) AS jobs, count(*) FILTER (WHERE j.result = 'failed') AS failed,
       (count(*) FILTER (WHERE j.result = 'failed')) / count(*) AS failure_rate
FROM img JOIN test_runs j ON j.id = img.job_id
WHERE j.state = 'done' AND length(hdd_1) > 0
GROUP BY hdd_1
"""


def incident_job_results(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs, finished and failed jobs and latest job per maintenance incident."""
    t = CiTables(spark, folder)
    return S.incident_job_results(t.run_settings, t.test_runs)


INCIDENT_RESULTS_SQL = f"""
WITH items AS (
  SELECT DISTINCT s.job_id, {_WS_TRIM.format('u.item')} AS incident
  FROM run_settings s, unnest(string_split(s.value, ',')) AS u(item)
  WHERE s.key = 'OS_TEST_ISSUES' AND s.value IS NOT NULL)
SELECT incident, count(*) AS jobs, count(*) FILTER (WHERE j.state = 'done') AS done_jobs,
       count(*) FILTER (WHERE j.result = 'failed') AS failed_jobs, max(j.id) AS last_job_id
FROM items JOIN test_runs j ON j.id = items.job_id
WHERE length(incident) > 0
GROUP BY incident
"""


def asset_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Every image named in image settings, its kind and run count."""
    return S.asset_kinds(CiTables(spark, folder).run_settings)


ASSET_KINDS_SQL = f"""
WITH a AS (
  SELECT job_id, {_WS_TRIM.format('value')} AS asset FROM run_settings
  WHERE upper({_WS_TRIM.format('key')}) IN ('HDD_1', 'ISO', 'PUBLISH_HDD_1'))
SELECT asset,
       CASE WHEN suffix(asset, 'iso') THEN 'iso' WHEN suffix(asset, 'qcow2') THEN 'hdd'
            ELSE 'unsupported' END AS kind,
       count(DISTINCT job_id) AS runs
FROM a WHERE length(asset) > 0 GROUP BY asset
"""


def job_asset_urls(spark: SparkSession, folder: str, base_url: str = BASE_URL) -> DataFrame:
    """Each job's hdd and iso image with download URL; downloads nothing."""
    return S.job_asset_urls(CiTables(spark, folder).run_settings, base_url)


JOB_ASSET_URLS_SQL = f"""
WITH a AS (
  SELECT job_id, CASE WHEN key = 'HDD_1' THEN 'hdd' ELSE 'iso' END AS asset_type,
         max(value) AS filename
  FROM run_settings WHERE key IN ('HDD_1', 'ISO') GROUP BY 1, 2)
SELECT job_id, asset_type, filename,
       '{BASE_URL}/assets/' || asset_type || '/' || filename AS url,
       CASE WHEN suffix(filename, 'iso') THEN 'iso' WHEN suffix(filename, 'qcow2') THEN 'hdd'
            ELSE 'unsupported' END AS kind_by_name
FROM a WHERE length(filename) > 0
"""


def settings_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose coordinate settings are missing or disagree; written as a table."""
    t = CiTables(spark, folder)
    report = S.settings_consistency_check(t.test_runs, t.run_settings)
    out = run_folder(spark, "settings_consistency_check", folder) + "/report"
    report.write.parquet(out)
    return spark.read.parquet(out)


SETTINGS_MISMATCHES_SQL = """
WITH expected AS (
  SELECT id AS job_id, k.key, k.column_value
  FROM test_runs, unnest([{'key': 'TEST', 'column_value': test}, {'key': 'ARCH', 'column_value': arch},
                          {'key': 'FLAVOR', 'column_value': flavor}, {'key': 'VERSION', 'column_value': version},
                          {'key': 'DISTRI', 'column_value': distri}, {'key': 'BUILD', 'column_value': build},
                          {'key': 'MACHINE', 'column_value': machine}]) AS u(k)),
per AS (
  SELECT e.job_id, e.key, e.column_value, count(s.job_id) AS n,
         count(*) FILTER (WHERE s.job_id IS NOT NULL AND s.value IS DISTINCT FROM e.column_value) AS diff,
         list_sort(list(DISTINCT s.value) FILTER (WHERE s.value IS NOT NULL)) AS vals
  FROM expected e LEFT JOIN run_settings s ON s.job_id = e.job_id AND s.key = e.key
  GROUP BY 1, 2, 3)
SELECT job_id, key, CASE WHEN n = 0 THEN 'missing' ELSE 'different' END AS issue,
       column_value, coalesce(vals, []) AS setting_values
FROM per WHERE n = 0 OR diff > 0
"""


def retry_pairs(runs: DataFrame) -> DataFrame:
    """Each retried job paired with the attempt before it in its scenario."""
    return previous_attempts(runs)


def settings_diff(spark: SparkSession, folder: str, pairs: DataFrame | None = None) -> DataFrame:
    """How the settings of two jobs differ, for each pair in ``pairs`` (``left_id, right_id``);
    by default each retry is compared with the previous attempt of its scenario."""
    t = CiTables(spark, folder)
    return S.settings_diff(t.run_settings, retry_pairs(t.test_runs) if pairs is None else pairs)


RETRY_SETTINGS_DIFF_SQL = """
WITH pairs AS (
  SELECT DISTINCT left_id, right_id FROM (
    SELECT lag(id) OVER (PARTITION BY build, group_id, test, arch, flavor ORDER BY id) AS left_id,
           id AS right_id
    FROM test_runs
    WHERE build IS NOT NULL AND group_id IS NOT NULL AND test IS NOT NULL
      AND arch IS NOT NULL AND flavor IS NOT NULL) WHERE left_id IS NOT NULL),
vals AS (SELECT job_id, key, max(value) AS value FROM run_settings WHERE key <> 'NAME' GROUP BY 1, 2),
l AS (SELECT p.left_id, p.right_id, v.key, v.value FROM pairs p JOIN vals v ON v.job_id = p.left_id),
r AS (SELECT p.left_id, p.right_id, v.key, v.value FROM pairs p JOIN vals v ON v.job_id = p.right_id),
j AS (
  SELECT coalesce(l.left_id, r.left_id) AS left_id, coalesce(l.right_id, r.right_id) AS right_id,
         coalesce(l.key, r.key) AS key, l.value AS left_value, r.value AS right_value,
         CASE WHEN l.key IS NULL THEN 'only_right' WHEN r.key IS NULL THEN 'only_left'
              WHEN l.value IS DISTINCT FROM r.value THEN 'changed' END AS change
  FROM l FULL OUTER JOIN r ON l.left_id = r.left_id AND l.right_id = r.right_id AND l.key = r.key)
SELECT * FROM j WHERE change IS NOT NULL
"""
