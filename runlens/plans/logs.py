"""Step-timing reports over run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import logs as L
from runlens.sources.tables import CiTables


def log_step_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Every job's steps with timing, duration rank and total step minutes."""
    return L.log_step_timing(CiTables(spark, folder).job_logs)


def step_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per step name across all logs: count, open steps, mean and longest."""
    return L.step_duration_stats(CiTables(spark, folder).job_logs)


_MARKER = (r"\[([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
           r".*\|\|\| (starting|finished) ([A-Za-z0-9_]+)")

_STEPS_CTE = f"""
WITH m AS (
  SELECT DISTINCT job_id, line_no, regexp_extract(line, '{_MARKER}', 4) AS name,
         try_strptime(regexp_extract(line, '{_MARKER}', 1) || ' ' || regexp_extract(line, '{_MARKER}', 2),
                      '%Y-%m-%d %H:%M:%S') AS ts
  FROM job_logs WHERE regexp_matches(line, '{_MARKER}')),
r AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY line_no)
            - row_number() OVER (PARTITION BY job_id, name ORDER BY line_no) AS run
  FROM m),
s AS (
  SELECT job_id, name, run, min(line_no) AS first_line, arg_min(ts, line_no) AS started,
         CASE WHEN count(*) > 1 THEN arg_max(ts, line_no) END AS ended
  FROM r GROUP BY job_id, name, run),
steps AS (
  SELECT job_id, CAST(row_number() OVER (PARTITION BY job_id ORDER BY first_line) AS INTEGER) AS step_no,
         name, started, ended, date_diff('second', started, ended) AS seconds
  FROM s)
"""

STEP_TIMING_SQL = _STEPS_CTE + """
SELECT job_id, step_no, name, started, ended, seconds,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY seconds NULLS LAST, step_no) AS INTEGER)
         AS duration_rank,
       coalesce(sum(seconds) OVER (PARTITION BY job_id), 0) / 60.0 AS job_minutes
FROM steps
"""

STEP_NAME_DURATIONS_SQL = _STEPS_CTE + """
SELECT name, count(*) AS steps, count(*) FILTER (WHERE seconds IS NULL) AS open_steps,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM steps GROUP BY name
"""
