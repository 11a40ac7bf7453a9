"""Stream jobs over a folder's job-event table, run until caught up.

All of them share one event log in a job folder (under the session's
``spark.checkpoint.dir``).  Each first brings the log up to date: the first
run decodes the whole table, later ones only what came since.  The result
always covers the whole input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from runlens.session import job_folder
from runlens.sources.tables import read_table, table_path
from runlens.streaming import jobs
from runlens.streaming.events import decoded_events, read_job_events, rejected_events
from runlens.streaming.sinks import run_to_end

BINDING = "lab.ci.job.done"
TEST_PREFIX = "cloud_"
WATCHED_GROUPS = (4, 5)
SITE = "LAB"
BASE_URL = "https://ci.lab.example/"


def event_log(spark: SparkSession, folder: str) -> str:
    """Path of the folder's event log, after appending the messages that are new."""
    base = job_folder(spark, "event_log", folder)
    run_to_end(jobs.start_event_log(read_job_events(spark, table_path(folder, "job_events")),
                                    base + "/messages", base + "/checkpoint"))
    return base + "/messages"


def job_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows, kept by day."""
    return decoded_events(jobs.read_event_log(spark, event_log(spark, folder)).where("decoded"))


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The job-event messages that cannot be decoded, with the reason."""
    return rejected_events(jobs.read_event_log(spark, event_log(spark, folder)).where("not decoded"))


def failure_alert_stream(spark: SparkSession, folder: str, binding: str = BINDING,
                         test_prefix: str | None = TEST_PREFIX,
                         watched_groups: Iterable[int] = WATCHED_GROUPS, site: str = SITE,
                         base_url: str = BASE_URL) -> DataFrame:
    """Failure notifications in an outbox table, made from the event log as it grows."""
    key = "|".join([binding, str(test_prefix), ",".join(map(str, watched_groups)), site,
                    base_url])
    base = job_folder(spark, "failure_alert_stream", folder, key)
    messages = jobs.read_event_log(spark, event_log(spark, folder), stream=True)
    run_to_end(jobs.start_failure_outbox(
        messages.where("decoded"), read_table(spark, folder, "job_groups"), base + "/notifications",
        base + "/checkpoint", binding, test_prefix, watched_groups, site, base_url))
    return (spark.read.schema("topic string, job_id bigint, group_name string, subject string, "
                              "body string, published_at timestamp_ntz")
            .parquet(base + "/notifications"))


def hourly_failures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Failed-event counts per site, group and hour over all events so far."""
    return jobs.hourly_failure_counts(job_event_archive(spark, folder))


def scenario_status_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each scenario's latest finished result per site over all events so far."""
    return jobs.scenario_status(job_event_archive(spark, folder))


def job_lifecycle_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """When each job was created, finished and restarted, and how long it took."""
    return jobs.job_lifecycles(job_event_archive(spark, folder))
