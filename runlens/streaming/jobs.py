"""Stream jobs over the job-event bus.

One query decodes the bus and appends every message to an event log: typed
events by day, undecodable messages apart.  All else reads that log: reports
as a table, further streams as a source, so no message is decoded twice.
Each ``start_*`` function starts one Structured Streaming query with its own
checkpoint and returns it; a restarted query resumes there and adds nothing.
``trigger`` defaults to ``availableNow`` (process what is there, then stop);
``{"processingTime": "1 minute"}`` keeps a query running.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.time import hour_start, seconds_between
from runlens.streaming.events import decode_job_events, decoded_events, topic_matches, topic_site
from runlens.streaming.sinks import start_append

LOG_SCHEMA = """topic string, site string, kind string, published_at timestamp_ntz, job_id bigint,
    group_id bigint, test string, arch string, build string, flavor string, machine string,
    result string, hdd_1 string, reason string, body_bytes int, decoded boolean, event_date date"""

HOURLY_KEYS = ["site", "group_id", "hour"]
SCENARIO_KEYS = ["site", "group_id", "build", "test", "arch", "flavor"]


# --- the event log ----------------------------------------------------------

def start_event_log(raw: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Decode every message once and append it to ``path``, partitioned by ``decoded`` and day.

    Undecodable messages have no day, so they share one folder.  Messages
    are range-partitioned by publication time before they are decoded: each
    writing task holds a contiguous run of days, and a busy day is split
    between tasks.
    """
    rows = decode_job_events(raw.repartitionByRange("published_at"))
    good = F.col("reason").isNull()
    return start_append(rows.withColumn("decoded", good)
                        .withColumn("event_date", F.when(good, F.to_date("published_at"))),
                        path, checkpoint, trigger, ["decoded", "event_date"])


def read_event_log(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """The logged messages, decodable or not, as a table or as a stream."""
    return (spark.readStream if stream else spark.read).schema(LOG_SCHEMA).parquet(path)


# --- failure notifications --------------------------------------------------

def stock_alert_rules(binding: str, test_prefix: str | None,
                      watched_groups: Iterable[int]) -> list[tuple[str, Column]]:
    """The two stock rules under one binding: a failed job whose test has the
    prefix, and a failed job in a watched group."""
    failed = F.col("result") == "failed"
    rules = []
    if test_prefix is not None:
        rules.append((binding, failed & F.col("test").startswith(test_prefix)))
    watched = [int(g) for g in watched_groups]
    if watched:
        rules.append((binding, failed & F.col("group_id").isin(watched)))
    return rules


def match_alert_rules(events: DataFrame, rules: Iterable[tuple[str, Column]]) -> DataFrame:
    """Events matching any rule, once each; a rule is a topic pattern and a
    payload predicate over the decoded fields.  A predicate that is NULL
    (a missing field) does not match.  The rules are OR-ed into one filter."""
    condition = F.lit(False)
    for pattern, predicate in rules:
        condition = condition | (topic_matches(pattern) & F.coalesce(predicate, F.lit(False)))
    return events.where(condition)


def failure_notifications(events: DataFrame, groups: DataFrame, binding: str,
                          test_prefix: str | None, watched_groups: Iterable[int],
                          site: str, base_url: str) -> DataFrame:
    """One rendered notification per decoded event matching the binding and a rule.

    The group name comes from a left join with the (small, static) group
    table; a missing part of the subject or body reads ``None``.
    """
    matched = match_alert_rules(events, stock_alert_rules(binding, test_prefix, watched_groups))
    names = groups.select(F.col("id").alias("_gid"), F.col("name").alias("group_name"))
    joined = matched.join(names, matched["group_id"] == names["_gid"], "left")

    def part(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("None"))

    subject = F.concat(F.lit(site + " - "), part("test"), F.lit("-"), part("arch"), F.lit("-"),
                       part("group_name"))
    body = F.concat(F.lit("Build="), part("build"), F.lit("\nFlavor="), part("flavor"),
                    F.lit("\nDisk="), part("hdd_1"), F.lit("\nJobID=" + base_url + "t"), part("job_id"))
    return joined.select("topic", "job_id", "group_name", subject.alias("subject"),
                         body.alias("body"), "published_at")


def start_failure_outbox(messages: DataFrame, groups: DataFrame, path: str, checkpoint: str,
                         binding: str, test_prefix: str | None, watched_groups: Iterable[int],
                         site: str, base_url: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append notifications to an outbox table for a mailer to send; sends nothing.

    ``messages`` is the event log read as a stream.
    """
    notes = failure_notifications(decoded_events(messages), groups, binding, test_prefix,
                                  watched_groups, site, base_url)
    return start_append(notes, path, checkpoint, trigger)


# --- reports on the events so far -------------------------------------------

def hourly_failure_counts(events: DataFrame) -> DataFrame:
    """Failed job-done events per site, group and hour, with distinct job ids."""
    site = topic_site()
    failed = (events.where(site.isNotNull() & (F.col("result") == "failed"))
              .select(site.alias("site"), "group_id", hour_start("published_at").alias("hour"),
                      "job_id"))
    return (failed.groupBy(*HOURLY_KEYS, "job_id").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(*HOURLY_KEYS).agg(F.sum("copies").alias("failures"),
                                       F.count("job_id").alias("jobs")))


def scenario_status(events: DataFrame) -> DataFrame:
    """Latest finished result per site and scenario from job-done events.

    The newest attempt wins by job id (ties by publication time, then
    result), so a late event for an older id never replaces a newer one.
    """
    site = topic_site()
    keep = site.isNotNull()
    for column in ("job_id", *SCENARIO_KEYS[1:], "result"):
        keep = keep & F.col(column).isNotNull()
    attempts = (events.where(keep).select(site.alias("site"), *SCENARIO_KEYS[1:], "job_id", "result",
                                          "published_at")
                .groupBy(*SCENARIO_KEYS, "job_id")
                .agg(F.max(F.struct("published_at", "result")).alias("last")))
    return (attempts.groupBy(*SCENARIO_KEYS)
            .agg(F.max(F.struct("job_id", "last")).alias("newest"), F.count(F.lit(1)).alias("attempts"),
                 F.max("last.published_at").alias("last_published_at"))
            .select(*SCENARIO_KEYS, "newest.job_id", "newest.last.result", "attempts",
                    "last_published_at"))


def job_lifecycles(events: DataFrame) -> DataFrame:
    """Each job's creation, end, result, restarts and turnaround, per site.

    Copies of a message change nothing.  A job without a create or done
    event has no time there and no turnaround.
    """
    kinds = ("create", "done", "restart")
    sites = {kind: topic_site(f".job.{kind}") for kind in kinds}
    at = {kind: F.when(sites[kind].isNotNull(), F.col("published_at")) for kind in kinds}
    steps = (events.select(F.coalesce(*sites.values()).alias("site"), "job_id", "result",
                           *[at[kind].alias(kind) for kind in kinds])
             .where(F.col("site").isNotNull() & F.col("job_id").isNotNull()))
    ended = F.when(F.col("done").isNotNull() & F.col("result").isNotNull(), F.struct("done", "result"))
    return (steps.groupBy("site", "job_id", "restart")  # at most one row for each time of restart
            .agg(F.min("create").alias("created_at"), F.max("done").alias("done_at"),
                 F.max(ended).alias("ended"))
            .groupBy("site", "job_id")
            .agg(F.min("created_at").alias("created_at"), F.max("done_at").alias("done_at"),
                 F.max("ended").result.alias("result"), F.count("restart").alias("restarts"))
            .withColumn("turnaround_seconds", seconds_between("created_at", "done_at")))
