"""How runs, scenarios and schedule requests turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import seconds_between, ticket_refs
from runlens.operators.attempts import SCENARIO, current_attempts

BAD_RESULTS = ("failed", "incomplete", "timeout_exceeded")
GOOD_RESULTS = ("passed", "softfailed")


def job_fact_table(runs: DataFrame, groups: DataFrame, modules: DataFrame, comments: DataFrame,
                   settings: DataFrame) -> DataFrame:
    """One wide row per run: group and parent names, wait and run time, whether it is its
    scenario's current attempt, counts of modules and comments, tickets and cloud provider.

    Modules, comments and settings are reduced to one row per run before they
    are joined, so no join multiplies rows.
    """
    parents = groups.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"))
    named = groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"),
                          "parent_id").join(parents, "parent_id", "left").drop("parent_id")
    current = current_attempts(runs, columns=["id"]).withColumn("top", F.lit(True))
    ran = modules.groupBy(F.col("job_id").alias("id")).agg(
        F.count("*").alias("modules"), F.count(F.when(F.col("result") == "failed", 1)).alias("failed"))
    said = comments.where(F.col("text").isNotNull()).groupBy(F.col("job_id").alias("id")).agg(
        F.count("*").alias("comments"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(ticket_refs("text"))))).alias("tickets"))
    provider = (settings.where(F.col("key") == "PUBLIC_CLOUD_PROVIDER")
                .groupBy(F.col("job_id").alias("id")).agg(F.max("value").alias("provider")))
    whole_scenario = F.lit(True)
    for column in SCENARIO:
        whole_scenario = whole_scenario & F.col(column).isNotNull()
    return (
        runs.join(named, "group_id", "left").join(current, "id", "left").join(ran, "id", "left")
        .join(said, "id", "left").join(provider, "id", "left")
        .select("id", "group_id", "test", "build", "version", "flavor", "arch", "state", "result",
                "t_created", "group_name", "parent_name",
                seconds_between("t_created", "t_started").alias("wait_seconds"),
                seconds_between("t_started", "t_finished").alias("run_seconds"),
                F.when(whole_scenario, F.coalesce("top", F.lit(False))).alias("is_current"),
                F.coalesce("modules", F.lit(0)).alias("modules"),
                F.coalesce("failed", F.lit(0)).alias("failed_modules"),
                F.coalesce("comments", F.lit(0)).alias("comments"),
                F.coalesce("tickets", F.array().cast("array<string>")).alias("tickets"), "provider"))


def failing_since(runs: DataFrame) -> DataFrame:
    """For every test that fails now: the builds between which it broke.

    A line is a group's test on one arch and flavor, with the current attempt
    of each build in order of creation.  Attempts that neither passed nor
    failed are passed over.  The window sees one row per build of a line.
    """
    line = ["group_id", "test", "arch", "flavor"]
    place = F.struct("t_created", "id", "build")
    judged = current_attempts(runs, BAD_RESULTS + GOOD_RESULTS,
                              ["id", *SCENARIO, "result", "t_created"]).select(
        *line, F.col("result").isin(*BAD_RESULTS).alias("bad"), place.alias("at"))
    streak = (judged.withColumn("good", F.max(F.when(~F.col("bad"), F.col("at")))
                                .over(Window.partitionBy(*line)))
              .where(F.col("bad") & (F.col("good").isNull() | (F.col("at") > F.col("good")))))
    return (streak.groupBy(*line)
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("bad_builds"),
                 F.max("good").alias("good"))
            .select(*line, F.col("first.build").alias("first_bad_build"),
                    F.col("first.id").alias("first_bad_id"), F.col("last.build").alias("last_bad_build"),
                    F.col("last.id").alias("last_bad_id"), "bad_builds",
                    F.col("good.build").alias("last_good_build"), F.col("good.id").alias("last_good_id")))


def schedule_request_status(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Every schedule request with the jobs it created and refused, and how the created ones
    fared: each is followed to the current attempt of its scenario."""
    def known(values):
        return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))

    top = current_attempts(runs, columns=["id", *SCENARIO, "state", "result"]).select(
        *SCENARIO, F.struct("state", "result").alias("top"))
    ends = runs.join(top, SCENARIO, "left").select(
        F.col("id").alias("job_id"), F.coalesce("top", F.struct("state", "result")).alias("end"))
    created = requests.select("request_id", F.explode(known(F.col("ids"))).alias("job_id"))
    fate = (F.when(F.col("end").isNull(), "missing")
            .when(F.col("end.result").isin(*GOOD_RESULTS), "passed")
            .when(F.col("end.state").isin("done", "cancelled"), "failed").otherwise("pending"))
    fates = ("passed", "failed", "pending", "missing")
    counts = (created.join(ends, "job_id", "left").select("request_id", fate.alias("fate"))
              .groupBy("request_id").agg(
                  F.count("*").alias("created"),
                  *[F.count(F.when(F.col("fate") == f, 1)).alias(f"n_{f}") for f in fates]))
    refused = F.col("failed")
    messages = F.flatten(F.transform(refused, lambda r: F.coalesce(r["error_messages"], F.array())))
    answers = requests.select(
        "request_id", (F.col("ids").isNotNull() | refused.isNotNull()).alias("answered"),
        F.coalesce(F.array_size(known(F.transform(refused, lambda r: r["job_id"]))), F.lit(0))
        .cast("bigint").alias("refused"),
        F.coalesce(F.array_sort(known(messages)), F.array().cast("array<string>")).alias("errors"))
    return answers.join(counts, "request_id", "left").select(
        "request_id", "answered", F.coalesce("created", F.lit(0)).alias("created"), "refused", "errors",
        *[F.coalesce(f"n_{f}", F.lit(0)).alias(f) for f in fates])
