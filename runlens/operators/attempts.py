"""Scenarios and their attempts: current attempts, flakiness, regressions.

A scenario is ``(build, group_id, test, arch, flavor)``; its attempts are the
jobs sharing it and the one with the greatest id is current.  The top attempt
per scenario is taken with ``max(struct(id, ...))``: an aggregate that
combines map-side, so a hot scenario never gathers all its rows in one task
the way a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import strip_ws

SCENARIO = ["build", "group_id", "test", "arch", "flavor"]
CURRENT_COLUMNS = ["id", "build", "group_id", "test", "arch", "flavor", "version",
                   "machine", "state", "result", "t_created"]


def with_scenario(runs: DataFrame) -> DataFrame:
    """Runs whose scenario key has no NULL part."""
    cond = F.lit(True)
    for c in SCENARIO:
        cond = cond & F.col(c).isNotNull()
    return runs.where(cond)


def current_attempts(runs: DataFrame, results: Iterable[str] | None = None,
                     columns: Iterable[str] = CURRENT_COLUMNS,
                     with_attempts: bool = False) -> DataFrame:
    """The greatest-id job of every scenario, filtered by result after ranking.

    With ``with_attempts`` the number of jobs of the scenario is added as
    ``attempts``.
    """
    columns = list(columns)
    payload = [c for c in columns if c not in SCENARIO and c != "id"]
    aggs = [F.max(F.struct("id", *payload)).alias("top")]
    if with_attempts:
        aggs.append(F.count(F.lit(1)).alias("attempts"))
    top = with_scenario(runs).groupBy(*SCENARIO).agg(*aggs)
    out = top.select(*[F.col(f"top.{c}").alias(c) if c not in SCENARIO else F.col(c)
                       for c in columns],
                     *(["attempts"] if with_attempts else []))
    if results is not None:
        out = out.where(F.col("result").isin(sorted(set(results))))
    return out


def failures_awaiting_review(runs: DataFrame, comments: DataFrame) -> DataFrame:
    """Failed current attempts without a non-blank review comment."""
    current = current_attempts(
        runs, columns=["id", *SCENARIO, "state", "result", "t_finished"], with_attempts=True)
    reviewed = comments.where(F.length(strip_ws("text")) > 0).select("job_id")
    return (current.where((F.col("state") == "done")
                          & F.col("result").isin("failed", "incomplete", "timeout_exceeded"))
            .join(reviewed, current["id"] == reviewed["job_id"], "left_anti")
            .select("id", "build", "group_id", "test", "arch", "flavor", "result",
                    "t_finished", "attempts"))


def flaky_scenarios(runs: DataFrame) -> DataFrame:
    """Scenarios whose done attempts both passed and failed, in one aggregation."""
    done = F.col("state") == "done"
    agg = (with_scenario(runs).groupBy(*SCENARIO)
           .agg(F.count(F.when(done, 1)).alias("attempts"),
                F.count(F.when(done & (F.col("result") == "passed"), 1)).alias("passed_attempts"),
                F.count(F.when(done & (F.col("result") == "failed"), 1)).alias("failed_attempts"),
                F.max(F.struct("id", "result")).alias("current")))
    return (agg.where((F.col("passed_attempts") > 0) & (F.col("failed_attempts") > 0))
            .select(*SCENARIO, "attempts", "passed_attempts", "failed_attempts",
                    F.col("current.id").alias("current_id"),
                    F.col("current.result").alias("current_result")))


def group_build_summary(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group and build: result counts of current attempts and the build's rank.

    The rank window runs over one row per (group, build), not over jobs.
    """
    current = current_attempts(runs)
    per_build = (current.groupBy("group_id", "build")
                 .agg(F.max("t_created").alias("last_created"),
                      F.count(F.lit(1)).alias("jobs"),
                      F.count(F.when(F.col("result") == "passed", 1)).alias("passed"),
                      F.count(F.when(F.col("result") == "softfailed", 1)).alias("softfailed"),
                      F.count(F.when(F.col("result") == "failed", 1)).alias("failed"),
                      F.count(F.when(F.col("state") != "done", 1)).alias("unfinished")))
    rank = F.row_number().over(Window.partitionBy("group_id")
                               .orderBy(F.desc("last_created"), F.desc("build")))
    names = groups.select(F.col("id").alias("gid"), F.col("name").alias("group_name"))
    return (per_build.join(names, per_build["group_id"] == names["gid"], "left")
            .select("group_id", "build", "group_name", "last_created", "jobs", "passed",
                    "softfailed", "failed", "unfinished", rank.alias("build_rank")))


def regressions_between_builds(runs: DataFrame) -> DataFrame:
    """Current attempts that failed in the build right after one where they passed."""
    line = ["group_id", "test", "arch", "flavor"]
    current = current_attempts(runs, columns=["id", *SCENARIO, "result", "t_created"])
    w = Window.partitionBy(*line).orderBy("t_created", "id")
    prev = current.select(
        *line, "build", F.col("id").alias("job_id"), "result",
        F.lag("result").over(w).alias("previous_result"),
        F.lag("build").over(w).alias("previous_build"),
        F.lag("id").over(w).alias("previous_job_id"))
    return (prev.where((F.col("result") == "failed") & (F.col("previous_result") == "passed"))
            .select(*line, "build", "job_id", "previous_build", "previous_job_id"))


def latest_build_per_group(runs: DataFrame) -> DataFrame:
    """Each group's latest build: the build of its run with the greatest
    ``(t_created, id)``."""
    return (runs.where(F.col("group_id").isNotNull())
            .groupBy("group_id")
            .agg(F.max(F.struct("t_created", "id", "build")).getField("build").alias("build")))


def previous_attempts(runs: DataFrame, id_range: int = 1 << 20) -> DataFrame:
    """Each attempt paired with the attempt before it in its scenario
    (``left_id`` the previous id, ``right_id`` the attempt's own).

    Attempts are ordered within a scenario and an id range of ``id_range``
    ids, so a window never holds more than ``id_range`` rows however often a
    scenario recurs (ids are unique).  The first attempt of a range takes
    the greatest id of the scenario's earlier ranges from a per-range
    aggregate, which has one row per scenario and range.
    """
    bucket = F.floor(F.col("id") / F.lit(id_range)).alias("_range")
    base = with_scenario(runs).select(*SCENARIO, "id", bucket)
    within = base.withColumn(
        "_prev", F.lag("id").over(Window.partitionBy(*SCENARIO, "_range").orderBy("id")))
    carry = (base.groupBy(*SCENARIO, "_range").agg(F.max("id").alias("_last"))
             .withColumn("_carry",
                         F.lag("_last").over(Window.partitionBy(*SCENARIO).orderBy("_range")))
             .select(*SCENARIO, "_range", "_carry"))
    pairs = within.join(carry, [*SCENARIO, "_range"])
    return (pairs.select(F.coalesce("_prev", "_carry").alias("left_id"),
                         F.col("id").alias("right_id"))
            .where(F.col("left_id").isNotNull()))


def flaky_modules(runs: DataFrame, modules: DataFrame) -> DataFrame:
    """Per test script: how often it failed in an attempt and then passed in
    the next attempt of the same scenario, to tell a flaky module from a
    broken one.

    Attempts are paired per scenario by id (distinct ids; a repeated job row
    is not its own retry), keeping pairs whose retry is done.  A script that
    failed in the first attempt is judged by the retry: ``failed_again`` if
    it failed there too (a script can recur in a run), ``passed_on_retry`` if
    it passed or softfailed there and never failed, else ``not_reached``.

    Each pair becomes two role rows keyed by job id, so the module rows are
    read once and meet their pairs in one join on job ids; the outcome is an
    aggregate per pair and script, and the per-script counts combine
    map-side, so the boot script that starts every run is no heavier than
    any other.
    """
    done = runs.where(F.col("state") == "done").select(F.col("id").alias("right_id"))
    pairs = (previous_attempts(runs).where(F.col("left_id") < F.col("right_id"))
             .join(done, "right_id", "left_semi"))
    roles = pairs.select("left_id", "right_id", F.inline(F.array(
        F.struct(F.col("left_id").alias("job_id"), F.lit(True).alias("first")),
        F.struct(F.col("right_id").alias("job_id"), F.lit(False).alias("first")))))
    rows = (modules.where(F.col("job_id").isNotNull() & F.col("script").isNotNull())
            .select("job_id", "script", "result")
            .join(roles, "job_id"))
    first, result = F.col("first"), F.col("result")
    per_pair = (rows.groupBy("left_id", "right_id", "script")
                .agg(F.max(first & (result == "failed")).alias("first_failed"),
                     F.max(~first & (result == "failed")).alias("retry_failed"),
                     F.max(~first & result.isin("passed", "softfailed")).alias("retry_ok")))
    outcome = (F.when(F.col("retry_failed"), F.lit("failed_again"))
               .when(F.col("retry_ok"), F.lit("passed_on_retry"))
               .otherwise(F.lit("not_reached")))
    counts = (per_pair.where(F.col("first_failed"))
              .select("script", outcome.alias("outcome"))
              .groupBy("script")
              .agg(F.count(F.lit(1)).alias("retried_failures"),
                   F.count(F.when(F.col("outcome") == "passed_on_retry", 1)).alias("passed_on_retry"),
                   F.count(F.when(F.col("outcome") == "failed_again", 1)).alias("failed_again"),
                   F.count(F.when(F.col("outcome") == "not_reached", 1)).alias("not_reached")))
    return counts.select("*", (F.col("passed_on_retry") / F.col("retried_failures"))
                         .alias("flake_rate"))


def retry_rate_by_test(runs: DataFrame) -> DataFrame:
    """Per test: scenarios, scenarios that took more than one attempt, extra
    attempts, and the share of retried scenarios, to rank tests by the
    retry load they put on workers.

    Attempts are distinct job ids per scenario (a repeated job row is one
    attempt).  Both levels are aggregates that combine map-side; the
    distinct count first spreads rows by scenario and id, so a busy
    scenario or test is never gathered in one task.
    """
    per_scenario = (with_scenario(runs).where(F.col("id").isNotNull())
                    .groupBy(*SCENARIO).agg(F.count_distinct("id").alias("attempts")))
    per_test = (per_scenario.groupBy("test")
                .agg(F.count(F.lit(1)).alias("scenarios"),
                     F.count(F.when(F.col("attempts") > 1, 1)).alias("retried_scenarios"),
                     F.sum(F.col("attempts") - F.lit(1)).alias("extra_attempts")))
    return per_test.select("test", "scenarios", "retried_scenarios",
                           F.col("extra_attempts").cast("bigint").alias("extra_attempts"),
                           (F.col("retried_scenarios") / F.col("scenarios")).alias("retry_share"))
