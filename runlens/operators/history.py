"""Job-history selections: which runs, modules, comments and events match."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import DateLike, midnight

COORDINATES = ["test", "distri", "version", "flavor", "arch", "build", "machine"]


def _as_column(where: Column | str | None) -> Column | None:
    if where is None or isinstance(where, Column):
        return where
    return F.expr(where)


def select_jobs(runs: DataFrame, where: Column | str | None = None,
                equals: Mapping[str, object] | None = None) -> DataFrame:
    """Jobs whose named columns equal the given values and that pass ``where``.

    NULL never equals anything; an empty mapping keeps every job.
    """
    cond = F.lit(True)
    for column, value in (equals or {}).items():
        if value is None:
            cond = F.lit(False)
        else:
            cond = cond & (F.col(column) == F.lit(value))
    extra = _as_column(where)
    if extra is not None:
        cond = cond & extra
    return runs.where(F.coalesce(cond, F.lit(False)))


def recent_runs(runs: DataFrame, test: str, as_of: DateLike, days: int = 1) -> DataFrame:
    """A test's runs created after midnight ``days`` days before ``as_of``."""
    return (runs.where((F.col("test") == test)
                       & (F.col("t_created") > midnight(as_of, days_before=days)))
            .select("id", "t_started", "t_finished", "result", "state")
            .orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("t_started")))


def search_audit_events(audit: DataFrame, event: str, after: DateLike,
                        pattern: str) -> DataFrame:
    """Events of one type after a date whose raw payload is LIKE ``pattern``."""
    return (audit.where((F.col("event") == event)
                        & (F.col("t_created") > midnight(after))
                        & F.col("event_data").like(pattern))
            .select("id", "user_id", "event_data", "t_created")
            .orderBy(F.desc_nulls_first("t_created"), F.asc("id")))


def child_groups(groups: DataFrame, parent_ids: Iterable[int]) -> DataFrame:
    """Direct children of the given parent groups, by id; not recursive."""
    ids = sorted(set(parent_ids))
    return (groups.where(F.col("parent_id").isin(ids))
            .select("id", "name").orderBy("id"))


def jobs_with_setting(runs: DataFrame, settings: DataFrame, key: str,
                      value: str) -> DataFrame:
    """Coordinates of the jobs carrying a setting ``key = value``, by distri."""
    carrying = settings.where((F.col("key") == key) & (F.col("value") == value))
    return (runs.join(carrying, runs["id"] == carrying["job_id"], "left_semi")
            .select("id", *COORDINATES)
            .orderBy(F.asc_nulls_last("distri"), "id"))


def _modules_after(modules: DataFrame, after: DateLike, **equals: str) -> DataFrame:
    cond = F.col("t_created") > midnight(after)
    for column, value in equals.items():
        cond = cond & (F.col(column) == value)
    return modules.where(cond)


def jobs_running_module(runs: DataFrame, modules: DataFrame, script: str,
                        after: DateLike, build: str) -> DataFrame:
    """Coordinates and worker of a build's jobs that ran a script after a date."""
    ran = _modules_after(modules, after, script=script)
    return (runs.where(F.col("build") == build)
            .join(ran, runs["id"] == ran["job_id"], "left_semi")
            .select("id", *COORDINATES, "assigned_worker_id"))


def jobs_failing_module(runs: DataFrame, modules: DataFrame, script: str) -> DataFrame:
    """Jobs in which a script failed, whatever the job's own result."""
    failed = modules.where((F.col("script") == script) & (F.col("result") == "failed"))
    return (runs.join(failed, runs["id"] == failed["job_id"], "left_semi")
            .select("id", "result", *COORDINATES))


def cascade_preview(runs: DataFrame, modules: DataFrame, test: str, flavor: str) -> DataFrame:
    """Module rows that deleting the jobs of one test and flavor would remove."""
    doomed = runs.where((F.col("test") == test) & (F.col("flavor") == flavor))
    return modules.join(doomed, modules["job_id"] == doomed["id"], "left_semi")


def groups_running_module(groups: DataFrame, runs: DataFrame, modules: DataFrame,
                          script: str, after: DateLike) -> DataFrame:
    """Groups with any job that ran a script after a date."""
    ran = _modules_after(modules, after, script=script)
    jobs = runs.join(ran, runs["id"] == ran["job_id"], "left_semi").select("group_id")
    return (groups.join(jobs, groups["id"] == jobs["group_id"], "left_semi")
            .select("id", "name"))


def user_audit_events(audit: DataFrame, accounts: DataFrame, nickname: str,
                      event: str, after: DateLike) -> DataFrame:
    """Payloads of one user's events of one type after a date."""
    users = accounts.where(F.col("nickname") == nickname)
    return (audit.where((F.col("event") == event) & (F.col("t_created") > midnight(after)))
            .join(users, audit["user_id"] == users["id"], "left_semi")
            .select("id", "event_data"))


def module_bug_comments(comments: DataFrame, modules: DataFrame, name: str,
                        after: DateLike, pattern: str = "%poo%") -> DataFrame:
    """Distinct comment texts LIKE a ticket pattern on jobs where a module failed."""
    failed = _modules_after(modules, after, name=name, result="failed")
    return (comments.where(F.col("text").like(pattern))
            .join(failed, comments["job_id"] == failed["job_id"], "left_semi")
            .select("text").distinct())


def first_run_per_test(runs: DataFrame, modules: DataFrame, script: str,
                       after: DateLike) -> DataFrame:
    """Each test and result among jobs that ran a script, with the test's first job.

    The earliest job per test is found by aggregation (smallest
    ``(t_created, id)``), which combines map-side, so a test with a large share
    of all jobs does not land in one task.
    """
    ran = _modules_after(modules, after, script=script)
    jobs = (runs.join(ran, runs["id"] == ran["job_id"], "left_semi")
            .select("id", "test", "result", "t_created"))
    first = (jobs.groupBy("test")
             .agg(F.min(F.struct("t_created", "id")).getField("id").alias("first_id")))
    results = jobs.select("test", "result").distinct()
    return results.join(first, results["test"].eqNullSafe(first["test"])).select(
        results["test"], "result", "first_id")


def comment_frequency(comments: DataFrame, runs: DataFrame, build: str) -> DataFrame:
    """How often each comment text occurs on a build's jobs; NULL text counts 0."""
    jobs = runs.where(F.col("build") == build)
    return (comments.join(jobs, comments["job_id"] == jobs["id"], "left_semi")
            .groupBy("text").agg(F.count("text").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("text")))


def failing_modules(runs: DataFrame, modules: DataFrame, build: str) -> DataFrame:
    """Failed modules per script within a build's failed jobs, most first."""
    failed_jobs = runs.where((F.col("build") == build) & (F.col("result") == "failed"))
    return (modules.where(F.col("result") == "failed")
            .join(failed_jobs, modules["job_id"] == failed_jobs["id"], "left_semi")
            .groupBy("script").agg(F.count(F.lit(1)).alias("failures"))
            .orderBy(F.desc("failures"), F.asc("script")))


def daily_jobs_by_setting(runs: DataFrame, settings: DataFrame, key: str,
                          values: Iterable[str], since: DateLike) -> DataFrame:
    """Per creation day, job/setting matches with ``key`` and a listed value.

    Matches are counted per job before the join, so the join carries one row
    per matching job rather than one per settings row.
    """
    matches = (settings.where((F.col("key") == key) & F.col("value").isin(sorted(set(values))))
               .groupBy("job_id").agg(F.count(F.lit(1)).alias("n")))
    jobs = (runs.where(F.col("t_created") >= midnight(since))
            .select("id", F.to_date("t_created").alias("day")))
    return (jobs.join(matches, jobs["id"] == matches["job_id"])
            .groupBy("day").agg(F.sum("n").cast("bigint").alias("jobs"))
            .orderBy("day"))
