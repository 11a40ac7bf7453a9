"""Failures and their review: failed modules, ticket references, forced results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import FORCE_LABEL_PATTERN, ticket_refs
from runlens.functions.time import week_start


def first_failed_module(runs: DataFrame, modules: DataFrame) -> DataFrame:
    """For each failed run, its earliest failed module and the failed-module count.

    Modules are reduced to one row per run before the join.
    """
    failed_runs = runs.where(F.col("result") == "failed").select(F.col("id").alias("job_id"))
    per_job = (modules.where(F.col("result") == "failed")
               .groupBy("job_id")
               .agg(F.min(F.struct("id", "name", "script")).alias("first"),
                    F.count(F.lit(1)).alias("failed_modules")))
    return (failed_runs.join(per_job, "job_id", "left")
            .select("job_id", F.col("first.id").alias("module_id"),
                    F.col("first.name").alias("name"), F.col("first.script").alias("script"),
                    F.coalesce("failed_modules", F.lit(0)).cast("bigint").alias("failed_modules")))


def module_failure_trend(modules: DataFrame) -> DataFrame:
    """Per script and week (Monday start): module runs, failures and failure rate."""
    return (modules.groupBy("script", week_start("t_created").alias("week"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count(F.when(F.col("result") == "failed", 1)).alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("runs")))


def comment_tickets(comments: DataFrame) -> DataFrame:
    """One row per comment and distinct ticket reference it cites."""
    return comments.select("id", "job_id", F.explode(ticket_refs("text")).alias("ticket"))


def ticket_mentions(comments: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ticket: citing comments and jobs, when those jobs were created, builds."""
    cited = comment_tickets(comments)
    jobs = runs.select(F.col("id").alias("rid"), "t_created", "build")
    return (cited.join(jobs, cited["job_id"] == jobs["rid"], "left")
            .groupBy("ticket")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_distinct("job_id").alias("jobs"),
                 F.min("t_created").alias("first_created"),
                 F.max("t_created").alias("last_created"),
                 F.count_distinct("build").alias("builds")))


def forced_results(comments: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose newest labelled comment forces a result, with ticket and real result."""
    text = F.col("text")
    labelled = (comments.where(text.rlike(FORCE_LABEL_PATTERN))
                .select("job_id", F.struct(
                    "id",
                    F.regexp_extract(text, FORCE_LABEL_PATTERN, 1).alias("forced"),
                    F.nullif(F.regexp_extract(text, FORCE_LABEL_PATTERN, 2), F.lit(""))
                    .alias("ticket")).alias("c")))
    newest = labelled.groupBy("job_id").agg(F.max("c").alias("c"))
    results = runs.select(F.col("id").alias("rid"), F.col("result").alias("run_result"))
    return (newest.join(results, newest["job_id"] == results["rid"], "left")
            .select("job_id", F.col("c.id").alias("comment_id"),
                    F.col("c.forced").alias("forced_result"), F.col("c.ticket").alias("ticket"),
                    "run_result"))


def build_failure_digest(runs: DataFrame, modules: DataFrame, comments: DataFrame) -> DataFrame:
    """Per group and build: jobs, failures, the most failing script and cited tickets.

    Each input is reduced to the (group, build) grain before anything is
    joined: failed modules are counted per job and script, then per build and
    script; tickets are de-duplicated per job first.
    """
    key = ["group_id", "build"]
    jobs = runs.select("id", *key, "result")
    counts = jobs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("result") == "failed", 1)).alias("failed_jobs"))
    failed_jobs = jobs.where(F.col("result") == "failed").select("id", *key)
    per_job_script = (modules.where(F.col("result") == "failed")
                      .groupBy("job_id", "script").agg(F.count(F.lit(1)).alias("n")))
    per_build_script = (per_job_script.join(failed_jobs, per_job_script["job_id"] == failed_jobs["id"])
                        .groupBy(*key, "script").agg(F.sum("n").alias("n")))
    top = (per_build_script.groupBy(*key)
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), "script")).alias("t"))
           .select(*key, F.col("t.script").alias("top_script"),
                   (-F.col("t.neg")).cast("bigint").alias("top_script_failures")))
    cited = comment_tickets(comments).select("job_id", "ticket").distinct()
    tickets = (cited.join(jobs, cited["job_id"] == jobs["id"])
               .groupBy(*key).agg(F.sort_array(F.collect_set("ticket")).alias("tickets")))

    def keyed(df: DataFrame, suffix: str) -> DataFrame:
        return (df.withColumnRenamed("group_id", f"group_id_{suffix}")
                .withColumnRenamed("build", f"build_{suffix}"))

    def on(right: DataFrame, suffix: str) -> list:
        return [counts["group_id"].eqNullSafe(right[f"group_id_{suffix}"]),
                counts["build"] == right[f"build_{suffix}"]]

    top, tickets = keyed(top, "t"), keyed(tickets, "k")
    return (counts.join(top, on(top, "t"), "left").join(tickets, on(tickets, "k"), "left")
            .select("group_id", "build", "jobs", "failed_jobs", "top_script",
                    F.coalesce("top_script_failures", F.lit(0)).cast("bigint")
                    .alias("top_script_failures"),
                    F.coalesce("tickets", F.array().cast("array<string>")).alias("tickets")))


def audit_activity_by_user(audit: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per user and event type: count, first and last time, and the nickname.

    Events are aggregated before the (small) account table is joined.
    """
    per_user = audit.groupBy("user_id", "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("t_created").alias("first_at"), F.max("t_created").alias("last_at"))
    names = accounts.select(F.col("id").alias("uid"), "nickname")
    return (per_user.join(names, per_user["user_id"] == names["uid"], "left")
            .select("user_id", "event", "nickname", "events", "first_at", "last_at"))



def ticket_suggestions(runs: DataFrame, modules: DataFrame, comments: DataFrame) -> DataFrame:
    """A ticket reference for each failed run nobody has commented on.

    A failure's signature is its test and the script of its first failed
    module (a run without failed modules has an empty script).  Failed runs
    whose comments cite tickets are the examples: per signature, and per
    script alone as a fallback, each ticket counts the example runs citing
    it.  An uncommented failed run gets its signature's most cited ticket,
    else its script's; ties go to the smaller reference.  ``support`` is the
    number of example runs citing the ticket and ``confidence`` its share of
    the examples with that signature (or script).

    Everything is an aggregation (combined before the shuffle) or an
    equi-join on the signature; the per-signature tables have one row per
    signature, and adaptive execution broadcasts them when they are small.
    """
    first = first_failed_module(runs, modules).select("job_id", "script")
    failed = (runs.where(F.col("result") == "failed")
              .select(F.col("id").alias("job_id"), "test")
              .join(first, "job_id", "left")
              .withColumn("_script", F.coalesce("script", F.lit(""))))
    cited = (comments.select("job_id", F.explode(ticket_refs("text")).alias("ticket"))
             .distinct())
    examples = failed.join(cited, "job_id")
    example_runs = failed.join(cited.select("job_id").distinct(), "job_id")

    signature = _top_ticket(examples, example_runs, ["test", "_script"])
    by_script = _top_ticket(examples, example_runs, ["_script"])
    by_script = by_script.select("_script", *[F.col(c).alias("s_" + c)
                                              for c in ("ticket", "support", "confidence")])
    todo = failed.join(comments.select("job_id").distinct(), "job_id", "left_anti")
    out = todo.join(signature, ["test", "_script"], "left").join(by_script, "_script", "left")
    on_sig = F.col("ticket").isNotNull()

    def pick(column: str) -> Column:
        return F.when(on_sig, F.col(column)).otherwise(F.col("s_" + column))

    return out.select(
        "job_id", "test", "script", pick("ticket").alias("suggested_ticket"),
        pick("support").alias("support"), pick("confidence").alias("confidence"),
        F.when(on_sig, F.lit("test_and_script"))
        .when(F.col("s_ticket").isNotNull(), F.lit("script")).alias("matched_on"))


def _top_ticket(examples: DataFrame, example_runs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the most cited ticket (ties: smaller reference), its support
    and its share of the key's example runs."""
    per_ticket = examples.groupBy(*keys, "ticket").agg(F.count(F.lit(1)).alias("support"))
    top = (per_ticket.groupBy(*keys)
           .agg(F.min(F.struct(F.negative("support").alias("neg"), "ticket")).alias("_top")))
    totals = example_runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_examples"))
    return (top.join(totals, keys)
            .select(*keys, F.col("_top.ticket").alias("ticket"),
                    F.negative("_top.neg").alias("support"),
                    (-F.col("_top.neg") / F.col("_examples")).alias("confidence")))
