"""Run times and expected screenshots of test modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slow_modules(details: DataFrame, modules: DataFrame, runs: DataFrame) -> DataFrame:
    """Per test, how much of its run time each test file takes, the slowest first.

    Durations are summed per run before they are summed per test file, so a
    file that starts every run is counted by many tasks.
    """
    timed = (details.where("seconds >= 0").select("module_id", "seconds")
             .join(modules.select(F.col("id").alias("module_id"), "job_id", "script"), "module_id")
             .join(runs.select(F.col("id").alias("job_id"), "test"), "job_id"))
    per_run = timed.groupBy("test", "script", "job_id").agg(
        F.count("*").alias("modules"), F.sum("seconds").alias("seconds"), F.max("seconds").alias("longest"))
    per_file = per_run.groupBy("test", "script").agg(
        F.sum("modules").alias("modules"), F.count("*").alias("jobs"),
        F.sum("seconds").alias("total_seconds"), F.max("longest").alias("max_seconds"))
    test = Window.partitionBy("test")
    return per_file.select(
        "test", "script", "modules", "jobs", "total_seconds",
        (F.col("total_seconds") / F.col("modules")).alias("mean_seconds"), "max_seconds",
        F.try_divide("total_seconds", F.sum("total_seconds").over(test)).alias("time_share"),
        F.row_number().over(test.orderBy(F.desc("total_seconds"), "script")).alias("slow_rank"))


def needle_usage(details: DataFrame, modules: DataFrame) -> DataFrame:
    """Per expected-screenshot file: the modules and jobs that use it, failures, last use and
    last pass.  Files whose modules are all gone stay, with counts of 0."""
    used = details.select("module_id", F.explode(F.array_distinct("needles")).alias("filename")).where(
        F.col("filename").isNotNull())
    linked = used.join(modules.select(F.col("id").alias("module_id"), F.col("id").alias("found"), "job_id",
                                      "result", "t_created"), "module_id", "left")
    passed = F.when(F.col("result") == "passed", F.col("t_created"))
    per_job = linked.groupBy("filename", "job_id").agg(
        F.count("found").alias("modules"), F.count(F.when(F.col("result") == "failed", 1)).alias("failed"),
        F.max("t_created").alias("last_used"), F.max(passed).alias("last_passed"))
    return per_job.groupBy("filename").agg(
        F.sum("modules").alias("modules"), F.count("job_id").alias("jobs"),
        F.sum("failed").alias("failed_modules"), F.max("last_used").alias("last_used"),
        F.max("last_passed").alias("last_passed"))


def needle_index(details: DataFrame, modules: DataFrame, buckets: int) -> DataFrame:
    """Which jobs used which expected screenshot: ``bucket, filename, job_id``, each link once.

    Links of modules that no longer exist are left out.  Written by
    ``bucket``, the index answers a lookup from one bucket.
    """
    links = details.select("module_id", F.explode(F.array_distinct("needles")).alias("filename"))
    return (links.where(F.col("filename").isNotNull())
            .join(modules.select(F.col("id").alias("module_id"), "job_id"), "module_id")
            .select(needle_bucket(F.col("filename"), buckets).alias("bucket"), "filename", "job_id").distinct())


def needle_bucket(filename: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(filename), F.lit(buckets)).cast("int")
