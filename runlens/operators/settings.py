"""Reports over job settings: images, incidents, consistency and diffs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import asset_kind, strip_ws

# Settings that repeat a job's own coordinates, with the column each mirrors.
COORDINATE_KEYS = [("TEST", "test"), ("ARCH", "arch"), ("FLAVOR", "flavor"),
                   ("VERSION", "version"), ("DISTRI", "distri"), ("BUILD", "build"),
                   ("MACHINE", "machine")]


def hdd_image_failure_rates(settings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per HDD_1 image: done jobs that booted it, failures and failure rate."""
    images = (settings.where(F.col("key") == "HDD_1")
              .select("job_id", strip_ws("value").alias("hdd_1"))
              .where(F.length("hdd_1") > 0).distinct())
    done = runs.where(F.col("state") == "done").select("id", "result")
    return (images.join(done, images["job_id"] == done["id"])
            .groupBy("hdd_1")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count(F.when(F.col("result") == "failed", 1)).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("jobs")))


def incident_job_results(settings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per maintenance incident in OS_TEST_ISSUES: jobs, finished, failed, latest job."""
    items = (settings.where((F.col("key") == "OS_TEST_ISSUES") & F.col("value").isNotNull())
             .select("job_id", F.explode(F.split("value", ",")).alias("item"))
             .select("job_id", strip_ws("item").alias("incident"))
             .where(F.length("incident") > 0).distinct())
    jobs = runs.select("id", "state", "result")
    return (items.join(jobs, items["job_id"] == jobs["id"])
            .groupBy("incident")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count(F.when(F.col("state") == "done", 1)).alias("done_jobs"),
                 F.count(F.when(F.col("result") == "failed", 1)).alias("failed_jobs"),
                 F.max("id").alias("last_job_id")))


def asset_kinds(settings: DataFrame,
                keys: Iterable[str] = ("HDD_1", "ISO", "PUBLISH_HDD_1")) -> DataFrame:
    """Every image named in image settings, its kind and how many runs use it."""
    named = (settings.where(F.upper(strip_ws("key")).isin(list(keys)))
             .select("job_id", strip_ws("value").alias("asset"))
             .where(F.length("asset") > 0))
    return (named.groupBy("asset").agg(F.count_distinct("job_id").alias("runs"))
            .select("asset", asset_kind("asset").alias("kind"), "runs"))


def job_asset_urls(settings: DataFrame, base_url: str) -> DataFrame:
    """Each job's hdd (HDD_1) and iso (ISO) image with its download URL and kind."""
    typed = (settings.where(F.col("key").isin("HDD_1", "ISO"))
             .select("job_id", F.when(F.col("key") == "HDD_1", "hdd").otherwise("iso")
                     .alias("asset_type"), "value"))
    chosen = (typed.groupBy("job_id", "asset_type").agg(F.max("value").alias("filename"))
              .where(F.length("filename") > 0))
    return chosen.select(
        "job_id", "asset_type", "filename",
        F.concat(F.lit(base_url), F.lit("/assets/"), F.col("asset_type"),
                 F.lit("/"), F.col("filename")).alias("url"),
        asset_kind("filename").alias("kind_by_name"))


def settings_consistency_check(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Jobs whose coordinate settings are missing or disagree with their columns.

    Settings are reduced to one row per job and key before the join, so each
    side of the join has one row per (job, key).
    """
    keys = [k for k, _ in COORDINATE_KEYS]
    per_key = (settings.where(F.col("key").isin(keys))
               .groupBy(F.col("job_id").alias("sid"), F.col("key").alias("skey"))
               .agg(F.sort_array(F.collect_set("value")).alias("setting_values"),
                    F.count(F.when(F.col("value").isNull(), 1)).alias("nulls")))
    expected = runs.select(
        F.col("id").alias("job_id"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("column_value"))
                            for k, c in COORDINATE_KEYS])).alias("kv")
    ).select("job_id", "kv.key", "kv.column_value")
    joined = expected.join(per_key, (expected["job_id"] == per_key["sid"])
                           & (expected["key"] == per_key["skey"]), "left")
    col = F.col("column_value")
    values = F.col("setting_values")
    differs = (F.exists(values, lambda v: col.isNull() | (v != col))
               | ((F.col("nulls") > 0) & col.isNotNull()))
    issue = F.when(F.col("sid").isNull(), "missing").when(differs, "different")
    return (joined.select("job_id", "key", issue.alias("issue"), "column_value",
                          F.coalesce(values, F.array().cast("array<string>"))
                          .alias("setting_values"))
            .where(F.col("issue").isNotNull()))


def job_setting_values(settings: DataFrame, ignore: Iterable[str] = ("NAME",),
                       jobs: Iterable[str] = ("job_id",), values: Iterable[str] = ("value",)) -> DataFrame:
    """One value per job and key: the greatest non-NULL value, NULL if all are NULL.

    ``jobs`` are the columns that name a job, or several jobs whose ``values`` stand side by side.
    """
    return (settings.where(~F.col("key").isin(list(ignore)))
            .groupBy(*jobs, "key").agg(*[F.max(value).alias(value) for value in values]))


def settings_diff(settings: DataFrame, pairs: DataFrame,
                  ignore: Iterable[str] = ("NAME",)) -> DataFrame:
    """For job pairs, the setting keys that changed or exist on one side only.

    Each pair is listed under both of its jobs, so the settings are read once
    and meet their pairs in one join; only settings of paired jobs go on to
    one aggregation by pair and key, which treats NULL values as values.
    They are dealt out before it: few repeat, and sorting them in the join's
    tasks as well would take much memory for a job with very many settings.
    """
    is_left, value = F.col("is_left"), F.col("value")
    listed = (pairs.select("left_id", "right_id").distinct()
              .withColumn("is_left", F.explode(F.array(F.lit(True), F.lit(False))))
              .withColumn("job_id", F.when(is_left, F.col("left_id")).otherwise(F.col("right_id"))))
    sides = settings.join(listed, "job_id").select(
        "left_id", "right_id", "key", is_left.alias("in_left"), (~is_left).alias("in_right"),
        F.when(is_left, value).alias("left_value"), F.when(~is_left, value).alias("right_value"))
    dealt = sides.repartition("left_id", "right_id", "key")
    both = job_setting_values(dealt, ignore, ["left_id", "right_id"],
                              ["in_left", "in_right", "left_value", "right_value"])
    change = (F.when(~F.col("in_left"), "only_right").when(~F.col("in_right"), "only_left")
              .when(~F.col("left_value").eqNullSafe(F.col("right_value")), "changed"))
    return (both.select("left_id", "right_id", "key", "left_value", "right_value", change.alias("change"))
            .where(F.col("change").isNotNull()))
