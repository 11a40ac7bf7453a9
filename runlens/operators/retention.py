"""What could be deleted: old runs and unused images.  Nothing is deleted here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import strip_ws

IMAGE_SETTINGS = {"HDD_1": "hdd", "ISO": "iso"}


def protected_builds(runs: DataFrame, groups: DataFrame, comments: DataFrame) -> DataFrame:
    """``group_id`` and ``build`` of builds that a comment on the group or its parent tags important.

    The tag names the build as it is stored, followed by a label.
    """
    tags = (comments.where(F.col("text").contains("tag:") & F.col("text").contains(":important:"))
            .select("scope", F.col("group_id").alias("about"), F.translate("text", "\1", " ").alias("text")))
    places = groups.select(F.col("id").alias("group_id"), F.explode(F.array(
        F.struct(F.lit("group").alias("scope"), F.col("id").alias("about")),
        F.struct(F.lit("parent").alias("scope"), F.col("parent_id").alias("about")))).alias("p")).select(
        "group_id", "p.*")
    # groups without a row of their own can still have comments
    own = tags.where("scope = 'group'").select(F.col("about").alias("group_id"), "text")
    inherited = tags.join(places.where("scope = 'parent'"), ["scope", "about"]).select("group_id", "text")
    builds = runs.where("group_id IS NOT NULL").select("group_id", "build").distinct()
    marked = F.replace("text", F.concat(F.lit("tag:"), "build", F.lit(":important:")), F.lit("\1"))
    return (builds.join(own.unionByName(inherited).distinct(), "group_id")
            .where(marked.rlike("\1[A-Za-z0-9_]")).select("group_id", "build").distinct())


def job_retention_plan(runs: DataFrame, groups: DataFrame, group_comments: DataFrame,
                       dependents: dict[str, DataFrame], before: dt.datetime | str) -> DataFrame:
    """Runs created before ``before`` whose build is not tagged important, with the number of
    rows that each table of ``dependents`` (column name to table) holds for them."""
    expired = (runs.where(F.col("t_created") < F.lit(str(before)).cast("timestamp_ntz"))
               .select("id", "group_id", "build", "t_created")
               .join(protected_builds(runs, groups, group_comments), ["group_id", "build"], "left_anti"))
    for name, table in dependents.items():
        counts = table.groupBy(F.col("job_id").alias("id")).agg(F.count("*").alias(name))
        expired = expired.join(counts, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return expired.select("id", "group_id", "build", "t_created", *dependents)


def asset_cleanup_plan(inventories: DataFrame, settings: DataFrame, runs: DataFrame,
                       before: dt.datetime | str) -> DataFrame:
    """Stored images neither added nor used by a run since ``before``, with size, number of
    runs, last use and whether the source still offers them."""
    local = F.col("place") == "local"
    images = (inventories.where(F.col("asset_type").isin(*IMAGE_SETTINGS.values()))
              .groupBy("asset_type", "name")
              .agg(F.max(F.when(local, F.col("size_bytes"))).alias("size_bytes"),
                   F.max(F.when(local, F.col("t_added"))).alias("added"), F.max(local).alias("stored"),
                   F.max(F.col("place") == "source").alias("at_source")).where("stored"))
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in IMAGE_SETTINGS.items() for x in pair]), F.col("key"))
    uses = (settings.where(F.col("key").isin(*IMAGE_SETTINGS))
            .select(kind.alias("asset_type"), strip_ws("value").alias("name"), F.col("job_id").alias("id"))
            .distinct().join(runs.select("id", "t_created"), "id")
            .groupBy("asset_type", "name")
            .agg(F.count("*").alias("runs"), F.max("t_created").alias("last_used")))
    newest = F.greatest("added", "last_used")  # skips NULLs
    return (images.join(uses, ["asset_type", "name"], "left")
            .where(newest.isNull() | (newest < F.lit(str(before)).cast("timestamp_ntz")))
            .select("asset_type", "name", "size_bytes", F.coalesce("runs", F.lit(0)).alias("runs"),
                    "last_used", "at_source"))
