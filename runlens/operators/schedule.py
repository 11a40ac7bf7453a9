"""Product schedule requests and the scheduler's responses.

A request names a product (distri, version, flavor, arch, build) and either
one test or a list of suite aliases; it becomes the ordered settings of an
``isos post`` call and the install image name.  A response lists the ids of
the jobs it created and the jobs it failed to create, with messages; each
becomes one outcome row with the job's name and the priority to set.

Everything is a column expression over the request rows (aliases expand
through a literal map), so requests never shuffle; outcomes explode the
response arrays and join the job names on job id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("request_id string, distri string, version string, flavor string, "
                   "arch string, build string, test string, alias string, iso string, "
                   "noiso boolean, nostartafter boolean, branch string, github_user string, "
                   "params string, snapshot boolean")

CASE_REPO = "https://git.example.org/{user}/tests.git"


def _setting(key: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(key + "="), value))


def alias_tests(alias: Column, aliases: Mapping[str, str]) -> Column:
    """The tests of comma-separated aliases, in order, duplicates kept;
    unknown aliases are dropped and no known alias gives NULL."""
    lookup = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    found = F.filter(F.transform(F.split(alias, ","), lambda a: F.element_at(lookup, a)),
                     lambda t: t.isNotNull())
    return F.when(F.size(found) > 0, F.array_join(found, ","))


def image_name(snapshot: Column | None = None) -> Column:
    """``<distri>-<version>-<flavor>-<arch>-<label><build>-Media1.iso``;
    the label is Snapshot for snapshot hosts, else Build."""
    snapshot = F.col("snapshot") if snapshot is None else snapshot
    label = F.when(F.coalesce(snapshot, F.lit(False)), F.lit("Snapshot")).otherwise(F.lit("Build"))
    return F.concat_ws("-", "distri", "version", "flavor", "arch",
                       F.concat(label, F.col("build")), F.lit("Media1.iso"))


def expand_schedule_requests(requests: DataFrame,
                             aliases: Mapping[str, str],
                             case_repo: str = CASE_REPO) -> DataFrame:
    """Each request's ordered settings (``KEY=value`` strings), image name and error.

    ``aliases`` maps a suite alias to its comma-separated tests.
    A request giving both a test and an alias is an error and gets no
    settings.  Comma-separated ``params`` are appended as given.
    """
    both = F.col("test").isNotNull() & F.col("alias").isNotNull()
    tests = F.coalesce(F.col("test"), alias_tests(F.col("alias"), aliases))
    iso = F.when(~F.coalesce("noiso", F.lit(False)), F.coalesce(F.col("iso"), image_name()))
    repo = F.replace(F.lit(case_repo), F.lit("{user}"), F.coalesce("github_user", F.lit("")))
    settings = F.array(
        _setting("TEST", tests), _setting("BUILD", F.col("build")),
        _setting("DISTRI", F.col("distri")), _setting("VERSION", F.col("version")),
        _setting("FLAVOR", F.col("flavor")), _setting("ARCH", F.col("arch")),
        F.when(~F.coalesce("snapshot", F.lit(False)), _setting("BUILD_SLE", F.col("build"))),
        _setting("ISO", iso),
        F.when(F.coalesce("nostartafter", F.lit(False)), F.lit("START_AFTER_TEST= ")),
        F.when(F.col("branch").isNotNull(),
               F.concat(F.lit("CASEDIR="), repo, F.lit("#"), F.col("branch"))))
    extra = F.coalesce(F.split("params", ","), F.array().cast("array<string>"))
    ordered = F.concat(F.filter(settings, lambda s: s.isNotNull()), extra)
    return requests.select(
        "request_id",
        F.when(~both, ordered).alias("settings"),
        F.when(~both, iso).alias("iso"),
        F.when(both, F.lit("test and alias given together")).alias("error"))


def schedule_outcomes(responses: DataFrame, jobs: DataFrame,
                      priority: int | None = None) -> DataFrame:
    """One row per created or failed job of a scheduling response.

    ``responses``: ``request_id, ids array<bigint>, failed array<struct<job_id
    bigint, error_messages array<string>>>``; ``jobs``: ``id, name``.
    Created jobs get ``priority`` (when given) as the priority to set.
    """
    created = responses.select(
        "request_id", F.explode("ids").alias("job_id"), F.lit("created").alias("outcome"),
        F.lit(None).cast("array<string>").alias("error_messages"))
    failed = responses.select("request_id", F.explode("failed").alias("_f")).select(
        "request_id", F.col("_f.job_id").alias("job_id"), F.lit("failed").alias("outcome"),
        F.col("_f.error_messages").alias("error_messages"))
    names = jobs.select(F.col("id").alias("job_id"), F.col("name").alias("job_name"))
    outcomes = created.unionByName(failed).join(names, "job_id", "left")
    set_priority = F.when(F.col("outcome") == "created", F.lit(priority).cast("int"))
    return outcomes.select("request_id", "job_id", "outcome", "job_name", "error_messages",
                           set_priority.alias("priority"))
