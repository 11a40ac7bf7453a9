"""Leads to the cause of failures: suspected incidents, changed settings, like failures, old tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import ticket_refs
from runlens.functions.text import strip_ws
from runlens.operators.logs import has_message, message
from runlens.operators.outcomes import BAD_RESULTS, GOOD_RESULTS, failing_since
from runlens.session import settings as session_settings
from runlens.session import written

TEST = ["group_id", "test", "arch", "flavor"]
#: Ids in one window of :func:`latest_member_before`.
ID_RANGE = 1 << 20
#: Rounding never hides a pair of logs that is just similar enough.
SLACK = 1e-9
#: Rare messages that a set brings along to find its like; with more it brings none, so rows stay short.
CARRIED = 64
#: Lets Spark drop the log lines of other runs by a Bloom filter of the failed ones, before it makes messages
#: of them and shuffles these, whatever the size of the tables.  The size of such a filter is bounded.
EARLY_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0,
                "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": 1 << 40}


def breaks(runs: DataFrame) -> DataFrame:
    """Two rows for every test that fails now after it had passed: the first bad run of the
    present streak and the good run before it, as ``job_id`` and ``is_bad``."""
    broken = failing_since(runs).where(F.col("last_good_id").isNotNull())
    return broken.select(
        *TEST, F.col("last_good_id").alias("good_id"), F.col("first_bad_id").alias("bad_id"), F.inline(F.array(
            F.struct(F.col("last_good_id").alias("job_id"), F.col("last_good_build").alias("build"),
                     F.lit(False).alias("is_bad")),
            F.struct(F.col("first_bad_id").alias("job_id"), F.col("first_bad_build").alias("build"),
                     F.lit(True).alias("is_bad")))))


def incident_suspects(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Maintenance incidents that a test's first bad run had and the good run before it lacked.

    Settings meet both runs of a test in one join; a run names few incidents,
    so those of one test are compared as arrays.
    """
    listed = (settings.where(F.col("key") == "OS_TEST_ISSUES")
              .select("job_id", F.explode(F.split("value", ",")).alias("incident"))
              .select("job_id", strip_ws("incident").alias("incident"))
              .where("incident != ''").distinct())
    of_run = F.collect_set(F.when(F.col("is_bad"), F.col("incident")))
    of_good = F.collect_set(F.when(~F.col("is_bad"), F.col("incident")))
    suspects = (listed.join(breaks(runs), "job_id").groupBy("bad_id")
                .agg(F.array_except(of_run, of_good).alias("new"))
                .select("bad_id", F.size("new").alias("n"), F.explode("new").alias("incident"))
                .groupBy("incident").agg(
                    F.count("*").alias("broken_tests"), F.count(F.when(F.col("n") == 1, 1)).alias("sole_suspect"),
                    F.sort_array(F.collect_list("bad_id")).alias("first_bad_ids")))
    good = runs.where(F.col("result").isin(*GOOD_RESULTS)).select(F.col("id").alias("job_id"))
    passed = listed.join(good, "job_id").groupBy("incident").agg(F.count("*").alias("passed_runs"))
    return (suspects.join(passed, "incident", "left")
            .select(*suspects.columns, F.coalesce("passed_runs", F.lit(0)).alias("passed_runs")))


def regression_setting_changes(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Settings that differ between a failing test's first bad run and the good run before it.

    Values that differ only by each run's own build are equal.  The settings
    are read once and combined per test and key before they are shuffled.
    """
    bad, value = F.col("is_bad"), F.col("value")
    cut = F.replace(value, F.col("build"), F.lit(""))
    both = (settings.where(F.col("key") != "NAME").join(breaks(runs), "job_id")
            .groupBy(*TEST, "good_id", "bad_id", "key")
            .agg(F.max(bad).alias("in_bad"), F.max(~bad).alias("in_good"),
                 F.max(F.when(bad, F.struct(value.isNotNull(), value, cut.alias("cut")))).alias("b"),
                 F.max(F.when(~bad, F.struct(value.isNotNull(), value, cut.alias("cut")))).alias("g")))
    differ = ~F.col("b.value").eqNullSafe(F.col("g.value")) & ~F.col("b.cut").eqNullSafe(F.col("g.cut"))
    change = (F.when(~F.col("in_good"), "added").when(~F.col("in_bad"), "removed").when(differ, "changed"))
    return (both.select(*TEST, "good_id", "bad_id", "key", change.alias("change"),
                        F.col("g.value").alias("good_value"), F.col("b.value").alias("bad_value"))
            .where(F.col("change").isNotNull()))


def ticket_followup(comments: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether the tests that each ticket was cited for pass again.

    A test's latest judged run decides; a test that still fails counts as
    relabelled if that run's comments cite only other tickets.
    """
    cited = (comments.select("job_id", F.explode(ticket_refs("text")).alias("ticket"))
             .groupBy(F.col("job_id").alias("id")).agg(F.collect_set("ticket").alias("tickets")))
    known = runs.dropna(subset=TEST).select("id", *TEST, "result", "t_created")
    covered = (known.join(cited, "id").select(*TEST, "t_created", F.explode("tickets").alias("ticket"))
               .groupBy(*TEST, "ticket").agg(F.max("t_created").alias("cited_at")))
    verdicts = (known.where(F.col("result").isin(*GOOD_RESULTS, *BAD_RESULTS)).groupBy(*TEST)
                .agg(F.max(F.struct("t_created", "id", "result")).alias("last"))
                .select(*TEST, "last.id", "last.result").join(cited, "id", "left"))
    fate = (F.when(F.col("result").isin(*GOOD_RESULTS), "recovered")
            .when(F.col("tickets").isNotNull() & ~F.array_contains("tickets", F.col("ticket")), "relabelled")
            .otherwise("unresolved"))
    fates = ("recovered", "relabelled", "unresolved")
    return (covered.join(verdicts, TEST, "left").select("ticket", "cited_at", fate.alias("fate"))
            .groupBy("ticket")
            .agg(F.count("*").alias("tests"), *[F.count(F.when(F.col("fate") == f, 1)).alias(f) for f in fates],
                 F.max("cited_at").alias("last_cited"))
            .withColumn("closable", F.col("unresolved") == 0))


def latest_member_before(rows: DataFrame, id_range: int = ID_RANGE) -> DataFrame:
    """``rows`` (``set``, ``job_id``, ``member``) with ``match_id``: the greatest smaller id of a member
    of the same set.

    Windows hold one range of ids of a set, or one row per range, however
    many members a set has.
    """
    ranged = rows.withColumn("range", F.floor(F.col("job_id") / F.lit(id_range)))
    member = F.when(F.col("member"), F.col("job_id"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ranged.groupBy("set", "range").agg(F.max(member).alias("last"))
               .select("set", "range", F.max("last").over(before.partitionBy("set").orderBy("range"))
                       .alias("earlier")))
    within = ranged.withColumn(
        "within", F.max(member).over(before.partitionBy("set", "range").orderBy("job_id")))
    return (within.join(earlier, ["set", "range"])
            .withColumn("match_id", F.coalesce("within", "earlier")).drop("range", "within", "earlier"))


def similar_failures(logs: DataFrame, runs: DataFrame, min_similarity: float = 0.5,
                     id_range: int = ID_RANGE) -> DataFrame:
    """For every failed run the earlier failed run that shares the largest part of its log messages.

    Runs with the same messages form one set, and only sets are compared.
    Two sets can be similar enough only if they share one of their rarest
    messages, so sets meet on those (as many as ``min_similarity`` asks for);
    whole sets are fetched, and counted exactly, only for pairs that can
    still reach the similarity.
    Messages are told apart by 64-bit hashes.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    failed = runs.where(F.col("result") == "failed").select(F.col("id").alias("job_id"))
    with session_settings(logs.sparkSession, EARLY_FILTER):
        said = written(logs.where(has_message("line")).select("job_id", F.xxhash64(message("line")).alias("message"))
                       .join(failed, "job_id", "left_semi").distinct(), "failed-run-messages")
    spread = said.groupBy("message").agg(F.count("*").alias("runs"))
    of_run = (said.join(spread, "message").groupBy("job_id")
              .agg(F.array_sort(F.collect_list(F.struct("runs", "message"))).alias("messages"))
              .select("job_id", F.col("messages.message").alias("messages")))
    of_run = written(of_run.withColumn("set", F.sha2(F.array_join(
        F.transform("messages", lambda m: m.cast("string")), ","), 256)), "failed-run-message-sets")
    firsts = of_run.groupBy("set").agg(F.min("job_id").alias("job_id"))
    sets = written(of_run.join(firsts, ["set", "job_id"], "left_semi").select(
        "set", F.col("job_id").alias("first"), "messages", F.size("messages").alias("n")), "message-sets")

    best = written(_most_similar_sets(sets, min_similarity), "most-similar-sets")
    own = of_run.select("set", "job_id", F.lit(True).alias("member"), F.size("messages").alias("shared"),
                        F.lit(1.0).alias("similarity"))
    return (latest_member_before(own.unionByName(best), id_range).where(F.col("match_id").isNotNull())
            .groupBy("job_id").agg(F.max(F.struct("similarity", "match_id", "shared")).alias("top"))
            .select("job_id", "top.match_id", F.col("top.shared").cast("bigint").alias("shared_messages"),
                    "top.similarity"))


def alike_pairs(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of sets (``job_id`` the first run of the later one, ``first`` of the earlier one) that may
    be similar enough; every pair that is similar enough is among them.

    Most sets that share a rare message have little else in common.  Each set
    brings its rarest messages along, and how many of these two sets share
    limits what they can share at all, so unlike pairs end here.
    """
    rarest = (F.col("n") - F.ceil(F.col("n") * least - SLACK) + 1).cast("int")
    rare = (sets.select("first", "n", F.slice("messages", 1, rarest).alias("rarest"))
            .select("first", "n", F.when(F.size("rarest") <= CARRIED, F.col("rarest"))
                    .otherwise(F.array().cast("array<bigint>")).alias("carried"),
                    F.posexplode("rarest").alias("at", "message")))
    a, b = rare.alias("a"), rare.alias("b")

    # messages are in one order: from a first shared one on only the shorter rest can be shared, and a
    # shared message that one of the sets does not carry lies behind all those that this set carries
    needed = (F.col("a.n") + F.col("b.n")) * (least / (1 + least)) - SLACK
    rest = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    behind = F.greatest(F.col("a.n") - F.size("a.carried"), F.col("b.n") - F.size("b.carried"))
    return (a.join(b, (F.col("a.message") == F.col("b.message")) & (F.col("b.first") < F.col("a.first"))
                   & (rest >= needed) & (F.size(F.array_intersect("a.carried", "b.carried")) + behind >= needed))
            .select(F.col("a.first").alias("job_id"), F.col("b.first").alias("first")).distinct())


def _most_similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """For the first run of each set, the most similar sets that began earlier (several if they tie)."""
    later = sets.select(F.col("first").alias("job_id"), F.col("messages").alias("own"))
    shared = F.size(F.array_intersect("own", "messages"))
    scored = (alike_pairs(sets, least).join(later, "job_id").join(sets.select("first", "set", "messages"), "first")
              .select("set", "job_id", shared.alias("shared"),
                      (shared / (F.size("own") + F.size("messages") - shared)).alias("similarity"))
              .where(F.col("similarity") >= least))
    by_similarity = Window.partitionBy("job_id").orderBy(F.desc("similarity"))
    return (scored.withColumn("rank", F.rank().over(by_similarity)).where("rank = 1")
            .select("set", "job_id", F.lit(False).alias("member"), "shared", "similarity"))
