"""Properties that must hold whatever the data: symmetry, idempotence,
partitioning of results, and independence from the input's partitioning."""

import datetime
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runlens import session
from runlens.operators.attempts import current_attempts, previous_attempts
from runlens.operators.settings import settings_diff
from runlens.plans.coverage import adjacent_pairs
from runlens.sources.tables import read_table

from .conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_settings_diff_joins_the_settings_once(spark):
    settings = spark.createDataFrame(
        [(1, "RAM", "1"), (1, "RAM", "3"), (1, "RAM", None), (2, "RAM", "3"), (1, "ISO", None), (2, "ISO", "x"),
         (1, "OLD", None), (2, "", "y"), (1, "NAME", "a"), (2, "NAME", "b"), (3, "RAM", "1"), (None, "RAM", "7")],
        "job_id bigint, key string, value string")
    pairs = spark.createDataFrame([(1, 2), (1, 2), (3, 3), (3, 9), (None, 3)], "left_id int, right_id int")
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        diff = settings_diff(settings, pairs)
        assert diff._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 1
        assert {tuple(row) for row in diff.collect()} == {
            (1, 2, "ISO", None, "x", "changed"), (1, 2, "OLD", None, None, "only_left"),
            (1, 2, "", None, "y", "only_right"), (3, 9, "RAM", "1", None, "only_left"),
            (None, 3, "RAM", None, "1", "only_right")}


def test_settings_diff_with_itself_is_empty_and_swap_mirrors(spark, odd):
    settings = read_table(spark, odd, "run_settings")
    ids = [r.id for r in read_table(spark, odd, "test_runs").orderBy("id").limit(40).collect()]
    pairs = spark.createDataFrame(list(zip(ids, ids[1:])), "left_id bigint, right_id bigint")
    same = spark.createDataFrame([(i, i) for i in ids], "left_id bigint, right_id bigint")
    assert settings_diff(settings, same).count() == 0
    forward = settings_diff(settings, pairs)
    backward = settings_diff(settings, pairs.select(F.col("right_id").alias("left_id"),
                                                    F.col("left_id").alias("right_id")))
    flip = (F.when(F.col("change") == "only_left", "only_right")
            .when(F.col("change") == "only_right", "only_left").otherwise(F.col("change")))
    mirrored = backward.select(F.col("right_id").alias("left_id"),
                               F.col("left_id").alias("right_id"), "key",
                               F.col("right_value").alias("left_value"),
                               F.col("left_value").alias("right_value"), flip.alias("change"))
    cols = forward.columns
    assert _rows(forward) == _rows(mirrored.select(*cols))


def test_current_attempts_idempotent_and_partition_free(spark, odd):
    runs = read_table(spark, odd, "test_runs")
    once = current_attempts(runs)
    assert _rows(current_attempts(once)) == _rows(once)
    assert _rows(current_attempts(runs.repartition(7))) == _rows(once)
    assert _rows(previous_attempts(runs.repartition(5, "test"), 4)) == \
        _rows(previous_attempts(runs))


# Generated run tables: scenarios drawn from a few values so attempts repeat.
RUN = st.tuples(st.integers(1, 60), st.sampled_from(["0100", "0101", None]),
                st.sampled_from([1, 2, None]), st.sampled_from(["boot", "net"]),
                st.sampled_from(["x86_64", "s390x"]), st.sampled_from(["A", "B", None]),
                st.sampled_from(["passed", "failed", "incomplete"]))


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RUN, min_size=1, max_size=40, unique_by=lambda r: r[0]))
def test_generated_runs(spark, rows):
    ts = datetime.datetime(2025, 1, 1)
    runs = spark.createDataFrame(
        [(i, b, g, t, a, f, res, ts) for i, b, g, t, a, f, res in rows],
        "id bigint, build string, group_id bigint, test string, arch string, flavor string, "
        "result string, t_created timestamp_ntz")
    cols = ["id", "build", "group_id", "test", "arch", "flavor", "result"]
    got = _rows(current_attempts(runs, columns=cols))
    best = {}
    for i, b, g, t, a, f, res in rows:
        key = (b, g, t, a, f)
        if None not in key and (key not in best or i > best[key][0]):
            best[key] = (i, b, g, t, a, f, res)
    assert got == sorted(best.values())
    assert _rows(previous_attempts(runs, 8)) == _rows(previous_attempts(runs.repartition(3)))
