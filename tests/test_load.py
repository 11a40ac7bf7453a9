"""Clean load of the CI tables: counts against SQL, rejects against Python."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from runlens import session
from runlens.operators.load import LOAD_RULES, TableRules, with_reject_reason
from runlens.plans import load
from runlens.plans.load import (LOAD_COUNTS_SQL, ci_history_load, latest_load, load_ci_history, read_clean_table,
                               read_quarantine)
from runlens.schemas import TABLES
from tests.compare import assert_same, duck

from .conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, name + ".parquet")).to_pylist()


def py_fates(folder):
    """(table -> Counter of reasons) and written counts, computed row by row."""
    tables = {r.name: _rows(folder, r.name) for r in LOAD_RULES}
    fates = {}
    for rules in LOAD_RULES:
        rows = tables[rules.name]
        counts = collections.Counter(r[rules.key] for r in rows) if rules.key else None
        reasons, kept = collections.Counter(), []
        for r in rows:
            if rules.key and counts[r[rules.key]] > 1:
                reasons["duplicate_key"] += 1
                continue
            orphan = False
            for column, parent, pkey in rules.references:
                ids = {p[pkey] for p in tables[parent]}
                orphan |= r[column] is not None and r[column] not in ids
            if orphan:
                reasons["orphan"] += 1
                continue
            kept.append(r)
        written = len({tuple(sorted(r.items())) for r in kept}) if rules.dedupe_rows else len(kept)
        fates[rules.name] = (len(rows), written, reasons)
    return fates


def test_load_counts_and_rejects(spark, folder, tmp_path):
    out = str(tmp_path / "load")
    report = load_ci_history(spark, folder, out)
    assert_same(report, duck(folder), LOAD_COUNTS_SQL)
    again = load_ci_history(spark, folder, str(tmp_path / "load-again"))
    assert sorted(again.collect()) == sorted(report.collect())
    with pytest.raises(Exception):           # an existing output is never overwritten
        load_ci_history(spark, folder, out)
    expected = py_fates(folder)
    got = {r.table: (r.rows_in, r.rows_written, r.rows_rejected, r.rows_deduplicated)
           for r in report.collect()}
    rejects = collections.defaultdict(collections.Counter)
    for r in read_quarantine(spark, out).collect():
        rejects[r.table][r.reason] += 1
    for name, (rows_in, written, reasons) in expected.items():
        assert got[name][:3] == (rows_in, written, sum(reasons.values())), name
        assert sum(got[name][1:]) == rows_in
        assert rejects[name] == reasons, name
        clean = read_clean_table(spark, out, name)
        assert clean.count() == written and clean.columns == spark.read.parquet(
            os.path.join(folder, name + ".parquet")).columns


def test_half_finished_loads_are_passed_over(spark, sf0001, monkeypatch):
    assert latest_load(spark, "no such folder") is None
    ci_history_load(spark, sf0001)
    complete = latest_load(spark, sf0001)

    def fail(*args):
        raise RuntimeError("the load stops here")

    monkeypatch.setattr(load, "_rejected_rows", fail)
    with pytest.raises(RuntimeError):
        ci_history_load(spark, sf0001)
    assert latest_load(spark, sf0001) == complete
    assert read_clean_table(spark, complete, "test_runs").count() > 0


def test_more_rows_get_more_tasks_instead_of_larger_ones(spark, tmp_path, monkeypatch):
    rows = {"run_settings": [(job, f"KEY{n}", str(job)) for job in range(400) for n in (1, 2, 3, 3)],
            "test_runs": [(job, *[None] * 15) for job in range(400)]}
    for rules in LOAD_RULES:
        spark.createDataFrame(rows.get(rules.name, []), TABLES[rules.name]).write.parquet(
            f"{tmp_path}/in/{rules.name}.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(load, "SHUFFLE_BYTES", 1000, raising=False)
    own = {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
           "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    before = dict(spark.conf.getAll)
    with session.settings(spark, own):
        report = load_ci_history(spark, f"{tmp_path}/in", f"{tmp_path}/out").where("table = 'run_settings'").first()
    assert dict(spark.conf.getAll) == before
    assert tuple(report) == ("run_settings", 1600, 1200, 0, 400)
    files = os.listdir(f"{tmp_path}/out/tables/run_settings/fate=written")
    sizes = [pq.read_metadata(f"{tmp_path}/out/tables/run_settings/fate=written/{f}").num_rows
             for f in files if f.endswith(".parquet")]
    assert sum(sizes) == 1200 and max(sizes) <= 250


def test_rows_are_shuffled_only_to_meet_many_rejected_keys(spark):
    rules = TableRules("rows", "id", (("job_id", "runs", "id"),))
    clean = spark.range(50_000).selectExpr("id", "id % 20000 AS job_id")
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 20_000}):
        for rows, runs, reasons, shuffled in [
                (clean, 20_000, {None: 50_000}, False),
                (clean.union(clean.limit(2)), 19_999, {None: 49_996, "duplicate_key": 4, "orphan": 2}, False),
                (clean.union(clean), 20_000, {"duplicate_key": 100_000}, True),
                (clean, 0, {"orphan": 50_000}, True)]:
            checked = with_reject_reason(rows, rules, {"runs": spark.range(runs)})
            assert ("SortMergeJoin" in checked._jdf.queryExecution().executedPlan().toString()) == shuffled
            assert {r["_reason"]: r["count"] for r in checked.groupBy("_reason").count().collect()} == reasons
