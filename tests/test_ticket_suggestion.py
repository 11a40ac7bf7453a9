"""Ticket suggestions against a plain-Python version over the same tables."""

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from runlens.plans.review import failure_ticket_suggestion

from .conftest import data_root

TICKET = re.compile(r"(?i)(?:poo|bsc)#[0-9]+")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, name + ".parquet")).to_pylist()


def py_suggestions(folder):
    runs = [r for r in _rows(folder, "test_runs") if r["result"] == "failed"]
    first = {}
    for m in _rows(folder, "run_modules"):
        if m["result"] == "failed":
            key = (m["id"], m["name"], m["script"])
            if m["job_id"] not in first or key < first[m["job_id"]]:
                first[m["job_id"]] = key
    script = {r["id"]: first[r["id"]][2] if r["id"] in first else None for r in runs}
    comments = _rows(folder, "run_comments")
    commented = {c["job_id"] for c in comments}
    cites = collections.defaultdict(set)
    for c in comments:
        for t in TICKET.findall(c["text"] or ""):
            cites[c["job_id"]].add(t.lower())

    def model(keyf):
        per = collections.defaultdict(collections.Counter)
        for r in runs:
            for t in cites.get(r["id"], ()):
                per[keyf(r)][t] += 1
        totals = collections.Counter(keyf(r) for r in runs if cites.get(r["id"]))
        best = {}
        for k, counter in per.items():
            ticket, support = min(counter.items(), key=lambda kv: (-kv[1], kv[0]))
            best[k] = (ticket, support, support / totals[k])
        return best

    sig = model(lambda r: (r["test"], script[r["id"]] or ""))
    by_script = model(lambda r: script[r["id"]] or "")
    out = {}
    for r in runs:
        if r["id"] in commented:
            continue
        s = script[r["id"]] or ""
        if (r["test"], s) in sig:
            out[r["id"]] = (r["test"], script[r["id"]]) + sig[(r["test"], s)] + ("test_and_script",)
        elif s in by_script:
            out[r["id"]] = (r["test"], script[r["id"]]) + by_script[s] + ("script",)
        else:
            out[r["id"]] = (r["test"], script[r["id"]], None, None, None, None)
    return out


def test_suggestions_match_python(spark, folder):
    got = {r.job_id: (r.test, r.script, r.suggested_ticket, r.support, r.confidence, r.matched_on)
           for r in failure_ticket_suggestion(spark, folder).collect()}
    expected = py_suggestions(folder)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[:4] == v[:4] and g[5] == v[5], k
        assert (g[4] is None and v[4] is None) or abs(g[4] - v[4]) < 1e-12
    assert any(v[2] is not None for v in expected.values())
