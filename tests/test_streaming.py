"""Stream jobs over the job-event bus against plain-Python versions.

The streams are fed the event table split into several files and read one
file per micro-batch, stopped part-way and restarted, and their final
tables are compared with a brute-force reading of the same messages.
"""

import collections
import datetime
import json
import os

import pyarrow.parquet as pq
import pytest

from runlens.streaming import jobs
from runlens.streaming.events import (decode_job_events, decoded_events, read_job_events,
                                      topic_pattern_regex)
from runlens.streaming.sinks import run_to_end

from .conftest import data_root

INT = (("id", "job_id"), ("group_id", "group_id"))
TXT = (("TEST", "test"), ("ARCH", "arch"), ("BUILD", "build"), ("FLAVOR", "flavor"),
       ("MACHINE", "machine"), ("result", "result"), ("HDD_1", "hdd_1"))


def py_decode(body):
    """(reason, fields) the way a Python consumer reads a message."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    fields = {}
    for key, col in INT:
        v = obj.get(key)
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
        fields[col] = v if ok else None
    for key, col in TXT:
        v = obj.get(key)
        fields[col] = v if isinstance(v, str) else None
    return None, fields


def events_of(folder):
    return pq.read_table(os.path.join(folder, "job_events.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_decode_matches_python(spark, folder):
    expected = collections.Counter()
    for r in events_of(folder):
        reason, fields = py_decode(r["body"])
        key = (r["topic"], r["published_at"], reason)
        expected[key + (tuple(sorted(fields.items())) if fields else ())] += 1
    got = collections.Counter()
    frame = decode_job_events(spark.read.parquet(os.path.join(folder, "job_events.parquet")))
    for r in frame.collect():
        key = (r.topic, r.published_at, r.reason)
        fields = None if r.reason else tuple(sorted((c, r[c]) for _, c in INT + TXT))
        got[key + (fields if fields else ())] += 1
    assert got == expected


def test_decode_hand_written(spark):
    # Made-up message bodies covering each way a message can be broken.
    bodies = [b'{"id": 12, "TEST": "x"}', b'{"id": 12} junk', b'{"id": 12}]',
              b'{"id": 12},"a"]', b'{"id": 1', b'[1,2]', b'5', b'\xff\xfe{"id":1}',
              b'{"id": 12.0, "result": 5}', b'{"id": "12", "result": null}',
              b'{"id":1,"id":2}', b'{"id": 1},5]', b'null', b'{"id":7,"TEST":{"a":1,"a":2}}',
              b'  {"id": 99999999999999999999} \n', b'', b'{"id": -5, "ID": 7}', b'{}']
    ts = datetime.datetime(2024, 1, 1)
    frame = spark.createDataFrame([("lab.ci.job.done", b, ts) for b in bodies],
                                  "topic string, body binary, published_at timestamp_ntz")
    got = [(r.reason, r.job_id, r.result) for r in decode_job_events(frame).collect()]
    expected = []
    for b in bodies:
        reason, fields = py_decode(b)
        expected.append((reason, fields and fields["job_id"], fields and fields["result"]))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert ("malformed_json", None, None) in got and ("invalid_utf8", None, None) in got


def test_site_and_kind(spark):
    ts = datetime.datetime(2024, 1, 1)
    frame = spark.createDataFrame([(t, b"{}", ts) for t in ("lab.ci.job.done", "a.b", "ab",
                                                            "x.y.z")],
                                  "topic string, body binary, published_at timestamp_ntz")
    got = {r.topic: (r.site, r.kind) for r in decode_job_events(frame).collect()}
    assert got == {"lab.ci.job.done": ("lab.ci", "job.done"), "a.b": (None, "a.b"),
                   "ab": (None, "ab"), "x.y.z": ("x", "y.z")}


def test_topic_patterns():
    import re
    rx = re.compile(topic_pattern_regex("*.ci.job.done"))
    assert rx.match("lab.ci.job.done") and not rx.match("a.lab.ci.job.done")
    assert re.match(topic_pattern_regex("#.job.done"), "a.b.c.job.done")
    assert not re.match(topic_pattern_regex("lab.ci.job.done"), "labXci.job.done")
    assert not re.match(topic_pattern_regex("lab.ci.job.done"), "lab.ci.job.done.x")


# --- brute-force versions of the keyed tables and alerts ----------------------

def py_rows(folder):
    for r in events_of(folder):
        reason, fields = py_decode(r["body"])
        if reason is None:
            yield r["topic"], r["published_at"], fields


def py_hourly(folder):
    acc = collections.defaultdict(lambda: [0, set()])
    for topic, ts, f in py_rows(folder):
        if topic.endswith(".job.done") and f["result"] == "failed":
            key = (topic[:-len(".job.done")], f["group_id"], ts.replace(minute=0, second=0,
                                                                       microsecond=0))
            acc[key][0] += 1
            acc[key][1].add(f["job_id"])
    return {k: (v[0], len({i for i in v[1] if i is not None})) for k, v in acc.items()}


def py_status(folder):
    acc = {}
    for topic, ts, f in py_rows(folder):
        needed = ("job_id", "group_id", "build", "test", "arch", "flavor", "result")
        if not topic.endswith(".job.done") or any(f[c] is None for c in needed):
            continue
        key = (topic[:-len(".job.done")], f["group_id"], f["build"], f["test"], f["arch"],
               f["flavor"])
        best, ids, last = acc.get(key, (None, set(), None))
        cand = (f["job_id"], ts, f["result"])
        acc[key] = (cand if best is None or cand > best else best, ids | {f["job_id"]},
                    ts if last is None or ts > last else last)
    return {k: (b[0], b[2], len(ids), last) for k, (b, ids, last) in acc.items()}


def _split_events(folder, target, parts):
    table = pq.read_table(os.path.join(folder, "job_events.parquet"))
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append(os.path.join(target, f"part-{i:03d}.parquet"))
        pq.write_table(table.slice(i * step, step), paths[-1])
    return paths


def py_lifecycles(folder):
    acc = collections.defaultdict(lambda: {"create": set(), "done": set(), "restart": set(), "results": set()})
    for topic, ts, f in py_rows(folder):
        for kind in ("create", "done", "restart"):
            if topic.endswith(".job." + kind) and f["job_id"] is not None:
                own = acc[topic[:-len(".job." + kind)], f["job_id"]]
                own[kind].add(ts)
                if kind == "done" and f["result"] is not None:
                    own["results"].add((ts, f["result"]))
    for key, own in acc.items():
        created, done = min(own["create"], default=None), max(own["done"], default=None)
        yield (*key, created, done, max(own["results"])[1] if own["results"] else None, len(own["restart"]),
               (done - created).total_seconds() if created and done else None)


def test_log_resumes_and_reports_equal_batch(spark, folder, tmp_path):
    source, log = str(tmp_path / "events"), str(tmp_path / "log")
    paths = _split_events(folder, source, 4)
    os.makedirs(tmp_path / "later")
    held = [str(tmp_path / "later" / os.path.basename(p)) for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)          # the later files arrive after the first run

    def run():
        raw = read_job_events(spark, source, max_files_per_trigger=1)
        run_to_end(jobs.start_event_log(raw, log, str(tmp_path / "cp")))
        notes = jobs.read_event_log(spark, log, stream=True).where("decoded")
        groups = spark.createDataFrame([], "id bigint, name string")
        run_to_end(jobs.start_failure_outbox(notes, groups, str(tmp_path / "outbox"), str(tmp_path / "cp2"),
                                             "#", "", [], "S", "u/"))

    run()
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
    run()
    run()                        # nothing new: a restart adds no rows

    messages = jobs.read_event_log(spark, log)
    events = decoded_events(messages.where("decoded"))
    hourly = {tuple(r[:3]): tuple(r[3:]) for r in jobs.hourly_failure_counts(events).collect()}
    assert hourly == py_hourly(folder)
    status = {tuple(r[:6]): tuple(r[6:]) for r in jobs.scenario_status(events).collect()}
    assert status == py_status(folder)
    assert sorted(map(tuple, jobs.job_lifecycles(events).collect()), key=repr) == sorted(
        py_lifecycles(folder), key=repr)

    rejects = collections.Counter(py_decode(r["body"])[0] for r in events_of(folder))
    assert events.count() == rejects.pop(None)
    assert collections.Counter(r.reason for r in messages.where("not decoded").collect()) == rejects
    failed = sum(f["result"] == "failed" and f["test"] is not None for _, _, f in py_rows(folder))
    assert spark.read.parquet(str(tmp_path / "outbox")).count() == failed
    days = {d.name for d in os.scandir(log + "/decoded=true")}
    assert days == {f"event_date={ts.date()}" for _, ts, _ in py_rows(folder)}
    assert len(os.listdir(log + "/decoded=false")) == 1


def test_event_reports_of_a_folder_share_one_log(spark, sf0001):
    from runlens.plans import events
    for report in (events.job_event_archive, events.event_quarantine, events.failure_alert_stream,
                   events.hourly_failures_stream, events.scenario_status_from_events,
                   events.job_lifecycle_from_events):
        first = sorted(map(tuple, report(spark, sf0001).collect()), key=repr)
        assert first and sorted(map(tuple, report(spark, sf0001).collect()), key=repr) == first
    batches = os.listdir(os.path.join(events.event_log(spark, sf0001), "_spark_metadata"))
    assert [b for b in batches if not b.startswith(".")] == ["0"]


def test_alerts_match_python(spark, folder):
    from runlens.sources.tables import read_table
    groups = {r["id"]: r["name"] for r in
              pq.read_table(os.path.join(folder, "job_groups.parquet")).to_pylist()}
    expected = collections.Counter()
    for topic, ts, f in py_rows(folder):
        if not topic.endswith(".job.done") or topic.count(".") != 3:
            continue
        failed = f["result"] == "failed"
        rule1 = failed and f["test"] is not None and f["test"].startswith("cloud_")
        rule2 = failed and f["group_id"] in (4, 5)
        if topic.startswith(("lab.", "ops.")) and (rule1 or rule2):
            name = groups.get(f["group_id"])
            parts = ["S - ", f["test"], "-", f["arch"], "-", name]
            subject = "".join("None" if p is None else p for p in parts)
            body_parts = ["Build=", f["build"], "\nFlavor=", f["flavor"], "\nDisk=",
                          f["hdd_1"], "\nJobID=u/t",
                          None if f["job_id"] is None else str(f["job_id"])]
            body = "".join("None" if p is None else p for p in body_parts)
            expected[(topic, f["job_id"], name, subject, body, ts)] += 1
    events = decoded_events(decode_job_events(
        spark.read.parquet(os.path.join(folder, "job_events.parquet"))))
    notes = jobs.failure_notifications(events, read_table(spark, folder, "job_groups"),
                                       "*.ci.job.done", "cloud_", [4, 5], "S", "u/")
    got = collections.Counter(tuple(r) for r in notes.collect())
    assert got == expected and sum(got.values()) > 0
