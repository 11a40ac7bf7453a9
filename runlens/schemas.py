"""Declared schemas of the CI tables. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TEST_RUNS = _struct(
    ("id", _L), ("group_id", _L), ("name", _S), ("test", _S), ("distri", _S),
    ("version", _S), ("flavor", _S), ("arch", _S), ("build", _S), ("machine", _S),
    ("state", _S), ("result", _S), ("assigned_worker_id", _L),
    ("t_created", _TS), ("t_started", _TS), ("t_finished", _TS))
RUN_MODULES = _struct(("id", _L), ("job_id", _L), ("name", _S), ("script", _S),
                      ("result", _S), ("t_created", _TS))
RUN_SETTINGS = _struct(("job_id", _L), ("key", _S), ("value", _S))
RUN_COMMENTS = _struct(("id", _L), ("job_id", _L), ("text", _S))
AUDIT_EVENTS = _struct(("id", _L), ("user_id", _L), ("event", _S), ("event_data", _S),
                       ("t_created", _TS))
ACCOUNTS = _struct(("id", _L), ("nickname", _S))
CLOUD_INSTANCES = _struct(("id", _L), ("provider", _S), ("first_seen", _TS),
                          ("vault_namespace", _S), ("instance_type", _S))
JOB_LOGS = _struct(("job_id", _L), ("line_no", _I), ("line", _S))
JOB_EVENTS = _struct(("topic", _S), ("body", T.BinaryType()), ("published_at", _TS))
JOB_GROUPS = _struct(("id", _L), ("name", _S), ("parent_id", _L))
GROUP_TEMPLATES = _struct(("group_id", _L), ("template", _S))
GROUP_COMMENTS = _struct(("id", _L), ("scope", _S), ("group_id", _L), ("text", _S),
                         ("bugrefs", T.ArrayType(_S, True)))
MODULE_DETAILS = _struct(("module_id", _L), ("seconds", _L), ("needles", T.ArrayType(_S, True)))
ASSET_INVENTORIES = _struct(("id", _L), ("place", _S), ("asset_type", _S), ("name", _S),
                            ("size_bytes", _L), ("t_added", _TS))
SCHEDULE_LOG = _struct(
    ("request_id", _L), ("distri", _S), ("version", _S), ("flavor", _S), ("arch", _S), ("build", _S),
    ("test", _S), ("alias", _S), ("iso", _S), ("noiso", T.BooleanType()), ("snapshot", T.BooleanType()),
    ("nostartafter", T.BooleanType()), ("branch", _S), ("params", _S), ("priority", _I), ("t_requested", _TS),
    ("ids", T.ArrayType(_L, True)),
    ("failed", T.ArrayType(_struct(("job_id", _L), ("error_messages", T.ArrayType(_S, True))), True)))
STORED_DOCUMENTS = _struct(
    ("id", _L), ("kind", _S), ("job_id", _L), ("group_id", _L), ("package", _S), ("pos", _I),
    ("path", _S), ("t_exported", _TS), ("document", _S))

TABLES: dict[str, T.StructType] = {
    "test_runs": TEST_RUNS,
    "run_modules": RUN_MODULES,
    "run_settings": RUN_SETTINGS,
    "run_comments": RUN_COMMENTS,
    "audit_events": AUDIT_EVENTS,
    "accounts": ACCOUNTS,
    "cloud_instances": CLOUD_INSTANCES,
    "job_logs": JOB_LOGS,
    "job_events": JOB_EVENTS,
    "job_groups": JOB_GROUPS,
    "group_templates": GROUP_TEMPLATES,
    "group_comments": GROUP_COMMENTS,
    "module_details": MODULE_DETAILS,
    "asset_inventories": ASSET_INVENTORIES,
    "schedule_log": SCHEDULE_LOG,
    "stored_documents": STORED_DOCUMENTS,
}
