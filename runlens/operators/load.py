"""Loading the CI history: key and reference checks before tables are written.

Every row gets one fate: written, rejected (with a reason) or, for tables
without a key, deduplicated when it exactly repeats another clean row.

Only keys are shuffled to find the repeated ones, and only distinct
references to find those that the parent's keys as read lack.  Both lists
are written before they are joined to the table: their size is then known,
so Spark broadcasts a short list and leaves the rows where they were read,
and shuffles the rows only to meet a long one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import written

DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"


@dataclass(frozen=True)
class TableRules:
    """How one table is checked: its key (first column) and its references."""
    name: str
    key: str | None
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent key)
    dedupe_rows: bool = False


LOAD_RULES = (
    TableRules("test_runs", "id"),
    TableRules("run_modules", "id", (("job_id", "test_runs", "id"),)),
    TableRules("run_settings", None, (("job_id", "test_runs", "id"),), dedupe_rows=True),
    TableRules("run_comments", "id", (("job_id", "test_runs", "id"),)),
    TableRules("audit_events", "id", (("user_id", "accounts", "id"),)),
    TableRules("accounts", "id"),
    TableRules("job_groups", "id"),
    TableRules("cloud_instances", "id"),
)


def with_reject_reason(table: DataFrame, rules: TableRules,
                       parents: dict[str, DataFrame]) -> DataFrame:
    """The table with ``_reason``: 'duplicate_key', 'orphan' or NULL.

    A key that occurs more than once rejects every copy.  A reference that is
    not NULL and not among the parent's keys makes the row an orphan.
    """
    reason = F.lit(None).cast("string")
    out = table
    if rules.key is not None:
        dups = written(table.groupBy(F.col(rules.key).alias("_dup_key")).count().where("count > 1")
                       .select("_dup_key"), f"{rules.name}-duplicate-keys").withColumn("_dup", F.lit(True))
        out = out.join(dups, out[rules.key].eqNullSafe(dups["_dup_key"]), "left").drop("_dup_key")
        reason = F.when(F.col("_dup"), F.lit(DUPLICATE_KEY))
    for i, (column, parent, parent_key) in enumerate(rules.references):
        flag = f"_orphan{i}"
        keys = parents[parent].select(F.col(parent_key).alias("_ref"))
        absent = written(table.select(F.col(column).alias("_ref")).where("_ref IS NOT NULL").distinct()
                         .join(keys, "_ref", "left_anti"), f"{rules.name}-absent-{parent}").withColumn(flag, F.lit(True))
        out = out.join(absent, out[column] == absent["_ref"], "left").drop("_ref")
        reason = F.coalesce(reason, F.when(F.col(flag), F.lit(ORPHAN)))
    return out.select(*table.columns, reason.alias("_reason"))


def with_fate(checked: DataFrame, rules: TableRules) -> DataFrame:
    """Every row to write, with ``fate`` ('written' or 'rejected') and ``reason``.

    Where exact repeats are dropped, only clean rows collapse: each rejected
    row carries a tag of its own through the de-duplication, so every copy of
    it stays in the quarantine.  Both fates leave one shuffle.  It deals the
    rows out by ranges of all their columns: repeats meet, neighbours stay
    together and compress well, and a job with very many rows is divided.
    """
    rejected = F.col("_reason").isNotNull()
    fate = F.when(rejected, F.lit("rejected")).otherwise(F.lit("written"))
    if rules.dedupe_rows:
        tagged = checked.withColumn("_copy", F.when(rejected, F.monotonically_increasing_id()))
        checked = tagged.repartitionByRange(*tagged.drop("_reason", "_copy").columns).dropDuplicates().drop("_copy")
    return checked.withColumn("fate", fate).withColumnRenamed("_reason", "reason")
