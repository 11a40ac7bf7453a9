"""Load the relational CI tables into a clean copy with a quarantine.

Each table is read with its declared schema, checked for duplicate keys
and dangling references, and written once to ``<output>/tables/<table>``
partitioned by fate: ``fate=written`` is the clean table and
``fate=rejected`` its rejected rows, with the ``reason`` column that is
NULL in the clean rows (read the clean table with its declared schema).
A table whose exact repeats are dropped removes them among clean rows
only, in the same single write.  The rejected rows of all tables then go to
one quarantine table, ``<output>/quarantine``, which completes the load.
``output`` must not exist yet: the load writes a complete copy there and
never deletes anything; ``ci_history_load`` gives every run its own
folder, so a rerun replaces the job's output instead of appending to it.
The report counts each table's rows by fate from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.load import LOAD_RULES, with_fate, with_reject_reason
from runlens.schemas import TABLES
from runlens.session import complete_runs, partitions_for, run_folder, settings
from runlens.sources.tables import is_directory, read_table

#: Adaptive execution joins small shuffle partitions up to this size.  Sorted and
#: de-duplicated rows take many times the memory of the compressed ones.
SHUFFLE_BYTES = 16 << 20
#: Bytes of a table's files that one task reads: its keys are combined before they are shuffled.
SCAN_BYTES = 8 << 20


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return is_directory(spark, path)
    except Exception:  # a fate without rows has no folder
        return False


def load_ci_history(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Check and write every table; returns the per-table count report.

    The report is one aggregation over the inputs and the written fates of
    all tables, so counting costs one job that reads no data columns.  The
    number of tasks follows the rows, so the memory of a task does not grow
    with the tables.  Lists of rejected keys are written under the session's
    checkpoint folder.
    """
    tables = {r.name: read_table(spark, folder, r.name) for r in LOAD_RULES}
    with settings(spark, {
            "spark.sql.shuffle.partitions": partitions_for(*tables.values()),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
            "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
            "spark.sql.maxConcurrentOutputFileWriters": 2}):  # both fates at once, without sorting by fate
        return _load(spark, tables, output)


def _load(spark: SparkSession, tables: dict[str, DataFrame], output: str) -> DataFrame:
    seen = []
    for rules in LOAD_RULES:
        checked = with_reject_reason(tables[rules.name], rules, tables)
        base = f"{output}/tables/{rules.name}"
        with_fate(checked, rules).write.partitionBy("fate").parquet(base)
        name = F.lit(rules.name).alias("table")
        seen.append(tables[rules.name].select(name, F.lit("in").alias("fate")))
        seen.append(spark.read.schema("fate string").parquet(base).select(name, "fate"))
    _rejected_rows(spark, output).write.parquet(f"{output}/quarantine")
    rows = seen[0]
    for part in seen[1:]:
        rows = rows.unionByName(part)

    def fate_count(fate: str):
        return F.count(F.when(F.col("fate") == fate, 1))

    counts = rows.groupBy("table").agg(fate_count("in").alias("rows_in"),
                                       fate_count("written").alias("rows_written"),
                                       fate_count("rejected").alias("rows_rejected"))
    return counts.select("*", (F.col("rows_in") - F.col("rows_written") - F.col("rows_rejected"))
                         .alias("rows_deduplicated"))


def read_clean_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """One clean table of a load, with its declared columns."""
    return spark.read.schema(TABLES[name]).parquet(f"{output}/tables/{name}/fate=written")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected rows of every table: table, reason and the row as JSON."""
    return spark.read.schema("table string, reason string, row string").parquet(f"{output}/quarantine")


def latest_load(spark: SparkSession, folder: str) -> str | None:
    """Where the newest complete load of a folder lies; loads that failed half-way are passed over."""
    return next(reversed(complete_runs(spark, "ci_history_load", folder, last="quarantine")), None)


def _rejected_rows(spark: SparkSession, output: str) -> DataFrame:
    parts = []
    for rules in LOAD_RULES:
        path = f"{output}/tables/{rules.name}/fate=rejected"
        if not _exists(spark, path):
            continue
        columns = TABLES[rules.name].fieldNames()
        rows = spark.read.parquet(path)
        parts.append(rows.select(F.lit(rules.name).alias("table"), "reason",
                                 F.to_json(F.struct(*columns)).alias("row")))
    if not parts:
        return spark.createDataFrame([], "table string, reason string, row string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ci_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load of a folder's CI tables into a job folder; the count report."""
    return load_ci_history(spark, folder, run_folder(spark, "ci_history_load", folder))


def _load_counts_sql() -> str:
    parts = []
    for table, key, ref in (("test_runs", "id", None),
                            ("run_modules", "id", ("job_id", "test_runs")),
                            ("run_comments", "id", ("job_id", "test_runs")),
                            ("audit_events", "id", ("user_id", "accounts")),
                            ("accounts", "id", None), ("job_groups", "id", None),
                            ("cloud_instances", "id", None)):
        orphan = (f"OR (t.{ref[0]} IS NOT NULL AND t.{ref[0]} NOT IN "
                  f"(SELECT id FROM {ref[1]} WHERE id IS NOT NULL))" if ref else "")
        parts.append(f"""
SELECT '{table}' AS "table", count(*) AS rows_in,
       count(*) FILTER (WHERE NOT rej) AS rows_written,
       count(*) FILTER (WHERE rej) AS rows_rejected, 0::BIGINT AS rows_deduplicated
FROM (SELECT coalesce(t.{key} IN (SELECT {key} FROM {table} GROUP BY {key}
                                  HAVING count(*) > 1), false)
             {orphan} AS rej
      FROM {table} t)""")
    parts.append("""
SELECT 'run_settings', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM run_settings s
                              WHERE s.job_id IS NULL OR s.job_id IN (SELECT id FROM test_runs))),
       count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM test_runs
                                                                    WHERE id IS NOT NULL)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_settings s
                                        WHERE s.job_id IS NULL
                                           OR s.job_id IN (SELECT id FROM test_runs)))
                - count(*) FILTER (WHERE job_id IS NOT NULL
                                     AND job_id NOT IN (SELECT id FROM test_runs
                                                        WHERE id IS NOT NULL))
FROM run_settings""")
    return "\nUNION ALL".join(parts)


# Per-table row fates of a clean load, in plain SQL.
LOAD_COUNTS_SQL = _load_counts_sql()
