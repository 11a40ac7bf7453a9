"""Spark session and shared-folder helpers."""

from __future__ import annotations

import datetime
import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}
#: Rows that one task of a shuffle sorts or groups, on average.
ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", app_name: str = "runlens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the library expects.

    UTC session time zone (all timestamps are zone-less), adaptive query
    execution with partition coalescing and skew-join splitting, and no web UI.
    Extra ``conf`` entries are passed through unchanged.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).
    Only a local-mode session without that setting gets a fresh folder of its
    own; on a cluster the setting is required, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    app_id = sc.applicationId
    if app_id not in _LOCAL_DIRS:
        _LOCAL_DIRS[app_id] = tempfile.mkdtemp(prefix="runlens-")
        sc.setCheckpointDir(_LOCAL_DIRS[app_id])
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's output and stream checkpoints.

    Keyed by the job name and a digest of its input paths, so that rerunning a
    job over the same input resumes (streams) or replaces (batch) its own
    output, and a job over other input never mixes with it.
    """
    digest = hashlib.sha1("\0".join(os.path.abspath(p) if "://" not in p else p
                                     for p in inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/runlens/{job}/{digest}"


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new, not yet existing folder for one run of a batch job.

    Every run writes its whole output into its own folder, so a rerun
    replaces the job's result without deleting or overwriting anything an
    earlier run wrote; the newest run folder is the job's current output.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{job_folder(spark, job, *inputs)}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def complete_runs(spark: SparkSession, job: str, *inputs: str, last: str = "") -> list[str]:
    """The run folders whose output is complete, oldest first.

    Spark marks a finished write with ``_SUCCESS``; ``last`` names the table
    that the job writes last, if it writes several.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(job_folder(spark, job, *inputs))
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath().toString() for s in files.listStatus(root)] if files.exists(root) else []
    return sorted(run for run in runs
                  if files.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/{last}/_SUCCESS".replace("//_", "/_"))))


def partitions_for(*tables: DataFrame) -> int:
    """How many shuffle partitions the rows of ``tables`` need: the session's number, or more,
    so that a task's memory does not grow with the tables."""
    spark = tables[0].sparkSession
    rows = sum(table.count() for table in tables)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Runs a block with other session settings, then puts the former ones back."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder
    and read back: later steps that read it several times scan the written
    rows instead of recomputing them, and the lineage ends there."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
