"""Relational CI tables stored as Parquet, one table per file or folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runlens.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one CI table with its declared schema.

    Parquet keeps filters and column pruning at the scan, so callers simply
    select and filter what they need.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str) -> None:
    """Register every CI table as a temporary view for ad-hoc SQL."""
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)


class CiTables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @cached_property
    def test_runs(self) -> DataFrame:
        return self._read("test_runs")

    @cached_property
    def run_modules(self) -> DataFrame:
        return self._read("run_modules")

    @cached_property
    def run_settings(self) -> DataFrame:
        return self._read("run_settings")

    @cached_property
    def run_comments(self) -> DataFrame:
        return self._read("run_comments")

    @cached_property
    def audit_events(self) -> DataFrame:
        return self._read("audit_events")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def cloud_instances(self) -> DataFrame:
        return self._read("cloud_instances")

    @cached_property
    def job_logs(self) -> DataFrame:
        return self._read("job_logs")

    @cached_property
    def job_events(self) -> DataFrame:
        return self._read("job_events")

    @cached_property
    def job_groups(self) -> DataFrame:
        return self._read("job_groups")

    @cached_property
    def group_templates(self) -> DataFrame:
        return self._read("group_templates")

    @cached_property
    def group_comments(self) -> DataFrame:
        return self._read("group_comments")

    @cached_property
    def module_details(self) -> DataFrame:
        return self._read("module_details")

    @cached_property
    def asset_inventories(self) -> DataFrame:
        return self._read("asset_inventories")

    @cached_property
    def schedule_log(self) -> DataFrame:
        return self._read("schedule_log")

    @cached_property
    def stored_documents(self) -> DataFrame:
        return self._read("stored_documents")
