"""Cloud VM usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import cloud as C
from runlens.sources.tables import CiTables


def instance_types(spark: SparkSession, folder: str, provider: str = "NIMBUS") -> DataFrame:
    """Distinct instance types at one provider."""
    return C.instance_types(CiTables(spark, folder).cloud_instances, provider)


NIMBUS_INSTANCE_TYPES_SQL = """
SELECT DISTINCT instance_type AS type FROM cloud_instances
WHERE provider = 'NIMBUS' AND instance_type IS NOT NULL
"""


def instance_type_counts(spark: SparkSession, folder: str, provider: str = "NIMBUS",
                         as_of: str = "2026-03-31", namespace: str | None = "qac-main") -> DataFrame:
    """VMs per instance type in the month before ``as_of``."""
    return C.instance_type_counts(CiTables(spark, folder).cloud_instances, provider, as_of,
                                  namespace)


NIMBUS_TYPES_LAST_MONTH_SQL = """
SELECT instance_type AS type, count(*) AS count FROM cloud_instances
WHERE provider = 'NIMBUS' AND vault_namespace = 'qac-main'
  AND first_seen > CAST(DATE '2026-03-31' - INTERVAL 1 MONTH AS TIMESTAMP)
GROUP BY instance_type ORDER BY count
"""


def cloud_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """VMs and distinct types per provider, namespace and month."""
    return C.cloud_usage_by_month(CiTables(spark, folder).cloud_instances)


MONTHLY_CLOUD_USAGE_SQL = """
SELECT provider, vault_namespace, CAST(date_trunc('month', first_seen) AS DATE) AS month,
       count(*) AS vms, count(DISTINCT instance_type) AS types,
       count(*) FILTER (WHERE instance_type IS NULL) AS untyped
FROM cloud_instances GROUP BY 1, 2, 3
"""
