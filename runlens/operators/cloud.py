"""Cloud VM usage seen by the instance clean-up service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.time import DateLike, midnight


def instance_types(instances: DataFrame, provider: str) -> DataFrame:
    """Distinct non-NULL instance types used at one provider."""
    return (instances.where((F.col("provider") == provider) & F.col("instance_type").isNotNull())
            .select(F.col("instance_type").alias("type")).distinct())


def instance_type_counts(instances: DataFrame, provider: str, as_of: DateLike,
                         namespace: str | None = None) -> DataFrame:
    """VMs per instance type first seen in the month before ``as_of``, fewest first."""
    cond = (F.col("provider") == provider) & (
        F.col("first_seen") > midnight(as_of, months_before=1))
    if namespace is not None:
        cond = cond & (F.col("vault_namespace") == namespace)
    return (instances.where(cond)
            .groupBy(F.col("instance_type").alias("type"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("count", F.asc_nulls_first("type")))


def cloud_usage_by_month(instances: DataFrame) -> DataFrame:
    """Per provider, namespace and month first seen: VMs, distinct types, untyped."""
    return (instances
            .groupBy("provider", "vault_namespace",
                     F.trunc(F.to_date("first_seen"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("vms"),
                 F.count_distinct("instance_type").alias("types"),
                 F.count(F.when(F.col("instance_type").isNull(), 1)).alias("untyped")))
