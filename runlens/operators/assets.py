"""Which assets a build needs, and where each one can come from.

Asset names are built from name templates whose ``{column}`` placeholders
are filled from each build row, e.g.
``{distri}-{version}-{flavor}-{arch}-Build{build}-Media1.iso``.  Each name
is then looked up in the local inventory (``present``), else at the source
(``download``), else it is ``unavailable``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.attempts import latest_build_per_group

# The images a build is installed from and booted with, named as in job settings.
ASSET_TEMPLATES = (
    ("iso", "{distri}-{version}-{flavor}-{arch}-Build{build}-Media1.iso"),
    ("hdd", "{distri}-{version}-{arch}-{build}-{flavor}.qcow2"),
)

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def template_name(template: str) -> Column:
    """A column expression filling a name template from the row's columns."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.col(m.group(1)).cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def latest_build_products(runs: DataFrame) -> DataFrame:
    """The products (distri, version, flavor, arch) each group ran in its latest build."""
    latest = latest_build_per_group(runs)
    return (runs.join(latest, ["group_id", "build"], "left_semi")
            .select("group_id", "build", "distri", "version", "flavor", "arch").distinct())


def needed_assets(builds: DataFrame, templates: Sequence[tuple[str, str]] = ASSET_TEMPLATES,
                  keys: Sequence[str] = ("group_id", "build")) -> DataFrame:
    """One row per build key, asset type and asset name (each name once).

    Templates expand in place with an array of structs and ``explode``; no
    join with a template table is needed.  A name with a NULL part is left out.
    """
    expanded = F.array(*[F.struct(F.lit(kind).alias("asset_type"),
                                  template_name(t).alias("name")) for kind, t in templates])
    return (builds.select(*keys, F.explode(expanded).alias("_a"))
            .select(*keys, "_a.asset_type", "_a.name")
            .where(F.col("name").isNotNull()).distinct())


def asset_sync_plan(needed: DataFrame, local: DataFrame, remote: DataFrame) -> DataFrame:
    """Each needed asset marked ``present``, ``download`` or ``unavailable``.

    ``local`` and ``remote`` are inventories of ``asset_type, name``; each is
    reduced to distinct names and left-joined on type and name.
    """
    here = local.select("asset_type", "name").distinct().withColumn("_local", F.lit(True))
    there = remote.select("asset_type", "name").distinct().withColumn("_remote", F.lit(True))
    marked = needed.join(here, ["asset_type", "name"], "left").join(there, ["asset_type", "name"],
                                                                   "left")
    action = (F.when(F.col("_local"), F.lit("present"))
              .when(F.col("_remote"), F.lit("download"))
              .otherwise(F.lit("unavailable")))
    return marked.withColumn("action", action).drop("_local", "_remote")
