"""Package specs: current version and source, outdated packages, bump plans.

Input is one row per package file (``package, pos, filename, content``).
Each package's first ``.spec`` file (lowest position) gives the first
``Version:`` and ``Source:`` values, trimmed.  Versions compare by PEP 440
(``1.10 > 1.9``, ``1.0 == 1``, ``2.0rc1 < 2.0``), which Spark has no
function for.  So each distinct version gets a sortable text, once, from an
Arrow-batched pandas UDF, and Spark compares those; everything else is a
column expression or an equi-join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from runlens.functions.text import strip_ws
from runlens.session import written

def _field(line: Column) -> Column:
    """The name before a line's first colon, without white space around it."""
    return strip_ws(F.substring_index(line, ":", 1))


def _value(line: Column) -> Column:
    """What follows a line's first colon."""
    return F.substring(line, F.locate(":", line) + 1, F.length(line))


def _first_value(text: str, name: str) -> Column:
    """The value of the first line with that field, NULL when there is none or it is empty."""
    own = F.filter(F.split(text, "\n"), lambda line: line.contains(":") & (_field(line) == name))
    return F.nullif(strip_ws(_value(F.get(own, F.lit(0)))), F.lit(""))


def spec_fields(package_files: DataFrame) -> DataFrame:
    """Per package: its first spec file's name, version, source and text.

    ``reject`` names what is missing ('no_spec', 'no_version', 'no_source').
    """
    is_spec = F.col("filename").endswith(".spec")
    first = package_files.groupBy("package").agg(
        F.min_by(F.struct("filename", "content"), F.when(is_spec, F.col("pos"))).alias("_spec"))
    fields = first.select("package", F.col("_spec.filename").alias("spec_file"),
                          F.col("_spec.content").alias("content"))
    reject = (F.when(F.col("spec_file").isNull(), F.lit("no_spec"))
              .when(F.col("version").isNull(), F.lit("no_version"))
              .when(F.col("source").isNull(), F.lit("no_source")))
    return fields.select(
        "package", "spec_file", _first_value("content", "Version").alias("version"),
        _first_value("content", "Source").alias("source"), "content").withColumn("reject", reject)


def sort_text(version: str | None) -> str | None:
    """A text that sorts among others as the version does (PEP 440); None for an invalid version."""
    from packaging.version import InvalidVersion, Version
    try:
        v = Version(version or "")
    except InvalidVersion:
        return None

    def number(n: int) -> str:  # longer numbers are greater
        return f"{len(str(n)):04}{n}"

    release = list(v.release)
    while release and release[-1] == 0:
        release.pop()
    if v.pre:
        pre = f"1{v.pre[0]}{number(v.pre[1])}"
    else:  # a mere development release comes before all others, a final one after them
        pre = "0" if v.dev is not None and v.post is None else "2"
    post = "0" if v.post is None else "1" + number(v.post)
    dev = "2" if v.dev is None else "1" + number(v.dev)
    local = "".join("+2" + number(int(part)) if part.isdigit() else f"+1{part}!"
                    for part in (v.local or "").split(".") if part)
    return f"{number(v.epoch)}{''.join('.' + number(n) for n in release)}!{pre}{post}{dev}{local}"


@pandas_udf(T.StringType())
def version_order(versions: pd.Series) -> pd.Series:
    return versions.map(sort_text)


def outdated_packages(specs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Packages whose current version is strictly below the wanted one.

    ``wanted``: ``package, wanted_version``.  Rows whose versions cannot be
    compared come out with ``reject`` = 'unparsable_version' instead.
    """
    joined = specs.join(wanted, "package")
    both = F.explode(F.array_distinct(F.array("version", "wanted_version"))).alias("own")
    orders = joined.select(both).where(F.col("own").isNotNull()).distinct().withColumn("order", version_order("own"))
    orders = written(orders, "version-order")
    for column in ("version", "wanted_version"):
        joined = joined.join(orders.select(F.col("own").alias(column), F.col("order").alias(f"{column}_order")),
                             column, "left")
    comparable = F.col("version_order").isNotNull() & F.col("wanted_version_order").isNotNull()
    reject = F.coalesce(F.col("reject"), F.when(~comparable, F.lit("unparsable_version")))
    return (joined.withColumn("reject", reject)
            .where(F.col("reject").isNotNull() | (F.col("version_order") < F.col("wanted_version_order")))
            .drop("version_order", "wanted_version_order"))


def _with_version(line: Column, version: Column) -> Column:
    """A ``Version:`` line with another value; the space around the value stays."""
    value = strip_ws(_value(line))
    return F.when(line.contains(":") & (_field(line) == "Version") & (value != ""),
                  F.concat(F.substring_index(line, ":", 1), F.lit(":"),
                           F.replace(_value(line), value, version))).otherwise(line)


def spec_bump_plan(outdated: DataFrame) -> DataFrame:
    """For each outdated package: the new source URL, new and old archive names
    and the spec text with the value of every ``Version:`` line set to the wanted one.
    Packages with a ``reject`` stay, without a plan."""
    new_url = F.replace(F.col("source"), F.lit("%{version}"), F.col("wanted_version"))
    path = F.coalesce(F.try_parse_url(new_url, F.lit("PATH")), new_url)
    new_name = F.substring_index(path, "/", -1)
    old_name = F.replace(new_name, F.col("wanted_version"), F.col("version"))
    new_text = F.array_join(F.transform(F.split("content", "\n"), lambda line: _with_version(
        line, F.col("wanted_version"))), "\n")
    plan = {"new_source_url": new_url, "new_archive": new_name, "old_archive": old_name,
            "new_spec_text": new_text}
    return outdated.select("package", F.col("version").alias("current_version"), "wanted_version",
                           *[F.when(F.col("reject").isNull(), value).alias(name) for name, value in plan.items()],
                           "reject")
