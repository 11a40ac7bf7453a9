"""Text patterns for tags, ticket references and labels in comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An important-build tag: 'tag:' build ':important:' label.  The build is digits,
# optionally '-SP', one digit, '-', digits and dots; the label is ASCII word
# characters.  Group 1 is the build, group 2 the label.
TAG_PATTERN = r"tag:([0-9]+(?:-SP[0-9]-[0-9.]+)?):important:([A-Za-z0-9_]+)"

# A ticket reference: 'poo#' or 'bsc#' and digits, any letter case.
TICKET_PATTERN = r"(?i)(?:poo|bsc)#[0-9]+"

# A forced-result label: result of lower-case ASCII letters or underscores and an
# optional ':' ticket running to the next white space.
FORCE_LABEL_PATTERN = r"label:force_result:([a-z_]+)(?::([^\s]*))?"


def extract_tag(text: str | Column) -> Column:
    """The first tag in a text as ``struct(build, label)``, NULL without one."""
    text = F.col(text) if isinstance(text, str) else text
    has = text.rlike(TAG_PATTERN)
    return F.when(has, F.struct(
        F.regexp_extract(text, TAG_PATTERN, 1).alias("build"),
        F.regexp_extract(text, TAG_PATTERN, 2).alias("label")))


def ticket_refs(text: str | Column) -> Column:
    """Distinct lower-case ticket references found anywhere in a text."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(text, F.lit("((?i)(?:poo|bsc)#[0-9]+)"), 1)
    return F.array_distinct(F.transform(F.coalesce(found, F.array()), lambda t: F.lower(t)))


def strip_ws(text: str | Column) -> Column:
    """Trim white space (not only blanks) at both ends of a text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def asset_kind(filename: str | Column) -> Column:
    """'iso' for names ending 'iso', 'hdd' for names ending 'qcow2', else 'unsupported'.

    Case-sensitive and no dot required, as image names are matched by suffix.
    """
    filename = F.col(filename) if isinstance(filename, str) else filename
    return (F.when(filename.endswith("iso"), "iso")
            .when(filename.endswith("qcow2"), "hdd").otherwise("unsupported"))
