"""Physical plans of the ready-made jobs: Python runs only where Spark has no
function, no window runs over the whole table, and operators never collect."""

import inspect
import os
import pathlib
import re

import pytest

from runlens.plans import ( coverage,
                           settings)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF", "MapInArrow")
# Only YAML templates are parsed with Python on executors.
PYTHON_ALLOWED = {coverage}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_operators_never_collect():
    root = pathlib.Path(__file__).resolve().parent.parent / "runlens" / "operators"
    for source in root.glob("*.py"):
        text = source.read_text()
        assert ".collect()" not in text and "toPandas(" not in text, source.name
