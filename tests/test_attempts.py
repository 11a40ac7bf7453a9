"""Previous attempts per scenario against a plain-Python pairing."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from runlens.operators.attempts import SCENARIO, previous_attempts
from runlens.sources.tables import read_table

from .conftest import data_root


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("id_range", [3, 1000, 1 << 20])
def test_previous_attempts(spark, scale, id_range):
    folder = os.path.join(data_root(), scale)
    runs = pq.read_table(os.path.join(folder, "test_runs.parquet")).to_pylist()
    by_scenario = collections.defaultdict(list)
    for r in runs:
        key = tuple(r[c] for c in SCENARIO)
        if None not in key:
            by_scenario[key].append(r["id"])
    expected = collections.Counter()
    for ids in by_scenario.values():
        ids.sort()
        expected.update(zip(ids, ids[1:]))
    got = collections.Counter(
        tuple(r) for r in previous_attempts(read_table(spark, folder, "test_runs"),
                                            id_range).collect())
    assert got == expected and sum(expected.values()) > 0
