"""Intermediate tables written once under the shared checkpoint folder."""

import datetime as dt

from runlens.session import checkpoint_root, written


def test_written_keeps_rows_and_types(spark):
    schema = "k string, n bigint, ts timestamp_ntz"
    rows = [("a", 1, dt.datetime(2026, 1, 1, 0, 0, 1)), (None, None, None), ("a", 1, None)]
    df = spark.createDataFrame(rows, schema)
    back = written(df, "test_written")
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    paths = back.inputFiles()
    assert paths and all(checkpoint_root(spark).split(":")[-1] in p for p in paths)


def test_written_empty_table(spark):
    df = spark.createDataFrame([], "k string, n bigint")
    back = written(df, "test_written_empty")
    assert back.schema == df.schema and back.count() == 0
