"""Overrides and audit lines of cloned jobs, on made-up rows; hours in a zone with daylight saving."""

from runlens.functions.time import hour_start


def test_hours_do_not_follow_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-29 02:30:00' AS t").select(
            hour_start("t").cast("string").alias("hour")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.hour == "2026-03-29 02:00:00"
