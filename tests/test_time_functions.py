"""Zone-free time arithmetic: the session time zone never shifts a result."""

import datetime as dt

from pyspark.sql import functions as F

from listwise.functions import dates


def test_hours_and_epoch_across_a_daylight_saving_gap(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    row = spark.range(1).select(
        dates.ntz_literal("2026-03-07 08:48:09").alias("a"),
        dates.ntz_literal("2026-03-08 02:48:07.670785").alias("b")).select(
        dates.hours_between("a", "b").alias("h"),
        dates.ntz_to_epoch_seconds(F.col("b")).alias("s"),
        dates.epoch_seconds_to_ntz(dates.ntz_to_epoch_seconds(F.col("b"))).alias("back")).first()
    assert abs(row.h - (17 * 3600 + 59 * 60 + 58.670785) / 3600) < 1e-12
    assert row.s == int(dt.datetime(2026, 3, 8, 2, 48, 7, tzinfo=dt.timezone.utc).timestamp())
    assert row.back == dt.datetime(2026, 3, 8, 2, 48, 7)


def test_add_days_clamped_keeps_null(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 11, 20, 5),), (dt.datetime(2026, 10, 1, 5),), (None,)],
        "t timestamp_ntz").select(
        dates.add_days_clamped("t", 30, dt.date(2026, 12, 1)).alias("v")).collect()
    assert [r.v for r in rows] == [dt.datetime(2026, 12, 1), dt.datetime(2026, 10, 31, 5), None]


def test_week_start_and_months(spark):
    row = spark.range(1).select(
        dates.week_start(F.lit(dt.date(2026, 11, 29))).alias("sun"),
        dates.week_start(F.lit(dt.date(2026, 11, 23))).alias("mon"),
        dates.months_before(dt.date(2028, 2, 29), 36).alias("m")).first()
    assert (row.sun, row.mon, row.m) == (dt.date(2026, 11, 23), dt.date(2026, 11, 23),
                                         dt.date(2025, 2, 28))
