"""Column functions give the same answer in every session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsmart.functions import (
    epoch_to_timestamp,
    iso_utc,
    mask_query_parameter,
    search_key,
    search_rejection_reason,
    utc_date,
    whole_seconds_between,
)

ZONES = ["UTC", "Europe/Warsaw", "America/Los_Angeles", "Asia/Kolkata"]


@pytest.fixture(params=ZONES)
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_and_iso_text_are_utc(spark, zone):
    df = spark.createDataFrame([(1761438600,), (1772323199,), (-1,), (None,)], "s long").select(
        epoch_to_timestamp("s").alias("t")
    )
    df = df.select(utc_date("t").alias("d"), iso_utc("t").alias("iso"), iso_utc(F.col("t") + F.expr("INTERVAL 0.25 SECONDS"), "+00:00").alias("frac"))
    rows = df.collect()
    assert [r.d for r in rows] == [dt.date(2025, 10, 26), dt.date(2026, 2, 28), dt.date(1969, 12, 31), None]
    assert [r.iso for r in rows] == ["2025-10-26T00:30:00", "2026-02-28T23:59:59", "1969-12-31T23:59:59", None]
    assert rows[0].frac == "2025-10-26T00:30:00.250000+00:00"


def test_epoch_range_limits(spark):
    rows = spark.createDataFrame([(-62135596800,), (253402300799,), (253402300800,), (-62135596801,)], "s long").select(
        epoch_to_timestamp("s").isNull().alias("missing")
    ).collect()
    assert [r.missing for r in rows] == [False, False, True, True]


def test_whole_seconds_truncate_toward_zero(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(t0 + dt.timedelta(seconds=3600, microseconds=900000), t0), (t0, t0 + dt.timedelta(seconds=1, microseconds=500000))],
        "a timestamp, b timestamp",
    ).select(whole_seconds_between("a", "b").alias("s")).collect()
    assert [r.s for r in rows] == [3600, -1]


def test_search_keys(spark):
    texts = [" London ", "\t\x0bOslo\n", "", "   ", "x" * 101, "Café"]
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select(
        search_key("q").alias("k"), search_rejection_reason("q").alias("r")
    ).collect()
    assert [r.k for r in rows] == ["London", "Oslo", None, None, None, "Café"]
    assert [r.r for r in rows] == [None, None, "empty", "blank", "too_long", None]


def test_masking_removes_every_key(spark):
    # Made-up error texts carrying made-up access keys.
    texts = [
        "url: https://x.invalid/w?q=A&appid=abc123&units=metric",
        "Max retries with url: /w?q=B&appid=k9 (Caused by X)",
        "appid='q1' and appid=\"q2\"",
        None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "e string").select(mask_query_parameter("e").alias("m")).collect()
    assert rows[0].m == "url: https://x.invalid/w?q=A&appid=***&units=metric"
    assert rows[1].m == "Max retries with url: /w?q=B&appid=*** (Caused by X)"
    assert "abc123" not in "".join(r.m or "" for r in rows) and rows[3].m is None


def test_utc_text_and_hour_inside_a_local_dst_gap(spark):
    from obsmart.functions import format_utc, utc_wall_clock

    # 02:00:26 on 2026-03-08 does not exist as local time in Los Angeles.
    at = dt.datetime(2026, 3, 8, 2, 0, 26, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(at,)], "t timestamp").select(
            format_utc("t", "yyyy/MM/dd HH:mm:ss").alias("text"),
            F.hour(utc_wall_clock("t")).alias("hour"),
            F.dayofmonth(utc_wall_clock("t")).alias("day"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.text, row.hour, row.day) == ("2026/03/08 02:00:26", 2, 8)
