"""Every job with expected-result SQL returns the same rows as DuckDB on the shared tables."""

from __future__ import annotations

import pytest

from obsmart.plans import fetch_jobs as FJ
from obsmart.plans import history_jobs as HJ
from obsmart.plans import payload_jobs as PJ
from tests.compare import assert_same_rows
from tests.conftest import data_dir


ZONE_CASES = [
    (PJ.daily_quality_trend, PJ.DAILY_QUALITY_TREND_SQL),
    (PJ.landing_partition_counts, PJ.LANDING_PARTITION_COUNTS_SQL),
    (PJ.landing_path, PJ.LANDING_PATH_SQL),
    (HJ.daily_city_summary, HJ.DAILY_CITY_SUMMARY_SQL),
    (HJ.hourly_temperature_profile, HJ.HOURLY_TEMPERATURE_PROFILE_SQL),
    (HJ.freshness, HJ.FRESHNESS_SQL),
    (FJ.fetch_status_daily, FJ.FETCH_STATUS_DAILY_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
@pytest.mark.parametrize("job,sql", ZONE_CASES, ids=[c[0].__name__ for c in ZONE_CASES])
def test_utc_derived_values_ignore_the_session_zone(spark, job, sql, zone):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = job(spark, folder)
        assert_same_rows(df, sql, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
