"""Dashboard queries on the small warehouse, and their limits."""

from __future__ import annotations

import pytest

from obsmart.operators import serving as S
from obsmart.operators.star import city_metrics, current_attributes
from obsmart.operators.history import collection_gaps, coordinate_drift
from obsmart.operators.search import enrich_with_history, search_cards
from obsmart.functions import fixed_decimal, plain_decimal
from obsmart.plans.search_jobs import history_index
from tests.payloads import small_warehouse


SEARCH_SCHEMA = (
    "request_id bigint, query_text string, live_status int, "
    "live struct<name:string,dt:bigint,coord:struct<lon:double,lat:double>,sys:struct<country:string>,"
    "main:struct<temp:double,feels_like:double,pressure:bigint,humidity:bigint>,wind:struct<speed:double>,"
    "weather:array<struct<main:string,description:string>>>"
)


@pytest.fixture()
def wh(spark):
    fact = small_warehouse(spark)
    return fact, current_attributes(fact)


def test_metrics_in_name_order(wh):
    rows = S.metrics_report(city_metrics(*wh)).collect()
    assert [(r.position, r.city_name, r.total_readings) for r in rows] == [(1, "Bergen", 3), (2, "Perth", 1), (3, "Quito", 1)]
    assert rows[0].avg_temp_c == pytest.approx(2.5)


def test_recent_readings(wh):
    rows = S.recent_readings(*wh).collect()
    assert [r.city_name for r in sorted(rows, key=lambda r: r.position)] == ["Perth", "Bergen", "Bergen", "Quito", "Bergen"]
    one = S.recent_readings(*wh, limit=1, city_id=3).collect()
    assert [(r.city_name, r.position) for r in one] == [("Quito", 1)]
    for bad in (0, 501, -1):
        with pytest.raises(ValueError):
            S.recent_readings(*wh, limit=bad)


def test_series(wh):
    series = {r.city_name: r for r in S.serve_timeseries(*wh).collect()}
    bergen = series["Bergen"]
    assert [p.temp_celsius for p in bergen.points] == [3.5, 5.0, -1.0]
    assert [r.city_name for r in sorted(series.values(), key=lambda r: r.series_order)] == ["Bergen", "Quito", "Perth"]
    two = S.serve_timeseries(*wh, limit=2).collect()
    assert sum(len(r.points) for r in two) == 2
    with pytest.raises(ValueError):
        S.serve_timeseries(*wh, limit=0)


def test_trend_grid_is_cities_times_axis(wh):
    grid = S.trend_grid(*wh).collect()
    assert len(grid) == 3 * 5
    assert sum(r.temp_celsius is not None for r in grid) == 5


def test_freshness(spark, wh):
    row = S.freshness_of(wh[0]).first()
    assert (row.warehouse_exists, row.latest_reading_ts, row.latest_processed_at) == (
        True,
        "2027-02-03T00:00:00",
        "2027-02-03T01:00:00",
    )
    missing = S.freshness_of(None).first()
    assert (missing.warehouse_exists, missing.latest_reading_ts) == (False, None)


def test_search_for_a_padded_name(spark, wh):
    searches = spark.createDataFrame(
        [(1, " Bergen ", None, None), (2, "   ", None, None), (3, "x" * 101, None, None)],
        SEARCH_SCHEMA,
    )
    out = enrich_with_history(searches, history_index(wh[0])).collect()
    assert [r.request_id for r in out] == [1]
    assert out[0].search_key == "Bergen" and out[0].source == "openweather_live"
    assert [h.temp_celsius for h in out[0].history] == [-1.0, 5.0, 3.5]


def test_fixed_decimal_labels(spark):
    df = spark.createDataFrame([(1.45,), (-0.04,), (None,), (1234567.25,), (2.0,)], "v double")
    got = [r[0] for r in df.select(fixed_decimal("v", 1)).collect()]
    assert got == ["1.5", "0.0", "-", "1234567.3", "2.0"]


def test_single_name_history_ignores_case(spark, wh):
    rows = S.city_history(*wh, city_name="bERGEN").collect()
    assert [(r.position, r.temp_celsius) for r in rows] == [(1, -1.0), (2, 5.0), (3, 3.5)]
    assert S.city_history(*wh, city_name="Paris").count() == 0


def test_decimals_become_doubles(spark):
    df = spark.createDataFrame([(1, "1.25")], "n int, d string").selectExpr("n", "cast(d as decimal(10,2)) as d")
    out = S.decimals_to_double(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "double"]
    assert out.first().d == 1.25


def test_freshness_without_a_warehouse(spark, scratch):
    from obsmart.plans.history_jobs import freshness

    row = freshness(spark, scratch).first()
    assert (row.warehouse_exists, row.latest_reading_ts, row.latest_processed_at) == (False, None, None)


def test_two_ids_sharing_a_name_merge_in_the_mart_but_not_in_series(spark):
    from tests.payloads import READING_SCHEMA, utc

    at = utc(2026, 1, 2)
    rows = [
        (201, "Springfield", "US", 1.0, 2.0, utc(2026, 1, 1, 10), 10.0, 9.0, 50, 1000, 1.0, "Clear", "clear sky", at),
        (202, "Springfield", "US", 3.0, 4.0, utc(2026, 1, 1, 11), 20.0, 19.0, 60, 1000, 2.0, "Clear", "clear sky", at),
    ]
    fact = spark.createDataFrame(rows, READING_SCHEMA)
    dim = current_attributes(fact)
    mart = city_metrics(fact, dim).collect()
    assert [(r.city_name, r.total_readings, r.avg_temp_c) for r in mart] == [("Springfield", 2, 15.0)]
    series = S.serve_timeseries(fact, dim).collect()
    assert sorted(r.city_id for r in series) == [201, 202]


def test_search_card_texts(spark, wh):
    full = ("BERGEN", 0, (5.325, -0.001), ("NO",), (12.0, -0.04, 1003, 81), (2.25,), [("Rain", None)])
    bare = (None, None, None, ("",), None, None, [])
    searches = spark.createDataFrame([(1, "b", 200, full), (2, "x", 200, bare), (3, "y", 404, None)], SEARCH_SCHEMA)
    rows = {r.request_id: r for r in search_cards(searches, history_index(wh[0])).collect()}
    assert tuple(rows[1])[1:10] == (
        "BERGEN, NO", "(0.00, 5.33)", "12", "0.0", "81", "1003", "2.3", "Rain", "1970-01-01 00:00:00"
    )
    assert tuple(rows[1].history[0]) == ("2027-02-02 06:00:00", "-1.0", "55", "thin mist")
    assert tuple(rows[2])[1:] == ("-", "(-, -)", "-", "-", "-", "-", "-", "-", "-", [])
    assert len(rows) == 2


def test_plain_decimals(spark):
    df = spark.createDataFrame([(12.0,), (-0.0,), (100.0,), (1.25e-7,), (3e25,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(plain_decimal("v")).collect()]
    assert got == ["12", "0", "100", "0.000000125", "3" + "0" * 25, "-", "-"]


def test_newest_series_ends_with_the_newest_reading(wh):
    series = S.serve_timeseries(*wh, limit=3, newest=True).collect()
    assert [(r.city_name, len(r.points)) for r in sorted(series, key=lambda r: r.series_order)] == [("Bergen", 2), ("Perth", 1)]


def test_gaps_are_longer_than_the_limit(wh):
    gaps = {r.gap_hours for r in collection_gaps(wh[0], 6).collect()}
    assert gaps == {18.0}  # Bergen's first two readings are exactly six hours apart
    with pytest.raises(ValueError):
        collection_gaps(wh[0], 0)


def test_a_station_on_the_180th_meridian_has_not_moved(spark):
    rows = [(1, -16.5, 179.75), (1, -16.5, -179.75), (2, 10.0, -20.0), (2, 10.0, 20.0)]
    drift = coordinate_drift(spark.createDataFrame(rows, "city_id long, latitude double, longitude double")).collect()
    assert {r.city_id: r.lon_span for r in drift} == {1: 0.5, 2: 40.0}
