"""Jobs whose result SQL cannot state exactly, checked by bounds, laws and brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from obsmart.plans import fetch_jobs, history_jobs, landing_jobs, payload_jobs, search_jobs
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_cities_within_bound(spark, scale):
    folder = data_dir(scale)
    _, exact = duck_rows(
        "SELECT (reading_timestamp AT TIME ZONE 'UTC')::DATE, count(*), count(DISTINCT city_id) FROM reading_history GROUP BY 1",
        folder,
    )
    exact = {d: (n, c) for d, n, c in exact}
    got = history_jobs.approx_daily_distinct_cities(spark, folder).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        n, c = exact[r.reading_date]
        assert r.readings == n and r.approx_cities >= 1
        close += abs(r.approx_cities - c) <= 0.05 * c
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_bound(spark, scale):
    folder = data_dir(scale)
    temps = defaultdict(list)
    for r in _table(folder, "reading_history"):
        if r["temp_celsius"] is not None:
            temps[r["city_id"]].append(r["temp_celsius"])
    got = {r.city_id: r for r in history_jobs.approx_temp_quantiles(spark, folder).collect()}
    assert got.keys() == temps.keys()
    for city, values in temps.items():
        values.sort()
        n = len(values)
        row = got[city]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, row.p50_temp), (0.9, row.p90_temp)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


@pytest.mark.parametrize("scale", SCALES)
def test_scrubbed_errors_leak_no_key(spark, scale):
    folder = data_dir(scale)
    keys = set()
    for r in _table(folder, "fetch_log"):
        for k in re.findall(r"appid=([^&\s\"')]*)", r["error"] or ""):
            if k:
                keys.add(k)
    rows = fetch_jobs.scrubbed_fetch_errors(spark, folder).collect()
    assert rows and keys
    for r in rows:
        text = r.error_masked or ""
        assert not any(k in text for k in keys)
    assert len(rows) == len({r.fetch_id for r in rows})


@pytest.mark.parametrize("scale", SCALES)
def test_search_enrich_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    history = _table(folder, "reading_history")
    newest = {}
    for r in history:
        c = r["city_id"]
        if c not in newest or r["reading_timestamp"] > newest[c]["reading_timestamp"]:
            newest[c] = r
    by_name = defaultdict(list)
    for r in history:
        name = newest[r["city_id"]]["city_name"]
        if name is not None:
            by_name[name.lower()].append(r)
    ws = " \t\n\r\f\v"
    expected = {}
    for s in _table(folder, "search_requests"):
        text = s["query_text"]
        if not (1 <= len(text) <= 100) or not text.strip(ws):
            continue
        key = text.strip(ws)
        live = s["live"]
        lookup = (live["name"] if live is not None else key)
        rows = by_name.get(lookup.lower(), []) if lookup is not None else []
        rows = sorted(rows, key=lambda r: (-r["reading_timestamp"].timestamp(), r["city_id"]))[:10]
        expected[s["request_id"]] = (key, [(r["reading_timestamp"], r["temp_celsius"]) for r in rows])
    got = {
        r.request_id: (r.search_key, [(h.reading_timestamp, h.temp_celsius) for h in r.history])
        for r in search_jobs.search_enrich(spark, folder).collect()
    }
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k][0] == expected[k][0]
        assert [(t.timestamp(), v) for t, v in got[k][1]] == [(t.timestamp(), v) for t, v in expected[k][1]]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
@pytest.mark.parametrize("scale", SCALES)
def test_shape_current_iso_time(spark, scale, zone):
    folder = data_dir(scale)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = search_jobs.shape_current(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    live = {s["request_id"]: s["live"] for s in _table(folder, "search_requests") if s["live"] is not None}
    assert {r.request_id for r in rows} == live.keys()
    import datetime as dt

    for r in rows:
        d = live[r.request_id]["dt"]
        if d is None:
            assert r.current.observed_at_utc is None
        else:
            want = dt.datetime.fromtimestamp(d, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
            assert r.current.observed_at_utc == want


@pytest.mark.parametrize("scale", SCALES)
def test_series_nest_the_timeseries_rows(spark, scale):
    folder = data_dir(scale)
    flat = history_jobs.timeseries_rows(spark, folder).collect()
    series = history_jobs.serve_timeseries(spark, folder).collect()
    per_city = Counter(r.city_id for r in flat)
    assert {r.city_id: len(r.points) for r in series} == dict(per_city)
    assert sorted(r.series_order for r in series) == list(range(1, len(series) + 1))
    for r in series:
        ts = [p.ts for p in r.points]
        assert ts == sorted(ts)


@pytest.mark.parametrize("scale", SCALES)
def test_report_labels_follow_the_mart(spark, scale):
    folder = data_dir(scale)
    mart = {(r.city_name, r.country): r for r in history_jobs.city_metrics(spark, folder).collect()}
    labels = history_jobs.report_labels(spark, folder).collect()
    assert len(labels) == len(mart)
    for r in labels:
        m = mart[(r.city_name, r.country)]
        assert r.city_label == f"{r.city_name or '-'} ({r.country or '-'})"
        assert r.readings_label == str(m.total_readings)
        if m.avg_temp_c is None:
            assert r.avg_temp_label == "-"
        else:
            assert re.fullmatch(r"-?\d+\.\d", r.avg_temp_label)
            assert abs(float(r.avg_temp_label) - m.avg_temp_c) <= 0.05 + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_profile_source(spark, scale):
    folder = data_dir(scale)
    rows = history_jobs.profile_source(spark, folder).orderBy("position").collect()
    names = pq.read_schema(f"{folder}/reading_history.parquet").names
    assert [r.column_name for r in rows] == names
    assert {r.row_count for r in rows} == {pq.ParquetFile(f"{folder}/reading_history.parquet").metadata.num_rows}
    assert rows[0].data_type == "bigint" and rows[5].data_type == "timestamp"


CLEAN_SQL = f"""
SELECT city_id, city_name, country, latitude, longitude, reading_timestamp, temp_celsius, feels_like_celsius,
       humidity_pct, pressure_hpa, wind_speed_m_s, weather_condition, weather_description
FROM ({payload_jobs.VALIDATED_READINGS_SQL}) WHERE len(validation_errors) = 0
"""


@pytest.mark.parametrize("scale", SCALES)
def test_transform_validate_writes_the_valid_survivors(spark, scale):
    folder = data_dir(scale)
    clean = payload_jobs.transform_validate(spark, folder)
    assert clean.select("processed_at").distinct().count() == 1
    assert_same_rows(clean.drop("processed_at"), CLEAN_SQL, folder)


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_reports_each_table(spark, scale):
    folder = data_dir(scale)
    got = {r.table_name: r.row_count for r in payload_jobs.refresh_warehouse(spark, folder).collect()}
    _, audit = duck_rows(payload_jobs.QUALITY_AUDIT_SQL, folder)
    _, dims = duck_rows(f"SELECT count(DISTINCT city_id) FROM ({CLEAN_SQL})", folder)
    _, pairs = duck_rows(
        f"""WITH c AS ({CLEAN_SQL}), d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id
            ORDER BY reading_timestamp DESC) rn FROM c) WHERE rn = 1)
            SELECT count(*) FROM (SELECT DISTINCT city_name, country FROM d)""",
        folder,
    )
    raw, dedup, invalid, valid, _ = audit[0]
    assert got == {
        "clean": valid,
        "quarantine": invalid,
        "dim_cities": dims[0][0],
        "fact_weather_readings": valid,
        "city_metrics": pairs[0][0],
    }


def test_quarantine_rejects_are_stored_once(spark):
    folder = data_dir("sf0.01")
    first = payload_jobs.quarantine_rejects(spark, folder)
    n = first.count()
    again = payload_jobs.quarantine_rejects(spark, folder)
    assert again.count() == n == again.select("city_id", "reading_timestamp").distinct().count()
    _, audit = duck_rows(payload_jobs.QUALITY_AUDIT_SQL, folder)
    assert n == audit[0][2]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_landing_files_keeps_valid_first_documents(spark, scale):
    from obsmart.operators.prepare import dedupe_readings, flatten_readings
    from obsmart.operators.quality import route_valid, stamp_processed_at, validate_rows
    from obsmart.sources.raw import read_raw_files

    folder = data_dir(scale)
    landing = spark.read.parquet(f"{folder}/landing_files.parquet")
    flat = flatten_readings(read_raw_files(landing), keep=("file_id", "doc_index"))
    expected = route_valid(stamp_processed_at(validate_rows(dedupe_readings(flat, order=("file_id", "doc_index")))))
    got = landing_jobs.ingest_landing_files(spark, folder)
    cols = [c for c in got.columns if c != "processed_at"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got.select(*cols)).count() == 0
