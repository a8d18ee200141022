"""Streaming jobs end where the batch jobs end, across batches, restarts and replays."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsmart.operators.fetchlog import fetch_success_gate
from obsmart.operators.prepare import flatten_readings
from obsmart.operators.quality import ErrorRateExceededError, quality_audit
from obsmart.operators.star import city_metrics
from obsmart.plans import search_jobs
from obsmart.plans.batch import validated_payloads, validated_landing_files
from obsmart.operators.quality import route_valid, stamp_processed_at
from obsmart.streaming.health import fetch_health_stream, search_enrich_stream
from obsmart.streaming.ingest import audit_payload_stream, city_metrics_stream, ingest_landing_stream, ingest_payload_stream
from obsmart.streaming.sources import stream_parquet
from tests.conftest import data_dir

READING_COLS = [
    "city_id", "city_name", "country", "latitude", "longitude", "reading_timestamp", "temp_celsius",
    "feels_like_celsius", "humidity_pct", "pressure_hpa", "wind_speed_m_s", "weather_condition", "weather_description",
]


def _split(spark, table, folder, order, parts):
    """Write ``table`` as ``parts`` files in ``order`` ranges, oldest modification time first.

    Staging folders start with ``_``, so the file stream source does not see them.
    """
    os.makedirs(folder, exist_ok=True)
    n = table.count()
    ranked = table.withColumn("_part", F.floor(F.percent_rank().over(Window.orderBy(*order)) * parts * 0.999999))
    paths = []
    for i in range(parts):
        out = f"{folder}/_stage_{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        dest = f"{folder}/part_{i:03d}.parquet"
        os.rename(f"{out}/{src}", dest)
        os.utime(dest, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(dest)
    assert sum(1 for _ in paths) == parts and n > 0
    return paths


@pytest.fixture(scope="module")
def payload_parts(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("payload_stream"))
    table = spark.read.parquet(f"{data_dir('sf0.01')}/weather_payloads.parquet")
    _split(spark, table, f"{folder}/all", ["ingest_seq"], 4)
    return table, f"{folder}/all"


def _expected_clean(payloads):
    return route_valid(stamp_processed_at(validated_payloads(payloads))).select(*READING_COLS)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_over_batches_equals_the_batch_transform(spark, payload_parts, scratch):
    table, folder = payload_parts
    stream = stream_parquet(spark, folder, table.schema, max_files_per_trigger=1)
    ledger = ingest_payload_stream(stream, f"{scratch}/store")
    assert [p["numInputRows"] > 0 for p in ledger.query.recentProgress].count(True) == 4
    _same(ledger.clean(spark).select(*READING_COLS), _expected_clean(table))
    totals = ledger.counts(spark)
    audit = quality_audit(validated_payloads(table)).first()
    assert (totals["dedup_count"], totals["invalid_count"]) == (audit.dedup_count, audit.invalid_count)
    q = ledger.quarantine(spark)
    assert q.count() == audit.invalid_count == q.select("city_id", "reading_timestamp").distinct().count()


def test_restart_resumes_without_loss_or_duplicates(spark, payload_parts, scratch):
    table, folder = payload_parts
    live = f"{scratch}/landing"
    os.makedirs(live)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part_"))
    for p in parts[:2]:
        os.link(f"{folder}/{p}", f"{live}/{p}")
    ingest_payload_stream(stream_parquet(spark, live, table.schema, 1), f"{scratch}/store")
    for p in parts[2:]:
        os.link(f"{folder}/{p}", f"{live}/{p}")
    ledger = ingest_payload_stream(stream_parquet(spark, live, table.schema, 1), f"{scratch}/store")
    assert [p["numInputRows"] > 0 for p in ledger.query.recentProgress].count(True) == 2
    _same(ledger.clean(spark).select(*READING_COLS), _expected_clean(table))


BAD = ("TEMP_OUT_OF_BOUNDS", "LATITUDE_OUT_OF_BOUNDS", "LONGITUDE_OUT_OF_BOUNDS")


def test_streamed_city_metrics_equal_the_batch_mart(spark, payload_parts, scratch):
    table, folder = payload_parts
    state = city_metrics_stream(stream_parquet(spark, folder, table.schema, 1), f"{scratch}/m")
    got = {(r.city_name, r.country): r for r in state.mart(spark).collect()}
    clean = route_valid(stamp_processed_at(validated_payloads(table)))
    want = {(r.city_name, r.country): r for r in city_metrics(clean).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.total_readings == w.total_readings and g.max_temp_c == w.max_temp_c and g.min_temp_c == w.min_temp_c
        for c in ("avg_temp_c", "avg_humidity_pct", "avg_wind_speed"):
            assert (g[c] is None and w[c] is None) or g[c] == pytest.approx(w[c])


def test_streamed_audit_equals_the_batch_audit(spark, payload_parts, scratch):
    table, folder = payload_parts
    ledger = audit_payload_stream(stream_parquet(spark, folder, table.schema, 2), f"{scratch}/a")
    got = ledger.running_totals(spark).first()
    want = quality_audit(validated_payloads(table)).first()
    assert (got.raw_count, got.dedup_count, got.invalid_count) == (want.raw_count, want.dedup_count, want.invalid_count)
    assert got.error_rate == pytest.approx(want.error_rate)


def test_streamed_fetch_health_ignores_repeated_records(spark, scratch):
    log = spark.read.parquet(f"{data_dir('odd')}/fetch_log.parquet")
    folder = f"{scratch}/log"
    _split(spark, log.unionAll(log.limit(50)), folder, ["finished_at", "fetch_id"], 3)
    snaps = fetch_health_stream(stream_parquet(spark, folder, log.schema, 1), f"{scratch}/h")
    _same(snaps.latest(spark), fetch_success_gate(log))


def test_streamed_landing_files_equal_the_batch_ingest(spark, scratch):
    landing = spark.read.parquet(f"{data_dir('odd')}/landing_files.parquet")
    folder = f"{scratch}/files"
    _split(spark, landing, folder, ["file_id"], 3)
    ledger = ingest_landing_stream(stream_parquet(spark, folder, landing.schema, 1), f"{scratch}/s")
    want = route_valid(stamp_processed_at(validated_landing_files(landing))).select(*READING_COLS)
    _same(ledger.clean(spark).select(*READING_COLS), want)


def test_streamed_search_answers_equal_the_batch_answers(spark, scratch):
    folder = data_dir("sf0.01")
    searches = spark.read.parquet(f"{folder}/search_requests.parquet")
    index = search_jobs.history_index(spark.read.parquet(f"{folder}/reading_history.parquet"))
    index.write.parquet(f"{scratch}/index")
    staged = f"{scratch}/searches"
    _split(spark, searches, staged, ["request_id"], 2)
    out = search_enrich_stream(stream_parquet(spark, staged, searches.schema, 1), spark.read.parquet(f"{scratch}/index"), f"{scratch}/s")
    got = spark.read.parquet(out)
    want = search_jobs.search_enrich(spark, folder)
    _same(got.select(*want.columns), want)


def test_a_running_stream_picks_up_new_files(spark, payload_parts, scratch):
    table, folder = payload_parts
    live = f"{scratch}/landing"
    os.makedirs(live)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part_"))
    os.link(f"{folder}/{parts[0]}", f"{live}/{parts[0]}")
    ledger = ingest_payload_stream(stream_parquet(spark, live, table.schema, 1), f"{scratch}/store", processing_time="1 second")
    try:
        ledger.query.processAllAvailable()
        first = ledger.clean(spark).count()
        for p in parts[1:]:
            os.link(f"{folder}/{p}", f"{live}/{p}")
        ledger.query.processAllAvailable()
    finally:
        ledger.query.stop()
    assert 0 < first < ledger.clean(spark).count()
    _same(ledger.clean(spark).select(*READING_COLS), _expected_clean(table))


def test_fetch_health_resumes_from_its_checkpoint(spark, scratch):
    log = spark.read.parquet(f"{data_dir('odd')}/fetch_log.parquet")
    staged = f"{scratch}/staged"
    _split(spark, log, staged, ["finished_at", "fetch_id"], 3)
    live = f"{scratch}/live"
    os.makedirs(live)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part_"))
    for p in parts[:2]:
        os.link(f"{staged}/{p}", f"{live}/{p}")
    fetch_health_stream(stream_parquet(spark, live, log.schema, 1), f"{scratch}/h")
    os.link(f"{staged}/{parts[2]}", f"{live}/{parts[2]}")
    os.link(f"{staged}/{parts[0]}", f"{live}/again_{parts[0]}")
    snaps = fetch_health_stream(stream_parquet(spark, live, log.schema, 1), f"{scratch}/h")
    _same(snaps.latest(spark), fetch_success_gate(log))


def test_city_metrics_resume_from_the_last_committed_state(spark, payload_parts, scratch):
    table, folder = payload_parts
    live = f"{scratch}/landing"
    os.makedirs(live)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part_"))
    for p in parts[:2]:
        os.link(f"{folder}/{p}", f"{live}/{p}")
    city_metrics_stream(stream_parquet(spark, live, table.schema, 1), f"{scratch}/m")
    for p in parts[2:]:
        os.link(f"{folder}/{p}", f"{live}/{p}")
    state = city_metrics_stream(stream_parquet(spark, live, table.schema, 1), f"{scratch}/m")
    got = {(r.city_name, r.country): (r.total_readings, r.max_temp_c) for r in state.mart(spark).collect()}
    clean = route_valid(stamp_processed_at(validated_payloads(table)))
    want = {(r.city_name, r.country): (r.total_readings, r.max_temp_c) for r in city_metrics(clean).collect()}
    assert got == want


def test_search_answers_resume_without_duplicates(spark, scratch):
    folder = data_dir("odd")
    searches = spark.read.parquet(f"{folder}/search_requests.parquet")
    index = search_jobs.history_index(spark.read.parquet(f"{folder}/reading_history.parquet"))
    index.write.parquet(f"{scratch}/index")
    staged = f"{scratch}/staged"
    _split(spark, searches, staged, ["request_id"], 3)
    live = f"{scratch}/live"
    os.makedirs(live)
    parts = sorted(p for p in os.listdir(staged) if p.startswith("part_"))
    os.link(f"{staged}/{parts[0]}", f"{live}/{parts[0]}")
    search_enrich_stream(stream_parquet(spark, live, searches.schema, 1), spark.read.parquet(f"{scratch}/index"), f"{scratch}/s")
    for p in parts[1:]:
        os.link(f"{staged}/{p}", f"{live}/{p}")
    out = search_enrich_stream(stream_parquet(spark, live, searches.schema, 1), spark.read.parquet(f"{scratch}/index"), f"{scratch}/s")
    want = search_jobs.search_enrich(spark, folder)
    _same(spark.read.parquet(out).select(*want.columns), want)


def test_replayed_landed_files_change_nothing(spark, scratch):
    landing = spark.read.parquet(f"{data_dir('sf0.01')}/landing_files.parquet")
    replays = landing.where(F.col("file_id") % 4 == 0).withColumn("file_id", F.col("file_id") + 1_000_000)
    staged = f"{scratch}/staged"
    _split(spark, landing.unionByName(replays), staged, ["file_id"], 3)
    ledger = ingest_landing_stream(stream_parquet(spark, staged, landing.schema, 1), f"{scratch}/s")
    want = route_valid(stamp_processed_at(validated_landing_files(landing))).select(*READING_COLS)
    _same(ledger.clean(spark).select(*READING_COLS), want)


def test_a_stream_without_documents_gives_an_empty_table_and_a_broken_one_fails(spark, scratch):
    from obsmart.plans.stream_jobs import stream_landing_files

    # Made-up landed files without content worth keeping.
    for name, body in (("empty", " \n"), ("broken", "{")):
        row = (1, "2026/09/22/a_20260922_063000.json", body, "2026-09-22 06:30:00")
        files = spark.createDataFrame([row], "file_id long, landing_path string, body string, at string")
        files = files.select("file_id", "landing_path", F.to_timestamp("at").alias("fetched_at"), "body")
        files.write.parquet(f"{scratch}/{name}/landing_files.parquet")
    result = stream_landing_files(spark, f"{scratch}/empty")
    assert result.count() == 0 and "processed_at" in result.columns
    with pytest.raises(ErrorRateExceededError):
        stream_landing_files(spark, f"{scratch}/broken")
