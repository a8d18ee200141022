"""The batch transform: deduplication, rules, quarantine and circuit breakers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from obsmart.operators.prepare import dedupe_readings, flatten_readings
from obsmart.operators.quality import (
    EmptyInputError,
    ErrorRateExceededError,
    enforce_gate,
    quality_audit,
    validate_rows,
)
from obsmart.plans.batch import run_transform, validated_payloads
from obsmart.sources.raw import read_landing_zone
from tests.payloads import BOUNDS, FAULTS, faulty, filler, payload, payload_frame, write_json_files


def _landing_validated(spark, folder):
    docs = read_landing_zone(spark, folder)
    flat = flatten_readings(docs, keep=("file_path", "doc_index"))
    return validate_rows(dedupe_readings(flat, order=("file_path", "doc_index")))


def test_landed_files_are_parted_by_rule_with_copies_dropped(spark, scratch):
    bad = [(code, i) for code, changes in FAULTS.items() for i in range(len(changes))]
    files = {f"bad_{code}_{i}": faulty(code, i) for code, i in bad}
    files |= {f"bound_{i}": payload(**({"id": 900 + i} | change)) for i, change in enumerate(BOUNDS)}
    files |= {f"good_{i:02d}": filler(i) for i in range(44)} | {f"copy_{i}": filler(i) for i in range(3)}
    write_json_files(f"{scratch}/raw/2026/09/22", files)
    run = run_transform(_landing_validated(spark, f"{scratch}/raw"), f"{scratch}/clean", f"{scratch}/quarantine")
    assert (run.raw_count, run.dedup_count, run.valid_count, run.invalid_count) == (59, 56, 46, 10)
    assert run.error_rate == pytest.approx(10 / 56)
    codes = sorted(r.validation_errors for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert codes == sorted(code for code, _ in bad)
    assert spark.read.parquet(f"{scratch}/clean").count() == 46


def test_forty_percent_trips_the_breaker_and_writes_nothing(spark, scratch):
    payloads = [filler(i) for i in range(3)] + [faulty("TEMP_OUT_OF_BOUNDS"), faulty("LATITUDE_OUT_OF_BOUNDS")]
    with pytest.raises(ErrorRateExceededError):
        run_transform(validated_payloads(payload_frame(spark, payloads)), f"{scratch}/clean", f"{scratch}/q")
    assert not os.path.exists(f"{scratch}/clean") and not os.path.exists(f"{scratch}/q")


def test_exactly_twenty_percent_passes(spark, scratch):
    payloads = [filler(i) for i in range(4)] + [faulty("TEMP_OUT_OF_BOUNDS")]
    run = run_transform(validated_payloads(payload_frame(spark, payloads)), f"{scratch}/clean", f"{scratch}/q")
    assert run.error_rate == pytest.approx(0.2)
    assert run.quarantined == 1


def test_empty_input_stops_the_run(spark, scratch):
    os.makedirs(f"{scratch}/raw")
    with pytest.raises(EmptyInputError):
        run_transform(_landing_validated(spark, f"{scratch}/raw"), f"{scratch}/clean", f"{scratch}/q")
    with pytest.raises(EmptyInputError):
        enforce_gate({"dedup_count": 0, "error_rate": None})


def test_no_rejects_writes_no_quarantine(spark, scratch):
    run = run_transform(validated_payloads(payload_frame(spark, [filler(i) for i in range(5)])), f"{scratch}/clean", f"{scratch}/q")
    assert run.valid_count == 5 and run.quarantined == 0
    assert not os.path.exists(f"{scratch}/q")


def test_second_run_does_not_grow_quarantine(spark, scratch):
    payloads = [filler(i) for i in range(9)] + [faulty("HUMIDITY_OUT_OF_BOUNDS")]
    for _ in range(2):
        run_transform(validated_payloads(payload_frame(spark, payloads)), f"{scratch}/clean", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_bounds_nulls_and_nan(spark):
    rows = [
        payload(id=1, dt_=100, lat=-90.0, lon=-180.0, temp=-90.0, humidity=0),
        payload(id=2, dt_=100, temp=None),
        payload(id=3, dt_=100, temp=float("nan")),
        payload(id=4, dt_=100, temp=75.0, humidity=120),
        payload(id=5, dt_=100, weather=()),
        payload(id=6, dt_=100, weather=None),
    ]
    out = {r.city_id: r for r in validated_payloads(payload_frame(spark, rows)).collect()}
    assert out[1].is_valid and out[2].is_valid and not out[3].is_valid
    assert out[4].validation_errors == ["TEMP_OUT_OF_BOUNDS", "HUMIDITY_OUT_OF_BOUNDS"]
    assert out[5].is_valid and out[5].weather_condition is None
    assert out[6].is_valid and out[6].weather_description is None


def test_survivor_is_the_first_arrival_under_any_partitioning(spark):
    first = payload(id=7, dt_=500, temp=10.0)
    later = payload(id=7, dt_=500, temp=99.0)
    df = payload_frame(spark, [first, later] + [filler(i) for i in range(20)])
    for parts in (1, 3, 7):
        kept = dedupe_readings(flatten_readings(df.repartition(parts))).where("city_id = 7").collect()
        assert [(r.ingest_seq, r.temp_celsius, r.copies) for r in kept] == [(0, 10.0, 2)]


def test_null_ids_with_equal_time_collapse(spark):
    df = payload_frame(spark, [payload(id=None, dt_=42, temp=1.0), payload(id=None, dt_=42, temp=2.0)])
    audit = quality_audit(validated_payloads(df)).first()
    assert (audit.raw_count, audit.dedup_count, audit.invalid_count) == (2, 1, 1)


def test_epochs_stay_distinct_across_a_dst_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        df = payload_frame(spark, [payload(dt_=1761438600), payload(dt_=1761442200)])
        kept = dedupe_readings(flatten_readings(df)).select(F.unix_seconds("reading_timestamp").alias("s")).collect()
        assert sorted(r.s for r in kept) == [1761438600, 1761442200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_out_of_range_epochs_are_null(spark):
    df = payload_frame(spark, [payload(dt_=10**15), payload(id=8, dt_=-(10**13))])
    assert all(r.reading_timestamp is None for r in flatten_readings(df).collect())


def test_truncated_file_is_quarantined_with_both_null_codes(spark, scratch):
    files = {f"filler_{i:02d}": filler(i) for i in range(9)}
    write_json_files(f"{scratch}/raw", files)
    # A made-up landed file cut off in the middle of its payload.
    with open(f"{scratch}/raw/truncated.json", "w", encoding="utf-8") as fh:
        fh.write('{\n  "id": 77,\n  "name": "Cut",\n  "dt": 17557')
    run = run_transform(_landing_validated(spark, f"{scratch}/raw"), f"{scratch}/clean", f"{scratch}/q")
    assert (run.raw_count, run.valid_count, run.invalid_count) == (10, 9, 1)
    rejects = spark.read.parquet(f"{scratch}/q").collect()
    assert [r.validation_errors for r in rejects] == ["NULL_CITY_ID, NULL_READING_TIMESTAMP"]
    assert rejects[0].city_name is None


def test_rejects_with_null_keys_are_stored_once(spark, scratch):
    payloads = [filler(i) for i in range(9)] + [faulty("NULL_CITY_ID"), faulty("NULL_READING_TIMESTAMP")]
    payloads += [filler(i + 20) for i in range(9)]
    for _ in range(3):
        run_transform(validated_payloads(payload_frame(spark, payloads)), f"{scratch}/clean", f"{scratch}/q")
    stored = spark.read.parquet(f"{scratch}/q")
    assert stored.count() == 2
    assert sorted(r.validation_errors for r in stored.collect()) == ["NULL_CITY_ID", "NULL_READING_TIMESTAMP"]


def test_single_file_clean_write(spark, scratch):
    from obsmart.sources.sinks import write_clean

    df = payload_frame(spark, [filler(i) for i in range(20)]).repartition(4)
    write_clean(df, f"{scratch}/one", single_file=True)
    assert len([f for f in os.listdir(f"{scratch}/one") if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(f"{scratch}/one").count() == 20


def test_rejects_are_those_of_the_run_and_stored_once(spark, scratch):
    from obsmart.plans.payload_jobs import quarantine_rejects

    spark.conf.set("obsmart.work.dir", f"{scratch}/work")
    try:
        for payloads, expected in (([filler(1)], 0), ([filler(1), faulty("NULL_CITY_ID")], 1), ([filler(1), faulty("TEMP_OUT_OF_BOUNDS")], 1)) * 2:
            payload_frame(spark, payloads).write.mode("overwrite").parquet(f"{scratch}/weather_payloads.parquet")
            assert quarantine_rejects(spark, scratch).count() == expected
        (store,) = [d for d in os.scandir(f"{scratch}/work/quarantine_rejects") if os.path.isdir(f"{d.path}/quarantine")]
        assert spark.read.parquet(f"{store.path}/quarantine").count() == 2
    finally:
        spark.conf.unset("obsmart.work.dir")
