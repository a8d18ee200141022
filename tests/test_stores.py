"""Stores that later runs add to: the landing archive, clean readings and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from obsmart.plans import history_jobs, landing_jobs, payload_jobs
from obsmart.sources.raw import archive_landing, archive_report, archived_documents, read_raw_files, unparsable_documents
from tests.conftest import data_dir
from tests.payloads import FETCHED, payload, payload_frame, small_warehouse, utc

# Made-up landed files, some deliberately broken: (file_id, landing_path, fetched_at, body).
FILES = [
    (1, "a/one.json", utc(2026, 5, 1, 23, 59), '{"id": 1}\n{"id": \n\n{"id": 3}'),
    (2, "a/cut.json", utc(2026, 5, 2), ' \n{"id": 4, "name": "cu\t\n'),
    (3, "a/empty.json", utc(2026, 5, 2), ""),
    (4, "a/_hidden.json", utc(2026, 5, 3), "{"),
    (5, "a/list.json", utc(2026, 5, 2), '[{"id": 5}, {"id": "x"}]'),
    (6, "a/deep.json", utc(2026, 5, 4), "[" * 100_000),
    (7, "a/blank.json", utc(2026, 5, 5), " \n "),
]
FILE_SCHEMA = "file_id long, landing_path string, fetched_at timestamp, body string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_unparsable_documents_keep_their_text_and_position(spark):
    got = _rows(unparsable_documents(spark.createDataFrame(FILES, FILE_SCHEMA)))
    assert got == [
        (1, 1, "a/one.json", '{"id":'),
        (2, 0, "a/cut.json", '{"id": 4, "name": "cu'),
        (6, 0, "a/deep.json", "[" * 100_000),
    ]


def test_archive_counts_each_day_and_stores_no_document_twice(spark, scratch):
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    archive_landing(files.where("file_id <= 2"), f"{scratch}/archive")
    for _ in range(2):
        archive = archive_landing(files, f"{scratch}/archive")
        day = dt.date(2026, 5, 1)
        expected = [(1, 3, 1), (3, 3, 1), (1, 1, 1), (1, 0, 0)]
        days = [day, day.replace(day=2), day.replace(day=4), day.replace(day=5)]
        assert _rows(archive_report(archive)) == [(d, *e) for d, e in zip(days, expected)]
        assert _rows(archived_documents(archive)) == _rows(read_raw_files(files))


def test_archive_of_the_landing_table_reads_back_like_its_files(spark, scratch):
    folder = data_dir("odd")
    report = landing_jobs.archive_landing(spark, folder, root=scratch).collect()
    archive = spark.read.parquet(f"{scratch}/archive")
    landed = landing_jobs.read_raw_files(spark, folder)
    assert _rows(archived_documents(archive)) == _rows(landed)
    assert sum(r.documents for r in report) == landed.count()


def test_recovered_readings_join_the_clean_ones_once(spark, scratch):
    good = payload(temp=5.0)
    bad_first = [payload(temp=99.0), good, payload(temp=6.0)]
    never_good = [payload(id=8, humidity=400)]
    fine = [payload(id=900 + i) for i in range(12)]
    payload_frame(spark, bad_first + never_good + fine).write.parquet(f"{scratch}/weather_payloads.parquet")
    payload_jobs.transform_validate(spark, scratch, root=f"{scratch}/out")
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").count()
    for _ in range(2):
        row = payload_jobs.recover_rejects(spark, scratch, root=f"{scratch}/out").collect()
        assert [(r.ingest_seq, r.rejected_seq, r.validation_errors, r.temp_celsius) for r in row] == [
            (1, 0, "TEMP_OUT_OF_BOUNDS", 5.0)
        ]
        assert spark.read.parquet(f"{scratch}/out/clean").count() == 13
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == quarantined == 2


def test_first_daily_run_decides_and_later_runs_add_only_new_rejects(spark, scratch):
    # The copy with the lower sequence was fetched a day later, so it does not decide.
    rows = payload_frame(spark, [payload(), payload(temp=99.0), payload(id=8, lat=95.0)])
    late = F.when(F.col("ingest_seq") == 0, F.lit(FETCHED + dt.timedelta(days=1))).otherwise(F.col("fetched_at"))
    rows.withColumn("fetched_at", late).write.parquet(f"{scratch}/weather_payloads.parquet")
    for _ in range(2):
        got = payload_jobs.quarantine_history(spark, scratch, root=f"{scratch}/out").collect()
        assert sorted((r.ingest_seq, r.first_run_date, r.validation_errors) for r in got) == [
            (1, FETCHED.date(), "TEMP_OUT_OF_BOUNDS"),
            (2, FETCHED.date(), "LATITUDE_OUT_OF_BOUNDS"),
        ]


def test_published_tables_are_replaced_on_one_root(spark, scratch):
    small_warehouse(spark).write.parquet(f"{scratch}/reading_history.parquet")
    for _ in range(2):
        assert history_jobs.build_dimension(spark, scratch, root=f"{scratch}/out").count() == 3
        assert history_jobs.build_star_schema(spark, scratch, root=f"{scratch}/out").count() == 5
    folder = data_dir("sf0.001")
    counts = [_rows(payload_jobs.refresh_warehouse(spark, folder, root=f"{scratch}/full")) for _ in range(2)]
    assert counts[0] == counts[1]
    clean = [landing_jobs.ingest_landing_files(spark, folder, root=f"{scratch}/landed").count() for _ in range(2)]
    assert clean[0] == clean[1]
