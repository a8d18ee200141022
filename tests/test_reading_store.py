"""Stored readings and the warehouse stay right over loads in any order, new limits, compaction and retention."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from obsmart.operators.prepare import flatten_readings
from obsmart.operators.star import city_metrics
from obsmart.plans import landing_jobs
from obsmart.plans.batch import validated_payloads
from obsmart.sources.clean import MissingSourceError, read_clean
from tests.payloads import payload, payload_frame

DAY = 86_400
START = 1_790_000_000


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _payloads(spark, seed, n=150):
    """Made-up payloads of few cities and times, so that many share a key; some break rules or lack it."""
    draw = random.Random(seed)
    rows = [
        payload(
            id=draw.choice([1, 2, 3, 4, None]),
            dt_=draw.choice([START + DAY * draw.randrange(6), START + draw.randrange(4), None]),
            temp=draw.choice([1.0, 2.0, 3.0, None, 58.0, 99.0, float("nan")]),
            name=draw.choice(["Bergen", "Voss"]),
        )
        for _ in range(n)
    ]
    return payload_frame(spark, rows)


def _expected(payloads):
    v = validated_payloads(payloads)
    return _rows(v.select("ingest_seq", "city_id", "reading_timestamp", F.col("temp_celsius").cast("string"), "is_valid"))


def test_samples_show_documents_as_landed(spark, scratch):
    # made-up landed files, some deliberately broken
    bodies = ['{"id": "x", "n": [1, {"a": null}]}', "[1, 2, 3, 4, 5, 6]", '{"id": 1}\n\n {"id": NaN} \n', "  { \t\n", "", '{"id": Infinity}']
    rows = [(i, f"a/{'_' * (i == 3)}f{i}.json", b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "file_id long, landing_path string, body string").write.parquet(f"{scratch}/landing_files.parquet")
    got = landing_jobs.file_samples(spark, scratch)
    assert _rows(got.drop("landing_path")) == sorted(
        [(0, 0, True, bodies[0]), (2, 0, True, '{"id": 1}'), (2, 1, False, '{"id": NaN}'), (3, 0, False, "{"), (5, 0, False, bodies[5])]
        + [(1, i, True, str(i + 1)) for i in range(5)],
        key=repr,
    )


def test_an_unreadable_store_does_not_pass_for_a_missing_one(spark, scratch):
    with open(f"{scratch}/part.parquet", "w") as out:
        out.write("not Parquet")
    with pytest.raises(Exception) as failed:
        read_clean(spark, scratch)
    assert not isinstance(failed.value, MissingSourceError)
