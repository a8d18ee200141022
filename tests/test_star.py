"""Star schema: latest attributes, surrogate keys, joins and load guards."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsmart.operators.numbering import number_rows
from obsmart.operators.star import build_dimension, build_fact, check_row_conservation, city_metrics, star_join
from obsmart.plans.batch import load_star_from_path
from obsmart.sources.clean import MissingSourceError
from tests.payloads import READING_SCHEMA, utc


def _reading(city_id, name, ts, temp=10.0):
    return (city_id, name, "GB", 1.0, 2.0, ts, temp, temp, 50, 1000, 1.0, "Clear", "clear sky", utc(2026, 1, 1))


def test_latest_name_wins(spark):
    rows = [_reading(41, "Old Bergen", utc(2026, 1, 1)), _reading(41, "Bergen", utc(2026, 1, 2)), _reading(42, "Quito", utc(2026, 1, 1))]
    dim = build_dimension(spark.createDataFrame(rows, READING_SCHEMA)).orderBy("city_key").collect()
    assert [(r.city_key, r.city_id, r.city_name) for r in dim] == [(1, 41, "Bergen"), (2, 42, "Quito")]


def test_no_fan_out(spark):
    rows = [_reading(41, "Bergen", utc(2026, 1, 1)), _reading(41, "Bergen", utc(2026, 1, 2)), _reading(42, "Quito", utc(2026, 1, 1))]
    clean = spark.createDataFrame(rows, READING_SCHEMA)
    fact, dim = build_fact(clean), build_dimension(clean)
    assert star_join(fact, dim).count() == 3
    totals = {r.city_name: r.total_readings for r in city_metrics(fact, dim).collect()}
    assert totals == {"Bergen": 2, "Quito": 1}
    assert check_row_conservation(clean, fact, dim).first().conserved


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_keys_equal_a_global_row_number(spark, parts):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    got = number_rows(df.repartition(5), ["g", "k"], "pos", partitions=parts)
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy("g", "k")))
    assert got.select("pos", "g", "k").exceptAll(expected.select("pos", "g", "k")).count() == 0
    assert got.agg(F.min("pos"), F.max("pos"), F.count_distinct("pos")).first() == (1, 5000, 5000)


def test_load_guards(spark, scratch):
    with pytest.raises(MissingSourceError):
        load_star_from_path(spark, f"{scratch}/missing", f"{scratch}/wh")
    os.makedirs(f"{scratch}/nofiles")
    with pytest.raises(MissingSourceError):
        load_star_from_path(spark, f"{scratch}/nofiles", f"{scratch}/wh")
    spark.createDataFrame([], READING_SCHEMA).write.parquet(f"{scratch}/zero")
    with pytest.raises(MissingSourceError):
        load_star_from_path(spark, f"{scratch}/zero", f"{scratch}/wh")


def test_keys_hold_when_adaptive_execution_coalesces_ranges(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(0, 3000).select((F.col("id") * 104729 % 3000).alias("k"))
        got = number_rows(df.repartition(7), ["k"], "pos")
        assert got.where(F.col("pos") != F.col("k") + 1).count() == 0
        assert got.count() == 3000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
