"""Reading jobs stay exact when one city holds a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsmart.plans import history_jobs as HJ
from obsmart.plans import landing_jobs as LJ
from obsmart.plans import payload_jobs as PJ
from tests.compare import assert_same_rows

HOT_CITY = 7


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Made-up readings: city 7 has a third of the rows; names repeat, some are NULL."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT_CITY)).otherwise(F.col("id") % 97 + 100).cast("long").alias("city_id"),
        F.col("id"),
    )
    rows = base.select(
        "city_id",
        F.when(F.col("city_id") % 11 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("Town "), (F.col("city_id") % 40).cast("string"))
        ).alias("city_name"),
        F.when(F.col("city_id") % 2 == 0, F.lit("PL")).otherwise(F.lit("GB")).alias("country"),
        (F.col("city_id") % 90).cast("double").alias("latitude"),
        (F.col("city_id") % 180).cast("double").alias("longitude"),
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") * 37).alias("reading_timestamp"),
        ((F.col("id") * 7 % 120) / 4 - 10).cast("double").alias("temp_celsius"),
        ((F.col("id") * 5 % 120) / 4 - 11).cast("double").alias("feels_like_celsius"),
        (F.col("id") * 13 % 101).cast("long").alias("humidity_pct"),
        (F.col("id") % 50 + 980).cast("long").alias("pressure_hpa"),
        F.when(F.col("id") % 17 == 0, F.lit(None)).otherwise((F.col("id") % 40) / 4).cast("double").alias("wind_speed_m_s"),
        F.when(F.col("id") % 5 == 0, F.lit("Rain")).otherwise(F.lit("Clear")).alias("weather_condition"),
        F.lit("sky").alias("weather_description"),
        F.timestamp_seconds(F.lit(1767225600) + F.col("id") * 37 + 600).alias("processed_at"),
    )
    rows.repartition(6).write.parquet(f"{folder}/reading_history.parquet")
    return folder


JOBS = [
    (HJ.city_metrics, HJ.CITY_METRICS_SQL),
    (HJ.build_dimension, HJ.CITY_DIMENSION_SQL),
    (HJ.build_star_schema, HJ.READING_FACT_SQL),
    (HJ.recent_readings_per_city, HJ.RECENT_READINGS_PER_CITY_SQL),
    (HJ.city_history_by_name, HJ.CITY_HISTORY_BY_NAME_SQL),
    (HJ.timeseries_rows, HJ.TIMESERIES_ROWS_SQL),
    (HJ.time_axis, HJ.TIME_AXIS_SQL),
    (HJ.daily_city_summary, HJ.DAILY_CITY_SUMMARY_SQL),
    (HJ.star_join, HJ.STAR_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_hot_city_results_are_exact(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), sql, skewed)


@pytest.fixture(scope="module")
def hot_key_payloads(spark, tmp_path_factory):
    """The payload table with a third of its rows rewritten onto one key (NULL id, one time)."""
    from tests.conftest import data_dir

    folder = str(tmp_path_factory.mktemp("hot_key"))
    payloads = spark.read.parquet(f"{data_dir('sf0.01')}/weather_payloads.parquet")
    hot = F.col("ingest_seq") % 3 == 0
    rewritten = payloads.withColumn("id", F.when(hot, F.lit(None).cast("long")).otherwise(F.col("id"))).withColumn(
        "dt", F.when(hot, F.lit(1772323200).cast("long")).otherwise(F.col("dt"))
    )
    rewritten.repartition(5).write.parquet(f"{folder}/weather_payloads.parquet")
    return folder


PAYLOAD_JOBS = [
    (PJ.dedupe_readings, PJ.DEDUPED_READINGS_SQL),
    (PJ.quality_audit, PJ.QUALITY_AUDIT_SQL),
    (PJ.quarantine_reason_counts, PJ.REASON_COUNTS_SQL),
    (PJ.daily_quality_trend, PJ.DAILY_QUALITY_TREND_SQL),
    (PJ.dedupe_loss_by_city, PJ.DEDUPE_LOSS_BY_CITY_SQL),
]


@pytest.mark.parametrize("job,sql", PAYLOAD_JOBS, ids=[j.__name__ for j, _ in PAYLOAD_JOBS])
def test_hot_key_payload_results_are_exact(spark, hot_key_payloads, job, sql):
    assert_same_rows(job(spark, hot_key_payloads), sql, hot_key_payloads)


@pytest.fixture()
def small_partitions(spark):
    """Settings under which a few kilobytes on one key already count as skew."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.shuffle.partitions": "40",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _assert_split(joined, rows):
    assert len(joined.collect()) == rows
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_hot_city_join_is_split(spark, skewed, small_partitions):
    _assert_split(HJ.star_join(spark, skewed), 30000)


def test_joins_split_a_hot_payload_key_and_a_hot_file_body(spark, hot_key_payloads, scratch, small_partitions):
    payloads = spark.read.parquet(f"{hot_key_payloads}/weather_payloads.parquet").count()
    _assert_split(PJ.trace_payloads(spark, hot_key_payloads), payloads)
    files = spark.range(30000).select(
        F.col("id").alias("file_id"), F.concat(F.lit("a/"), "id").alias("landing_path"),
        F.when(F.col("id") % 3 == 0, F.lit("{}")).otherwise(F.concat((F.col("id") / 2).cast("long"), F.lit(" "))).alias("body"),
    )
    files.repartition(9).write.parquet(f"{scratch}/landing_files.parquet")
    _assert_split(LJ.replayed_files(spark, scratch), 9999 + 10000 // 2)
