"""Analytics over raw payloads: duplicates, lateness, landing partitions, daily quality."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions import (
    epoch_to_timestamp,
    join_codes,
    landing_path,
    payload_json,
    utc_date,
    utc_wall_clock,
    whole_seconds_between,
)
from obsmart.operators.prepare import dedupe_readings, flatten_readings
from obsmart.operators.quality import validate_rows

# The eleven reading values compared to tell two copies of a key apart.
VERSION_COLUMNS = [c for c in presets.READING_COLUMNS if c not in presets.NATURAL_KEY]


def conflicting_duplicates(readings: DataFrame) -> DataFrame:
    """Keys fetched more than once with differing content.

    Two aggregations: distinct versions per key (grouping treats NULL as equal
    to NULL and NaN as equal to NaN), then versions per key. The first is
    combined inside each task, so exact copies cost little.
    """
    keyed = readings.where(F.col("city_id").isNotNull() & F.col("reading_timestamp").isNotNull())
    versions = keyed.groupBy(*presets.NATURAL_KEY, *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingest_seq").alias("_first"), F.max("ingest_seq").alias("_last")
    )
    per_key = versions.groupBy(*presets.NATURAL_KEY).agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
    )
    return per_key.where(F.col("versions") >= 2)


def recoverable_rejects(payloads: DataFrame) -> DataFrame:
    """Keys whose first copy breaks a rule while a later one does not: the first good copy, whole.

    ``rejected_seq`` and ``validation_errors`` describe the bad first copy. One
    aggregation keeps two copies per key and task before the shuffle.
    """
    copies = validate_rows(flatten_readings(payloads)).where(
        F.col("city_id").isNotNull() & F.col("reading_timestamp").isNotNull()
    )
    per_key = copies.groupBy(*presets.NATURAL_KEY).agg(
        F.min(F.struct("ingest_seq", "validation_errors")).alias("_first"),
        F.min(F.when(F.col("is_valid"), F.struct("ingest_seq", *VERSION_COLUMNS))).alias("_good"),
    )
    recovered = per_key.where((F.size("_first.validation_errors") > 0) & F.col("_good").isNotNull())
    reading = [c if c in presets.NATURAL_KEY else f"_good.{c}" for c in presets.READING_COLUMNS]
    return recovered.select(
        "_good.ingest_seq",
        F.col("_first.ingest_seq").alias("rejected_seq"),
        join_codes("_first.validation_errors").alias("validation_errors"),
        *reading,
    )


def dedupe_loss_by_city(payloads: DataFrame) -> DataFrame:
    """Per city id (NULL one group): payloads, distinct reading times and the difference."""
    keyed = payloads.select(F.col("id").alias("city_id"), epoch_to_timestamp("dt").alias("reading_timestamp"))
    per_key = keyed.groupBy("city_id", "reading_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    per_city = per_key.groupBy("city_id").agg(
        F.sum("_n").cast("long").alias("payloads"), F.count(F.lit(1)).alias("readings")
    )
    return per_city.select("city_id", "payloads", "readings", (F.col("payloads") - F.col("readings")).alias("dropped"))


def late_arrivals(payloads: DataFrame, min_lateness_seconds: int = 3600) -> DataFrame:
    """Payloads fetched more than ``min_lateness_seconds`` after their observation time."""
    rows = payloads.select(
        "ingest_seq",
        F.col("id").alias("city_id"),
        epoch_to_timestamp("dt").alias("reading_timestamp"),
        "fetched_at",
    )
    lateness = whole_seconds_between("fetched_at", "reading_timestamp")
    return rows.withColumn("lateness_seconds", lateness).where(F.col("lateness_seconds") > min_lateness_seconds)


def landing_partition_counts(payloads: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC fetch-date partition: payloads, cities, late payloads and fetch span."""
    wall = utc_wall_clock("fetched_at")
    # dt lies more than late_seconds before fetched_at, compared in exact integers:
    # for whole seconds dt and fetch time f, f - dt > s  <=>  dt < ceil(f - s).
    fetched_micros = F.unix_micros("fetched_at") - F.lit(late_seconds * 1_000_000)
    bound = F.ceil(fetched_micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("long")
    late = F.col("dt").isNotNull() & (F.col("dt") < bound)
    return payloads.groupBy(
        F.year(wall).alias("year"), F.month(wall).alias("month"), F.dayofmonth(wall).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_distinct("id").alias("cities"),
        F.count_if(late).alias("late_payloads"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def daily_quality_trend(payloads: DataFrame) -> DataFrame:
    """Per UTC fetch date: raw payloads, surviving readings, invalid ones, error rate.

    Each survivor of the whole-table deduplication counts on the date of its own
    fetch. Both counts are per-date aggregates joined on the date.
    """
    raw = payloads.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(F.count(F.lit(1)).alias("raw"))
    flat = flatten_readings(payloads, keep=("ingest_seq", "fetched_at"))
    survivors = validate_rows(dedupe_readings(flat, order=("ingest_seq", "fetched_at"), copies=None))
    per_day = survivors.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("survivors"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    joined = raw.join(per_day, "fetch_date", "left")
    return joined.select(
        "fetch_date",
        "raw",
        F.coalesce("survivors", F.lit(0).cast("long")).alias("survivors"),
        F.coalesce("invalid", F.lit(0).cast("long")).alias("invalid"),
        F.try_divide(F.col("invalid").cast("double"), F.col("survivors")).alias("error_rate"),
    )


def payload_documents(payloads: DataFrame) -> DataFrame:
    """Each payload serialised to JSON text that parses back to the same values."""
    return payloads.select("ingest_seq", payload_json().alias("payload"))


def landing_paths(payloads: DataFrame) -> DataFrame:
    """The landing file path of each payload from its name and fetch time."""
    return payloads.select("ingest_seq", landing_path("name", "fetched_at").alias("landing_path"))


def trace_payloads(flat: DataFrame, survivors: DataFrame) -> DataFrame:
    """What became of every flattened payload: its survivor, its fate, and whether it reached the warehouse.

    ``survivors`` holds the validated first arrival of each natural key. Store it first: a
    join of two stored tables is split where one key, such as the NULL one, has very many payloads.
    """
    p, s = flat.alias("p"), survivors.alias("s")

    def same(columns: Sequence[str]) -> Column:
        return reduce(and_, (F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in columns))

    survived = F.col("p.ingest_seq") == F.col("s.ingest_seq")
    fate = (
        F.when(survived & F.col("s.is_valid"), F.lit("clean"))
        .when(survived, F.lit("quarantined"))
        .when(same(presets.READING_COLUMNS), F.lit("repeat"))
        .otherwise(F.lit("conflict"))
    )
    return p.join(s, same(presets.NATURAL_KEY)).select(
        "p.ingest_seq",
        *(F.col(f"p.{k}") for k in presets.NATURAL_KEY),
        F.col("s.ingest_seq").alias("survivor_seq"),
        fate.alias("fate"),
        F.col("s.is_valid").alias("in_warehouse"),
    )
