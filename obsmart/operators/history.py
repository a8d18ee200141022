"""Analytics over stored readings: daily summaries, conditions, renames, staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.functions import trim_search_text, utc_date, utc_wall_clock
from obsmart.functions.time import seconds_between
from obsmart.operators.star import latest_per_key


def _stats() -> list:
    return [
        F.avg("temp_celsius").alias("avg_temp_c"),
        F.min("temp_celsius").alias("min_temp_c"),
        F.max("temp_celsius").alias("max_temp_c"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.avg("wind_speed_m_s").alias("avg_wind_speed"),
    ]


def daily_city_summary(readings: DataFrame) -> DataFrame:
    """Per city and UTC day: reading count and unrounded measure statistics."""
    return readings.groupBy("city_id", utc_date("reading_timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"), *_stats()
    )


def condition_frequency(readings: DataFrame) -> DataFrame:
    """Per city and condition (NULL a value): readings and share of the city's readings.

    The share's denominator is a window over the aggregated rows, a handful per
    city, not over the readings.
    """
    counts = readings.groupBy("city_id", "weather_condition").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("city_id"))
    return counts.select("city_id", "weather_condition", "readings", (F.col("readings") / total).alias("share"))


def stale_cities(readings: DataFrame, max_lag_hours: float = 24) -> DataFrame:
    """Cities whose newest reading lags the overall newest by more than ``max_lag_hours``."""
    latest = readings.groupBy("city_id").agg(
        F.max(F.struct("reading_timestamp", "city_name")).alias("_l")
    ).select("city_id", F.col("_l.reading_timestamp").alias("latest_reading_ts"), F.col("_l.city_name").alias("city_name"))
    newest = latest.agg(F.max("latest_reading_ts")).scalar()
    hours = seconds_between(newest, F.col("latest_reading_ts")) / F.lit(3600.0)
    return latest.select("city_id", "city_name", "latest_reading_ts", hours.alias("hours_behind")).where(
        F.col("hours_behind") > F.lit(float(max_lag_hours))
    )


def city_name_changes(readings: DataFrame) -> DataFrame:
    """Every name of each renamed city with its span, count and whether it is current.

    Names compare exactly. Readings are first reduced to one row per
    ``(city_id, city_name)``; the rest works on those few rows per city.
    """
    per_name = (
        readings.where(F.col("city_name").isNotNull())
        .groupBy("city_id", "city_name")
        .agg(
            F.min("reading_timestamp").alias("first_seen"),
            F.max("reading_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("readings"),
        )
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("city_id"))
    renamed = per_name.withColumn("_names", names).where(F.col("_names") >= 2)
    current = latest_per_key(readings, attributes=["city_name"]).withColumnRenamed("city_name", "_current")
    joined = renamed.join(current, "city_id", "left")
    return joined.select(
        "city_id",
        "city_name",
        "first_seen",
        "last_seen",
        "readings",
        F.coalesce(F.col("city_name") == F.col("_current"), F.lit(False)).alias("is_current"),
    )


def shared_city_names(dimension: DataFrame) -> DataFrame:
    """``(city_name, country)`` pairs currently held by two or more city ids."""
    named = dimension.where(F.col("city_name").isNotNull() & F.col("country").isNotNull())
    grouped = named.groupBy("city_name", "country").agg(
        F.count(F.lit(1)).alias("city_count"), F.array_sort(F.collect_list("city_id")).alias("city_ids")
    )
    return grouped.where(F.col("city_count") >= 2)


def approx_daily_distinct_cities(readings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: exact readings and a HyperLogLog++ estimate of distinct cities.

    The sketch merges partial states across tasks, so the per-day cost does not
    grow with the number of distinct cities.
    """
    out = readings.groupBy(utc_date("reading_timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("city_id", rsd=relative_sd).alias("approx_cities"),
    )
    return out.select("reading_date", "readings", F.greatest("approx_cities", F.lit(1)).cast("long").alias("approx_cities"))


def approx_temp_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: count of temperatures and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded summary per city and task; its rank
    error is at most ``n / accuracy``.
    """
    temps = readings.where(F.col("temp_celsius").isNotNull())
    q = temps.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp_celsius", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("city_id", "n", F.col("_q")[0].alias("p50_temp"), F.col("_q")[1].alias("p90_temp"))


def coordinate_drift(readings: DataFrame) -> DataFrame:
    """Per city: how far its reported coordinates move across readings.

    Readings with both coordinates count; spans are maximum minus minimum and
    the standard deviations are over readings. Longitudes that are closer
    together across the 180th meridian are measured there. A large span points
    at a station move or a shared name, a small one at provider jitter.
    """
    located = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    east = F.when(F.col("longitude") < 0, F.col("longitude") + 360).otherwise(F.col("longitude"))
    per_city = located.withColumn("_east", east).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("latitude", "longitude").alias("positions"),
        (F.max("latitude") - F.min("latitude")).alias("lat_span"),
        (F.max("longitude") - F.min("longitude")).alias("_span"),
        (F.max("_east") - F.min("_east")).alias("_east_span"),
        F.stddev_samp("latitude").alias("lat_stddev"),
        F.stddev_samp("longitude").alias("_stddev"),
        F.stddev_samp("_east").alias("_east_stddev"),
    )
    across = (F.col("_span") > 180) & (F.col("_east_span") < F.col("_span"))
    return per_city.select(
        "city_id",
        "readings",
        "positions",
        "lat_span",
        F.when(across, F.col("_east_span")).otherwise(F.col("_span")).alias("lon_span"),
        "lat_stddev",
        F.when(across, F.col("_east_stddev")).otherwise(F.col("_stddev")).alias("lon_stddev"),
    )


def collection_gaps(readings: DataFrame, max_gap_hours: float = 24) -> DataFrame:
    """Per city: consecutive readings more than ``max_gap_hours`` apart, with the hours between.

    Time is cut into slots of that length. Two readings in one slot are never a
    gap apart, so each slot is first reduced to its earliest and latest reading,
    and only those meet their neighbours: a city costs one row per slot, however
    many readings it has.
    """
    if not max_gap_hours > 0:
        raise ValueError("max_gap_hours must be above 0")
    micros = int(max_gap_hours * 3_600_000_000)
    at = F.unix_micros("reading_timestamp")
    slots = readings.groupBy("city_id", (at - F.pmod(at, F.lit(micros))).alias("_slot")).agg(
        F.min("reading_timestamp").alias("gap_end"), F.max("reading_timestamp").alias("_last")
    )
    before = F.lag("_last").over(Window.partitionBy("city_id").orderBy("_slot"))
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    gaps = slots.withColumn("gap_start", before).withColumn("gap_hours", hours)
    return gaps.where(F.col("gap_hours") > max_gap_hours).select("city_id", "gap_start", "gap_end", "gap_hours")


def hourly_temperature_profile(readings: DataFrame) -> DataFrame:
    """Per city and UTC hour of day (0 to 23): readings and temperature statistics.

    The diurnal cycle behind a city's day chart; one aggregation, combined in
    each task before the shuffle.
    """
    hour = F.hour(utc_wall_clock("reading_timestamp")).alias("hour_utc")
    return readings.groupBy("city_id", hour).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_celsius").alias("avg_temp_c"),
        F.min("temp_celsius").alias("min_temp_c"),
        F.max("temp_celsius").alias("max_temp_c"),
    )


def late_loads_by_city(readings: DataFrame, min_delay_hours: float = 24) -> DataFrame:
    """Per city: readings stored more than ``min_delay_hours`` after they were taken.

    The delay is ``processed_at - reading_timestamp``; cities with no late load
    are left out. Sizes how far back an incremental load must reach.
    """
    delay = seconds_between("processed_at", "reading_timestamp") / F.lit(3600.0)
    late = readings.select("city_id", delay.alias("_h")).where(F.col("_h") > F.lit(float(min_delay_hours)))
    return late.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("late_readings"),
        F.max("_h").alias("max_delay_hours"),
        F.avg("_h").alias("avg_delay_hours"),
    )


def tracked_in_warehouse(tracked: DataFrame, readings: DataFrame) -> DataFrame:
    """Per active tracked name: the cities it finds by their current name, their readings and the newest of them.

    White space around the configured name and letter case don't matter; blank names are left
    out. Readings are reduced to one row per current name before they meet the tracked names.
    """
    cities = readings.groupBy("city_id").agg(
        F.max(F.struct("reading_timestamp", "city_name")).alias("newest"), F.count(F.lit(1)).alias("n")
    )
    names = cities.groupBy(F.lower("newest.city_name").alias("name")).agg(
        F.count(F.lit(1)).alias("cities"), F.sum("n").alias("readings"), F.max("newest.reading_timestamp").alias("latest_reading_ts")
    )
    wanted = tracked.where("active").withColumn("name", F.lower(trim_search_text("query_name"))).where("name <> ''")
    return wanted.join(names, "name", "left").select(
        "key_id",
        "query_name",
        F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "latest_reading_ts",
        F.col("cities").isNotNull().alias("passed"),
    )
