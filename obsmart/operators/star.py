"""Star schema: latest attributes per city, the city dimension, the reading fact.

Dimension and fact are joined on ``city_id``; surrogate keys are positions, not
stable ids, and are renumbered on every load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.operators.numbering import number_rows


def latest_per_key(
    df: DataFrame,
    key: str = "city_id",
    time: str = "reading_timestamp",
    attributes: Sequence[str] = presets.CITY_ATTRIBUTES,
) -> DataFrame:
    """Per key, the attributes of its newest row, taken together, NULLs included.

    One aggregation of ``max(struct(time, attributes...))``: each task keeps its
    newest row per key before the shuffle, so a hot key does not gather its
    rows into one task. The newest time must be unique per key.
    """
    newest = F.max(F.struct(F.col(time), *[F.col(a) for a in attributes])).alias("_newest")
    return df.groupBy(key).agg(newest).select(key, *[F.col(f"_newest.{a}").alias(a) for a in attributes])


def build_dimension(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The city dimension: ``city_key`` 1..N by ``city_id`` plus latest attributes."""
    latest = latest_per_key(readings)
    return number_rows(latest, ["city_id"], "city_key", partitions).select(
        "city_key", "city_id", *presets.CITY_ATTRIBUTES
    )


def build_fact(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The reading fact: ``reading_key`` 1..N by ``(reading_timestamp, city_id)``.

    Rows come out range-partitioned in key order, so a write partitioned by
    reading date touches few date folders per task.
    """
    base = readings.select(*presets.FACT_COLUMNS)
    return number_rows(base, ["reading_timestamp", "city_id"], "reading_key", partitions).select(
        "reading_key", *presets.FACT_COLUMNS
    )


def star_join(fact: DataFrame, dimension: DataFrame, attributes: Sequence[str] = ("city_name", "country")) -> DataFrame:
    """Inner many-to-one join of readings to their city's current attributes.

    Spark picks the strategy: with adaptive execution a small dimension is
    broadcast after its size is measured, otherwise both sides are shuffled. A
    hot city is then split only if the dimension is a stored table, not a fresh
    aggregation (see :func:`obsmart.sources.sinks.stored`).
    """
    dim = dimension.select("city_id", *attributes)
    return fact.drop(*attributes).join(dim, "city_id", "inner")


def current_attributes(readings: DataFrame, attributes: Sequence[str] = ("city_name", "country")) -> DataFrame:
    """Each city's ``attributes`` from its newest reading (a dimension without keys)."""
    return latest_per_key(readings, attributes=list(attributes))


def city_partials(readings: DataFrame, *keys: str) -> DataFrame:
    """Per city, and further ``keys``: reading count and the sums, counts and extremes behind the mart.

    A partial aggregation, so a hot city is combined inside each task first.
    Partials of disjoint sets of readings merge with :func:`merge_partials` or
    :func:`sum_partials`.
    """
    return readings.groupBy("city_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temp_celsius").alias("temp_sum"),
        F.count("temp_celsius").alias("temp_n"),
        F.max("temp_celsius").alias("temp_max"),
        F.min("temp_celsius").alias("temp_min"),
        F.sum("humidity_pct").alias("hum_sum"),
        F.count("humidity_pct").alias("hum_n"),
        F.sum("wind_speed_m_s").alias("wind_sum"),
        F.count("wind_speed_m_s").alias("wind_n"),
    )


_SUMS = ["temp_sum", "hum_sum", "wind_sum"]
_COUNTS = ["n", "temp_n", "hum_n", "wind_n"]
PARTIALS = [*_COUNTS, *_SUMS, "temp_max", "temp_min"]


def sum_partials(partials: DataFrame, *keys: str) -> DataFrame:
    """One row of partials per city, and further ``keys``, from rows for disjoint sets of readings."""
    how = {"temp_max": F.max, "temp_min": F.min}
    return partials.groupBy("city_id", *keys).agg(*(how.get(c, F.sum)(c).alias(c) for c in PARTIALS))


def merge_partials(left: DataFrame, right: DataFrame, extra_max: Sequence[str] = ()) -> DataFrame:
    """Combine per-city partials of two disjoint sets of readings.

    ``extra_max`` columns (such as a newest-reading struct) combine by maximum.
    """
    a, b = left.alias("a"), right.alias("b")
    joined = a.join(b, "city_id", "full_outer")

    def both(c: str):
        return F.col(f"a.{c}"), F.col(f"b.{c}")

    cols = [F.col("city_id")]
    for c in _COUNTS:
        x, y = both(c)
        cols.append((F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0))).alias(c))
    for c in _SUMS:
        x, y = both(c)
        cols.append(F.when(x.isNull(), y).when(y.isNull(), x).otherwise(x + y).alias(c))
    x, y = both("temp_max")
    cols.append(F.greatest(x, y).alias("temp_max"))
    x, y = both("temp_min")
    cols.append(F.least(x, y).alias("temp_min"))
    for c in extra_max:
        x, y = both(c)
        cols.append(F.greatest(x, y).alias(c))
    return joined.select(*cols)


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """The mart from per-city partials carrying ``city_name`` and ``country``."""
    grouped = partials.groupBy("city_name", "country").agg(
        F.sum("n").alias("total_readings"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"),
        F.max("temp_max").alias("max_temp_c"),
        F.min("temp_min").alias("min_temp_c"),
        F.sum("hum_sum").alias("hum_sum"),
        F.sum("hum_n").alias("hum_n"),
        F.sum("wind_sum").alias("wind_sum"),
        F.sum("wind_n").alias("wind_n"),
    )
    return grouped.select(
        "city_name",
        "country",
        F.col("total_readings").cast("long").alias("total_readings"),
        F.try_divide(F.col("temp_sum"), F.col("temp_n")).alias("avg_temp_c"),
        F.col("max_temp_c").cast("double").alias("max_temp_c"),
        F.col("min_temp_c").cast("double").alias("min_temp_c"),
        F.try_divide(F.col("hum_sum").cast("double"), F.col("hum_n")).alias("avg_humidity_pct"),
        F.try_divide(F.col("wind_sum"), F.col("wind_n")).alias("avg_wind_speed"),
    )


def city_metrics(readings: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """Per ``(city_name, country)`` of the dimension: counts and measure statistics.

    Readings are first reduced to one row of partials per city, and only those
    rows meet the dimension. Two cities with the same name and country merge;
    NULL is a group value; NULL measures are skipped.
    """
    dim = dimension if dimension is not None else current_attributes(readings)
    joined = city_partials(readings).join(dim.select("city_id", "city_name", "country"), "city_id", "inner")
    return metrics_from_partials(joined)


def check_key_unique(dimension: DataFrame, key: str = "city_id") -> DataFrame:
    """One row: dimension rows, keys occurring more than once, and the verdict."""
    per_key = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("dimension_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    ).select(
        F.coalesce("dimension_rows", F.lit(0).cast("long")).alias("dimension_rows"),
        "duplicate_keys",
        (F.col("duplicate_keys") == 0).alias("passed"),
    )


def check_row_conservation(clean: DataFrame, fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row: clean, fact and joined row counts and whether all three agree."""
    joined = star_join(fact.select("city_id"), dimension, attributes=())
    counts = clean.agg(F.count(F.lit(1)).alias("clean_rows")).select(
        "clean_rows",
        fact.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
        joined.agg(F.count(F.lit(1))).scalar().alias("joined_rows"),
    )
    return counts.select(
        "clean_rows",
        "fact_rows",
        "joined_rows",
        ((F.col("clean_rows") == F.col("fact_rows")) & (F.col("fact_rows") == F.col("joined_rows"))).alias(
            "conserved"
        ),
    )


def table_row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, row_count)`` per named table, as a union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
