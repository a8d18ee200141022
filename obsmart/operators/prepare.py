"""Flattening nested payloads and keeping one row per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import presets
from obsmart.functions import epoch_to_timestamp, first_element_field


def reading_columns(prefix: str | None = None) -> list[Column]:
    """The 13 flat reading columns as expressions over raw payload fields.

    ``prefix`` names a struct column that holds the payload fields. A NULL
    struct makes its fields NULL; ``wind.deg`` and later weather elements are
    dropped; nothing is trimmed, rounded or checked.
    """
    def c(path: str) -> Column:
        return F.col(f"{prefix}.{path}" if prefix else path)

    weather = c("weather")
    return [
        c("id").alias("city_id"),
        c("name").alias("city_name"),
        c("sys.country").alias("country"),
        c("coord.lat").alias("latitude"),
        c("coord.lon").alias("longitude"),
        epoch_to_timestamp(c("dt")).alias("reading_timestamp"),
        c("main.temp").alias("temp_celsius"),
        c("main.feels_like").alias("feels_like_celsius"),
        c("main.humidity").alias("humidity_pct"),
        c("main.pressure").alias("pressure_hpa"),
        c("wind.speed").alias("wind_speed_m_s"),
        first_element_field(weather, "main").alias("weather_condition"),
        first_element_field(weather, "description").alias("weather_description"),
    ]


def flatten_readings(payloads: DataFrame, keep: Sequence[str] = ("ingest_seq",), prefix: str | None = None) -> DataFrame:
    """Nested payloads to flat readings, carrying the ``keep`` columns in front."""
    return payloads.select(*[F.col(k) for k in keep], *reading_columns(prefix))


def reading_schema(columns: Sequence[str] = presets.CLEAN_COLUMNS) -> T.StructType:
    """The types of some columns of stored readings."""
    text = {"city_name", "country", "weather_condition", "weather_description", "validation_errors"}
    kinds = {"reading_timestamp": T.TimestampType(), "processed_at": T.TimestampType()}
    kinds |= {c: T.StringType() for c in text} | {c: T.LongType() for c in ("city_id", "humidity_pct", "pressure_hpa")}
    return T.StructType([T.StructField(c, kinds.get(c, T.DoubleType())) for c in columns])


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    copies: str | None = "copies",
) -> DataFrame:
    """Keep, per key, the whole row that is lowest in ``order``.

    Keys compare NULL equal to NULL, so rows with a NULL key part collapse as
    one group. ``order`` must be unique (an arrival sequence) so the survivor is
    the same under any partitioning. The work is one aggregation: each task
    keeps only its lowest row per key before the shuffle, so a hot key costs
    one row per task rather than all its copies. ``copies`` names an optional
    count of rows per key.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in list(order) + others])).alias("_first")
    aggs = [winner] + ([F.count(F.lit(1)).alias(copies)] if copies else [])
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(f"_first.{c}").alias(c) for c in order]
    out += [F.col(copies)] if copies else []
    out += [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in others]
    return grouped.select(*out)


def dedupe_readings(readings: DataFrame, order: Sequence[str] = ("ingest_seq",), copies: str | None = "copies") -> DataFrame:
    """One flattened reading per ``(city_id, reading_timestamp)``, lowest ``order`` kept.

    Output columns: the order columns, ``copies`` and the 13 reading columns.
    """
    kept = first_per_key(readings, presets.NATURAL_KEY, list(order), copies)
    front = list(order) + ([copies] if copies else [])
    return kept.select(*front, *presets.READING_COLUMNS, *[c for c in kept.columns if c not in front and c not in presets.READING_COLUMNS])
