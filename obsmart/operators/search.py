"""City searches: key normalisation, live payload reshaping and history enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions import (
    dash_if_null,
    epoch_to_timestamp,
    first_element_field,
    fixed_decimal,
    format_utc,
    iso_utc,
    plain_decimal,
    search_key,
    search_key_accepted,
    search_rejection_reason,
    search_text_length,
    trim_search_text,
)


def normalize_search_key(searches: DataFrame, text: str = "query_text") -> DataFrame:
    """Per search: typed length, whether accepted, the trimmed key and a reason."""
    return searches.select(
        "request_id",
        search_text_length(text).cast("int").alias("length"),
        search_key_accepted(text).alias("accepted"),
        search_key(text).alias("search_key"),
        search_rejection_reason(text).alias("reason"),
    )


def shape_current(searches: DataFrame, live: str = "live") -> DataFrame:
    """Each live payload as a city block and a current-conditions block."""
    def c(path: str) -> Column:
        return F.col(f"{live}.{path}")

    city = F.struct(
        c("name").alias("name"),
        c("sys.country").alias("country"),
        c("coord.lat").alias("latitude"),
        c("coord.lon").alias("longitude"),
    )
    current = F.struct(
        iso_utc(epoch_to_timestamp(c("dt")), "+00:00").alias("observed_at_utc"),
        c("main.temp").alias("temp_celsius"),
        c("main.feels_like").alias("feels_like_celsius"),
        c("main.humidity").alias("humidity_pct"),
        c("main.pressure").alias("pressure_hpa"),
        c("wind.speed").alias("wind_speed_m_s"),
        first_element_field(c("weather"), "main").alias("condition"),
        first_element_field(c("weather"), "description").alias("description"),
    )
    return searches.where(F.col(live).isNotNull()).select("request_id", city.alias("city"), current.alias("current"))


def live_columns(live: str = "live") -> list[Column]:
    """Flat current conditions from a live payload; all NULL when it is NULL."""
    def c(path: str) -> Column:
        return F.col(f"{live}.{path}")

    return [
        c("name").alias("city_name"),
        c("sys.country").alias("country"),
        c("coord.lat").alias("latitude"),
        c("coord.lon").alias("longitude"),
        epoch_to_timestamp(c("dt")).alias("observed_at"),
        c("main.temp").alias("temp_celsius"),
        c("main.feels_like").alias("feels_like_celsius"),
        c("main.humidity").alias("humidity_pct"),
        c("main.pressure").alias("pressure_hpa"),
        c("wind.speed").alias("wind_speed_m_s"),
        first_element_field(c("weather"), "main").alias("weather_condition"),
        first_element_field(c("weather"), "description").alias("weather_description"),
    ]


HISTORY_TYPE = "array<struct<reading_timestamp:timestamp,temp_celsius:double,humidity_pct:bigint,weather_description:string>>"


def enrich_with_history(searches: DataFrame, history: DataFrame, live: str = "live", text: str = "query_text") -> DataFrame:
    """Accepted searches with live current conditions and the stored history.

    ``history`` has one row per ``name_key`` with an ordered ``history`` list
    (see :func:`obsmart.operators.serving.history_lists`). A search looks up the
    provider's spelling, or its own key when there was no live answer, in lower
    case; country is not matched. No match gives an empty list.
    """
    accepted = searches.where(search_key_accepted(text)).select(
        "request_id",
        trim_search_text(text).alias("search_key"),
        F.lit(presets.LIVE_SOURCE).alias("source"),
        *live_columns(live),
        F.lower(F.when(F.col(live).isNotNull(), F.col(f"{live}.name")).otherwise(trim_search_text(text))).alias(
            "_lookup"
        ),
    )
    joined = accepted.join(history, accepted["_lookup"] == history["name_key"], "left")
    empty = F.array().cast(HISTORY_TYPE)
    return joined.select(
        "request_id",
        "search_key",
        "source",
        "city_name",
        "country",
        "latitude",
        "longitude",
        "observed_at",
        "temp_celsius",
        "feels_like_celsius",
        "humidity_pct",
        "pressure_hpa",
        "wind_speed_m_s",
        "weather_condition",
        "weather_description",
        F.coalesce(F.col("history"), empty).alias("history"),
    )


def search_cards(searches: DataFrame, history: DataFrame, live: str = "live") -> DataFrame:
    """Each live answer as the display texts of a result card, with the city's stored history.

    ``history`` is as for :func:`enrich_with_history`. A missing value shows as
    ``-``; the country is left out of the title when it is NULL or empty.
    """
    second = "yyyy-MM-dd HH:mm:ss"
    answered = searches.where(F.col(live).isNotNull()).select("request_id", *live_columns(live))
    country = F.when(F.col("country") != "", F.concat(F.lit(", "), "country"))
    past = F.transform(
        "history",
        lambda r: F.struct(
            dash_if_null(format_utc(r["reading_timestamp"], second)).alias("time"),
            fixed_decimal(r["temp_celsius"], 1).alias("temp"),
            dash_if_null(r["humidity_pct"]).alias("humidity"),
            dash_if_null(r["weather_description"]).alias("description"),
        ),
    )
    none = F.array().cast("array<struct<time:string,temp:string,humidity:string,description:string>>")
    return answered.join(history, F.lower("city_name") == history["name_key"], "left").select(
        "request_id",
        F.concat(dash_if_null("city_name"), F.coalesce(country, F.lit(""))).alias("title"),
        F.concat(
            F.lit("("), fixed_decimal("latitude", 2), F.lit(", "), fixed_decimal("longitude", 2), F.lit(")")
        ).alias("coordinates"),
        plain_decimal("temp_celsius").alias("temp"),
        fixed_decimal("feels_like_celsius", 1).alias("feels_like"),
        dash_if_null("humidity_pct").alias("humidity"),
        dash_if_null("pressure_hpa").alias("pressure"),
        fixed_decimal("wind_speed_m_s", 1).alias("wind"),
        F.coalesce("weather_description", "weather_condition", F.lit("-")).alias("conditions"),
        dash_if_null(format_utc("observed_at", second)).alias("observed"),
        F.coalesce(past, none).alias("history"),
    )


def search_miss_report(searches: DataFrame, text: str = "query_text") -> DataFrame:
    """Accepted searches the provider did not answer, by lower-cased key and status."""
    accepted = searches.where(search_key_accepted(text) & ~F.col("live_status").eqNullSafe(200))
    return accepted.groupBy(F.lower(trim_search_text(text)).alias("search_key"), "live_status").agg(
        F.count(F.lit(1)).alias("searches"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
