"""The weather preset: raw payload schema, flat reading columns, rules, limits.

Operators take keys, columns and rules as arguments; these constants are the
values that describe the weather provider's payloads and the stored readings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one provider payload, read with this schema and never inferred.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "coord",
            T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]),
        ),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("pressure", T.LongType()),
                    T.StructField("humidity", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "wind",
            T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.LongType())]),
        ),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [T.StructField("main", T.StringType()), T.StructField("description", T.StringType())]
                )
            ),
        ),
    ]
)

RAW_FIELDS = [f.name for f in RAW_SCHEMA.fields]

# The 13 flat reading columns, in stored order.
READING_COLUMNS = [
    "city_id",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "reading_timestamp",
    "temp_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_m_s",
    "weather_condition",
    "weather_description",
]

# Clean readings carry the load time after the reading columns.
CLEAN_COLUMNS = READING_COLUMNS + ["processed_at"]

# Quarantine rows hold the failed codes just before the load time.
QUARANTINE_COLUMNS = READING_COLUMNS + ["validation_errors", "processed_at"]

NATURAL_KEY = ["city_id", "reading_timestamp"]

# Columns of the reading fact after its surrogate key.
FACT_COLUMNS = [
    "city_id",
    "reading_timestamp",
    "temp_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_m_s",
    "weather_condition",
    "weather_description",
    "processed_at",
]

# Attributes the city dimension takes from each city's newest reading.
CITY_ATTRIBUTES = ["city_name", "country", "latitude", "longitude"]

# Quality rule codes with their bounds, in the order failures are listed.
RULE_NULL_CITY_ID = "NULL_CITY_ID"
RULE_NULL_READING_TIMESTAMP = "NULL_READING_TIMESTAMP"
TEMP_BOUNDS = ("TEMP_OUT_OF_BOUNDS", "temp_celsius", -90.0, 60.0)
HUMIDITY_BOUNDS = ("HUMIDITY_OUT_OF_BOUNDS", "humidity_pct", 0, 100)
LATITUDE_BOUNDS = ("LATITUDE_OUT_OF_BOUNDS", "latitude", -90.0, 90.0)
LONGITUDE_BOUNDS = ("LONGITUDE_OUT_OF_BOUNDS", "longitude", -180.0, 180.0)

# A run stops when invalid / deduplicated rows is strictly above this.
DEFAULT_ERROR_RATE_THRESHOLD = 0.20

# Serving limits: (default, smallest allowed, largest allowed).
RECENT_READINGS_LIMIT = (25, 1, 500)
TIMESERIES_LIMIT = (2000, 1, 10000)
HISTORY_LIMIT = 10
SAMPLE_LIMIT = 10

# The source label attached to live search answers.
LIVE_SOURCE = "openweather_live"

# Collection runs are scheduled every 300 seconds.
RUN_INTERVAL_SECONDS = 300

# Whitespace removed around typed search text: space, tab, newline, carriage
# return, form feed and vertical tab.
SEARCH_TRIM_CHARS = " \t\n\r\f\x0b"
SEARCH_MAX_LENGTH = 100
