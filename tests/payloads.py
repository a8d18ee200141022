"""Small hand-made payloads and readings for tests. All values are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

from obsmart import presets
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + list(presets.RAW_SCHEMA.fields)
)

FETCHED = dt.datetime(2026, 9, 22, 6, 30, tzinfo=dt.timezone.utc)


def payload(
    id=501,
    dt_=1_790_000_000,
    lat=60.39,
    lon=5.32,
    temp=7.25,
    humidity=81,
    name="Bergen",
    country="NO",
    feels_like=4.5,
    pressure=1003,
    speed=6.75,
    weather=(("Drizzle", "fine drizzle off the sea"),),
):
    return {
        "id": id,
        "name": name,
        "dt": dt_,
        "coord": {"lon": lon, "lat": lat},
        "sys": {"country": country},
        "main": {"temp": temp, "feels_like": feels_like, "pressure": pressure, "humidity": humidity},
        "wind": {"speed": speed, "deg": 285},
        "weather": None if weather is None else [{"main": m, "description": d} for m, d in weather],
    }


# Per rule the changes that break it alone, just outside each of its bounds.
FAULTS = {
    "NULL_CITY_ID": ({"id": None},),
    "NULL_READING_TIMESTAMP": ({"dt_": None},),
    "TEMP_OUT_OF_BOUNDS": ({"temp": -90.5}, {"temp": 60.5}),
    "HUMIDITY_OUT_OF_BOUNDS": ({"humidity": -1}, {"humidity": 101}),
    "LATITUDE_OUT_OF_BOUNDS": ({"lat": -90.25}, {"lat": 90.25}),
    "LONGITUDE_OUT_OF_BOUNDS": ({"lon": -180.25}, {"lon": 180.25}),
}
BOUNDS = ({"temp": -90.0, "humidity": 0, "lat": -90.0, "lon": -180.0}, {"temp": 60.0, "humidity": 100, "lat": 90.0, "lon": 180.0})


def faulty(code: str, which: int = 0):
    """A payload that breaks the rule of ``code`` and no other, with a key of its own."""
    number = 10 * list(FAULTS).index(code) + which
    return payload(**({"id": 700 + number, "dt_": 1_790_100_000 + number} | FAULTS[code][which]))


def filler(i: int):
    """A valid payload of its own city and time."""
    return payload(id=2000 + i, dt_=1_790_200_000 + 90 * i, name=f"Village {i}", temp=0.5 * (i % 40))


def payload_rows(payloads, start_seq: int = 0):
    return [
        {"ingest_seq": start_seq + i, "fetched_at": FETCHED + dt.timedelta(minutes=i), **p}
        for i, p in enumerate(payloads)
    ]


def payload_frame(spark, payloads, start_seq: int = 0):
    return spark.createDataFrame(payload_rows(payloads, start_seq), PAYLOAD_SCHEMA)


def write_json_files(folder: str, named_payloads: dict, indent: int = 2) -> None:
    """One indented JSON file per payload, as the lander wrote them."""
    os.makedirs(folder, exist_ok=True)
    for name, p in named_payloads.items():
        with open(os.path.join(folder, f"{name}.json"), "w", encoding="utf-8") as fh:
            json.dump(p, fh, indent=indent)


READING_SCHEMA = (
    "city_id bigint, city_name string, country string, latitude double, longitude double, "
    "reading_timestamp timestamp, temp_celsius double, feels_like_celsius double, humidity_pct bigint, "
    "pressure_hpa bigint, wind_speed_m_s double, weather_condition string, weather_description string, "
    "processed_at timestamp"
)


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def small_warehouse(spark):
    """Five readings of three cities, all at different times."""
    stored = utc(2027, 2, 3, 1)
    cities = {7: ("Bergen", "NO", 60.39, 5.32), 3: ("Quito", "EC", -0.22, -78.51), 12: ("Perth", "AU", -31.95, 115.86)}
    readings = [(7, utc(2027, 2, 1, 6), 3.5), (3, utc(2027, 2, 1, 9), 14.0), (7, utc(2027, 2, 1, 12), 5.0)]
    readings += [(7, utc(2027, 2, 2, 6), -1.0), (12, utc(2027, 2, 3, 0), 28.0)]
    rows = [(c, *cities[c], at, t, t - 1, 55, 1001, 2.25, "Mist", "thin mist", stored) for c, at, t in readings]
    return spark.createDataFrame(rows, READING_SCHEMA)
