"""Jobs over stored clean readings (``reading_history``) in a data folder.

The readings are the fact; the dimension is each city's newest attributes,
derived from them in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart import presets
from obsmart.operators import history as H
from obsmart.operators import serving as S
from obsmart.operators import star as St
from obsmart.plans.batch import load_star
from obsmart.session import new_run_dir
from obsmart.sources.clean import profile_source as _profile
from obsmart.sources.clean import MissingSourceError, read_clean
from obsmart.sources.sinks import stored
from obsmart.sources.tables import read_table, table_path

HISTORY = "reading_history"


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def _fact_and_dim(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    readings = _readings(spark, data_dir)
    return readings, St.current_attributes(readings)


def _fact_and_stored_dim(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """As above with the dimension stored, so that a join of all readings can split a hot city."""
    fact, dim = _fact_and_dim(spark, data_dir)
    return fact, stored(dim, new_run_dir(spark, job) + "/dim_cities")


def latest_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's name, country and coordinates, taken together from its newest reading."""
    return St.latest_per_key(_readings(spark, data_dir))


def build_dimension(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the city dimension stored under ``root`` (a fresh folder by default) and return it."""
    root = root or new_run_dir(spark, "build_dimension")
    return stored(St.build_dimension(_readings(spark, data_dir)), f"{root}/dim_cities")


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the star schema under ``root`` (a fresh folder by default); returns the published fact."""
    clean = read_clean(spark, table_path(data_dir, HISTORY))
    star = load_star(clean, root or new_run_dir(spark, "build_star_schema"))
    return star.fact


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its city's current name and country; one row per reading."""
    fact, dim = _fact_and_stored_dim(spark, data_dir, "star_join")
    return St.star_join(fact, dim).select(
        "city_id",
        "reading_timestamp",
        "city_name",
        "country",
        "temp_celsius",
        "feels_like_celsius",
        "humidity_pct",
        "pressure_hpa",
        "wind_speed_m_s",
        "weather_condition",
        "weather_description",
    )


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance check: the dimension built from the readings holds each city id once."""
    return St.check_key_unique(St.latest_per_key(_readings(spark, data_dir)))


def check_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance check: row counts of the readings, of the fact stored from them, and of its join agree."""
    readings = _readings(spark, data_dir)
    root = new_run_dir(spark, "check_row_conservation")
    fact = stored(St.build_fact(readings), f"{root}/fact_weather_readings")
    return St.check_row_conservation(readings, fact, stored(St.build_dimension(readings), f"{root}/dim_cities"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load report: rows of the dimension and of the fact."""
    readings = _readings(spark, data_dir)
    return St.table_row_counts([("dim_cities", St.latest_per_key(readings)), ("fact_weather_readings", readings)])


def star_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check: the first ten readings with their city, by time then name."""
    return S.star_sample(*_fact_and_dim(spark, data_dir))


def city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-city metrics mart by current name and country."""
    return St.city_metrics(_readings(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics mart as served: ordered by name then country, numbers as floats."""
    return S.metrics_report(St.city_metrics(_readings(spark, data_dir)))


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts for the metrics table."""
    return S.report_labels(St.city_metrics(_readings(spark, data_dir)))


def reading_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display texts for every reading."""
    return S.reading_labels(*_fact_and_stored_dim(spark, data_dir, "reading_labels"))


def recent_readings(spark: SparkSession, data_dir: str, limit: int = presets.RECENT_READINGS_LIMIT[0]) -> DataFrame:
    """Newest readings over all cities with current names (default 25)."""
    return S.recent_readings(*_fact_and_dim(spark, data_dir), limit=limit)


def recent_readings_per_city(spark: SparkSession, data_dir: str, limit: int = presets.RECENT_READINGS_LIMIT[0]) -> DataFrame:
    """Each city's newest readings (default 25 per city)."""
    return S.recent_readings_per_city(*_fact_and_dim(spark, data_dir), limit=limit)


def city_history_by_name(spark: SparkSession, data_dir: str, limit: int = presets.HISTORY_LIMIT) -> DataFrame:
    """Newest readings per current city name, case ignored (default 10 per name)."""
    return S.city_history_by_name(*_fact_and_dim(spark, data_dir), limit=limit)


def timeseries_rows(spark: SparkSession, data_dir: str, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """The oldest readings over all cities behind the trend chart (default 2000)."""
    return S.timeseries_rows(*_fact_and_dim(spark, data_dir), limit=limit)


def serve_timeseries(spark: SparkSession, data_dir: str, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """The oldest readings nested as one ordered point list per city."""
    return S.serve_timeseries(*_fact_and_dim(spark, data_dir), limit=limit)


def latest_timeseries(spark: SparkSession, data_dir: str, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """The newest readings nested as one ordered point list per city, so that the chart keeps advancing."""
    return S.serve_timeseries(*_fact_and_dim(spark, data_dir), limit=limit, newest=True)


def trend_grid(spark: SparkSession, data_dir: str, limit: int = presets.TIMESERIES_LIMIT[0]) -> DataFrame:
    """Every city of the oldest readings on their shared time axis, NULL where it has none."""
    return S.trend_grid(*_fact_and_dim(spark, data_dir), limit=limit)


def time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reading times in order, with the cities read at each."""
    return S.time_axis(_readings(spark, data_dir))


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of the loaded readings; a missing table gives ``false`` and NULL times."""
    try:
        fact = read_clean(spark, table_path(data_dir, HISTORY))
    except MissingSourceError:
        fact = None
    return S.freshness_of(fact)


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the stored readings: each column's name and type with the row count."""
    return _profile(read_clean(spark, table_path(data_dir, HISTORY)))


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day: reading count and measure statistics."""
    return H.daily_city_summary(_readings(spark, data_dir))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and weather condition: readings and share of the city's readings."""
    return H.condition_frequency(_readings(spark, data_dir))


def stale_cities(spark: SparkSession, data_dir: str, max_lag_hours: float = 24) -> DataFrame:
    """Cities whose newest reading lags the newest overall by more than a day."""
    return H.stale_cities(_readings(spark, data_dir), max_lag_hours)


def city_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name a renamed city has carried, with its span and whether it is current."""
    return H.city_name_changes(_readings(spark, data_dir))


def shared_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and country pairs held by several city ids, which the mart merges."""
    return H.shared_city_names(St.latest_per_key(_readings(spark, data_dir)))


def approx_daily_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: readings and an approximate count of reporting cities."""
    return H.approx_daily_distinct_cities(_readings(spark, data_dir))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: approximate median and 90th percentile temperature."""
    return H.approx_temp_quantiles(_readings(spark, data_dir))


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC hour of day: readings and temperature statistics."""
    return H.hourly_temperature_profile(_readings(spark, data_dir))


def late_loads_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: readings loaded more than a day after they were taken."""
    return H.late_loads_by_city(_readings(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str, max_gap_hours: float = 24) -> DataFrame:
    """Stretches of more than a day without a reading of a city, which a backfill would fetch."""
    return H.collection_gaps(_readings(spark, data_dir), max_gap_hours)


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how far its reported coordinates move across readings."""
    return H.coordinate_drift(_readings(spark, data_dir))


def tracked_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance check: whether each tracked name has readings, under how many city ids, and how recent they are."""
    return H.tracked_in_warehouse(read_table(spark, data_dir, "tracked_cities"), _readings(spark, data_dir))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# reading jobs return; tests compare the jobs with it.

CURRENT_CITY_ATTRIBUTES_SQL = """
SELECT city_id, city_name, country, latitude, longitude
FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY reading_timestamp DESC) AS rn FROM reading_history)
WHERE rn = 1
"""

TRACKED_READINGS_SQL = r"""
WITH c AS (
  SELECT city_id, arg_max(coalesce(city_name, chr(0)), reading_timestamp) AS name, count(*) AS n, max(reading_timestamp) AS newest
  FROM reading_history GROUP BY city_id),
t AS (SELECT *, trim(query_name, E' \t\n\r\f\x0b') AS name FROM tracked_cities WHERE active)
SELECT key_id, query_name, count(city_id) AS cities, coalesce(sum(n), 0)::BIGINT AS readings, max(newest) AS latest_reading_ts,
       count(city_id) > 0 AS passed
FROM t LEFT JOIN c ON lower(c.name) = lower(t.name) WHERE t.name <> '' GROUP BY key_id, query_name
"""

CITY_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY city_id) AS city_key, city_id, city_name, country, latitude, longitude
FROM ({CURRENT_CITY_ATTRIBUTES_SQL})
"""

READING_FACT_SQL = """
SELECT row_number() OVER (ORDER BY reading_timestamp, city_id) AS reading_key, city_id, reading_timestamp,
       temp_celsius, feels_like_celsius, humidity_pct, pressure_hpa, wind_speed_m_s,
       weather_condition, weather_description, processed_at
FROM reading_history
"""

STAR_JOIN_SQL = f"""
SELECT r.city_id, r.reading_timestamp, d.city_name, d.country, r.temp_celsius, r.feels_like_celsius,
       r.humidity_pct, r.pressure_hpa, r.wind_speed_m_s, r.weather_condition, r.weather_description
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
"""

KEY_UNIQUENESS_SQL = f"""
WITH d AS ({CURRENT_CITY_ATTRIBUTES_SQL}), k AS (SELECT city_id, count(*) AS n FROM d GROUP BY city_id)
SELECT sum(n)::BIGINT AS dimension_rows, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM k
"""

ROW_CONSERVATION_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM reading_history) AS clean_rows,
         (SELECT count(*) FROM reading_history) AS fact_rows,
         (SELECT count(*) FROM reading_history JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)) AS joined_rows)
SELECT clean_rows, fact_rows, joined_rows, clean_rows = fact_rows AND fact_rows = joined_rows AS conserved FROM c
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_cities' AS table_name, count(DISTINCT city_id) AS row_count FROM reading_history
UNION ALL
SELECT 'fact_weather_readings', count(*) FROM reading_history
"""

STAR_SAMPLE_SQL = f"""
SELECT row_number() OVER (ORDER BY r.reading_timestamp, d.city_name NULLS LAST, r.city_id)::INT AS position,
       r.reading_timestamp, r.city_id, d.city_name, d.country, r.temp_celsius, r.weather_condition
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
ORDER BY r.reading_timestamp, d.city_name NULLS LAST, r.city_id
LIMIT 10
"""

CITY_METRICS_SQL = f"""
SELECT d.city_name, d.country, count(*) AS total_readings, avg(r.temp_celsius) AS avg_temp_c,
       max(r.temp_celsius) AS max_temp_c, min(r.temp_celsius) AS min_temp_c,
       avg(r.humidity_pct) AS avg_humidity_pct, avg(r.wind_speed_m_s) AS avg_wind_speed
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
GROUP BY d.city_name, d.country
"""

METRICS_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY city_name NULLS LAST, country NULLS LAST)::INT AS position, *
FROM ({CITY_METRICS_SQL})
"""

RECENT_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY r.reading_timestamp DESC, r.city_id)::INT AS position,
       r.reading_timestamp, r.city_id, d.city_name, d.country, r.temp_celsius, r.feels_like_celsius,
       r.humidity_pct, r.pressure_hpa, r.wind_speed_m_s, r.weather_condition, r.weather_description
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
ORDER BY r.reading_timestamp DESC, r.city_id
LIMIT 25
"""

RECENT_READINGS_PER_CITY_SQL = f"""
SELECT * FROM (
  SELECT r.city_id, row_number() OVER (PARTITION BY r.city_id ORDER BY r.reading_timestamp DESC)::INT AS position,
         r.reading_timestamp, d.city_name, d.country, r.temp_celsius, r.feels_like_celsius,
         r.humidity_pct, r.pressure_hpa, r.wind_speed_m_s, r.weather_condition, r.weather_description
  FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id))
WHERE position <= 25
"""

CITY_HISTORY_BY_NAME_SQL = f"""
SELECT * FROM (
  SELECT lower(d.city_name) AS name_key,
         row_number() OVER (PARTITION BY lower(d.city_name) ORDER BY r.reading_timestamp DESC, r.city_id)::INT AS position,
         r.city_id, r.reading_timestamp, r.temp_celsius, r.humidity_pct, r.weather_description
  FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
  WHERE d.city_name IS NOT NULL)
WHERE position <= 10
"""

TIMESERIES_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY r.reading_timestamp, d.city_name NULLS LAST, r.city_id)::INT AS position,
       r.city_id, d.city_name, r.reading_timestamp, r.temp_celsius, r.feels_like_celsius, r.humidity_pct
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
ORDER BY r.reading_timestamp, d.city_name NULLS LAST, r.city_id
LIMIT 2000
"""

TREND_GRID_SQL = f"""
WITH t AS ({TIMESERIES_ROWS_SQL}),
cities AS (SELECT DISTINCT city_id, city_name FROM t),
axis AS (SELECT DISTINCT reading_timestamp AS ts FROM t)
SELECT c.city_id, c.city_name, a.ts, t.temp_celsius
FROM cities c CROSS JOIN axis a
LEFT JOIN t ON t.city_id = c.city_id AND t.reading_timestamp = a.ts
"""

TIME_AXIS_SQL = """
SELECT row_number() OVER (ORDER BY reading_timestamp) AS position, reading_timestamp AS ts,
       count(DISTINCT city_id) AS cities
FROM reading_history GROUP BY reading_timestamp
"""

FRESHNESS_SQL = """
WITH m AS (SELECT max(reading_timestamp) AS r, max(processed_at) AS p FROM reading_history)
SELECT true AS warehouse_exists,
       strftime(r AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(r) % 1000000 = 0 THEN '' ELSE '.' || lpad((epoch_us(r) % 1000000)::VARCHAR, 6, '0') END
         AS latest_reading_ts,
       strftime(p AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(p) % 1000000 = 0 THEN '' ELSE '.' || lpad((epoch_us(p) % 1000000)::VARCHAR, 6, '0') END
         AS latest_processed_at
FROM m
"""

DAILY_CITY_SUMMARY_SQL = """
SELECT city_id, (reading_timestamp AT TIME ZONE 'UTC')::DATE AS reading_date, count(*) AS readings,
       avg(temp_celsius) AS avg_temp_c, min(temp_celsius) AS min_temp_c, max(temp_celsius) AS max_temp_c,
       avg(humidity_pct) AS avg_humidity_pct, avg(wind_speed_m_s) AS avg_wind_speed
FROM reading_history GROUP BY ALL
"""

CONDITION_FREQUENCY_SQL = """
SELECT city_id, weather_condition, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share
FROM reading_history GROUP BY city_id, weather_condition
"""

STALE_CITIES_SQL = """
WITH l AS (
  SELECT city_id, city_name, reading_timestamp AS latest_reading_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY reading_timestamp DESC) AS rn FROM reading_history)
  WHERE rn = 1)
SELECT city_id, city_name, latest_reading_ts,
       (epoch_us((SELECT max(reading_timestamp) FROM reading_history)) - epoch_us(latest_reading_ts)) / 3600000000.0 AS hours_behind
FROM l
WHERE (epoch_us((SELECT max(reading_timestamp) FROM reading_history)) - epoch_us(latest_reading_ts)) / 3600000000.0 > 24
"""

CITY_NAME_CHANGES_SQL = """
WITH n AS (
  SELECT city_id, city_name, min(reading_timestamp) AS first_seen, max(reading_timestamp) AS last_seen, count(*) AS readings
  FROM reading_history WHERE city_name IS NOT NULL GROUP BY city_id, city_name),
c AS (SELECT city_id, city_name AS cur
      FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY reading_timestamp DESC) AS rn FROM reading_history)
      WHERE rn = 1)
SELECT n.city_id, n.city_name, first_seen, last_seen, readings, coalesce(n.city_name = c.cur, false) AS is_current
FROM n JOIN c USING (city_id)
WHERE n.city_id IN (SELECT city_id FROM n GROUP BY city_id HAVING count(*) >= 2)
"""

SHARED_CITY_NAMES_SQL = f"""
SELECT city_name, country, count(*) AS city_count, list_sort(list(city_id)) AS city_ids
FROM ({CURRENT_CITY_ATTRIBUTES_SQL})
WHERE city_name IS NOT NULL AND country IS NOT NULL
GROUP BY city_name, country HAVING count(*) >= 2
"""

COORDINATE_DRIFT_SQL = """
WITH c AS (
  SELECT city_id, count(*) AS readings, count(DISTINCT (latitude, longitude)) AS positions,
         max(latitude) - min(latitude) AS lat_span, max(longitude) - min(longitude) AS span,
         max(east) - min(east) AS east_span, stddev_samp(latitude) AS lat_stddev,
         stddev_samp(longitude) AS dev, stddev_samp(east) AS east_dev
  FROM (SELECT *, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS east FROM reading_history)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY city_id)
SELECT city_id, readings, positions, lat_span,
       CASE WHEN span > 180 AND east_span < span THEN east_span ELSE span END AS lon_span, lat_stddev,
       CASE WHEN span > 180 AND east_span < span THEN east_dev ELSE dev END AS lon_stddev
FROM c
"""

COLLECTION_GAPS_SQL = """
WITH g AS (
  SELECT city_id, lag(reading_timestamp) OVER (PARTITION BY city_id ORDER BY reading_timestamp) AS gap_start,
         reading_timestamp AS gap_end
  FROM reading_history)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 24 * 3600000000
"""

READING_LABELS_SQL = f"""
SELECT r.city_id, r.reading_timestamp,
       strftime(r.reading_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS time_label,
       strftime(r.reading_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS axis_label,
       coalesce(d.city_name, '-') || ' (' || coalesce(d.country, '-') || ')' AS city_label,
       coalesce(r.temp_celsius::VARCHAR::DECIMAL(18,1)::VARCHAR, '-') AS temp_label,
       coalesce(r.feels_like_celsius::VARCHAR::DECIMAL(18,1)::VARCHAR, '-') AS feels_like_label,
       coalesce(r.humidity_pct::VARCHAR, '-') AS humidity_label,
       coalesce(r.pressure_hpa::VARCHAR, '-') AS pressure_label,
       coalesce(r.wind_speed_m_s::VARCHAR::DECIMAL(18,1)::VARCHAR, '-') AS wind_label,
       coalesce(r.weather_description, r.weather_condition, '-') AS condition_label
FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
"""

LATEST_TIMESERIES_SQL = f"""
WITH t AS (
  SELECT r.*, d.city_name AS current_name
  FROM reading_history r JOIN ({CURRENT_CITY_ATTRIBUTES_SQL}) d USING (city_id)
  ORDER BY r.reading_timestamp DESC, d.city_name NULLS LAST, r.city_id
  LIMIT 2000)
SELECT row_number() OVER (ORDER BY min(reading_timestamp), current_name NULLS LAST, city_id)::INT AS series_order,
       city_id, current_name AS city_name,
       list({{'ts': reading_timestamp, 'temp_celsius': temp_celsius, 'feels_like_celsius': feels_like_celsius,
             'humidity_pct': humidity_pct}} ORDER BY reading_timestamp) AS points
FROM t GROUP BY city_id, current_name
"""

HOURLY_TEMPERATURE_PROFILE_SQL = """
SELECT city_id, hour(reading_timestamp AT TIME ZONE 'UTC')::INT AS hour_utc, count(*) AS readings,
       avg(temp_celsius) AS avg_temp_c, min(temp_celsius) AS min_temp_c, max(temp_celsius) AS max_temp_c
FROM reading_history GROUP BY ALL
"""

LATE_LOADS_BY_CITY_SQL = """
WITH d AS (
  SELECT city_id, (epoch_us(processed_at) - epoch_us(reading_timestamp)) / 3600000000.0 AS h FROM reading_history)
SELECT city_id, count(*) AS late_readings, max(h) AS max_delay_hours, avg(h) AS avg_delay_hours
FROM d WHERE h > 24 GROUP BY city_id
"""
