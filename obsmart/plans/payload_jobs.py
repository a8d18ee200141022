"""Jobs over the raw payload table (``weather_payloads``) in a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; sink
jobs write under the session's work folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart import presets
from obsmart.operators import payloads as P
from obsmart.operators.prepare import dedupe_readings as _dedupe
from obsmart.operators.prepare import flatten_readings as _flatten
from obsmart.operators.quality import gate_verdict, quality_audit as _audit, reason_counts, route_quarantine, stamp_processed_at
from obsmart.functions import utc_date
from obsmart.plans.batch import extend, refresh, run_transform, validated_payloads
from obsmart.session import job_dir, new_run_dir
from obsmart.sources.clean import read_clean
from obsmart.sources.sinks import append_new, append_quarantine, stored
from obsmart.sources.tables import read_table, table_path

PAYLOADS = "weather_payloads"


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAYLOADS)


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload as the 13 flat reading columns, keyed by ``ingest_seq``."""
    return _flatten(_payloads(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per natural key, the lowest ``ingest_seq`` kept, with its copy count.

    Columns lead with the survivor's sequence, the copy count and the key.
    """
    kept = _dedupe(_flatten(_payloads(spark, data_dir)))
    rest = [c for c in presets.READING_COLUMNS if c not in presets.NATURAL_KEY]
    return kept.select("ingest_seq", "copies", *presets.NATURAL_KEY, *rest)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated reading with its ordered failed rules and validity."""
    v = validated_payloads(_payloads(spark, data_dir))
    return v.select("ingest_seq", "city_id", "reading_timestamp", "validation_errors", "is_valid")


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: raw, deduplicated, invalid and valid counts and the error rate."""
    return _audit(validated_payloads(_payloads(spark, data_dir)))


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD) -> DataFrame:
    """The circuit-breaker verdict of a run over the payloads."""
    return gate_verdict(_audit(validated_payloads(_payloads(spark, data_dir))), threshold)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings failing each rule, and those failing several."""
    return reason_counts(validated_payloads(_payloads(spark, data_dir)))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's rejects, whose new ones are also appended to the quarantine of this input.

    The quarantine folder is stable per input, so running again stores no key
    twice; a run without rejects gives no rows.
    """
    store = job_dir(spark, "quarantine_rejects", table_path(data_dir, PAYLOADS)) + "/quarantine"
    stamped = stamp_processed_at(validated_payloads(_payloads(spark, data_dir)))
    rejects = route_quarantine(stamped, ["ingest_seq"] + presets.QUARANTINE_COLUMNS)
    own = new_run_dir(spark, "quarantine_rejects") + "/rejects"
    rejects.write.parquet(own)
    rejects = spark.read.parquet(own)
    append_quarantine(rejects, store)
    return rejects


def transform_validate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The batch transform stage; returns the clean readings it wrote.

    They replace those under ``root``, a fresh folder by default; rejects are added to the ones there.
    """
    root = root or new_run_dir(spark, "transform_validate")
    run = run_transform(
        validated_payloads(_payloads(spark, data_dir)),
        f"{root}/clean",
        f"{root}/quarantine",
        lineage=("ingest_seq",),
    )
    return read_clean(spark, run.clean_path).select(*presets.CLEAN_COLUMNS)


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full refresh from payloads to the star schema under ``root``; row counts per published table."""
    return refresh(spark, _payloads(spark, data_dir), root or new_run_dir(spark, "refresh_warehouse"))


def extend_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Add new payloads to the stored readings under ``root`` and rebuild the warehouse; returns all readings.

    Without stored readings there, ``reading_history`` starts them.
    """
    history = read_table(spark, data_dir, "reading_history")
    root = root or new_run_dir(spark, "extend_history")
    return extend(history, validated_payloads(_payloads(spark, data_dir)), root, lineage=("ingest_seq",))


def recover_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings rejected for a bad first copy and fetched correctly later.

    They are added to the clean readings under ``root``, where :func:`transform_validate`
    with the same ``root`` puts the others; the quarantine is left as it is.
    """
    recovered = stored(P.recoverable_rejects(_payloads(spark, data_dir)), new_run_dir(spark, "recover_rejects"))
    root = root or new_run_dir(spark, "recover_rejects")
    append_new(stamp_processed_at(recovered).select(*presets.CLEAN_COLUMNS), f"{root}/clean", presets.NATURAL_KEY)
    return recovered


def quarantine_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per rejected key: the daily run that first stored it, and its failed codes.

    Each UTC fetch date is one run, and the first arrival of a key decides for
    all runs. All runs are worked out in one pass, and the rejects not stored
    yet are added to the store under ``root``.
    """
    root = root or new_run_dir(spark, "quarantine_history")
    dated = _payloads(spark, data_dir).withColumn("first_run_date", utc_date("fetched_at"))
    validated = stamp_processed_at(validated_payloads(dated, order=("first_run_date", "ingest_seq")))
    rejects = route_quarantine(validated, ["ingest_seq", "first_run_date"] + presets.QUARANTINE_COLUMNS)
    store = append_new(rejects, f"{root}/quarantine_by_date", presets.NATURAL_KEY)
    return store.select("ingest_seq", "city_id", "reading_timestamp", "first_run_date", "validation_errors")


def trace_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payload the one that stands for it, its fate, and whether that one reached the warehouse."""
    payloads = _payloads(spark, data_dir)
    survivors = stored(validated_payloads(payloads).drop("copies", "validation_errors"), new_run_dir(spark, "trace_payloads"))
    return P.trace_payloads(_flatten(payloads), survivors)


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC fetch date: payloads landed, readings that survived deduplication, invalid ones and the error rate."""
    return P.daily_quality_trend(_payloads(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads fetched more than an hour after their observation time, with the lateness in seconds."""
    return P.late_arrivals(_payloads(spark, data_dir))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys fetched more than once with differing content, where the survivor choice matters."""
    return P.conflicting_duplicates(_flatten(_payloads(spark, data_dir)))


def dedupe_loss_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id: payloads fetched, distinct reading times, and how many deduplication dropped."""
    return P.dedupe_loss_by_city(_payloads(spark, data_dir))


def landing_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the raw landing zone per UTC fetch-date partition, with late payloads and fetch span."""
    return P.landing_partition_counts(_payloads(spark, data_dir))


def landing_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing file path each payload gets from its city name and UTC fetch time."""
    return P.landing_paths(_payloads(spark, data_dir))


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload serialised to JSON text that parses back to the same values."""
    return P.payload_documents(_payloads(spark, data_dir))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# payload jobs return; tests compare the jobs with it.

FLATTENED_PAYLOADS_SQL = """
SELECT ingest_seq, id AS city_id, name AS city_name, "sys".country AS country,
       coord.lat AS latitude, coord.lon AS longitude,
       CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(dt) END AS reading_timestamp,
       main.temp AS temp_celsius, main.feels_like AS feels_like_celsius,
       main.humidity AS humidity_pct, main.pressure AS pressure_hpa,
       wind.speed AS wind_speed_m_s,
       weather[1].main AS weather_condition, weather[1].description AS weather_description
FROM weather_payloads
"""

DEDUPED_READINGS_SQL = f"""
WITH f AS ({FLATTENED_PAYLOADS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY ingest_seq) AS rn,
         count(*) OVER (PARTITION BY city_id, reading_timestamp) AS copies
  FROM f)
SELECT ingest_seq, copies, city_id, reading_timestamp, city_name, country, latitude, longitude,
       temp_celsius, feels_like_celsius, humidity_pct, pressure_hpa, wind_speed_m_s,
       weather_condition, weather_description
FROM r WHERE rn = 1
"""

FAILED_RULES_SQL = """list_filter([
    CASE WHEN city_id IS NULL THEN 'NULL_CITY_ID' END,
    CASE WHEN reading_timestamp IS NULL THEN 'NULL_READING_TIMESTAMP' END,
    CASE WHEN NOT (temp_celsius BETWEEN -90 AND 60) THEN 'TEMP_OUT_OF_BOUNDS' END,
    CASE WHEN NOT (humidity_pct BETWEEN 0 AND 100) THEN 'HUMIDITY_OUT_OF_BOUNDS' END,
    CASE WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'LATITUDE_OUT_OF_BOUNDS' END,
    CASE WHEN NOT (longitude BETWEEN -180 AND 180) THEN 'LONGITUDE_OUT_OF_BOUNDS' END
  ], lambda x: x IS NOT NULL)"""

VALIDATED_READINGS_SQL = f"""
WITH d AS ({DEDUPED_READINGS_SQL})
SELECT *, {FAILED_RULES_SQL} AS validation_errors FROM d
"""

RULE_RESULTS_SQL = f"""
SELECT ingest_seq, city_id, reading_timestamp, validation_errors, len(validation_errors) = 0 AS is_valid
FROM ({VALIDATED_READINGS_SQL})
"""

TRACED_PAYLOADS_SQL = f"""
WITH f AS ({FLATTENED_PAYLOADS_SQL}), v AS ({VALIDATED_READINGS_SQL})
SELECT f.ingest_seq, f.city_id, f.reading_timestamp, v.ingest_seq AS survivor_seq,
       CASE WHEN f.ingest_seq = v.ingest_seq AND len(validation_errors) = 0 THEN 'clean'
            WHEN f.ingest_seq = v.ingest_seq THEN 'quarantined'
            WHEN row(f.city_name, f.country, f.latitude, f.longitude, f.temp_celsius, f.feels_like_celsius, f.humidity_pct,
                     f.pressure_hpa, f.wind_speed_m_s, f.weather_condition, f.weather_description)
              IS NOT DISTINCT FROM
                 row(v.city_name, v.country, v.latitude, v.longitude, v.temp_celsius, v.feels_like_celsius, v.humidity_pct,
                     v.pressure_hpa, v.wind_speed_m_s, v.weather_condition, v.weather_description) THEN 'repeat'
            ELSE 'conflict' END AS fate,
       len(validation_errors) = 0 AS in_warehouse
FROM f JOIN v ON f.city_id IS NOT DISTINCT FROM v.city_id AND f.reading_timestamp IS NOT DISTINCT FROM v.reading_timestamp
"""

QUALITY_AUDIT_SQL = f"""
WITH v AS ({VALIDATED_READINGS_SQL})
SELECT (SELECT count(*) FROM weather_payloads) AS raw_count,
       count(*) AS dedup_count,
       count(*) FILTER (WHERE len(validation_errors) > 0) AS invalid_count,
       count(*) FILTER (WHERE len(validation_errors) = 0) AS valid_count,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE len(validation_errors) > 0))::DOUBLE / count(*) END AS error_rate
FROM v
"""

QUALITY_GATE_SQL = f"""
WITH a AS ({QUALITY_AUDIT_SQL})
SELECT dedup_count, invalid_count, error_rate, 0.2::DOUBLE AS threshold,
       CASE WHEN dedup_count = 0 THEN 'empty' WHEN error_rate > 0.2 THEN 'error_rate_exceeded' ELSE 'pass' END AS verdict
FROM a
"""

REASON_COUNTS_SQL = f"""
WITH v AS ({VALIDATED_READINGS_SQL}),
codes(error_code) AS (VALUES ('NULL_CITY_ID'), ('NULL_READING_TIMESTAMP'), ('TEMP_OUT_OF_BOUNDS'),
  ('HUMIDITY_OUT_OF_BOUNDS'), ('LATITUDE_OUT_OF_BOUNDS'), ('LONGITUDE_OUT_OF_BOUNDS'))
SELECT error_code, (SELECT count(*) FROM v WHERE list_contains(v.validation_errors, codes.error_code)) AS rows FROM codes
UNION ALL
SELECT 'MULTIPLE', count(*) FROM v WHERE len(validation_errors) >= 2
"""

DAILY_QUALITY_TREND_SQL = f"""
WITH f AS (
  SELECT ingest_seq, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, id AS city_id,
         CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(dt) END AS reading_timestamp,
         main.temp AS temp_celsius, main.humidity AS humidity_pct, coord.lat AS latitude, coord.lon AS longitude
  FROM weather_payloads),
s AS (SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY ingest_seq) AS rn FROM f),
v AS (SELECT fetch_date, len({FAILED_RULES_SQL}) > 0 AS bad FROM s WHERE rn = 1),
raw AS (SELECT fetch_date, count(*) AS raw FROM f GROUP BY fetch_date),
agg AS (SELECT fetch_date, count(*) AS survivors, count(*) FILTER (WHERE bad) AS invalid FROM v GROUP BY fetch_date)
SELECT raw.fetch_date, raw.raw, coalesce(agg.survivors, 0) AS survivors, coalesce(agg.invalid, 0) AS invalid,
       CASE WHEN coalesce(agg.survivors, 0) = 0 THEN NULL ELSE agg.invalid::DOUBLE / agg.survivors END AS error_rate
FROM raw LEFT JOIN agg USING (fetch_date)
"""

LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT ingest_seq, id AS city_id,
         CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(dt) END AS reading_timestamp,
         fetched_at
  FROM weather_payloads)
SELECT ingest_seq, city_id, reading_timestamp, fetched_at,
       trunc((epoch_us(fetched_at) - epoch_us(reading_timestamp)) / 1000000.0)::BIGINT AS lateness_seconds
FROM f
WHERE reading_timestamp IS NOT NULL
  AND trunc((epoch_us(fetched_at) - epoch_us(reading_timestamp)) / 1000000.0) > 3600
"""

CONFLICTING_DUPLICATES_SQL = f"""
WITH f AS ({FLATTENED_PAYLOADS_SQL}),
k AS (SELECT * FROM f WHERE city_id IS NOT NULL AND reading_timestamp IS NOT NULL),
v AS (
  SELECT city_id, reading_timestamp, count(*) AS c, min(ingest_seq) AS lo, max(ingest_seq) AS hi
  FROM k
  GROUP BY city_id, reading_timestamp, city_name, country, latitude, longitude, temp_celsius,
           feels_like_celsius, humidity_pct, pressure_hpa, wind_speed_m_s, weather_condition, weather_description)
SELECT city_id, reading_timestamp, sum(c)::BIGINT AS copies, count(*) AS versions, min(lo) AS first_seq, max(hi) AS last_seq
FROM v GROUP BY city_id, reading_timestamp HAVING count(*) >= 2
"""

DEDUPE_LOSS_BY_CITY_SQL = """
WITH f AS (
  SELECT id AS city_id,
         CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(dt) END AS reading_timestamp
  FROM weather_payloads),
k AS (SELECT city_id, reading_timestamp, count(*) AS n FROM f GROUP BY city_id, reading_timestamp)
SELECT city_id, sum(n)::BIGINT AS payloads, count(*) AS readings, sum(n)::BIGINT - count(*) AS dropped
FROM k GROUP BY city_id
"""

LANDING_PARTITION_COUNTS_SQL = """
SELECT year(fetched_at AT TIME ZONE 'UTC')::INT AS year, month(fetched_at AT TIME ZONE 'UTC')::INT AS month,
       day(fetched_at AT TIME ZONE 'UTC')::INT AS day,
       count(*) AS payloads, count(DISTINCT id) AS cities,
       count(*) FILTER (WHERE dt IS NOT NULL AND epoch_us(fetched_at) / 1000000.0 - dt > 3600) AS late_payloads,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM weather_payloads
GROUP BY ALL
"""

LANDING_PATH_SQL = """
SELECT ingest_seq,
       strftime(fetched_at AT TIME ZONE 'UTC', '%Y/%m/%d/') || replace(lower(name), ' ', '_') || '_'
       || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.json' AS landing_path
FROM weather_payloads
"""

RECOVERED_REJECTS_SQL = f"""
WITH f AS ({FLATTENED_PAYLOADS_SQL}),
v AS (SELECT *, {FAILED_RULES_SQL} AS errors FROM f WHERE city_id IS NOT NULL AND reading_timestamp IS NOT NULL),
bad AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY ingest_seq) AS rn FROM v)
  WHERE rn = 1 AND len(errors) > 0),
good AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY ingest_seq) AS rn
                 FROM v WHERE len(errors) = 0)
  WHERE rn = 1)
SELECT good.ingest_seq, bad.ingest_seq AS rejected_seq, array_to_string(bad.errors, ', ') AS validation_errors,
       good.* EXCLUDE (ingest_seq, errors, rn)
FROM good JOIN bad USING (city_id, reading_timestamp)
"""

QUARANTINE_HISTORY_SQL = f"""
WITH f AS ({FLATTENED_PAYLOADS_SQL}),
d AS (SELECT f.*, (p.fetched_at AT TIME ZONE 'UTC')::DATE AS first_run_date
      FROM f JOIN weather_payloads p USING (ingest_seq)),
r AS (SELECT *, row_number() OVER (PARTITION BY city_id, reading_timestamp ORDER BY first_run_date, ingest_seq) AS rn FROM d),
v AS (SELECT *, {FAILED_RULES_SQL} AS errors FROM r WHERE rn = 1)
SELECT ingest_seq, city_id, reading_timestamp, first_run_date, array_to_string(errors, ', ') AS validation_errors
FROM v WHERE len(errors) > 0
"""

EXTENDED_HISTORY_SQL = f"""
SELECT * EXCLUDE (processed_at) FROM reading_history
UNION ALL
SELECT * EXCLUDE (ingest_seq, copies, validation_errors) FROM (
  SELECT ingest_seq, copies, city_id, city_name, country, latitude, longitude, reading_timestamp, temp_celsius,
         feels_like_celsius, humidity_pct, pressure_hpa, wind_speed_m_s, weather_condition, weather_description,
         validation_errors
  FROM ({VALIDATED_READINGS_SQL})) v
WHERE len(validation_errors) = 0
  AND NOT EXISTS (SELECT 1 FROM reading_history h
                  WHERE h.city_id = v.city_id AND h.reading_timestamp = v.reading_timestamp)
"""
