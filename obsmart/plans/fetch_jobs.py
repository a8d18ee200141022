"""Jobs over the fetch log (``fetch_log``) and tracked names (``tracked_cities``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.operators import fetchlog as L
from obsmart.sources.tables import read_table

LOG = "fetch_log"
TRACKED = "tracked_cities"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def fetch_success_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection run: attempted, succeeded and failed fetches, failing only when none succeeded."""
    return L.fetch_success_gate(_log(spark, data_dir))


def fetch_failures_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested name and failure status: failures, runs, retries and span."""
    return L.fetch_failures_by_name(_log(spark, data_dir))


def fetch_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider outages: maximal stretches of consecutive runs with no successful fetch."""
    return L.fetch_outage_runs(_log(spark, data_dir))


def fetch_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: duration, slowest fetch and whether the run overran the interval."""
    return L.fetch_run_durations(_log(spark, data_dir))


def tracked_fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked name: fetches, successes and the last success."""
    return L.tracked_fetch_coverage(read_table(spark, data_dir, TRACKED), _log(spark, data_dir))


def scrubbed_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed fetch records with access keys masked in their error text."""
    return L.scrubbed_fetch_errors(_log(spark, data_dir))


def fetch_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and status: fetches, runs and mean attempts."""
    return L.fetch_status_daily(_log(spark, data_dir))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# fetch-log jobs return; tests compare the jobs with it.

RUN_VERDICTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_log)
SELECT run_id, min(run_started_at) AS run_started_at, count(*) AS attempted,
       count(*) FILTER (WHERE status = 'ok') AS succeeded,
       count(*) - count(*) FILTER (WHERE status = 'ok') AS failed,
       CASE WHEN count(*) FILTER (WHERE status = 'ok') = 0 THEN 'fail' ELSE 'pass' END AS verdict
FROM f GROUP BY run_id
"""

FAILURES_BY_NAME_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_log)
SELECT requested_name, status, count(*) AS failures, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE attempts > 1) AS retried, min(finished_at) AS first_failed_at,
       max(finished_at) AS last_failed_at
FROM f WHERE status <> 'ok' GROUP BY requested_name, status
"""

OUTAGE_RUNS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_log),
runs AS (
  SELECT run_id, min(run_started_at) AS started, count(*) AS fetches,
         count(*) FILTER (WHERE status = 'ok') AS ok, max(finished_at) AS last_finished
  FROM f GROUP BY run_id),
o AS (
  SELECT *, row_number() OVER (ORDER BY started, run_id)
            - row_number() OVER (PARTITION BY ok = 0 ORDER BY started, run_id) AS island
  FROM runs)
SELECT arg_min(run_id, started) AS first_run_id, arg_max(run_id, started) AS last_run_id,
       min(started) AS started_at, max(last_finished) AS ended_at, count(*) AS run_count,
       sum(fetches)::BIGINT AS failed_fetches
FROM o WHERE ok = 0 GROUP BY island
"""

RUN_DURATIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_log),
t AS (
  SELECT *, (epoch_us(finished_at) - epoch_us(coalesce(lag(finished_at) OVER (PARTITION BY run_id ORDER BY fetch_id), run_started_at))) / 1000000.0 AS secs
  FROM f)
SELECT run_id, min(run_started_at) AS run_started_at, count(*) AS fetches,
       (epoch_us(max(finished_at)) - epoch_us(min(run_started_at))) / 1000000.0 AS duration_seconds,
       arg_max(requested_name, (secs, -fetch_id)) AS slowest_name, max(secs) AS slowest_seconds,
       (epoch_us(max(finished_at)) - epoch_us(min(run_started_at))) / 1000000.0 > 300 AS over_interval
FROM t GROUP BY run_id
"""

TRACKED_COVERAGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fetch_log),
s AS (
  SELECT requested_name, count(*) AS fetches, count(*) FILTER (WHERE status = 'ok') AS ok_fetches,
         max(finished_at) FILTER (WHERE status = 'ok') AS last_ok_at
  FROM f GROUP BY requested_name)
SELECT key_id, query_name, active, coalesce(fetches, 0) AS fetches, coalesce(ok_fetches, 0) AS ok_fetches,
       last_ok_at, coalesce(ok_fetches, 0) = 0 AS never_ok
FROM tracked_cities t LEFT JOIN s ON t.query_name = s.requested_name
"""

SCRUBBED_ERRORS_SQL = """
SELECT fetch_id, run_id, requested_name, status, http_status, finished_at,
       regexp_replace(error, '(appid=)[^&\\s"'')]*', '\\1***', 'g') AS error_masked
FROM (SELECT DISTINCT * FROM fetch_log) WHERE status <> 'ok'
"""

FETCH_STATUS_DAILY_SQL = """
SELECT (finished_at AT TIME ZONE 'UTC')::DATE AS fetch_date, status, count(*) AS fetches,
       count(DISTINCT run_id) AS runs, avg(attempts) AS avg_attempts
FROM (SELECT DISTINCT * FROM fetch_log)
GROUP BY ALL
"""
