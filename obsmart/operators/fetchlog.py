"""Collection-run health from the fetch log: gates, failures, outages, durations.

Records stored twice are identical copies, so every query starts from the
distinct records (a hash aggregation on whole rows, combined inside each task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions import mask_query_parameter, seconds_between, utc_date
from obsmart.operators.numbering import number_rows

OK = "ok"


def distinct_fetches(log: DataFrame) -> DataFrame:
    """One record per ``fetch_id``; copies are identical, so whole-row distinct suffices."""
    return log.distinct()


def run_verdicts(fetches: DataFrame) -> DataFrame:
    """Per run: attempted, succeeded and failed fetches, ``fail`` when none succeeded."""
    runs = fetches.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("status") == OK).alias("succeeded"),
    )
    return runs.select(
        "run_id",
        "run_started_at",
        "attempted",
        "succeeded",
        (F.col("attempted") - F.col("succeeded")).alias("failed"),
        F.when(F.col("succeeded") == 0, F.lit("fail")).otherwise(F.lit("pass")).alias("verdict"),
    )


def fetch_success_gate(log: DataFrame) -> DataFrame:
    """A run fails only when no fetch in it succeeded."""
    return run_verdicts(distinct_fetches(log))


def fetch_failures_by_name(log: DataFrame) -> DataFrame:
    """Per requested name (exact) and failure status: counts, runs, retries and span."""
    failed = distinct_fetches(log).where(F.col("status") != OK)
    return failed.groupBy("requested_name", "status").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.min("finished_at").alias("first_failed_at"),
        F.max("finished_at").alias("last_failed_at"),
    )


def fetch_outage_runs(log: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive runs in which no fetch succeeded.

    Gaps and islands without a global window: runs are numbered in order
    (``run_started_at``, ``run_id``), failed runs are numbered among
    themselves, and the difference of the two numbers is constant along each
    stretch of consecutive failed runs.
    """
    runs = distinct_fetches(log).groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == OK).alias("ok"),
        F.max("finished_at").alias("last_finished_at"),
    )
    order = ["run_started_at", "run_id"]
    numbered = number_rows(runs, order, "_pos")
    failed = number_rows(numbered.where(F.col("ok") == 0), order, "_fpos")
    islands = failed.withColumn("_island", F.col("_pos") - F.col("_fpos"))
    return islands.groupBy("_island").agg(
        F.min_by("run_id", "_pos").alias("first_run_id"),
        F.max_by("run_id", "_pos").alias("last_run_id"),
        F.min_by("run_started_at", "_pos").alias("started_at"),
        F.max("last_finished_at").alias("ended_at"),
        F.count(F.lit(1)).alias("run_count"),
        F.sum("fetches").cast("long").alias("failed_fetches"),
    ).drop("_island")


def fetch_run_durations(log: DataFrame, interval_seconds: int = presets.RUN_INTERVAL_SECONDS) -> DataFrame:
    """Per run: its duration and its slowest fetch, fetches being serial by ``fetch_id``."""
    fetches = distinct_fetches(log)
    w = Window.partitionBy("run_id").orderBy("fetch_id")
    previous = F.coalesce(F.lag("finished_at").over(w), F.col("run_started_at"))
    timed = fetches.withColumn("_seconds", seconds_between("finished_at", previous))
    slowest = F.struct(F.col("_seconds"), (-F.col("fetch_id")).alias("_tie"))
    runs = timed.groupBy("run_id").agg(
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("fetches"),
        F.max("finished_at").alias("_last"),
        F.max_by("requested_name", slowest).alias("slowest_name"),
        F.max("_seconds").alias("slowest_seconds"),
    )
    duration = seconds_between("_last", "run_started_at")
    return runs.select(
        "run_id",
        "run_started_at",
        "fetches",
        duration.alias("duration_seconds"),
        "slowest_name",
        "slowest_seconds",
        (duration > F.lit(float(interval_seconds))).alias("over_interval"),
    )


def tracked_fetch_coverage(tracked: DataFrame, log: DataFrame) -> DataFrame:
    """Per tracked name: fetches, successes and the last success; exact name match."""
    stats = distinct_fetches(log).groupBy("requested_name").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == OK).alias("ok_fetches"),
        F.max(F.when(F.col("status") == OK, F.col("finished_at"))).alias("last_ok_at"),
    )
    joined = tracked.join(stats, tracked["query_name"] == stats["requested_name"], "left")
    return joined.select(
        "key_id",
        "query_name",
        "active",
        F.coalesce("fetches", F.lit(0).cast("long")).alias("fetches"),
        F.coalesce("ok_fetches", F.lit(0).cast("long")).alias("ok_fetches"),
        "last_ok_at",
        (F.coalesce("ok_fetches", F.lit(0)) == 0).alias("never_ok"),
    )


def scrubbed_fetch_errors(log: DataFrame, parameter: str = "appid") -> DataFrame:
    """Failed fetch records with every access key in the error text masked."""
    failed = distinct_fetches(log).where(F.col("status") != OK)
    return failed.select(
        "fetch_id",
        "run_id",
        "requested_name",
        "status",
        "http_status",
        "finished_at",
        mask_query_parameter("error", parameter).alias("error_masked"),
    )


def fetch_status_daily(log: DataFrame) -> DataFrame:
    """Per UTC day of ``finished_at`` and status: fetches, runs and mean attempts."""
    fetches = distinct_fetches(log)
    return fetches.groupBy(utc_date("finished_at").alias("fetch_date"), "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("run_id").alias("runs"),
        F.avg("attempts").alias("avg_attempts"),
    )
