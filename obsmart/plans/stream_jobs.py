"""Streaming jobs over the tables of a data folder.

Each job streams a table with a checkpoint under a fresh folder of the
session's work folder, processes what is available, and returns the final
result read back from its stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.plans.search_jobs import stored_history_index
from obsmart.session import new_run_dir
from obsmart.streaming.health import fetch_health_stream, search_enrich_stream
from obsmart.streaming.ingest import (
    audit_payload_stream,
    city_metrics_stream,
    ingest_landing_stream,
    ingest_payload_stream,
)
from obsmart.streaming.sources import stream_table


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payloads into the readings store and bring the star schema up to date; returns the clean readings."""
    root = new_run_dir(spark, "incremental_ingest")
    return ingest_payload_stream(stream_table(spark, data_dir, "weather_payloads"), root).clean(spark)


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into the readings store, first document per key winning across batches."""
    root = new_run_dir(spark, "stream_landing_files")
    return ingest_landing_stream(stream_table(spark, data_dir, "landing_files"), root).clean(spark)


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quality totals over the payload stream; the final state equals the batch audit."""
    root = new_run_dir(spark, "stream_quality_audit")
    ledger = audit_payload_stream(stream_table(spark, data_dir, "weather_payloads"), root)
    return ledger.running_totals(spark)


def stream_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city metrics mart kept current as payloads stream in."""
    root = new_run_dir(spark, "stream_city_metrics")
    state = city_metrics_stream(stream_table(spark, data_dir, "weather_payloads"), root)
    return state.mart(spark)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch health per run, updated as fetch records stream in."""
    root = new_run_dir(spark, "stream_fetch_health")
    return fetch_health_stream(stream_table(spark, data_dir, "fetch_log"), root).latest(spark)


def stream_search_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches streamed against a history index stored once before the stream starts."""
    root = new_run_dir(spark, "stream_search_enrich")
    index = stored_history_index(spark, data_dir, root)
    out = search_enrich_stream(stream_table(spark, data_dir, "search_requests"), index, root)
    return spark.read.parquet(out)
