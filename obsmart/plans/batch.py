"""Batch jobs: transform and validate, load the star schema, full refresh.

Each job plans the whole flow lazily, persists the one validated frame it
branches from, audits it in a single aggregation, applies the circuit breakers,
and only then writes. A tripped breaker raises a typed error and writes nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.operators.prepare import dedupe_readings, flatten_readings
from obsmart.operators.quality import (
    enforce_gate,
    quality_audit,
    route_quarantine,
    route_valid,
    stamp_processed_at,
    validate_rows,
)
from obsmart.operators.serving import star_sample
from obsmart.operators.star import table_row_counts
from obsmart.sources.clean import MissingSourceError, read_clean
from obsmart.sources.raw import read_raw_files
from obsmart.sources.sinks import append_new, append_quarantine, write_clean
from obsmart.stores.warehouse import DIMENSION, FACT, StarTables, Warehouse


def validated_payloads(payloads: DataFrame, order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """Payloads flattened, one per natural key (lowest ``order``), with rule results."""
    flat = flatten_readings(payloads, keep=tuple(order))
    return validate_rows(dedupe_readings(flat, order=tuple(order)))


def validated_landing_files(landing: DataFrame) -> DataFrame:
    """Landed file documents flattened, deduplicated by file then position, validated."""
    docs = read_raw_files(landing)
    flat = flatten_readings(docs, keep=("file_id", "doc_index"))
    return validate_rows(dedupe_readings(flat, order=("file_id", "doc_index")))


@dataclass
class RunReport:
    """Counts of one transform run and where its outputs went."""

    raw_count: int
    dedup_count: int
    invalid_count: int
    valid_count: int
    error_rate: float | None
    clean_path: str
    quarantine_path: str
    quarantined: int
    run_id: str


def run_transform(
    validated: DataFrame,
    clean_path: str,
    quarantine_path: str,
    threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD,
    processed_at: _dt.datetime | None = None,
    lineage: Sequence[str] = (),
    run_id: str | None = None,
) -> RunReport:
    """Gate, then overwrite the clean dataset and append new rejects to quarantine.

    ``validated`` is persisted once; the audit is one aggregation over it, and
    both outputs are written from it. ``lineage`` columns (such as the arrival
    sequence) are kept on quarantined rows.
    """
    run_id = run_id or uuid.uuid4().hex
    stamped = stamp_processed_at(validated, processed_at).persist()
    try:
        audit = quality_audit(stamped).first().asDict()
        enforce_gate(audit, threshold)
        write_clean(route_valid(stamped), clean_path)
        quarantined = append_quarantine(
            route_quarantine(stamped, list(lineage) + presets.QUARANTINE_COLUMNS), quarantine_path, run_id
        )
    finally:
        stamped.unpersist()
    report = RunReport(
        raw_count=audit["raw_count"],
        dedup_count=audit["dedup_count"],
        invalid_count=audit["invalid_count"],
        valid_count=audit["valid_count"],
        error_rate=audit["error_rate"],
        clean_path=clean_path,
        quarantine_path=quarantine_path,
        quarantined=quarantined,
        run_id=run_id,
    )
    print(
        f"transform run {run_id}: raw={report.raw_count} deduplicated={report.dedup_count} "
        f"invalid={report.invalid_count} valid={report.valid_count} error_rate={report.error_rate}"
    )
    return report


def load_star(clean: DataFrame, root: str, report: bool = True) -> StarTables:
    """Replace the dimension, the fact (stored by reading date) and the metrics view under ``root``.

    Fails with :class:`~obsmart.sources.clean.MissingSourceError` on an empty
    input before writing. Readers see the old tables until the new ones are
    complete. Registers the temporary views ``dim_cities``,
    ``fact_weather_readings`` and ``vw_city_weather_metrics``; another session
    opens them with :func:`~obsmart.stores.warehouse.open_warehouse`.
    """
    star = Warehouse(root).build(clean)
    if report:
        table_row_counts([(DIMENSION, star.dimension), (FACT, star.fact)]).show(truncate=False)
        star_sample(star.fact, star.dimension).show(truncate=False)
    return star


def load_star_from_path(spark: SparkSession, clean_path: str, root: str) -> StarTables:
    """:func:`load_star` over a stored clean dataset; a missing folder or no files raise."""
    return load_star(read_clean(spark, clean_path), root)


def extend(
    history: DataFrame,
    validated: DataFrame,
    root: str,
    threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD,
    processed_at: _dt.datetime | None = None,
    lineage: Sequence[str] = (),
) -> DataFrame:
    """Add new readings to the clean dataset under ``root`` and rebuild the star schema from all.

    ``history`` starts the dataset where there is none yet. A stored reading
    always wins over a new one with its key, so loading the same input again
    changes nothing. The gate is applied to the new input before any write.
    """
    spark = validated.sparkSession
    clean = f"{root}/clean"
    stamped = stamp_processed_at(validated, processed_at).persist()
    try:
        enforce_gate(quality_audit(stamped).first().asDict(), threshold)
        try:
            read_clean(spark, clean)
        except MissingSourceError:
            write_clean(history.select(*presets.CLEAN_COLUMNS), clean)
        append_new(route_valid(stamped), clean, presets.NATURAL_KEY)
        append_quarantine(route_quarantine(stamped, list(lineage) + presets.QUARANTINE_COLUMNS), f"{root}/quarantine")
    finally:
        stamped.unpersist()
    load_star_from_path(spark, clean, f"{root}/warehouse")
    return read_clean(spark, clean)


def refresh(
    spark: SparkSession,
    payloads: DataFrame,
    root: str,
    threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD,
    processed_at: _dt.datetime | None = None,
) -> DataFrame:
    """Full refresh: payloads to clean and quarantine, then the star schema.

    Returns ``(table_name, row_count)`` for clean, quarantine (this run's
    invalid survivors), the dimension, the fact and the metrics mart.
    """
    run = run_transform(
        validated_payloads(payloads),
        f"{root}/clean",
        f"{root}/quarantine",
        threshold,
        processed_at,
        lineage=("ingest_seq",),
    )
    star = load_star_from_path(spark, run.clean_path, f"{root}/warehouse")
    counts = table_row_counts(
        [
            ("clean", read_clean(spark, run.clean_path)),
            ("dim_cities", star.dimension),
            ("fact_weather_readings", star.fact),
            ("city_metrics", star.metrics),
        ]
    )
    quarantine = spark.range(1).select(F.lit("quarantine").alias("table_name"), F.lit(run.invalid_count).cast("long").alias("row_count"))
    return counts.unionByName(quarantine)
