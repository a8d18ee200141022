"""Declarative quality rules, validation, quarantine routing and circuit breakers."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions import failed_codes, join_codes


@dataclass(frozen=True)
class Rule:
    """A quality rule: its code and the condition under which a row fails it.

    A condition that evaluates to NULL (a NULL measure) passes.
    """

    code: str
    fails: Column


def not_null_rule(code: str, column: str) -> Rule:
    """Fails when ``column`` is NULL."""
    return Rule(code, F.col(column).isNull())


def in_range_rule(code: str, column: str, low: float, high: float) -> Rule:
    """Fails outside ``low..high``; bounds are valid, NULL passes and NaN fails.

    NaN sorts above every number in Spark, so it lies outside any finite range.
    """
    return Rule(code, ~F.col(column).between(low, high))


def weather_rules(limits: Mapping[str, tuple[float, float]] | None = None) -> list[Rule]:
    """The six rules of the weather preset, in the order failures are listed.

    ``limits`` gives other bounds for some of the measures, as ``(low, high)`` by column.
    """
    limits = dict(limits or {})
    ranges = [
        in_range_rule(code, column, *limits.pop(column, (low, high)))
        for code, column, low, high in (presets.TEMP_BOUNDS, presets.HUMIDITY_BOUNDS, presets.LATITUDE_BOUNDS, presets.LONGITUDE_BOUNDS)
    ]
    if limits:
        raise ValueError(f"no rule has limits for {', '.join(sorted(limits))}")
    return [
        not_null_rule(presets.RULE_NULL_CITY_ID, "city_id"),
        not_null_rule(presets.RULE_NULL_READING_TIMESTAMP, "reading_timestamp"),
        *ranges,
    ]


def rule_codes(rules: Sequence[Rule] | None = None) -> list[str]:
    """The codes of ``rules`` (the weather preset by default), in order."""
    return [r.code for r in (rules if rules is not None else weather_rules())]


def validate_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``validation_errors`` (failed codes, in rule order) and ``is_valid``."""
    rules = list(rules) if rules is not None else weather_rules()
    return df.withColumn("validation_errors", failed_codes([(r.code, r.fails) for r in rules])).withColumn(
        "is_valid", F.size("validation_errors") == 0
    )


def stamp_processed_at(df: DataFrame, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Add ``processed_at``: one timestamp for the whole run."""
    at = processed_at or _dt.datetime.now(_dt.timezone.utc)
    return df.withColumn("processed_at", F.lit(at).cast("timestamp"))


def route_valid(validated: DataFrame, columns: Sequence[str] = presets.CLEAN_COLUMNS) -> DataFrame:
    """Valid rows without the helper columns."""
    return validated.where(F.col("is_valid")).select(*columns)


def route_quarantine(validated: DataFrame, columns: Sequence[str] = presets.QUARANTINE_COLUMNS) -> DataFrame:
    """Invalid rows with their failed codes joined as text."""
    return validated.where(~F.col("is_valid")).withColumn(
        "validation_errors", join_codes("validation_errors")
    ).select(*columns)


def quality_audit(validated: DataFrame, copies: str | None = "copies") -> DataFrame:
    """One row: raw, deduplicated, invalid and valid counts and the error rate.

    ``validated`` holds one row per surviving key; when it carries the number
    of payloads per key (``copies``), the raw count comes from the same pass.
    """
    raw = F.sum(copies).cast("long") if copies else F.lit(None).cast("long")
    out = validated.agg(
        F.coalesce(raw, F.lit(0).cast("long")).alias("raw_count"),
        F.count(F.lit(1)).alias("dedup_count"),
        F.count_if(~F.col("is_valid")).alias("invalid_count"),
    )
    return out.select(
        "raw_count",
        "dedup_count",
        "invalid_count",
        (F.col("dedup_count") - F.col("invalid_count")).alias("valid_count"),
        F.try_divide(F.col("invalid_count").cast("double"), F.col("dedup_count")).alias("error_rate"),
    )


VERDICT_PASS = "pass"
VERDICT_EMPTY = "empty"
VERDICT_RATE = "error_rate_exceeded"


def gate_verdict(audit: DataFrame, threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD) -> DataFrame:
    """Circuit-breaker verdict on an audit row.

    ``empty`` when nothing survived deduplication, ``error_rate_exceeded`` when
    the rate is strictly above ``threshold`` (exactly the threshold passes),
    else ``pass``.
    """
    return audit.select(
        "dedup_count",
        "invalid_count",
        "error_rate",
        F.lit(float(threshold)).alias("threshold"),
        F.when(F.col("dedup_count") == 0, F.lit(VERDICT_EMPTY))
        .when(F.col("error_rate") > F.lit(float(threshold)), F.lit(VERDICT_RATE))
        .otherwise(F.lit(VERDICT_PASS))
        .alias("verdict"),
    )


class QualityGateError(RuntimeError):
    """A run was stopped by a circuit breaker before writing anything."""

    def __init__(self, message: str, audit: dict):
        super().__init__(message)
        self.audit = audit


class EmptyInputError(QualityGateError):
    """No record survived deduplication."""


class ErrorRateExceededError(QualityGateError):
    """The share of invalid records is above the threshold."""


def enforce_gate(audit_row: dict, threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD) -> dict:
    """Raise the matching :class:`QualityGateError` unless the run may write."""
    dedup = audit_row.get("dedup_count") or 0
    if dedup == 0:
        raise EmptyInputError("no records to process", audit_row)
    return enforce_rate(audit_row, threshold)


def enforce_rate(audit_row: dict, threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD) -> dict:
    """Raise :class:`ErrorRateExceededError` if the error rate is above ``threshold``; no rows have none."""
    rate = audit_row.get("error_rate")
    if rate is not None and rate > threshold:
        raise ErrorRateExceededError(
            f"error rate {rate:.4f} is above the threshold {threshold:.4f}", audit_row
        )
    return audit_row


def reason_counts(validated: DataFrame, rules: Sequence[Rule] | None = None, multiple: str = "MULTIPLE") -> DataFrame:
    """Rows failing each rule, and rows failing two or more, in one pass.

    A row failing two rules counts under both. Every code appears, with 0 when
    nothing fails it.
    """
    codes = rule_codes(rules)
    errors = F.col("validation_errors")
    aggs = [F.count_if(F.array_contains(errors, code)).alias(f"c{i}") for i, code in enumerate(codes)]
    aggs.append(F.count_if(F.size(errors) >= 2).alias(f"c{len(codes)}"))
    wide = validated.agg(*aggs)
    pairs = ", ".join(f"'{code}', c{i}" for i, code in enumerate(codes + [multiple]))
    return wide.selectExpr(f"stack({len(codes) + 1}, {pairs}) as (error_code, rows)")
