"""Fetching one payload per tracked key and landing payloads under their fetch date.

The caller supplies the transport: a function that takes one key row (a dict)
and returns a :class:`FetchOutcome`. Keys are spread over ``partitions`` tasks,
which bounds how many requests run at once; each task calls the transport for
its keys in Arrow batches. Results are stored before anything branches from
them, because a recomputed task would fetch again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.functions import mask_query_parameter, utc_wall_clock

FETCH_SCHEMA = (
    "key string, fetched_at timestamp, status string, http_status int, attempts int, error string, payload string"
)

STATUS_OK = "ok"


@dataclass(frozen=True)
class FetchOutcome:
    """What one request returned: status, HTTP code, attempts, error text, payload JSON."""

    status: str
    http_status: int | None = None
    attempts: int = 1
    error: str | None = None
    payload: str | None = None


class NoFetchSucceededError(RuntimeError):
    """Every key of a collection run failed to fetch."""


def _fetch_task(transport, key: str):
    """The per-partition fetch loop, as a closure over the standard library and pandas.

    Closures are shipped to executors by value, so workers need nothing but the
    transport itself. The transport may return a :class:`FetchOutcome` or a dict
    with the same fields.
    """
    import datetime as dt

    import pandas as pdx

    columns = ["key", "fetched_at", "status", "http_status", "attempts", "error", "payload"]

    def field(res, name, default=None):
        if isinstance(res, dict):
            return res.get(name, default)
        return getattr(res, name, default)

    def fetch_all(batches):
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                try:
                    res = transport(row)
                except Exception as err:
                    res = {"status": "connection_error", "error": f"{type(err).__name__}: {err}"}
                out.append(
                    {
                        "key": row[key],
                        "fetched_at": pdx.Timestamp(dt.datetime.now(dt.timezone.utc)),
                        "status": field(res, "status"),
                        "http_status": field(res, "http_status"),
                        "attempts": field(res, "attempts", 1),
                        "error": field(res, "error"),
                        "payload": field(res, "payload"),
                    }
                )
            yield pdx.DataFrame(out, columns=columns)

    return fetch_all


def keyed_fetch(
    keys: DataFrame,
    transport: Callable[[dict], FetchOutcome],
    key: str = "query_name",
    partitions: int = 4,
) -> DataFrame:
    """One fetch result per key row; a failing key is recorded and the others go on.

    Errors are stored with every ``appid=`` value masked, so credentials carried
    in request URLs never reach storage.
    """
    fetch_all = _fetch_task(transport, key)
    fetched = keys.repartition(max(1, partitions)).mapInPandas(fetch_all, FETCH_SCHEMA)
    return fetched.withColumn("error", mask_query_parameter("error"))


def fetch_success_counts(results: DataFrame) -> DataFrame:
    """One row: keys fetched and keys that succeeded."""
    return results.agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("status") == STATUS_OK).alias("succeeded")
    )


def land_raw(results: DataFrame, root: str) -> DataFrame:
    """Append each successful payload, whole, as one JSON line under ``year=/month=/day=``.

    The partition is the UTC date of the fetch, not of the reading. Returns the
    landed rows with their partition values.
    """
    wall = utc_wall_clock("fetched_at")
    landed = results.where(F.col("status") == STATUS_OK).select(
        F.year(wall).alias("year"), F.month(wall).alias("month"), F.dayofmonth(wall).alias("day"),
        # one line per payload: JSON text holds line breaks only between its values
        F.regexp_replace("payload", r"[\r\n]+", " ").alias("value"),
    )
    landed.write.mode("append").partitionBy("year", "month", "day").text(root)
    return landed


def extract_and_land(
    keys: DataFrame,
    transport: Callable[[dict], FetchOutcome],
    root: str,
    key: str = "query_name",
    partitions: int = 4,
) -> DataFrame:
    """Fetch every key, store the results, fail if none succeeded, then land payloads.

    Writes the results (one row per key) to a folder of this run in
    ``<root>/fetch_results`` and appends its payloads under ``<root>/raw``; earlier runs
    neither count nor are landed again. Returns the stored results of this run.
    """
    spark = keys.sparkSession
    results_path = f"{root}/fetch_results/run={uuid.uuid4().hex}"
    keyed_fetch(keys, transport, key, partitions).write.parquet(results_path)
    stored = spark.read.parquet(results_path)
    counts = fetch_success_counts(stored).first()
    if counts["succeeded"] == 0:
        raise NoFetchSucceededError(f"none of {counts['attempted']} fetches succeeded")
    land_raw(stored, f"{root}/raw")
    return stored
