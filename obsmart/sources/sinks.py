"""Writing clean readings and quarantine."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.sources.clean import MissingSourceError, read_clean


def write_clean(clean: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the clean dataset at ``path``.

    Tasks write their files in parallel; ``single_file`` gathers the rows into
    one file for small outputs that downstream tools want whole, at the cost of
    a serial write.
    """
    (clean.coalesce(1) if single_file else clean).write.mode("overwrite").parquet(path)
    return path


def _stored_keys(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    try:
        return read_clean(spark, path).select(*keys)
    except MissingSourceError:
        return None


def new_rejects(rejects: DataFrame, quarantine_path: str, keys: list[str] = presets.NATURAL_KEY) -> DataFrame:
    """Rejects whose key is not stored in the quarantine yet, NULL equal to NULL.

    A null-safe anti-join on the key; Spark rewrites the null-safe equality into
    hashable join keys, so it runs as an ordinary shuffle or broadcast join.
    """
    stored = _stored_keys(rejects.sparkSession, quarantine_path, keys)
    if stored is None:
        return rejects
    s = stored.alias("s")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    return rejects.alias("r").join(s, cond, "left_anti")


def append_quarantine(
    rejects: DataFrame, quarantine_path: str, run_id: str | None = None, keys: list[str] = presets.NATURAL_KEY
) -> int:
    """Append the rejects not stored yet, as one ``run_id=`` partition.

    Nothing is written, not even a folder, when there is nothing new. Returns
    the number of rows appended.
    """
    fresh = new_rejects(rejects, quarantine_path, keys).persist()
    try:
        n = fresh.count()
        if n:
            fresh.withColumn("run_id", F.lit(run_id or uuid.uuid4().hex)).write.mode("append").partitionBy(
                "run_id"
            ).parquet(quarantine_path)
        return n
    finally:
        fresh.unpersist()


def append_new(
    rows: DataFrame,
    path: str,
    keys: list[str],
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append the rows whose key ``path`` does not hold yet; returns all it holds.

    Only those rows go through ``shape``, which may add columns or explode them
    but keeps the key. Running again with the same rows stores nothing twice.
    """
    fresh = shape(new_rejects(rows, path, keys))
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(fresh.schema).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    A join with a stored table can be split at a hot key; one with the result of
    an aggregation cannot, because its partitioning is reused.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
