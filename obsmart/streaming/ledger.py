"""First arrivals counted across micro-batches, with exactly-once commits.

For streams that need totals rather than rows: only the keys seen and their validity are
stored. ``foreachBatch`` runs :meth:`FirstArrivalLedger.process` on every micro-batch:

1. A batch whose commit marker exists was fully written before; replaying it
   changes nothing.
2. Within the batch, one row per natural key survives (the lowest arrival
   order), as in the batch transform.
3. Keys stored by earlier batches are removed with a null-safe anti-join. Only
   the reading-date partitions the batch touches are read, so the cost of a
   batch follows its own size and lateness, not the size of the history.
4. Survivors are validated, and their keys are written into ``batch_id=``
   partitions with dynamic partition overwrite, so a retried batch replaces its
   own partial output; the commit marker is written last.

Readers only see batches with a commit marker. Late rows are accepted however
late: no watermark is involved, and the state is the stored key set itself.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions import utc_date
from obsmart.operators.prepare import dedupe_readings
from obsmart.operators.quality import Rule, validate_rows
from obsmart.sources.clean import is_missing


class FirstArrivalLedger:
    """Keeps the ``keys`` seen and a log of ``batches`` under ``root``."""

    def __init__(
        self,
        root: str,
        order: Sequence[str] = ("ingest_seq",),
        rules: Sequence[Rule] | None = None,
    ):
        self.root = root.rstrip("/")
        self.order = tuple(order)
        self.rules = rules

    @property
    def keys_path(self) -> str:
        return f"{self.root}/keys"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException as err:
            # any other error must not pass for an empty store, or stored keys would look new
            if not is_missing(err):
                raise
            return None

    def committed(self, spark: SparkSession) -> DataFrame | None:
        """The commit log: one row per fully written batch."""
        return self._read(spark, self.batches_path)

    def previous_batch(self, spark: SparkSession, batch_id: int) -> int | None:
        """The newest committed batch before ``batch_id``."""
        log = self.committed(spark)
        if log is None:
            return None
        return log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def _committed_ids(self, spark: SparkSession) -> DataFrame | None:
        log = self.committed(spark)
        return None if log is None else log.select("batch_id").distinct()

    def _visible(self, spark: SparkSession, path: str) -> DataFrame | None:
        rows, ids = self._read(spark, path), self._committed_ids(spark)
        if rows is None or ids is None:
            return None
        # One id per committed batch: adaptive execution broadcasts it while it
        # is small and falls back to a shuffle join as the log grows.
        return rows.join(ids, "batch_id", "left_semi")

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether ``batch_id`` was fully written before (its commit marker exists)."""
        log = self.committed(spark)
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _earlier_keys(self, spark: SparkSession, batch_id: int, dates: list) -> DataFrame | None:
        known = [d for d in dates if d is not None]
        touched = F.col("reading_date").isin(known) if known else F.lit(False)
        if any(d is None for d in dates):
            touched = touched | F.col("reading_date").isNull()
        rows = self._visible(spark, self.keys_path)
        if rows is None:
            return None
        return rows.where((F.col("batch_id") < batch_id) & touched).select("reading_date", *presets.NATURAL_KEY)

    def running_totals(self, spark: SparkSession) -> DataFrame:
        """Totals over committed batches: raw, deduplicated, invalid and the error rate."""
        log = self.committed(spark)
        if log is None:
            return spark.range(1).select(
                F.lit(0).cast("long").alias("raw_count"),
                F.lit(0).cast("long").alias("dedup_count"),
                F.lit(0).cast("long").alias("invalid_count"),
                F.lit(None).cast("double").alias("error_rate"),
            )
        t = log.agg(
            F.coalesce(F.sum("raw_count"), F.lit(0)).cast("long").alias("raw_count"),
            F.coalesce(F.sum("dedup_count"), F.lit(0)).cast("long").alias("dedup_count"),
            F.coalesce(F.sum("invalid_count"), F.lit(0)).cast("long").alias("invalid_count"),
        )
        return t.withColumn("error_rate", F.try_divide(F.col("invalid_count").cast("double"), F.col("dedup_count")))

    def winners(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """This batch's first arrivals of keys no earlier batch stored, validated."""
        spark = readings.sparkSession
        survivors = dedupe_readings(readings, order=self.order).withColumn(
            "reading_date", utc_date("reading_timestamp")
        )
        # The distinct reading dates of one batch: a short list bounded by the
        # span of time the batch covers, used to prune the stored keys.
        dates = [r[0] for r in readings.select(utc_date("reading_timestamp")).distinct().collect()]
        earlier = self._earlier_keys(spark, batch_id, dates)
        if earlier is not None:
            cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"e.{k}")) for k in ["reading_date", *presets.NATURAL_KEY]]
            survivors = survivors.alias("s").join(earlier.alias("e"), cond, "left_anti")
        return validate_rows(survivors, self.rules)

    def process(
        self,
        readings: DataFrame,
        batch_id: int,
        processed_at: _dt.datetime | None = None,
        on_winners=None,
    ) -> dict | None:
        """Ingest one micro-batch of flat readings carrying the ``order`` columns.

        ``on_winners(fresh, batch_id)``, when given, runs on the validated new
        winners after they are written and before the batch is committed.
        """
        spark = readings.sparkSession
        if self.is_committed(spark, batch_id):
            return None
        at = processed_at or _dt.datetime.now(_dt.timezone.utc)
        fresh = self.winners(readings, batch_id).withColumn("processed_at", F.lit(at).cast("timestamp"))
        fresh = fresh.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            counts = fresh.agg(
                F.count(F.lit(1)).alias("dedup_count"),
                F.count_if(~F.col("is_valid")).alias("invalid_count"),
            ).first()
            raw = readings.count()
            by_date = ["reading_date", "batch_id"]
            self._write(fresh.select(*by_date, *presets.NATURAL_KEY, "is_valid"), self.keys_path, by_date)
            if on_winners is not None:
                on_winners(fresh, batch_id)
            entry = {
                "batch_id": batch_id,
                "raw_count": raw,
                "dedup_count": counts["dedup_count"],
                "invalid_count": counts["invalid_count"],
                "processed_at": at,
            }
            marker = spark.createDataFrame(
                [{k: v for k, v in entry.items() if k != "batch_id"}],
                "raw_count long, dedup_count long, invalid_count long, processed_at timestamp",
            )
            marker.coalesce(1).write.mode("overwrite").parquet(f"{self.batches_path}/batch_id={batch_id}")
            return entry
        finally:
            fresh.unpersist()

    @staticmethod
    def _write(df: DataFrame, path: str, partition_by: list[str]) -> None:
        """Overwrite just the partitions ``df`` holds.

        The rebalance hint lets adaptive execution gather each date's rows into
        few files and split a date that holds most of the batch across tasks.
        """
        balanced = df.hint("rebalance", *partition_by)
        balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
