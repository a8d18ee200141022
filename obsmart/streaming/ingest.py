"""Streaming ingest of payloads and landed files into the clean readings store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.operators.prepare import flatten_readings
from obsmart.operators.star import city_partials, merge_partials, metrics_from_partials
from obsmart.sources.raw import read_raw_files
from obsmart.stores.readings import ReadingStore
from obsmart.stores.warehouse import Warehouse
from obsmart.streaming.ledger import FirstArrivalLedger


def run_stream(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
):
    """Run ``handle`` on every micro-batch of ``stream`` with a checkpoint.

    By default the query processes what is available and stops; with
    ``processing_time`` (such as ``"300 seconds"``) it keeps running and the
    caller owns the returned query. The ingest functions below keep it as the
    ``query`` attribute of what they return.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batches(ledger: FirstArrivalLedger, on_winners=None) -> Callable[[DataFrame, int], None]:
    """The micro-batch handler that counts the first arrivals of raw payload rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = flatten_readings(batch, keep=ledger.order).persist()
        try:
            ledger.process(readings, batch_id, on_winners=on_winners)
        finally:
            readings.unpersist()

    return handle


class ReadingIngest(ReadingStore):
    """Readings under ``root`` that a stream adds to, and the star schema under ``<root>/warehouse``.

    Every micro-batch is stored as it comes. The error rate is judged over all readings once
    the available input is read, and the star schema follows only if it is within
    ``threshold``. A batch that is run again changes nothing, as its readings are stored.
    """

    def __init__(self, root: str, order: dict[str, str], threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD):
        super().__init__(f"{root}/readings", order)
        self.threshold = threshold
        self.warehouse = Warehouse(f"{root}/warehouse")
        self.checkpoint = f"{root}/checkpoint"

    def run(
        self, stream: DataFrame, to_readings: Callable[[DataFrame], DataFrame], processing_time: str | None, publish_every: int
    ) -> ReadingIngest:
        """Ingest what is available, judge it and publish; or keep running with ``processing_time``.

        A running stream has no last batch. It publishes after every ``publish_every``-th one,
        unless the error rate so far is too high, and goes on either way.
        """
        spark = stream.sparkSession

        def handle(batch: DataFrame, batch_id: int) -> None:
            readings = to_readings(batch).persist()
            try:
                self.merge(readings)
            finally:
                readings.unpersist()
            if processing_time and (batch_id + 1) % publish_every == 0 and (self.counts(spark)["error_rate"] or 0) <= self.threshold:
                self.publish(spark, self.warehouse)

        self.query = run_stream(stream, handle, self.checkpoint, processing_time)
        if not processing_time:
            self.check_error_rate(spark, self.threshold)
            self.publish(spark, self.warehouse)
        return self


def ingest_payload_stream(
    stream: DataFrame,
    root: str,
    threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD,
    processing_time: str | None = None,
    publish_every: int = 1,
) -> ReadingIngest:
    """Payload stream to the readings store under ``root``; the lowest sequence of each key wins."""
    ingest = ReadingIngest(root, {"ingest_seq": "long"}, threshold)
    return ingest.run(stream, flatten_readings, processing_time, publish_every)


def ingest_landing_stream(
    stream: DataFrame,
    root: str,
    threshold: float = presets.DEFAULT_ERROR_RATE_THRESHOLD,
    processing_time: str | None = None,
    publish_every: int = 1,
) -> ReadingIngest:
    """Landed-file stream to the readings store; the lowest file, then position, of each key wins."""
    ingest = ReadingIngest(root, {"file_id": "long", "doc_index": "int"}, threshold)
    return ingest.run(stream, lambda files: flatten_readings(read_raw_files(files), keep=tuple(ingest.order)), processing_time, publish_every)


def audit_payload_stream(stream: DataFrame, root: str, processing_time: str | None = None) -> FirstArrivalLedger:
    """Running quality totals over a payload stream; only keys are stored."""
    ledger = FirstArrivalLedger(root, order=("ingest_seq",))
    ledger.query = run_stream(stream, _batches(ledger), f"{root}/checkpoint", processing_time)
    return ledger


class CityMetricsState:
    """Per-city partials of all kept readings, one version per committed batch.

    Each batch merges its own per-city partials into the previous version
    (a full outer join of two tables with one row per city), so a batch costs
    in proportion to the number of cities, not to the readings so far.
    """

    def __init__(self, ledger: FirstArrivalLedger):
        self.ledger = ledger
        self.path = f"{ledger.root}/city_state"

    def _version(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def update(self, fresh: DataFrame, batch_id: int) -> None:
        """Merge this batch's valid new readings into the previous committed version."""
        spark = fresh.sparkSession
        kept = fresh.where("is_valid")
        newest = kept.groupBy("city_id").agg(
            F.max(F.struct("reading_timestamp", "city_name", "country")).alias("newest")
        )
        partial = city_partials(kept).join(newest, "city_id")
        previous = self.ledger.previous_batch(spark, batch_id)
        merged = partial if previous is None else merge_partials(self._version(spark, previous), partial, ["newest"])
        merged.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def mart(self, spark: SparkSession) -> DataFrame:
        """The city metrics over every committed batch, with each city's newest name."""
        latest = self.ledger.committed(spark).agg(F.max("batch_id")).first()[0]
        state = self._version(spark, latest)
        named = state.select("*", F.col("newest.city_name").alias("city_name"), F.col("newest.country").alias("country"))
        return metrics_from_partials(named)


def city_metrics_stream(stream: DataFrame, root: str, processing_time: str | None = None) -> CityMetricsState:
    """Keep the city metrics mart current as payloads stream in."""
    ledger = FirstArrivalLedger(root, order=("ingest_seq",))
    state = CityMetricsState(ledger)
    state.query = run_stream(stream, _batches(ledger, on_winners=state.update), f"{root}/checkpoint", processing_time)
    return state
