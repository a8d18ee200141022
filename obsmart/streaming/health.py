"""Streaming fetch health and streaming search answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmart.operators.fetchlog import OK
from obsmart.operators.search import enrich_with_history
from obsmart.functions import search_key_accepted


def fetch_health_totals(stream: DataFrame) -> DataFrame:
    """Per run, over the records seen so far: attempted, succeeded, failed, verdict.

    A record whose ``fetch_id`` was seen before, in this or an earlier batch,
    is dropped by Spark's streaming deduplication; the per-run counts are a
    streaming aggregation. Both keep their state in the checkpoint.
    """
    runs = stream.dropDuplicates(["fetch_id"]).groupBy("run_id").agg(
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


class Snapshots:
    """Complete results written per micro-batch, with a commit marker each."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch's complete result, then its commit marker."""
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.root}/snapshots/batch_id={batch_id}")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("committed")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/commits/batch_id={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame:
        """The result of the newest committed batch."""
        newest = spark.read.parquet(f"{self.root}/commits").agg(F.max("batch_id")).first()[0]
        return spark.read.parquet(f"{self.root}/snapshots/batch_id={newest}")


def fetch_health_stream(stream: DataFrame, root: str, processing_time: str | None = None) -> Snapshots:
    """Run :func:`fetch_health_totals` in complete mode, keeping a snapshot per batch."""
    snaps = Snapshots(root)
    writer = (
        fetch_health_totals(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(snaps.write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if processing_time:
        snaps.query = writer.trigger(processingTime=processing_time).start()
        return snaps
    snaps.query = writer.trigger(availableNow=True).start()
    snaps.query.awaitTermination()
    return snaps


def search_enrich_stream(
    searches: DataFrame, history: DataFrame, root: str, processing_time: str | None = None
) -> str:
    """Answer searches as they arrive, joined to a static history index.

    ``history`` should be a stored table (one row per name key); the stream
    joins it on every micro-batch. Results go to a Parquet file sink, whose
    own log makes each batch land exactly once. Returns the output folder; a
    query started with ``processing_time`` is found in ``spark.streams.active``.
    """
    answers = enrich_with_history(searches.where(search_key_accepted("query_text")), history)
    out = f"{root}/answers"
    writer = answers.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{root}/checkpoint")
    if processing_time:
        writer.trigger(processingTime=processing_time).start()
        return out
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return out
