"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.session import checkpoint_root, new_run_dir


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Per node the smallest node next to it, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``root`` for every node that has an edge. Each round hangs the
    larger neighbours of a node onto its smallest one, then the smaller ones; the graph
    becomes one star per component after a number of rounds that grows with the
    logarithm of its size, however long its chains are. Minima are combined inside each
    task before the shuffle and stored, which lets Spark split the join with them at a node
    that has very many edges.
    Every round is checkpointed to the shared folder, so lost executors cost no more
    than the current one. Edges with a null end or from a node to itself are ignored.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    minima = new_run_dir(spark, "least_neighbours")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.where("a <> b").distinct().checkpoint()
    before = None
    for number in count():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _least_neighbours(both).write.parquet(f"{minima}/{number}")
        large = (
            both.join(spark.read.parquet(f"{minima}/{number}"), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        least = _least_neighbours(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
        edges = small.where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
