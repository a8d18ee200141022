"""Mixing of sources to target weights, with a limit on how often a source repeats.

Targets are found by capped water-filling: the total is shared out by weight, sources
whose share is above their limit are clamped to it, and what they leave is shared again
among the others until no share is above. Documents are then repeated whole as often as
the target holds the source, and the rest is filled with a seeded selection of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.operators.numbering import number_rows
from obsmart.session import checkpoint_root

MAX_EPOCHS = 3.0
SEED = 17
#: A source's documents are dealt into so many slices; only sums of them meet in one task.
SLICE_BITS = 10


def count_words(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight`` to distinct sources: 1 to ``cycle`` in turn by name, null last."""
    numbered = number_rows(sources, [F.col("source").isNull(), F.col("source")], "nth")
    return numbered.withColumn("weight", (F.pmod(F.col("nth") - 1, F.lit(cycle)) + 1).cast("double")).drop("nth")


def fill_targets(sources: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``).

    The targets add up to ``share`` of all sizes, or to what the limits allow if that is
    less. A source of weight zero or without words gets nothing.
    """
    checkpoint_root(sources.sparkSession)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    sources = sources.checkpoint()
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        now = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("filled"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if now["clamped"] == clamped or not now["weight"]:
            break
        level, clamped = (total - now["filled"]) / now["weight"], now["clamped"]
    if not now["weight"]:
        level = float("inf") if now["filled"] else 0.0
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(F.col("weight") * F.lit(level), limit)).otherwise(0.0))


def mix_sources(
    rows: DataFrame, weights=cyclic_weights, share: float = 1.0, max_epochs: float = MAX_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Decide how often each document is taken so that sources meet their targets.

    ``rows`` has ``doc_id``, ``source`` and ``size``; further columns are kept, unless they
    are named like a result. ``weights`` turns the distinct ``source`` rows (with
    ``source_size``) into rows with a ``weight``. Adds ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken``, the words taken with repeats counted.

    Every document is taken ``floor(target / source_size)`` times. For the rest documents
    are lined up by a seeded hash of their id and taken until the target is reached, which
    misses it by half a document at most. Null is a source of its own, a null size counts
    as 0, repeated rows are documents of their own, and reruns give the same mix.
    """
    rows = rows.drop("source_size", "target", "copies", "taken")
    names = rows.columns
    line = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = rows.select(
        F.struct(*names).alias("row"),
        F.col("source").alias("from"),
        F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("words"),
        line.alias("line"),
        F.shiftrightunsigned(line, 64 - SLICE_BITS).alias("slice"),
    )
    slices = rows.groupBy("from", "slice").agg(F.sum("words").alias("words")).checkpoint()
    sources = slices.groupBy(F.col("from").alias("source")).agg(F.sum("words").alias("source_size"))
    targets = fill_targets(weights(sources), share, max_epochs).withColumnRenamed("source", "to")
    ahead = Window.partitionBy("from").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
    slices = slices.join(targets, F.col("from").eqNullSafe(F.col("to"))).select(
        F.col("from").alias("to"), F.col("slice").alias("part"), "ahead", "source_size", "target"
    )
    running = Window.partitionBy("from", "slice").orderBy("line", "row.doc_id", "words")
    middle = F.sum("words").over(running.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words") / 2
    lined = rows.withColumn("middle", middle)
    joined = lined.join(slices, F.col("from").eqNullSafe(F.col("to")) & (F.col("slice") == F.col("part")))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    rest = F.col("target") - whole * F.col("source_size")
    copies = whole + F.when((rest > 0) & (F.col("ahead") + F.col("middle") <= rest), 1).otherwise(0)
    return joined.select("row.*", "source_size", "target", copies.alias("copies"), (copies * F.col("words")).alias("taken"))
