"""Gap-free row numbers over a global order without a single-partition sort.

A global ``row_number()`` window moves every row to one task. Instead the rows
are range-partitioned on the order and sorted within each partition (the plan
``orderBy`` uses), tagged with their partition and position inside it, and the
result is checkpointed to the session's reliable checkpoint folder so that every
later use sees the same partitions even after an executor is lost. The number
of rows per partition is then a table with one row per partition (its size is
bounded by the partition count), whose running sum gives each partition's
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.session import checkpoint_root

_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: positions 1..N in ``order``, with no gaps or repeats.

    ``order`` must be unique over the rows for the numbering to be the same
    whatever the partitioning. Without ``partitions`` the range shuffle uses
    ``spark.sql.shuffle.partitions`` and adaptive execution may coalesce small
    neighbouring ranges; coalesced partitions stay contiguous and in order, and
    are sorted within, so positions are unaffected.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(max(1, partitions), *cols) if partitions else df.repartitionByRange(*cols)
    staged = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = staged.select(
        "*",
        F.shiftright("_row_tag", _LOCAL_BITS).alias("_part"),
        F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    )
    return numbered.select(name, *df.columns)
