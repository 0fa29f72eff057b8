"""Global row numbering without funnelling every row through one task.

``row_number()`` over an unpartitioned window sends the whole table to a
single task.  Here the table is range-partitioned on the sort keys, sorted
inside each partition and frozen in the shared checkpoint folder (range
bounds come from sampling, so they must not be recomputed).  Each row then
knows its partition and its place inside it; a table of per-partition counts,
whose size is bounded by the number of partitions, turns that into a global
position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows in ``order``.

    Rows equal on every sort key get consecutive numbers in no fixed order.
    ``partitions`` fixes the number of ranges; Spark chooses it otherwise.
    """
    shared_dir(df.sparkSession)
    # A row id as the last range key lets identical rows (equal on every sort
    # key) spread over several tasks instead of piling into one.
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    keys = [*order, F.col("__tb")]
    ranged = (
        tagged.repartitionByRange(partitions, *keys) if partitions
        else tagged.repartitionByRange(*keys)
    )
    frozen = (
        ranged.sortWithinPartitions(*keys)
        .drop("__tb")
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("__mid"), _LOCAL_BITS).alias("__pid")
    counts = frozen.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _LOCAL_BITS)
    return (
        frozen.withColumn("__pid", pid)
        .join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + local + 1).cast("long"))
        .drop("__mid", "__pid", "__offset")
    )
