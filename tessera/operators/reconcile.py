"""Comparing two copies of a table without moving the rows that agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of key hashes with a checksum of their own.  Their number bounds what is
#: sent to all tasks.
RANGES = 1 << 16


def _range_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int")


def _checksums(rows: DataFrame, key: str) -> DataFrame:
    """The number of rows in each range, and two sums of their hashes.

    Sums don't depend on the order of rows, but do on how often each occurs.  NULL has
    a mark of its own, as hashing skips it.
    """
    values = [v for c in rows.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]

    def total(seed: int) -> Column:
        # Decimals, as the sum of many hashes doesn't fit a long.
        return F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))

    return rows.groupBy(_range_of(key).alias("range")).agg(
        F.count(F.lit(1)).alias("rows"), total(1).alias("one"), total(2).alias("other")
    )


def differing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` whose rows differ between two tables with the same columns.

    Rows are compared in every column, NULL being equal to NULL only, and by how
    often they occur; their order doesn't matter.  Returns ``key``, ``difference``
    (``missing`` if only ``left`` has it, ``extra`` if only ``right`` has, else ``changed``),
    ``left_rows`` and ``right_rows``.

    Each side is first reduced to checksums of ranges of keys.  Only rows in ranges that
    differ are then compared one by one, so two copies that mostly agree cost one
    scan each.  Ranges count as equal if their number of rows and two 64-bit hash sums
    are.
    """
    ours, theirs = _checksums(left, key), _checksums(right, key)
    differing = (
        ours.alias("l").join(theirs.alias("r"), "range", "full")
        .where(~F.struct("l.rows", "l.one", "l.other").eqNullSafe(F.struct("r.rows", "r.one", "r.other")))
        .select(F.col("range").alias("__range"))
        .checkpoint()
    )

    def suspects(rows: DataFrame, on_left: int) -> DataFrame:
        found = rows.join(F.broadcast(differing), _range_of(key) == F.col("__range"), "left_semi")
        return found.withColumn("__left", F.lit(on_left))

    both = suspects(left, 1).unionByName(suspects(right, 0))
    rows = both.groupBy(*[F.col(f"`{c}`") for c in left.columns]).agg(
        F.sum("__left").alias("__l"), F.sum(1 - F.col("__left")).alias("__r")
    )
    return (
        rows.groupBy(key)
        .agg(F.sum("__l").alias("left_rows"), F.sum("__r").alias("right_rows"),
             F.bool_or(F.col("__l") != F.col("__r")).alias("__differs"))
        .where("__differs")
        .select(
            key,
            F.when(F.col("right_rows") == 0, "missing").when(F.col("left_rows") == 0, "extra")
            .otherwise("changed").alias("difference"),
            "left_rows", "right_rows",
        )
    )
