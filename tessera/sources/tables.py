"""Loading DataFrames into catalog tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import number_rows

#: Data that one task writes, and the tasks that input of unknown size may ask for.
WRITE_BYTES = 512 << 20
MOST_TASKS = 200_000
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def layout_partitions(df: DataFrame) -> int:
    """How many tasks write a laid-out table: one for each ``WRITE_BYTES`` that the
    optimizer expects of the input, at least the cluster's default parallelism.

    A join is expected to hold as much as the tables it reads; the optimizer's own
    estimate may be the product of their sizes.  A checkpoint keeps that estimate, so
    joined rows are better stored as files before they are laid out.

    An explicit count keeps the planned range exchange as written; a fixed
    large count would have every task write a tiny file for small inputs.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    read = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    expected = min(int(plan.stats().sizeInBytes()), read)
    least = df.sparkSession.sparkContext.defaultParallelism
    return max(least, min(expected // WRITE_BYTES, MOST_TASKS))


def lay_out(df: DataFrame, partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Arrange rows so each written file holds one partition value, sorted by
    the clustering keys.

    Range partitioning on (partition columns, clustering keys) spreads a big
    partition value over several tasks instead of one, and the sort inside
    each task puts the partition columns first so the writer keeps the
    clustering order.
    """
    keys = [*partition_by, *cluster_by]
    if not keys:
        return df
    n = layout_partitions(df)
    # A row id as the last range key lets one hot (partition, key) value
    # spread over several tasks; each file stays sorted by the keys.
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    return (
        tagged.repartitionByRange(n, *keys, F.col("__tb"))
        .sortWithinPartitions(*keys)
        .drop("__tb")
    )


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "overwrite",
    *,
    path: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Save ``df`` as catalog table ``table`` under a save mode.

    ``error`` raises when the table exists and leaves it unchanged;
    ``ignore`` then does nothing.  With ``path`` the table is external and
    its files live there.
    """
    m = mode.lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = lay_out(df, partition_by, cluster_by).write.mode(m).format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # An existing table may have moved since; rows are added where it is now.
    if path and not (m == "append" and df.sparkSession.catalog.tableExists(table)):
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_files(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a folder, partitioned into one sub-folder per value of
    ``partition_by`` and sorted by ``cluster_by`` inside every file."""
    writer = lay_out(df, partition_by, cluster_by).write.mode(mode).format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_bucketed(
    df: DataFrame,
    table: str,
    by: Sequence[str],
    buckets: int,
    mode: str = "overwrite",
    *,
    path: str | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Save ``df`` as a table hashed into ``buckets`` files by ``by``.

    Tables bucketed the same way on the join key are joined without a
    shuffle on either side, which pays off when the same large tables meet on
    the same key again and again (order headers and order lines on order id).
    """
    writer = df.write.mode(mode).format("parquet").bucketBy(buckets, *by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_grid(df: DataFrame, table: str, first: str, second: str, *, path: str, least_files: int = 64) -> None:
    """Save ``df`` as a table in which lookups by either column read few of the files.

    The rows are cut into equal slabs by ``first`` and each slab into equal cells by
    ``second``; a cell is a file, or several if it is large.  Each file thus spans a
    small range of both columns, and readers skip the others by their statistics.  Of
    ``n`` files, a lookup reads about the square root of ``n``; a value with very many rows
    needs more.  With fewer rows than ``least_files``, each row has a file.

    The table has the column ``cell`` besides those of ``df``.
    """
    files, rows = max(least_files, layout_partitions(df)), df.count()
    slabs = math.isqrt(files - 1) + 1
    cells = slabs * -(-files // slabs)

    def share(parts: int, name: str):
        """Equal parts of the rows by their number."""
        return F.expr(f"(__at - 1) * {parts} div {max(rows, 1)}").alias(name)

    one, other = F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first()
    by_first = number_rows(df, [one, other], "__at").select(*df.columns, share(slabs, "__slab"))
    placed = number_rows(by_first, [F.col("__slab"), other, one], "__at").select(*df.columns, share(cells, "cell"))
    (
        placed.repartition("cell").sortWithinPartitions("cell", second, first)
        .write.mode("overwrite").partitionBy("cell").option("path", path).saveAsTable(table)
    )
