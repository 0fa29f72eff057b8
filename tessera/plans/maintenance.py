"""Moving old rows from a table to its archive without losing or doubling any.

Catalog Parquet tables cannot delete rows in place, so the main table is
kept as numbered versions ``<base>/v<k>`` and the catalog entry points at the
current one (a table's original folder counts as version 0; partition
columns are kept).  A run reads version k, writes the rows to move into archive
partition ``archive_batch=v<k>-<digest of version k's files>`` (replacing only
that partition), writes the
rows to keep as version k+1, and only then repoints the table.  A run that
stops midway is simply run again: it sees version k again and rewrites the
same two outputs, so nothing is lost or doubled.  One writer at a time is
assumed.  Earlier versions stay on storage until someone removes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_dir
from tessera.sources.tables import lay_out

_VERSION = re.compile(r"^(?P<base>.*)/v(?P<k>\d+)/?$")


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder a catalog table currently points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {table} has no location")


def create_versioned_table(df: DataFrame, table: str, base: str) -> None:
    """Store ``df`` as version 0 under ``base`` and register it as ``table``."""
    df.write.mode("overwrite").parquet(f"{base}/v0")
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=f"{base}/v0", source="parquet")


def archive_old_rows(
    spark: SparkSession,
    table: str,
    archive_path: str,
    date_column: str,
    run_date: dt.date,
    days_to_retain: int = 365,
) -> DataFrame:
    """Move rows whose ``date_column`` date is before ``run_date`` minus
    ``days_to_retain`` days into the archive; rows with no date stay.

    Returns one row: ``cutoff_date`` and ``archived_count`` (rows this run moved).
    """
    cutoff = run_date - dt.timedelta(days=days_to_retain)
    location = table_location(spark, table).rstrip("/")
    m = _VERSION.match(location)
    if m:
        base, k = m.group("base"), int(m.group("k"))
    else:
        # first archive run on a plain table: its folder counts as version 0
        base, k = f"{location}__versions", 0
    spark.catalog.refreshTable(table)
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    current = spark.read.parquet(location)
    old = F.to_date(F.col(date_column)) < F.lit(cutoff)
    moved = current.where(old)
    kept = current.where(~F.coalesce(old, F.lit(False)))

    # The batch names the exact files being archived from: a restarted run
    # sees the same files and rewrites the same batch, while a table that was
    # reloaded in place (new files, version count restarted) gets a new one.
    digest = hashlib.sha1("\n".join(sorted(current.inputFiles())).encode()).hexdigest()[:16]
    batch = f"v{k}-{digest}"
    (
        moved.withColumn("archive_batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_batch")
        .parquet(archive_path)
    )
    next_location = f"{base}/v{k + 1}"
    writer = kept.write.mode("overwrite")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(next_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{next_location}'")
    if partitions:
        _recover_partitions(spark, table)
    spark.catalog.refreshTable(table)

    archived = _rows_in_batch(spark, archive_path, batch)
    return spark.createDataFrame(
        [(cutoff, archived)], "cutoff_date date, archived_count bigint"
    )


def _recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the new version's partition folders where the catalog tracks
    partitions; catalogs that list files on read need nothing."""
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except AnalysisException:
        pass


def _rows_in_batch(spark: SparkSession, archive_path: str, batch: str) -> int:
    try:
        archive = spark.read.parquet(archive_path)
    except AnalysisException:  # nothing archived yet
        return 0
    return archive.where(F.col("archive_batch") == batch).count()


def replace_days(df: DataFrame, table: str, day_column: str, first: dt.date, last: dt.date) -> None:
    """Replace the days from ``first`` to ``last`` of a Parquet table partitioned by day.

    Days that ``df`` has rows for are overwritten, each partition on its own, and the
    period's other days are emptied; partitions outside the period are not touched.
    Rows of ``df`` outside the period are an error, found before anything is written.
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.checkpoint()
    inside = F.col(day_column).between(first, last)
    if not rows.where(~inside | F.col(day_column).isNull()).isEmpty():
        raise ValueError(f"{day_column} lies outside {first} to {last} in some rows")
    held = spark.table(table)
    # At most one row a day of the period.
    before = {row[0] for row in held.where(inside).select(day_column).distinct().collect()}
    new = {row[0] for row in rows.select(day_column).distinct().collect()}
    lay_out(rows, [day_column]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(day_column).parquet(table_location(spark, table))
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    none = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in held.schema if f.name != day_column)
    for day in sorted(before - new):
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{day_column}` = DATE '{day}')"
                  f" SELECT {none} WHERE false")
    spark.catalog.refreshTable(table)
