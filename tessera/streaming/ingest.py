"""Continuous employee load: landed JSON files in, cleaned rows appended.

The stream reads new files of a landing folder with a declared schema,
applies the employee profile's transform (without the per-run audit
columns) and appends to the employee table through the file sink.
The sink's commit log and the checkpoint together make each file's rows land
exactly once, and a restarted query resumes with the files it has not yet
processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.plans.config import TransformConfig
from tessera.plans.transform import transform

# The columns the continuous employee table keeps.
STREAM_COLUMNS = (
    "employee_id", "name", "email", "department", "salary", "hire_date", "landed_at",
    "source_file", "email_valid", "salary_band", "data_source", "employee_level",
)


def cleaned_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    tc: TransformConfig,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming DataFrame of cleaned employee rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(source_dir)
    cleaned = transform(raw, tc, dt.datetime.now(), audit=False)
    return cleaned.select(*STREAM_COLUMNS)


def start_employee_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    table: str,
    table_path: str,
    checkpoint_path: str,
    tc: TransformConfig,
    *,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest into catalog table ``table``, stored at ``table_path``.  With ``once`` it processes every file present and
    stops (a scheduled catch-up run); otherwise it keeps watching."""
    stream = cleaned_stream(
        spark, source_dir, schema, tc, max_files_per_trigger=max_files_per_trigger
    )
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.option("path", table_path).toTable(table)
