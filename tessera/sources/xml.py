"""XML export: renamed fields, namespace, schema location and metadata.

Records are rendered inside the tasks.  Each input partition
becomes one document, written by the task that holds its rows as its own
file, with a root element whose ``record_count`` is the number of records it
holds, so the counts over all documents add up to the row count.  Records are
never shuffled, and nothing passes through the driver but the total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import shared_dir

XSI = "http://www.w3.org/2001/XMLSchema-instance"


@dataclass(frozen=True)
class XmlLayout:
    """How a dataset is rendered as XML documents."""

    root_element: str = "data"
    record_element: str = "record"
    namespace: str | None = None
    schema_location: str | None = None
    encoding: str = "UTF-8"
    indentation: int = 2
    include_metadata: bool = True
    field_mappings: Mapping[str, str] = field(default_factory=dict)
    exclude_fields: Sequence[str] = ()
    attributes: Mapping[str, str] = field(default_factory=dict)

    def record_columns(self, columns: Sequence[str]) -> list[tuple[str, str]]:
        """``(source column, element name)`` pairs in output order."""
        if self.field_mappings:
            missing = [c for c in self.field_mappings if c not in columns]
            if missing:
                raise ValueError(f"XML field mapping names missing columns {missing}")
            return [(c, t) for c, t in self.field_mappings.items() if c not in self.exclude_fields]
        return [(c, c) for c in columns if c not in self.exclude_fields]


def _root_open(layout: XmlLayout, run_time: dt.datetime) -> str:
    attrs: list[tuple[str, str]] = []
    if layout.namespace:
        attrs.append(("xmlns", layout.namespace))
    if layout.schema_location:
        attrs.append(("xmlns:xsi", XSI))
        if layout.namespace:
            attrs.append(("xsi:schemaLocation", f"{layout.namespace} {layout.schema_location}"))
        else:
            attrs.append(("xsi:noNamespaceSchemaLocation", layout.schema_location))
    if layout.include_metadata:
        attrs.append(("timestamp", run_time.isoformat()))
    attrs.extend(layout.attributes.items())
    text = " ".join(f"{k}={quoteattr(str(v))}" for k, v in attrs)
    return f"<{layout.root_element}{' ' + text if text else ''}"


def _xml_text(c: Column) -> Column:
    """A value as element text: markup characters and carriage returns
    escaped (a parser would turn a raw CR into a line feed); NULL is empty."""
    text = c.cast("string")
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.coalesce(text, F.lit(""))


def _frame_documents(declaration: str, head: str, close: str):
    """Per-partition pass: opener line, the partition's records, closer line.

    The records arrive with their document's record count attached, so the
    opener can carry it before any record is written.  An empty partition
    still gets a well-formed empty document.
    """

    def run(batches):
        opened = False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if not opened:
                n = batch.column("n")[0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f'{declaration}\n{head} record_count="{n}">'])], names=["value"]
                )
                opened = True
            yield pa.RecordBatch.from_arrays([batch.column("text")], names=["value"])
        if not opened:
            yield pa.RecordBatch.from_arrays(
                [pa.array([f'{declaration}\n{head} record_count="0">'])], names=["value"]
            )
        yield pa.RecordBatch.from_arrays([pa.array([close])], names=["value"])

    return run


def export_xml(
    df: DataFrame,
    path: str,
    layout: XmlLayout,
    run_time: dt.datetime,
) -> int:
    """Write ``df`` as XML documents under ``path``; returns the record count.

    Each input partition becomes one document written by the task that
    already holds its rows, so records are never shuffled.  Records are
    rendered by string expressions in the JVM, indented by the layout's
    indentation per level; a vectorized pass only adds each document's
    opening and closing lines.
    """
    pairs = layout.record_columns(df.columns)
    indent = " " * layout.indentation
    rec = layout.record_element
    record = F.concat(
        F.lit(f"{indent}<{rec}>\n"),
        *[
            F.concat(F.lit(f"{indent * 2}<{dst}>"), _xml_text(F.col(src)), F.lit(f"</{dst}>\n"))
            for src, dst in pairs
        ],
        F.lit(f"{indent}</{rec}>"),
    )
    # Stored once, so that counting and writing see the same documents.
    shared_dir(df.sparkSession)
    stored = df.select(record.alias("text")).checkpoint()
    records = stored.select(F.spark_partition_id().alias("document"), "text")
    counts = records.groupBy("document").agg(F.count(F.lit(1)).alias("n"))
    # counts has one row per input partition, a bound known before it exists
    framed = records.join(F.broadcast(counts), "document").select("text", "n")
    declaration = f'<?xml version="1.0" encoding="{layout.encoding}"?>'
    head, close = _root_open(layout, run_time), f"</{layout.root_element}>"
    total = int(counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    if total == 0:
        # Nothing to frame in any task: write one empty document instead.
        documents = df.sparkSession.createDataFrame(
            [(f'{declaration}\n{head} record_count="0">',), (close,)], "value string"
        ).coalesce(1)
    else:
        documents = framed.mapInArrow(_frame_documents(declaration, head, close), "value string")
    documents.write.mode("errorifexists").option("encoding", layout.encoding).text(path)
    return total


def read_xml(spark: SparkSession, path: str, record_element: str, schema: StructType | str) -> DataFrame:
    """Read records written by :func:`export_xml` (or any XML with one element
    per record) with a declared schema; surrounding white space is kept."""
    if not isinstance(schema, StructType):
        schema = spark.createDataFrame([], schema).schema
    df = (
        spark.read.option("rowTag", record_element)
        .option("ignoreSurroundingSpaces", "false")
        .schema(schema)
        .xml(path)
    )
    return df.select(*schema.fieldNames())
