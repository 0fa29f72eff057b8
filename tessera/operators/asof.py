"""As-of joins: each row with what was known about its key at its time.

Both sides are put in one order, by key and time, and the last known row is
carried forwards in a single sorted pass.  Tasks hold ranges of that order rather
than keys, so a key of any length is spread over several of them.  What a range
still lacks at its start is taken from the ranges before it, through a table with
one row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import shared_dir


def as_of_join(
    rows: DataFrame,
    known: DataFrame,
    key: str,
    time: str,
    known_time: str,
    values: Sequence[str],
    *,
    since: str = "known_since",
) -> DataFrame:
    """Add to each of ``rows`` the ``values`` of the latest row of ``known`` with its ``key``
    whose ``known_time`` isn't after ``time``.

    Of several such rows with one ``known_time`` the greatest by ``values`` counts, NULL
    being least.  ``since`` is that row's time.  Where nothing was known, and for rows
    with a NULL key or time, all added columns are NULL.
    """
    shared_dir(rows.sparkSession)
    states = (
        known.where(F.col(key).isNotNull() & F.col(known_time).isNotNull())
        .groupBy(F.col(key).alias("__key"), F.col(known_time).alias("__time"))
        .agg(F.max(F.struct(*values)).alias("__values"))
        .select("__key", "__time", F.struct(F.col("__time").alias(since), "__values.*").alias("__state"))
    )
    asking = rows.select(
        F.when(F.col(time).isNotNull(), F.col(key)).alias("__key"), F.col(time).alias("__time"),
        F.struct(*rows.columns).alias("__row"),
    )
    both = states.unionByName(asking, allowMissingColumns=True)
    # What is known at the very time of a row comes before it.  The row id splits
    # runs of equal rows.
    order = ["__key", "__time", F.col("__row").isNotNull(), F.monotonically_increasing_id()]
    carried = (
        both.repartitionByRange(*order)
        .sortWithinPartitions(*order[:3])
        .mapInArrow(_carry_forward, StructType([*both.schema.fields, StructField("__part", LongType())]))
        # Range bounds come from a sample and mustn't be drawn anew.
        .checkpoint()
    )
    ends = carried.groupBy("__part").agg(
        F.min("__key").alias("__key"), F.max(F.struct("__key", "__time", "__state")).alias("end")
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(
        F.col("__part").alias("__to"), F.col("__key").alias("__of"),
        F.max(F.when(F.col("end.__state").isNotNull(), F.col("end"))).over(before).alias("__last"),
    ).where("__last.__key = __of")
    state = F.coalesce("__state", "__last.__state")
    return (
        carried.where("__row IS NOT NULL")
        .join(F.broadcast(handed_on), F.expr("__part = __to AND __key = __of"), "left")
        .select("__row.*", state[since].alias(since), *[state[v].alias(v) for v in values])
    )


def _carry_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in each row's state from the last row before it with one, within its key."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not batch.num_rows:
            continue
        # The last row of the batch before stands in front.
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        keys, states = rows["__key"].combine_chunks(), rows["__state"].combine_chunks()
        at = np.arange(len(rows))
        code = keys.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        first = np.maximum.accumulate(np.where(np.diff(code, prepend=-2) != 0, at, 0))
        found = np.maximum.accumulate(np.where(states.is_valid().to_numpy(zero_copy_only=False), at, -1))
        states = states.take(pa.array(found, mask=(found < first) | (code < 0)))
        filled = rows.set_column(rows.schema.get_field_index("__state"), rows.schema.field("__state"), states)
        new = filled.slice(0 if last is None else 1).combine_chunks().to_batches()[0]
        last = new.slice(new.num_rows - 1)
        yield new.append_column("__part", pa.array([part] * new.num_rows, pa.int64()))
