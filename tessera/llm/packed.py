"""Many numbers in one binary value, so that a shuffle moves a few bytes for each.

Rows with a number or two cost a shuffle far more in frame than in content.  Here a
task sorts its numbers by key, deals them into buckets and sends one row per bucket,
in which each column holds the steps from one number to the next, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tessera.llm.words import mix

#: Rows of numbers that a task gathers before it deals them.
GATHERED_ROWS = 1 << 20


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as they are, fractions in single precision."""
    if values.dtype.kind == "f":
        values = values.astype(np.float32).view(np.int32)
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    steps = (steps << 1) ^ (steps >> 63)  # The sign goes last, so that small steps down are small too.
    # Equal bytes of neighbours stand together: most high ones are zero.
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(column: pa.ChunkedArray, sizes: list[int], kind: type = np.int64) -> np.ndarray:
    """The numbers of all values of a ``column`` in a row; ``sizes`` has their counts."""
    parts = [np.zeros(0, np.int64)]
    for value, size in zip(column, sizes, strict=True):
        raw = pa.decompress(value.as_buffer(), 8 * size, codec="zstd")
        steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, size).T).view(np.int64)
        steps = steps.ravel()
        parts.append(np.cumsum((steps.view(np.uint64) >> np.uint64(1)).view(np.int64) ^ -(steps & 1)))
    values = np.concatenate(parts)
    return values if kind is np.int64 else values.astype(np.int32).view(np.float32).astype(np.float64)


def deal(by: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket of the numbers ``by``: ``bucket``, ``size`` and all ``columns``, packed.

    A bucket's numbers are sorted by the first two columns.
    """
    bucket = (mix(by.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((*list(columns.values())[1::-1], bucket))
    bucket = bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, int)
    values = {"bucket": pa.array(bucket[edges[:-1]]), "size": pa.array(np.diff(edges))}
    for name, column in columns.items():
        column = column[order]
        values[name] = pa.array([pack(column[a:b]) for a, b in zip(edges, edges[1:], strict=False)], pa.binary())
    return pa.record_batch(values)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small batches to tables of at least ``GATHERED_ROWS`` rows, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= GATHERED_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)
