"""Joining per-group results back onto rows without moving the big side.

A per-group aggregate (a department mean, a type total) is tiny next to the
rows it describes, but its size is only known once it exists.  It is therefore
materialized first in the shared checkpoint folder, counted, and broadcast
only when the count proves it small.  Beyond that bound the join falls back
to a shuffle join, which adaptive execution can still split when keys skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

# Per-group results with at most this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 200_000
# Partitions of a stored intermediate table hold at least about this many rows.
_LEAST_PARTITION_ROWS = 50_000


def stored(rows: DataFrame) -> DataFrame:
    """Store ``rows`` in the checkpoint folder, in no more partitions than they fill.

    What is left of a large table after joins is often small but lies in as many
    partitions as before; each later shuffle would then write mostly empty blocks.
    """
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    return rows.coalesce(1 + rows.count() // _LEAST_PARTITION_ROWS)


def bounded_side(
    small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *, freeze: bool = True
) -> tuple[DataFrame, bool]:
    """Return ``small`` broadcast-hinted when its row count is at most
    ``max_rows``; the flag says which way it went.

    With ``freeze`` (for aggregates of large inputs) it is first materialized
    in the shared checkpoint folder, so counting it and broadcasting it do
    not compute it twice.  A plain scan of a dimension is cheaper to count
    and read again than to materialize.
    """
    if freeze:
        shared_dir(small.sparkSession)
        small = small.checkpoint(eager=True)
    fits = small.count() <= max_rows
    return (F.broadcast(small) if fits else small), fits


def attach(
    rows: DataFrame,
    per_group: DataFrame,
    keys: Sequence[str],
    *,
    how: str = "inner",
    null_safe: bool = True,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``per_group`` (one row per key) onto ``rows`` by ``keys``.

    With ``null_safe`` a NULL key matches the NULL group, so NULL forms a group
    of its own; without it NULL keys match nothing.  The result keeps the
    columns of ``rows`` followed by the non-key columns of ``per_group``.
    """
    renamed = per_group.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[c for c in per_group.columns if c not in keys],
    )
    side, _ = bounded_side(renamed, max_rows)
    cond = None
    for i, k in enumerate(keys):
        right = side[f"__key_{i}"]
        term = rows[k].eqNullSafe(right) if null_safe else rows[k] == right
        cond = term if cond is None else cond & term
    joined = rows.join(side, cond, how)
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])
