"""Joins, set operations and gap finding written to stay skew-tolerant.

Where one side only contributes its keys, that side is reduced to distinct
keys first: the map-side partial aggregation collapses a hot key before any
shuffle, so one customer with millions of orders costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_side


def _eq(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool):
    terms = [
        left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys
    ]
    return reduce(lambda a, b: a & b, terms)


def keys_absent(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Distinct key values of ``left`` that ``right`` does not hold.

    With ``null_safe`` it is SQL ``EXCEPT`` (a NULL key matches a NULL key);
    without it a NULL key in ``left`` never finds a match and is kept.
    """
    lk = left.select(*keys).distinct()
    rk = right.select(*keys).distinct()
    return lk.join(rk, _eq(lk, rk, keys, null_safe), "left_anti")


def rows_without_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rows of ``rows`` whose key occurs nowhere in ``lookup`` (repeats kept)."""
    ref = lookup.select(*keys).distinct()
    return rows.join(ref, _eq(rows, ref, keys, False), "left_anti")


def left_join_skew_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """A left outer equi-join written as matched pairs plus unmatched left rows.

    The inner part lets adaptive execution split a hot key on either side; the
    unmatched part anti-joins against the right side's distinct keys, so a
    key holding a third of the right side costs nothing extra there.
    """
    r = right.select(*keys, *right_cols)
    matched = left.join(r, list(keys), "inner")
    unmatched = rows_without_match(left, right, keys)
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def relational_division(
    facts: DataFrame,
    entity: str,
    item: str,
    required: Sequence,
    *,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Entities that have a fact for every value in ``required``.

    Facts outside the list are removed first, so they cannot make up for a
    missing one; an empty list yields no entity.
    """
    wanted = list(dict.fromkeys(required))
    if not wanted:
        return facts.select(entity).limit(0)
    hits = facts.where(F.col(item).isin(wanted)).select(entity, item).distinct()
    per_entity = hits.groupBy(entity).agg(F.count(F.lit(1)).alias("__n"))
    return per_entity.where(F.col("__n") == len(wanted)).select(entity)


def missing_ids(df: DataFrame, column: str, name: str = "missing_id") -> DataFrame:
    """Integers between the column's minimum and maximum that it does not hold.

    Only the two bounds come back to the driver; the candidate range is
    generated across the cluster and anti-joined with the distinct ids.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return spark.range(0).select(F.col("id").alias(name)).limit(0)
    present = df.select(F.col(column).cast("long").alias(name)).distinct()
    candidates = spark.range(int(lo), int(hi) + 1).select(F.col("id").alias(name))
    return candidates.join(present, name, "left_anti")


def distinct_union(frames: Sequence[DataFrame]) -> DataFrame:
    """The set of rows found in any frame (columns matched by name)."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def distinct_intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """The set of rows found in both frames (NULLs compare equal).

    Both sides are reduced to distinct rows before they meet, so a value
    repeated millions of times is one row per task when the join shuffles.
    """
    cols = list(a.columns)
    left = a.select(*cols).distinct()
    right = b.select(*[F.col(c).alias(f"__r{i}") for i, c in enumerate(cols)]).distinct()
    cond = reduce(
        lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"__r{i}")) for i, c in enumerate(cols)]
    )
    return left.join(right, cond, "left_semi")


def append_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; a column one frame lacks is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def append_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column position, keeping duplicates.

    The frames must have the same width; names come from the first frame.
    """
    widths = {len(f.columns) for f in frames}
    if len(widths) != 1:
        raise ValueError(f"frames differ in width: {sorted(widths)}")
    return reduce(lambda a, b: a.union(b), frames)


def small_dimension(dim: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A dimension scan hinted for broadcast when its row count proves it small."""
    side, _ = bounded_side(dim, max_rows, freeze=False)
    return side
