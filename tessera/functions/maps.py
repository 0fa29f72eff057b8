"""Map-column helpers: build from a list, merge defaults, drop a key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def positions_map(values: Column | str) -> Column:
    """Map each non-NULL element of an array to its 1-based position.

    A repeated element keeps its last position, so the map never holds a
    duplicate key.  A NULL array gives NULL.
    """
    arr = F.col(values) if isinstance(values, str) else values
    entries = F.transform(
        arr, lambda x, i: F.struct(x.alias("key"), (i + 1).cast("int").alias("value"))
    )
    last_only = F.filter(
        entries,
        lambda e: e["key"].isNotNull()
        & (
            e["value"]
            == F.size(arr) - F.array_position(F.reverse(arr), e["key"]).cast("int") + 1
        ),
    )
    return F.map_from_entries(last_only)


def map_from_lists(keys: Column | str, values: Column | str | None = None, constant=None) -> Column:
    """Map pairing each key with the value at the same position, or with one
    ``constant`` when no values are given.

    Pairs beyond the shorter list are dropped, NULL keys are skipped, and a
    repeated key keeps its last value.
    """
    k = F.col(keys) if isinstance(keys, str) else keys
    if values is None:
        v = F.array_repeat(F.lit(constant), F.size(k))
    else:
        v = F.col(values) if isinstance(values, str) else values
    n = F.least(F.size(k), F.size(v))
    pairs = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.struct(F.element_at(k, i).alias("key"),
                                                     F.element_at(v, i).alias("value"))
    )
    pairs = F.when(n > 0, pairs).otherwise(F.array())
    last = F.filter(
        pairs,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda o: o["key"].eqNullSafe(e["key"])),
    )
    return F.map_from_entries(last)


def merge_defaults(m: Column | str, defaults: Mapping[str, int]) -> Column:
    """Add the ``defaults`` entries whose key the map lacks; existing entries win."""
    current = F.col(m) if isinstance(m, str) else m
    if not defaults:
        return current
    default_map = F.create_map(
        *[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))]
    )
    missing = F.map_filter(default_map, lambda k, v: ~F.map_contains_key(current, k))
    return F.map_concat(current, missing)


def without_key(m: Column | str, key: str) -> Column:
    """The map without ``key``."""
    current = F.col(m) if isinstance(m, str) else m
    return F.map_filter(current, lambda k, v: k != F.lit(key))
