"""Per-key sequence operators: positions, running sums, neighbours, pairs,
spans, next greater values, first repeats and calendar-day windows.

A window partitioned by a key would put each key's rows in one task.  Here keys of
any length take the same path: :func:`keyed_prefix` numbers rows and accumulates
running sums with rows range-partitioned on (key, order), one vectorized pass per
task, and a table of partition-boundary totals (at most two rows per partition)
carries counts and sums across tasks.  Neighbours come from such a pass as well.
The pair search, the first-repeat search and the calendar-day mean need
no positions at all and are built from aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tessera.operators.joins import attach
from tessera.session import shared_dir


def _local_prefix(keys: Sequence[str], value: str | None):
    """Per-partition pass: 1-based position and running sum per key run."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key = None
        last_pos = 0
        last_sum = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key_frame = pa.Table.from_batches([batch.select(list(keys))]).to_pandas(
                integer_object_nulls=True
            )
            prev = key_frame.shift()
            changed = (key_frame != prev) & ~(key_frame.isna() & prev.isna())
            new_run = changed.any(axis=1)
            new_run.iloc[0] = True
            run_id = new_run.cumsum()
            pos = run_id.groupby(run_id).cumcount().astype("int64") + 1
            first_key = tuple(key_frame.iloc[0])
            continues = last_key is not None and all(
                (a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(first_key, last_key)
            )
            in_first = run_id == 1
            if continues:
                pos = pos.where(~in_first, pos + last_pos)
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            if value is not None:
                vals = batch.column(value).to_pandas().fillna(0).astype("int64")
                running = vals.groupby(run_id.values).cumsum().astype("int64")
                if continues:
                    running = running.where(~in_first.values, running + last_sum)
                arrays.append(pa.array(running.to_numpy(), pa.int64()))
                names.append("__lsum")
                last_sum = int(running.iloc[-1])
            arrays.append(pa.array(pos.to_numpy(), pa.int64()))
            names.append("__lpos")
            arrays.append(pa.array([pid] * n, pa.int64()))
            names.append("__pid")
            last_key = tuple(key_frame.iloc[-1])
            last_pos = int(pos.iloc[-1])
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def keyed_prefix(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
    *,
    pos_name: str = "pos",
    sum_name: str = "running",
) -> DataFrame:
    """Add the 1-based position of each row within its key by ``order`` and,
    with ``value`` (an integral column, NULL counting 0), the running total up
    to and including the row.

    Rows tied on every order column get consecutive positions in no fixed
    order.  The partitioned data is frozen in the shared checkpoint folder
    because range bounds come from sampling and must not be recomputed.
    """
    shared_dir(df.sparkSession)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    # The row id as last range key splits runs of identical rows too.
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    ranged = (
        tagged.repartitionByRange(*sort, F.col("__tb"))
        .sortWithinPartitions(*sort, F.col("__tb"))
        .drop("__tb")
    )
    extra = [StructField("__lpos", LongType()), StructField("__pid", LongType())]
    if value is not None:
        extra.insert(0, StructField("__lsum", LongType()))
    schema = StructType(list(df.schema.fields) + extra)
    local = ranged.mapInArrow(_local_prefix(keys, value), schema).checkpoint(eager=True)

    aggs = [F.max("__lpos").alias("__cnt")]
    if value is not None:
        aggs.append(F.max_by("__lsum", "__lpos").alias("__tot"))
    per_part = local.groupBy("__pid", *keys).agg(*aggs)
    key_struct = F.struct(*[F.col(k) for k in keys])
    ends = per_part.groupBy("__pid").agg(
        F.min(key_struct).alias("__first"), F.max(key_struct).alias("__last")
    )
    boundary = (
        per_part.join(ends, "__pid")
        .where((key_struct == F.col("__first")) | (key_struct == F.col("__last")))
        .drop("__first", "__last")
    )
    # boundary holds at most two rows per partition; the offset of a key in a
    # partition is what the same key accumulated in earlier partitions.
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = boundary.select(
        F.col("__pid").alias("__opid"),
        *[F.col(k).alias(f"__okey{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__opos"),
        *(
            [F.coalesce(F.sum("__tot").over(before), F.lit(0)).alias("__osum")]
            if value is not None
            else []
        ),
    )
    cond = [F.col("__pid") == F.col("__opid")] + [
        F.col(k).eqNullSafe(F.col(f"__okey{i}")) for i, k in enumerate(keys)
    ]
    joined = local.join(F.broadcast(offsets), cond, "left")
    out = joined.select(
        *df.columns,
        (F.col("__lpos") + F.coalesce(F.col("__opos"), F.lit(0))).alias(pos_name),
        *(
            [(F.col("__lsum") + F.coalesce(F.col("__osum"), F.lit(0))).alias(sum_name)]
            if value is not None
            else []
        ),
    )
    return out


def longest_span_with_sum(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    amount: str,
    target: int,
    name: str = "longest_len",
) -> DataFrame:
    """Per key, the length of the longest run of consecutive rows whose
    amounts add up to ``target`` (0 when no run does).

    With prefix sums S, a run (i, j] sums to the target when
    S[j] - S[i] = target; the longest run ending at j starts after the first
    position whose prefix equals S[j] - target.  Everything is aggregation
    and equi-joins on (key, prefix); the prefix sums themselves come from
    :func:`keyed_prefix`, so no long key has to fit in one task.
    """
    seq = keyed_prefix(df, [key], order, amount, pos_name="__pos", sum_name="__s")
    # Before its first row, each key stands at position 0 with a sum of 0.
    places = F.array(
        F.struct("__s", "__pos"),
        F.when(F.col("__pos") == 1, F.struct(
            F.lit(0).cast("long").alias("__s"), F.lit(0).cast("long").alias("__pos"))),
    )
    starts = seq.select(key, F.explode(places).alias("p")).where("p IS NOT NULL").select(key, "p.*")
    first_at = starts.groupBy(key, "__s").agg(F.min("__pos").alias("__first"))
    ends = seq.select(key, (F.col("__s") - F.lit(target)).alias("__s"), "__pos")
    span = F.when(F.col("__first") < F.col("__pos"), F.col("__pos") - F.col("__first"))
    return (
        ends.join(first_at, [key, "__s"], "left")
        .groupBy(key)
        .agg(F.coalesce(F.max(span), F.lit(0)).cast("long").alias(name))
    )


def first_pair_with_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    amount: str,
    ident: str,
    target: int,
) -> DataFrame:
    """Per key, the first pair i < j (by ``order``) whose amounts add up to
    ``target``: the smallest j, then the largest i before it.

    A row j has a partner exactly when the first row holding the
    complementary amount comes before it, so only per-(key, amount) first
    positions are needed, never the pairs themselves.  Identical copies (tied
    on every order column) are counted so that two copies of half the target
    pair with each other.  Returns key, ``first_<ident>``, ``first_amount``,
    ``second_<ident>``, ``second_amount``.
    """
    k = F.struct(*[F.col(c) for c in order]).alias("__k")
    rows = df.select(key, k, F.col(amount).alias("__a"), F.col(ident).alias("__id"))
    groups = rows.groupBy(key, "__k", "__a", "__id").agg(F.count(F.lit(1)).alias("__cnt"))
    first_of_amount = groups.groupBy(key, "__a").agg(F.min("__k").alias("__fk"))
    partner = first_of_amount.select(
        key, (F.lit(target) - F.col("__a")).alias("__a"), "__fk"
    )
    qualifies = groups.join(partner, [key, "__a"]).where(
        (F.col("__fk") < F.col("__k"))
        | ((F.col("__fk") == F.col("__k")) & (F.col("__cnt") >= 2))
    )
    second = qualifies.groupBy(key).agg(
        F.min(F.struct("__k", "__a", "__id", "__fk")).alias("__j")
    )
    j = F.col("__j")
    # Candidates for i: rows holding the complementary amount before j.
    cands = groups.alias("g").join(
        second.alias("s"),
        (F.col(f"g.{key}") == F.col(f"s.{key}"))
        & (F.col("g.__a") == F.lit(target) - F.col("s.__j.__a"))
        & (F.col("g.__k") < F.col("s.__j.__k")),
    )
    earlier = cands.groupBy(F.col(f"g.{key}").alias(key)).agg(
        F.max(F.struct(F.col("g.__k"), F.col("g.__a"), F.col("g.__id"))).alias("__i")
    )
    paired = second.join(earlier, key, "left")
    # When no earlier row qualifies, j pairs with its own identical copy.
    first_id = F.when(F.col("__i").isNotNull(), F.col("__i.__id")).otherwise(j["__id"])
    first_amt = F.when(F.col("__i").isNotNull(), F.col("__i.__a")).otherwise(j["__a"])
    return paired.select(
        key,
        first_id.alias(f"first_{ident}"),
        first_amt.alias("first_amount"),
        j["__id"].alias(f"second_{ident}"),
        j["__a"].alias("second_amount"),
    )


def _beside(key: str, value: str):
    """Per-partition pass: the value before and after each row of a key, and the edges."""

    def shifted(rows: pa.Table, before: pa.Scalar | None) -> pa.Table:
        values = rows[value].combine_chunks()
        code = rows[key].combine_chunks().dictionary_encode().indices.fill_null(-1)
        same = np.diff(code.to_numpy(zero_copy_only=False)) == 0
        at = np.arange(len(rows))
        earlier = values.take(pa.array(at - 1, mask=np.insert(~same, 0, True)))
        later = values.take(pa.array(at + 1, mask=np.append(~same, True)))
        if before is not None:
            earlier = pa.concat_arrays([pa.array([before.as_py()], values.type), earlier.slice(1)])
        return rows.append_column("__before", earlier).append_column("__after", later).append_column(
            "__starts", pa.array(np.insert(~same, 0, True)))

    def run(batches):
        pid, last, first = TaskContext.get().partitionId(), None, True

        def done(rows: pa.Table, ends: bool):
            nonlocal first
            edge = np.zeros(len(rows), np.int64)
            edge[0] += first
            edge[-1] += 2 * ends
            first = False
            rows = rows.append_column("__edge", pa.array(edge)).append_column(
                "__pid", pa.array(np.full(len(rows), pid)))
            return rows.combine_chunks().to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = pa.Table.from_batches([batch])
            # The last row waits for what comes after it.
            rows = fresh if last is None else pa.concat_tables([last.select(fresh.column_names), fresh])
            rows = shifted(rows, None if last is None else last["__before"][0])
            if last is not None:
                starts = pa.concat_arrays([last["__starts"].combine_chunks(), rows["__starts"].combine_chunks().slice(1)])
                rows = rows.set_column(rows.column_names.index("__starts"), "__starts", starts)
            last = rows.slice(len(rows) - 1)
            if len(rows) > 1:
                yield from done(rows.slice(0, len(rows) - 1), False)
        if last is not None:
            yield from done(last, True)

    return run


def _with_neighbours(df: DataFrame, key: str, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``__before`` and ``__after``, the values of the rows beside each row of its key,
    and ``__starts``, whether it is the key's first row.

    They come from one sorted pass over ranges of (key, order), so a key may span any
    number of tasks.  Rows at the edge of a range get what lies beyond it from a table
    with one row per range.
    """
    shared_dir(df.sparkSession)
    sort = [F.col(key).asc_nulls_first(), *order]
    # The row id as last range key splits runs of identical rows too.
    tagged = df.withColumn("__tb", F.monotonically_increasing_id())
    kind = df.schema[value].dataType
    schema = StructType([
        *df.schema.fields, StructField("__before", kind), StructField("__after", kind),
        StructField("__starts", BooleanType()), StructField("__edge", LongType()), StructField("__pid", LongType()),
    ])
    local = (
        tagged.repartitionByRange(*sort, F.col("__tb"))
        .sortWithinPartitions(*sort, F.col("__tb"))
        .drop("__tb")
        .mapInArrow(_beside(key, value), schema)
        .checkpoint()
    )
    row = F.struct(F.col(key).alias("k"), F.col(value).alias("v"))
    ranges = local.where("__edge > 0").groupBy("__pid").agg(
        F.max(F.when(F.col("__edge") % 2 == 1, row)).alias("first"),
        F.max(F.when(F.col("__edge") >= 2, row)).alias("last"),
    )
    in_order = Window.orderBy("__pid")
    beyond = ranges.select(
        F.col("__pid").alias("__of"), F.lag("last").over(in_order).alias("__prior"),
        F.lead("first").over(in_order).alias("__next"),
    )
    continued = (F.col("__edge") % 2 == 1) & F.col("__prior").isNotNull() & F.col("__prior.k").eqNullSafe(F.col(key))
    goes_on = (F.col("__edge") >= 2) & F.col("__next").isNotNull() & F.col("__next.k").eqNullSafe(F.col(key))
    return local.join(F.broadcast(beyond), F.col("__pid") == F.col("__of")).select(
        *df.columns,
        F.when(continued, F.col("__prior.v")).otherwise(F.col("__before")).alias("__before"),
        F.when(goes_on, F.col("__next.v")).otherwise(F.col("__after")).alias("__after"),
        (F.col("__starts") & ~continued).alias("__starts"),
    )


def changes_only(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
) -> DataFrame:
    """Keep each key's first row and every row whose ``value`` differs from
    the previous row's."""
    seen = _with_neighbours(df, key, order, value)
    return seen.where(F.col("__starts") | ~F.col(value).eqNullSafe(F.col("__before"))).select(*df.columns)


def centred_mean(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    name: str,
) -> DataFrame:
    """Mean of the non-NULL ``value`` over each row and its neighbours before
    and after it within its key (fewer at the ends); NULL when all are NULL."""
    seen = _with_neighbours(df, key, order, value)
    parts = [F.col(c) for c in (value, "__before", "__after")]
    total = sum((F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts), F.lit(0.0))
    count = sum((F.when(p.isNotNull(), 1).otherwise(0) for p in parts), F.lit(0))
    return seen.select(*df.columns, F.when(count > 0, total / count).alias(name))


def next_greater(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    name: str,
    *,
    block: int = 1024,
) -> DataFrame:
    """For each row, the first later value of its key that is strictly greater;
    a NULL value gets NULL and is never a candidate.

    Every step of the search looks only at arrays of at most ``block`` entries.
    """
    return _next_greater_blocked(df, key, order, value, name, block)


def _first(arr: Column, pred) -> Column:
    return F.try_element_at(F.filter(arr, pred), F.lit(1))


def _next_greater_blocked(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    name: str,
    block: int,
) -> DataFrame:
    """Next greater value without holding a key in one task.

    Positions come from :func:`keyed_prefix`.  Level-0 blocks hold ``block``
    consecutive rows; a level-l block holds ``block`` level-(l-1) blocks and
    is summarized by its maximum.  A row first searches the rest of its own
    level-0 block; if nothing there is greater, it searches the later
    siblings of its level-l block, level by level, for the first one whose
    maximum is greater, and then descends through that block's children to
    the row.  Every array searched has at most ``block`` entries and is found
    by an equi-join on (key, block id).
    """
    seq = keyed_prefix(df, [key], order, pos_name="__pos").withColumn("__i", F.col("__pos") - 1)
    seq = seq.checkpoint(eager=True)
    longest = seq.agg(F.max("__pos")).first()[0] or 0
    levels = 1
    while block ** levels < longest:
        levels += 1
    v = F.col(value)

    def block_id(level: int) -> Column:
        return F.floor(F.col("__i") / F.lit(block ** level)).cast("long")

    # rows of each level-0 block, and per level l >= 1 the maxima of the
    # level-(l-1) blocks inside each level-l block
    rows_in = (
        seq.where(v.isNotNull())
        .groupBy(F.col(key).alias("__k"), block_id(1).alias("__b"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("__i").alias("i"), v.alias("v")))).alias("__arr"))
    )
    children = {}
    for lv in range(1, levels):
        maxima = seq.where(v.isNotNull()).groupBy(key, block_id(lv).alias("__id")).agg(
            F.max(value).alias("__mx")
        )
        children[lv] = maxima.groupBy(
            F.col(key).alias("__k"), F.floor(F.col("__id") / F.lit(block)).cast("long").alias("__b")
        ).agg(F.sort_array(F.collect_list(F.struct(F.col("__id").alias("i"), F.col("__mx").alias("v")))).alias("__arr"))

    def search(rows: DataFrame, arrays: DataFrame, target: Column, pred) -> DataFrame:
        joined = rows.join(
            arrays, F.col(key).eqNullSafe(F.col("__k")) & (target == F.col("__b")), "left"
        )
        return joined.withColumn("__hit", _first(F.col("__arr"), pred)).drop("__k", "__b", "__arr")

    cols = list(df.columns)
    done = []
    pending = seq.where(v.isNotNull()).select(*cols, "__i")
    own = search(pending, rows_in, block_id(1),
                 lambda e: (e["i"] > F.col("__i")) & (e["v"] > v))
    own = own.checkpoint(eager=True)
    done.append(own.where(F.col("__hit").isNotNull()).select(*cols, F.col("__hit.v").alias(name)))
    pending = own.where(F.col("__hit").isNull()).select(*cols, "__i")
    def later_and_greater(mine: Column):
        # one-argument predicate: filter() would pass an index to a second one
        return lambda e: (e["i"] > mine) & (e["v"] > v)

    for lv in range(1, levels):
        mine = block_id(lv)
        found = search(pending, children[lv], F.floor(mine / F.lit(block)).cast("long"),
                       later_and_greater(mine))
        found = found.checkpoint(eager=True)
        hits = found.where(F.col("__hit").isNotNull()).withColumn("__at", F.col("__hit.i")).drop("__hit")
        for down in range(lv - 1, 0, -1):
            hits = search(hits, children[down], F.col("__at"), lambda e: e["v"] > v)
            hits = hits.withColumn("__at", F.col("__hit.i")).drop("__hit")
        hits = search(hits, rows_in, F.col("__at"), lambda e: e["v"] > v)
        done.append(hits.select(*cols, F.col("__hit.v").alias(name)))
        pending = found.where(F.col("__hit").isNull()).select(*cols, "__i")
    none = F.lit(None).cast(df.schema[value].dataType)
    done.append(pending.select(*cols, none.alias(name)))
    done.append(seq.where(v.isNull()).select(*cols, none.alias(name)))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def first_repeat(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    name: str,
) -> DataFrame:
    """Per key, the value whose second occurrence comes first, rows ordered by
    ``order`` then by the value itself; NULL when no value repeats.

    Tasks pass on at most two rows of a value before the shuffle, so a key or value
    with very many rows meets in one task only as a few rows of each other task.
    """
    by_value = Window.partitionBy(key, value).orderBy(order)
    twice = df.select(key, value, order, F.row_number().over(by_value).alias("__n")).where("__n <= 2")
    second = F.when(F.col("__n") == 2, F.struct(F.col(order).alias("t"), F.col(value).alias("v")))
    return twice.groupBy(key).agg(F.min(second).alias("__m")).select(key, F.col("__m.v").alias(name))


def rolling_mean_by_days(
    df: DataFrame, key: str, day: str, value: str, days: int, name: str
) -> DataFrame:
    """Every row with the mean of the non-NULL ``value`` over rows of its key
    dated within ``days`` calendar days ending on its own date.

    Sums and counts are taken per (key, day) and each day's totals are sent
    to the ``days`` dates whose window contains it, so no key's rows need to
    meet in one task; the result joins back on (key, day).
    """
    daily = df.groupBy(key, day).agg(
        F.sum(value).alias("__s"), F.count(value).alias("__c")
    )
    spread = daily.select(
        key,
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add(F.col(day), k))
        ).alias("__day"),
        "__s",
        "__c",
    )
    windows = spread.groupBy(F.col(key).alias("__wk"), "__day").agg(
        F.sum("__s").alias("__ws"), F.sum("__c").alias("__wc")
    )
    joined = df.join(
        windows,
        (F.col(key) == F.col("__wk")) & (F.col(day) == F.col("__day")),
        "left",
    )
    mean = F.when(F.col("__wc") > 0, F.col("__ws").cast("double") / F.col("__wc").cast("double"))
    return joined.select(*df.columns, mean.alias(name))


def quantiles_by_key(
    df: DataFrame, key: str, value: str, shares: Mapping[str, float], *, count: str = "rows"
) -> DataFrame:
    """Exact quantiles of the non-NULL ``value`` per ``key``, with NULL as a key of its own.

    ``shares`` maps column names to shares from 0 to 1.  With ``n`` values in order, a
    share ``p`` stands at position ``p * (n - 1)``; between two positions the result lies
    between their values in proportion.  ``count`` names the column with ``n``.

    Equal values are counted first.  Their running count comes from a sorted pass in
    which a key may span any number of tasks, so none has to hold all its values.
    """
    counted = (
        df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    )
    running = keyed_prefix(counted, [key], [F.col(value)], "__n", pos_name="__pos", sum_name="__upto")
    totals = running.groupBy(key).agg(F.sum("__n").alias(count))

    def at(share: float, step: int) -> Column:
        """The value ``step`` positions after the one at or before the share's place."""
        place = F.floor(F.lit(share) * (F.col(count) - 1)) + step
        return F.min(F.when(F.col("__upto") > place, F.col(value)))

    found = attach(running, totals, [key]).groupBy(key, count).agg(*[
        F.struct(at(share, 0).alias("a"), at(share, 1).alias("b")).alias(name)
        for name, share in shares.items()
    ])

    def between(name: str, share: float) -> Column:
        place = F.lit(share) * (F.col(count) - 1)
        low, high = F.col(f"{name}.a"), F.coalesce(f"{name}.b", f"{name}.a")
        return (low + (high - low) * (place - F.floor(place))).alias(name)

    return found.select(key, count, *[between(name, share) for name, share in shares.items()])
