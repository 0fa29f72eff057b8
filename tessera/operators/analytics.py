"""Group statistics and per-row comparisons against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tessera.operators.joins import attach
from tessera.operators.ordering import number_rows


def above_group_average(
    df: DataFrame,
    group: str,
    value: str,
    *,
    avg_name: str = "group_avg",
    null_group_matches: bool = True,
) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of their group.

    The mean of the non-NULL values is computed per group and joined back.
    With ``null_group_matches`` the NULL group is a group of its own (the
    window form of the query); without it rows with a NULL group never
    qualify (the join form).
    """
    means = df.groupBy(group).agg(F.avg(value).alias(avg_name))
    if not null_group_matches:
        means = means.where(F.col(group).isNotNull())
    joined = attach(df, means, [group], null_safe=null_group_matches)
    return joined.where(F.col(value) > F.col(avg_name))


def share_above_average(
    df: DataFrame,
    group: str,
    value: str,
    *,
    decimals: int = 2,
) -> DataFrame:
    """Per group: rows, rows above the group mean, and that share in percent
    rounded half up to ``decimals`` places."""
    means = df.groupBy(group).agg(F.avg(value).alias("__mean"))
    joined = attach(df, means, [group])
    counts = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(value) > F.col("__mean")).alias("above"),
    )
    return counts.withColumn("pct", percent("above", "total", decimals))


def percent(part: str, whole: str, decimals: int | None = None) -> Column:
    """``part * 100 / whole`` for two count columns, as a double; rounded half
    up when ``decimals`` is given, using exact integer arithmetic."""
    if decimals is None:
        return (F.col(part) * 100).cast("double") / F.col(whole).cast("double")
    scale = 10 ** decimals
    rounded = F.expr(
        f"(`{part}` * {100 * scale * 2} + `{whole}`) div (2 * `{whole}`)"
    )
    return rounded.cast("double") / F.lit(float(scale))


def group_extremes(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rows holding their group's largest or smallest non-NULL value, ties
    kept, with ``is_max`` and ``is_min`` flags."""
    bounds = df.groupBy(group).agg(
        F.max(value).alias("__hi"), F.min(value).alias("__lo")
    )
    joined = attach(df, bounds, [group])
    return (
        joined.where((F.col(value) == F.col("__hi")) | (F.col(value) == F.col("__lo")))
        .withColumn("is_max", F.col(value) == F.col("__hi"))
        .withColumn("is_min", F.col(value) == F.col("__lo"))
        .drop("__hi", "__lo")
    )


def group_total(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Every row with the sum of ``value`` over its group."""
    totals = df.groupBy(group).agg(F.sum(value).alias(name))
    return attach(df, totals, [group])


def value_distribution(
    df: DataFrame,
    column: str,
    *,
    decimals: int | None = None,
    count_name: str = "count",
    pct_name: str = "percentage",
    rank_name: str | None = None,
) -> DataFrame:
    """Rows per value of ``column`` and each value's percentage of all rows.

    With ``rank_name`` the values are also ranked: 1 for the largest count,
    ties by value ascending with NULL first.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name).alias("__all"))
    with_total = counts.crossJoin(F.broadcast(total))  # one-row side
    out = with_total.withColumn(
        pct_name, percent(count_name, "__all", decimals)
    ).drop("__all")
    if rank_name:
        out = number_rows(
            out,
            [F.col(count_name).desc(), F.col(column).asc_nulls_first()],
            name=rank_name,
        ).withColumn(rank_name, F.col(rank_name).cast("int"))
    return out


def _describe_fractions(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    stats = {"count": F.count(v).cast("double"), "mean": F.avg(v), "stddev": F.stddev_samp(v),
             "min": F.min(v), "max": F.max(v)}
    row = df.agg(*[value.alias(name) for name, value in stats.items()])
    pairs = [F.struct(F.lit(name).alias("summary"), F.col(name).alias(column)) for name in stats]
    return row.select(F.inline(F.array(*pairs)))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """count, mean, stddev (sample), min and max of a numeric column as
    ``(summary, <column>)`` rows of doubles, computed in one pass.

    The variance comes from exact integer sums when the column is integral,
    so it does not depend on how rows are split across tasks.
    """
    v = F.col(column)
    if not isinstance(df.schema[column].dataType, IntegralType):
        return _describe_fractions(df, column)
    exact = v.cast("decimal(38,0)")
    stats = df.agg(
        F.count(v).alias("n"),
        F.sum(exact).alias("s"),
        F.sum(exact * exact).alias("ss"),
        F.min(v).cast("double").alias("lo"),
        F.max(v).cast("double").alias("hi"),
    )
    n = F.col("n")
    mean = F.when(n > 0, F.col("s").cast("double") / n.cast("double"))
    var = F.when(
        n > 1,
        (n.cast("decimal(38,0)") * F.col("ss") - F.col("s") * F.col("s")).cast("double")
        / (n * (n - 1)).cast("double"),
    )
    rows = [
        ("count", n.cast("double")),
        ("mean", mean),
        ("stddev", F.sqrt(var)),
        ("min", F.col("lo")),
        ("max", F.col("hi")),
    ]
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("summary"), v.cast("double").alias(column))
                    for k, v in rows
                ]
            )
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, max, mean, min and stddev (sample) of several columns, one row each
    in this order, computed in one pass.

    Numbers give doubles.  Text gives text: its count in digits, its first and last
    value by code point, and no mean or deviation.  NULLs are left out per column.
    """

    def statistics(column: str) -> dict[str, Column]:
        value = F.col(column)
        if isinstance(df.schema[column].dataType, StringType):
            none = F.lit(None).cast("string")
            return {"count": F.count(value).cast("string"), "max": F.max(value), "mean": none,
                    "min": F.min(value), "stddev": none}
        value = value.cast("double")
        return {"count": F.count(value).cast("double"), "max": F.max(value), "mean": F.avg(value),
                "min": F.min(value), "stddev": F.stddev_samp(value)}

    found = {column: statistics(column) for column in columns}
    names = ["count", "max", "mean", "min", "stddev"]
    row = df.agg(*[F.struct(*[found[c][name].alias(c) for c in columns]).alias(name)
                   for name in names])
    lines = [F.struct(F.lit(name).alias("summary"), *[F.col(name)[c].alias(c) for c in columns])
             for name in names]
    return row.select(F.inline(F.array(*lines)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps
    its own best ``k`` and only those meet in the final step.
    """
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so one ordered window over them is bounded.
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
