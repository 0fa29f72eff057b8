"""Data-quality measures: NULL profiles, duplicates, named rules, imputation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import full_match


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row holding, per column, how many rows are SQL NULL there."""
    cols = list(columns or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def duplicate_values(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def quality_summary(df: DataFrame, key: str, critical: Sequence[str]) -> DataFrame:
    """Total rows, rows with a NULL in any critical column, and the number of
    key values (NULL included) held by more than one row.

    One shuffle on the key; the final step aggregates the per-key rows.
    """
    missing = F.lit(False)
    for c in critical:
        missing = missing | F.col(c).isNull()
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if(missing).alias("__missing")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum("__missing"), F.lit(0)).cast("long").alias("null_count"),
        F.count_if(F.col("__rows") > 1).alias("duplicate_count"),
    )


@dataclass(frozen=True)
class QualityRule:
    """A named check on one column: ``not_null``, ``regex`` or ``range``."""

    rule_name: str
    column: str
    rule_type: str
    pattern: str | None = None
    min_value: float | None = None
    max_value: float | None = None

    def violation(self):
        """Column that is true for a row breaking the rule (NULL breaks only
        ``not_null``)."""
        c = F.col(self.column)
        if self.rule_type == "not_null":
            return c.isNull()
        if self.rule_type == "regex":
            return c.isNotNull() & ~full_match(c, self.pattern or "")
        if self.rule_type == "range":
            inside = F.lit(True)
            if self.min_value is not None:
                inside = inside & (c >= F.lit(self.min_value))
            if self.max_value is not None:
                inside = inside & (c <= F.lit(self.max_value))
            return c.isNotNull() & ~inside
        raise ValueError(f"unknown rule type {self.rule_type!r}")


def evaluate_rules(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """``(rule_name, checked, violations)`` per rule, all rules in one scan."""
    if not rules:
        raise ValueError("no rules to evaluate")
    counts = df.agg(
        F.count(F.lit(1)).alias("__checked"),
        *[F.count_if(r.violation()).alias(f"__v{i}") for i, r in enumerate(rules)],
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.rule_name).alias("rule_name"),
                        F.col("__checked").alias("checked"),
                        F.col(f"__v{i}").alias("violations"),
                    )
                    for i, r in enumerate(rules)
                ]
            )
        )
    )


def with_column_mean(df: DataFrame, column: str, name: str) -> DataFrame:
    """Every row with the mean of the non-NULL values of ``column``.

    The mean is a one-row aggregate, so broadcasting it is always safe.
    """
    mean = df.agg(F.avg(column).alias(name))
    return df.crossJoin(F.broadcast(mean))


def impute_mean(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``: the column as a double, NULL replaced by its mean."""
    return (
        with_column_mean(df, column, "__mean")
        .withColumn(output, F.coalesce(F.col(column).cast("double"), F.col("__mean")))
        .drop("__mean")
    )


def fill_defaults(
    df: DataFrame,
    *,
    mean_columns: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
    dates: Mapping[str, tuple[dt.date, str]] | None = None,
) -> DataFrame:
    """Replace NULLs: by the column mean (the column becomes a double), by a
    constant, or by a date written in a given ``strftime`` format."""
    out = df
    for c in mean_columns:
        out = impute_mean(out, c, "__filled").withColumn(c, F.col("__filled")).drop("__filled")
    for c, v in (constants or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    for c, (day, fmt) in (dates or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(day.strftime(fmt))))
    return out
