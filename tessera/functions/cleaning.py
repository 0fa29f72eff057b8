"""Cleaning expressions used by the load profiles and the data-quality rules."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The e-mail shape the HR and CRM profiles check for.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; NULL stays NULL.

    ``^``/``$`` anchors in the pattern are replaced by ``\\A``/``\\z`` so that a
    trailing newline does not slip through the way ``$`` lets it.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return _col(c).rlike(f"\\A(?:{body})\\z")


def standardize_name(c: Column | str) -> Column:
    """Collapse white-space runs to one space, trim, and title-case each word.

    White space is the ASCII kind; a no-break space is part of the name it stands in.
    """
    return F.initcap(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def band(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a value by half-open bands: below ``bounds[0]`` gets ``labels[0]``,
    and so on; the last label covers the rest.  NULL gives NULL."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs exactly one more label than bounds")
    value = _col(c)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def rate_by_rules(
    amount: Column | str,
    rules: Sequence[tuple[Column, float]],
    default_rate: float,
) -> Column:
    """``amount * rate`` where the rate comes from the first matching rule."""
    value = _col(amount)
    rate = None
    for condition, r in rules:
        rate = (F.when(condition, F.lit(float(r))) if rate is None
                else rate.when(condition, F.lit(float(r))))
    rate = F.lit(float(default_rate)) if rate is None else rate.otherwise(
        F.lit(float(default_rate)))
    return value.cast("double") * rate


def strict_int(c: Column | str) -> Column:
    """Parse text holding an optional minus and digits (spaces around allowed)
    as an int; anything else, or an out-of-range number, gives NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def batch_stamp(run_time: dt.datetime) -> Column:
    """The batch id of a run: its time as ``yyyyMMdd_HHmmss``."""
    return F.lit(run_time.strftime("%Y%m%d_%H%M%S"))
