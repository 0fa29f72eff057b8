"""Jobs over the event stream table: pair and span searches per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sequences
from tessera.session import load_table

TARGET = 100


def _amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = load_table(spark, tables_dir, "events")
    return events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull()).select(
        "user_id", "ts", "event_id", "value", F.floor("value").cast("long").alias("amount")
    )


PAIR_WITH_TARGET_SUM_SQL = """
WITH e AS (
  SELECT user_id, event_id, floor(value)::BIGINT AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, value) AS pos
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
p AS (
  SELECT j.user_id, j.pos AS jp, i.pos AS ip, i.event_id AS first_event_id, i.a AS first_amount,
         j.event_id AS second_event_id, j.a AS second_amount,
         row_number() OVER (PARTITION BY j.user_id ORDER BY j.pos, i.pos DESC) AS r
  FROM e j JOIN e i ON i.user_id = j.user_id AND i.pos < j.pos AND i.a + j.a = 100)
SELECT user_id, first_event_id, first_amount, second_event_id, second_amount
FROM p WHERE r = 1
"""


def pair_with_target_sum(spark: SparkSession, tables_dir: str, target: int = TARGET) -> DataFrame:
    """Per user, the first pair of events (by time, id, value; a missing time
    sorts first) whose whole amounts add up to ``target``."""
    return sequences.first_pair_with_sum(
        _amounts(spark, tables_dir), "user_id", ["ts", "event_id", "value"], "amount",
        "event_id", target,
    )


LONGEST_SPAN_WITH_SUM_SQL = """
WITH e AS (
  SELECT user_id, floor(value)::BIGINT AS a,
         row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id, value) AS pos
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
s AS (
  SELECT user_id, pos, sum(a) OVER (PARTITION BY user_id ORDER BY pos) AS s FROM e
  UNION ALL SELECT DISTINCT user_id, 0, 0 FROM e),
spans AS (
  SELECT j.user_id, max(j.pos - i.pos) AS len
  FROM s j JOIN s i ON i.user_id = j.user_id AND i.pos < j.pos AND j.s - i.s = 100
  GROUP BY j.user_id)
SELECT u.user_id, coalesce(spans.len, 0)::BIGINT AS longest_len
FROM (SELECT DISTINCT user_id FROM e) u LEFT JOIN spans USING (user_id)
"""


def longest_span_with_sum(spark: SparkSession, tables_dir: str, target: int = TARGET) -> DataFrame:
    """Per user, the longest run of consecutive events whose whole amounts sum
    to ``target``; 0 when there is none."""
    return sequences.longest_span_with_sum(
        _amounts(spark, tables_dir),
        "user_id",
        [F.col("ts"), F.col("event_id"), F.col("value")],
        "amount",
        target,
    )

