"""Jobs over insurance policy versions: rolling premiums and version sequences.

A policy has a handful of versions, so per-policy windows keep each policy in
one task without risk; the data is shuffled once by policy id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.operators.analytics import group_total
from tessera.operators.sequences import (
    centred_mean,
    changes_only,
    first_repeat,
    next_greater,
    rolling_mean_by_days,
)
from tessera.operators.text import token_counts
from tessera.session import load_table


def _policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_history")


ROLLING_PREMIUM_ROWS_SQL = """
SELECT policy_id, policy_start_date, change_ts, premium_amount,
       avg(premium_amount) OVER (
         PARTITION BY policy_id
         ORDER BY policy_start_date, change_ts, premium_amount ASC NULLS FIRST
         ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS rolling_avg
FROM policy_history
"""


def rolling_premium_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred three-version moving average of premium per policy."""
    rows = _policies(spark, tables_dir).select(
        "policy_id", "policy_start_date", "change_ts", "premium_amount"
    )
    order = [F.col("policy_start_date"), F.col("change_ts"), F.col("premium_amount").asc_nulls_first()]
    return centred_mean(rows, "policy_id", order, "premium_amount", "rolling_avg")


ROLLING_PREMIUM_DAYS_SQL = """
SELECT policy_id, policy_start_date, premium_amount,
       avg(premium_amount) OVER (
         PARTITION BY policy_id ORDER BY policy_start_date
         RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS rolling_avg_2d
FROM policy_history
"""


def rolling_premium_days(spark: SparkSession, tables_dir: str, days: int = 2) -> DataFrame:
    """Moving average of premium per policy over ``days`` calendar days of
    start dates (the row's date and the days before it)."""
    rows = _policies(spark, tables_dir).select("policy_id", "policy_start_date", "premium_amount")
    return rolling_mean_by_days(
        rows, "policy_id", "policy_start_date", "premium_amount", days, "rolling_avg_2d"
    )


PREMIUM_TOTAL_BY_TYPE_SQL = """
SELECT policy_id, policy_type, premium_amount,
       (sum(premium_amount) OVER (PARTITION BY policy_type))::BIGINT AS type_total
FROM policy_history
"""


def premium_total_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every policy row with the total premium of its policy type.

    The per-type totals are aggregated map-side and broadcast back, instead
    of a window that would send each whole type to one task.
    """
    rows = _policies(spark, tables_dir).select("policy_id", "policy_type", "premium_amount")
    return group_total(rows, "policy_type", "premium_amount", "type_total")


POLICY_STATUS_CHANGES_SQL = """
SELECT policy_id, change_ts, policy_status FROM (
  SELECT policy_id, change_ts, policy_status,
         lag(policy_status) OVER (PARTITION BY policy_id
                                  ORDER BY change_ts, policy_status) AS prev
  FROM policy_history)
WHERE prev IS NULL OR prev <> policy_status
"""


def policy_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy, versions whose status differs from the previous version's."""
    rows = _policies(spark, tables_dir).select("policy_id", "change_ts", "policy_status")
    return changes_only(
        rows, "policy_id", [F.col("change_ts"), F.col("policy_status")], "policy_status"
    )


NEXT_HIGHER_PREMIUM_SQL = """
WITH p AS (
  SELECT policy_id, change_ts, premium_amount,
         row_number() OVER (PARTITION BY policy_id
                            ORDER BY change_ts, premium_amount ASC NULLS FIRST) AS pos
  FROM policy_history)
SELECT a.policy_id, a.change_ts, a.premium_amount,
       (SELECT b.premium_amount FROM p b
        WHERE b.policy_id = a.policy_id AND b.pos > a.pos
          AND b.premium_amount > a.premium_amount
        ORDER BY b.pos LIMIT 1) AS next_higher
FROM p a
"""


def next_higher_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each version, the first later premium of the policy that is higher."""
    rows = _policies(spark, tables_dir).select("policy_id", "change_ts", "premium_amount")
    return next_greater(
        rows,
        "policy_id",
        [F.col("change_ts"), F.col("premium_amount").asc_nulls_first()],
        "premium_amount",
        "next_higher",
    )


FIRST_REPEATED_STATUS_SQL = """
WITH p AS (
  SELECT policy_id, policy_status, change_ts,
         row_number() OVER (PARTITION BY policy_id, policy_status ORDER BY change_ts) AS occ
  FROM policy_history),
s AS (
  SELECT policy_id,
         (min({'t': change_ts, 's': policy_status}) FILTER (WHERE occ = 2)).s AS first_repeat
  FROM p GROUP BY policy_id)
SELECT policy_id, first_repeat FROM s
"""


def first_repeated_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per policy, the status whose second occurrence comes first in time."""
    rows = _policies(spark, tables_dir).select("policy_id", "change_ts", "policy_status")
    return first_repeat(rows, "policy_id", "change_ts", "policy_status", "first_repeat")


CLAIM_WORD_FREQUENCY_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(claim_description, '[^\s\v\x{85}\p{Z}]+')) AS word
  FROM policy_history)
GROUP BY word
"""


def claim_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word over all claim texts."""
    return token_counts(_policies(spark, tables_dir), words("claim_description"), "word")


POLICIES_IN_FORCE_DAILY_SQL = """
WITH latest AS (SELECT policy_id, policy_start_date AS s, max(change_ts) AS ts
                FROM policy_history GROUP BY 1, 2),
n AS (SELECT *, lead(s) OVER (PARTITION BY policy_id ORDER BY s) AS following FROM latest),
v AS (SELECT p.policy_id, p.policy_type, n.s,
             least(p.policy_end_date, coalesce(n.following - 1, p.policy_end_date)) AS e
      FROM policy_history p
      JOIN n ON p.policy_id = n.policy_id AND p.policy_start_date = n.s AND p.change_ts = n.ts
      WHERE p.policy_status = 'active'),
d AS (SELECT policy_id, policy_type, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day
      FROM v WHERE s <= e)
SELECT day, policy_type, count(DISTINCT policy_id) AS policies FROM d GROUP BY day, policy_type
"""


def policies_in_force_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of active policies on each day, per policy type.

    A version applies until it ends or the policy's next one starts; of versions
    with the same start, the latest changed apply.  Only the days on which a policy
    comes into or goes out of force are summed, not every day of every policy.
    """
    later = (
        Window.partitionBy("policy_id")
        .orderBy(F.unix_date("policy_start_date").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    same_start = Window.partitionBy("policy_id", "policy_start_date")
    spans = (
        _policies(spark, tables_dir)
        .select("policy_id", "policy_type", "policy_status", "policy_start_date",
                "policy_end_date", "change_ts")
        .withColumn("following", F.min("policy_start_date").over(later))
        .withColumn("latest", F.max("change_ts").over(same_start))
        .where("change_ts = latest AND policy_status = 'active'")
        .groupBy("policy_id", "policy_type", F.col("policy_start_date").alias("first"))
        .agg(F.max(F.least("policy_end_date", F.date_sub("following", 1))).alias("last"))
        .where("first <= last")
    )
    changes = (
        spans.select("policy_type", F.explode(F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")),
        )).alias("c"))
        .groupBy("policy_type", "c.day")
        .agg(F.sum("c.change").alias("change"))
    )
    # At most one row a day and type is left.
    by_day = Window.partitionBy("policy_type").orderBy("day")
    return (
        changes.withColumn("policies", F.sum("change").over(by_day))
        .withColumn("until", F.date_sub(F.lead("day").over(by_day), 1))
        .where("policies > 0")
        .select(F.explode(F.sequence("day", "until")).alias("day"), "policy_type", "policies")
    )
