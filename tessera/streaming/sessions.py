"""User sessions from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.orders import keep_whole_table

#: Events of a user at most this far apart belong to one session.
GAP = "30 minutes"


def start_sessions(
    events: DataFrame, table: str, folder: str, *, gap: str = GAP, once: bool = True
) -> StreamingQuery:
    """Group the stream ``events`` into sessions and keep them in ``table``.

    A session is a row with ``user_id``, ``session_start``, ``session_end`` (its first and
    last event), ``events`` and ``purchases``.  Events without user or time are left out,
    and copies equal in all columns count once.

    No event comes too late: sessions stay in the query's state, and one that falls
    between two of them joins them.  The state is spread over the executors by user.
    """
    seen = events.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
    sessions = (
        seen.groupBy("user_id", F.session_window("ts", gap))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
             F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
        .drop("session_window")
    )
    return keep_whole_table(sessions, table, folder, once=once)
