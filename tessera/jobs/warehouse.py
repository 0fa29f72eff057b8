"""Loads that keep warehouse tables: order facts, employee history, order periods
and running order counts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import small_dimension
from tessera.plans.maintenance import replace_days
from tessera.session import fresh_dir, load_table
from tessera.sources.tables import write_table
from tessera.streaming.orders import start_hourly_orders, start_line_matches
from tessera.streaming.sessions import start_sessions

ORDER_FACT_LOAD_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, order_status FROM shop_orders)
SELECT DISTINCT i.order_item_id, i.order_id, o.order_date, o.customer_id, o.order_status,
       i.product_id, p.category, i.quantity, i.unit_price, i.quantity * i.unit_price AS revenue
FROM order_items i JOIN o USING (order_id) JOIN product_catalog p USING (product_id)
WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
"""


def load_order_facts(
    orders: DataFrame, lines: DataFrame, products: DataFrame, facts: str, quarantine: str, folder: str
) -> None:
    """Write usable order lines to table ``facts``, by order date, and all others to
    table ``quarantine`` with the reason.

    Repeated orders and lines count once.  Both tables are replaced from one
    stored result, so a line is in exactly one of them and a repeated run changes
    nothing.
    """
    headers = orders.dropDuplicates(["order_id"]).select(
        "order_id", "order_date", "customer_id", "order_status", F.lit(True).alias("ordered")
    )
    catalog = products.select("product_id", "category", F.lit(True).alias("listed"))
    # Files tell how large the joined rows are, which sets the number of tasks that write them.
    stored = fresh_dir(lines.sparkSession, "judged_lines")
    (
        lines.repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .join(headers, "order_id", "left")
        .join(small_dimension(catalog), "product_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("ordered").isNull(), "unknown order")
            .when(F.col("listed").isNull(), "unknown product")
            .when(F.col("quantity").isNull(), "no quantity")
            .when(F.col("unit_price").isNull(), "no price"),
        )
        .write.parquet(stored)
    )
    judged = lines.sparkSession.read.parquet(stored)
    usable = judged.where("reason IS NULL").select(
        "order_item_id", "order_id", "order_date", "customer_id", "order_status", "product_id",
        "category", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    write_table(usable, facts, path=f"{folder}/facts", partition_by=["order_date"])
    unusable = judged.where("reason IS NOT NULL").select(*lines.columns, "reason")
    write_table(unusable, quarantine, path=f"{folder}/quarantine")


def order_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the order-line fact table and return it."""
    load_order_facts(
        *[load_table(spark, tables_dir, t) for t in ("shop_orders", "order_items", "product_catalog")],
        "order_facts", "order_facts_quarantine", fresh_dir(spark, "order_facts"),
    )
    return spark.table("order_facts").select(
        "order_item_id", "order_id", "order_date", "customer_id", "order_status", "product_id",
        "category", "quantity", "unit_price", "revenue",
    )


EMPLOYEE_HISTORY_DIMENSION_SQL = """
WITH r AS (
  SELECT employee_id, landed_at, salary, department,
         row_number() OVER (PARTITION BY employee_id, landed_at
                            ORDER BY salary DESC NULLS LAST, department DESC NULLS LAST) AS n
  FROM employee_feed WHERE employee_id IS NOT NULL),
c AS (SELECT *, lag(landed_at) OVER w IS NULL
               OR lag(salary) OVER w IS DISTINCT FROM salary
               OR lag(department) OVER w IS DISTINCT FROM department AS starts
      FROM r WHERE n = 1 WINDOW w AS (PARTITION BY employee_id ORDER BY landed_at))
SELECT employee_id, department, salary, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY employee_id ORDER BY landed_at) AS valid_to
FROM c WHERE starts
"""


def load_employee_history(drop: DataFrame, observations: str, history: str, folder: str) -> None:
    """Take a further ``drop`` of employee rows into table ``history``.

    Spans alone can't take in a late row, as they no longer tell which later rows
    confirmed a value.  Table ``observations`` therefore keeps what was seen at each
    landing time, and the spans are derived from it anew.  A drop that is loaded
    again, or after later ones, leads to the same spans.
    """
    seen = drop.where("employee_id IS NOT NULL").select(
        "employee_id", "landed_at", "salary", "department"
    )
    write_table(seen.distinct(), observations, "append", path=f"{folder}/observations")
    # One row an employee and landing time, which bounds the windows below.
    states = (
        drop.sparkSession.table(observations)
        .groupBy("employee_id", "landed_at")
        .agg(F.max(F.struct("salary", "department")).alias("state"))
    )
    in_time = Window.partitionBy("employee_id").orderBy("landed_at")
    spans = (
        states.withColumn("before", F.lag("state").over(in_time))
        .where("before IS NULL OR NOT before <=> state")
        .select("employee_id", "state.department", "state.salary",
                F.col("landed_at").alias("valid_from"),
                F.lead("landed_at").over(in_time).alias("valid_to"))
    )
    write_table(spans, history, path=f"{folder}/history")


def employee_history_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's department and salary over time, as dated spans."""
    run = uuid.uuid4().hex[:8]
    load_employee_history(
        load_table(spark, tables_dir, "employee_feed"),
        f"employee_observations_{run}", f"employee_history_{run}", fresh_dir(spark, "employee_history"),
    )
    return spark.table(f"employee_history_{run}")


ORDERS_PERIOD_RELOAD_SQL = """
SELECT DISTINCT * FROM shop_orders WHERE order_date BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
UNION ALL
SELECT * FROM shop_orders WHERE order_date NOT BETWEEN DATE '2026-07-01' AND DATE '2026-12-31'
"""


def orders_period_reload(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2026, 7, 1),
    last: dt.date = dt.date(2026, 12, 31),
) -> DataFrame:
    """Load orders by date, then load one period anew with each order once."""
    orders = load_table(spark, tables_dir, "shop_orders")
    table = f"orders_by_day_{uuid.uuid4().hex[:8]}"
    write_table(orders, table, path=fresh_dir(spark, table), partition_by=["order_date"])
    period = orders.where(F.col("order_date").between(first, last)).dropDuplicates(["order_id"])
    replace_days(period, table, "order_date", first, last)
    return spark.table(table).select(*orders.columns)


HOURLY_ORDERS_STREAM_SQL = """
SELECT date_trunc('hour', order_ts) AS hour, channel, count(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1, 2
"""


def hourly_orders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour and channel, counted from the order messages as a stream."""
    schema = load_table(spark, tables_dir, "shop_orders").schema
    folder = fresh_dir(spark, "hourly_orders")
    table = f"hourly_orders_{uuid.uuid4().hex[:8]}"
    # A pattern, as the table may be a single file and streams otherwise take folders only.
    messages = f"{tables_dir.rstrip('/')}/{{shop_orders}}.parquet"
    start_hourly_orders(spark, messages, schema, table, folder).awaitTermination()
    return spark.table(table)


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table as a stream of files."""
    schema = load_table(spark, tables_dir, name).schema
    # A pattern, as the table may be a single file and streams otherwise take folders only.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{{{name}}}.parquet")


ORDER_LINES_STREAM_MATCH_SQL = """
SELECT DISTINCT order_item_id, order_id, order_date, customer_id, order_status, product_id, quantity, unit_price
FROM order_items JOIN (SELECT DISTINCT order_id, order_date, customer_id, order_status FROM shop_orders)
USING (order_id)
"""


def order_lines_stream_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their orders, matched as both arrive as streams."""
    table = f"matched_lines_{uuid.uuid4().hex[:8]}"
    start_line_matches(
        _table_stream(spark, tables_dir, "shop_orders"), _table_stream(spark, tables_dir, "order_items"),
        table, fresh_dir(spark, table),
    ).awaitTermination()
    return spark.table(table)


USER_SESSIONS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)
        AS starts FROM e),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, n
"""


def user_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, grouped from the event stream."""
    table = f"user_sessions_{uuid.uuid4().hex[:8]}"
    start_sessions(
        _table_stream(spark, tables_dir, "events"), table, fresh_dir(spark, table)
    ).awaitTermination()
    return spark.table(table)
