"""Jobs that keep warehouse tables, and reports next to them, against their SQL."""

import datetime as dt
import uuid

import pytest

from tessera.jobs import crm, landing, loads, orders, policies, staff, warehouse
from tessera.plans.maintenance import replace_days
from tessera.session import fresh_dir, load_table
from tessera.sources import tables
from tessera.sources.tables import write_table
from tessera.streaming.orders import start_hourly_orders, start_line_matches
from tessera.streaming.sessions import start_sessions
from tests.compare import assert_same

CASES = [
    (warehouse.order_fact_load, warehouse.ORDER_FACT_LOAD_SQL),
    (warehouse.employee_history_dimension, warehouse.EMPLOYEE_HISTORY_DIMENSION_SQL),
    (warehouse.orders_period_reload, warehouse.ORDERS_PERIOD_RELOAD_SQL),
    (warehouse.hourly_orders_stream, warehouse.HOURLY_ORDERS_STREAM_SQL),
    (warehouse.order_lines_stream_match, warehouse.ORDER_LINES_STREAM_MATCH_SQL),
    (warehouse.user_sessions_stream, warehouse.USER_SESSIONS_STREAM_SQL),
    (loads.orders_two_way_layout, loads.ORDERS_TWO_WAY_LAYOUT_SQL),
    (crm.customer_master_merge, crm.CUSTOMER_MASTER_MERGE_SQL),
    (crm.contact_typo_matches, crm.CONTACT_TYPO_MATCHES_SQL),
    (orders.order_customer_snapshot, orders.ORDER_CUSTOMER_SNAPSHOT_SQL),
    (orders.customer_retention_cohorts, orders.CUSTOMER_RETENTION_COHORTS_SQL),
    (orders.monthly_sales_cube, orders.MONTHLY_SALES_CUBE_SQL),
    (orders.category_price_quartiles, orders.CATEGORY_PRICE_QUARTILES_SQL),
    (crm.customer_identity_groups, crm.CUSTOMER_IDENTITY_GROUPS_SQL),
    (landing.late_landing_report, landing.LATE_LANDING_REPORT_SQL),
    (orders.product_companions, orders.PRODUCT_COMPANIONS_SQL),
    (orders.order_line_expressions, orders.ORDER_LINE_EXPRESSIONS_SQL),
    (orders.product_catalog_describe, orders.PRODUCT_CATALOG_DESCRIBE_SQL),
    (policies.policies_in_force_daily, policies.POLICIES_IN_FORCE_DAILY_SQL),
    (staff.staff_directory_describe, staff.STAFF_DIRECTORY_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_order_lines_are_in_one_table_after_repeated_loads(spark, sf_tiny):
    tables = [load_table(spark, sf_tiny, t) for t in ("shop_orders", "order_items", "product_catalog")]
    folder, run = fresh_dir(spark, "facts"), uuid.uuid4().hex[:8]
    for _ in range(2):
        warehouse.load_order_facts(*tables, f"facts_{run}", f"rest_{run}", folder)
    facts, rest = spark.table(f"facts_{run}"), spark.table(f"rest_{run}")
    ids = [r[0] for t in (facts, rest) for r in t.select("order_item_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in tables[1].select("order_item_id").distinct().collect())
    assert {r[0] for r in rest.select("reason").distinct().collect()} <= {
        "unknown order", "unknown product", "no quantity", "no price"}


def test_tasks_that_write_order_facts_follow_the_input(spark, monkeypatch):
    stored = fresh_dir(spark, "shop")
    day = dt.date(2026, 1, 1)
    spark.range(100_000).selectExpr(
        "id AS order_id", f"DATE '{day}' AS order_date", "uuid() AS customer_id", "'complete' AS order_status"
    ).write.parquet(f"{stored}/orders")
    spark.range(200_000).selectExpr(
        "id AS order_item_id", "id div 2 AS order_id", "id % 5 AS product_id", "1 AS quantity", "rand() AS unit_price"
    ).write.parquet(f"{stored}/lines")
    products = spark.range(5).selectExpr("id AS product_id", "'toys' AS category")
    counts = []

    def counted(rows, count=tables.layout_partitions):
        counts.append(count(rows))
        return counts[-1]

    monkeypatch.setattr(tables, "layout_partitions", counted)
    run = uuid.uuid4().hex[:8]
    warehouse.load_order_facts(
        spark.read.parquet(f"{stored}/orders"), spark.read.parquet(f"{stored}/lines"), products,
        f"facts_{run}", f"rest_{run}", fresh_dir(spark, "facts"))
    assert counts == [spark.sparkContext.defaultParallelism]
    assert spark.table(f"facts_{run}").count() == 200_000


def test_history_is_the_same_for_drops_in_any_order(spark, sf_tiny):
    feed = load_table(spark, sf_tiny, "employee_feed")
    folder, run = fresh_dir(spark, "history"), uuid.uuid4().hex[:8]
    late_first = [feed.where("hash(landed_at, salary) % 3 = 1"), feed.where("landed_at >= '2026-01-01'"), feed]
    for drop in late_first:
        warehouse.load_employee_history(drop, f"seen_{run}", f"history_{run}", folder)
    assert_same(spark.table(f"history_{run}"), warehouse.EMPLOYEE_HISTORY_DIMENSION_SQL, sf_tiny)


def test_replaced_period_empties_its_other_days_only(spark):
    table = f"days_{uuid.uuid4().hex[:8]}"
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    old = spark.createDataFrame([(1, d) for d in days], "n int, day date")
    write_table(old, table, path=fresh_dir(spark, table), partition_by=["day"])
    new = spark.createDataFrame([(2, days[2])], "n int, day date")
    for _ in range(2):
        replace_days(new, table, "day", days[1], days[3])
        rows = sorted(tuple(r) for r in spark.table(table).collect())
        assert rows == [(1, days[0]), (1, days[4]), (2, days[2])]
    with pytest.raises(ValueError):
        replace_days(old, table, "day", days[1], days[3])
    assert spark.table(table).count() == 3


def test_hourly_counts_resume_and_count_replays_once(spark, sf_tiny):
    orders_table = load_table(spark, sf_tiny, "shop_orders")
    folder, table = fresh_dir(spark, "hourly"), f"hourly_{uuid.uuid4().hex[:8]}"
    source = f"{folder}/messages"
    for part in (orders_table.where("order_id % 3 = 0"), orders_table):
        part.write.mode("append").parquet(source)
        start_hourly_orders(spark, source, orders_table.schema, table, folder).awaitTermination()
    assert_same(spark.table(table), warehouse.HOURLY_ORDERS_STREAM_SQL, sf_tiny)


def test_unknown_column_fails_at_once(spark, sf_tiny):
    with pytest.raises(Exception, match="no_such_column"):
        orders.order_line_expressions(spark, sf_tiny, ["no_such_column + 1"])


def test_lines_and_orders_match_in_any_order_and_after_a_stop(spark, sf_tiny):
    tables = {t: load_table(spark, sf_tiny, t) for t in ("shop_orders", "order_items")}
    folder, table = fresh_dir(spark, "matches"), f"matches_{uuid.uuid4().hex[:8]}"
    # Lines first, then some orders with copies of lines, then all again.
    parts = [("order_items", "order_id % 2 = 0"), ("shop_orders", "order_id % 3 = 0"),
             ("order_items", "true"), ("shop_orders", "true")]
    for name, rows in tables.items():
        rows.limit(0).write.parquet(f"{folder}/{name}")
    for name, part in parts:
        tables[name].where(part).write.mode("append").parquet(f"{folder}/{name}")
        streams = [spark.readStream.schema(rows.schema).parquet(f"{folder}/{t}") for t, rows in tables.items()]
        start_line_matches(*streams, table, f"{folder}/out").awaitTermination()
    assert_same(spark.table(table), warehouse.ORDER_LINES_STREAM_MATCH_SQL, sf_tiny)


def test_late_events_join_sessions(spark):
    def at(minutes: float) -> dt.datetime:
        return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)

    shape = "event_id long, ts timestamp_ntz, user_id long, event_type string"
    folder, table = fresh_dir(spark, "sessions"), f"sessions_{uuid.uuid4().hex[:8]}"
    drops = [
        [(1, at(0), 1, "view"), (2, at(60), 1, "purchase"), (3, at(0), 2, "view"), (4, None, 1, "view")],
        # Exactly half an hour from both sides, a copy, and one just too late for user 2.
        [(5, at(30), 1, "view"), (2, at(60), 1, "purchase"), (6, at(30.001), 2, "purchase"), (7, at(5), None, "view")],
    ]
    for drop in drops:
        spark.createDataFrame(drop, shape).write.mode("append").parquet(f"{folder}/events")
        events = spark.readStream.schema(shape).parquet(f"{folder}/events")
        start_sessions(events, table, f"{folder}/out").awaitTermination()
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [
        (1, at(0), at(60), 3, 1), (2, at(0), at(0), 1, 0), (2, at(30.001), at(30.001), 1, 1)]
