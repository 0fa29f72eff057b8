"""Physical-plan checks: jobs stay in the JVM, never form Cartesian products,
and the one-pass profiles scan their table once."""

import os

import pytest

from tessera.jobs import crm, hr
from tests.conftest import data_root
from tests.test_odd_rows import _cases

CASES = _cases()
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_python_rows_or_cartesian_products(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "CartesianProduct" not in plan
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


@pytest.mark.parametrize("job", [hr.employee_null_profile, hr.quality_rules_report,
                                 hr.salary_describe, hr.salary_overview])
def test_one_pass_profiles_scan_once(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert plan.count("FileScan") == 1, plan


def test_search_filter_reaches_the_scan(spark):
    plan = _plan(crm.customer_search(spark, os.path.join(data_root(), "sf0.001")))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "tier" in pushed and "registration_date" in pushed
    assert "phone" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_flagship_broadcasts_the_small_side(spark):
    plan = _plan(hr.above_dept_average(spark, os.path.join(data_root(), "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan



def test_bucketed_tables_join_without_shuffle(spark):
    from tessera.session import fresh_dir
    from tessera.sources.tables import write_bucketed

    tiny = os.path.join(data_root(), "sf0.001")
    orders = spark.read.parquet(f"{tiny}/shop_orders.parquet")
    lines = spark.read.parquet(f"{tiny}/order_items.parquet")
    write_bucketed(orders, "orders_by_id", ["order_id"], 8, path=fresh_dir(spark, "ob"))
    write_bucketed(lines, "lines_by_order", ["order_id"], 8, path=fresh_dir(spark, "lb"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("orders_by_id").join(spark.table("lines_by_order"), "order_id")
        plan = _plan(joined)
        assert joined.count() == orders.join(lines, "order_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan, plan
