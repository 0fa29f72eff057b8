"""Jobs that write: partitioned layouts, report tables and XML exports.

Each writes into a fresh folder under the shared work folder and returns
what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import reports
from tessera.plans.config import load_config
from tessera.plans.transform import transform
from tessera.session import fresh_dir, load_table
from tessera.sources.tables import write_files, write_grid, write_table
from tessera.sources.xml import export_xml, read_xml

DEFAULT_RUN_TIME = dt.datetime(2026, 12, 31, 23, 59, 59)


PARTITIONED_ORDERS_WRITE_SQL = "SELECT * FROM shop_orders"


def partitioned_orders_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders with one folder per order date, each file sorted by
    customer id, and read the folder back (order_date restored as a date)."""
    orders = load_table(spark, tables_dir, "shop_orders")
    out = fresh_dir(spark, "orders_by_date")
    write_files(orders, out, partition_by=["order_date"], cluster_by=["customer_id"])
    return spark.read.schema(orders.schema).parquet(out).select(*orders.columns)


def loaded_employees(spark: SparkSession, tables_dir: str, run_time: dt.datetime) -> DataFrame:
    """The employee rows the employee profile keeps, transformed as it loads them."""
    profile = load_config().profile("employee_profile")
    return transform(load_table(spark, tables_dir, "employee_feed"), profile.transform, run_time)


DEPT_SALARY_SUMMARY_SQL = """
SELECT department, count(*) AS employee_count, sum(salary)::DOUBLE / count(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       TIMESTAMP '2026-12-31 23:59:59' AS created_at
FROM employee_feed WHERE salary > 0 GROUP BY department
"""


def dept_salary_summary(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replace the department salary summary table and return it."""
    employees = loaded_employees(spark, tables_dir, run_time)
    report = reports.department_salary_summary(employees, run_time)
    write_table(report, "dept_salary_summary", "overwrite", path=fresh_dir(spark, "dept_salary_summary"))
    return spark.table("dept_salary_summary")


SALARY_BAND_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT CASE WHEN salary < 50000 THEN 'Low' WHEN salary < 80000 THEN 'Medium' ELSE 'High' END
           AS salary_band
  FROM employee_feed WHERE salary > 0),
c AS (SELECT salary_band, count(*) AS employee_count FROM b GROUP BY salary_band)
SELECT salary_band, employee_count,
       ((employee_count * 20000 + t.n) // (2 * t.n))::DOUBLE / 100 AS percentage
FROM c, (SELECT count(*) AS n FROM b) t
"""


def salary_band_distribution(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Replace the salary band distribution table and return it."""
    employees = loaded_employees(spark, tables_dir, run_time)
    report = reports.salary_band_distribution(employees)
    write_table(report, "salary_band_distribution", "overwrite",
                path=fresh_dir(spark, "salary_band_distribution"))
    return spark.table("salary_band_distribution")


EMPLOYEE_XML_SCHEMA = "id string, full_name string, email_address string, dept string, annual_salary int"

EMPLOYEE_XML_EXPORT_SQL = """
SELECT employee_id AS id, name AS full_name, email AS email_address, department AS dept,
       salary AS annual_salary
FROM employee_feed
"""


def employee_xml_export(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export employees per the employee XML profile; return the XML read back."""
    layout = load_config().xml_profiles["employee_xml"]
    path = fresh_dir(spark, "employee_xml")
    export_xml(load_table(spark, tables_dir, "employee_feed"), path, layout, run_time)
    return read_xml(spark, path, layout.record_element, EMPLOYEE_XML_SCHEMA)


PRODUCT_XML_SCHEMA = "id bigint, name string, product_category string, unit_price double"

PRODUCT_XML_EXPORT_SQL = """
SELECT product_id AS id, product_name AS name, category AS product_category, price AS unit_price
FROM product_catalog
"""


def product_xml_export(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export the product catalog per the product XML profile; return it read back."""
    layout = load_config().xml_profiles["product_xml"]
    path = fresh_dir(spark, "product_xml")
    export_xml(load_table(spark, tables_dir, "product_catalog"), path, layout, run_time)
    return read_xml(spark, path, layout.record_element, PRODUCT_XML_SCHEMA)


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as NULL, for comparing data that went through XML or CSV."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


ORDERS_TWO_WAY_LAYOUT_SQL = "SELECT * FROM shop_orders"


def orders_two_way_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write orders so that one customer and one day are both found in few files."""
    orders = load_table(spark, tables_dir, "shop_orders")
    table = f"orders_two_ways_{uuid.uuid4().hex[:8]}"
    write_grid(orders, table, "customer_id", "order_date", path=fresh_dir(spark, table))
    return spark.table(table).select(*orders.columns)
