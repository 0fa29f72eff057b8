"""Jobs over the HR employee feed: salary analytics, ranking, quality, imputation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import EMAIL_PATTERN, rate_by_rules
from tessera.operators.analytics import (
    above_group_average,
    describe_column,
    group_extremes,
    share_above_average as share_above,
)
from tessera.operators.ordering import number_rows
from tessera.operators.quality import (
    QualityRule,
    evaluate_rules,
    fill_defaults,
    impute_mean,
    null_profile,
    quality_summary,
)
from tessera.session import load_table

EMPLOYEES = "employee_feed"

# The employee profile's quality rules.
EMPLOYEE_RULES = (
    QualityRule("no_null_employee_id", "employee_id", "not_null"),
    QualityRule("valid_email_format", "email", "regex", pattern=EMAIL_PATTERN),
    QualityRule("salary_range", "salary", "range", min_value=30000, max_value=200000),
)

DEFAULT_RUN_DATE = dt.date(2026, 12, 31)

# Field mapping of the managed employee load: (source, type, target, type).
EMPLOYEE_FIELD_MAPPING = (
    ("employee_id", "string", "employee_id", "string"),
    ("name", "string", "full_name", "string"),
    ("email", "string", "email_address", "string"),
    ("department", "string", "dept", "string"),
    ("salary", "int", "annual_salary", "int"),
)


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, EMPLOYEES)


ABOVE_DEPT_AVERAGE_SQL = """
WITH m AS (
  SELECT department, sum(salary)::DOUBLE / count(salary) AS dept_avg
  FROM employee_feed GROUP BY department)
SELECT e.employee_id, e.name, e.department, e.salary, m.dept_avg
FROM employee_feed e JOIN m ON e.department IS NOT DISTINCT FROM m.department
WHERE e.salary > m.dept_avg
"""


def above_dept_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees paid strictly above their department's mean salary; the NULL
    department is a department of its own."""
    rows = _employees(spark, tables_dir).select("employee_id", "name", "department", "salary")
    return above_group_average(rows, "department", "salary", avg_name="dept_avg")


ABOVE_DEPT_AVERAGE_JOIN_SQL = """
WITH m AS (
  SELECT department, sum(salary)::DOUBLE / count(salary) AS dept_avg
  FROM employee_feed WHERE department IS NOT NULL GROUP BY department)
SELECT e.employee_id, e.name, e.department, e.salary, m.dept_avg
FROM employee_feed e JOIN m ON e.department = m.department
WHERE e.salary > m.dept_avg
"""


def above_dept_average_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The above-average employees as a join to department means, where a NULL
    department matches nothing."""
    rows = _employees(spark, tables_dir).select("employee_id", "name", "department", "salary")
    return above_group_average(
        rows, "department", "salary", avg_name="dept_avg", null_group_matches=False
    )


# The same question in SQL text over a temporary view, in the two forms
# analysts write: a common table expression joined back, and a correlated
# scalar subquery.  Catalyst turns both into an aggregate plus a join; a NULL
# department matches nothing in either.
ABOVE_AVERAGE_CTE_TEXT = """
WITH dept_avg AS (
  SELECT department, AVG(salary) AS dept_avg FROM {view} GROUP BY department)
SELECT e.employee_id, e.name, e.department, e.salary, d.dept_avg
FROM {view} e JOIN dept_avg d ON e.department = d.department
WHERE e.salary > d.dept_avg
"""

ABOVE_AVERAGE_CORRELATED_TEXT = """
SELECT e.employee_id, e.name, e.department, e.salary,
       (SELECT AVG(i.salary) FROM {view} i WHERE i.department = e.department) AS dept_avg
FROM {view} e
WHERE e.salary > (SELECT AVG(i.salary) FROM {view} i WHERE i.department = e.department)
"""


def _above_average_sql(spark: SparkSession, tables_dir: str, text: str) -> DataFrame:
    view = f"employee_feed_{uuid.uuid4().hex[:12]}"
    _employees(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(text.format(view=view))


def above_dept_average_cte(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Above-average employees via a common table expression in Spark SQL."""
    return _above_average_sql(spark, tables_dir, ABOVE_AVERAGE_CTE_TEXT)


def above_dept_average_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Above-average employees via a correlated scalar subquery in Spark SQL."""
    return _above_average_sql(spark, tables_dir, ABOVE_AVERAGE_CORRELATED_TEXT)


ABOVE_DEPT_AVERAGE_CTE_SQL = ABOVE_DEPT_AVERAGE_JOIN_SQL
ABOVE_DEPT_AVERAGE_CORRELATED_SQL = ABOVE_DEPT_AVERAGE_JOIN_SQL


SHARE_ABOVE_AVERAGE_SQL = """
WITH m AS (
  SELECT department, sum(salary)::DOUBLE / count(salary) AS a
  FROM employee_feed GROUP BY department),
c AS (
  SELECT e.department, count(*) AS total_employees,
         count(*) FILTER (WHERE e.salary > m.a) AS above_average
  FROM employee_feed e JOIN m ON e.department IS NOT DISTINCT FROM m.department
  GROUP BY e.department)
SELECT department, total_employees, above_average,
       ((above_average * 20000 + total_employees) // (2 * total_employees))::DOUBLE / 100
         AS pct_above
FROM c
"""


def share_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: head count, how many earn above the department mean, and
    that share in percent (half up, 2 places)."""
    out = share_above(_employees(spark, tables_dir), "department", "salary", decimals=2)
    return out.select(
        "department",
        F.col("total").alias("total_employees"),
        F.col("above").alias("above_average"),
        F.col("pct").alias("pct_above"),
    )


DEPT_EXTREME_EARNERS_SQL = """
WITH b AS (SELECT department, max(salary) AS hi, min(salary) AS lo
           FROM employee_feed GROUP BY department)
SELECT e.employee_id, e.department, e.salary,
       e.salary = b.hi AS is_max, e.salary = b.lo AS is_min
FROM employee_feed e JOIN b ON e.department IS NOT DISTINCT FROM b.department
WHERE e.salary = b.hi OR e.salary = b.lo
"""


def dept_extreme_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees holding their department's highest or lowest salary, ties kept."""
    rows = _employees(spark, tables_dir).select("employee_id", "department", "salary")
    return group_extremes(rows, "department", "salary")


SALARY_OVERVIEW_SQL = """
SELECT sum(salary)::DOUBLE / count(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM employee_feed
"""


def salary_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest salary over the whole feed."""
    return _employees(spark, tables_dir).agg(
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


SALARY_DESCRIBE_SQL = """
WITH s AS (
  SELECT count(salary) AS n, sum(salary)::HUGEINT AS s,
         sum(salary::HUGEINT * salary) AS ss, min(salary) AS lo, max(salary) AS hi
  FROM employee_feed)
SELECT 'count' AS summary, n::DOUBLE AS salary FROM s
UNION ALL SELECT 'mean', s::DOUBLE / n FROM s
UNION ALL SELECT 'stddev', sqrt((n * ss - s * s)::DOUBLE / (n * (n - 1))::DOUBLE) FROM s
UNION ALL SELECT 'min', lo::DOUBLE FROM s
UNION ALL SELECT 'max', hi::DOUBLE FROM s
"""


def salary_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample standard deviation, min and max of salary."""
    return describe_column(_employees(spark, tables_dir), "salary")


DISTINCT_EMPLOYEES_PER_DEPT_SQL = """
SELECT department, count(DISTINCT employee_id) AS distinct_employees
FROM employee_feed GROUP BY department
"""


def distinct_employees_per_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employee ids per department."""
    return _employees(spark, tables_dir).groupBy("department").agg(
        F.countDistinct("employee_id").alias("distinct_employees")
    )


SALARY_RANKING_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY department ASC NULLS FIRST, salary DESC NULLS LAST,
                                   employee_id ASC NULLS LAST) AS position,
       employee_id, department, salary
FROM employee_feed
"""


def salary_ranking_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees numbered by department (NULL first), salary high to low (NULL
    last), then employee id (NULL last)."""
    rows = _employees(spark, tables_dir).select("employee_id", "department", "salary")
    order = [
        F.col("department").asc_nulls_first(),
        F.col("salary").desc_nulls_last(),
        F.col("employee_id").asc_nulls_last(),
    ]
    return number_rows(rows, order, name="position").select(
        "position", "employee_id", "department", "salary"
    )


EMPLOYEE_BONUS_SQL = """
SELECT employee_id, department, salary,
       salary * CASE WHEN department = 'Sales' AND salary > 1500 THEN 0.10::DOUBLE
                     WHEN department = 'HR' AND salary > 1500 THEN 0.15::DOUBLE
                     ELSE 0.15::DOUBLE END AS bonus
FROM employee_feed
"""


def employee_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bonus by the first matching rule: Sales above 1500 earns 10%, HR above
    1500 earns 15%, everyone else 15%."""
    df = _employees(spark, tables_dir)
    dept, salary = F.col("department"), F.col("salary")
    bonus = rate_by_rules(
        salary,
        [((dept == "Sales") & (salary > 1500), 0.10), ((dept == "HR") & (salary > 1500), 0.15)],
        0.15,
    )
    return df.select("employee_id", "department", "salary", bonus.alias("bonus"))


EMPLOYEE_NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE employee_id IS NULL) AS employee_id,
       count(*) FILTER (WHERE name IS NULL) AS name,
       count(*) FILTER (WHERE email IS NULL) AS email,
       count(*) FILTER (WHERE department IS NULL) AS department,
       count(*) FILTER (WHERE salary IS NULL) AS salary,
       count(*) FILTER (WHERE hire_date IS NULL) AS hire_date,
       count(*) FILTER (WHERE landed_at IS NULL) AS landed_at,
       count(*) FILTER (WHERE source_file IS NULL) AS source_file
FROM employee_feed
"""


def employee_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many NULLs each column of the employee feed holds, in one scan."""
    return null_profile(_employees(spark, tables_dir))


IMPUTE_SALARY_MEAN_SQL = """
SELECT employee_id, salary,
       coalesce(salary::DOUBLE,
                (SELECT sum(salary)::DOUBLE / count(salary) FROM employee_feed)) AS salary_filled
FROM employee_feed
"""


def impute_salary_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary with NULLs replaced by the mean of the known salaries."""
    rows = _employees(spark, tables_dir).select("employee_id", "salary")
    return impute_mean(rows, "salary", "salary_filled")


FILL_MISSING_DEFAULTS_SQL = """
SELECT employee_id, name, coalesce(department, 'unknown') AS department,
       coalesce(salary::DOUBLE,
                (SELECT sum(salary)::DOUBLE / count(salary) FROM employee_feed)) AS salary,
       coalesce(hire_date, '2026-12-31') AS hire_date
FROM employee_feed
"""


def fill_missing_defaults(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Fill missing salary (mean), department ('unknown') and hire date (run date)."""
    rows = _employees(spark, tables_dir).select(
        "employee_id", "name", "department", "salary", "hire_date"
    )
    return fill_defaults(
        rows,
        mean_columns=["salary"],
        constants={"department": "unknown"},
        dates={"hire_date": (run_date, "%Y-%m-%d")},
    )


VALIDATE_DATA_QUALITY_SQL = """
WITH k AS (
  SELECT employee_id, count(*) AS n,
         count(*) FILTER (WHERE employee_id IS NULL OR name IS NULL) AS m
  FROM employee_feed GROUP BY employee_id)
SELECT sum(n)::BIGINT AS total_records, sum(m)::BIGINT AS null_count,
       count(*) FILTER (WHERE n > 1) AS duplicate_count
FROM k
"""


def validate_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load summary of the employee feed: rows, rows missing a critical
    field (employee_id, name) and employee ids held by more than one row."""
    return quality_summary(_employees(spark, tables_dir), "employee_id", ["employee_id", "name"])


QUALITY_RULES_REPORT_SQL = r"""
SELECT 'no_null_employee_id' AS rule_name, count(*) AS checked,
       count(*) FILTER (WHERE employee_id IS NULL) AS violations
FROM employee_feed
UNION ALL
SELECT 'valid_email_format', count(*),
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(
         email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
FROM employee_feed
UNION ALL
SELECT 'salary_range', count(*),
       count(*) FILTER (WHERE salary IS NOT NULL AND NOT salary BETWEEN 30000 AND 200000)
FROM employee_feed
"""


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and rows violating each of the employee profile's rules."""
    return evaluate_rules(_employees(spark, tables_dir), EMPLOYEE_RULES)


LATEST_EMPLOYEE_RECORDS_SQL = """
SELECT employee_id, name, email, department, salary, hire_date, landed_at, source_file
FROM (SELECT *, row_number() OVER (
        PARTITION BY employee_id
        ORDER BY landed_at DESC, source_file DESC, name DESC NULLS LAST, email DESC NULLS LAST,
                 department DESC NULLS LAST, salary DESC NULLS LAST,
                 hire_date DESC NULLS LAST) AS r
      FROM employee_feed WHERE employee_id IS NOT NULL)
WHERE r = 1
"""


def latest_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each employee: the row that landed last (by
    ``landed_at``, then ``source_file``), so later corrections win.  Rows tied
    on both are ordered by the remaining columns, highest first, NULL lowest.

    One partially aggregated pass: each task keeps only the latest row per
    employee it has seen, so an employee with many corrections costs one row
    per task before the shuffle.  Rows without an employee id are dropped.
    """
    emp = _employees(spark, tables_dir).where(F.col("employee_id").isNotNull())
    rest = [c for c in emp.columns if c not in ("employee_id", "landed_at", "source_file")]
    latest = emp.groupBy("employee_id").agg(
        F.max(F.struct("landed_at", "source_file", *rest)).alias("__r")
    )
    return latest.select(
        "employee_id", *[F.col(f"__r.{c}").alias(c) for c in rest], "__r.landed_at", "__r.source_file"
    )
