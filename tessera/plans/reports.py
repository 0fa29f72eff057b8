"""Report tables built after the employee load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import band
from tessera.operators.analytics import value_distribution
from tessera.plans.transform import SALARY_BANDS


def department_salary_summary(employees: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Head count and mean, lowest and highest salary per department."""
    return employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).withColumn("created_at", F.lit(run_time).cast("timestamp"))


def salary_band_distribution(employees: DataFrame) -> DataFrame:
    """Employees per salary band and each band's percentage (half up, 2 places)."""
    banded = employees.select(band("salary", *SALARY_BANDS).alias("salary_band"))
    return value_distribution(
        banded, "salary_band", decimals=2, count_name="employee_count", pct_name="percentage"
    ).select("salary_band", "employee_count", "percentage")
