import pytest

from tessera.jobs import hr
from tests.compare import assert_same

CASES = [
    (hr.above_dept_average, hr.ABOVE_DEPT_AVERAGE_SQL),
    (hr.above_dept_average_join, hr.ABOVE_DEPT_AVERAGE_JOIN_SQL),
    (hr.above_dept_average_cte, hr.ABOVE_DEPT_AVERAGE_CTE_SQL),
    (hr.above_dept_average_correlated, hr.ABOVE_DEPT_AVERAGE_CORRELATED_SQL),
    (hr.share_above_average, hr.SHARE_ABOVE_AVERAGE_SQL),
    (hr.dept_extreme_earners, hr.DEPT_EXTREME_EARNERS_SQL),
    (hr.salary_overview, hr.SALARY_OVERVIEW_SQL),
    (hr.salary_describe, hr.SALARY_DESCRIBE_SQL),
    (hr.distinct_employees_per_dept, hr.DISTINCT_EMPLOYEES_PER_DEPT_SQL),
    (hr.salary_ranking_sorted, hr.SALARY_RANKING_SORTED_SQL),
    (hr.employee_bonus, hr.EMPLOYEE_BONUS_SQL),
    (hr.employee_null_profile, hr.EMPLOYEE_NULL_PROFILE_SQL),
    (hr.impute_salary_mean, hr.IMPUTE_SALARY_MEAN_SQL),
    (hr.fill_missing_defaults, hr.FILL_MISSING_DEFAULTS_SQL),
    (hr.validate_data_quality, hr.VALIDATE_DATA_QUALITY_SQL),
    (hr.quality_rules_report, hr.QUALITY_RULES_REPORT_SQL),
    (hr.latest_employee_records, hr.LATEST_EMPLOYEE_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hr_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
