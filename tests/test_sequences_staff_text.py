import pytest

from tessera.jobs import events, landing, policies, staff, text
from tests.compare import assert_same

CASES = [
    (policies.rolling_premium_rows, policies.ROLLING_PREMIUM_ROWS_SQL),
    (policies.rolling_premium_days, policies.ROLLING_PREMIUM_DAYS_SQL),
    (policies.premium_total_by_type, policies.PREMIUM_TOTAL_BY_TYPE_SQL),
    (policies.policy_status_changes, policies.POLICY_STATUS_CHANGES_SQL),
    (policies.next_higher_premium, policies.NEXT_HIGHER_PREMIUM_SQL),
    (policies.first_repeated_status, policies.FIRST_REPEATED_STATUS_SQL),
    (policies.claim_word_frequency, policies.CLAIM_WORD_FREQUENCY_SQL),
    (events.pair_with_target_sum, events.PAIR_WITH_TARGET_SUM_SQL),
    (events.longest_span_with_sum, events.LONGEST_SPAN_WITH_SUM_SQL),
    (staff.language_map_rows, staff.LANGUAGE_MAP_ROWS_SQL),
    (staff.staff_odd_id_filter, staff.STAFF_ODD_ID_FILTER_SQL),
    (staff.staff_salary_grade, staff.STAFF_SALARY_GRADE_SQL),
    (staff.staff_address_flatten, staff.STAFF_ADDRESS_FLATTEN_SQL),
    (staff.staff_languages_rows, staff.STAFF_LANGUAGES_ROWS_SQL),
    (staff.staff_value_functions, staff.STAFF_VALUE_FUNCTIONS_SQL),
    (text.product_name_char_frequency, text.PRODUCT_NAME_CHAR_FREQUENCY_SQL),
    (text.anagram_groups, text.ANAGRAM_GROUPS_SQL),
    (landing.marks_to_rows, landing.MARKS_TO_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)
