import pytest

from tessera.jobs import crm, orders
from tests.compare import assert_same

CASES = [
    (crm.tier_distribution, crm.TIER_DISTRIBUTION_SQL),
    (crm.duplicate_emails, crm.DUPLICATE_EMAILS_SQL),
    (crm.valid_phone_customers, crm.VALID_PHONE_CUSTOMERS_SQL),
    (crm.customer_search, crm.CUSTOMER_SEARCH_SQL),
    (crm.customer_string_functions, crm.CUSTOMER_STRING_FUNCTIONS_SQL),
    (crm.contact_emails_union, crm.CONTACT_EMAILS_UNION_SQL),
    (crm.contact_emails_shared, crm.CONTACT_EMAILS_SHARED_SQL),
    (crm.all_contacts_union, crm.ALL_CONTACTS_UNION_SQL),
    (crm.customers_without_orders, crm.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (crm.unknown_order_customers, crm.UNKNOWN_ORDER_CUSTOMERS_SQL),
    (crm.customer_orders_left_join, crm.CUSTOMER_ORDERS_LEFT_JOIN_SQL),
    (orders.customer_first_order_pivot, orders.CUSTOMER_FIRST_ORDER_PIVOT_SQL),
    (orders.order_product_totals, orders.ORDER_PRODUCT_TOTALS_SQL),
    (orders.top_products_by_revenue, orders.TOP_PRODUCTS_BY_REVENUE_SQL),
    (orders.revenue_per_customer, orders.REVENUE_PER_CUSTOMER_SQL),
    (orders.missing_order_ids, orders.MISSING_ORDER_IDS_SQL),
    (orders.orphan_order_lines, orders.ORPHAN_ORDER_LINES_SQL),
    (orders.product_catalog_refresh_check, orders.PRODUCT_CATALOG_REFRESH_CHECK_SQL),
    (orders.singleton_products, orders.SINGLETON_PRODUCTS_SQL),
    (orders.customers_all_categories, orders.CUSTOMERS_ALL_CATEGORIES_SQL),
    (orders.order_date_functions, orders.ORDER_DATE_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_daily_customers_approx_within_error(spark, sf_small):
    from tests.compare import duck

    _, exact = duck(
        "SELECT order_date, count(DISTINCT customer_id) FROM shop_orders GROUP BY 1", sf_small
    )
    truth = {d: n for d, n in exact}
    got = {r[0]: r[1] for r in orders.daily_customers_approx(spark, sf_small).collect()}
    assert set(got) == set(truth)
    errs = [abs(got[d] - truth[d]) / truth[d] for d in truth]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
