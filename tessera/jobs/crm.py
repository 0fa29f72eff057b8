"""Jobs over the CRM customer feed, alone and against employees and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import EMAIL_PATTERN, full_match
from tessera.operators.analytics import value_distribution
from tessera.operators.graph import components
from tessera.operators.joins import attach
from tessera.operators.typos import one_edit_pairs
from tessera.operators.quality import duplicate_values
from tessera.operators.relational import (
    append_by_name,
    distinct_intersection,
    distinct_union,
    keys_absent,
    left_join_skew_safe,
)
from tessera.session import load_table


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "customer_feed")


TIER_DISTRIBUTION_SQL = """
WITH c AS (SELECT tier, count(*) AS customer_count FROM customer_feed GROUP BY tier)
SELECT tier, customer_count,
       customer_count * 100 / (SELECT count(*) FROM customer_feed) AS percentage,
       row_number() OVER (ORDER BY customer_count DESC, tier ASC NULLS FIRST)::INTEGER AS rank
FROM c
"""


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per tier value, its share of all rows, and its rank by count."""
    return value_distribution(
        _customers(spark, tables_dir),
        "tier",
        count_name="customer_count",
        pct_name="percentage",
        rank_name="rank",
    ).select("tier", "customer_count", "percentage", "rank")


DUPLICATE_EMAILS_SQL = """
SELECT email, count(*) AS count FROM customer_feed
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer e-mail values held by more than one row, with how often."""
    return duplicate_values(_customers(spark, tables_dir), "email")


VALID_PHONE_CUSTOMERS_SQL = """
SELECT customer_id, name, phone FROM customer_feed
WHERE regexp_full_match(phone, '[0-9]{10}')
"""


def valid_phone_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows whose phone is exactly ten digits and nothing else."""
    return (
        _customers(spark, tables_dir)
        .where(F.col("phone").rlike(r"\A[0-9]{10}\z"))
        .select("customer_id", "name", "phone")
    )


# The search condition, as a user would type it.
CUSTOMER_SEARCH_CONDITION = (
    "tier IN ('Premium', 'Standard') "
    "AND registration_date BETWEEN '2020-01-01' AND '2022-12-31' "
    "AND (email LIKE '%.test' OR email LIKE '%example%') "
    "AND name IS NOT NULL AND country <> 'US'"
)

CUSTOMER_SEARCH_SQL = f"""
SELECT customer_id, name, email, tier, registration_date, country FROM customer_feed
WHERE {CUSTOMER_SEARCH_CONDITION}
"""


def customer_search(
    spark: SparkSession, tables_dir: str, condition: str = CUSTOMER_SEARCH_CONDITION
) -> DataFrame:
    """Customers kept by a SQL condition; the filter reaches the Parquet scan."""
    return (
        _customers(spark, tables_dir)
        .where(condition)
        .select("customer_id", "name", "email", "tier", "registration_date", "country")
    )


# Upper case follows the full Unicode mapping ('ß' becomes 'SS') and trimming
# removes the space character only, as Spark's upper and trim do.
CUSTOMER_STRING_FUNCTIONS_SQL = """
SELECT customer_id,
       customer_id || ':' || name AS label,
       concat_ws('|', customer_id, tier, country) AS label_ws,
       replace(upper(name), 'ẞ', 'SS') AS name_upper, lower(name) AS name_lower,
       length(name)::INTEGER AS name_length, trim(name, ' ') AS name_trimmed,
       reverse(name) AS name_reversed, substring(customer_id, 1, 4) AS id_prefix,
       lpad(customer_id, 16, '0') AS id_padded,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM customer_feed
"""


def customer_string_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display and matching strings derived from customer fields."""
    name, cid = F.col("name"), F.col("customer_id")
    return _customers(spark, tables_dir).select(
        cid,
        F.concat(cid, F.lit(":"), name).alias("label"),
        F.concat_ws("|", cid, F.col("tier"), F.col("country")).alias("label_ws"),
        F.upper(name).alias("name_upper"),
        F.lower(name).alias("name_lower"),
        F.length(name).alias("name_length"),
        F.trim(name).alias("name_trimmed"),
        F.reverse(name).alias("name_reversed"),
        F.substring(cid, 1, 4).alias("id_prefix"),
        F.lpad(cid, 16, "0").alias("id_padded"),
        F.regexp_replace(F.col("phone"), "[^0-9]", "").alias("phone_digits"),
    )


CONTACT_EMAILS_UNION_SQL = """
SELECT email FROM employee_feed UNION SELECT email FROM customer_feed
"""


def contact_emails_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct e-mail values of employees or customers (NULL once)."""
    emp = load_table(spark, tables_dir, "employee_feed").select("email")
    return distinct_union([emp, _customers(spark, tables_dir).select("email")])


CONTACT_EMAILS_SHARED_SQL = """
SELECT email FROM employee_feed INTERSECT SELECT email FROM customer_feed
"""


def contact_emails_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct e-mail values found among both employees and customers."""
    emp = load_table(spark, tables_dir, "employee_feed").select("email")
    return distinct_intersection(emp, _customers(spark, tables_dir).select("email"))


ALL_CONTACTS_UNION_SQL = """
SELECT employee_id AS person_id, name, email, department,
       NULL::VARCHAR AS tier, NULL::VARCHAR AS phone, 'employee' AS origin
FROM employee_feed
UNION ALL
SELECT customer_id, name, email, NULL, tier, phone, 'customer' FROM customer_feed
"""


def all_contacts_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and customers appended by column name into one contact table."""
    emp = load_table(spark, tables_dir, "employee_feed").select(
        F.col("employee_id").alias("person_id"), "name", "email", "department",
        F.lit("employee").alias("origin"),
    )
    cust = _customers(spark, tables_dir).select(
        F.col("customer_id").alias("person_id"), "name", "email", "tier", "phone",
        F.lit("customer").alias("origin"),
    )
    return append_by_name([emp, cust]).select(
        "person_id", "name", "email", "department", "tier", "phone", "origin"
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id FROM customer_feed c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the feed that never placed an order."""
    orders = load_table(spark, tables_dir, "shop_orders")
    return keys_absent(_customers(spark, tables_dir), orders, ["customer_id"])


UNKNOWN_ORDER_CUSTOMERS_SQL = """
SELECT customer_id FROM shop_orders EXCEPT SELECT customer_id FROM customer_feed
"""


def unknown_order_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids on orders that the customer feed does not know."""
    orders = load_table(spark, tables_dir, "shop_orders")
    return keys_absent(orders, _customers(spark, tables_dir), ["customer_id"], null_safe=True)


CUSTOMER_ORDERS_LEFT_JOIN_SQL = """
SELECT c.customer_id, c.name, o.order_id, o.order_date, o.order_status
FROM customer_feed c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
"""


def customer_orders_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row with each of its orders, or once with empty order fields."""
    cust = _customers(spark, tables_dir).select("customer_id", "name")
    orders = load_table(spark, tables_dir, "shop_orders")
    return left_join_skew_safe(
        cust, orders, ["customer_id"], ["order_id", "order_date", "order_status"]
    ).select("customer_id", "name", "order_id", "order_date", "order_status")


CUSTOMER_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, 'e' || lower(email) AS contact FROM customer_feed
  WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
  UNION SELECT customer_id, 'p' || phone FROM customer_feed
  WHERE regexp_full_match(phone, '[0-9]{10}')),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
          FROM contacts a JOIN contacts b USING (contact)),
reach AS (SELECT a, b FROM links
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT c.customer_id, coalesce(min(r.b), c.customer_id) AS group_id,
       greatest(count(r.b), 1) AS group_size
FROM (SELECT DISTINCT customer_id FROM customer_feed) c LEFT JOIN reach r ON r.a = c.customer_id
GROUP BY c.customer_id
"""


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that share a valid e-mail address or phone number, directly or
    through others, under their group's first customer id.

    Everybody with a contact is linked to the contact's first customer, so a
    shared switchboard number gives one link a customer and no pairs.
    """
    customers = load_table(spark, tables_dir, "customer_feed")
    email = F.when(full_match("email", EMAIL_PATTERN), F.concat(F.lit("e"), F.lower("email")))
    phone = F.when(full_match("phone", "[0-9]{10}"), F.concat(F.lit("p"), F.col("phone")))
    contacts = (
        customers.select("customer_id", F.explode(F.array(email, phone)).alias("contact"))
        .where("contact IS NOT NULL")
        .distinct()
    )
    firsts = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    links = contacts.join(firsts, "contact").select(F.col("customer_id").alias("a"), "b")
    joined = components(links)
    members = joined.union(joined.select("component", "component").distinct())
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    grouped = attach(members, sizes, ["component"], null_safe=False)
    ids = customers.select("customer_id").distinct()
    return ids.join(grouped, ids["customer_id"] == grouped["node"], "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
    )


CUSTOMER_MASTER_MERGE_SQL = rf"""
WITH g AS ({CUSTOMER_IDENTITY_GROUPS_SQL}),
r AS (SELECT g.group_id, f.* FROM customer_feed f JOIN g USING (customer_id))
SELECT group_id AS master_id, list_sort(list(DISTINCT customer_id)) AS customer_ids,
  first(name ORDER BY landed_at DESC, name) FILTER (WHERE name <> '') AS name,
  first(email ORDER BY landed_at DESC, email) FILTER (
    WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}')) AS email,
  first(phone ORDER BY landed_at DESC, phone) FILTER (WHERE regexp_full_match(phone, '[0-9]{{10}}')) AS phone,
  first(tier ORDER BY landed_at DESC, tier) FILTER (WHERE tier <> '') AS tier,
  first(country ORDER BY landed_at DESC, country) FILTER (WHERE country <> '') AS country
FROM r GROUP BY group_id
"""


def customer_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person, with the latest usable value of each field.

    Customer records belong together as in :func:`customer_identity_groups`.  Fields are
    chosen one by one, so a later row without a phone number doesn't hide an earlier
    one that has it.
    """
    usable = {
        "name": F.col("name") != "",
        "email": full_match("email", EMAIL_PATTERN),
        "phone": full_match("phone", "[0-9]{10}"),
        "tier": F.col("tier") != "",
        "country": F.col("country") != "",
    }
    # Counting back from a late date puts the latest row first and, of several, the
    # value that comes first.
    age = F.expr("TIMESTAMP_NTZ '9999-01-01 00:00:00' - landed_at")
    latest = [
        F.min(F.when(good, F.struct(age.alias("age"), F.col(c).alias("value"))))["value"].alias(c)
        for c, good in usable.items()
    ]
    groups = customer_identity_groups(spark, tables_dir).select("customer_id", "group_id")
    return (
        load_table(spark, tables_dir, "customer_feed")
        .join(groups, "customer_id")
        .groupBy(F.col("group_id").alias("master_id"))
        .agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"), *latest)
    )


CONTACT_TYPO_MATCHES_SQL = """
WITH e AS (SELECT lower(email) AS a, count(DISTINCT employee_id) AS employees
           FROM employee_feed WHERE email <> '' GROUP BY 1),
c AS (SELECT lower(email) AS b, count(DISTINCT customer_id) AS customers
      FROM customer_feed WHERE email <> '' GROUP BY 1),
ed AS (SELECT a, i, substr(a, 1, i - 1) || substr(a, i + 1) AS cut
       FROM e, unnest(range(1, length(a) + 1)) t(i)),
cd AS (SELECT b, i, substr(b, 1, i - 1) || substr(b, i + 1) AS cut
       FROM c, unnest(range(1, length(b) + 1)) t(i)),
p AS (SELECT a, b FROM ed JOIN cd USING (i, cut) UNION SELECT a, b FROM ed JOIN c ON cut = b
      UNION SELECT a, b FROM e JOIN cd ON cut = a UNION SELECT a, b FROM e JOIN c ON a = b)
SELECT a AS employee_email, b AS customer_email, (a <> b)::INT AS edits, employees, customers
FROM p JOIN e USING (a) JOIN c USING (b)
"""


def contact_typo_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People in both the employee and the customer feed, also where one address has a typo."""
    def addresses(table: str, person: str, email: str, people: str) -> DataFrame:
        return (
            load_table(spark, tables_dir, table).where("email <> ''")
            .groupBy(F.lower("email").alias(email)).agg(F.count_distinct(person).alias(people))
        )

    employees = addresses("employee_feed", "employee_id", "employee_email", "employees")
    customers = addresses("customer_feed", "customer_id", "customer_email", "customers")
    return (
        one_edit_pairs(employees, customers, "employee_email", "customer_email")
        .join(employees, "employee_email")
        .join(customers, "customer_email")
        .select("employee_email", "customer_email", "edits", "employees", "customers")
    )
