"""Jobs over order headers, order lines and the product catalog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import batch_stamp
from tessera.operators.analytics import describe_columns, top_k
from tessera.operators.asof import as_of_join
from tessera.operators.relational import (
    missing_ids,
    relational_division,
    rows_without_match,
    small_dimension,
)
from tessera.operators.reshape import earliest_per_value, nested_totals
from tessera.operators.sequences import quantiles_by_key
from tessera.session import load_table

ORDER_STATUSES = ("complete", "pending", "shipped", "cancelled", "returned")

# Categories a customer must all have bought from to count as an all-rounder.
ALL_CATEGORIES = (
    "Electronics", "Home", "Garden", "Toys", "Books", "Apparel", "Grocery", "Sports",
)

DEFAULT_RUN_TIME = dt.datetime(2026, 12, 31, 23, 59, 59)


def line_cents(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Line revenue in whole cents (prices carry two decimals), so that sums
    are exact and do not depend on how rows meet in the shuffle."""
    return F.col(quantity).cast("long") * F.round(F.col(unit_price) * 100).cast("long")


CUSTOMER_FIRST_ORDER_PIVOT_SQL = """
SELECT customer_id,
  (min({'t': order_ts, 'i': order_id}) FILTER (WHERE order_status = 'complete')).i AS complete,
  (min({'t': order_ts, 'i': order_id}) FILTER (WHERE order_status = 'pending')).i AS pending,
  (min({'t': order_ts, 'i': order_id}) FILTER (WHERE order_status = 'shipped')).i AS shipped,
  (min({'t': order_ts, 'i': order_id}) FILTER (WHERE order_status = 'cancelled')).i AS cancelled,
  (min({'t': order_ts, 'i': order_id}) FILTER (WHERE order_status = 'returned')).i AS returned
FROM shop_orders GROUP BY customer_id
"""


def customer_first_order_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the earliest order id for each order status."""
    orders = load_table(spark, tables_dir, "shop_orders")
    return earliest_per_value(
        orders, "customer_id", "order_status", ORDER_STATUSES, "order_id", ["order_ts", "order_id"]
    )


ORDER_PRODUCT_TOTALS_SQL = """
WITH t AS (SELECT order_id, product_id, sum(quantity)::BIGINT AS quantity
           FROM order_items GROUP BY order_id, product_id)
SELECT order_id,
       list({'product_id': product_id, 'quantity': quantity}
            ORDER BY product_id ASC NULLS FIRST) AS products
FROM t GROUP BY order_id
"""


def order_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, its products with their total quantity as a sorted list."""
    lines = load_table(spark, tables_dir, "order_items")
    return nested_totals(lines, "order_id", "product_id", "quantity", "products")


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT product_id,
         coalesce(sum(quantity::BIGINT * round(unit_price * 100)::BIGINT), 0)::DOUBLE / 100
           AS revenue
  FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank, product_id, revenue
FROM r ORDER BY revenue DESC, product_id LIMIT 10
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue, ranked."""
    lines = load_table(spark, tables_dir, "order_items").where(F.col("product_id").isNotNull())
    revenue = lines.groupBy("product_id").agg(
        (F.coalesce(F.sum(line_cents()), F.lit(0)).cast("double") / 100.0).alias("revenue")
    )
    ranked = top_k(revenue, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank", "product_id", "revenue")


REVENUE_PER_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_status FROM shop_orders),
l AS (SELECT DISTINCT order_item_id, order_id, quantity, unit_price FROM order_items),
lr AS (SELECT order_id, sum(quantity::BIGINT * round(unit_price * 100)::BIGINT) AS cents
       FROM l GROUP BY order_id)
SELECT o.customer_id,
       coalesce(sum(CASE WHEN o.order_status = 'complete' THEN lr.cents END), 0)::DOUBLE / 100
         AS total_revenue
FROM o LEFT JOIN lr USING (order_id) GROUP BY o.customer_id
"""


def revenue_per_customer(spark: SparkSession, tables_dir: str, status: str = "complete") -> DataFrame:
    """Revenue per ordering customer from orders with ``status``; 0.0 when none.

    Replayed orders and re-sent lines are copies, so each is kept once.  Lines
    are partitioned by order id once; removing copies, totalling orders and the
    join all use that partitioning.
    """
    orders = (
        load_table(spark, tables_dir, "shop_orders")
        .select("order_id", "customer_id", "order_status")
        .dropDuplicates(["order_id"])
    )
    lines = (
        load_table(spark, tables_dir, "order_items")
        .select("order_item_id", "order_id", "quantity", "unit_price")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
    )
    per_order = lines.groupBy("order_id").agg(F.sum(line_cents()).alias("cents"))
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        (
            F.coalesce(
                F.sum(F.when(F.col("order_status") == status, F.col("cents"))), F.lit(0)
            ).cast("double")
            / 100.0
        ).alias("total_revenue")
    )


def daily_customers_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order date (HyperLogLog++).

    Each task keeps one fixed-size sketch per date, so the cost does not grow
    with the number of customers.
    """
    orders = load_table(spark, tables_dir, "shop_orders")
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")
    )


MISSING_ORDER_IDS_SQL = """
WITH b AS (SELECT unnest(generate_series(min(order_id), max(order_id))) AS missing_id
           FROM shop_orders)
SELECT missing_id FROM b
WHERE missing_id NOT IN (SELECT order_id FROM shop_orders)
"""


def missing_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids absent between the smallest and the largest order id."""
    return missing_ids(load_table(spark, tables_dir, "shop_orders"), "order_id")


ORPHAN_ORDER_LINES_SQL = """
SELECT order_item_id, order_id, product_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose order header never arrived."""
    lines = load_table(spark, tables_dir, "order_items").select(
        "order_item_id", "order_id", "product_id"
    )
    return rows_without_match(lines, load_table(spark, tables_dir, "shop_orders"), ["order_id"])


PRODUCT_CATALOG_REFRESH_CHECK_SQL = """
SELECT product_id, count(*) AS lines FROM order_items
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY product_id
"""


def product_catalog_refresh_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products referenced by order lines but missing from the catalog, with
    their line counts.  Lines are counted per product first, so the hot
    best-seller is one row per task before the anti join."""
    lines = load_table(spark, tables_dir, "order_items").where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    catalog = load_table(spark, tables_dir, "product_catalog").select("product_id")
    return rows_without_match(per_product, catalog, ["product_id"])


SINGLETON_PRODUCTS_SQL = """
SELECT product_id FROM order_items WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) = 1
"""


def singleton_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on exactly one order line."""
    lines = load_table(spark, tables_dir, "order_items").where(F.col("product_id").isNotNull())
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") == 1)
        .select("product_id")
    )


CUSTOMERS_ALL_CATEGORIES_SQL = """
SELECT o.customer_id
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN product_catalog p ON i.product_id = p.product_id
WHERE p.category IN ('Electronics', 'Home', 'Garden', 'Toys', 'Books', 'Apparel',
                     'Grocery', 'Sports')
GROUP BY o.customer_id HAVING count(DISTINCT p.category) = 8
"""


def customers_all_categories(
    spark: SparkSession, tables_dir: str, categories=ALL_CATEGORIES
) -> DataFrame:
    """Customers who bought at least one product in every listed category.

    The catalog (restricted to the listed categories) is broadcast once its
    size is proven small, so the best-selling product does not skew a
    shuffle; lines then meet their order by order id.
    """
    wanted = list(categories)
    if not wanted:
        return load_table(spark, tables_dir, "shop_orders").select("customer_id").limit(0)
    catalog = (
        load_table(spark, tables_dir, "product_catalog")
        .where(F.col("category").isin(wanted))
        .select("product_id", "category")
    )
    lines = load_table(spark, tables_dir, "order_items").select("order_id", "product_id")
    with_category = lines.join(small_dimension(catalog), "product_id")
    orders = load_table(spark, tables_dir, "shop_orders").select("order_id", "customer_id")
    facts = with_category.join(orders, "order_id").select("customer_id", "category")
    return relational_division(facts, "customer_id", "category", wanted)


ORDER_DATE_FUNCTIONS_SQL = """
SELECT order_id, order_date, DATE '2025-12-31' AS cutoff,
       order_date >= DATE '2025-12-31' AS is_recent,
       (DATE '2026-12-31' - order_date)::INTEGER AS days_before_run,
       strftime(order_date, '%Y-%m') AS order_month,
       '20261231_235959' AS batch_stamp
FROM shop_orders
"""


def order_date_functions(
    spark: SparkSession, tables_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
    days: int = 365,
) -> DataFrame:
    """Date arithmetic and formatting on orders relative to a fixed run time."""
    run_date = F.lit(run_time.date())
    cutoff = F.date_sub(run_date, days)
    orders = load_table(spark, tables_dir, "shop_orders")
    return orders.select(
        "order_id",
        "order_date",
        cutoff.alias("cutoff"),
        (F.col("order_date") >= cutoff).alias("is_recent"),
        F.datediff(run_date, F.col("order_date")).alias("days_before_run"),
        F.date_format("order_date", "yyyy-MM").alias("order_month"),
        batch_stamp(run_time).alias("batch_stamp"),
    )


PRODUCT_COMPANIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY shared_orders DESC, companion_id)::INTEGER AS rank FROM p)
SELECT product_id, rank, companion_id, shared_orders FROM r WHERE rank <= 3
"""


def product_companions(spark: SparkSession, tables_dir: str, companions: int = 3) -> DataFrame:
    """For each product, the other products most often found in the same orders.

    Each pair within an order is made once and counted before it is turned
    around, and every task ranks its own pairs first, so a best seller sends
    only a few rows to the final ranking.
    """
    baskets = (
        load_table(spark, tables_dir, "order_items")
        .where("product_id IS NOT NULL AND order_id IS NOT NULL")
        .select("order_id", "product_id")
        .repartition("order_id")
        .distinct()
    )
    pairs = (
        baskets.alias("x")
        .join(baskets.alias("y"), "order_id")
        .where("x.product_id < y.product_id")
        .groupBy(F.col("x.product_id").alias("low"), F.col("y.product_id").alias("high"))
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    both = F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    return (
        pairs.select(F.explode(both).alias("p"), "shared_orders")
        .select("p.*", "shared_orders")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= companions)
        .select("product_id", "rank", "companion_id", "shared_orders")
    )


LINE_EXPRESSIONS = (
    "order_item_id",
    "order_id",
    "quantity * unit_price AS line_total",
    "quantity < 0 AS is_return",
    "CASE WHEN unit_price > 1000 THEN 'High' WHEN unit_price > 100 THEN 'Medium' ELSE 'Low' END"
    " AS price_category",
)

ORDER_LINE_EXPRESSIONS_SQL = f"SELECT {', '.join(LINE_EXPRESSIONS)} FROM order_items"


def order_line_expressions(
    spark: SparkSession, tables_dir: str, expressions: Sequence[str] = LINE_EXPRESSIONS
) -> DataFrame:
    """Order lines projected through SQL expression texts, one output column each."""
    return load_table(spark, tables_dir, "order_items").selectExpr(*expressions)


PRODUCT_CATALOG_DESCRIBE_SQL = """
SELECT 'count' AS summary, count(product_name)::VARCHAR AS product_name,
       count(category)::VARCHAR AS category, count(price)::DOUBLE AS price FROM product_catalog
UNION ALL SELECT 'max', max(product_name), max(category), max(price) FROM product_catalog
UNION ALL SELECT 'mean', NULL, NULL, avg(price) FROM product_catalog
UNION ALL SELECT 'min', min(product_name), min(category), min(price) FROM product_catalog
UNION ALL SELECT 'stddev', NULL, NULL, stddev_samp(price) FROM product_catalog
"""


def product_catalog_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of product names, categories and prices side by side."""
    return describe_columns(
        load_table(spark, tables_dir, "product_catalog"), ["product_name", "category", "price"]
    )


ORDER_CUSTOMER_SNAPSHOT_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_ts FROM shop_orders),
r AS (SELECT o.*, f.landed_at, f.tier, f.country, row_number() OVER (
        PARTITION BY o.order_id ORDER BY f.landed_at DESC NULLS LAST, f.tier DESC NULLS LAST,
        f.country DESC NULLS LAST) AS n
      FROM o LEFT JOIN customer_feed f ON f.customer_id = o.customer_id AND f.landed_at <= o.order_ts)
SELECT order_id, customer_id, order_ts, landed_at AS known_since, tier, country FROM r WHERE n = 1
"""


def order_customer_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its customer's tier and country as known when it was placed."""
    orders = load_table(spark, tables_dir, "shop_orders").dropDuplicates(["order_id"])
    return as_of_join(
        orders.select("order_id", "customer_id", "order_ts"),
        load_table(spark, tables_dir, "customer_feed"),
        "customer_id", "order_ts", "landed_at", ["tier", "country"],
    )


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM shop_orders),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM m),
g AS (SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later,
             count(*) AS customers FROM c GROUP BY 1, 2)
SELECT g.*, customers / first_value(customers) OVER (PARTITION BY cohort_month ORDER BY months_later)
  AS retention FROM g
"""


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    months = load_table(spark, tables_dir, "shop_orders").select(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).distinct()
    # A customer's months are few, however many orders there are.
    active = months.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"), F.collect_list("month").alias("months")
    ).select("cohort_month", F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("customers") / size)


MONTHLY_SALES_CUBE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, customer_id, channel FROM shop_orders
           WHERE order_status = 'complete'),
i AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price FROM order_items),
s AS (SELECT date_trunc('month', order_date)::DATE AS month, category, channel, order_id, customer_id,
             quantity * round(unit_price * 100)::BIGINT AS cents
      FROM i JOIN o USING (order_id) LEFT JOIN product_catalog p USING (product_id))
SELECT month, category, channel, grouping(category) = 1 AS all_categories,
       grouping(channel) = 1 AS all_channels, coalesce(sum(cents), 0)::DOUBLE / 100 AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM s GROUP BY GROUPING SETS ((month, category, channel), (month, category), (month, channel), (month))
"""


def monthly_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, orders and customers by category and channel, with all subtotals.

    An order counts once at each level, though its lines have several categories.
    Lines are summed to one row per order and category first, so the levels multiply
    fewer rows.
    """
    orders = (
        load_table(spark, tables_dir, "shop_orders").where("order_status = 'complete'")
        .dropDuplicates(["order_id"])
        .select("order_id", "customer_id", "channel", F.trunc("order_date", "month").alias("month"))
    )
    lines = load_table(spark, tables_dir, "order_items").dropDuplicates(["order_id", "order_item_id"])
    catalog = load_table(spark, tables_dir, "product_catalog").select("product_id", "category")
    sold = (
        lines.join(small_dimension(catalog), "product_id", "left")
        .groupBy("order_id", "category").agg(F.sum(line_cents()).alias("cents"))
        .join(orders, "order_id")
    )
    category, channel = F.col("category"), F.col("channel")
    return (
        sold.groupingSets(
            [["month", "category", "channel"], ["month", "category"], ["month", "channel"], ["month"]],
            "month", category, channel)
        .agg((F.grouping("category") == 1).alias("all_categories"),
             (F.grouping("channel") == 1).alias("all_channels"),
             (F.coalesce(F.sum("cents"), F.lit(0)) / 100).alias("revenue"),
             F.count_distinct("order_id").alias("orders"),
             F.count_distinct("customer_id").alias("customers"))
    )


CATEGORY_PRICE_QUARTILES_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, product_id, unit_price FROM order_items
           WHERE unit_price IS NOT NULL)
SELECT category, count(*) AS lines, quantile_cont(unit_price, 0.25) AS lower_quartile,
       quantile_cont(unit_price, 0.5) AS median, quantile_cont(unit_price, 0.75) AS upper_quartile
FROM i JOIN product_catalog USING (product_id) GROUP BY category
"""


def category_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of the prices paid per product category."""
    lines = load_table(spark, tables_dir, "order_items").where("unit_price IS NOT NULL")
    catalog = load_table(spark, tables_dir, "product_catalog").select("product_id", "category")
    paid = lines.dropDuplicates(["order_id", "order_item_id"]).join(small_dimension(catalog), "product_id")
    shares = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
    return quantiles_by_key(paid, "category", "unit_price", shares, count="lines")
