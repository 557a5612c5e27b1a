"""Customer reports: contacts by city, customers ordering in a year, order
histories, first and last orders, gaps between orders, revenue ranking and
customer types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import days_between, in_year
from orderlens.functions.money import MONEY
from orderlens.functions.text import cut, key_equals, text_key
from orderlens.operators.ranking import global_rank
from orderlens.operators.sequence import with_previous
from orderlens.plans.common import SUBTOTALS_CTE_SQL, header_copies, key_sql, order_subtotals_frame, year_range_sql


def customer_and_suppliers_by_city(db) -> DataFrame:
    """Distinct contacts of customers and suppliers with their city, tagged by side.

    Rows are distinct over all four columns comparing text ignoring case and
    trailing blanks (nulls equal), so duplicates merge only within one side.
    """
    cols = ["city", "company_name", "contact_name"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*cols, F.lit(tag).alias("relationship"))

    both = side(db.customers, "Customers").unionByName(side(db.suppliers, "Suppliers"))
    return (
        both.groupBy(*[text_key(c).alias(f"_k_{c}") for c in cols], "relationship")
        .agg(*[F.min(c).alias(c) for c in cols])
        .select(*cols, "relationship")
    )


def quarterly_orders(db, year: int = 1997) -> DataFrame:
    """Distinct customers who placed an order in the year, plus one all-null row
    if any order of the year has no known customer.

    Equivalent to right-joining the year's orders to customers and keeping the
    distinct customer-side columns, but planned as a semi join on the distinct
    customer keys of the year, so no order row is carried through the join.
    """
    keys = (
        db.order_headers.filter(in_year("order_date", year))
        .select(text_key("customer_id").alias("_ckey"))
        .distinct()
    )
    customers = db.customers.withColumn("_ckey", text_key("customer_id"))
    matched = customers.join(keys.filter(F.col("_ckey").isNotNull()), "_ckey", "left_semi")
    cols = ["customer_id", "company_name", "city", "country"]
    found = matched.groupBy(*[text_key(c).alias(f"_k_{c}") for c in cols]).agg(
        *[F.min(c).alias(c) for c in cols]
    ).select(*cols)
    unknown = keys.join(customers.select("_ckey").filter(F.col("_ckey").isNotNull()), "_ckey", "left_anti")
    null_row = unknown.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 0).select(
        *[F.lit(None).cast("string").alias(c) for c in cols]
    )
    return found.unionByName(null_row)


def _units_by_order_product(db, headers: DataFrame, *extra: str) -> DataFrame:
    """Quantity per (extra..., product id) over the lines of the given headers."""
    copies = header_copies(headers, *extra)
    return (
        db.order_details.select("order_id", "product_id", "quantity")
        .join(copies, "order_id")
        .groupBy(*extra, "product_id")
        .agg(F.sum(F.col("quantity").cast("bigint") * F.col("copies")).alias("units"))
    )


def _by_product_name(units: DataFrame, products: DataFrame, *extra: str) -> DataFrame:
    """Units regrouped by product name; the spelling shown is the smallest among
    the group's own rows. Runs on units already summed per product id."""
    p = products.filter(F.col("product_id").isNotNull()).select("product_id", "product_name")
    return (
        units.join(p, "product_id")
        .groupBy(*extra, text_key("product_name").alias("_pkey"))
        .agg(F.min("product_name").alias("product_name"), F.sum("units").alias("total"))
        .select(*extra, "product_name", "total")
    )


def cust_order_hist(db, customer_id: str | None) -> DataFrame:
    """Units one customer has ever ordered, per product name (case and trailing
    blanks ignored). The argument is cut to five characters; null gives no rows."""
    headers = db.order_headers.filter(key_equals("customer_id", cut(customer_id, 5))).select("order_id")
    return _by_product_name(_units_by_order_product(db, headers), db.products)


def customer_order_history_all(db) -> DataFrame:
    """Units ordered per customer id and product name for every customer at once.

    Lines are summed per (customer, product id) before the product names are
    joined, so the name regrouping works on a much smaller set.
    """
    headers = db.order_headers.filter(F.col("customer_id").isNotNull()).select(
        "order_id", text_key("customer_id").alias("customer_id")
    )
    units = _units_by_order_product(db, headers, "customer_id")
    return _by_product_name(units, db.products, "customer_id")


def customer_first_last_orders(db) -> DataFrame:
    """First and last order date and distinct orders per normalised customer id."""
    return (
        db.order_headers.filter(F.col("customer_id").isNotNull())
        .groupBy(text_key("customer_id").alias("customer_id"))
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def days_between_orders(db) -> DataFrame:
    """For each customer's order, the days since that customer's previous order.

    Orders are sequenced per customer by date then id. The sequence is split by
    calendar day so a customer with a large share of all orders is spread over
    many tasks (see ``with_previous``).
    """
    o = (
        db.order_headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(text_key("customer_id").alias("customer_id"), "order_id", "order_date")
        .distinct()
    )
    seq = with_previous(
        o, ["customer_id"], ["order_date", "order_id"], F.to_date("order_date"), ["order_id", "order_date"]
    )
    return seq.select(
        "customer_id",
        "order_id",
        "order_date",
        "prev_order_id",
        days_between(F.col("order_date"), F.col("prev_order_date")).alias("days_since_prev"),
    )


def customer_revenue_ranking(db) -> DataFrame:
    """Known customers ranked by the subtotals of their shipped orders.

    Shipped headers are joined to their subtotals and summed per customer key
    before the customer names are joined, and the rank is computed over the
    per-customer totals (one row per customer).
    """
    sub = order_subtotals_frame(db.order_details)
    shipped = db.order_headers.filter(F.col("shipped_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", text_key("customer_id").alias("customer_id")
    )
    per_order = shipped.join(sub, "order_id")
    customers = db.customers.filter(F.col("customer_id").isNotNull()).groupBy(
        text_key("customer_id").alias("customer_id")
    ).agg(F.count(F.lit(1)).alias("_copies"), F.min("company_name").alias("company_name"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"), F.sum("subtotal").alias("_revenue")
    )
    joined = per_customer.join(customers, "customer_id").select(
        "customer_id",
        "company_name",
        "orders",
        (F.col("_revenue") * F.col("_copies").cast("decimal(20,0)")).cast(MONEY).alias("revenue"),
    )
    return global_rank(joined, [F.col("revenue").desc_nulls_last()], "rank")


def customers_by_demographic(db) -> DataFrame:
    """Number of known customers linked to each customer type (0 if none)."""
    types = db.customer_demographics.filter(F.col("customer_type_id").isNotNull()).groupBy(
        text_key("customer_type_id").alias("customer_type_id")
    ).agg(F.min("customer_desc").alias("customer_desc"))
    known = db.customers.select(text_key("customer_id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()
    ).distinct()
    links = (
        db.customer_customer_demo.select(
            text_key("customer_type_id").alias("customer_type_id"), text_key("customer_id").alias("customer_id")
        )
        .join(known, "customer_id", "left_semi")
        .groupBy("customer_type_id")
        .agg(F.countDistinct("customer_id").alias("customers"))
    )
    return types.join(links, "customer_type_id", "left").select(
        "customer_type_id", "customer_desc", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")
    )



def customer_retention_by_cohort(db) -> DataFrame:
    """Customers grouped by the month of their first order (their cohort), and
    for every later month how many of them ordered in it.

    Orders with a customer and an order date count; customer ids compare
    ignoring case and trailing blanks. Each customer is reduced to its distinct
    order months first, so the cohort join and counts run on at most one row
    per customer and month.
    """
    months = (
        db.order_headers.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select(text_key("customer_id").alias("customer_id"),
                F.trunc(F.col("order_date").cast("date"), "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "customer_id")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )

# Reference SQL (DuckDB) for the reports above, used by the tests.

CUSTOMER_AND_SUPPLIERS_BY_CITY_SQL = f"""
SELECT min(city) AS city, min(company_name) AS company_name, min(contact_name) AS contact_name, relationship
FROM (SELECT city, company_name, contact_name, 'Customers' AS relationship FROM customers
      UNION ALL
      SELECT city, company_name, contact_name, 'Suppliers' AS relationship FROM suppliers)
GROUP BY {key_sql('city')}, {key_sql('company_name')}, {key_sql('contact_name')}, relationship
"""

QUARTERLY_ORDERS_SQL = f"""
SELECT min(c.customer_id) AS customer_id, min(c.company_name) AS company_name, min(c.city) AS city, min(c.country) AS country
FROM order_headers o LEFT JOIN customers c ON {key_sql('c.customer_id')} = {key_sql('o.customer_id')}
WHERE {year_range_sql('o.order_date', 1997)}
GROUP BY {key_sql('c.customer_id')}, {key_sql('c.company_name')}, {key_sql('c.city')}, {key_sql('c.country')}
"""

CUST_ORDER_HIST_SQL = f"""
SELECT min(p.product_name) AS product_name, CAST(sum(d.quantity) AS BIGINT) AS total
FROM order_headers o JOIN order_details d ON d.order_id = o.order_id JOIN products p ON p.product_id = d.product_id
WHERE {key_sql('o.customer_id')} = 'AAGKF'
GROUP BY {key_sql('p.product_name')}
"""

CUSTOMER_ORDER_HISTORY_ALL_SQL = f"""
SELECT {key_sql('o.customer_id')} AS customer_id, min(p.product_name) AS product_name,
       CAST(sum(d.quantity) AS BIGINT) AS total
FROM order_headers o JOIN order_details d ON d.order_id = o.order_id JOIN products p ON p.product_id = d.product_id
WHERE o.customer_id IS NOT NULL
GROUP BY {key_sql('o.customer_id')}, {key_sql('p.product_name')}
"""

CUSTOMER_FIRST_LAST_ORDERS_SQL = f"""
SELECT {key_sql('customer_id')} AS customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_id) AS orders
FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1
"""

DAYS_BETWEEN_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT {key_sql('customer_id')} AS customer_id, order_id, order_date
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, order_id, order_date,
       lag(order_id) OVER w AS prev_order_id,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER w)) / 86400000000.0 AS days_since_prev
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

CUSTOMER_REVENUE_RANKING_SQL = f"""
WITH {SUBTOTALS_CTE_SQL},
j AS (SELECT {key_sql('c.customer_id')} AS customer_id, c.company_name, o.order_id, s.subtotal
      FROM order_headers o JOIN sub s ON s.order_id = o.order_id
      JOIN customers c ON {key_sql('c.customer_id')} = {key_sql('o.customer_id')}
      WHERE o.shipped_date IS NOT NULL),
g AS (SELECT customer_id, min(company_name) AS company_name, count(DISTINCT order_id) AS orders,
             CAST(sum(subtotal) AS DECIMAL(19,4)) AS revenue FROM j GROUP BY customer_id)
SELECT customer_id, company_name, orders, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank FROM g
"""

CUSTOMERS_BY_DEMOGRAPHIC_SQL = f"""
WITH t AS (SELECT {key_sql('customer_type_id')} AS customer_type_id, min(customer_desc) AS customer_desc
           FROM customer_demographics WHERE customer_type_id IS NOT NULL GROUP BY 1),
l AS (SELECT {key_sql('x.customer_type_id')} AS customer_type_id, count(DISTINCT {key_sql('x.customer_id')}) AS n
      FROM customer_customer_demo x
      WHERE {key_sql('x.customer_id')} IN (SELECT {key_sql('customer_id')} FROM customers WHERE customer_id IS NOT NULL)
      GROUP BY 1)
SELECT t.customer_type_id, t.customer_desc, CAST(coalesce(l.n, 0) AS BIGINT) AS customers
FROM t LEFT JOIN l ON l.customer_type_id = t.customer_type_id
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH m AS (SELECT DISTINCT {key_sql('customer_id')} AS customer_id, date_trunc('month', order_date)::DATE AS month
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       count(*) AS customers, min(s.cohort_size) AS cohort_size,
       count(*) / min(s.cohort_size) AS retention
FROM m JOIN c ON c.customer_id = m.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since
"""
