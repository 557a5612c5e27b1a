"""Product listings: current products, products with categories, price lists,
reorder candidates, names shared by several ids and price audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import text_key

PRODUCT_COLUMNS = [
    "product_id", "product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price",
    "units_in_stock", "units_on_order", "reorder_level", "discontinued",
]


def _still_sold(products: DataFrame) -> DataFrame:
    # A null flag is neither sold nor discontinued: left out.
    return products.filter(F.col("discontinued") == F.lit(False))


def current_product_list(db) -> DataFrame:
    """Products still sold (not discontinued), with or without a category."""
    return _still_sold(db.products).select("product_id", "product_name")


def alphabetical_list_of_products(db) -> DataFrame:
    """Products still sold that have a known category, with the category name.

    Not sorted, despite the name.
    """
    categories = db.categories.select("category_id", "category_name").filter(F.col("category_id").isNotNull())
    return _still_sold(db.products).join(categories, "category_id").select(*PRODUCT_COLUMNS, "category_name")


def products_by_category(db) -> DataFrame:
    """Stock view of ``alphabetical_list_of_products``."""
    return alphabetical_list_of_products(db).select(
        "category_name", "product_name", "quantity_per_unit", "units_in_stock", "discontinued"
    )


def products_above_average_price(db) -> DataFrame:
    """Products priced strictly above the exact mean of all non-null prices.

    The mean is compared as a fraction: ``price x count > sum``, so no rounding
    of the mean can move a product across it. The sum and count come from one
    uncorrelated scalar subquery that runs once.
    """
    products = db.products
    stats = products.agg(F.struct(F.sum("unit_price").alias("s"), F.count("unit_price").alias("n")).alias("st"))
    st = stats.scalar()
    return products.filter(
        F.col("unit_price") * st.getField("n").cast("decimal(20,0)") > st.getField("s")
    ).select("product_name", "unit_price")


def ten_most_expensive_products(db, n: int = 10) -> DataFrame:
    """The ``n`` most expensive products by list price, discontinued ones included.

    Ties at the cut do not extend the result; among tied rows the lower
    product id wins, so runs agree. Planned as a top-k (no full sort).
    """
    return (
        db.products.filter(F.col("unit_price").isNotNull())
        .orderBy(F.col("unit_price").desc(), F.col("product_id").asc_nulls_last(), F.col("product_name").asc_nulls_last())
        .limit(int(n))
        .select(F.col("product_name").alias("ten_most_expensive_products"), "unit_price")
    )


def products_to_reorder(db) -> DataFrame:
    """Products still sold whose stock plus units on order is at or below the reorder level."""
    p = _still_sold(db.products).filter(
        (F.col("reorder_level") > 0)
        & (
            (F.coalesce(F.col("units_in_stock"), F.lit(0)).cast("bigint")
             + F.coalesce(F.col("units_on_order"), F.lit(0)).cast("bigint"))
            <= F.col("reorder_level")
        )
    )
    s = db.suppliers.select("supplier_id", F.col("company_name").alias("supplier_name")).filter(
        F.col("supplier_id").isNotNull()
    )
    return p.join(s, "supplier_id", "left").select(
        "product_id", "product_name", "units_in_stock", "units_on_order", "reorder_level", "supplier_name"
    )


def duplicate_product_names(db) -> DataFrame:
    """Names (ignoring case and trailing blanks) carried by more than one product id.

    Such names merge in every report grouped by product name. Distinct ids and
    spellings are collected per name: a name group holds at most the products
    of the catalog that share it, never a fact-table group.
    """
    p = db.products.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()).select(
        text_key("product_name").alias("name_key"), "product_id", "product_name"
    )
    return (
        p.groupBy("name_key")
        .agg(
            F.countDistinct("product_id").alias("products"),
            F.array_sort(F.collect_set("product_id")).alias("product_ids"),
            F.array_sort(F.collect_set("product_name")).alias("spellings"),
        )
        .filter(F.col("products") >= 2)
    )


def line_price_audit(db) -> DataFrame:
    """Per product: lines sold below, at and above the current list price, and the
    mean ratio of line price to list price.

    Lines are first reduced per product id and line price (a handful of
    distinct prices per product), then joined to the list price, so the join
    carries counts instead of every line.
    """
    by_price = (
        db.order_details.filter(F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = db.products.filter(F.col("unit_price").isNotNull() & F.col("product_id").isNotNull()).select(
        "product_id", F.col("unit_price").alias("list_price")
    )
    j = by_price.join(lists, "product_id")
    ratio_ok = F.col("list_price") > 0
    ratio = (F.col("unit_price").cast("double") / F.col("list_price").cast("double")) * F.col("n")
    return j.groupBy("product_id").agg(
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("n")).otherwise(0)).cast("bigint").alias("below"),
        F.sum(F.when(F.col("unit_price") == F.col("list_price"), F.col("n")).otherwise(0)).cast("bigint").alias("at"),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("n")).otherwise(0)).cast("bigint").alias("above"),
        (F.sum(F.when(ratio_ok, ratio)) / F.sum(F.when(ratio_ok, F.col("n")))).alias("avg_ratio"),
    )


# Reference SQL (DuckDB) for the reports above, used by the tests.

CURRENT_PRODUCT_LIST_SQL = """
SELECT product_id, product_name FROM products WHERE discontinued = false
"""

ALPHABETICAL_LIST_OF_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.supplier_id, p.category_id, p.quantity_per_unit, p.unit_price,
       p.units_in_stock, p.units_on_order, p.reorder_level, p.discontinued, c.category_name
FROM products p JOIN categories c ON c.category_id = p.category_id WHERE p.discontinued = false
"""

PRODUCTS_BY_CATEGORY_SQL = """
SELECT c.category_name, p.product_name, p.quantity_per_unit, p.units_in_stock, p.discontinued
FROM products p JOIN categories c ON c.category_id = p.category_id WHERE p.discontinued = false
"""

PRODUCTS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT product_name, unit_price FROM products
WHERE unit_price * (SELECT count(unit_price) FROM products) > (SELECT sum(unit_price) FROM products)
"""

TEN_MOST_EXPENSIVE_PRODUCTS_SQL = """
SELECT product_name AS ten_most_expensive_products, unit_price FROM products
WHERE unit_price IS NOT NULL
ORDER BY unit_price DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""

PRODUCTS_TO_REORDER_SQL = """
SELECT p.product_id, p.product_name, p.units_in_stock, p.units_on_order, p.reorder_level,
       s.company_name AS supplier_name
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.discontinued = false AND p.reorder_level > 0
  AND coalesce(p.units_in_stock, 0) + coalesce(p.units_on_order, 0) <= p.reorder_level
"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT upper(rtrim(product_name, ' ')) AS name_key, count(DISTINCT product_id) AS products,
       list_sort(list(DISTINCT product_id)) AS product_ids, list_sort(list(DISTINCT product_name)) AS spellings
FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_id) >= 2
"""

LINE_PRICE_AUDIT_SQL = """
SELECT d.product_id,
       count(*) FILTER (WHERE d.unit_price < p.unit_price) AS below,
       count(*) FILTER (WHERE d.unit_price = p.unit_price) AS at,
       count(*) FILTER (WHERE d.unit_price > p.unit_price) AS above,
       avg(CAST(d.unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE)) FILTER (WHERE p.unit_price > 0) AS avg_ratio
FROM order_details d JOIN products p ON p.product_id = d.product_id
WHERE d.unit_price IS NOT NULL AND p.unit_price IS NOT NULL
GROUP BY d.product_id
"""
