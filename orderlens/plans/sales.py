"""Sales reports: per product and category for a year, order summaries, sales by
employee, by period, by supplier, by destination, rollups and year-over-year.

Line amounts are always summed per integer product id (or order id) first,
with map-side partial aggregation; product, category and supplier rows are
joined to those small per-id results, and only then are rows regrouped by
names that compare ignoring case and trailing blanks. A product carrying a
tenth of all lines, or a customer placing a third of all orders, never forms
one oversized group on the large side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import days_between, guard_year, in_range, in_year, ts
from orderlens.functions.money import MONEY, line_amount
from orderlens.functions.text import cut, key_equals, text_key
from orderlens.plans.common import (
    AMOUNT,
    SUBTOTALS_CTE_SQL,
    header_copies,
    key_sql,
    line_amount_sql,
    order_subtotals_frame,
    priced_lines,
    weighted,
    year_range_sql,
)

DEFAULT_BEGIN = dt.datetime(1997, 1, 1)
DEFAULT_END = dt.datetime(1997, 12, 31)


def _products(db) -> DataFrame:
    return db.products.filter(F.col("product_id").isNotNull()).select(
        "product_id", "product_name", "category_id", "supplier_id"
    )


def _categories(db) -> DataFrame:
    return db.categories.filter(F.col("category_id").isNotNull()).select("category_id", "category_name")


def _sales_per_product(db, headers: DataFrame, *buckets: str) -> DataFrame:
    """Line amounts of the given headers' orders per (buckets..., product id).

    ``headers`` holds order_id and the bucket columns; each header row counts
    once (repeated header rows multiply their lines).
    """
    copies = header_copies(headers, *buckets)
    return (
        priced_lines(db.order_details, "order_id", "product_id")
        .join(copies, "order_id")
        .groupBy(*buckets, "product_id")
        .agg(
            F.sum(weighted(AMOUNT)).alias("sales"),
            F.sum("copies").alias("lines"),
        )
    )


def _year_bucket(c: str, years) -> Column:
    """The year of ``years`` whose closed range holds ``c``, else null."""
    out = None
    for y in years:
        cond = in_year(c, y)
        out = F.when(cond, F.lit(y)) if out is None else out.when(cond, F.lit(y))
    return out


def product_sales_for_year(db, year: int = 1997) -> DataFrame:
    """Sales per category name and product name for orders shipped in the year."""
    headers = db.order_headers.filter(in_year("shipped_date", year)).select("order_id")
    per_product = _sales_per_product(db, headers)
    return (
        per_product.join(_products(db), "product_id")
        .join(_categories(db), "category_id")
        .groupBy(text_key("category_name").alias("_ck"), text_key("product_name").alias("_pk"))
        .agg(
            F.min("category_name").alias("category_name"),
            F.min("product_name").alias("product_name"),
            F.sum("sales").cast(MONEY).alias("product_sales"),
        )
        .select("category_name", "product_name", "product_sales")
    )


def category_sales_for_year(db, year: int = 1997) -> DataFrame:
    """``product_sales_for_year`` summed per category name."""
    return (
        product_sales_for_year(db, year)
        .groupBy(text_key("category_name").alias("_ck"))
        .agg(F.min("category_name").alias("category_name"), F.sum("product_sales").cast(MONEY).alias("category_sales"))
        .select("category_name", "category_sales")
    )


def _sales_by_category_buckets(db, headers: DataFrame, *buckets: str) -> DataFrame:
    per_product = _sales_per_product(db, headers, *buckets)
    return (
        per_product.join(_products(db), "product_id")
        .join(_categories(db), "category_id")
        .groupBy(*buckets, "category_id", text_key("category_name").alias("_ck"), text_key("product_name").alias("_pk"))
        .agg(
            F.min("category_name").alias("category_name"),
            F.min("product_name").alias("product_name"),
            F.sum("sales").cast(MONEY).alias("product_sales"),
        )
        .select(*buckets, "category_id", "category_name", "product_name", "product_sales")
    )


def sales_by_category(db, year: int = 1997) -> DataFrame:
    """Sales per category and product name for orders placed in the year, shipped or not."""
    headers = db.order_headers.filter(in_year("order_date", year)).select("order_id")
    return _sales_by_category_buckets(db, headers)


def category_sales_all_years(db, years=(1996, 1997, 1998)) -> DataFrame:
    """``sales_by_category`` for several years in one pass over the lines."""
    headers = (
        db.order_headers.select("order_id", _year_bucket("order_date", years).alias("year"))
        .filter(F.col("year").isNotNull())
    )
    return _sales_by_category_buckets(db, headers, "year")


def category_product_sales(db, category_name: str | None, ord_year: str | None = "1998") -> DataFrame:
    """Product sales of one category for orders placed in a guarded year.

    The year guard turns anything but '1996', '1997' or '1998' into '1998'; a
    null year or category gives no rows. The category is cut to 15 characters
    and compared ignoring case and trailing blanks.
    """
    year = guard_year(ord_year)
    name = cut(category_name, 15)
    wanted = db.categories.filter(key_equals("category_name", name) if name is not None else F.lit(False))
    products = db.products.join(wanted.select("category_id"), "category_id", "left_semi").select(*db.products.columns)
    lines = db.order_details.join(products.select("product_id"), "product_id", "left_semi")
    chosen = db.with_tables(categories=wanted, products=products, order_details=lines)
    base = sales_by_category(chosen, int(year) if year is not None else 1998)
    if year is None:
        base = base.filter(F.lit(False))
    return (
        base.groupBy(text_key("product_name").alias("_pk"))
        .agg(F.min("product_name").alias("product_name"), F.sum("product_sales").cast(MONEY).alias("product_sales"))
        .select("product_name", "product_sales")
    )


def top_products_per_category(db, n: int = 5) -> DataFrame:
    """The best-selling product names per category and order year, ties kept.

    Ranked within (year, category id) over already aggregated product rows, so a
    window partition holds at most the products of one category.
    """
    sales = category_sales_all_years(db)
    w = Window.partitionBy("year", "category_id").orderBy(F.col("product_sales").desc_nulls_last())
    return sales.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= n)


def sales_totals_by_amount(db, year: int = 1997, threshold=2500) -> DataFrame:
    """Orders shipped in the year with a known customer and a subtotal strictly above the threshold."""
    sub = order_subtotals_frame(db.order_details).filter(F.col("subtotal") > F.lit(threshold).cast(MONEY))
    headers = db.order_headers.filter(in_year("shipped_date", year)).select(
        "order_id", "shipped_date", text_key("customer_id").alias("_ckey")
    )
    customers = db.customers.select(text_key("customer_id").alias("_ckey"), "company_name").filter(
        F.col("_ckey").isNotNull()
    )
    return (
        headers.join(sub, "order_id")
        .join(customers, "_ckey")
        .select(F.col("subtotal").alias("sale_amount"), "order_id", "company_name", "shipped_date")
    )


def summary_of_sales_by_quarter(db) -> DataFrame:
    """Every shipped header row that has lines, with ship date and subtotal.

    Despite the name there is no quarter bucket; see ``quarterly_sales_totals``.
    """
    sub = order_subtotals_frame(db.order_details)
    return (
        db.order_headers.filter(F.col("shipped_date").isNotNull())
        .select("shipped_date", "order_id")
        .join(sub, "order_id")
        .select("shipped_date", "order_id", "subtotal")
    )


def summary_of_sales_by_year(db) -> DataFrame:
    """The same report as ``summary_of_sales_by_quarter`` under its second name."""
    return summary_of_sales_by_quarter(db)


def employee_sales_by_country(db, beginning_date=DEFAULT_BEGIN, ending_date=DEFAULT_END) -> DataFrame:
    """Orders shipped in the closed date range that have lines and a known
    employee, with the employee's country and name and the order subtotal."""
    sub = order_subtotals_frame(db.order_details)
    headers = db.order_headers.filter(in_range("shipped_date", beginning_date, ending_date)).select(
        "order_id", "employee_id", "shipped_date"
    )
    employees = db.employees.filter(F.col("employee_id").isNotNull()).select(
        "employee_id", "country", "last_name", "first_name"
    )
    return (
        headers.join(employees, "employee_id")
        .join(sub, "order_id")
        .select("country", "last_name", "first_name", "shipped_date", "order_id", F.col("subtotal").alias("sale_amount"))
    )


def sales_by_year(db, beginning_date=DEFAULT_BEGIN, ending_date=DEFAULT_END) -> DataFrame:
    """Orders shipped in the closed date range that have lines, with subtotal and
    the ship year as four-digit text; no grouping."""
    sub = order_subtotals_frame(db.order_details)
    return (
        db.order_headers.filter(in_range("shipped_date", beginning_date, ending_date))
        .select("shipped_date", "order_id")
        .join(sub, "order_id")
        .select(
            "shipped_date",
            "order_id",
            "subtotal",
            F.lpad(F.year("shipped_date").cast("string"), 4, "0").alias("year"),
        )
    )


def employee_sales_totals(db) -> DataFrame:
    """Sales per employee and ship year, with the employee's country and name.

    Orders are summed per (employee id, year) before the staff table is
    joined; repeated staff rows multiply counts and sums as a join would.
    """
    sub = order_subtotals_frame(db.order_details)
    per_emp = (
        db.order_headers.filter(F.col("shipped_date").isNotNull() & F.col("employee_id").isNotNull())
        .select("order_id", "employee_id", F.year("shipped_date").alias("year"))
        .join(sub, "order_id")
        .groupBy("employee_id", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("subtotal").alias("_s"))
    )
    staff = (
        db.employees.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(F.struct("country", "last_name", "first_name")).alias("_e"))
    )
    return per_emp.join(staff, "employee_id").select(
        "employee_id",
        F.col("year").cast("int").alias("year"),
        F.col("_e.country").alias("country"),
        F.col("_e.last_name").alias("last_name"),
        F.col("_e.first_name").alias("first_name"),
        (F.col("_n") * F.col("_copies")).alias("orders"),
        (F.col("_s") * F.col("_copies").cast("decimal(20,0)")).cast(MONEY).alias("sales"),
    )


def yearly_sales_totals(db) -> DataFrame:
    """Total shipped sales per ship year."""
    return (
        summary_of_sales_by_year(db)
        .groupBy(F.year("shipped_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").cast(MONEY).alias("sales"))
    )


def quarterly_sales_totals(db) -> DataFrame:
    """Total shipped sales per ship year and calendar quarter."""
    return (
        summary_of_sales_by_quarter(db)
        .groupBy(
            F.year("shipped_date").cast("int").alias("year"),
            F.quarter("shipped_date").cast("int").alias("quarter"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("subtotal").cast(MONEY).alias("sales"))
    )


def running_daily_sales(db) -> DataFrame:
    """Daily shipped sales and their running total from the first ship day.

    The running sum is a window over the per-day table, whose size is bounded
    by the number of calendar days, not by the data.
    """
    daily = (
        summary_of_sales_by_year(db)
        .groupBy(F.to_date("shipped_date").alias("ship_day"))
        .agg(F.sum("subtotal").cast(MONEY).alias("day_sales"))
    )
    w = Window.orderBy("ship_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_sales", F.sum("day_sales").over(w))


def sales_by_ship_country(db) -> DataFrame:
    """Shipped sales per destination country (case and trailing blanks ignored) and ship year."""
    sub = order_subtotals_frame(db.order_details)
    shipped = db.order_headers.filter(F.col("shipped_date").isNotNull()).select(
        "order_id", "ship_country", F.year("shipped_date").cast("int").alias("year"),
    )
    # Summed per exact spelling first (hash aggregation over all rows), then
    # per comparison key over the few spellings, showing the smallest.
    per_spelling = (
        shipped.join(sub, "order_id")
        .groupBy("ship_country", "year")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("subtotal").alias("_s"))
    )
    return (
        per_spelling.groupBy(text_key("ship_country").alias("_ck"), "year")
        .agg(
            F.min("ship_country").alias("ship_country"),
            F.sum("_n").alias("orders"),
            F.sum("_s").cast(MONEY).alias("sales"),
        )
        .select("ship_country", "year", "orders", "sales")
    )


def sales_rollup(db) -> DataFrame:
    """Shipped line sales rolled up by category name, destination country and ship
    year, with subtotal rows for every level (3 = all keys ... 0 = grand total).

    Lines are summed per (product id, country, year) first; the rollup runs on
    that small result.
    """
    headers = db.order_headers.filter(F.col("shipped_date").isNotNull()).select(
        "order_id", "ship_country", F.year("shipped_date").cast("int").alias("year"),
    )
    copies = header_copies(headers, "ship_country", "year")
    per_product = (
        priced_lines(db.order_details, "order_id", "product_id")
        .join(copies, "order_id")
        .groupBy("product_id", "ship_country", "year")
        .agg(F.sum(weighted(AMOUNT)).alias("sales"))
    )
    base = (
        per_product.join(_products(db), "product_id")
        .join(_categories(db), "category_id")
        .withColumn("_cat_key", text_key("category_name"))
        .withColumn("_country_key", text_key("ship_country"))
    )
    rolled = base.rollup("_cat_key", "_country_key", "year").agg(
        F.grouping_id().alias("_gid"),
        F.min("category_name").alias("_cat"),
        F.min("ship_country").alias("_country"),
        F.sum("sales").cast(MONEY).alias("sales"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    ).cast("int")
    return rolled.select(
        level.alias("level"),
        F.when(level >= 1, F.col("_cat")).alias("category_name"),
        F.when(level >= 2, F.col("_country")).alias("ship_country"),
        F.when(level >= 3, F.col("year")).cast("int").alias("year"),
        "sales",
    )


def category_sales_year_over_year(db, years=(1997, 1998)) -> DataFrame:
    """Category sales by ship year next to the year before, per category name."""
    all_years = sorted(set(years) | {y - 1 for y in years})
    headers = db.order_headers.select("order_id", _year_bucket("shipped_date", all_years).alias("ship_year")).filter(
        F.col("ship_year").isNotNull()
    )
    per_product = _sales_per_product(db, headers, "ship_year")
    per_cat = (
        per_product.join(_products(db), "product_id")
        .join(_categories(db), "category_id")
        .groupBy("ship_year", text_key("category_name").alias("_ck"))
        .agg(F.min("category_name").alias("category_name"), F.sum("sales").cast(MONEY).alias("sales"))
    )
    current = per_cat.filter(F.col("ship_year").isin(list(years))).select(
        F.col("ship_year").alias("year"), "_ck", "category_name", F.col("sales").alias("_cur"),
        F.lit(None).cast(MONEY).alias("_prior"),
    )
    prior = per_cat.filter((F.col("ship_year") + 1).isin(list(years))).select(
        (F.col("ship_year") + 1).alias("year"), "_ck", "category_name", F.lit(None).cast(MONEY).alias("_cur"),
        F.col("sales").alias("_prior"),
    )
    both = current.unionByName(prior).groupBy("year", "_ck").agg(
        F.min("category_name").alias("category_name"),
        F.coalesce(F.sum("_cur"), F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce(F.sum("_prior"), F.lit(0)).cast(MONEY).alias("prior_sales"),
    )
    return both.select(
        F.col("year").cast("int").alias("year"),
        "category_name",
        "sales",
        "prior_sales",
        F.when(F.col("prior_sales") != 0,
               (F.col("sales") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double")).alias("change"),
    )


def supplier_sales(db) -> DataFrame:
    """Sales per supplier and ship year from the line amounts of shipped orders."""
    headers = db.order_headers.filter(F.col("shipped_date").isNotNull()).select(
        "order_id", F.year("shipped_date").cast("int").alias("year")
    )
    per_product = _sales_per_product(db, headers, "year")
    suppliers = db.suppliers.filter(F.col("supplier_id").isNotNull()).select(
        "supplier_id", F.col("company_name").alias("supplier_name")
    )
    return (
        per_product.join(_products(db).select("product_id", "supplier_id"), "product_id")
        .groupBy("supplier_id", "year")
        .agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
        .join(suppliers, "supplier_id")
        .select("supplier_id", "year", "supplier_name", F.col("lines").cast("bigint").alias("lines"),
                F.col("sales").cast(MONEY).alias("sales"))
    )


def unshipped_backlog(db, as_of=dt.datetime(1999, 1, 1)) -> DataFrame:
    """Orders with no shipped row, placed on or before ``as_of``, with their value
    and the days past their required date."""
    per_order = db.order_headers.groupBy("order_id").agg(
        F.count("shipped_date").alias("_shipped"),
        F.min("order_date").alias("order_date"),
        F.min("required_date").alias("required_date"),
    )
    backlog = per_order.filter(
        (F.col("_shipped") == 0) & F.col("order_date").isNotNull() & (F.col("order_date") <= ts(as_of))
    )
    sub = order_subtotals_frame(db.order_details)
    return backlog.join(sub, "order_id", "left").select(
        "order_id",
        "order_date",
        "required_date",
        days_between(ts(as_of), F.col("required_date")).alias("days_overdue"),
        "subtotal",
    )


def late_shipments_by_shipper(db) -> DataFrame:
    """On-time performance per shipper and ship year: distinct shipped orders and
    those shipped after their required date.

    Header rows are first reduced to one row per (shipper, year, order) with a
    late flag, so repeated or revised headers count an order once.
    """
    per_order = (
        db.order_headers.filter(F.col("shipped_date").isNotNull() & F.col("ship_via").isNotNull())
        .groupBy("ship_via", F.year("shipped_date").cast("int").alias("year"), "order_id")
        .agg(F.max(F.col("required_date").isNotNull() & (F.col("shipped_date") > F.col("required_date"))).alias("_late"))
    )
    per_shipper = per_order.groupBy("ship_via", "year").agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late"),
    )
    shippers = (
        db.shippers.filter(F.col("shipper_id").isNotNull())
        .groupBy("shipper_id")
        .agg(F.min("company_name").alias("shipper_name"))
    )
    return per_shipper.join(shippers, per_shipper["ship_via"] == shippers["shipper_id"]).select(
        "shipper_id",
        "year",
        "shipper_name",
        "shipped",
        "late",
        (F.col("late").cast("double") / F.col("shipped").cast("double")).alias("late_share"),
    )


def freight_by_shipper_year(db) -> DataFrame:
    """Freight per shipper id and order year: rows, rows with freight, total and mean."""
    return (
        db.order_headers.filter(F.col("ship_via").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("ship_via", F.year("order_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("freight").alias("freight_rows"),
            F.sum("freight").cast(MONEY).alias("total_freight"),
        )
        .withColumn(
            "avg_freight",
            F.when(F.col("freight_rows") > 0, F.col("total_freight").cast("double") / F.col("freight_rows")),
        )
    )




def discount_by_category(db) -> DataFrame:
    """Discount given per category name and ship year: the list value of shipped
    lines (price x quantity, exact), the amount charged (line amounts), their
    difference and its share of the list value. Lines whose amount is unknown
    (a null price, quantity or discount) count in neither.

    Lines are summed per (product id, year) first; categories join that small
    result and names are regrouped ignoring case and trailing blanks.
    """
    headers = db.order_headers.filter(F.col("shipped_date").isNotNull()).select(
        "order_id", F.year("shipped_date").cast("int").alias("year")
    )
    copies = header_copies(headers, "year")
    lines = db.order_details.select(
        "order_id",
        "product_id",
        (F.col("unit_price") * F.col("quantity")).alias("_gross"),
        line_amount(F.col("unit_price"), F.col("quantity"), F.col("discount")).alias(AMOUNT),
    ).filter(F.col(AMOUNT).isNotNull())
    per_product = (
        lines.join(copies, "order_id")
        .groupBy("year", "product_id")
        .agg(F.sum(weighted("_gross")).alias("gross"), F.sum(weighted(AMOUNT)).alias("net"))
    )
    per_cat = (
        per_product.join(_products(db), "product_id")
        .join(_categories(db), "category_id")
        .groupBy(text_key("category_name").alias("_ck"), "year")
        .agg(
            F.min("category_name").alias("category_name"),
            F.sum("gross").cast(MONEY).alias("list_value"),
            F.sum("net").cast(MONEY).alias("charged"),
        )
    )
    return per_cat.select(
        "category_name",
        "year",
        "list_value",
        "charged",
        (F.col("list_value") - F.col("charged")).cast(MONEY).alias("discount_given"),
        F.when(F.col("list_value") != 0,
               (F.col("list_value") - F.col("charged")).cast("double") / F.col("list_value").cast("double"))
        .alias("discount_share"),
    )

# Reference SQL (DuckDB) for the reports above, used by the tests.

_LA = line_amount_sql("d.")
_LINES_JOIN_SQL = """order_details d JOIN order_headers o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id"""

PRODUCT_SALES_FOR_YEAR_SQL = f"""
SELECT min(c.category_name) AS category_name, min(p.product_name) AS product_name,
       CAST(sum({_LA}) AS DECIMAL(19,4)) AS product_sales
FROM {_LINES_JOIN_SQL}
WHERE {year_range_sql('o.shipped_date', 1997)}
GROUP BY {key_sql('c.category_name')}, {key_sql('p.product_name')}
"""

CATEGORY_SALES_FOR_YEAR_SQL = f"""
SELECT min(c.category_name) AS category_name, CAST(sum({_LA}) AS DECIMAL(19,4)) AS category_sales
FROM {_LINES_JOIN_SQL}
WHERE {year_range_sql('o.shipped_date', 1997)}
GROUP BY {key_sql('c.category_name')}
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT c.category_id, min(c.category_name) AS category_name, min(p.product_name) AS product_name,
       CAST(sum({_LA}) AS DECIMAL(19,4)) AS product_sales
FROM {_LINES_JOIN_SQL}
WHERE {year_range_sql('o.order_date', 1997)}
GROUP BY c.category_id, {key_sql('c.category_name')}, {key_sql('p.product_name')}
"""

CATEGORY_SALES_ALL_YEARS_SQL = f"""
SELECT y.year, c.category_id, min(c.category_name) AS category_name, min(p.product_name) AS product_name,
       CAST(sum({_LA}) AS DECIMAL(19,4)) AS product_sales
FROM {_LINES_JOIN_SQL}
JOIN (VALUES (1996), (1997), (1998)) y(year)
  ON o.order_date BETWEEN make_timestamp(y.year, 1, 1, 0, 0, 0) AND make_timestamp(y.year, 12, 31, 0, 0, 0)
GROUP BY y.year, c.category_id, {key_sql('c.category_name')}, {key_sql('p.product_name')}
"""

CATEGORY_PRODUCT_SALES_SQL = f"""
SELECT min(p.product_name) AS product_name, CAST(sum({_LA}) AS DECIMAL(19,4)) AS product_sales
FROM {_LINES_JOIN_SQL}
WHERE {year_range_sql('o.order_date', 1998)} AND {key_sql('c.category_name')} = 'HOT DRINKS'
GROUP BY {key_sql('p.product_name')}
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH s AS ({CATEGORY_SALES_ALL_YEARS_SQL}),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, category_id ORDER BY product_sales DESC NULLS LAST) AS INTEGER)
                AS rank FROM s)
SELECT * FROM r WHERE rank <= 5
"""

SALES_TOTALS_BY_AMOUNT_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT s.subtotal AS sale_amount, o.order_id, c.company_name, o.shipped_date
FROM order_headers o JOIN sub s ON s.order_id = o.order_id
JOIN customers c ON {key_sql('c.customer_id')} = {key_sql('o.customer_id')}
WHERE {year_range_sql('o.shipped_date', 1997)} AND s.subtotal > 2500
"""

SUMMARY_OF_SALES_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT o.shipped_date, o.order_id, s.subtotal
FROM order_headers o JOIN sub s ON s.order_id = o.order_id WHERE o.shipped_date IS NOT NULL
"""

EMPLOYEE_SALES_BY_COUNTRY_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT e.country, e.last_name, e.first_name, o.shipped_date, o.order_id, s.subtotal AS sale_amount
FROM order_headers o JOIN employees e ON e.employee_id = o.employee_id JOIN sub s ON s.order_id = o.order_id
WHERE {year_range_sql('o.shipped_date', 1997)}
"""

SALES_BY_YEAR_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT o.shipped_date, o.order_id, s.subtotal, lpad(CAST(year(o.shipped_date) AS VARCHAR), 4, '0') AS year
FROM order_headers o JOIN sub s ON s.order_id = o.order_id
WHERE {year_range_sql('o.shipped_date', 1997)}
"""

EMPLOYEE_SALES_TOTALS_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT o.employee_id, CAST(year(o.shipped_date) AS INTEGER) AS year, min(e.country) AS country,
       min(e.last_name) AS last_name, min(e.first_name) AS first_name, count(*) AS orders,
       CAST(sum(s.subtotal) AS DECIMAL(19,4)) AS sales
FROM order_headers o JOIN employees e ON e.employee_id = o.employee_id JOIN sub s ON s.order_id = o.order_id
WHERE o.shipped_date IS NOT NULL
GROUP BY o.employee_id, year(o.shipped_date)
"""

YEARLY_SALES_TOTALS_SQL = f"""
WITH x AS ({SUMMARY_OF_SALES_SQL})
SELECT CAST(year(shipped_date) AS INTEGER) AS year, count(*) AS orders, CAST(sum(subtotal) AS DECIMAL(19,4)) AS sales
FROM x GROUP BY 1
"""

QUARTERLY_SALES_TOTALS_SQL = f"""
WITH x AS ({SUMMARY_OF_SALES_SQL})
SELECT CAST(year(shipped_date) AS INTEGER) AS year, CAST(quarter(shipped_date) AS INTEGER) AS quarter,
       count(*) AS orders, CAST(sum(subtotal) AS DECIMAL(19,4)) AS sales
FROM x GROUP BY 1, 2
"""

RUNNING_DAILY_SALES_SQL = f"""
WITH x AS ({SUMMARY_OF_SALES_SQL}),
d AS (SELECT CAST(shipped_date AS DATE) AS ship_day, CAST(sum(subtotal) AS DECIMAL(19,4)) AS day_sales FROM x GROUP BY 1)
SELECT ship_day, day_sales, CAST(sum(day_sales) OVER (ORDER BY ship_day) AS DECIMAL(29,4)) AS running_sales FROM d
"""

SALES_BY_SHIP_COUNTRY_SQL = f"""
WITH {SUBTOTALS_CTE_SQL}
SELECT min(o.ship_country) AS ship_country, CAST(year(o.shipped_date) AS INTEGER) AS year, count(*) AS orders,
       CAST(sum(s.subtotal) AS DECIMAL(19,4)) AS sales
FROM order_headers o JOIN sub s ON s.order_id = o.order_id WHERE o.shipped_date IS NOT NULL
GROUP BY {key_sql('o.ship_country')}, year(o.shipped_date)
"""

SALES_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping({key_sql('c.category_name')}, {key_sql('o.ship_country')}, year(o.shipped_date))
            WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       CASE WHEN grouping({key_sql('c.category_name')}) = 0 THEN min(c.category_name) END AS category_name,
       CASE WHEN grouping({key_sql('o.ship_country')}) = 0 THEN min(o.ship_country) END AS ship_country,
       CAST(year(o.shipped_date) AS INTEGER) AS year,
       CAST(sum({_LA}) AS DECIMAL(19,4)) AS sales
FROM {_LINES_JOIN_SQL}
WHERE o.shipped_date IS NOT NULL
GROUP BY ROLLUP ({key_sql('c.category_name')}, {key_sql('o.ship_country')}, year(o.shipped_date))
"""

CATEGORY_SALES_YEAR_OVER_YEAR_SQL = f"""
WITH per AS (
  SELECT y.year AS ship_year, {key_sql('c.category_name')} AS ck, min(c.category_name) AS category_name,
         CAST(sum({_LA}) AS DECIMAL(19,4)) AS sales
  FROM {_LINES_JOIN_SQL}
  JOIN (VALUES (1996), (1997), (1998)) y(year)
    ON o.shipped_date BETWEEN make_timestamp(y.year, 1, 1, 0, 0, 0) AND make_timestamp(y.year, 12, 31, 0, 0, 0)
  GROUP BY y.year, {key_sql('c.category_name')}),
k AS (SELECT ship_year AS year, ck FROM per WHERE ship_year IN (1997, 1998)
      UNION SELECT ship_year + 1, ck FROM per WHERE ship_year + 1 IN (1997, 1998))
SELECT CAST(k.year AS INTEGER) AS year, least(cur.category_name, pri.category_name) AS category_name,
       CAST(coalesce(cur.sales, 0) AS DECIMAL(19,4)) AS sales,
       CAST(coalesce(pri.sales, 0) AS DECIMAL(19,4)) AS prior_sales,
       CASE WHEN coalesce(pri.sales, 0) <> 0
            THEN CAST(coalesce(cur.sales, 0) - pri.sales AS DOUBLE) / CAST(pri.sales AS DOUBLE) END AS change
FROM k LEFT JOIN per cur ON cur.ship_year = k.year AND cur.ck = k.ck
LEFT JOIN per pri ON pri.ship_year = k.year - 1 AND pri.ck = k.ck
"""

SUPPLIER_SALES_SQL = f"""
SELECT su.supplier_id, CAST(year(o.shipped_date) AS INTEGER) AS year, min(su.company_name) AS supplier_name,
       count(*) AS lines, CAST(sum({_LA}) AS DECIMAL(19,4)) AS sales
FROM order_details d JOIN order_headers o ON o.order_id = d.order_id
JOIN products p ON p.product_id = d.product_id JOIN suppliers su ON su.supplier_id = p.supplier_id
WHERE o.shipped_date IS NOT NULL
GROUP BY su.supplier_id, year(o.shipped_date)
"""

UNSHIPPED_BACKLOG_SQL = f"""
WITH {SUBTOTALS_CTE_SQL},
g AS (SELECT order_id, min(order_date) AS order_date, min(required_date) AS required_date
      FROM order_headers GROUP BY order_id HAVING count(shipped_date) = 0)
SELECT g.order_id, g.order_date, g.required_date,
       (epoch_us(TIMESTAMP '1999-01-01 00:00:00') - epoch_us(g.required_date)) / 86400000000.0 AS days_overdue,
       s.subtotal
FROM g LEFT JOIN sub s ON s.order_id = g.order_id
WHERE g.order_date IS NOT NULL AND g.order_date <= TIMESTAMP '1999-01-01 00:00:00'
"""

LATE_SHIPMENTS_BY_SHIPPER_SQL = """
SELECT s.shipper_id, CAST(year(o.shipped_date) AS INTEGER) AS year, min(s.company_name) AS shipper_name,
       count(DISTINCT o.order_id) AS shipped,
       count(DISTINCT CASE WHEN o.required_date IS NOT NULL AND o.shipped_date > o.required_date THEN o.order_id END)
           AS late,
       CAST(count(DISTINCT CASE WHEN o.required_date IS NOT NULL AND o.shipped_date > o.required_date
                                THEN o.order_id END) AS DOUBLE) / count(DISTINCT o.order_id) AS late_share
FROM order_headers o JOIN shippers s ON s.shipper_id = o.ship_via
WHERE o.shipped_date IS NOT NULL
GROUP BY s.shipper_id, year(o.shipped_date)
"""

FREIGHT_BY_SHIPPER_YEAR_SQL = """
SELECT ship_via, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders, count(freight) AS freight_rows,
       CAST(sum(freight) AS DECIMAL(19,4)) AS total_freight,
       CASE WHEN count(freight) > 0 THEN CAST(sum(freight) AS DOUBLE) / count(freight) END AS avg_freight
FROM order_headers WHERE ship_via IS NOT NULL AND order_date IS NOT NULL
GROUP BY ship_via, year(order_date)
"""

__all__ = [
    "category_product_sales",
    "category_sales_all_years",
    "category_sales_for_year",
    "category_sales_year_over_year",
    "discount_by_category",
    "employee_sales_by_country",
    "employee_sales_totals",
    "freight_by_shipper_year",
    "late_shipments_by_shipper",
    "product_sales_for_year",
    "quarterly_sales_totals",
    "running_daily_sales",
    "sales_by_category",
    "sales_by_ship_country",
    "sales_by_year",
    "sales_rollup",
    "sales_totals_by_amount",
    "summary_of_sales_by_quarter",
    "summary_of_sales_by_year",
    "supplier_sales",
    "top_products_per_category",
    "unshipped_backlog",
    "yearly_sales_totals",
]

DISCOUNT_BY_CATEGORY_SQL = f"""
WITH g AS (
  SELECT min(c.category_name) AS category_name, CAST(year(o.shipped_date) AS INTEGER) AS year,
         CAST(sum(d.unit_price * d.quantity) AS DECIMAL(19,4)) AS list_value,
         CAST(sum({_LA}) AS DECIMAL(19,4)) AS charged
  FROM {_LINES_JOIN_SQL}
  WHERE o.shipped_date IS NOT NULL AND {_LA} IS NOT NULL
  GROUP BY {key_sql('c.category_name')}, year(o.shipped_date))
SELECT category_name, year, list_value, charged, CAST(list_value - charged AS DECIMAL(19,4)) AS discount_given,
       CASE WHEN list_value <> 0 THEN CAST(list_value - charged AS DOUBLE) / CAST(list_value AS DOUBLE) END
           AS discount_share
FROM g
"""
