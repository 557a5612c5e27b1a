"""Publishing the reports as named SQL views.

Each view is kept as SQL text over the paths of the tables, which Spark resolves
anew for every query. So a query by name sees the files that exist when it runs,
also those added since the view was registered, and filters on a view reach the
scans below it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import customers, orders, products, sales
from orderlens.sources.schema import SPECS
from orderlens.sources.tables import Tables, table_path

#: The SQL of each published report, with its default parameters.
REPORT_VIEWS = {
    "order_subtotals": orders.ORDER_SUBTOTALS_SQL,
    "order_details_extended": orders.ORDER_DETAILS_EXTENDED_SQL,
    "orders_qry": orders.ORDERS_QRY_SQL,
    "invoices": orders.INVOICES_SQL,
    "current_product_list": products.CURRENT_PRODUCT_LIST_SQL,
    "alphabetical_list_of_products": products.ALPHABETICAL_LIST_OF_PRODUCTS_SQL,
    "products_by_category": products.PRODUCTS_BY_CATEGORY_SQL,
    "products_above_average_price": products.PRODUCTS_ABOVE_AVERAGE_PRICE_SQL,
    "customer_and_suppliers_by_city": customers.CUSTOMER_AND_SUPPLIERS_BY_CITY_SQL,
    "product_sales_for_year": sales.PRODUCT_SALES_FOR_YEAR_SQL,
    "category_sales_for_year": sales.CATEGORY_SALES_FOR_YEAR_SQL,
    "sales_by_category": sales.SALES_BY_CATEGORY_SQL,
    "quarterly_orders": customers.QUARTERLY_ORDERS_SQL,
    "sales_totals_by_amount": sales.SALES_TOTALS_BY_AMOUNT_SQL,
    "summary_of_sales_by_quarter": sales.SUMMARY_OF_SALES_SQL,
    "summary_of_sales_by_year": sales.SUMMARY_OF_SALES_SQL,
}


def table_sql(db: Tables, name: str) -> str:
    """The current rows of a table in its declared columns and types, as SQL text.

    A column that the files lack has its declared default. A table that was
    passed in is published under a name of its own first.
    """
    spec = SPECS[name]
    if db.is_given(name):
        db[name].createOrReplaceTempView(f"_given_{name}")
        return f"SELECT * FROM _given_{name}"
    path = table_path(db.base, name)
    held = set(db.spark.read.parquet(path).columns)
    columns = [f"CAST({c.name if c.name in held else c.default_sql} AS {c.dtype.simpleString()}) AS {c.name}" for c in spec.columns]
    return f"SELECT {', '.join(columns)} FROM parquet.`{path.replace('`', '``')}`"


def register_views(db: Tables, prefix: str = "") -> list[str]:
    """Register every report (default parameters) as a temporary view; returns the names."""
    used = {name: [t for t in SPECS if re.search(rf"\b{t}\b", sql)] for name, sql in REPORT_VIEWS.items()}
    texts = {t: table_sql(db, t) for t in SPECS if any(t in tables for tables in used.values())}
    for name, sql in REPORT_VIEWS.items():
        tables = ", ".join(f"{t} AS ({texts[t]})" for t in used[name])
        db.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{prefix}{name}` AS WITH {tables} SELECT * FROM ({sql})")
    return [prefix + name for name in REPORT_VIEWS]


def register_report_views(db: Tables, prefix: str = "") -> DataFrame:
    """Register the views and report, per view, the rows a query by name returns."""
    counts = [db.spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM `{n}`") for n in register_views(db, prefix)]
    out = reduce(lambda a, b: a.unionByName(b), counts)
    return out.select(F.col("view_name").cast("string"), F.col("row_count").cast("bigint"))
